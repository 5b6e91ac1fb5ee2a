"""Groups of near-duplicate documents: an exact Jaccard join over word n-gram sets.

1. Every document becomes the set of its distinct n-grams; equal sets share one number, so
   copies are joined once, however many there are.
2. N-grams that only one set holds can be in no overlap.  The others get a global order, rare
   ones first, and each set keeps its ordered list.
3. Two sets reach the threshold only if they share an n-gram among the first few of both
   lists.  Sets linked by such n-grams form families; most documents are in none.
4. Within a family, the lists go into a prefix tree.  A set walks down the tree once, counting
   the overlap of a shared beginning once for all lists below it, and leaves a branch as soon
   as what remains of both lists cannot reach the threshold.  It only enters branches with a set
   that shares enough of its first n-grams.

Large families are split into blocks.  Every block is joined with itself and with one common
block.  Usually that connects the family; only sets still outside its largest group are then
joined with all other blocks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.corpus import read_table, stored
from shoplytics.llm.textbytes import NOT_BLANK, distinct_ngrams, mixed, row_counts, text_slices
from shoplytics.operators.components import connected_components

#: An n-gram held by this many sets or more counts as held by this many in the global order.
FREQUENT = 1000
#: N-grams of one block of a family; one larger set is still handled whole.
BLOCK_GRAMS = 2_000_000
#: N-grams a task holds at once.
_GATHERED = 500_000


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple]:
    """Per slice of texts: first row, set sizes, set numbers, and the rows and hashes of all n-grams."""
    for texts in text_slices(batch.column(batch.num_columns - 1)):
        rows, grams = distinct_ngrams(texts, NOT_BLANK, size)
        counts = row_counts(rows, texts.count)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(grams))])
        ends = np.cumsum(counts)
        numbers = mixed(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)) >> np.uint64(1)
        yield texts.first, counts, numbers.astype(np.int64), rows, grams


def ngram_sets(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """id, n_shingles, set_id per document; ``set_id`` is null without words."""

    def run(batches):
        for batch in batches:
            for first, counts, numbers, _, _ in _sets(batch, size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts), pa.array(numbers, mask=counts == 0)],
                    ["id", "n_shingles", "set_id"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_shingles long, set_id long"
    )


_PACKET = "slice long, keys binary, values binary, sizes binary"


def _packets(slices: int, keys: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
    """One row for each slice that the keys fall into, with packed arrays."""
    at = (keys % np.uint64(slices)).astype(np.int64)
    order = np.argsort(at, kind="stable")
    first = np.flatnonzero(np.diff(at[order], prepend=-1))
    columns = (keys.astype(np.uint64), values.astype(np.uint64), sizes.astype(np.int32))
    packed = [pa.array([x.tobytes() for x in np.split(c[order], first)[1:]], pa.binary()) for c in columns]
    return pa.RecordBatch.from_arrays([pa.array(at[order][first]), *packed], ["slice", "keys", "values", "sizes"])


def _by_slice(packets: DataFrame, parts: int) -> DataFrame:
    """Each slice in one task, and each task's slices one after the other."""
    return packets.repartitionById(parts, F.pmod("slice", F.lit(parts)).cast("int")).sortWithinPartitions("slice")


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[list[np.ndarray]]]:
    """For every slice of a task, its packets: keys, values and sizes."""
    rows = (row for batch in batches for row in zip(*batch.columns))
    for _, packets in groupby(rows, key=lambda row: row[0].as_py()):
        yield ([np.frombuffer(x.as_buffer(), t) for x, t in zip(row[1:], (np.uint64, np.uint64, np.int32))] for row in packets)


def _scattered(docs: DataFrame, text_col: str, size: int, slices: int) -> DataFrame:
    """All n-grams, dealt out by hash: packets of hashes, set numbers and set sizes."""

    def run(batches):
        for batch in batches:
            gathered, held, seen = [], 0, set()
            for _, counts, numbers, rows, grams in _sets(batch, size):
                new = np.array([not (x in seen or seen.add(x)) for x in numbers.tolist()], bool)
                keep = new[rows]
                gathered.append((grams[keep], numbers[rows][keep], counts[rows][keep].astype(np.int32)))
                held += len(gathered[-1][0])
                if held >= _GATHERED:
                    yield _packets(slices, *(np.concatenate(x) for x in zip(*gathered)))
                    gathered, held = [], 0
            if held:
                yield _packets(slices, *(np.concatenate(x) for x in zip(*gathered)))

    return docs.select(F.col(text_col).alias("text")).mapInArrow(run, _PACKET)


class _SharedGrams:
    """Finds the n-grams of one slice that several sets hold.

    Once an n-gram is known to be frequent, its rows are passed on at once, so the rows of an n-gram
    that very many sets share are never held together.
    """

    def __init__(self, slices: int):
        self.slices = slices
        self.held: list[list[np.ndarray]] = [[], [], []]
        self.frequent = np.zeros(0, np.uint64)
        self.size, self.limit = 0, _GATHERED

    def add(self, packet: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for into, values in zip(self.held, packet):
            into.append(values)
        self.size += len(packet[0])
        if self.size > self.limit:
            yield self.settle(last=False)
            self.limit = max(_GATHERED, 2 * self.size)

    def settle(self, last: bool) -> pa.RecordBatch:
        """The rows to pass on now, dealt out by set; the others stay."""
        grams, sets, sizes = (np.concatenate(x) for x in self.held)
        order = np.lexsort((sets, grams))
        grams, sets, sizes = grams[order], sets[order], sizes[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (sets[1:] != sets[:-1])
        grams, sets, sizes = grams[new], sets[new], sizes[new]
        first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
        counts = np.diff(np.concatenate([first, [len(grams)]]))
        known = np.isin(grams[first], self.frequent)
        self.frequent = np.union1d(self.frequent, grams[first][counts >= FREQUENT])
        ranks = np.repeat(np.where(known, FREQUENT, np.minimum(counts, FREQUENT)), counts).astype(np.uint64)
        out = ranks >= (2 if last else FREQUENT)
        ordered = (ranks[out] << np.uint64(48)) | grams[out]
        self.held = [[x[~out]] for x in (grams, sets, sizes)]
        self.size = len(self.held[0][0])
        return _packets(self.slices, sets[out], ordered, sizes[out])


def _shared(scattered: DataFrame, parts: int, slices: int) -> DataFrame:
    """The n-grams that several sets hold, dealt out by set: packets of set numbers, n-grams and sizes.

    The upper bits of an n-gram are now the number of sets that hold it, so n-grams sort in the
    global order.
    """

    def run(batches):
        for packets in _slices(batches):
            shared = _SharedGrams(slices)
            for packet in packets:
                yield from shared.add(packet)
            yield shared.settle(last=True)

    return _by_slice(scattered, parts).mapInArrow(run, _PACKET)


def _candidate_sets(shared: DataFrame, parts: int, percent: int) -> DataFrame:
    """set_id, n, ordered, first: the sets that can have a partner.

    ``ordered`` are a set's shared n-grams in the global order.  Every partner holds one of the
    ``first`` of them; the n-grams that no other set holds come before these.
    """

    def run(batches):
        for packets in _slices(batches):
            sets, grams, sizes = (np.concatenate(x) for x in zip(*packets))
            order = np.lexsort((grams, sets))
            sets, grams, sizes = sets[order], grams[order], sizes[order]
            new = np.ones(len(sets), bool)
            new[1:] = (sets[1:] != sets[:-1]) | (grams[1:] != grams[:-1])
            sets, grams, sizes = sets[new], grams[new], sizes[new]
            start = np.flatnonzero(np.concatenate([[True], sets[1:] != sets[:-1]])[: len(sets)])
            held = np.diff(np.append(start, len(sets)))
            n = sizes[start].astype(np.int64)
            first = held - (n * percent + 99) // 100 + 1
            for i in np.split(np.flatnonzero(first > 0), np.arange(1000, int((first > 0).sum()), 1000)):
                lists = [grams[start[k] : start[k] + held[k]].view(np.int64) for k in i]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(sets[start[i]].view(np.int64)),
                        pa.array(n[i].astype(np.int32)),
                        pa.array(lists, pa.list_(pa.int64())),
                        pa.array(first[i].astype(np.int32)),
                    ],
                    ["set_id", "n", "ordered", "first"],
                )

    return _by_slice(shared, parts).mapInArrow(run, "set_id long, n int, ordered array<long>, first int")


class _Forest:
    """Union-find over the sets of one block."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def join(self, x: int, y: int) -> bool:
        x, y = self.root(x), self.root(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


class _Node(NamedTuple):
    """What the lists ``start`` to ``end`` share after their parent's part; ``ending`` of them end here."""

    items: np.ndarray
    least: int
    most: int
    rest: int
    children: list[int]
    start: int
    ending: int
    end: int


class _PrefixTree:
    """Ordered lists that share their beginnings; each node holds the items between two forks."""

    def __init__(self, lists: list[np.ndarray], sizes: np.ndarray):
        order = sorted(range(len(lists)), key=lambda i: lists[i].astype(">u4").tobytes())
        self.lists, self.sizes = [lists[i] for i in order], sizes[order].tolist()
        self.order, self.places = np.array(order), np.argsort(order)
        self.nodes: list[_Node] = []
        self.top = self._grow([self._common(a, b) for a, b in zip(self.lists, self.lists[1:])])

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        other = np.flatnonzero(a[:n] != b[:n])
        return int(other[0]) if len(other) else n

    def _grow(self, shared: list[int]) -> int:
        """Add the lists in sorted order; the open path from the root to the last list is a stack."""
        stack = [(0, [], 0, 0)]  # depth, children, first list, lists that end here

        def close(above: int, end: int) -> int:
            depth, children, start, ending = stack.pop()
            below = [self.nodes[c] for c in children]
            sizes = self.sizes[start : start + ending]
            self.nodes.append(
                _Node(
                    self.lists[end - 1][above:depth],
                    min(sizes + [b.least for b in below]),
                    max(sizes + [b.most for b in below]),
                    max([0] + [len(b.items) + b.rest for b in below]),
                    children, start, ending, end,
                )
            )
            return len(self.nodes) - 1

        for at, items in enumerate(self.lists):
            fork = shared[at - 1] if at else 0
            while stack[-1][0] > fork:
                above = max(fork, stack[-2][0])
                node = close(above, at)
                if stack[-1][0] < above:
                    stack.append((above, [], self.nodes[node].start, 0))
                stack[-1][1].append(node)
            if len(items) > stack[-1][0]:
                stack.append((len(items), [], at, 0))
            stack[-1] = (*stack[-1][:3], stack[-1][3] + 1)
        while len(stack) > 1:
            node = close(stack[-2][0], len(self.lists))
            stack[-1][1].append(node)
        return close(0, len(self.lists))

    def partners(self, probe: int, candidates: np.ndarray, universe: int, percent: int) -> Iterator[int]:
        """Those of ``candidates`` whose sets reach the threshold with the set of ``probe``."""
        wanted = np.sort(self.places[candidates]).tolist()
        items, size = self.lists[self.places[probe]], self.sizes[self.places[probe]]
        held = np.zeros(universe, bool)
        held[items] = True
        open_nodes = [(self.top, 0, 0, len(wanted))]
        while open_nodes:
            at, overlap, low, high = open_nodes.pop()
            node = self.nodes[at]
            if 100 * node.most < percent * size or 100 * size < percent * node.least:
                continue
            left = len(items)
            if len(node.items):
                overlap += int(np.count_nonzero(held[node.items]))
                left -= int(np.searchsorted(items, node.items[-1], "right"))
            if (100 + percent) * (overlap + min(left, node.rest)) < percent * (size + node.least):
                continue
            inner = bisect_left(wanted, node.start + node.ending, low, high)
            for place in wanted[low:inner]:
                if (100 + percent) * overlap >= percent * (size + self.sizes[place]):
                    yield int(self.order[place])
            for child in node.children if inner < high else ():
                end = bisect_left(wanted, self.nodes[child].end, inner, high)
                if end > inner:
                    open_nodes.append((child, overlap, inner, end))
                inner = end


class _Beginnings:
    """Finds sets that share enough of their first n-grams with a given set to reach the threshold.

    All n-grams that two sets share up to the end of the beginning that ends first lie in both
    beginnings; what else they share is among the rest of that set.
    """

    def __init__(self, lists: list[np.ndarray], sizes: np.ndarray, firsts: np.ndarray, universe: int):
        self.begin = [x[:k] for x, k in zip(lists, firsts)]
        self.sizes, self.last = sizes, np.array([x[-1] for x in self.begin])
        self.rest = np.array([len(x) for x in lists]) - firsts
        items, rows = np.concatenate(self.begin), np.repeat(np.arange(len(lists)), firsts)
        order = np.argsort(items, kind="stable")
        self.rows = rows[order]
        self.starts = np.searchsorted(items[order], np.arange(universe + 1))

    def candidates(self, i: int, percent: int) -> np.ndarray:
        holders = [self.rows[self.starts[g] : self.starts[g + 1]] for g in self.begin[i].tolist()]
        shared = np.bincount(np.concatenate(holders), minlength=len(self.sizes))
        shared[i] = 0
        at = np.flatnonzero(shared)
        n, other = self.sizes[i], self.sizes[at]
        most = shared[at] + np.where(self.last[at] <= self.last[i], self.rest[at], self.rest[i])
        near = 100 * np.minimum(n, other) >= percent * np.maximum(n, other)
        return at[near & ((100 + percent) * most >= percent * (n + other))]


def _links(lists: list[np.ndarray], sizes: np.ndarray, firsts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that all links together connect."""
    items, flat = np.unique(np.concatenate(lists), return_inverse=True)
    lists = np.split(flat, np.cumsum([len(x) for x in lists])[:-1])
    beginnings = _Beginnings(lists, sizes, firsts, len(items))
    tree, forest, found, done = _PrefixTree(lists, sizes), _Forest(len(lists)), [], set()

    def probe(i: int) -> None:
        done.add(i)
        near = beginnings.candidates(i, percent)
        if len(near):
            found.extend((i, j) for j in tree.partners(i, near, len(items), percent) if forest.join(i, j))

    for i in range(0, len(lists), max(1, len(lists) // 8)):
        probe(i)
    roots = [forest.root(i) for i in range(len(lists))]
    largest = Counter(roots).most_common(1)[0][0]
    for i in range(len(lists)):  # sets inside the largest group meet all others when those are probed
        if i not in done and forest.root(i) != forest.root(largest):
            probe(i)
    return found


def _joined(blocks: DataFrame, percent: int) -> DataFrame:
    """left, right: connecting links among the sets of each task."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("set_id")
        ids = block["set_id"].to_numpy()
        lists = [np.asarray(x, np.int64) for x in block["ordered"]]
        found = _links(lists, block["n"].to_numpy(np.int64), block["first"].to_numpy(np.int64), percent) if len(ids) > 1 else []
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pd.DataFrame({"left": ids[pairs[:, 0]], "right": ids[pairs[:, 1]]})

    return blocks.groupBy("family", "task").applyInPandas(run, "left long, right long")


def _family_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links within each family of ``sets`` (family, set_id, n, ordered, first)."""
    weights = sets.groupBy("family").agg(F.ceil(F.sum(F.size("ordered")) / BLOCK_GRAMS).cast("int").alias("blocks"))
    dealt = sets.join(weights, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int"))
    last = F.greatest(F.col("blocks") - 1, F.lit(1))
    first_round = dealt.withColumn(
        "task", F.explode(F.when(F.col("block") == 0, F.sequence(F.lit(1), last)).otherwise(F.array("block")))
    )
    links = stored(_joined(first_round, percent), "near-links")
    split = dealt.where("blocks > 2").select("family", "set_id", "n", "ordered", "first", "block", "blocks")
    if split.isEmpty():
        return links
    groups = connected_components(links, "left", "right").withColumnRenamed("node", "set_id")
    split = split.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    sizes = split.groupBy("family", "component").agg(F.count(F.lit(1)).alias("members"))
    main = sizes.groupBy("family").agg(F.max_by("component", F.struct("members", "component")).alias("main"))
    split = stored(split.join(main, "family"), "near-split")
    outside = split.where("component != main")
    pieces = outside.groupBy("family").agg(F.ceil(F.sum(F.size("ordered")) / BLOCK_GRAMS).alias("pieces"))
    columns = ["family", "set_id", "n", "ordered", "first"]
    pairs = split.join(pieces, "family").withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    probes = (
        outside.join(pieces, "family")
        .withColumn("piece", F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("pieces")))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    task = F.xxhash64("piece", "block").alias("task")
    second_round = pairs.select(*columns, task).unionByName(probes.select(*columns, task))
    return links.unionByName(_joined(second_round, percent))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """id_col, n_shingles, component_id: the least id that chains of links connect to each document.

    Two documents link when their sets of distinct ``size``-word n-grams (A-Z lower-cased, words
    separated by ASCII blanks) have a Jaccard similarity of ``percent`` / 100 or more.  A shorter
    text is one n-gram.  A null, empty or blank text has no n-gram, links with nothing and is its
    own component.  Repeated rows are each returned.  Rows with a null id take part; a component
    made only of them has a null id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = stored(ngram_sets(docs, id_col, text_col, size), "near-members")
    grams = members.groupBy("set_id").agg(F.max("n_shingles").alias("n")).agg(F.sum("n")).first()[0] or 0
    slices = max(parts, grams // _GATHERED)
    shared = _shared(_scattered(docs, text_col, size, slices), parts, slices)
    sets = stored(_candidate_sets(shared, parts, percent), "near-sets")
    keys = stored(sets.select("set_id", F.explode(F.slice("ordered", F.lit(1), F.col("first"))).alias("gram")), "near-keys")
    hubs = keys.groupBy("gram").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("far")).where("hub != far")
    families = connected_components(keys.join(hubs.select("gram", "hub"), "gram").select("set_id", "hub"), "set_id", "hub")
    links = _family_links(
        sets.join(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id").select(
            "family", "set_id", "n", "ordered", "first"
        ),
        percent,
    )
    groups = connected_components(links, "left", "right").select(F.col("node").alias("set_id"), "component")
    placed = stored(
        members.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), "near-placed"
    )
    least = placed.where("set_id is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is the least of their group of near duplicates, columns unchanged."""
    groups = near_duplicate_groups(docs)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of five-word shingles and its group at a similarity of 0.8."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
