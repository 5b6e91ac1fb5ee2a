"""Ranked lexical search: the documents that best match each item of a query set.

1. One scan of the documents keeps, of every document, its length and how often it holds each
   query term.  All later steps read only these small vectors.
2. Corpus statistics (documents, terms, documents per term) are Spark aggregates over them.
3. Each task arranges its documents in trees: terms in order of frequency, so documents with the
   same common terms share a path.  A node knows the greatest count of each term and the least
   length penalty below it, which bound every score in the subtree.
4. A search walks down the most promising branch first and leaves a branch whose bound is below the
   scores that it already holds.  Each task returns its best per item, and the best of those remain.

Scores are whole numbers, so the result does not depend on how the documents are distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplytics.llm.best import Best
from shoplytics.llm.corpus import read_table, stored
from shoplytics.llm.textbytes import ALNUM, row_counts, text_slices, tokens

#: Terms of the items that are searched for in one pass over the documents.
BLOCK_TERMS = 2_000_000
#: Documents times terms of one tree.
_CELLS = 1 << 21
#: Documents that a branch is not divided below.
_LEAF = 32
#: Stands for a missing document id while rows are compared; such rows come last among equals.
_NO_ID = 2**63 - 1


class Items(NamedTuple):
    """Query items: for each, its distinct terms and how often it holds them, end to end."""

    numbers: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    repeats: np.ndarray


class Vectors(NamedTuple):
    """Documents as counts of query terms, end to end."""

    ids: np.ndarray
    penalties: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _term_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, terms per text, then row, hash and count of each distinct term."""
    for texts in text_slices(column):
        words = tokens(texts, ALNUM, lower=True)
        order = np.lexsort((words.hash, words.row))
        rows, hashes = words.row[order], words.hash[order]
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
        first = np.flatnonzero(new)
        yield texts.first, row_counts(words.row, texts.count), rows[first], hashes[first], np.diff(first, append=len(rows))


def _item_blocks(items: DataFrame, text_col: str) -> Iterator[tuple[Items, np.ndarray]]:
    """Items with at most BLOCK_TERMS terms, or one larger item, and the sorted hashes of their terms."""

    def block(held: list[tuple]) -> tuple[Items, np.ndarray]:
        numbers, hashes, repeats = zip(*held)
        known, terms = np.unique(np.concatenate(hashes), return_inverse=True)
        ends = np.cumsum([len(x) for x in hashes])
        return Items(np.array(numbers), ends, terms, np.concatenate(repeats)), known

    held, size = [], 0
    for row in items.select("number", text_col).toLocalIterator():
        for _, _, _, hashes, repeats in _term_counts(pa.array([row[1]], pa.string())):
            if held and size + len(hashes) > BLOCK_TERMS:
                yield block(held)
                held, size = [], 0
            held.append((row[0], hashes, repeats))
            size += len(hashes)
    if held:
        yield block(held)


def _query_vectors(docs: DataFrame, id_col: str, text_col: str, known: np.ndarray) -> DataFrame:
    """id, n, terms, counts of every document with a term; ``terms`` are places in ``known``."""
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def run(batches):
        known = sent.value
        for batch in batches:
            for first, n, rows, hashes, counts in _term_counts(batch.column(1)):
                places = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                found = known[places] == hashes
                ends = np.concatenate([[0], np.cumsum(row_counts(rows[found], len(n)))]).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[found].astype(np.int32))) for x in (places, counts)]
                made = [batch.column(0).slice(first, len(n)), pa.array(n), *lists]
                yield pa.RecordBatch.from_arrays(made, ["id", "n", "terms", "counts"]).filter(pa.array(n > 0))

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


class DocumentTree:
    """Documents in a tree of their terms, the most frequent first.

    ``order`` gives each term's place by frequency.  Nodes are ranges of the sorted documents; a
    node's children follow it in ``children``.  Small neighbouring subtrees share one leaf.
    """

    def __init__(self, docs: Vectors, order: np.ndarray):
        rows = np.repeat(np.arange(len(docs.ids)), np.diff(docs.ends, prepend=0))
        by_rank = np.lexsort((order[docs.terms], rows))
        ranks = np.split(order[docs.terms][by_rank].astype(">u4"), docs.ends[:-1])
        paths = [x.tobytes() for x in ranks]
        sorted_docs = np.array(sorted(range(len(paths)), key=paths.__getitem__), np.int64)
        self.ids, self.penalties = docs.ids[sorted_docs], docs.penalties[sorted_docs]
        self.terms, local = np.unique(docs.terms, return_inverse=True)
        place = np.empty(len(sorted_docs), np.int64)
        place[sorted_docs] = np.arange(len(sorted_docs))
        self.counts = np.zeros((len(docs.ids), len(self.terms)), np.int64)
        self.counts[place[rows], local] = docs.counts
        self.ranges: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        shared = [0] + [self._common(ranks[a], ranks[b]) for a, b in zip(sorted_docs, sorted_docs[1:])]
        self._grow(np.array(shared), np.array([len(ranks[i]) for i in sorted_docs]))
        self.most = np.stack([self.counts[a:b].max(axis=0) for a, b in self.ranges])
        self.least_penalty = np.array([self.penalties[a:b].min() for a, b in self.ranges])

    @staticmethod
    def _common(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        other = np.flatnonzero(a[:n] != b[:n])
        return int(other[0]) if len(other) else n

    def _grow(self, shared: np.ndarray, lengths: np.ndarray) -> None:
        """Divide ranges where the shared beginning of neighbours is shortest."""
        self.ranges, self.children = [(0, len(lengths))], [[]]
        open_nodes = [0]
        while open_nodes:
            at = open_nodes.pop()
            start, end = self.ranges[at]
            if end - start <= _LEAF:
                continue
            inner = shared[start + 1 : end]
            depth = inner.min()
            if depth == lengths[start:end].max():
                continue  # only equal documents
            cuts = [start, *(np.flatnonzero(inner == depth) + start + 1).tolist(), end]
            left = cuts[0]
            for cut, following in zip(cuts[1:], [*cuts[2:], None]):
                if following is None or following - left > _LEAF:
                    self.children[at].append(len(self.ranges))
                    open_nodes.append(len(self.ranges))
                    self.ranges.append((left, cut))
                    self.children.append([])
                    left = cut

    def search(self, slot: int, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents that can be among the best of ``slot``."""
        places = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        held = self.terms[places] == terms
        places, weights = places[held], weights[held]
        if not len(places):
            return
        bounds = (_share(self.most[:, places], self.least_penalty) @ weights).tolist()
        open_nodes = [0]
        while open_nodes:
            at = open_nodes.pop()
            if bounds[at] <= 0 or bounds[at] < (best.least(slot) or 0):
                continue
            if self.children[at]:
                open_nodes.extend(sorted(self.children[at], key=bounds.__getitem__))
                continue
            start, end = self.ranges[at]
            scores = _share(self.counts[start:end, places], self.penalties[start:end]) @ weights
            best.add(slot, scores[scores > 0], self.ids[start:end][scores > 0])


def _share(counts: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """How far a term's count exhausts its weight: grows with the count, falls with the penalty."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * penalties[:, None])


def _trees(batches: Iterator[pa.RecordBatch], penalty, order: np.ndarray) -> Iterator[DocumentTree]:
    """Trees of a bounded number of cells from the documents that hold a query term."""
    for batch in batches:
        lists = [batch.column(i).flatten() for i in (2, 3)]
        terms, counts = (np.asarray(x, np.int64) for x in lists)
        ends = np.cumsum(np.asarray(batch.column(2).value_lengths(), np.int64))
        ids = np.asarray(batch.column(0).fill_null(_NO_ID))
        penalties = penalty(np.asarray(batch.column(1)))
        at, rows = 0, len(ids)
        while at < rows:
            before = ends[at - 1] if at else 0
            size = _LEAF  # documents times their distinct terms stay below the limit
            while at + size < rows and 2 * size * min(len(order), ends[min(at + 2 * size, rows) - 1] - before) <= _CELLS:
                size *= 2
            to = min(rows, at + size)
            part = slice(before, ends[to - 1])
            if part.stop > part.start:
                yield DocumentTree(Vectors(ids[at:to], penalties[at:to], ends[at:to] - before, terms[part], counts[part]), order)
            at = to


def _best_documents(vectors: DataFrame, items: Items, n_terms: int, k: int) -> DataFrame:
    """number, score, id: each task's best documents of every item."""
    totals = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    n_docs, length = totals[0], totals[1] or 1
    found = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    seen = np.zeros(n_terms, np.int64)
    seen[np.asarray(found["term"])] = np.asarray(found["count"])
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * seen + 1))).astype(np.int64)
    order = np.empty(n_terms, np.int64)
    order[np.argsort(-seen, kind="stable")] = np.arange(n_terms)
    sent = vectors.sparkSession.sparkContext.broadcast((tuple(items), weights, order))

    def run(batches):
        items, weights, order = Items(*sent.value[0]), *sent.value[1:]
        values = weights[items.terms] * items.repeats
        queries = list(zip(np.split(items.terms, items.ends[:-1]), np.split(values, items.ends[:-1])))
        best = Best(len(queries), k)
        for tree in _trees(batches, lambda n: 75 + 25 * n * n_docs // length, order):
            for slot, (terms, worth) in enumerate(queries):
                tree.search(slot, terms, worth, best)
        columns = [pa.array(c) for c in best.rows(items.numbers)]
        yield pa.RecordBatch.from_arrays(columns, ["number", "score", "id"])

    return vectors.mapInArrow(run, "number long, score long, id long")


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
) -> DataFrame:
    """item_col, rank, id_col, score: the ``k`` best documents of each item with a score above 0.

    A term is a run of letters, digits and non-ASCII characters, A-Z in lower case.  A term counts
    more if few documents hold it, less with every repetition, and less in long documents.  Equal
    scores go by ascending id, a null id last.  Repeated documents are each ranked.  Exact repeats of
    an item count once; different texts under one item id are searched separately.  A null or empty
    text has no terms, so it finds nothing and is not found.  Other columns are ignored.
    """
    numbered = stored(
        items.select(item_col, F.col(text_col).alias("text")).distinct().withColumn("number", F.monotonically_increasing_id()),
        "search-items",
    )
    best = docs.sparkSession.createDataFrame([], "number long, score long, id long")
    for block, known in _item_blocks(numbered, "text"):
        if len(known):
            vectors = stored(_query_vectors(docs, id_col, text_col, known), "search-vectors")
            best = best.unionByName(_best_documents(vectors, block, len(known), k))
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(numbered, "number").select(
        item_col, "rank", F.nullif("id", F.lit(_NO_ID)).alias(id_col), "score"
    )


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
