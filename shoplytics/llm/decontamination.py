"""Benchmark decontamination with a positional inverted index of the training texts.

The index is a table of segments.  A segment holds the postings of a run of documents: for
every word, the sorted places where it stands.  Test phrases are looked up segment by segment:
the rarest word of a phrase gives the possible places, and the list of each next rarest word,
shifted by its offset in the phrase, removes those that do not fit.  What is left are exact
matches.  With a distance instead of offsets, the same lists give proximity matches.

The index is built without a shuffle, stored once, and can serve any later test set.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.corpus import read_table, stored
from shoplytics.llm.textbytes import ALNUM, row_counts, text_slices, tokens

#: Phrases sent to the tasks at once; more phrases are looked up in several passes.
PHRASES_AT_ONCE = 50_000
#: Possible places compared at once within a task.
_PLACES_AT_ONCE = 2_000_000
_SHIFT = np.uint64(32)


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per segment: segment, ids, lengths (words), first (place of each first word), terms,
    counts and places.

    Words are runs of letters, digits and characters outside ASCII, with A-Z lower-cased.  A null
    text has no words.  The places of two documents are never adjacent, so no phrase can span them.
    """

    def run(batches):
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = tokens(texts, ALNUM, lower=True)
                lengths = row_counts(words.row, texts.count)
                first = np.cumsum(lengths + 1) - lengths - 1
                places = np.arange(len(words.row)) + words.row
                order = np.argsort(words.hash, kind="stable")
                terms, counts = np.unique(words.hash[order], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number]),
                        pa.ListArray.from_arrays([0, texts.count], batch.column(0).slice(texts.first, texts.count)),
                        pa.array([lengths]),
                        pa.array([first]),
                        pa.array([terms.tobytes()], pa.binary()),
                        pa.array([counts.astype(np.uint32).tobytes()], pa.binary()),
                        pa.array([places[order].astype(np.uint32).tobytes()], pa.binary()),
                    ],
                    ["segment", "ids", "lengths", "first", "terms", "counts", "places"],
                )
                number += 1

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run,
        f"segment long, ids array<{kind}>, lengths array<long>, first array<long>, "
        "terms binary, counts binary, places binary",
    )


def phrases_of(items: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """item, words: every distinct run of ``size`` words of each item; a shorter item is one phrase."""

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = tokens(texts, ALNUM, lower=True)
                lengths = row_counts(words.row, texts.count)
                starts = np.cumsum(lengths) - lengths
                rows = np.repeat(np.arange(texts.count), np.where(lengths >= size, lengths - size + 1, lengths > 0))
                at = starts[rows] + np.arange(len(rows)) - np.searchsorted(rows, rows)
                width = np.minimum(size, lengths[rows])
                offsets = np.concatenate([[0], np.cumsum(width)])
                every = np.repeat(at - offsets[:-1], width) + np.arange(offsets[-1])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, texts.count).take(pa.array(rows)),
                        pa.ListArray.from_arrays(
                            pa.array(offsets.astype(np.int32)), pa.array(words.hash[every].view(np.int64))
                        ),
                    ],
                    ["item", "words"],
                )

    kind = items.schema[id_col].dataType.simpleString()
    return (
        items.select(F.col(id_col).alias("item"), F.col(text_col).alias("text"))
        .mapInArrow(run, f"item {kind}, words array<long>")
        .distinct()
    )


class _Postings(NamedTuple):
    terms: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    keys: np.ndarray  # number of the term, then place: sorted

    @classmethod
    def of(cls, terms: bytes, counts: bytes, places: bytes) -> _Postings:
        counts, places = np.frombuffer(counts, np.uint32).astype(np.int64), np.frombuffer(places, np.uint32)
        numbers = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
        return cls(np.frombuffer(terms, np.uint64), np.cumsum(counts), places, (numbers << _SHIFT) | places)

    def stands(self, term: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands somewhere from place ``low`` to place ``high``."""
        term = term.astype(np.uint64) << _SHIFT
        at = np.searchsorted(self.keys, term | low.astype(np.uint64))
        found = self.keys[np.minimum(at, len(self.keys) - 1)]
        return (at < len(self.keys)) & (found <= (term | high.astype(np.uint64)))


def _matches(
    index: _Postings, first: np.ndarray, words: np.ndarray, widths: np.ndarray, within: int | None
) -> Iterator[tuple]:
    """Phrase numbers and places: of the first word, or of the rarest one in a proximity search."""
    if not len(index.terms) or not len(words):
        return
    term = np.minimum(np.searchsorted(index.terms, words), len(index.terms) - 1)
    inside = np.arange(words.shape[1]) < widths[:, None]
    counts = index.ends[term] - np.where(term > 0, index.ends[term - 1], 0)
    counts = np.where(index.terms[term] == words, counts, 0)
    counts = np.where(inside, counts, np.iinfo(np.int64).max)
    alive = np.flatnonzero(counts.min(axis=1) > 0)
    rarest = np.argsort(counts[alive], axis=1, kind="stable")
    lists = counts[alive, rarest[:, 0]]
    for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(np.cumsum(lists) // _PLACES_AT_ONCE)) + 1):
        if not len(part):
            continue
        which = np.repeat(part, lists[part])
        phrase, offset = alive[which], rarest[which, 0]
        nth = np.arange(len(which)) - np.repeat(np.cumsum(lists[part]) - lists[part], lists[part])
        rare = term[phrase, offset]
        place = index.places[index.ends[rare] - lists[which] + nth].astype(np.int64)
        place -= 0 if within is not None else offset
        ok = place >= 0
        which, place = which[ok], place[ok]
        for rank in range(1, words.shape[1]):
            phrase, offset = alive[which], rarest[which, rank]
            if within is None:
                low = high = place + offset
            else:  # not beyond the document
                doc = np.searchsorted(first, place, "right")
                low = np.maximum(place - within, first[doc - 1])
                high = np.minimum(place + within, np.append(first, np.iinfo(np.uint32).max)[doc] - 1)
            ok = (offset >= widths[phrase]) | index.stands(term[phrase, offset], low, high)
            which, place = which[ok], place[ok]
        if len(which):
            yield alive[which], place


def find_phrases(index: DataFrame, phrases: DataFrame, within: int | None = None) -> DataFrame:
    """Every indexed document with what was found in it: segment, row, id, n_words, spans, items.

    ``phrases`` has ``item`` and ``words`` as :func:`phrases_of` returns them.  ``spans`` are the
    word ranges (from, to; ``to`` excluded) covered by exact occurrences.  With ``within``, a
    phrase is found wherever all its words stand at most that many words from its rarest one, and
    the span is that rarest word.
    """
    phrases = stored(phrases, "phrases")
    passes = max(1, -(-phrases.count() // PHRASES_AT_ONCE))
    id_kind = index.schema["ids"].dataType.elementType.simpleString()
    item_type = phrases.schema["item"].dataType.simpleString()
    found = None
    for i in range(passes):
        part = phrases.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == i).toArrow().combine_chunks()
        lists = part.column("words").combine_chunks() if len(part) else pa.array([], pa.list_(pa.int64()))
        widths = np.diff(lists.offsets.to_numpy()).astype(np.int64) if len(part) else np.zeros(0, np.int64)
        words = np.zeros((len(part), int(widths.max(initial=1))), np.uint64)
        words[np.arange(words.shape[1]) < widths[:, None]] = lists.values.to_numpy().view(np.uint64)
        sent = index.sparkSession.sparkContext.broadcast((words, widths, part.column("item").to_pylist()))
        one = _pass(index, sent, within, id_kind, item_type)
        found = one if found is None else found.unionByName(one)
    return found.groupBy("segment", "row").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )


def _pass(index: DataFrame, sent, within: int | None, id_kind: str, item_kind: str) -> DataFrame:
    def run(batches):
        words, widths, items = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                segment, ids, lengths, first, *packed = (batch.column(i)[row] for i in range(7))
                lengths, first = lengths.values.to_numpy(), first.values.to_numpy()
                spans, found = [[] for _ in lengths], [set() for _ in lengths]
                postings = _Postings.of(*(x.as_py() for x in packed))
                covered = np.zeros(int(first[-1] + lengths[-1]) + 2, np.int32)
                for phrase, place in _matches(postings, first, words, widths, within):
                    np.add.at(covered, place, 1)
                    np.add.at(covered, place + (1 if within is not None else widths[phrase]), -1)
                    doc = np.searchsorted(first, place, "right") - 1
                    for d, p in np.unique(np.stack([doc, phrase]), axis=1).T.tolist():
                        found[d].add(items[p])
                change = np.diff(np.concatenate([[0], (np.cumsum(covered) > 0).astype(np.int8)]))
                starts, ends = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
                doc = np.searchsorted(first, starts, "right") - 1
                for d, a, b in zip(doc.tolist(), (starts - first[doc]).tolist(), (ends - first[doc]).tolist()):
                    spans[d].append({"from": a, "to": b})
                n = len(lengths)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([segment.as_py()] * n, pa.int64()),
                        pa.array(np.arange(n, dtype=np.int32)),
                        ids.values,
                        pa.array(lengths),
                        pa.array(spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))),
                        pa.array([[x for x in f if x is not None] for f in found], pa.list_(_arrow_type(item_kind))),
                    ],
                    ["segment", "row", "id", "n_words", "spans", "items"],
                )

    return index.mapInArrow(
        run,
        f"segment long, row int, id {id_kind}, n_words long, "
        f"spans array<struct<`from`:long,`to`:long>>, items array<{item_kind}>",
    )


def _arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def _covered(spans: Column) -> Column:
    """Words inside the union of sorted ranges."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        start,
        lambda seen, x: F.struct(
            (seen["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(x["from"], seen["end"]))).alias("n"),
            F.greatest(seen["end"], x["to"]).alias("end"),
        ),
        lambda seen: seen["n"],
    )


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit, items, spans for every row of ``docs``.

    A word is hit when it lies inside an occurrence of ``size`` consecutive words of a benchmark
    item; a shorter item must occur whole.  Null and wordless texts on either side match nothing.
    A benchmark row without an id still marks words but is not listed in ``items``.  Repeated rows
    are each returned, and other columns are ignored.
    """
    index = stored(build_index(docs), "word-index")
    found = find_phrases(index, phrases_of(benchmark, "item_id", "text", size))
    return found.select(F.col("id").alias("doc_id"), "n_words", _covered(F.col("spans")).alias("n_hit"), "items", "spans")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any passage of the benchmark, columns unchanged.

    Documents are told apart by id and text, so one without an id is judged like any other.
    """
    key = F.xxhash64("doc_id", "text")
    hit = contamination(docs.select(key.alias("doc_id"), "text"), benchmark).where("n_hit > 0")
    hit = hit.select(F.col("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", key).join(hit, "__key", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages and a digest of the items found."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
