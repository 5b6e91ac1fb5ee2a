"""Removing runs of lines that occurred before, in the same or another document.

A run is a sequence of whole lines with at least ``min_words`` words.  The shortest runs from
each line forwards and backwards are the windows; every longer run is made of them.

1. The least line hash of each window is its fingerprint.  Two equal runs contain an equal
   window, so they are sure to share a fingerprint.
2. Fingerprints are joined on their hash; those that stand in one place only drop out.
3. Around a shared fingerprint the match is extended both ways: all windows that hold it are
   compared whole with the earliest window of the same content.
4. Later occurrences are cut; windows that overlap or touch make up the full repeated run.

Each occurrence meets only the earliest one, so the work grows with the lines, not with pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.corpus import read_table, stored
from shoplytics.llm.textbytes import NOT_BLANK, NOT_NEWLINE, mixed, scaled_prefix, text_slices, tokens

#: Low bits of a fingerprint that hold its line number; the rest are the line's hash.
_PLACE_BITS = np.uint64(30)
_PLACE = np.uint64(2**30 - 1)


def _windows(texts, min_words: int) -> tuple[np.ndarray, ...]:
    """Row, fingerprint, its place, content, first and last line number of each window."""
    lines = tokens(texts, NOT_NEWLINE)
    words = np.searchsorted(tokens(texts, NOT_BLANK).start, np.stack([lines.start, lines.end]))
    words = words[1] - words[0]
    used = words > 0  # blank lines neither break a run nor belong to it
    row, start, hashes, words = lines.row[used], lines.start[used], lines.hash[used], words[used]
    breaks = np.concatenate([[0], np.cumsum(texts.data == 0x0A)])
    number = breaks[start] - breaks[texts.bounds[row]]
    total = np.concatenate([[0], np.cumsum(words)])
    n = len(row)
    here = np.arange(n)
    last = np.searchsorted(total, total[:-1] + min_words) - 1
    first = np.searchsorted(total, total[1:] - min_words, "right") - 1
    pairs = np.stack([np.concatenate([here, first]), np.concatenate([last, here])])
    pairs = pairs[:, (pairs[0] >= 0) & (pairs[1] < n)]
    pairs = np.unique(pairs[:, row[pairs[0]] == row[pairs[1]]], axis=1)
    a, b = pairs
    content = mixed(scaled_prefix(hashes, a, b + 1) + (b - a).astype(np.uint64))
    places = np.append((hashes & ~_PLACE) | number.astype(np.uint64), np.uint64(0))
    least = np.minimum.reduceat(places, np.stack([a, b + 1]).T.ravel())[::2] if len(a) else places[:0]
    return row[a], least >> _PLACE_BITS, least & _PLACE, content, number[a], number[b]


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """key, cuts: the line ranges (first and last line number, from 0) to remove from a document.

    ``key`` is ``xxhash64(doc_id, text)``.  Documents are ordered by doc_id, nulls first.
    """

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                row, mark, place, content, first, last = _windows(texts, min_words)
                at = pa.array(row + texts.first)
                arrays = [pa.array(x.astype(np.int64)) for x in (mark, place, content.view(np.int64), first, last)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(1).take(at), *arrays],
                    ["doc_id", "key", "mark", "place", "content", "from_line", "to_line"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    windows = stored(
        docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(
            run, f"doc_id {kind}, key long, mark long, place long, content long, from_line long, to_line long"
        ),
        "line-windows",
    )
    place = F.xxhash64("key", "place")
    shared = windows.groupBy("mark").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    matched = windows.join(shared, "mark", "left_semi")
    earliest = matched.groupBy("content").agg(
        F.min(F.struct("doc_id", "key", "from_line", "to_line")).alias("earliest")
    )
    later = matched.join(earliest, "content").where(
        "key != earliest.key or from_line > earliest.to_line"  # a run cannot repeat itself by overlap
    )
    return later.groupBy("key").agg(F.collect_set(F.struct("from_line", "to_line")).alias("cuts"))


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later repeated runs cut from ``text``, and ``removed_lines``, how many lines went.

    A run is repeated when an equal run of lines with ``min_words`` words or more stands in a
    document with a smaller doc_id, or further up in the same one without overlap.  Lines must be
    equal as stored; blank lines are skipped in the comparison.  Words of a passage that begins or
    ends inside a line do not count, as that line differs.  Rows equal in doc_id and text are one
    document and get the same result.  Null and empty texts stay as they are.
    """
    lines = F.split("text", "\n")
    cuts = repeated_runs(docs, min_words).select(F.col("key").alias("__key"), F.col("cuts").alias("__cuts"))
    inside = lambda i: F.exists("__cuts", lambda c: (c["from_line"] <= i) & (i <= c["to_line"]))
    kept = F.filter(lines, lambda line, i: ~inside(i))
    return (
        docs.withColumn("__key", F.xxhash64("doc_id", "text"))
        .join(cuts, "__key", "left")
        .withColumn("__kept", F.when(F.col("__cuts").isNotNull(), kept))
        .withColumn("removed_lines", F.coalesce(F.size(lines) - F.size("__kept"), F.lit(0)))
        .withColumn("text", F.coalesce(F.array_join("__kept", "\n"), "text"))
        .select(*(c for c in docs.columns if c != "removed_lines"), "removed_lines")
    )


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that occurred before."""
    return remove_repeated_runs(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
