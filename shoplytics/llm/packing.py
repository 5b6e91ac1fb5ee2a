"""Batches of documents of similar length, with the least padding.

A histogram of all lengths, in tokens, goes to a dynamic program that finds the bucket boundaries
with the least total padding.  Each bucket then forms batches under a common token budget, so short
documents travel in large batches and long ones in small batches.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.corpus import read_table, stored
from shoplytics.llm.numbering import numbered_table
from shoplytics.llm.token_counts import default_vocabulary, token_counts


def best_boundaries(histogram: list[tuple[int, int]], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` ranges of length with the least total padding.

    ``histogram`` has lengths and counts.  A range from length i to j pads each document to j, so
    its cost is linear in j for each i.  A queue of those lines gives every minimum in constant
    time, and the whole program takes ``buckets`` times the size of the histogram.
    """
    lengths = sorted(histogram)
    if not lengths:
        return []
    rows = [0]
    for _, n in lengths:
        rows.append(rows[-1] + n)
    size = len(lengths)
    best = [lengths[j][0] * rows[j + 1] for j in range(size)]  # padded tokens; one bucket
    choices = [[-1] * size]
    for _ in range(1, min(buckets, size)):
        lines: deque[tuple[int, int, int]] = deque()  # slope, height, last length of the ranges before
        now, choice = best[:], [-1] * size
        for j in range(size):
            at = lengths[j][0]
            while len(lines) > 1 and lines[0][0] * at + lines[0][1] >= lines[1][0] * at + lines[1][1]:
                lines.popleft()
            if lines:
                value = lines[0][0] * at + lines[0][1] + at * rows[j + 1]
                now[j], choice[j] = value, lines[0][2]
            slope, height = -rows[j + 1], best[j]
            while len(lines) > 1 and (height - lines[-2][1]) * (lines[-2][0] - lines[-1][0]) <= (
                lines[-1][1] - lines[-2][1]
            ) * (lines[-2][0] - slope):
                lines.pop()
            lines.append((slope, height, j))
        best = now
        choices.append(choice)
    found, j = [], size - 1
    for choice in reversed(choices):
        if j >= 0:
            found.append(lengths[j][0])
            j = choice[j]
    return sorted(found)


def pack(rows: DataFrame, length: str, buckets: int = 16, budget: int = 65_536, step: int = 1) -> DataFrame:
    """Add bucket, padded_length, batch and place to every row.

    ``batch`` counts from 0 within a bucket; a batch holds as many rows as fit into ``budget``
    when padded to the bucket's upper bound, at least one.  A null length counts as 0.  Rows keep
    their other columns, but one that already has the name of an added column is replaced; an empty
    table gives no batches.

    The histogram has a row for each distinct length.  A ``step`` above 1 rounds lengths up to its
    multiples, which shortens the histogram of very long rows at the price of some padding.
    """
    kept = stored(rows.withColumn("__length", F.coalesce(F.col(length), F.lit(0)).cast("long")), "packed")
    rounded = (F.ceil(F.col("__length") / step) * step).cast("long")
    counts = kept.groupBy(rounded.alias("length")).agg(F.count(F.lit(1)).alias("n")).collect()
    bounds = best_boundaries([(r["length"], r["n"]) for r in counts], buckets) or [0]
    every = F.array(*(F.lit(b).cast("long") for b in bounds))
    placed = numbered_table(kept, "bucket", F.size(F.filter(every, lambda b: b < F.col("__length"))), "place")
    padded = F.get(every, F.col("bucket"))
    capacity = F.greatest(F.floor(F.lit(budget) / F.greatest(padded, F.lit(1))), F.lit(1))
    added = {
        "bucket": F.col("bucket"),
        "padded_length": padded,
        "batch": F.floor(F.col("place") / capacity).cast("long"),
        "place": F.pmod("place", capacity).cast("long"),
    }
    others = [c for c in rows.columns if c not in added]
    return placed.select(*others, *(value.alias(name) for name, value in added.items()))


def pack_by_tokens(docs: DataFrame, vocabulary: str, **options) -> DataFrame:
    """Add ``n_tokens``, the exact token count of ``text``, and the columns of :func:`pack`."""
    tokens = token_counts(docs.withColumn("__text", F.col("text")), vocabulary, "__text")
    return pack(tokens, "n_tokens", **options)


def document_batches(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's training batch, by its number of tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack(token_counts(docs, default_vocabulary(tokenizer_dir)), "n_tokens")
