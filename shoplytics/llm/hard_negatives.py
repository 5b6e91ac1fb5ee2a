"""Hard negatives for contrastive training: near vectors of another label.

For an anchor, its nearest vectors of the same label are the positives.  A hard negative of a
positive has another label and scores within a window below the positive's score.

Anchors meet all vectors in two passes.  Each pass sends a bounded block of anchors to every task:

1. the nearest same-label vectors in each task, then the nearest of all, open the windows;
2. each task keeps, per window, only as many negatives as the result can hold.

Positives and negatives then go through one secondary sort: the key packs the anchor, the score in
descending order and the id, so a task reads each anchor as a stream, opens a window at a positive
and emits negatives as they pass.  It never holds an anchor's rows.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.llm.best import Best
from shoplytics.llm.corpus import read_table, stored

#: Anchors sent to the tasks at once.
ANCHOR_BLOCK = 4096
#: Scores computed at once.
_CELLS = 1 << 22
_EXACT = 2**53
_KEY = struct.Struct(">QQBQ")
_SIGN = 1 << 63
_PAIR = "anchor long, score long, id long"

RESULT = T.StructType(
    [
        T.StructField("anchor_id", T.LongType()),
        T.StructField("positive_id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("negative_id", T.LongType()),
        T.StructField("positive_score", T.LongType()),
        T.StructField("negative_score", T.LongType()),
    ]
)


class Limits(NamedTuple):
    """How many positives and negatives to take, and the window in percent of the positive's score."""

    positives: int = 5
    negatives: int = 10
    least: int = 30
    most: int = 90


class _Vectors(NamedTuple):
    """Vectors with whole-number components, held as doubles."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int) -> _Vectors:
        column = batch.column(2)
        points = np.zeros((len(column), width))
        lengths = np.diff(np.asarray(column.offsets))
        points[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
        return cls(np.asarray(batch.column(0)), np.asarray(batch.column(1)), points)


def usable(vectors: DataFrame, label: Column | None = None, scale: int = 256) -> DataFrame:
    """vec_id, label and point of the rows that can be scored, one for each id.

    Left out are rows whose id, label or vector is null, and rows with a null or non-finite component.
    Of several rows under one id, the one with the least label and then the least vector counts.
    Components are multiplied by ``scale`` and rounded down.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (
        vectors.select("vec_id", (F.col("label") if label is None else label).alias("label"), "embedding")
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
        .where(~bad)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"),
            F.transform(x, lambda v: F.floor(v * scale).cast("double")).alias("point"),
        )
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "point")).alias("row"))
        .select("vec_id", "row.label", "row.point")
    )


def _scores(anchors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact inner products.  Sums beyond 53 bits are taken in whole numbers and kept within 64 bits."""
    reach = np.abs(anchors).sum(axis=1).max(initial=0) * np.abs(points).max(axis=1, initial=0)
    large = reach >= _EXACT
    found = np.empty((len(anchors), len(points)), np.int64)
    found[:, ~large] = anchors @ points[~large].T
    if large.any():
        whole = [[int(x) for x in row] for row in anchors]
        for j in np.flatnonzero(large):
            point = [int(x) for x in points[j]]
            sums = (sum(a * b for a, b in zip(row, point)) for row in whole)
            found[:, j] = [max(1 - _SIGN, min(_SIGN - 1, s)) for s in sums]
    return found


def _blocks(batches: Iterable[pa.RecordBatch], anchors: _Vectors) -> Iterator[tuple[_Vectors, np.ndarray]]:
    """Vectors with their scores against all anchors, a bounded number at a time."""
    size = max(1, _CELLS // max(1, len(anchors.ids)))
    for batch in batches:
        for at in range(0, batch.num_rows, size):
            rows = _Vectors.of(batch.slice(at, size), anchors.points.shape[1])
            yield rows, _scores(anchors.points, rows.points)


def _positives(vectors: DataFrame, anchors: _Vectors, limits: Limits) -> DataFrame:
    """anchor, score, id: the nearest other vectors of each anchor's label."""
    sent = vectors.sparkSession.sparkContext.broadcast(tuple(anchors))

    def run(batches):
        anchors = _Vectors(*sent.value)
        nearest = Best(len(anchors.ids), limits.positives)
        for rows, scores in _blocks(batches, anchors):
            for label in np.unique(anchors.labels):
                same = np.flatnonzero(rows.labels == label)
                for i in np.flatnonzero(anchors.labels == label) if len(same) else ():
                    other = same[rows.ids[same] != anchors.ids[i]]
                    nearest.add(i, scores[i, other], rows.ids[other])
        yield _batch(nearest.rows(anchors.ids))

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    return (
        vectors.mapInArrow(run, _PAIR)
        .withColumn("n", F.row_number().over(best))
        .where(F.col("n") <= limits.positives)
        .drop("n")
    )


def _batch(columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "score", "id"])


def _negatives(vectors: DataFrame, anchors: _Vectors, windows: np.ndarray, limits: Limits) -> DataFrame:
    """anchor, score, id: in each task, the highest negatives of each window (anchor's place, positive's score)."""
    sent = vectors.sparkSession.sparkContext.broadcast((tuple(anchors), windows))

    def run(batches):
        anchors, windows = _Vectors(*sent.value[0]), sent.value[1]
        nearest = Best(len(windows), limits.negatives)
        for rows, scores in _blocks(batches, anchors):
            for slot, (i, positive) in enumerate(windows.tolist()):
                low, high = _bounds(positive, limits)
                inside = np.flatnonzero((scores[i] >= low) & (scores[i] <= high))
                if len(inside):
                    inside = inside[rows.labels[inside] != anchors.labels[i]]
                    nearest.add(slot, scores[i, inside], rows.ids[inside])
        yield _batch(nearest.rows(anchors.ids[windows[:, 0]]))

    return vectors.mapInArrow(run, _PAIR)


def _bounds(positive: int, limits: Limits) -> tuple[int, int]:
    """Least and greatest whole score s with least * positive <= 100 * s <= most * positive."""
    clip = lambda x: max(-_SIGN, min(_SIGN - 1, x))
    return clip(-(-limits.least * positive // 100)), clip(limits.most * positive // 100)


def _key(anchor: int, score: int, other: int, positive: bool) -> bytes:
    """Sorts by anchor, then by descending score, then by id; positives come before negatives of the same score."""
    return _KEY.pack(anchor + _SIGN, _SIGN - 1 - score, not positive, other + _SIGN)


def _streamed(keys: Iterable[tuple[bytes, None]], limits: Limits) -> Iterator[tuple]:
    """Result rows from sorted keys; only the open windows of one anchor are held."""
    current, before, windows = None, None, []
    for key, _ in keys:
        if key == before:
            continue
        before = key
        anchor, score, negative, other = _KEY.unpack(key)
        anchor, score, other = anchor - _SIGN, _SIGN - 1 - score, other - _SIGN
        if anchor != current:
            current, windows = anchor, []
        if not negative:
            windows.append([other, score, *_bounds(score, limits), 0])
            continue
        for window in windows:
            positive_id, positive, low, high, taken = window
            if low <= score <= high and taken < limits.negatives:
                window[4] += 1
                yield anchor, positive_id, taken + 1, other, positive, score


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, label: Column | None = None, limits: Limits = Limits(), parts: int | None = None
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has vec_id, embedding and label; ``is_anchor``, a condition on vec_id, picks the
    anchors, and ``label`` may replace the label.  :func:`usable` states which rows take part and what
    repeated ids give.  Equal scores go by the smaller id.  A shorter vector counts as filled up with
    zeros, and scores beyond 64 bits count as the greatest or least such number.  An anchor without positives or negatives, and an empty table, give no rows.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    rows = stored(usable(vectors, label), "vectors")
    width = rows.agg(F.max(F.size("point"))).first()[0] or 0
    rows = rows.coalesce(spark.sparkContext.defaultParallelism)  # each task returns its best once per block
    chosen = rows.where(is_anchor)
    blocks = -(-chosen.count() // ANCHOR_BLOCK)
    pairs = spark.createDataFrame([], f"{_PAIR}, positive boolean")
    for at in range(blocks):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == at).orderBy("vec_id").toArrow().combine_chunks()
        for batch in block.to_batches():
            anchors = _Vectors.of(batch, width)
            positives = _positives(rows, anchors, limits).toArrow()
            places = np.searchsorted(anchors.ids, np.asarray(positives["anchor"]))
            windows = np.stack([places, np.asarray(positives["score"])], axis=1)
            pairs = pairs.unionByName(spark.createDataFrame(positives).withColumn("positive", F.lit(True)))
            negatives = _negatives(rows, anchors, windows, limits)
            pairs = pairs.unionByName(negatives.withColumn("positive", F.lit(False)))
    keys = pairs.rdd.map(lambda pair: (_key(*pair), None))
    ordered = keys.repartitionAndSortWithinPartitions(
        parts or int(spark.conf.get("spark.sql.shuffle.partitions")), lambda key: zlib.crc32(key[:8])
    )
    return spark.createDataFrame(ordered.mapPartitions(lambda found: _streamed(found, limits)), RESULT)


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    A seventh of the labels is moved to the next of the ten classes first, as if mislabelled, so the
    result shows how mining copes with label noise.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, label)
