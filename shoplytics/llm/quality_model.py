"""A quality score by nearest neighbours in a latent-semantic space.

A bounded sample of labelled texts gives the weights and the latent space: term counts, weighted
by rarity, reduced by a singular value decomposition.  Its vectors go to every task.  Each text
is placed in the same space, its cosine to every labelled vector is computed exactly in blocks,
and its nearest neighbours vote with their similarity.

The terms describe how a text is written: pairs of neighbouring character classes, hashed words,
and words that repeat the one before.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.corpus import read_table
from shoplytics.llm.textbytes import NOT_BLANK, Texts, row_counts, text_slices, tokens

#: One class each for small letters, capitals, digits and non-ASCII; other ASCII bytes hash to 28.
_CLASS = np.array([b % 28 + 4 for b in range(128)] + [3] * 128)
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A] = 0, 1, 2
_CLASSES, _WORDS = 32, 512
_TERMS = _CLASSES**2 + _WORDS + 1


def term_counts(texts: Texts) -> np.ndarray:
    """Counts of all terms, one row per text, on a logarithmic scale relative to its length."""
    n, data = texts.count, texts.data
    classes = _CLASS[data]
    rows = np.repeat(np.arange(n), np.diff(texts.bounds))
    inside = rows[1:] == rows[:-1]
    pairs = np.bincount(
        (rows[:-1] * _CLASSES**2 + classes[:-1] * _CLASSES + classes[1:])[inside], minlength=n * _CLASSES**2
    ).reshape(n, -1)
    words = tokens(texts, NOT_BLANK, lower=True)
    hashed = np.bincount(
        words.row * _WORDS + (words.hash % np.uint64(_WORDS)).astype(np.int64), minlength=n * _WORDS
    ).reshape(n, -1)
    again = (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1])
    counts = np.concatenate([pairs, hashed, row_counts(words.row[1:][again], n)[:, None]], axis=1)
    scale = np.maximum(row_counts(words.row, n), 1)[:, None]
    return np.log1p(100.0 * counts / scale).astype(np.float32)


class NeighbourModel(NamedTuple):
    """Term weights, the latent axes, and the labelled unit vectors with their labels."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, rank: int) -> NeighbourModel:
        seen = (counts > 0).sum(axis=0)
        weights = np.log((1 + len(counts)) / (1 + seen)).astype(np.float32) + 1
        weighted = counts * weights
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        axes = np.ascontiguousarray(axes[:, -rank:])
        return cls(weights, axes, _unit(weighted @ axes), labels.astype(np.float32))

    def scores(self, counts: np.ndarray, neighbours: int, block: int = 512) -> np.ndarray:
        """The share of the nearest labelled vectors' votes that is for label 1.

        A vote counts by its similarity, and against the frequency of its label in the sample.
        """
        share = self.labels.mean() if len(self.labels) else 0.5
        weight = np.where(self.labels > 0, 1 / max(share, 1e-6), 1 / max(1 - share, 1e-6))
        points = _unit((counts * self.weights) @ self.axes)
        out = np.zeros(len(points))
        k = min(neighbours, len(self.labels))
        for at in range(0, len(points) if k else 0, block):
            cosine = points[at : at + block] @ self.vectors.T
            near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosine, near, axis=1), 0) ** 2 * weight[near]
            total = votes.sum(axis=1)
            out[at : at + block] = np.where(total > 0, (votes * self.labels[near]).sum(axis=1) / np.maximum(total, 1e-12), 0)
        return out.clip(0, 1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, label: str, sample: int = 4096, rank: int = 48
) -> NeighbourModel:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and the 0/1 column ``label``.  Null labels and documents without text are
    left out; an id with several labels counts as 1 if any of them is.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def run(batches):
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                counts = term_counts(texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, texts.count),
                        pa.array([row.tobytes() for row in counts], pa.binary()),
                    ],
                    ["label", "counts"],
                )

    labelled = docs.select("doc_id", "text").where("text != ''").join(F.broadcast(chosen), "doc_id")
    found = labelled.dropDuplicates(["doc_id"]).select("label", "text").mapInArrow(run, "label int, counts binary").toArrow()
    counts = np.frombuffer(b"".join(found["counts"].to_pylist()), np.float32).reshape(-1, _TERMS)
    return NeighbourModel.fit(counts, found["label"].to_numpy(), rank)


def score(docs: DataFrame, model: NeighbourModel, neighbours: int = 15) -> DataFrame:
    """doc_id and ``score``, 0 to 1, for every row of ``docs``; null and empty texts score 0.

    A text is scored by its content alone.  Repeated rows are each returned.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches):
        fitted = NeighbourModel(*sent.value)
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                scores = fitted.scores(term_counts(texts), neighbours)
                scores[np.diff(texts.bounds) == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, texts.count), pa.array(scores)], ["doc_id", "score"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def held_out():
    """Whether a document's label is kept for measuring the model: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; at 0.3 or more it is predicted to be good."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return score(docs, fit_neighbours(docs, labels, "quality")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
