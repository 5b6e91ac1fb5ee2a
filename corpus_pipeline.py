"""From raw documents to training batches, one stored table per stage.

Each stage takes (spark, docs, tables_dir) and works on all rows its predecessor kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import decontamination, jaccard_join, line_dedup, packing, quality_rules
from shoplytics.llm.corpus import read_table, stored
from shoplytics.llm.token_counts import default_vocabulary


def on_texts(stage: Callable) -> Callable:
    """Let a stage see ids, texts and sources only, so that no other column clashes with one it adds."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        own = ("doc_id", "text", "source")
        others = F.struct(F.lit(True), *(c for c in docs.columns if c not in own)).alias("others")
        kept = stage(spark, docs.select(*own, others), tables_dir)
        return kept.select(*(c if c in own else F.col("others")[c].alias(c) for c in docs.columns))

    return run


@on_texts
def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return quality_rules.judged(docs).where("kept").select(*docs.columns)


@on_texts
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occurred before; a document with nothing left goes."""
    cut = line_dedup.remove_repeated_runs(docs)
    emptied = (F.col("removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


@on_texts
def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.keep_one_per_group(docs)


@on_texts
def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's length in tokens and its place in a training batch."""
    return packing.pack_by_tokens(docs, default_vocabulary())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", keep_one_near_duplicate),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
