"""Stable shards by jump consistent hashing.

A key walks through growing shard numbers in random jumps that depend on the key alone.  Its
shard is the last number reached below the shard count.  One more shard therefore takes the
keys that jump exactly onto it, its even share, and no other key moves.  There is no ring table
to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.corpus import read_table
from shoplytics.llm.numbering import numbered


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards`` - 1 of a key of any type; all null keys share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def jump(at: Column, step: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, step), 11) + 1) / F.lit(float(2**53))
        beyond = F.least(F.floor((at["next"] + 1) / uniform), F.lit(shards).cast("long"))
        return F.when(at["next"] >= shards, at).otherwise(
            F.struct(at["next"].alias("shard"), beyond.alias("next"))
        )

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's gapless number from 0 within its shard.

    Only the key and the shard count decide the shard, so repeated and null keys stay together.
    Columns that already have these names are replaced.
    """
    return numbered(rows.withColumn("shard", jump_shard(F.col(key), shards)), "shard", "slot")


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write ``rows`` as Parquet under ``path``, one folder ``shard=N`` per shard."""
    rows.withColumn("shard", jump_shard(F.col(key), shards)).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 40 shards, with its size, checksum and shard after one more is added.

    The size is the UTF-8 length plus 16 bytes for the record; a null text counts as empty.
    """
    shards = 40
    text = F.coalesce("text", F.lit(""))
    slim = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return assign_shards(slim, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
