"""The newest row of every key, kept as a written table while batches of rows arrive.

Layout below the table's folder::

    batches/_batch=7/   the newest row of each key that batch 7 brought
    merged/7/           one row per key, after batch 7
    merges/             which merged tables are finished

A batch writes only what it brings, into its own folder, so writing it again after a stop changes
nothing.  Now and then the batches are merged into a new table; the last one is never touched, so a
merge that stops part way loses nothing.  Earlier merged tables and the batches that went into them
can be deleted by hand while no batch is unfinished.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "_batch"


class CurrentRows:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str, newest_by: str = BATCH,
                 merge_every: int = 50):
        """``newest_by`` is the column whose greatest value decides (equal ones: the greatest row).

        ``merge_every`` batches are merged at a time: each costs a pass over the table, and readers
        meet at most that many unmerged batches.
        """
        self.spark = spark
        self.columns = schema.fieldNames()
        self.schema = T.StructType(schema.fields + [T.StructField(BATCH, T.LongType())])
        self.key, self.newest_by, self.merge_every = key, newest_by, merge_every
        self.batches, self.merged, self.merges = (f"{path.rstrip('/')}/{name}" for name in ("batches", "merged", "merges"))
        # Readable before any batch.
        spark.createDataFrame([], self.schema).write.mode("append").partitionBy(BATCH).parquet(self.batches)
        spark.createDataFrame([], "batch long").write.mode("append").parquet(self.merges)

    def _row(self) -> Column:
        """What a row holds besides its key; the greatest of these is the newest."""
        return F.struct(self.newest_by, *(c for c in self.schema.fieldNames() if c not in (self.key, self.newest_by)))

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest = rows.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.max(self._row()).alias("_row"))
        return newest.select(self.key, "_row.*").select(*self.schema.fieldNames())

    def _last_merge(self, before_batch: int | None = None) -> int | None:
        merges = self.spark.read.schema("batch long").parquet(self.merges)
        if before_batch is not None:
            merges = merges.where(F.col("batch") < before_batch)
        return merges.agg(F.max("batch")).first()[0]

    def _rows(self, before_batch: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        last_merge = self._last_merge(before_batch)
        rows = self.spark.read.schema(self.schema).parquet(self.batches)
        if before_batch is not None:
            rows = rows.where(F.col(BATCH) < before_batch)
        if last_merge is not None:
            merged = self.spark.read.schema(self.schema).parquet(f"{self.merged}/{last_merge}")
            rows = merged.unionByName(rows.where(F.col(BATCH) > last_merge))
        if keys is not None:
            rows = rows.join(keys, self.key, "left_semi")
        # The merged table, or the first batch, has one row per key as long as nothing came after it.
        alone = before_batch is not None and before_batch <= (1 if last_merge is None else last_merge + 1)
        return rows if alone else self._newest(rows)

    def put(self, rows: DataFrame, batch_id: int, one_per_key: bool = False) -> None:
        """Add the rows of a batch; rows without a key are left out.

        ``one_per_key`` says that no key comes twice, so that the rows need no grouping.
        """
        newest = rows.select(*self.columns, F.lit(batch_id).cast("long").alias(BATCH))
        newest = newest.where(F.col(self.key).isNotNull()) if one_per_key else self._newest(newest)
        newest.drop(BATCH).write.mode("overwrite").parquet(f"{self.batches}/{BATCH}={batch_id}")
        if (batch_id + 1) % self.merge_every == 0:
            self.merge()

    def merge(self) -> None:
        """Write one row per key as a new table, unless no batch came since the last one."""
        last_merge = self._last_merge()
        newest_batch = self.spark.read.schema(self.schema).parquet(self.batches).agg(F.max(BATCH)).first()[0]
        if newest_batch is None or (last_merge is not None and newest_batch <= last_merge):
            return
        self._rows(newest_batch + 1).write.mode("overwrite").parquet(f"{self.merged}/{newest_batch}")
        self.spark.createDataFrame([(newest_batch,)], "batch long").coalesce(1).write.mode("append").parquet(self.merges)

    def replaced(self, batch_id: int) -> DataFrame:
        """key, before, after: for each key of a batch, what its row held before the batch and holds since."""
        batch = self.spark.read.schema(self.schema).parquet(self.batches).where(F.col(BATCH) == batch_id)
        before = self._rows(batch_id, batch.select(self.key)).select(self.key, self._row().alias("before"))
        both = batch.select(self.key, self._row().alias("came")).join(before, self.key, "left")
        return both.select(self.key, "before", F.greatest("before", "came").alias("after"))

    def read(self, before_batch: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """One row per key: the last merged table with the batches since then.

        ``before_batch`` gives the table as it was before that batch, ``keys`` only the rows of its keys.
        """
        return self._rows(before_batch, keys).select(*self.columns)
