"""Data-quality violation counts maintained while the four raw tables arrive as streams.

Nothing but aggregates is kept.  Each micro-batch stores, in a folder of its own (so a replay
overwrites itself):

* ``rule_counts`` - per (table, check) the violations of every row-level rule in the batch;
* ``key_counts``  - per key column (the three primary keys and the three foreign keys) the
  batch's rows per key value, NULL included.

The seventeen-row report is derived from all batches when it is read: row rules are sums; uniqueness is
rows minus distinct values of the summed key counts; a foreign-key violation counts child rows
whose key value matches no parent key that has arrived so far (null-safe), so a child that
arrives before its parent stops counting once the parent is in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.operators import quality as q
from shoplytics.schemas import RAW_SCHEMAS
from shoplytics.streaming.incremental import stream_source

KIND = "_table"
BATCH = "_batch"
RULE_COUNTS = T.StructType(
    [T.StructField("table", T.StringType()), T.StructField("check", T.StringType()),
     T.StructField("violations", T.LongType()), T.StructField(BATCH, T.LongType())]
)
KEY_COUNTS = T.StructType(
    [T.StructField("key_column", T.StringType()), T.StructField("key_value", T.StringType()),
     T.StructField("n", T.LongType()), T.StructField(BATCH, T.LongType())]
)


def raw_arrivals(spark: SparkSession, paths: dict[str, str], files_per_batch: int | None = None) -> DataFrame:
    """The four raw tables as one stream, each row tagged with its table name."""
    out = None
    for name, schema in RAW_SCHEMAS.items():
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        part = reader.parquet(stream_source(paths[name])).withColumn(KIND, F.lit(name))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


def _key_columns(rules: list[q.Rule]) -> list[tuple[str, str]]:
    cols = []
    for r in rules:
        if r.kind == "unique":
            cols.append((r.table, r.column))
        if r.kind == "references":
            cols.append((r.table, r.column))
            cols.append(r.parent)
    return list(dict.fromkeys(cols))


class StreamingQualityCounts:
    def __init__(self, spark: SparkSession, state_dir: str, rules: list[q.Rule] | None = None):
        self.spark = spark
        self.rules = rules if rules is not None else q.default_rules()
        self.state = state_dir.rstrip("/")
        self.rule_counts = f"{self.state}/rule_counts"
        self.key_counts = f"{self.state}/key_counts"
        self.checkpoint = f"{self.state}/checkpoint"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rule_parts, key_parts = [], []
        for name, schema in RAW_SCHEMAS.items():
            rows = batch.where(F.col(KIND) == name).select(*schema.fieldNames())
            row_rules = [r for r in self.rules if r.table == name and r.kind in ("not_null", "satisfies")]
            if row_rules:
                counts = rows.agg(*[F.count_if(q._row_failure(r)).alias(r.check) for r in row_rules])
                rule_parts.append(
                    counts.unpivot([], [r.check for r in row_rules], "check", "violations").select(
                        F.lit(name).alias("table"), "check", F.col("violations").cast("long").alias("violations")
                    )
                )
            for table, col in _key_columns(self.rules):
                if table == name:
                    key_parts.append(
                        rows.groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("n")).select(
                            F.lit(f"{table}.{col}").alias("key_column"), "key_value", "n"
                        )
                    )
        # Each batch has its own folder, so writing it neither sorts its rows nor touches other batches.
        for parts, path in ((rule_parts, self.rule_counts), (key_parts, self.key_counts)):
            reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")

    def _key_violations(self, rules: list[q.Rule]) -> DataFrame:
        """table, check, violations of the rules on keys.

        One grouping by key value puts the rows of every key column side by side, so that children meet
        their parents without a join, and no key column is read or sorted once per rule.
        """
        names = {key: f"_n{i}" for i, key in enumerate(_key_columns(rules))}
        counts = self.spark.read.schema(KEY_COUNTS).parquet(self.key_counts)
        rows = [
            F.sum(F.when(F.col("key_column") == f"{table}.{column}", F.col("n"))).alias(name)
            for (table, column), name in names.items()
        ]
        per_value = counts.groupBy("key_value").agg(*rows)

        def violations(r: q.Rule) -> Column:
            own = F.col(names[r.table, r.column])
            return F.sum(own - 1 if r.kind == "unique" else F.when(F.col(names[r.parent]).isNull(), own))

        found = per_value.agg(*(violations(r).alias(f"_v{i}") for i, r in enumerate(rules)))
        each = (F.struct(F.lit(r.table).alias("table"), F.lit(r.check).alias("check"), F.col(f"_v{i}").alias("violations"))
                for i, r in enumerate(rules))
        return found.select(F.inline(F.array(*each)))

    def report(self) -> DataFrame:
        """table, check, passed, violations over every batch stored so far, in report order."""
        rule_counts = self.spark.read.schema(RULE_COUNTS).parquet(self.rule_counts)
        parts = [rule_counts.groupBy("table", "check").agg(F.sum("violations").alias("violations"))]
        key_rules = [r for r in self.rules if r.kind in ("unique", "references")]
        if key_rules:
            parts.append(self._key_violations(key_rules))
        found = reduce(DataFrame.unionByName, parts)
        # The seventeen (table, check) names: a fixed, rule-sized frame.
        names = self.spark.createDataFrame(
            [(i, r.table, r.check) for i, r in enumerate(self.rules)], "_order int, table string, check string"
        )
        return (
            names.join(found, ["table", "check"], "left")
            .select(
                "_order",
                "table",
                "check",
                F.coalesce("violations", F.lit(0)).cast("long").alias("violations"),
            )
            .select("_order", "table", "check", (F.col("violations") == 0).alias("passed"), "violations")
            .orderBy("_order")
            .drop("_order")
        )

    def run(self, paths: dict[str, str], files_per_batch: int | None = None) -> None:
        """Count everything available now (resuming from the checkpoint), then stop."""
        for schema, path in ((RULE_COUNTS, self.rule_counts), (KEY_COUNTS, self.key_counts)):
            self.spark.createDataFrame([], schema).write.mode("append").partitionBy(BATCH).parquet(path)
        query = (
            raw_arrivals(self.spark, paths, files_per_batch)
            .writeStream.foreachBatch(self.handle)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
