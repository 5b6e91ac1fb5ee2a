"""Loading extracts of which some rows are bad: set those aside, and build from the rest.

The tables are screened from parents to children.  A row that breaks a rule is rejected, and so is
every row that refers to it, because foreign keys are looked up among accepted rows only.  Of several
good rows under one id, the one read last stays.  What is accepted therefore passes every check.

Each table's verdicts are written in one pass, with a folder per outcome::

    {root}/{table}/outcome=accepted/    the rows that the warehouse is built from
    {root}/{table}/outcome=rejected/    with the rules they break in ``failed``
    {root}/{table}/outcome=surplus/     good rows whose id another row holds
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.operators import quality as q
from shoplytics.operators.load import build_warehouse, check_gate
from shoplytics.schemas import RAW_SCHEMAS, RawTables
from shoplytics.session import COMPACT, scratch_path

OUTCOMES = ("accepted", "rejected", "surplus")
_ROW = "_row"


def _repeated_keys(good: DataFrame, key: str) -> DataFrame:
    """Ids that more than one good row holds, with the number of the row that stays.

    Few ids repeat, so this is small; a hot id is counted within each task first.
    """
    rows = good.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"), F.max(_ROW).alias("_stays"))
    return rows.where(F.col("_copies") > 1).select(key, "_stays")


def _judged(table: DataFrame, name: str, rules: list[q.Rule], parents: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``failed`` and ``outcome``."""
    marked = q.with_failed_rules(table, q.row_rules(rules, name), parents)
    good = F.size("failed") == 0
    outcome = F.when(~good, "rejected")
    for unique in (r for r in rules if r.table == name and r.kind == "unique"):
        marked = marked.join(_repeated_keys(marked.where(good), unique.column), unique.column, "left")
        outcome = outcome.when(F.col(_ROW) != F.col("_stays"), "surplus")
    return marked.select(*RAW_SCHEMAS[name].names, "failed", outcome.otherwise("accepted").alias("outcome"))


def screen_tables(raw: RawTables, root: str, rules: list[q.Rule] | None = None) -> dict[str, DataFrame]:
    """Judge every row, write the verdicts below ``root``, and return them by table as written.

    Tables with unique ids are read twice, so their rows are staged first, with a number each: both steps
    then read the same rows even when new files arrive meanwhile.  Others are judged as they are read.
    """
    rules = rules if rules is not None else q.default_rules()
    spark = raw.customers.sparkSession
    staged_root = scratch_path(spark, "staged")
    screened, parents = {}, {}
    for name, table in raw.by_name().items():  # parents come before their children
        if any(r.table == name and r.kind == "unique" for r in rules):
            staged = f"{staged_root}/{name}"
            table.withColumn(_ROW, F.monotonically_increasing_id()).write.options(**COMPACT).parquet(staged)
            table = spark.read.parquet(staged)
        judged = _judged(table, name, rules, parents)
        judged.write.mode("overwrite").options(**COMPACT).partitionBy("outcome").parquet(f"{root.rstrip('/')}/{name}")
        screened[name] = _read_screened(spark, root, name)
        parents[name] = screened[name].where("outcome = 'accepted'")
    return screened


def _read_screened(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in RAW_SCHEMAS[name])}, failed array<string>, outcome string"
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}")


def accepted_tables(screened: dict[str, DataFrame]) -> RawTables:
    """The accepted rows as raw tables."""
    kept = {name: df.where("outcome = 'accepted'").select(*RAW_SCHEMAS[name].names) for name, df in screened.items()}
    return RawTables(kept["customers"], kept["products"], kept["shop_orders"], kept["order_items"])


def outcome_counts(screened: dict[str, DataFrame]) -> DataFrame:
    """table_name, outcome, rows: every table with every outcome, 0 included."""
    parts = [
        df.agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
        .unpivot([], list(OUTCOMES), "outcome", "rows")
        .select(F.lit(name).alias("table_name"), "outcome", "rows")
        for name, df in screened.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_with_rejects(raw: RawTables, warehouse_root: str, screened_root: str, rules: list[q.Rule] | None = None) -> DataFrame:
    """Screen the tables, check what is accepted, and build the warehouse from it.

    Returns table_name, outcome, rows: what became of the raw rows, and the rows written to each
    warehouse table.  Should an accepted row still break a rule, the job fails before it writes a
    warehouse table.
    """
    screened = screen_tables(raw, screened_root, rules)
    accepted = accepted_tables(screened)
    check_gate(accepted, rules)
    written = build_warehouse(accepted, warehouse_root)
    return outcome_counts(screened).unionByName(
        written.select("table_name", F.lit("written").alias("outcome"), F.col("row_count").alias("rows"))
    )
