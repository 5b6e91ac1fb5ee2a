"""Exact round trip of the raw tables through headed CSV extracts, measured as multisets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.schemas import RawTables
from shoplytics.session import dealt
from shoplytics.sources.raw import read_raw_csv, write_raw_csv


def _blank_as_null(df: DataFrame) -> DataFrame:
    """An empty string and NULL are the same value in a CSV field."""
    return df.select(
        *[
            F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def csv_roundtrip(raw: RawTables, csv_dir: str) -> DataFrame:
    """Write each table as CSV under ``csv_dir``, read it back by header, and count what survived.

    rows_matched is the size of the multiset intersection of the written and the read rows: of each
    distinct row (NULL equals NULL), as many copies as both sides have.
    """
    write_raw_csv(raw, csv_dir)
    back = read_raw_csv(raw.customers.sparkSession, csv_dir).by_name()
    out = None
    for name, written in raw.by_name().items():
        sides = _blank_as_null(written).withColumn("_back", F.lit(False)).unionByName(
            _blank_as_null(back[name]).withColumn("_back", F.lit(True))
        )
        copies = dealt(sides, 2 * written.count(), *written.columns).groupBy(*written.columns).agg(
            F.count_if(~F.col("_back")).alias("_written"), F.count_if("_back").alias("_read")
        )
        totals = {"rows_written": F.col("_written"), "rows_read": F.col("_read"), "rows_matched": F.least("_written", "_read")}
        part = copies.agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(c) for c, n in totals.items()))
        part = part.select(F.lit(name).alias("table_name"), *totals)
        out = part if out is None else out.unionByName(part)
    return out
