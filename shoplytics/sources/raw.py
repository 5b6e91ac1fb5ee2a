"""Reading and writing the four raw shop extracts.

Columns are always matched by name and parsed to the declared schema, so a file whose columns
arrive in another order, or with extra columns, still yields the rows the checks expect.
Unparseable values become NULL (and then fail their quality rule) instead of dropping rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplytics.schemas import RAW_SCHEMAS, RawTables
from shoplytics.sources.csv_records import read_headed_csv

# Options that make CSV text survive a write and a read exactly: doubled quotes inside
# quoted fields, every field quoted (so commas, CR/LF and padding blanks are kept), no
# whitespace trimming, and only an empty unquoted field meaning NULL.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    # Quoted text is several times as large as the tables.  One task reads a compressed file, so files stay small.
    "compression": "gzip",
    "maxRecordsPerFile": "1000000",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, parsing each to its declared type (bad values -> NULL)."""
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] == field.dataType:
            cols.append(F.col(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw extract stored as Parquet at ``{tables_dir}/{name}.parquet``."""
    return conform(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), RAW_SCHEMAS[name])


def read_raw(spark: SparkSession, tables_dir: str) -> RawTables:
    """Read the four raw extracts stored as Parquet under ``tables_dir``."""
    return RawTables(
        customers=read_raw_table(spark, tables_dir, "customers"),
        products=read_raw_table(spark, tables_dir, "products"),
        orders=read_raw_table(spark, tables_dir, "shop_orders"),
        items=read_raw_table(spark, tables_dir, "order_items"),
    )


def write_raw_csv(raw: RawTables, out_dir: str) -> dict[str, str]:
    """Write each raw table as a folder of gzipped CSV files with headers, ``{out_dir}/{name}``, overwriting; returns the paths."""
    paths = {}
    for name, df in raw.by_name().items():
        path = f"{out_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
        paths[name] = path
    return paths


def read_raw_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV folder by header name, then parse every column to the declared type.

    Every column is first read as text, so a value that does not parse becomes NULL for that
    column only, and the row is kept.  Quoted fields may hold line breaks.
    """
    return conform(read_headed_csv(spark, path, CSV_READ_OPTIONS), RAW_SCHEMAS[name])


def read_raw_csv(spark: SparkSession, csv_dir: str) -> RawTables:
    """Read the four CSV folders written by :func:`write_raw_csv`."""
    base = csv_dir.rstrip("/")
    return RawTables(
        customers=read_raw_csv_table(spark, f"{base}/customers", "customers"),
        products=read_raw_csv_table(spark, f"{base}/products", "products"),
        orders=read_raw_csv_table(spark, f"{base}/shop_orders", "shop_orders"),
        items=read_raw_csv_table(spark, f"{base}/order_items", "order_items"),
    )
