"""Session helpers: a local session for tests and tools, and the shared scratch folder.

Jobs that need to cut lineage or write intermediate tables use the folder named by the
cluster in ``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a
private temporary folder, so nothing machine-local is ever used on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "shoplytics", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the tests and tools expect (UI off, AQE on, UTC)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoplytics-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
        "(HDFS, S3, ...) before running jobs that materialise intermediate results"
    )


#: For tables of exact decimals and ids, which other codecs of Parquet leave much larger.
COMPACT = {"compression": "zstd"}


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one run's outputs."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/shoplytics/{purpose}-{uuid.uuid4().hex[:12]}"


def dealt(df: DataFrame, rows: int, *columns: str) -> DataFrame:
    """``df`` exchanged by ``columns`` before it is grouped by them; ``rows`` is about its size.

    Where most groups have one row, Spark's grouping ahead of an exchange shrinks nothing, yet holds a whole
    input split in memory.  Here, each task groups a share of bounded size instead.
    """
    # Up to 200 parts, Spark exchanges rows without holding them.
    most = max(200, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(min(most, 1 + rows // 250_000), *columns)


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder, in far less space than a checkpoint takes."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.options(**COMPACT).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
