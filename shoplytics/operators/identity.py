"""Customer identity clusters: connected components of customer ids linked by shared emails.

Each id is linked to the least id that shares its email, so no pairs of ids are listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.operators.components import connected_components


def normalized_email(col: str = "email"):
    """Email as matched for identity: blanks trimmed, lower case; empty means no email."""
    e = F.lower(F.trim(F.col(col)))
    return F.when(e != "", e)


def identity_clusters(customers: DataFrame) -> DataFrame:
    """customer_id, cluster_id (least id of its component), cluster_size, per distinct non-null id."""
    known = customers.where(F.col("customer_id").isNotNull())
    emails = known.select("customer_id", normalized_email().alias("email")).where(F.col("email").isNotNull())
    least = emails.groupBy("email").agg(F.min("customer_id").alias("_least"))
    linked = connected_components(emails.join(least, "email"), "customer_id", "_least")
    labels = (
        known.select("customer_id")
        .distinct()
        .join(linked.withColumnRenamed("node", "customer_id"), "customer_id", "left")
        .select("customer_id", F.coalesce("component", "customer_id").alias("cluster_id"))
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", "cluster_size")
