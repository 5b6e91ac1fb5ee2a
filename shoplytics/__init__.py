"""shoplytics: validated star-schema loading and sales analytics for an online shop, on Spark.

The library reads four raw shop extracts (customers, products, order headers, order lines),
checks them against declarative data-quality rules, builds a Parquet star schema, and answers
dashboard questions (monthly KPIs, category and payment mix, top products, signup-cohort
retention) as lazy Spark DataFrames.  Every operator is a DataFrame -> DataFrame function, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the shuffles.

Layout:
    sources/    reading and writing raw extracts and the warehouse
    functions/  column expressions shared by the operators
    operators/  the relational building blocks (keys, warehouse, quality, analytics, ...)
    plans/      ready-to-run jobs of (spark, tables_dir) that compose the operators
    streaming/  Structured Streaming and incremental maintenance jobs
"""

from shoplytics.schemas import RawTables, Warehouse

__all__ = ["RawTables", "Warehouse"]
