"""Reference SQL (DuckDB dialect) stating what warehouse queries return; tests compare both.

The raw tables are visible as views named customers, products, shop_orders and order_items.  Statements
about served rows read the tables of a built warehouse, whose own rows are tested on worked examples.
Ties among repeated ids are broken by the remaining columns, as the key assignment does.
"""

DIM_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS LAST, full_name NULLS LAST, email NULLS LAST,
           city NULLS LAST, state NULLS LAST, signup_date NULLS LAST) AS BIGINT) AS customer_key, *
FROM customers
"""
DIM_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS LAST, product_name NULLS LAST, category NULLS LAST,
           unit_price NULLS LAST, unit_cost NULLS LAST) AS BIGINT) AS product_key, *
FROM products
"""
DIM_DATES_SQL = """
SELECT CAST(d AS TIMESTAMP) AS full_date, CAST(d AS DATE) AS date_key,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
       strftime(d, '%Y-%m') AS year_month
FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM shop_orders) b,
     LATERAL (SELECT unnest(generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY)) AS d)
WHERE b.lo IS NOT NULL
"""
ORDER_DATE_BOUNDS_SQL = """
SELECT (SELECT min(order_date) FROM shop_orders) AS raw_first,
       (SELECT max(order_date) FROM shop_orders) AS raw_last,
       (SELECT min(order_date) FROM orders_enriched) AS served_first,
       (SELECT max(order_date) FROM orders_enriched) AS served_last
"""
DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM items_enriched WHERE category IS NOT NULL ORDER BY category"
WAREHOUSE_AUDIT_SQL = """
SELECT (SELECT CAST(count(*) AS BIGINT) FROM fact_orders WHERE revenue IS NULL) AS null_revenue_orders,
       (SELECT CAST(sum(revenue) AS DECIMAL(38,6)) FROM fact_orders WHERE status <> 'Cancelled') AS non_cancelled_revenue,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_order_items f
          LEFT JOIN dim_products p ON p.product_key = f.product_key WHERE p.product_key IS NULL) AS orphan_product_lines
"""
