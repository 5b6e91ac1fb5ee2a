"""Reference SQL (DuckDB dialect) stating what the report queries return; tests compare both.

fact_orders is the table of a built warehouse.
"""

REVENUE_RECONCILIATION_SQL = """
WITH lines AS (
    SELECT (quantity * unit_price * (1 - discount))::DECIMAL(38,6) AS revenue,
           EXISTS (FROM products p WHERE p.product_id = i.product_id) AS product,
           EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id) AS placed,
           EXISTS (FROM shop_orders o JOIN customers c USING (customer_id) WHERE o.order_id = i.order_id) AS bought
    FROM order_items i
), stages AS (
    SELECT 1 AS step, 'raw' AS stage, 1 AS n, revenue FROM lines
    UNION ALL SELECT 2, 'known_product', 1, revenue FROM lines WHERE product
    UNION ALL SELECT 3, 'known_order', 1, revenue FROM lines WHERE product AND placed
    UNION ALL SELECT 4, 'known_customer', 1, revenue FROM lines WHERE product AND bought
    UNION ALL SELECT 5, 'order_fact', item_count, revenue FROM fact_orders
    UNION ALL SELECT 6, 'monthly_mart', item_count, revenue FROM fact_orders WHERE date_key IS NOT NULL AND status <> 'Cancelled'
)
SELECT step::INTEGER, stage, sum(n)::BIGINT AS lines, coalesce(sum(revenue), 0)::DECIMAL(38,6) AS revenue
FROM stages GROUP BY ALL
"""
