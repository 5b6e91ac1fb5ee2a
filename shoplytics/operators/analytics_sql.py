"""Reference SQL (DuckDB dialect) stating what the dashboard panels and cohort queries return
under the default filter (all served dates, statuses Delivered and Returned, all categories).

Each statement runs over the tables and serving frames of a built warehouse, visible as views under
their names, and is compared with the Spark result in tests.
"""

DASHBOARD_CTES = """
filter_orders AS (
    SELECT * FROM orders_enriched WHERE status IN ('Delivered', 'Returned')
),
filter_items AS (
    SELECT * FROM items_enriched
    WHERE order_id IN (SELECT order_id FROM filter_orders WHERE status <> 'Cancelled')
      AND category IS NOT NULL
),
cohort_assignments AS (
    SELECT order_id, customer_key, order_date,
           CAST(date_trunc('month', signup_date) AS DATE) AS cohort,
           CAST((year(order_date) - year(signup_date)) * 12 + (month(order_date) - month(signup_date)) AS INTEGER)
               AS periods_since
    FROM filter_orders WHERE signup_date IS NOT NULL
),
cohort_activity AS (
    SELECT cohort, periods_since, CAST(count(DISTINCT customer_key) AS BIGINT) AS customers
    FROM cohort_assignments GROUP BY cohort, periods_since
),
cohort_matrix AS (
    SELECT c.cohort, p.periods_since, CAST(coalesce(a.customers, 0) AS BIGINT) AS customers
    FROM (SELECT DISTINCT cohort FROM cohort_activity) c
    CROSS JOIN (SELECT DISTINCT periods_since FROM cohort_activity) p
    LEFT JOIN cohort_activity a ON a.cohort = c.cohort AND a.periods_since = p.periods_since
),
cohort_retention AS (
    SELECT m.cohort, m.periods_since, m.customers,
           round_even(CAST(m.customers AS DOUBLE) * 100 / nullif(z.customers, 0) * 10, 0) / 10 AS retention_pct
    FROM cohort_matrix m LEFT JOIN cohort_matrix z ON z.cohort = m.cohort AND z.periods_since = 0
),
revenue_by_product AS (
    SELECT product_name, CAST(sum(line_revenue) AS DECIMAL(38,6)) AS revenue
    FROM filter_items WHERE product_name IS NOT NULL GROUP BY product_name
),
customer_value_summary AS (
    SELECT f.customer_key, c.customer_id, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders,
           CAST(sum(f.revenue) AS DECIMAL(38,6)) AS revenue, CAST(sum(f.profit) AS DECIMAL(38,6)) AS profit,
           min(f.order_date) AS first_order, max(f.order_date) AS last_order
    FROM filter_orders f JOIN dim_customers c ON c.customer_key = f.customer_key
    GROUP BY f.customer_key, c.customer_id
),
monthly_revenue AS (
    SELECT year_month, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue FROM filter_orders GROUP BY year_month
),
order_months AS (
    SELECT DISTINCT order_id, year_month FROM filter_orders WHERE order_id IS NOT NULL
)
"""


def with_dashboard(select_sql: str) -> str:
    return "WITH " + DASHBOARD_CTES + select_sql


FILTER_ORDERS_SQL = with_dashboard("SELECT * FROM filter_orders")
FILTER_ITEMS_SQL = with_dashboard("SELECT * FROM filter_items")
KPI_SUMMARY_SQL = with_dashboard(
    """
SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(38,6)) AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       coalesce(CAST(sum(revenue) AS DOUBLE) / nullif(count(DISTINCT order_id), 0), 0.0) AS aov,
       coalesce(CAST(sum(profit) AS DOUBLE) / nullif(CAST(sum(revenue) AS DOUBLE), 0), 0.0) AS margin
FROM filter_orders
"""
)
MONTHLY_REVENUE_SQL = with_dashboard("SELECT * FROM monthly_revenue")
REVENUE_BY_CATEGORY_SQL = with_dashboard(
    "SELECT category, CAST(sum(line_revenue) AS DECIMAL(38,6)) AS revenue FROM filter_items GROUP BY category"
)
REVENUE_BY_PRODUCT_SQL = with_dashboard("SELECT * FROM revenue_by_product")
TOP_PRODUCTS_SQL = with_dashboard(
    """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_name) AS INTEGER) AS rank,
           product_name, revenue
    FROM revenue_by_product
) WHERE rank <= 10
"""
)
REVENUE_BY_PAYMENT_SQL = with_dashboard(
    """
SELECT payment_method, revenue, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER () AS DOUBLE), 0) AS share
FROM (SELECT payment_method, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue
      FROM filter_orders WHERE payment_method IS NOT NULL GROUP BY payment_method)
"""
)
REVENUE_BY_STATE_SQL = with_dashboard(
    """
SELECT state, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customers
FROM filter_orders WHERE state IS NOT NULL GROUP BY state
"""
)
MONTHLY_CATEGORY_REVENUE_SQL = with_dashboard(
    """
SELECT m.year_month, i.category, CAST(sum(i.line_revenue) AS DECIMAL(38,6)) AS revenue
FROM filter_items i JOIN order_months m ON m.order_id = i.order_id
GROUP BY m.year_month, i.category
"""
)
MONTHLY_UNITS_BY_CATEGORY_SQL = with_dashboard(
    """
SELECT m.year_month, i.category, CAST(sum(i.quantity) AS BIGINT) AS units, CAST(count(*) AS BIGINT) AS lines
FROM filter_items i JOIN order_months m ON m.order_id = i.order_id
GROUP BY m.year_month, i.category
"""
)
DAILY_REVENUE_SQL = with_dashboard(
    """
SELECT d.date_key, CAST(coalesce(x.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(x.revenue, 0) AS DECIMAL(38,6)) AS revenue
FROM dim_dates d LEFT JOIN (
    SELECT date_key, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
    FROM orders_enriched WHERE status IN ('Delivered', 'Returned') GROUP BY date_key
) x ON x.date_key = d.date_key
"""
)
STATUS_MIX_BY_MONTH_SQL = with_dashboard(
    """
SELECT g.year_month, g.status, g.orders, g.revenue, CAST(g.orders AS DOUBLE) / nullif(m.n, 0) AS share
FROM (SELECT year_month, status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
             CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue
      FROM orders_enriched GROUP BY year_month, status) g
JOIN (SELECT year_month, count(DISTINCT order_id) AS n FROM orders_enriched GROUP BY year_month) m
  ON m.year_month = g.year_month
"""
)
RETURN_RATE_BY_CATEGORY_SQL = with_dashboard(
    """
SELECT category, delivered_revenue, returned_revenue,
       CAST(returned_revenue AS DOUBLE) / nullif(CAST(delivered_revenue + returned_revenue AS DOUBLE), 0) AS return_rate
FROM (
    SELECT i.category,
           CAST(coalesce(sum(CASE WHEN s.status = 'Delivered' THEN i.line_revenue END), 0) AS DECIMAL(38,6))
               AS delivered_revenue,
           CAST(coalesce(sum(CASE WHEN s.status = 'Returned' THEN i.line_revenue END), 0) AS DECIMAL(38,6))
               AS returned_revenue
    FROM items_enriched i
    JOIN (SELECT DISTINCT order_id, status FROM orders_enriched WHERE order_id IS NOT NULL) s ON s.order_id = i.order_id
    WHERE i.category IS NOT NULL
    GROUP BY i.category
)
"""
)
CUSTOMER_VALUE_SUMMARY_SQL = with_dashboard("SELECT * FROM customer_value_summary")
TOP_CUSTOMERS_SQL = with_dashboard(
    """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id, customer_key) AS INTEGER) AS rank,
           customer_key, customer_id, orders, revenue
    FROM customer_value_summary
) WHERE rank <= 100
"""
)
PRODUCT_PROFITABILITY_SQL = with_dashboard(
    """
SELECT product_id, units, revenue, cost, profit, CAST(profit AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS margin
FROM (
    SELECT p.product_id, CAST(sum(f.quantity) AS BIGINT) AS units,
           CAST(sum(f.line_revenue) AS DECIMAL(38,6)) AS revenue, CAST(sum(f.line_cost) AS DECIMAL(38,2)) AS cost,
           CAST(sum(f.line_revenue - f.line_cost) AS DECIMAL(38,6)) AS profit
    FROM fact_order_items f JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_id IN (SELECT order_id FROM filter_orders) AND p.product_id IS NOT NULL
    GROUP BY p.product_id
)
"""
)
BASKET_SIZE_DISTRIBUTION_SQL = with_dashboard(
    """
SELECT item_count, CAST(count(*) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue
FROM fact_orders WHERE status IS NOT NULL AND status <> 'Cancelled' GROUP BY item_count
"""
)
NEW_VS_RETURNING_CUSTOMERS_SQL = with_dashboard(
    """
SELECT a.year_month,
       CAST(count(DISTINCT CASE WHEN a.year_month = f.first_month THEN a.customer_key END) AS BIGINT) AS new_customers,
       CAST(count(DISTINCT CASE WHEN a.year_month > f.first_month THEN a.customer_key END) AS BIGINT)
           AS returning_customers
FROM (SELECT DISTINCT customer_key, year_month FROM filter_orders) a
JOIN (SELECT customer_key, min(year_month) AS first_month FROM filter_orders GROUP BY customer_key) f
  ON f.customer_key = a.customer_key
GROUP BY a.year_month
"""
)
ROLLING_THREE_MONTH_REVENUE_SQL = with_dashboard(
    """
SELECT m.year_month, m.revenue,
       CAST((SELECT sum(p.revenue) FROM monthly_revenue p
             WHERE CAST(p.year_month || '-01' AS DATE) BETWEEN CAST(m.year_month || '-01' AS DATE) - INTERVAL 2 MONTH
                                                       AND CAST(m.year_month || '-01' AS DATE)) AS DECIMAL(38,6))
           AS revenue_3m
FROM monthly_revenue m
"""
)
PAYMENT_MIX_BY_MONTH_SQL = with_dashboard(
    """
SELECT year_month, payment_method, revenue,
       CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY year_month) AS DOUBLE), 0) AS share
FROM (SELECT year_month, payment_method, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue
      FROM filter_orders WHERE payment_method IS NOT NULL GROUP BY year_month, payment_method)
"""
)
PRICE_DEVIATION_LINES_SQL = with_dashboard(
    """
SELECT f.order_id, f.product_key, f.unit_price, p.unit_price AS list_price,
       CAST(f.unit_price - p.unit_price AS DOUBLE) / CAST(p.unit_price AS DOUBLE) AS deviation
FROM fact_order_items f JOIN dim_products p ON p.product_key = f.product_key
WHERE f.unit_price IS NOT NULL AND p.unit_price IS NOT NULL AND p.unit_price > 0
  AND abs(f.unit_price - p.unit_price) / p.unit_price > 0.10
"""
)
DISCOUNT_IMPACT_SQL = with_dashboard(
    """
SELECT discount, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(quantity * unit_price) AS DECIMAL(38,6)) AS gross,
       CAST(sum(line_revenue) AS DECIMAL(38,6)) AS net,
       CAST(sum(quantity * unit_price - line_revenue) AS DECIMAL(38,6)) AS given_away
FROM fact_order_items
WHERE order_id IN (SELECT order_id FROM fact_orders WHERE status IS NOT NULL AND status <> 'Cancelled')
GROUP BY discount
"""
)
NULL_GROUP_KEYS_SQL = with_dashboard(
    """
SELECT 'category' AS field, CAST(count(*) AS BIGINT) AS rows,
       CAST(coalesce(sum(line_revenue), 0) AS DECIMAL(38,6)) AS revenue
FROM items_enriched
WHERE order_id IN (SELECT order_id FROM filter_orders WHERE status <> 'Cancelled') AND category IS NULL
UNION ALL
SELECT 'product_name', count(*), coalesce(sum(line_revenue), 0)
FROM items_enriched
WHERE order_id IN (SELECT order_id FROM filter_orders WHERE status <> 'Cancelled') AND product_name IS NULL
UNION ALL
SELECT 'payment_method', count(*), coalesce(sum(revenue), 0) FROM filter_orders WHERE payment_method IS NULL
UNION ALL
SELECT 'signup_date', count(*), coalesce(sum(revenue), 0) FROM filter_orders WHERE signup_date IS NULL
"""
)
COHORT_ASSIGNMENTS_SQL = with_dashboard("SELECT * FROM cohort_assignments")
COHORT_ACTIVITY_SQL = with_dashboard("SELECT * FROM cohort_activity")
COHORT_MATRIX_SQL = with_dashboard("SELECT * FROM cohort_matrix")
COHORT_RETENTION_SQL = with_dashboard("SELECT * FROM cohort_retention")
LATEST_COHORT_RETENTION_SQL = with_dashboard(
    """
SELECT * FROM cohort_retention
WHERE cohort IN (SELECT DISTINCT cohort FROM cohort_retention ORDER BY cohort DESC LIMIT 12)
ORDER BY cohort, periods_since
"""
)
REPEAT_PURCHASE_RATE_SQL = with_dashboard(
    """
SELECT cohort, CAST(count(*) AS BIGINT) AS buyers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS repeat_rate
FROM (SELECT cohort, customer_key, count(DISTINCT order_id) AS n FROM cohort_assignments GROUP BY cohort, customer_key)
GROUP BY cohort
"""
)
SIGNUP_COHORT_SIZES_SQL = with_dashboard(
    """
SELECT s.cohort, s.signups, CAST(coalesce(a.customers, 0) AS BIGINT) AS period0_buyers
FROM (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort, CAST(count(*) AS BIGINT) AS signups
      FROM dim_customers WHERE signup_date IS NOT NULL GROUP BY 1) s
LEFT JOIN cohort_activity a ON a.cohort = s.cohort AND a.periods_since = 0
"""
)
FREQUENTLY_BOUGHT_TOGETHER_SQL = with_dashboard(
    """
SELECT a.product_name AS name_a, b.product_name AS name_b, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id, product_name FROM filter_items WHERE order_id IS NOT NULL AND product_name IS NOT NULL) a
JOIN (SELECT DISTINCT order_id, product_name FROM filter_items WHERE order_id IS NOT NULL AND product_name IS NOT NULL) b
  ON a.order_id = b.order_id AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name
"""
)

# Days with at least one selected order: what the streaming daily revenue maintains.
DAILY_REVENUE_WITH_ORDERS_SQL = with_dashboard(
    """
SELECT date_key, CAST(count(DISTINCT order_id) AS BIGINT) AS orders, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue
FROM orders_enriched WHERE status IN ('Delivered', 'Returned') GROUP BY date_key
"""
)
STATE_MONTHLY_KPIS_SQL = with_dashboard(
    """
SELECT year_month, state, orders, customers, revenue, profit,
       CAST(revenue AS DOUBLE) / nullif(CAST(orders AS DOUBLE), 0) AS aov
FROM (
    SELECT year_month, state, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           CAST(count(DISTINCT customer_key) AS BIGINT) AS customers,
           CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue, CAST(sum(profit) AS DECIMAL(38,6)) AS profit
    FROM orders_enriched WHERE state IS NOT NULL AND status <> 'Cancelled'
    GROUP BY year_month, state
)
"""
)
CATEGORY_MARGIN_BY_MONTH_SQL = with_dashboard(
    """
SELECT year_month, category, revenue, cost, profit,
       CAST(profit AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS margin
FROM (
    SELECT m.year_month, p.category, CAST(sum(f.line_revenue) AS DECIMAL(38,6)) AS revenue,
           CAST(sum(f.line_cost) AS DECIMAL(38,2)) AS cost,
           CAST(sum(f.line_revenue - f.line_cost) AS DECIMAL(38,6)) AS profit
    FROM fact_order_items f
    JOIN dim_products p ON p.product_key = f.product_key
    JOIN order_months m ON m.order_id = f.order_id
    WHERE p.category IS NOT NULL
    GROUP BY m.year_month, p.category
)
"""
)
PAYMENT_METHOD_RETURN_RATE_SQL = with_dashboard(
    """
SELECT *,
       CAST(returned_orders AS DOUBLE) / nullif(CAST(delivered_orders + returned_orders AS DOUBLE), 0)
           AS order_return_rate,
       CAST(returned_revenue AS DOUBLE) / nullif(CAST(delivered_revenue + returned_revenue AS DOUBLE), 0)
           AS revenue_return_rate
FROM (
    SELECT payment_method,
           CAST(count(DISTINCT CASE WHEN status = 'Delivered' THEN order_id END) AS BIGINT) AS delivered_orders,
           CAST(count(DISTINCT CASE WHEN status = 'Returned' THEN order_id END) AS BIGINT) AS returned_orders,
           CAST(coalesce(sum(CASE WHEN status = 'Delivered' THEN revenue END), 0) AS DECIMAL(38,6))
               AS delivered_revenue,
           CAST(coalesce(sum(CASE WHEN status = 'Returned' THEN revenue END), 0) AS DECIMAL(38,6))
               AS returned_revenue
    FROM orders_enriched
    WHERE payment_method IS NOT NULL AND status IN ('Delivered', 'Returned')
    GROUP BY payment_method
)
"""
)
COHORT_REVENUE_RETENTION_SQL = with_dashboard(
    """
SELECT c.cohort, c.periods_since, c.revenue,
       round_even(CAST(c.revenue AS DOUBLE) * 100 / nullif(CAST(z.revenue AS DOUBLE), 0) * 10, 0) / 10 AS revenue_pct
FROM (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort,
           CAST((year(order_date) - year(signup_date)) * 12 + (month(order_date) - month(signup_date)) AS INTEGER)
               AS periods_since,
           CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue
    FROM filter_orders WHERE signup_date IS NOT NULL
    GROUP BY 1, 2
) c
LEFT JOIN (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue
    FROM filter_orders
    WHERE signup_date IS NOT NULL AND year(order_date) = year(signup_date) AND month(order_date) = month(signup_date)
    GROUP BY 1
) z ON z.cohort = c.cohort
"""
)
CUSTOMER_FIRST_ORDER_LAG_SQL = with_dashboard(
    """
SELECT cohort, CAST(count(*) AS BIGINT) AS buyers, quantile_cont(lag, 0.5) AS median_days,
       CAST(sum(lag) AS DOUBLE) / count(*) AS mean_days
FROM (
    SELECT CAST(date_trunc('month', signup_date) AS DATE) AS cohort,
           date_diff('day', signup_date, min(order_date)) AS lag
    FROM filter_orders WHERE signup_date IS NOT NULL
    GROUP BY customer_key, signup_date
)
GROUP BY cohort
"""
)
