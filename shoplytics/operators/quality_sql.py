"""Reference SQL (DuckDB dialect) stating what the quality checks and audits return.

The raw tables are visible as views named customers, products, shop_orders and order_items.
The email rule is written with the same character class as the Spark rule, matched in full.
"""

from shoplytics.functions.columns import EMAIL_BODY

_EMAIL_OK = f"regexp_full_match(email, '{EMAIL_BODY}')"

QUALITY_REPORT_SQL = f"""
WITH counts AS (
    SELECT 1 AS ord, 'customers' AS "table", 'pk_not_null' AS "check",
           count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
    UNION ALL SELECT 2, 'customers', 'pk_unique', count(*) - count(DISTINCT coalesce(customer_id, chr(0) || 'null'))
        FROM customers
    UNION ALL SELECT 3, 'customers', 'email_format', count(*) FILTER (WHERE NOT coalesce({_EMAIL_OK}, false))
        FROM customers
    UNION ALL SELECT 4, 'products', 'pk_not_null', count(*) FILTER (WHERE product_id IS NULL) FROM products
    UNION ALL SELECT 5, 'products', 'pk_unique', count(*) - count(DISTINCT coalesce(product_id, chr(0) || 'null'))
        FROM products
    UNION ALL SELECT 6, 'products', 'price_positive', count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false))
        FROM products
    UNION ALL SELECT 7, 'products', 'cost_below_price',
        count(*) FILTER (WHERE NOT coalesce(unit_cost < unit_price, false)) FROM products
    UNION ALL SELECT 8, 'shop_orders', 'pk_not_null', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
    UNION ALL SELECT 9, 'shop_orders', 'pk_unique', count(*) - count(DISTINCT coalesce(order_id, chr(0) || 'null'))
        FROM shop_orders
    UNION ALL SELECT 10, 'shop_orders', 'fk_customer', count(*) FROM shop_orders o
        WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)
    UNION ALL SELECT 11, 'shop_orders', 'date_in_range',
        count(*) FILTER (WHERE NOT coalesce(order_date BETWEEN DATE '2024-07-01' AND DATE '2025-12-31', false))
        FROM shop_orders
    UNION ALL SELECT 12, 'shop_orders', 'status_valid',
        count(*) FILTER (WHERE NOT coalesce(status IN ('Delivered', 'Returned', 'Cancelled'), false)) FROM shop_orders
    UNION ALL SELECT 13, 'order_items', 'fk_order', count(*) FROM order_items i
        WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)
    UNION ALL SELECT 14, 'order_items', 'fk_product', count(*) FROM order_items i
        WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id IS NOT DISTINCT FROM i.product_id)
    UNION ALL SELECT 15, 'order_items', 'quantity_positive', count(*) FILTER (WHERE NOT coalesce(quantity >= 1, false))
        FROM order_items
    UNION ALL SELECT 16, 'order_items', 'unit_price_positive',
        count(*) FILTER (WHERE NOT coalesce(unit_price > 0, false)) FROM order_items
    UNION ALL SELECT 17, 'order_items', 'discount_in_range',
        count(*) FILTER (WHERE NOT coalesce(discount BETWEEN 0 AND 1, false)) FROM order_items
)
SELECT "table", "check", violations = 0 AS passed,
       CASE ord WHEN 2 THEN violations || ' duplicates' WHEN 3 THEN violations || ' bad emails'
                WHEN 10 THEN violations || ' orphan customer_ids' WHEN 13 THEN violations || ' orphans' ELSE '' END
           AS details,
       CAST(violations AS BIGINT) AS violations
FROM counts ORDER BY ord
"""

QUALITY_SUMMARY_SQL = f"""
WITH report AS ({QUALITY_REPORT_SQL}),
tally AS (SELECT CAST(count(*) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed
          FROM report)
SELECT total, passed, total - passed AS failed, total = passed AS ok,
       CASE WHEN total > passed THEN (total - passed) || '/' || total || ' data-quality checks failed' END AS message
FROM tally
"""

INVALID_EMAILS_SQL = f"SELECT customer_id, email FROM customers WHERE NOT coalesce({_EMAIL_OK}, false)"

ORPHAN_FOREIGN_KEYS_SQL = """
SELECT 'shop_orders.customer_id->customers.customer_id' AS relation, customer_id AS key_value,
       CAST(count(*) AS BIGINT) AS rows
FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'order_items.order_id->shop_orders.order_id', order_id, count(*) FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)
GROUP BY order_id
UNION ALL
SELECT 'order_items.product_id->products.product_id', product_id, count(*) FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id IS NOT DISTINCT FROM i.product_id)
GROUP BY product_id
"""

DUPLICATE_KEYS_SQL = """
SELECT 'customers' AS table_name, customer_id AS key_value, CAST(sum(n) AS BIGINT) AS occurrences,
       CAST(count(*) AS BIGINT) AS versions
FROM (SELECT customer_id, full_name, email, city, state, signup_date, count(*) AS n FROM customers GROUP BY ALL)
GROUP BY customer_id HAVING sum(n) >= 2
UNION ALL
SELECT 'products', product_id, sum(n), count(*)
FROM (SELECT product_id, product_name, category, unit_price, unit_cost, count(*) AS n FROM products GROUP BY ALL)
GROUP BY product_id HAVING sum(n) >= 2
UNION ALL
SELECT 'shop_orders', order_id, sum(n), count(*)
FROM (SELECT order_id, customer_id, order_date, status, payment_method, count(*) AS n FROM shop_orders GROUP BY ALL)
GROUP BY order_id HAVING sum(n) >= 2
"""

ORDER_STATUS_CHANGES_SQL = """
SELECT order_id,
       CASE WHEN bool_or(status IS NULL)
            THEN list_append(list_sort(list_distinct(list(status))), NULL)
            ELSE list_sort(list_distinct(list(status))) END AS statuses,
       CAST(count(*) AS BIGINT) AS rows
FROM shop_orders WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) >= 2
"""

ORDERS_WITHOUT_LINES_SQL = """
SELECT * FROM shop_orders o
WHERE o.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""


def _profile(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) - count({column}) AS BIGINT) AS nulls, CAST(count(DISTINCT {column}) AS BIGINT) "
        f"AS distinct_values, CAST(min({column}) AS VARCHAR) AS min_value, CAST(max({column}) AS VARCHAR) AS max_value "
        f"FROM {table}"
    )


_PROFILE_COLUMNS = {
    "customers": ["customer_id", "full_name", "email", "city", "state", "signup_date"],
    "products": ["product_id", "product_name", "category", "unit_price", "unit_cost"],
    "shop_orders": ["order_id", "customer_id", "order_date", "status", "payment_method"],
    "order_items": ["order_id", "product_id", "quantity", "unit_price", "discount"],
}
RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile(t, c) for t, cols in _PROFILE_COLUMNS.items() for c in cols
)

QUARANTINE_SQL = f"""
WITH flagged AS (
    SELECT 'customers' AS table_name, customer_id AS key_value,
           list_filter([CASE WHEN customer_id IS NULL THEN 'pk_not_null' END,
                        CASE WHEN NOT coalesce({_EMAIL_OK}, false) THEN 'email_format' END], lambda x: x IS NOT NULL)
               AS failed
    FROM customers
    UNION ALL
    SELECT 'products', product_id,
           list_filter([CASE WHEN product_id IS NULL THEN 'pk_not_null' END,
                        CASE WHEN NOT coalesce(unit_price > 0, false) THEN 'price_positive' END,
                        CASE WHEN NOT coalesce(unit_cost < unit_price, false) THEN 'cost_below_price' END],
                       lambda x: x IS NOT NULL)
    FROM products
    UNION ALL
    SELECT 'shop_orders', order_id,
           list_filter([CASE WHEN order_id IS NULL THEN 'pk_not_null' END,
                        CASE WHEN NOT EXISTS (SELECT 1 FROM customers c
                                              WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id)
                             THEN 'fk_customer' END,
                        CASE WHEN NOT coalesce(order_date BETWEEN DATE '2024-07-01' AND DATE '2025-12-31', false)
                             THEN 'date_in_range' END,
                        CASE WHEN NOT coalesce(status IN ('Delivered', 'Returned', 'Cancelled'), false)
                             THEN 'status_valid' END], lambda x: x IS NOT NULL)
    FROM shop_orders o
    UNION ALL
    SELECT 'order_items', order_id,
           list_filter([CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id IS NOT DISTINCT FROM i.order_id)
                             THEN 'fk_order' END,
                        CASE WHEN NOT EXISTS (SELECT 1 FROM products p
                                              WHERE p.product_id IS NOT DISTINCT FROM i.product_id)
                             THEN 'fk_product' END,
                        CASE WHEN NOT coalesce(quantity >= 1, false) THEN 'quantity_positive' END,
                        CASE WHEN NOT coalesce(unit_price > 0, false) THEN 'unit_price_positive' END,
                        CASE WHEN NOT coalesce(discount BETWEEN 0 AND 1, false) THEN 'discount_in_range' END],
                       lambda x: x IS NOT NULL)
    FROM order_items i
)
SELECT table_name, key_value, list_sort(failed) AS failed FROM flagged WHERE len(failed) > 0
"""

# A lossless round trip returns every row: written = read = matched = the table's row count.
RAW_CSV_ROUNDTRIP_SQL = """
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows_written, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) AS BIGINT) AS rows_matched FROM customers
UNION ALL SELECT 'products', count(*), count(*), count(*) FROM products
UNION ALL SELECT 'shop_orders', count(*), count(*), count(*) FROM shop_orders
UNION ALL SELECT 'order_items', count(*), count(*), count(*) FROM order_items
"""

# Connected components by reachability over ids sharing a trimmed, lower-cased email.
IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
ids AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
links AS (
    SELECT DISTINCT customer_id, lower(trim(email)) AS e FROM customers
    WHERE customer_id IS NOT NULL AND email IS NOT NULL AND lower(trim(email)) <> ''
),
pairs AS (SELECT DISTINCT a.customer_id AS src, b.customer_id AS dst FROM links a JOIN links b ON a.e = b.e),
reach(src, dst) AS (
    SELECT customer_id, customer_id FROM ids
    UNION
    SELECT r.src, p.dst FROM reach r JOIN pairs p ON p.src = r.dst
)
SELECT src AS customer_id, min(dst) AS cluster_id, CAST(count(*) AS BIGINT) AS cluster_size
FROM reach GROUP BY src
"""

# The violation counts of the report without its details text.
QUALITY_COUNTS_SQL = f'SELECT "table", "check", passed, violations FROM ({QUALITY_REPORT_SQL}) AS report'
