"""DuckDB reference SQL for the exact results that the tests compare this package's estimates against."""

from orderlake.support.sql_fragments import FEED, month

DISTINCT_COUNTS_BY_PERIOD = f"""
SELECT period, count(*) AS row_count, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM (SELECT *, unnest([CAST(order_date AS VARCHAR), {month()}, 'all']) AS period
      FROM order_feed WHERE order_date IS NOT NULL)
GROUP BY period
"""

SORTED_AMOUNTS_BY_CITY = f"""
WITH {FEED}
SELECT city, list(amount ORDER BY amount) AS amounts FROM feed WHERE amount > 0 AND city <> '' GROUP BY city
"""

KNOWN_AND_NEW_ORDERS = """
SELECT order_id, count(*) AS feed_rows, order_id IN (SELECT order_id FROM silver_history) AS known
FROM order_feed WHERE order_id IS NOT NULL GROUP BY order_id
"""
