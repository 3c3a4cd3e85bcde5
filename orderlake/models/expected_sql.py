"""DuckDB reference queries that the tests use to verify the deterministic parts of the model outputs."""

from orderlake.models.estimates import DEFAULT_CUTOFF
from orderlake.support.sql_fragments import CURRENT_ROWS, FEED, UNROUNDED_TOTAL

HELD_OUT_CITY_DAYS = f"""
WITH {CURRENT_ROWS},
daily AS (SELECT city, order_date AS day, {UNROUNDED_TOTAL} AS revenue FROM current_rows GROUP BY ALL),
origin AS (SELECT max(day) - 28 FROM daily),
grid AS (SELECT DISTINCT city, CAST(unnest(range(28)) AS INTEGER) AS n FROM daily WHERE day <= (FROM origin))
SELECT city, (FROM origin) + 1 + n AS order_date,
       (SELECT coalesce(sum(revenue), 0) FROM daily WHERE city = grid.city AND day = (FROM origin) + 1 + n) AS actual,
       (SELECT coalesce(sum(revenue), 0) FROM daily WHERE city = grid.city AND day = (FROM origin) - 6 + n % 7) AS naive
FROM grid
"""

MEDIAN_TRAINING_AMOUNT = f"""
WITH {FEED}
SELECT median(amount) AS median FROM feed WHERE amount > 0 AND order_date < '{DEFAULT_CUTOFF}'
"""

ROWS_TO_ESTIMATE = f"""
WITH {FEED}
SELECT ingest_seq, if(amount IS NULL, 'missing', 'check') AS role, amount AS actual
FROM feed WHERE amount IS NULL OR (amount > 0 AND order_date >= '{DEFAULT_CUTOFF}')
"""

RECENT_ORDER_OUTCOMES = f"""
SELECT order_id,
       CASE arg_max_null(status, ingest_seq) WHEN 'cancelled' THEN true WHEN 'completed' THEN false END AS cancelled
FROM order_feed WHERE order_id IS NOT NULL
GROUP BY order_id HAVING arg_min_null(order_date, ingest_seq) >= '{DEFAULT_CUTOFF}'
"""

CUSTOMER_ACTIVITY = f"""
WITH {CURRENT_ROWS}
SELECT customer_id, (SELECT max(order_date) FROM current_rows) - max(order_date) AS recency_days,
       count(*) AS total_orders, {UNROUNDED_TOTAL} AS revenue
FROM current_rows GROUP BY customer_id
"""
