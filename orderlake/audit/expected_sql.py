"""DuckDB reference SQL that tests use to compute the expected results of this package's queries."""

from orderlake.support.sql_fragments import (
    ACCEPTED,
    CURRENT_ROWS,
    EXPORTS,
    FEED,
    LATEST_ROWS,
    MESSAGES,
    REVENUE_METRICS,
    RUN_DATE,
    TOTAL_CENTS,
    UNROUNDED_TOTAL,
    parse_iso_date,
    to_millionths,
    month,
)

ORDER_VERSION_HISTORY = f"""
WITH {FEED},
records AS (
    SELECT *, struct_pack(customer_id, order_date, city, amount, status) AS content
    FROM feed LEFT JOIN load_runs USING (run_id) WHERE order_id IS NOT NULL
),
changes AS (
    SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY ingest_seq) AS changed
    FROM records
),
numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY order_id ORDER BY ingest_seq) AS version FROM changes
),
versions AS (
    SELECT order_id, version, customer_id, order_date, city, amount, status, count(*) AS row_count,
           min(started_at) FILTER (changed) AS valid_from
    FROM numbered GROUP BY ALL
)
SELECT *, lead(valid_from) OVER in_turn AS valid_to, lead(version) OVER in_turn IS NULL AS is_current
FROM versions WINDOW in_turn AS (PARTITION BY order_id ORDER BY version)
"""

STATUS_TRANSITIONS = """
WITH states AS (
    SELECT *, CASE WHEN status IN ('pending', 'completed', 'cancelled') THEN status ELSE 'other' END AS state
    FROM order_feed JOIN load_runs USING (run_id) WHERE order_id IS NOT NULL
),
stays AS (
    SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY ingest_seq)
),
moves AS (
    SELECT order_id, state AS from_state, lead(state) OVER in_turn AS to_state,
           epoch_us(lead(started_at) OVER in_turn) - epoch_us(started_at) AS elapsed
    FROM stays WINDOW in_turn AS (PARTITION BY order_id ORDER BY ingest_seq)
)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT order_id) AS orders,
       avg(elapsed) / 3600000000 AS mean_hours
FROM moves WHERE to_state IS NOT NULL GROUP BY ALL
"""

EXPORT_CHANGES = f"""
WITH {EXPORTS},
states AS (
    SELECT export_date, order_id, struct_pack(city, amount, status, order_date) AS content
    FROM exports WHERE order_id IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY export_date, order_id)
),
steps AS (
    SELECT export_date AS newer_date, lag(export_date) OVER (ORDER BY export_date) AS older_date
    FROM exports GROUP BY export_date QUALIFY older_date IS NOT NULL
),
newer AS (SELECT newer_date, order_id, content FROM states JOIN steps ON export_date = newer_date),
older AS (SELECT newer_date, order_id, content FROM states JOIN steps ON export_date = older_date)
SELECT newer_date AS export_date, order_id,
       CASE WHEN older.content IS NULL THEN 'insert' WHEN newer.content IS NULL THEN 'delete'
            ELSE 'update' END AS change,
       unnest(coalesce(newer.content, older.content))
FROM newer FULL JOIN older USING (newer_date, order_id)
WHERE newer.content IS DISTINCT FROM older.content
"""

SILVER_REPLAY_AS_OF = f"""
WITH {ACCEPTED},
run_months AS (SELECT run_id, {month(RUN_DATE)} AS run_month FROM load_runs),
replayed AS (
    SELECT * FROM accepted JOIN run_months USING (run_id)
    JOIN (SELECT DISTINCT run_month AS as_of_month FROM run_months) ON run_month <= as_of_month
    QUALIFY run_id = max(run_id) OVER (PARTITION BY as_of_month, month, order_id)
)
SELECT as_of_month, month, count(*) AS total_orders, {UNROUNDED_TOTAL} AS total_revenue FROM replayed GROUP BY ALL
"""

SILVER_RUN_CHANGES = f"""
WITH {ACCEPTED}, {CURRENT_ROWS},
arriving AS (SELECT *, struct_pack(customer_id, order_date, city, amount) AS content FROM accepted),
held AS (SELECT month, order_id, struct_pack(customer_id, order_date, city, amount) AS original FROM current_rows),
compared AS (
    SELECT ingest_seq, content,
           coalesce(lag(content) OVER (PARTITION BY month, order_id ORDER BY run_id), original) AS replaced
    FROM arriving LEFT JOIN held USING (month, order_id)
)
SELECT run_id, count(*) AS raw_rows, count(*) - count(content) AS rejected,
       count(content) - count(replaced) AS inserted,
       count(replaced) FILTER (content IS DISTINCT FROM replaced) AS updated,
       count(replaced) FILTER (content IS NOT DISTINCT FROM replaced) AS unchanged
FROM feed LEFT JOIN compared USING (ingest_seq)
GROUP BY run_id
"""

SILVER_CROSS_MONTH_ORDERS = f"""
WITH {CURRENT_ROWS}, {LATEST_ROWS}
SELECT order_id, string_agg(held.month, ',' ORDER BY held.month) AS months, count(*) AS month_count,
       latest.month AS latest_month, latest.amount AS latest_amount,
       sum({to_millionths("held.amount")}) FILTER (held.row_seq <> latest.row_seq) / 1000000 AS overcounted_revenue
FROM current_rows AS held JOIN latest_rows AS latest USING (order_id)
GROUP BY order_id, latest.month, latest.amount HAVING count(*) > 1
"""

SILVER_STALE_CANCELLATIONS = f"""
WITH {ACCEPTED},
last_records AS (SELECT * FROM feed QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY order_id))
SELECT month, order_id, silver.city, silver.amount, silver.run_id AS loaded_run_id,
       last_records.run_id AS cancelled_run_id
FROM silver JOIN last_records USING (order_id) WHERE last_records.status = 'cancelled'
"""

SUSPECTED_DOUBLE_ORDERS = f"""
WITH {LATEST_ROWS}
SELECT order_id, lag(order_id) OVER alike AS previous_order_id, customer_id, order_date, city, amount,
       CAST(order_date - lag(order_date) OVER alike AS INTEGER) AS days_apart
FROM latest_rows
WINDOW alike AS (PARTITION BY customer_id, city, amount ORDER BY order_date, order_id)
QUALIFY days_apart <= 1
"""

GOLD_RESTATEMENTS = f"""
WITH {ACCEPTED}
SELECT order_date, run_id, CAST(row_number() OVER in_turn AS INTEGER) AS version,
       count(order_id) AS total_orders, {REVENUE_METRICS},
       ({TOTAL_CENTS} - lag({TOTAL_CENTS}) OVER in_turn) / 100 AS revenue_change,
       run_id = max(run_id) OVER (PARTITION BY order_date) AS is_current
FROM accepted WHERE order_date IS NOT NULL
GROUP BY order_date, run_id
WINDOW in_turn AS (PARTITION BY order_date ORDER BY run_id)
"""

GOLD_SILVER_RECONCILIATION = f"""
WITH {ACCEPTED},
summed AS (
    SELECT order_date, count(order_id) AS total_orders, {REVENUE_METRICS}
    FROM silver WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT order_date, run_id AS gold_run_id,
       coalesce(gold.total_orders, 0) AS gold_orders, coalesce(summed.total_orders, 0) AS silver_orders,
       coalesce(gold.total_revenue, 0) AS gold_revenue, coalesce(summed.total_revenue, 0) AS silver_revenue,
       gold_orders = silver_orders AND gold_revenue = silver_revenue AS in_step
FROM gold FULL JOIN summed USING (order_date)
"""

ORDER_ID_GAPS = """
WITH ids AS (SELECT order_id FROM order_feed UNION SELECT order_id FROM silver_history)
SELECT order_id + 1 AS first_missing, lead(order_id) OVER (ORDER BY order_id) - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_ids
FROM ids WHERE order_id IS NOT NULL QUALIFY missing_ids > 0
"""

MESSAGE_OFFSET_GAPS = """
SELECT partition_id, message_offset + 1 AS first_missing,
       lead(message_offset) OVER (PARTITION BY partition_id ORDER BY message_offset) - 1 AS last_missing,
       last_missing - first_missing + 1 AS missing_offsets
FROM order_messages QUALIFY missing_offsets > 0
"""

STREAM_EXPORT_RECONCILIATION = f"""
WITH {MESSAGES}, {EXPORTS},
streamed AS (SELECT order_id, order_date AS day, struct_pack(city, amount, status) AS sent FROM last_messages),
exported AS (
    SELECT order_id, {parse_iso_date("order_date")} AS day, struct_pack(city, amount, status) AS listed
    FROM exports WHERE order_id IS NOT NULL AND export_date = (SELECT max(export_date) FROM exports)
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id, day)
)
SELECT day AS order_date, count(*) - count(listed) AS only_stream, count(*) - count(sent) AS only_export,
       count(*) FILTER (sent IS NOT DISTINCT FROM listed) AS matching,
       count(*) - only_stream - only_export - matching AS differing
FROM streamed FULL JOIN exported USING (order_id, day) WHERE day IS NOT NULL
GROUP BY day
"""
