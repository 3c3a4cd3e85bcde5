"""DuckDB reference SQL that the tests use to compute the expected results of this package's queries."""

from orderlake.support.sql_fragments import (
    ACCEPTED,
    FEED,
    LENIENT_PREDICATE,
    LENIENT_AMOUNT_WITH_TAX,
    MESSAGES,
    REVENUE_METRICS,
    UNROUNDED_TOTAL,
    month,
    round_to_cents,
)

_BATCHED = f"""{MESSAGES},
numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY partition_id ORDER BY message_offset) - 1) // 10 AS batch_no
    FROM messages
),
batched AS (
    SELECT *, count(*) OVER (PARTITION BY partition_id, batch_no) = 10 AND fault IS NULL AND {LENIENT_PREDICATE}
              AND row_number() OVER (PARTITION BY partition_id, batch_no, order_id, fault ORDER BY message_offset) = 1
              AS written
    FROM numbered
)"""

STREAM_INGEST = f"""
WITH {_BATCHED}
SELECT partition_id, message_offset, batch_no, order_id, city, {round_to_cents("amount")} AS amount, status, order_date,
       {LENIENT_AMOUNT_WITH_TAX} AS amount_with_tax, {month()} AS month
FROM batched WHERE written
"""

COUNT_BATCH_LOG = f"""
WITH {_BATCHED}
SELECT partition_id, batch_no, min(message_offset) AS first_offset, max(message_offset) AS last_offset,
       count(*) AS rows_in, count(fault) AS unreadable, count(*) FILTER (written) AS rows_out,
       CASE WHEN rows_in < 10 THEN 'pending' WHEN rows_out = 0 THEN 'skipped' ELSE 'written' END AS outcome
FROM batched GROUP BY partition_id, batch_no
"""

STREAM_BRONZE_LANDING = f"""
WITH {MESSAGES}
SELECT partition_id, message_offset, published_at, order_id, coalesce(city, '') AS city, amount, status,
       order_date, CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS yyyymm
FROM readable
"""

STREAM_DEAD_LETTERS = f"""
WITH {MESSAGES}
SELECT partition_id, message_offset, published_at, payload, fault AS reason FROM messages WHERE fault IS NOT NULL
"""

STREAM_DEDUP_ORDERS = f"WITH {MESSAGES} SELECT DISTINCT order_id, city, amount, status, order_date FROM readable"

STREAM_ORDER_STATE = f"""
WITH {MESSAGES},
seen AS (SELECT order_id, order_date, min(published_at) AS first_seen, count(*) AS sent FROM readable GROUP BY ALL)
SELECT seen.order_id, seen.order_date, city, amount, status, first_seen, published_at AS updated_at, sent AS messages
FROM seen JOIN last_messages
  ON seen.order_id = last_messages.order_id AND seen.order_date IS NOT DISTINCT FROM last_messages.order_date
"""

STREAM_DAILY_REVENUE = f"""
WITH {MESSAGES},
counting AS (SELECT * FROM last_messages WHERE order_date IS NOT NULL AND {LENIENT_PREDICATE})
SELECT order_date, count(*) AS total_orders, {REVENUE_METRICS}
FROM (SELECT order_date, {round_to_cents("amount")} AS amount FROM counting)
GROUP BY order_date
"""

STREAM_CITY_REVENUE_WINDOWS = f"""
WITH {MESSAGES}
SELECT time_bucket(INTERVAL 1 HOUR, published_at) AS window_start, city, count(*) AS messages,
       {UNROUNDED_TOTAL} AS revenue, max(amount) AS largest_amount
FROM readable WHERE {LENIENT_PREDICATE} GROUP BY ALL
"""

STREAM_QUALITY_MONITOR = f"""
WITH {MESSAGES},
windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, published_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM messages
)
SELECT window_start, count(*) AS messages, count(fault) AS unreadable,
       count(*) FILTER (fault IS NULL AND amount IS NULL) AS null_amount_count,
       count(*) FILTER (fault IS NULL AND amount < 0) AS negative_amount_count,
       count(*) FILTER (fault IS NULL AND coalesce(city, '') = '') AS null_city_count,
       count(*) FILTER (fault IS NULL AND {LENIENT_PREDICATE}) AS passing,
       100 * passing / count(*) AS score
FROM windowed GROUP BY window_start
"""

STREAM_ACTIVITY_SESSIONS = """
WITH spaced AS (
    SELECT *, epoch_us(published_at) - epoch_us(lag(published_at) OVER in_time) > 1800000000 AS starts_anew
    FROM order_messages WINDOW in_time AS (PARTITION BY partition_id ORDER BY published_at)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_anew) OVER (PARTITION BY partition_id ORDER BY published_at) AS session_no
    FROM spaced
)
SELECT partition_id, min(published_at) AS first_at, max(published_at) AS last_at, count(*) AS messages,
       min(message_offset) AS min_offset, max(message_offset) AS max_offset
FROM numbered GROUP BY partition_id, session_no
"""

STREAM_PENDING_TIMEOUTS = f"""
WITH {MESSAGES},
waits AS (
    SELECT *, min(published_at) FILTER (status = 'pending') OVER (PARTITION BY order_id, order_date) AS pending_since
    FROM readable
),
outcomes AS (
    SELECT order_id, order_date, pending_since,
           min(published_at) FILTER (status IN ('completed', 'cancelled') AND published_at >= pending_since)
               AS settled_at
    FROM waits GROUP BY order_id, order_date, pending_since
)
SELECT * FROM outcomes
WHERE pending_since + INTERVAL 24 HOUR < coalesce(settled_at, (SELECT max(published_at) FROM readable))
"""

STREAM_FEED_TO_SILVER = f"WITH {ACCEPTED} SELECT * FROM silver"

PUBLISH_AND_CONSUME = f"""
WITH {FEED},
sent AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY ingest_seq) - 1 AS message_offset FROM feed),
firsts AS (
    SELECT * FROM sent
    QUALIFY count(*) OVER (PARTITION BY run_id, message_offset // 10) = 10
        AND ingest_seq = min(ingest_seq) OVER (PARTITION BY run_id, message_offset // 10, order_id)
)
SELECT run_id AS partition_id, message_offset, order_id, city, {round_to_cents("amount")} AS amount, status, order_date,
       {LENIENT_AMOUNT_WITH_TAX} AS amount_with_tax, {month()} AS month
FROM firsts WHERE order_id IS NOT NULL AND {LENIENT_PREDICATE}
"""
