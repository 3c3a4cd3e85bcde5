"""DuckDB reference SQL that produces the expected results for this package's query tests."""

from orderlake.support.sql_fragments import (
    ACCEPTED,
    CURRENT_ROWS,
    EXPORTS,
    FEED,
    LATEST_ROWS,
    LENIENT_PREDICATE,
    LENIENT_AMOUNT_WITH_TAX,
    PAGE_RECORDS,
    QUALITY,
    REVENUE_METRICS,
    SOURCE_OR_DEFAULT,
    STRICT_PREDICATE,
    parse_iso_date,
    to_millionths,
    month,
    round_to_cents,
)

MEDALLION_RUN = f"""
WITH {FEED},
first_copies AS (SELECT * FROM feed QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id))
SELECT order_date, count(order_id) AS total_orders, {REVENUE_METRICS}
FROM first_copies WHERE {STRICT_PREDICATE} AND order_date IS NOT NULL
GROUP BY order_date
"""

MEDALLION_REPEATED_RUNS = f"""
WITH order_feed AS (SELECT * FROM order_feed SEMI JOIN load_runs USING (run_id)), {QUALITY}
SELECT 'bronze' AS layer, {month()} AS month, count(*) AS stored_rows, count(order_id) AS order_count
FROM feed GROUP BY 2
UNION ALL SELECT 'silver', month, count(*), count(order_id) FROM silver GROUP BY 2
UNION ALL SELECT 'gold', {month()}, count(*), CAST(sum(total_orders) AS BIGINT) FROM gold GROUP BY 2
UNION ALL SELECT 'quality', {month("check_date")}, count(*), CAST(sum(accepted_rows) AS BIGINT)
FROM quality GROUP BY 2
"""

BRONZE_LANDING = f"""
WITH {FEED}
SELECT feed.* REPLACE (coalesce(city, '') AS city), {SOURCE_OR_DEFAULT} AS source_system, started_at AS loaded_at,
       CAST(year(order_date) * 100 + month(order_date) AS INTEGER) AS yyyymm
FROM feed LEFT JOIN load_runs USING (run_id)
"""

SILVER_CLEAN = f"WITH {ACCEPTED} SELECT * FROM accepted"

SILVER_UPSERT = f"""
WITH {ACCEPTED},
versions AS (
    SELECT *, false AS is_new, row_seq AS tie_break FROM silver_history
    UNION ALL BY NAME
    SELECT *, started_at AS loaded_at, true AS is_new, run_id AS tie_break
    FROM accepted JOIN load_runs USING (run_id)
)
SELECT order_id, customer_id, order_date, city, amount, status, amount_with_tax, month, loaded_at
FROM versions
QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY loaded_at DESC, is_new DESC, tie_break DESC) = 1
"""

SILVER_COMPACTION = f"WITH {CURRENT_ROWS} SELECT * FROM current_rows"

BAD_RUN_ROLLBACK = f"""
WITH {ACCEPTED},
bad AS (
    SELECT run_id FROM marked GROUP BY run_id HAVING 100 * count(*) FILTER (is_first AND {STRICT_PREDICATE}) < 30 * count(*)
),
good AS (
    SELECT * FROM accepted WHERE run_id NOT IN (FROM bad)
    QUALIFY run_id = max(run_id) OVER (PARTITION BY month, order_id)
)
SELECT silver.month, silver.order_id, silver.run_id AS bad_run_id,
       CASE WHEN good.run_id IS NULL THEN 'removed' ELSE 'restored' END AS action,
       good.run_id AS restored_run_id, good.ingest_seq AS restored_seq, good.amount
FROM silver LEFT JOIN good
  ON silver.month IS NOT DISTINCT FROM good.month AND silver.order_id IS NOT DISTINCT FROM good.order_id
WHERE silver.run_id IN (FROM bad)
"""

SILVER_MERGE_WITH_DELETES = f"""
WITH {FEED}, {LATEST_ROWS},
deciding AS (
    SELECT * FROM feed
    WHERE order_id IS NOT NULL AND (status = 'cancelled' OR ({STRICT_PREDICATE} AND order_date IS NOT NULL))
    QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY order_id)
)
SELECT order_id, customer_id, order_date, city, amount, month, 'kept' AS change
FROM latest_rows ANTI JOIN deciding USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_date, city, amount, {month()},
       CASE WHEN order_id IN (SELECT order_id FROM latest_rows) THEN 'updated' ELSE 'inserted' END
FROM deciding WHERE status = 'completed'
"""

GOLD_INCREMENTAL_REFRESH = f"""
WITH {ACCEPTED}, {CURRENT_ROWS},
merged AS (
    SELECT order_date, order_id, amount FROM current_rows ANTI JOIN silver USING (month, order_id)
    UNION ALL SELECT order_date, order_id, amount FROM silver
),
touched AS (
    SELECT order_date FROM current_rows SEMI JOIN silver USING (month, order_id)
    UNION SELECT order_date FROM silver WHERE order_date IS NOT NULL
)
SELECT order_date, count(order_id) AS total_orders, {REVENUE_METRICS}, order_date IN (FROM touched) AS refreshed
FROM merged WHERE order_date IS NOT NULL
GROUP BY order_date
"""

_CLEAN_EXPORTS = f"""{EXPORTS},
first_copies AS (
    SELECT *, {parse_iso_date("order_date")} AS day FROM exports
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY export_date, order_id)
),
cleaned AS (
    SELECT export_date, order_id, city, {round_to_cents("amount")} AS amount, status, day AS order_date,
           {LENIENT_AMOUNT_WITH_TAX} AS amount_with_tax, {month("day")} AS month
    FROM first_copies WHERE {LENIENT_PREDICATE} AND (first_copies.order_date IS NULL OR day IS NOT NULL)
)"""

FULL_REFRESH_LOAD = f"""
WITH {_CLEAN_EXPORTS}
SELECT * EXCLUDE (export_date) FROM cleaned WHERE export_date = (SELECT max(export_date) FROM exports)
"""

DAILY_REFRESH_TASKS = f"""
WITH {_CLEAN_EXPORTS},
extracted AS (SELECT export_date, count(*) AS extracted_rows FROM exports GROUP BY export_date)
SELECT export_date, extracted_rows, extracted_rows - count(amount) AS dropped_rows, count(amount) AS table_rows,
       count(DISTINCT month) AS table_months,
       coalesce(sum({to_millionths("amount_with_tax")}), 0) / 1000000 AS taxed_total
FROM extracted LEFT JOIN cleaned USING (export_date)
GROUP BY export_date, extracted_rows
"""

REPLACE_TABLE_LOAD = f"""
WITH {PAGE_RECORDS},
first_copies AS (
    SELECT * FROM records WHERE good
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY page_id, position) = 1
)
SELECT order_id, city, {round_to_cents("amount")} AS amount, status, CAST(order_date AS TIMESTAMP) AS order_date,
       {LENIENT_AMOUNT_WITH_TAX} AS amount_with_tax, {month()} AS month
FROM first_copies WHERE {LENIENT_PREDICATE}
"""

MEDALLION_LOAD_LOG = f"""
WITH order_feed AS (SELECT * FROM order_feed SEMI JOIN load_runs USING (run_id)), {ACCEPTED},
written AS (
    SELECT run_id, 'bronze' AS layer, CAST(ingest_seq AS VARCHAR) AS key FROM feed
    UNION ALL SELECT run_id, 'silver', CAST((month, order_id) AS VARCHAR) FROM accepted
    UNION ALL SELECT NULL, 'silver', CAST((month, order_id) AS VARCHAR) FROM silver_history
    UNION ALL SELECT DISTINCT run_id, 'gold', CAST(order_date AS VARCHAR) FROM accepted WHERE order_date IS NOT NULL
    UNION ALL SELECT run_id, 'quality', CAST(run_id AS VARCHAR) FROM load_runs
),
entries AS (SELECT *, unnest(['bronze', 'silver', 'gold', 'quality']) AS layer FROM load_runs)
SELECT e.run_id, e.layer, count(*) FILTER (w.run_id = e.run_id) AS rows_written,
       CASE rows_written WHEN 0 THEN 'skipped' ELSE 'written' END AS outcome,
       count(DISTINCT key) AS current_rows, started_at AS loaded_at
FROM entries e LEFT JOIN written w ON w.layer = e.layer AND coalesce(w.run_id <= e.run_id, true)
GROUP BY e.run_id, e.layer, started_at
"""

_DAILY_LAYER_METRICS = f"""
WITH {ACCEPTED}, {CURRENT_ROWS},
merged AS (
    SELECT order_date FROM silver
    UNION ALL SELECT order_date FROM current_rows ANTI JOIN silver USING (month, order_id)
)
SELECT order_date, orders, total_revenue
FROM (SELECT order_date, count(*) AS orders FROM merged WHERE order_date IS NOT NULL GROUP BY 1)
FULL JOIN gold USING (order_date)
"""
_DAILY_LAYER_METRICS_WITH_STATUS_VARIANTS = _DAILY_LAYER_METRICS.replace(
    "= 'completed'", "IN ('completed', 'COMPLETED', 'Completed')"
)

BRONZE_REPROCESS = f"""
SELECT order_date, coalesce(earlier.orders, 0) AS silver_before, coalesce(later.orders, 0) AS silver_after,
       earlier.total_revenue AS gold_before, later.total_revenue AS gold_after
FROM ({_DAILY_LAYER_METRICS}) earlier FULL JOIN ({_DAILY_LAYER_METRICS_WITH_STATUS_VARIANTS}) later USING (order_date)
"""
