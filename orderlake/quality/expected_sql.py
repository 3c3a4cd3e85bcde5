"""DuckDB reference SQL that tests use to compute the expected results of this package's queries."""

from orderlake.schemas import ORDER_VALUE_COLUMNS
from orderlake.support.sql_fragments import (
    ACCEPTED,
    EXPORTS,
    FEED,
    LENIENT_PREDICATE,
    LENIENT_AMOUNT_WITH_TAX,
    QUALITY,
    RUN_DATE,
    SOURCE_OR_DEFAULT,
    STRICT_PREDICATE,
    STRICT_AMOUNT_WITH_TAX,
    divide_half_even,
    parse_iso_date,
    to_millionths,
    month,
    round_to_cents,
)

QUALITY_REPORT = f"WITH {QUALITY} SELECT * FROM quality"

QUALITY_SCORE_ALERTS = f"""
WITH {QUALITY},
scores AS (
    SELECT run_id, {SOURCE_OR_DEFAULT} AS source_system, total_raw_rows, round(data_quality_score * 100) AS hundredths
    FROM quality JOIN load_runs USING (run_id)
),
histories AS (
    SELECT *, (SELECT list(hundredths ORDER BY run_id DESC)[:7] FROM scores AS earlier
               WHERE earlier.source_system = scores.source_system AND earlier.run_id < scores.run_id
                 AND earlier.total_raw_rows > 0) AS recent
    FROM scores
),
baselines AS (SELECT *, CASE WHEN len(recent) >= 3 THEN list_median(recent) END AS usual FROM histories)
SELECT run_id, source_system, total_raw_rows, hundredths / 100 AS score, usual / 100 AS baseline,
       CASE WHEN total_raw_rows = 0 THEN 'empty' WHEN usual - hundredths > 1500 THEN 'drop' ELSE 'none' END AS alert
FROM baselines
"""

REJECTED_ROWS = f"""
WITH {ACCEPTED}
SELECT * EXCLUDE (is_first), concat_ws(',',
       CASE WHEN NOT is_first THEN 'duplicate' END,
       CASE WHEN amount IS NULL THEN 'missing_amount' END,
       CASE WHEN amount < 0 THEN 'negative_amount' END,
       CASE WHEN amount = 0 THEN 'zero_amount' END,
       CASE WHEN coalesce(city, '') = '' THEN 'missing_city' END,
       CASE WHEN status IS DISTINCT FROM 'completed' THEN 'not_completed' END) AS reasons
FROM marked ANTI JOIN accepted USING (ingest_seq)
"""

REJECTION_FUNNEL = f"""
WITH {ACCEPTED},
rules(step, rule) AS (
    VALUES (1, 'duplicate'), (2, 'missing_amount'), (3, 'non_positive_amount'),
           (4, 'null_city'), (5, 'empty_city'), (6, 'not_completed')
),
outcomes AS (
    SELECT {SOURCE_OR_DEFAULT} AS source_system, unnest([1, 2, 3, 4, 5, 6]) AS step,
           CASE WHEN NOT is_first THEN 1 WHEN amount IS NULL THEN 2 WHEN amount <= 0 THEN 3
                WHEN city IS NULL THEN 4 WHEN city = '' THEN 5
                WHEN status IS DISTINCT FROM 'completed' THEN 6 ELSE 7 END AS dropped_at
    FROM marked LEFT JOIN load_runs USING (run_id)
)
SELECT source_system, step, rule, count(*) FILTER (dropped_at >= step) AS rows_in,
       count(*) FILTER (dropped_at = step) AS rows_dropped, count(*) FILTER (dropped_at > step) AS rows_out
FROM outcomes JOIN rules USING (step)
GROUP BY source_system, step, rule
"""

CLEANING_RULES_COMPARISON = f"""
WITH {ACCEPTED}
SELECT {month()} AS month, count(*) AS lenient_rows, count(*) FILTER ({STRICT_PREDICATE}) AS strict_rows,
       count(*) FILTER (amount = 0) AS zero_amount_rows,
       count(*) FILTER (amount > 0 AND city = '') AS empty_city_rows,
       coalesce(sum({to_millionths(STRICT_AMOUNT_WITH_TAX)}) FILTER ({STRICT_PREDICATE}), 0) / 1000000 AS strict_taxed,
       sum({to_millionths(LENIENT_AMOUNT_WITH_TAX)}) / 1000000 AS lenient_taxed
FROM marked WHERE is_first AND {LENIENT_PREDICATE}
GROUP BY 1
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in ORDER_VALUE_COLUMNS
)

DUPLICATE_CONFLICTS = f"""
WITH {ACCEPTED}
SELECT run_id, order_id, count(*) AS copies, min(ingest_seq) AS first_seq,
       count(DISTINCT ({", ".join(ORDER_VALUE_COLUMNS)})) AS variants, concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing,
       bool_or(NOT is_first AND {STRICT_PREDICATE}) AND NOT bool_or(is_first AND {STRICT_PREDICATE}) AS lost_valid_copy
FROM marked WHERE order_id IS NOT NULL
GROUP BY run_id, order_id HAVING count(*) > 1
"""

_MEASURES = {
    "order_id": "value",
    "customer_id": "value",
    "order_date": "value - DATE '1970-01-01'",
    "city": "nullif(length(value), 0)",
    "amount": "value",
    "status": "nullif(length(value), 0)",
}

COLUMN_PROFILE = f"WITH {FEED}" + "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(measure) AS missing_count,
           count(DISTINCT value) FILTER (measure IS NOT NULL) AS distinct_count,
           coalesce(max(copies) FILTER (measure IS NOT NULL), 0) AS top_count,
           min(measure) AS low, max(measure) AS high
    FROM (SELECT {name} AS value, CAST({measure} AS DOUBLE) AS measure,
                 count(*) OVER (PARTITION BY {name}) AS copies FROM feed)
    """ for name, measure in _MEASURES.items())

FEED_CONSTRAINT_CHECKS = f"""
WITH {FEED},
tested AS (
    SELECT run_id, ingest_seq,
           order_id IS NULL AS order_id_required,
           customer_id IS NULL AS customer_id_required,
           order_date IS NULL AS order_date_required,
           coalesce(status, '') NOT IN ('completed', 'cancelled', 'pending') AS status_known,
           coalesce(order_date > {RUN_DATE}, false) AS date_not_future,
           coalesce(amount <> {round_to_cents("amount")}, false) AS whole_cents,
           started_at IS NULL AS run_listed
    FROM feed LEFT JOIN load_runs USING (run_id)
)
SELECT run_id, rule, count(*) AS checked_rows, count(*) FILTER (broken) AS violations,
       min(ingest_seq) FILTER (broken) AS first_seq
FROM (UNPIVOT tested ON COLUMNS(* EXCLUDE (run_id, ingest_seq)) INTO NAME rule VALUE broken)
GROUP BY run_id, rule
"""

LATE_ARRIVAL_PROFILE = f"""
WITH first_seen AS (
    SELECT * FROM order_feed WHERE order_id IS NOT NULL
    QUALIFY ingest_seq = min(ingest_seq) OVER (PARTITION BY order_id)
),
delays AS (
    SELECT {SOURCE_OR_DEFAULT} AS source_system, CAST({RUN_DATE} - order_date AS INTEGER) AS delay_days
    FROM first_seen JOIN load_runs USING (run_id) WHERE order_date IS NOT NULL
)
SELECT DISTINCT *, count(*) OVER (PARTITION BY source_system, delay_days) AS orders,
       cume_dist() OVER (PARTITION BY source_system ORDER BY delay_days) AS arrived_share
FROM delays
"""

AMOUNT_DRIFT = f"""
WITH {FEED},
amounts AS (SELECT run_id, source_system, amount FROM feed JOIN load_runs USING (run_id) WHERE amount > 0),
pairs AS (
    SELECT run_id, lag(run_id) OVER source AS previous_run_id, count(*) AS value_count,
           lag(count(*)) OVER source AS previous_count, avg(amount) / lag(avg(amount)) OVER source AS mean_ratio
    FROM amounts GROUP BY run_id, source_system
    WINDOW source AS (PARTITION BY source_system ORDER BY run_id)
),
pooled AS (
    SELECT pairs.*, amount, 1 AS own FROM pairs JOIN amounts USING (run_id)
    UNION ALL SELECT pairs.*, amount, 0 FROM pairs JOIN amounts ON amounts.run_id = previous_run_id
),
gaps AS (
    SELECT *, abs(sum(own) OVER up_to / value_count - sum(1 - own) OVER up_to / previous_count) AS gap
    FROM pooled WHERE previous_run_id IS NOT NULL
    WINDOW up_to AS (PARTITION BY run_id ORDER BY amount)
)
SELECT run_id, previous_run_id, value_count, previous_count, max(gap) AS distance, max(mean_ratio) AS mean_ratio
FROM gaps GROUP BY ALL
"""

MISSING_CITY_BACKFILL = """
SELECT lacking.ingest_seq, lacking.order_id, lacking.customer_id,
       donor.city AS filled_city, donor.ingest_seq AS donor_seq
FROM (SELECT * FROM order_feed WHERE coalesce(city, '') = '') AS lacking
ASOF LEFT JOIN (SELECT * FROM order_feed WHERE city <> '') AS donor
  ON donor.customer_id = lacking.customer_id AND lacking.ingest_seq > donor.ingest_seq
"""

RECOVERABLE_ORDERS = f"""
WITH {ACCEPTED},
candidates AS (
    SELECT *, 'later_copy' AS repair FROM feed
    UNION ALL
    SELECT feed.* REPLACE (filled_city AS city), 'filled_city'
    FROM feed JOIN ({MISSING_CITY_BACKFILL}) USING (ingest_seq)
)
SELECT * EXCLUDE (repair), {STRICT_AMOUNT_WITH_TAX} AS amount_with_tax, {month()} AS month, repair
FROM candidates ANTI JOIN accepted USING (run_id, order_id)
WHERE order_id IS NOT NULL AND {STRICT_PREDICATE}
QUALIFY row_number() OVER (PARTITION BY run_id, order_id ORDER BY repair = 'filled_city', ingest_seq) = 1
"""

REPEATED_EXTRACTS = f"""
WITH {FEED},
deliveries AS (SELECT DISTINCT run_id, (order_id, customer_id, order_date, city, amount, status) AS record FROM feed),
traced AS (
    SELECT run_id, nullif(first_run, run_id) AS origin
    FROM deliveries JOIN (SELECT record, min(run_id) AS first_run FROM deliveries GROUP BY record) USING (record)
)
SELECT run_id, count(*) AS records, count(origin) AS repeated_records, count(origin) / count(*) AS repeated_share,
       first(origin ORDER BY shared DESC, origin) AS repeats_run_id
FROM (SELECT *, count(origin) OVER (PARTITION BY run_id, origin) AS shared FROM traced)
GROUP BY run_id
"""

SAMPLE_POPULATION = f"""
WITH {ACCEPTED}
SELECT ingest_seq, run_id, order_id, city, amount, status, is_first AND {STRICT_PREDICATE} AS kept,
       count(*) OVER (PARTITION BY run_id, kept) AS stratum_rows,
       (row_number() OVER (PARTITION BY run_id, kept ORDER BY ingest_seq) - 0.5) / stratum_rows AS relative_rank
FROM marked
"""

EXPORT_QUALITY_REPORT = f"""
WITH {EXPORTS},
marked AS (SELECT *, ingest_seq = min(ingest_seq) OVER (PARTITION BY export_date, order_id) AS is_first FROM exports),
judged AS (
    SELECT *, 'strict' AS rules, {STRICT_PREDICATE} AS passes FROM marked UNION ALL SELECT *, 'lenient', {LENIENT_PREDICATE} FROM marked
)
SELECT export_date, rules, count(*) AS total_raw_rows,
       count(*) FILTER (NOT is_first) AS duplicate_order_ids,
       count(*) FILTER (amount IS NULL) AS null_amount_count,
       count(*) FILTER (amount < 0) AS negative_amount_count,
       count(*) FILTER (coalesce(city, '') = '') AS null_city_count,
       count(*) FILTER (is_first AND passes AND (order_date IS NULL OR {parse_iso_date("order_date")} IS NOT NULL))
           AS accepted_rows,
       total_raw_rows - accepted_rows AS rejected_rows,
       {divide_half_even("accepted_rows * 10000", "total_raw_rows")} / 100 AS data_quality_score
FROM judged GROUP BY export_date, rules
"""
