"""DuckDB reference SQL that the tests use to compute the expected results of this package's queries."""

from orderlake.support.sql_fragments import (
    ACCEPTED,
    CURRENT_ROWS,
    FEED,
    QUALITY,
    REVENUE_METRICS,
    TOTAL_CENTS,
    UNROUNDED_TOTAL,
    to_millionths,
    month,
)

SAVED_REPORTS_RUN = f"""
WITH {QUALITY},
latest AS (SELECT * FROM quality ORDER BY calculated_at DESC, run_id DESC LIMIT 5)
SELECT 1 AS position, 'latest_data_quality_report' AS report, count(*) AS result_rows,
       CAST(coalesce(sum(total_raw_rows), 0) AS BIGINT) AS counted
FROM latest
UNION ALL SELECT 2, 'raw_data_quality_overview', 1, count(*) FROM feed
UNION ALL SELECT 3, 'revenue_by_city', count(DISTINCT city), count(*) FROM silver
UNION ALL SELECT 4, 'revenue_by_day', count(*), CAST(coalesce(sum(total_orders), 0) AS BIGINT) FROM gold
"""

REVENUE_BY_CITY = f"""
WITH {CURRENT_ROWS}
SELECT city, count(*) AS total_orders, {REVENUE_METRICS} FROM current_rows GROUP BY city ORDER BY 3 DESC, city
"""

REVENUE_BY_DAY = (
    f"WITH {ACCEPTED} SELECT * EXCLUDE (run_id) FROM gold ORDER BY order_date"
)

RAW_QUALITY_OVERVIEW = f"""
WITH {FEED}
SELECT count(*) AS total_raw_rows,
       count(*) FILTER (amount IS NULL) AS null_amount_count,
       count(*) FILTER (amount < 0) AS negative_amount_count,
       count(*) FILTER (coalesce(city, '') = '') AS empty_city_count,
       count(*) FILTER (status <> 'completed') AS not_completed_orders
FROM feed
"""

LATEST_QUALITY_REPORTS = f"""
WITH {QUALITY}
SELECT * EXCLUDE (run_id, calculated_at) FROM quality ORDER BY calculated_at DESC, run_id DESC LIMIT 5
"""

REVENUE_TAX_CUBE = f"""
WITH {CURRENT_ROWS}
SELECT ['month_city', 'month', 'city', 'total'][grouping(month, city) + 1] AS level, month, city,
       count(*) AS total_orders, count(DISTINCT customer_id) AS customers, {UNROUNDED_TOTAL} AS net_revenue,
       sum({to_millionths("amount_with_tax")}) / 1000000 AS gross_revenue,
       sum({to_millionths("amount_with_tax")} - {to_millionths()}) / 1000000 AS tax
FROM current_rows GROUP BY CUBE (month, city) HAVING count(*) > 0
"""

CITY_REVENUE_TREND = f"""
WITH {CURRENT_ROWS},
calendar AS (
    SELECT city, CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS order_date
    FROM current_rows GROUP BY city
),
series AS (
    SELECT city, order_date, count(amount) AS total_orders, coalesce(sum({to_millionths()}), 0) AS total
    FROM calendar LEFT JOIN current_rows USING (city, order_date) GROUP BY city, order_date
)
SELECT city, order_date, total_orders, total / 1000000 AS revenue,
       avg(total) OVER (PARTITION BY city ORDER BY order_date ROWS 6 PRECEDING) / 1000000 AS avg_7d,
       sum(total) OVER (PARTITION BY city, {month()} ORDER BY order_date) / 1000000 AS month_to_date,
       lag(total, 7) OVER (PARTITION BY city ORDER BY order_date) / 1000000 AS week_before
FROM series
"""

TOP_CITIES_PER_MONTH = f"""
WITH {CURRENT_ROWS},
totals AS (SELECT month, city, {TOTAL_CENTS} AS cents FROM current_rows GROUP BY month, city),
ranked AS (
    SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY cents DESC, city) AS INTEGER) AS position,
           city, cents / 100 AS total_revenue, cents / nullif(sum(cents) OVER (PARTITION BY month), 0) AS share
    FROM totals
)
SELECT ranked.*, earlier.position AS previous_position, earlier.total_revenue AS previous_revenue
FROM ranked LEFT JOIN ranked AS earlier
  ON earlier.city = ranked.city AND earlier.month = {month("CAST(ranked.month || '-01' AS DATE) - 1")}
WHERE ranked.position <= 10
"""

_PERCENTILES = ", ".join(
    f"amounts[({p} * len(amounts) + 99) // 100] AS p{p}" for p in (25, 50, 75, 90, 99)
)

ORDER_VALUE_PERCENTILES = f"""
WITH {CURRENT_ROWS},
sorted AS (
    SELECT month, list(amount ORDER BY amount) AS amounts
    FROM (SELECT month, amount FROM current_rows UNION ALL SELECT 'all', amount FROM current_rows)
    GROUP BY month
)
SELECT month, len(amounts) AS total_orders, {_PERCENTILES} FROM sorted
"""

CUSTOMER_REVENUE_RANKING = f"""
WITH {CURRENT_ROWS},
totals AS (
    SELECT customer_id, count(*) AS total_orders, min(order_date) AS first_order, max(order_date) AS last_order,
           {TOTAL_CENTS} AS cents
    FROM current_rows GROUP BY customer_id
)
SELECT * EXCLUDE (cents), cents / 100 AS total_revenue, row_number() OVER best AS position,
       sum(cents) OVER best / nullif(sum(cents) OVER (), 0) AS cumulative_share
FROM totals WINDOW best AS (ORDER BY cents DESC, customer_id)
"""

COHORT_RETENTION = f"""
WITH {CURRENT_ROWS},
members AS (
    SELECT customer_id, min(order_date) AS first_order, {month("min(order_date)")} AS cohort_month
    FROM current_rows GROUP BY customer_id
),
cohorts AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', first_order, order_date) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
       {UNROUNDED_TOTAL} AS revenue
FROM current_rows JOIN members USING (customer_id) JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
"""
