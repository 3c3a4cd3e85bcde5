"""DuckDB reference SQL that the tests use to compute the expected results of this package's queries."""

from orderlake.support.sql_fragments import PAGE_RECORDS, parse_iso_date, month

API_PAGES_EXTRACT = f"""
WITH {PAGE_RECORDS}
SELECT page_id, CAST(position AS INTEGER) AS position, order_id, city, amount, status, order_date,
       CAST(NULL AS VARCHAR) AS problem
FROM records WHERE good
UNION ALL BY NAME
SELECT page_id, CAST(position AS INTEGER) AS position, 'bad_record' AS problem FROM records WHERE NOT good
UNION ALL BY NAME
SELECT page_id, 0 AS position, 'bad_page' AS problem FROM bodies WHERE body IS NULL
"""

EXPORT_TYPE_CHECK = f"""
WITH converted AS (
    SELECT *, TRY_CAST(order_id AS INTEGER) AS id, {parse_iso_date("order_date")} AS day FROM shop_exports
)
SELECT ingest_seq, id AS order_id, day AS order_date, {month("day")} AS month,
       CAST(year(day) * 100 + month(day) AS INTEGER) AS yyyymm,
       converted.order_id IS NOT NULL AND id IS NULL AS id_overflow,
       converted.order_date IS NOT NULL AND day IS NULL AS bad_date
FROM converted
"""
