"""DuckDB SQL fragments shared by the `expected_sql` modules.

Those modules provide a reference implementation of each query, favoring simplicity over scalability.
The tests compare the output of the Spark jobs against them.
"""


def round_to_cents(expr: str) -> str:
    return f"(round_even(({expr}) * 100, 0) / 100)"


def to_millionths(amount: str = "amount") -> str:
    return f"CAST(CAST({amount} AS DECIMAL(28, 6)) * 1000000 AS HUGEINT)"


def divide_half_even(numerator: str, denominator: str) -> str:
    """Return SQL that divides two non-negative integers, rounding half to even."""
    quotient = f"(({numerator}) // ({denominator}))"
    twice_remainder = f"2 * (({numerator}) % ({denominator}))"
    return f"({quotient} + CAST({twice_remainder} + {quotient} % 2 > {denominator} AS INTEGER))"


def month(date_expr: str = "order_date") -> str:
    return f"strftime({date_expr}, '%Y-%m')"


def parse_iso_date(expr: str) -> str:
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({expr} AS DATE) END"


def _get_json_type(field: str) -> str:
    return f"coalesce(json_type(doc, '$.{field}'), 'NULL')"


TOTAL_CENTS = divide_half_even(f"sum({to_millionths()})", "10000")
UNROUNDED_TOTAL = f"(sum({to_millionths()}) / 1000000)"
REVENUE_METRICS = f"""
    {TOTAL_CENTS} / 100 AS total_revenue,
    {divide_half_even(f"sum({to_millionths()})", "count(*) * 10000")} / 100 AS avg_order_value"""

STRICT_PREDICATE = "coalesce(amount > 0 AND city <> '' AND status = 'completed', false)"
LENIENT_PREDICATE = (
    "coalesce(amount >= 0 AND city IS NOT NULL AND status = 'completed', false)"
)
STRICT_AMOUNT_WITH_TAX = round_to_cents("amount * CAST(1.2 AS DOUBLE)")
LENIENT_AMOUNT_WITH_TAX = round_to_cents(
    f"{round_to_cents('amount')} * CAST(1.12 AS DOUBLE)"
)
SOURCE_OR_DEFAULT = "coalesce(source_system, 'python_generator')"
RUN_DATE = "CAST(started_at AT TIME ZONE 'UTC' AS DATE)"

FEED = "feed AS (SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM order_feed)"
EXPORTS = "exports AS (SELECT * REPLACE (CASE WHEN NOT isnan(amount) THEN amount END AS amount) FROM shop_exports)"

ACCEPTED = f"""{FEED},
marked AS (SELECT *, ingest_seq = min(ingest_seq) OVER (PARTITION BY run_id, order_id) AS is_first FROM feed),
accepted AS (
    SELECT * EXCLUDE (is_first), {STRICT_AMOUNT_WITH_TAX} AS amount_with_tax, {month()} AS month
    FROM marked WHERE is_first AND {STRICT_PREDICATE}
),
silver AS (SELECT * FROM accepted QUALIFY run_id = max(run_id) OVER (PARTITION BY month, order_id)),
gold AS (
    SELECT order_date, run_id, count(order_id) AS total_orders, {REVENUE_METRICS}
    FROM accepted WHERE order_date IS NOT NULL
    GROUP BY order_date, run_id
    QUALIFY run_id = max(run_id) OVER (PARTITION BY order_date)
)"""

QUALITY = f"""{ACCEPTED},
counters AS (
    SELECT run_id, started_at, source_system,
           count(ingest_seq) AS total_raw_rows,
           count(ingest_seq) FILTER (NOT is_first) AS duplicate_order_ids,
           count(ingest_seq) FILTER (amount IS NULL) AS null_amount_count,
           count(ingest_seq) FILTER (amount < 0) AS negative_amount_count,
           count(ingest_seq) FILTER (coalesce(city, '') = '') AS null_city_count,
           count(ingest_seq) FILTER (is_first AND {STRICT_PREDICATE}) AS accepted_rows
    FROM load_runs LEFT JOIN marked USING (run_id)
    GROUP BY ALL
),
quality AS (
    SELECT run_id, {RUN_DATE} AS check_date, * EXCLUDE (run_id, started_at, source_system),
           total_raw_rows - accepted_rows AS rejected_rows,
           {divide_half_even("accepted_rows * 10000", "greatest(total_raw_rows, 1)")} / 100 AS data_quality_score,
           started_at AS calculated_at
    FROM counters
)"""

CURRENT_ROWS = """current_rows AS (
    SELECT * FROM silver_history
    QUALIFY row_number() OVER (PARTITION BY month, order_id ORDER BY loaded_at DESC, row_seq DESC) = 1
)"""
LATEST_ROWS = """latest_rows AS (
    SELECT * FROM silver_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_seq DESC) = 1
)"""

# Extract the order fields from the JSON in `doc` and validate them against their declared types.
JSON_ORDER = f"""
    TRY_CAST(doc ->> '$.order_id' AS BIGINT) AS order_id,
    doc ->> '$.city' AS city,
    TRY_CAST(doc ->> '$.amount' AS DOUBLE) AS amount,
    doc ->> '$.status' AS status,
    {parse_iso_date("(doc ->> '$.order_date')")} AS order_date,
    coalesce(json_type(doc) = 'OBJECT', false) AS is_object,
    {_get_json_type("order_id")} = 'NULL'
        OR ({_get_json_type("order_id")} IN ('BIGINT', 'UBIGINT') AND order_id IS NOT NULL) AS id_fits,
    {_get_json_type("amount")} IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND {_get_json_type("city")} IN ('NULL', 'VARCHAR')
        AND {_get_json_type("status")} IN ('NULL', 'VARCHAR') AS values_fit,
    {_get_json_type("order_date")} = 'NULL' OR order_date IS NOT NULL AS date_fits"""

MESSAGES = f"""decoded AS (
    SELECT * EXCLUDE (doc), {JSON_ORDER}
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM order_messages)
),
messages AS (
    SELECT *, CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                   WHEN NOT is_object THEN 'not_object'
                   WHEN order_id IS NULL OR NOT id_fits THEN 'bad_order_id'
                   WHEN NOT values_fit THEN 'bad_type'
                   WHEN NOT date_fits THEN 'bad_date' END AS fault
    FROM decoded
),
readable AS (SELECT * FROM messages WHERE fault IS NULL),
last_messages AS (
    SELECT * FROM readable
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_date ORDER BY published_at DESC, partition_id DESC, message_offset DESC
    ) = 1
)"""

PAGE_RECORDS = f"""bodies AS (
    SELECT DISTINCT page_id, CASE WHEN json_valid(body) THEN CASE json_type(body) WHEN 'ARRAY' THEN body END END AS body
    FROM shop_api_pages
),
elements AS (
    SELECT page_id, unnest(docs) AS doc, generate_subscripts(docs, 1) AS position
    FROM (SELECT page_id, json_extract(body, '$[*]') AS docs FROM bodies)
),
records AS (
    SELECT page_id, position, {JSON_ORDER}, is_object AND id_fits AND values_fit AND date_fits AS good
    FROM elements
)"""
