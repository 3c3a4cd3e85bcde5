"""Serialize and parse order JSON for the order topic, the shop's order listing and JSON Lines files.

Most records are plain (see `plain_json`) and take a fast path that parses them directly into the target types.
The rest fall back to decoding the declared fields as variants and validating them. This is much slower, but it
prevents numbers from being coerced to strings and identifies the invalid field. For duplicate keys, the last
value is used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from orderlake.functions.dates import format_iso_date, parse_iso_date
from orderlake.functions.orders import amount_nan_to_null
from orderlake.functions.plain_json import plain_record
from orderlake.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    SHOP_ORDER,
    SHOP_RECORD,
    STRING,
    columns,
)

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Variant types compatible with each declared column type. VOID is a JSON null.
FITTING_VARIANT_TYPES = {
    BIGINT: ("VOID", "BIGINT"),
    DATE: ("VOID", "STRING"),
    DOUBLE: ("VOID", "BIGINT", "DECIMAL", "DOUBLE"),
    STRING: ("VOID", "STRING"),
}


def order_to_json() -> Column:
    """Serialize the current row as a single-line JSON order, writing missing values as explicit nulls."""
    converted = {
        "amount": amount_nan_to_null(),
        "order_date": format_iso_date(F.col("order_date")),
    }
    record = F.struct(
        *[converted.get(name, F.col(name)).alias(name) for name in SHOP_RECORD.names]
    )
    return F.to_json(
        record,
        {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"},
    )


def is_json_value(text: Column) -> Column:
    """Check whether `text` is exactly one complete JSON value of any type."""
    return _sealed(text, STRING, "%s").isNotNull()


def parse_json_array(text: Column) -> Column:
    """Return a (`text`, `is_object`) struct per element, or null unless `text` is exactly one complete JSON array."""
    # Parsing strips the quotes from string elements, so detect objects in a copy with all strings emptied.
    masked_elements = F.from_json(
        F.regexp_replace(text, JSON_STRING, '""'), ArrayType(STRING)
    )
    return F.zip_with(
        _sealed(text, ArrayType(STRING), "[%s]")[0],
        masked_elements,
        lambda element, masked: F.struct(
            element.alias("text"), masked.startswith("{").alias("is_object")
        ),
    )


def with_json_fields(
    rows: DataFrame, text: Column, schema: StructType, allow_nan: bool = False
) -> DataFrame:
    """Parse the JSON object in `text` into the columns of `schema`, listing type-mismatched fields in `misfits`.

    `misfits` is null unless the text is exactly one complete object. Fields may be missing or null, extra fields
    are ignored, and dates must be valid yyyy-MM-dd dates. With `allow_nan`, quoted or unquoted NaN is a valid number.
    """
    fast_path = F.col("_plain")
    fallback = F.col("_checked")
    values = {
        name: F.coalesce(fast_path[name], fallback["values"][name])
        for name in schema.names
    }
    return (
        rows.withColumn("_plain", evaluate_once(plain_record(text, schema)))
        .withColumn(
            "_checked",
            evaluate_once(
                F.when(
                    fast_path.isNull(),
                    _parse_and_validate_record(text, schema, allow_nan),
                )
            ),
        )
        .withColumns(
            {
                **values,
                "misfits": F.when(fast_path.isNotNull(), F.array()).otherwise(
                    fallback["misfits"]
                ),
            }
        )
        .drop("_plain", "_checked")
    )


def with_order_fields(rows: DataFrame, text: Column, id_required: bool) -> DataFrame:
    """Parse the shop order in `text` into five typed columns and a `fault` error code, which is null if it is valid.

    `fault` is the first failed check among 'not_object', 'bad_order_id' (not a 64-bit integer), 'bad_type'
    and 'bad_date' (not a valid yyyy-MM-dd date). Fields may be missing or null, except for a required id.
    """
    first_invalid_field = F.get("misfits", 0)
    error_code = (
        F.when(F.col("misfits").isNull(), "not_object")
        .when(
            (first_invalid_field == "order_id")
            | (F.col("order_id").isNull() & id_required),
            "bad_order_id",
        )
        .when(first_invalid_field == "order_date", "bad_date")
        .when(first_invalid_field.isNotNull(), "bad_type")
    )
    return (
        with_json_fields(rows, text, SHOP_ORDER)
        .withColumn("fault", evaluate_once(error_code))
        .drop("misfits")
    )


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that predicate pushdown cannot duplicate it."""
    return F.explode_outer(F.array(value))


def _parse_and_validate_record(
    text: Column, schema: StructType, allow_nan: bool
) -> Column:
    """Return a struct of `values` and `misfits`, or null unless `text` is exactly one complete JSON object."""

    def decode_variants(record: Column) -> Column:
        fields = [
            F.struct(
                record[field.name]
                .try_cast(STRING if field.dataType == DATE else field.dataType)
                .alias("value"),
                F.substring_index(
                    F.schema_of_variant(record[field.name]), "(", 1
                ).alias("type"),
            ).alias(field.name)
            for field in schema
        ]
        return F.when(record.isNotNull(), F.struct(*fields))

    def validate_fields(fields: Column) -> Column:
        values, invalid_fields = [], []
        for field in schema:
            value = fields[field.name]["value"]
            actual_type = fields[field.name]["type"]
            is_invalid = ~actual_type.isin(*FITTING_VARIANT_TYPES[field.dataType])
            if field.dataType == DATE:
                value = parse_iso_date(value)
                is_invalid |= (actual_type == "STRING") & value.isNull()
            elif field.dataType == DOUBLE and allow_nan:
                is_invalid &= ~F.isnan(value)
            values.append(value.alias(field.name))
            invalid_fields.append(F.when(is_invalid, field.name))
        result = F.struct(
            F.struct(*values).alias("values"),
            F.array_compact(F.array(*invalid_fields)).alias("misfits"),
        )
        return F.when(fields.isNotNull(), result)

    variant_schema = columns(**dict.fromkeys(schema.names, VariantType()))
    parsed = _sealed(
        text,
        variant_schema,
        f'{{"{schema.names[0]}":%s}}',
        allowNonNumericNumbers=str(allow_nan),
    )[0]
    return _bind_once(_bind_once(parsed, decode_variants), validate_fields)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _sealed(
    text: Column, data_type: DataType, sentinel_format: str, **options: str
) -> Column:
    """Parse `text` into the first element of an array; return null if it is malformed, truncated or the wrong shape.

    Spark's JSON parsers ignore anything after the first value. To detect trailing content, the text is parsed in an
    array with its own hash as a sentinel, which is the second element only if the text is exactly one complete value.
    """
    sentinel = F.xxhash64(text).cast("string")
    prefix, suffix = sentinel_format.split("%s")
    document = F.concat(
        F.lit('{"pair":['), text, F.lit(f",{prefix}"), sentinel, F.lit(suffix + "]}")
    )
    parsed = F.from_json(
        document,
        columns(pair=ArrayType(data_type), broken=STRING),
        STRICT_JSON | options,
    )

    def unwrap_if_valid(result: Column) -> Column:
        has_sentinel = F.get(result["pair"], 1).cast("string").contains(sentinel)
        return F.when(result["broken"].isNull() & has_sentinel, result["pair"])

    return _bind_once(parsed, unwrap_if_valid)
