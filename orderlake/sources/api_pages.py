"""Parse order records from saved responses of the shop's order listing API."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.order_json import (
    evaluate_once,
    parse_json_array,
    with_order_fields,
)
from orderlake.schemas import SHOP_ORDER
from orderlake.support.parallel import spread_by


def parse_page_records(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per array element, with a 1-based `position` and five typed order fields.

    `problem` is 'bad_record' for an element that is not a well-typed order object, and 'bad_page', at
    position 0, for a body that is not a single complete JSON array. These rows have null order fields, and
    `text` holds the malformed input. Pages are deduplicated on `page_id` and `body`.
    """
    body = F.col("body")
    is_bad_page = F.col("elements").isNull()
    elements = (
        spread_by(pages.select("page_id", "body"), "page_id")
        .distinct()
        .withColumn("elements", evaluate_once(parse_json_array(body)))
        .where(is_bad_page | (F.size("elements") > 0))
        .withColumn("bad_body", F.when(is_bad_page, body))
        .select(
            "page_id",
            "bad_body",
            F.posexplode_outer("elements").alias("index", "element"),
        )
    )
    is_valid = F.col("fault").isNull()
    record_json = F.when(F.col("element.is_object"), F.col("element.text"))
    return with_order_fields(elements, record_json, id_required=False).select(
        "page_id",
        F.coalesce(F.col("index") + 1, F.lit(0)).alias("position"),
        *[F.when(is_valid, F.col(name)).alias(name) for name in SHOP_ORDER.names],
        F.when(F.col("index").isNull(), "bad_page")
        .when(~is_valid, "bad_record")
        .alias("problem"),
        F.when(~is_valid, F.coalesce("bad_body", "element.text")).alias("text"),
    )
