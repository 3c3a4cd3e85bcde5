"""Entry points that run the readers and writers on the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources import api_pages, exports, topics
from orderlake.sources.datasets import read_table
from orderlake.support.scratch import create_scratch_folder


def api_pages_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the shop's JSON pages into typed records numbered in arrival order, flagging malformed input."""
    return api_pages.parse_page_records(
        read_table(spark, data_dir, "shop_api_pages")
    ).drop("text")


def export_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast exported order ids to 32-bit integers and parse order dates, flagging values that fail to convert."""
    return exports.cast_export_types(read_table(spark, data_dir, "shop_exports"))


def publish_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the raw feed as JSON messages to a scratch folder and read the published messages back."""
    folder = create_scratch_folder(spark, "topic").path
    topics.publish(read_table(spark, data_dir, "order_feed"), folder)
    return topics.read_published(spark, folder)
