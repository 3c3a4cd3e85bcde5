"""Random samples of the raw feed for manual review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.quality.rejections import with_rejection_reasons
from orderlake.quality.run_report import compute_run_counters


def draw_stratified_sample(
    feed: DataFrame, rows_per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `rows_per_stratum` rows from each run's accepted rows and from its rejected rows.

    Rows with the lowest seeded hash of `ingest_seq` are selected, so the sample is deterministic for a given
    seed. Each task applies the limit locally before the shuffle.
    """
    stratum_window = Window.partitionBy("run_id", "accepted").orderBy(
        "lot", "ingest_seq"
    )
    sampled = (
        with_rejection_reasons(feed)
        .withColumns(
            {
                "accepted": F.col("reasons") == "",
                "lot": F.xxhash64(F.lit(seed), "ingest_seq"),
            }
        )
        .withColumn("place", F.row_number().over(stratum_window))
        .where(F.col("place") <= rows_per_stratum)
    )
    stratum_rows = F.when(F.col("accepted"), F.col("accepted_rows")).otherwise(
        F.col("rejected_rows")
    )
    return sampled.join(compute_run_counters(feed), "run_id").select(
        "ingest_seq",
        "run_id",
        "order_id",
        "city",
        "amount",
        "status",
        "accepted",
        stratum_rows.alias("stratum_rows"),
    )
