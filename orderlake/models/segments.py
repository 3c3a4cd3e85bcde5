"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum
from orderlake.support.scratch import materialize

RFM_FEATURES = ("recency", "frequency", "value")

# Fitting converges once no centroid moves more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 100


def segment_customers(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each customer's days since last order, order count, revenue and segment.

    Recency, log order count and log revenue are standardized so that they carry equal weight.
    Segments are numbered from 0 by ascending revenue, and none is empty if there are enough distinct customers.
    """
    customers = materialize(
        orders.groupBy("customer_id").agg(
            F.unix_date(F.max("order_date")).alias("last_day"),
            F.count("*").alias("total_orders"),
            exact_sum(F.col("amount")).cast("double").alias("revenue"),
        ),
        "customers",
    )
    raw_features = dict(
        zip(
            RFM_FEATURES,
            (-F.col("last_day"), F.log("total_orders"), F.log1p("revenue")),
        )
    )
    stats = customers.agg(
        F.max("last_day").alias("today"),
        *[
            F.struct(F.avg(value), F.stddev_pop(value)).alias(name)
            for name, value in raw_features.items()
        ],
    ).first()
    features = customers.withColumns(
        {
            name: _standardize(value, *stats[name])
            for name, value in raw_features.items()
        }
    )

    centroids = [[0.0] * len(RFM_FEATURES)]
    if stats.today is not None:
        # The block solver fails if it finds fewer distinct points than segments.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            solver="row",
        )
        model = kmeans.fit(
            features.select(array_to_vector(F.array(*RFM_FEATURES)).alias("features"))
        )
        centroids = _reseed_empty_clusters(
            features, [c.tolist() for c in model.clusterCenters()], num_segments
        )
    return features.select(
        "customer_id",
        (F.lit(stats.today).cast("int") - F.col("last_day")).alias("recency_days"),
        "total_orders",
        "revenue",
        _find_nearest_centroid(sorted(centroids, key=lambda c: c[::-1]))[
            "segment"
        ].alias("segment"),
    )


def _standardize(value: Column, mean: float | None, stddev: float | None) -> Column:
    return (value - mean) / stddev if stddev else F.lit(0.0)


def _find_nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct with the squared `distance` to the nearest centroid and its index as `segment`."""
    distances = [
        sum(F.pow(F.col(name) - coord, 2) for name, coord in zip(RFM_FEATURES, c))
        for c in centroids
    ]
    candidates = [
        F.struct(dist.alias("distance"), F.lit(i).alias("segment"))
        for i, dist in enumerate(distances)
    ]
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    features: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Reseed clusters that k-means left empty with the points farthest from their nearest centroid."""
    while True:
        non_empty_clusters, max_distance, farthest_point = (
            features.withColumn("nearest", _find_nearest_centroid(centroids))
            .agg(
                F.collect_set("nearest.segment"),
                F.max("nearest.distance"),
                F.max_by(F.array(*RFM_FEATURES), "nearest.distance"),
            )
            .first()
        )
        centroids = [centroids[index] for index in sorted(non_empty_clusters)]
        if len(centroids) == num_clusters or max_distance == 0:
            return centroids
        centroids.append(farthest_point)
