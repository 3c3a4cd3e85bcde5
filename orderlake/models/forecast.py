"""Top-down forecast of daily revenue per city, backtested on the most recent weeks.

Most cities have too few orders to fit their own weekly seasonality or trend. Both are therefore fitted on
the total across all cities, and that forecast is allocated by each city's recent share of revenue.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import exact_sum
from orderlake.support.scratch import materialize

WEEK = 7
HALF_LIFE_DAYS = 91
MIN_DAYS_FOR_TREND = 8 * WEEK


def backtest(orders: DataFrame, horizon: int = 4 * WEEK) -> DataFrame:
    """Hold out the last `horizon` days, and forecast them for every city that has earlier orders.

    Each row has the day's `actual` revenue, the `forecast`, and a seasonal `naive` baseline: the revenue on
    the same weekday in the last week before the holdout period.
    """
    daily_revenue = materialize(
        orders.groupBy("city", F.unix_date("order_date").alias("day")).agg(
            exact_sum(F.col("amount")).alias("revenue")
        ),
        "city-days",
    )
    total_by_day = dict(
        daily_revenue.groupBy("day").agg(F.sum("revenue").cast("double")).collect()
    )
    origin = max(total_by_day, default=0) - horizon
    total_by_age = {
        origin - day: revenue for day, revenue in total_by_day.items() if day <= origin
    }
    weighted_total = sum(
        revenue * 0.5 ** (age / HALF_LIFE_DAYS)
        for age, revenue in sorted(total_by_age.items())
    )

    days_ahead = F.col("ahead")
    revenue = F.col("revenue").cast("double")
    city_stats = (
        daily_revenue.withColumn("ahead", F.col("day") - origin)
        .groupBy("city")
        .agg(
            F.sum(
                F.when(
                    days_ahead <= 0, revenue * F.pow(0.5, -days_ahead / HALF_LIFE_DAYS)
                )
            ).alias("weighted"),
            F.map_from_entries(
                F.collect_list(
                    F.when(days_ahead > -WEEK, F.struct(days_ahead, revenue))
                )
            ).alias("recent"),
        )
        .where(F.col("weighted").isNotNull())
    )
    city_share = F.zeroifnull(F.try_divide("weighted", F.lit(weighted_total)))
    return city_stats.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    ).select(
        "city",
        F.date_from_unix_date(days_ahead + origin).alias("order_date"),
        F.zeroifnull(F.try_element_at("recent", days_ahead)).alias("actual"),
        F.zeroifnull(F.try_element_at("recent", -F.pmod(-days_ahead, WEEK))).alias(
            "naive"
        ),
        (
            city_share
            * F.element_at(F.lit(_extrapolate(total_by_age, horizon)), days_ahead)
        ).alias("forecast"),
    )


def _extrapolate(total_by_age: dict[int, float], horizon: int) -> list[float]:
    """Forecast `horizon` daily totals from exponentially weighted weekday means, scaled by the linear trend."""
    if not any(total_by_age.values()):
        return [0.0] * horizon
    ages = np.arange(max(total_by_age) + 1)
    totals = np.array([total_by_age.get(age, 0.0) for age in range(len(ages))])
    weights = 0.5 ** (ages / HALF_LIFE_DAYS)
    level = np.average(totals, weights=weights)
    if len(ages) < WEEK:
        return [float(level)] * horizon

    weekday_means = np.bincount(ages % WEEK, weights * totals) / np.bincount(
        ages % WEEK, weights
    )
    future_ages = -np.arange(1, horizon + 1)
    forecast = weekday_means[future_ages % WEEK]
    if len(ages) >= MIN_DAYS_FOR_TREND and level > 0:
        trend = np.polyfit(
            ages, (totals - weekday_means[ages % WEEK]), deg=1, w=np.sqrt(weights)
        )
        forecast = forecast * np.maximum(1 + np.polyval(trend, future_ages) / level, 0)
    return forecast.tolist()
