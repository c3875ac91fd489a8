"""Dashboard datasets over the serving tables: time series, category distribution and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_series(
    serving: DataFrame,
    grain: str,
    keys: tuple[str, ...] = (),
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Sum of ``count`` per ``date_trunc(grain, window_start)`` bucket (and keys), within ``[start, end)``.

    Bounds are zone-less UTC literals; they filter before the aggregate and
    reach the Parquet scan as pushed filters.
    """
    df = serving
    if start is not None:
        df = df.where(F.col("window_start") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        df = df.where(F.col("window_start") < F.lit(end).cast("timestamp_ntz"))
    return df.groupBy(F.date_trunc(grain, "window_start").cast("timestamp_ntz").alias("bucket"), *keys).agg(
        F.sum("count").cast("bigint").alias("events")
    )


def category_distribution(serving_category: DataFrame) -> DataFrame:
    """Events per category and each category's share of all events."""
    total = serving_category.agg(F.sum("count")).scalar()
    return (
        serving_category.groupBy("category")
        .agg(F.sum("count").cast("bigint").alias("events"))
        .withColumn("share", F.coalesce(F.try_divide("events", total), F.lit(0.0)).cast("double"))
    )


def kpis(serving_minute: DataFrame, serving_category: DataFrame) -> DataFrame:
    """One KPI row: totals, active minutes, mean and peak per minute, category count and top category.

    The category figures are scalar subqueries over their own aggregate, so
    the two tables are never joined.
    """
    per_category = serving_category.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("count").alias("events")
    )
    category_count = per_category.agg(F.count(F.lit(1))).scalar()
    top_category = per_category.where(F.col("events").isNotNull()).agg(
        F.min_by("category", F.struct((-F.col("events")).alias("neg"), F.col("category").alias("c")))
    ).scalar()
    minute = serving_minute.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_events"),
        F.count_if(F.col("count") > 0).alias("active_minutes"),
        F.max("count").cast("bigint").alias("peak_per_minute"),
    )
    return minute.select(
        "total_events",
        "active_minutes",
        (F.col("total_events") / F.nullif(F.col("active_minutes"), F.lit(0))).cast("double").alias("mean_per_minute"),
        "peak_per_minute",
        category_count.cast("bigint").alias("category_count"),
        top_category.alias("top_category"),
    )
