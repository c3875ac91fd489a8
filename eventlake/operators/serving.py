"""Gold -> serving rows: flattening, key checks, the incremental high-water mark, consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators.metrics import flatten_window

MINUTE_KEYS = ("window_start", "window_end")
CATEGORY_KEYS = ("window_start", "window_end", "category")


def serving_rows(gold: DataFrame) -> DataFrame:
    """Gold rows as serving rows: the window bounds as zone-less UTC, then the other columns."""
    return flatten_window(gold, zoneless=True)


def key_violations(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Distinct keys that break a primary key: any NULL part, or more than one row.

    NULL parts group together. ``copies`` counts rows with the key.
    """
    any_null = F.greatest(*[F.col(k).isNull() for k in keys])
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("reason", F.when(any_null, F.lit("null_key")).when(F.col("copies") > 1, F.lit("repeated_key")))
        .where(F.col("reason").isNotNull())
    )


def high_water_mark(serving: DataFrame, column: str = "window_end") -> Column:
    """The newest loaded ``window_end`` as a scalar; NULL for an empty table."""
    return serving.agg(F.max(column)).scalar()


def high_water_value(serving: DataFrame, column: str = "window_end") -> object:
    """The newest loaded ``window_end`` as a Python value (one aggregate row); ``None`` for an empty table."""
    return serving.agg(F.max(column)).first()[0]


def rows_after(rows: DataFrame, mark: object, column: str = "window_end") -> DataFrame:
    """Rows strictly after the mark; all rows when there is no mark (``None``).

    The mark is a literal, so the comparison reaches the Parquet scan. It
    goes in as text, which no time zone shifts.
    """
    if mark is None:
        return rows
    return rows.where(F.col(column) > F.lit(str(mark)).cast(rows.schema[column].dataType))


def consistency_check(served: DataFrame, gold: DataFrame) -> DataFrame:
    """Compare a category serving table with category gold, key by key.

    'missing': only in gold, at or before the served mark (an incremental
    load will never add it); 'stale': in both, and the served count equals
    none of the key's gold counts; 'extra': only served. Gold rows with a
    NULL category are ignored; later gold keys and agreeing keys give no row.
    Both sides are unioned and aggregated per (key, count), then per key, so
    repeated gold keys never collect into one list.
    """
    keys = list(CATEGORY_KEYS)
    mark = served.agg(F.max("window_end")).scalar()
    gold_rows = serving_rows(gold).where(F.col("category").isNotNull())
    tagged = served.select(*keys, "count", F.lit(True).alias("is_served")).unionByName(
        gold_rows.select(*keys, "count", F.lit(False).alias("is_served"))
    )
    per_count = tagged.groupBy(*keys, "count").agg(
        F.bool_or("is_served").alias("in_served"), F.bool_or(~F.col("is_served")).alias("in_gold")
    )
    per_key = per_count.groupBy(*keys).agg(
        F.bool_or("in_served").alias("has_served"),
        F.bool_or("in_gold").alias("has_gold"),
        F.bool_or(F.col("in_served") & F.col("in_gold")).alias("agrees"),
        F.max(F.when(F.col("in_served"), F.col("count"))).alias("served_count"),
        F.min(F.when(F.col("in_gold"), F.col("count"))).alias("gold_count"),
    )
    status = (
        F.when(~F.col("has_served") & (F.col("window_end") <= mark), F.lit("missing"))
        .when(F.col("has_served") & F.col("has_gold") & ~F.col("agrees"), F.lit("stale"))
        .when(F.col("has_served") & ~F.col("has_gold"), F.lit("extra"))
    )
    return (
        per_key.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(*keys, "status", "served_count", "gold_count")
    )
