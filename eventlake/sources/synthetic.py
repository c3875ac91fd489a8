"""Repeatable synthetic product views for load tests, as a batch table or a stream.

Every field is a pure function of (seed, row number), built from Spark hash
functions, so the same seed and row count give the same rows on any
cluster, and a stream at a given row rate yields the same rows as the batch
table. Users and products are uniform; categories are drawn with
probability weight / total weight, independently of the product.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

USERS = 100_000
PRODUCTS = 10_000
START = "2026-03-18T00:00:00Z"

def _draw(seed: int, field: str, i: Column, n: int) -> Column:
    """Near-uniform integer in [0, n) from (seed, field, i)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), i), F.lit(n))


def _uuid(seed: int, i: Column) -> Column:
    """8-4-4-4-12 lower-case hex text from the md5 of (seed, i): distinct across rows in practice."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), i.cast("string")))
    return F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12))


@dataclass
class Weights:
    """Categories with the part of [0, ``total``) that each one holds, as long as its weight.

    The range is cut into slots of ``width``, about as many as there are categories. ``parts`` has a row per category
    and slot it reaches into: ``slot, low, high, category``.
    """

    parts: DataFrame
    total: int
    width: int


def weight_ranges(weights: DataFrame) -> Weights:
    """Ranges for a table of ``category, weight``, in category order; categories without a positive weight get none."""
    held = weights.where("weight > 0").select("category", F.col("weight").cast("bigint").alias("weight"))
    total, count = held.agg(F.sum("weight"), F.count(F.lit(1))).first()
    if not total:
        raise ValueError("the weight table has no positive weight")
    width = -(-total // count)
    high = F.sum("weight").over(Window.orderBy("category", "weight").rowsBetween(Window.unboundedPreceding, 0))
    parts = held.withColumn("high", high).selectExpr(
        f"explode(sequence((high - weight) div {width}, (high - 1) div {width})) AS slot", "high - weight AS low", "high", "category"
    )
    return Weights(parts, total, width)


def derive_events(ids: DataFrame, id_col: str, seed: int, weights: Weights, start: str = START, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product views derived from a column of row numbers (batch or stream), after the columns to ``keep``."""
    i = F.col(id_col).cast("bigint")
    start_us = F.unix_micros(F.to_timestamp(F.lit(start)))
    ts = F.timestamp_micros(start_us + i * 1000)
    drawn = ids.withColumn("__drawn", _draw(seed, "category", i, weights.total))
    held = (F.expr(f"__drawn div {weights.width}") == F.col("slot")) & F.col("__drawn").between(F.col("low"), F.col("high") - 1)
    return drawn.join(weights.parts, held).select(
        *keep,
        _uuid(seed, i).alias("event_id"),
        (_draw(seed, "user", i, USERS) + 1).alias("user_id"),
        (_draw(seed, "product", i, PRODUCTS) + 1).alias("product_id"),
        "category",
        F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00")).alias("event_timestamp"),
    )


def synthetic_events(spark: SparkSession, n: int, seed: int, weights: Weights, start: str = START) -> DataFrame:
    """``n`` synthetic views, one per row number 0..n-1, timestamps ``start`` + i milliseconds."""
    return derive_events(spark.range(n), "id", seed, weights, start)


def synthetic_event_stream(
    spark: SparkSession,
    rows_per_batch: int | None,
    seed: int,
    weights: Weights,
    start: str = START,
    rows_per_second: int | None = None,
    numbered: str | None = None,
) -> DataFrame:
    """The same generator as a stream, row numbers 0, 1, 2, ... in order.

    Give ``rows_per_batch`` for a fixed number of rows per micro-batch
    (repeatable batches), or ``rows_per_second`` for a wall-clock rate. The
    row number becomes a first column if ``numbered`` names it.
    """
    if rows_per_second is not None:
        ticks = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    else:
        ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    name = numbered or "value"
    return derive_events(ticks.withColumnRenamed("value", name), name, seed, weights, start, keep=(name,) if numbered else ())
