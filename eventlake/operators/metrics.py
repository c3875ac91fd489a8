"""Gold metrics: counts per tumbling event-time window, batch or streaming, and late-data accounting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

WINDOW = "1 minute"
DELAY = "1 minute"


def window_counts(
    df: DataFrame, time_col: str = "event_time", size: str = WINDOW, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Rows per epoch-aligned ``[start, start + size)`` window of ``time_col`` (and ``keys``).

    Works on a batch DataFrame (every window, open ones included) and on a
    watermarked stream (each window once, when it closes). Rows without a
    time belong to no window. The count is partially aggregated before the
    shuffle, which also absorbs hot keys.
    """
    return (
        df.where(F.col(time_col).isNotNull())
        .groupBy(F.window(time_col, size).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def watermarked(df: DataFrame, time_col: str = "event_time", delay: str = DELAY) -> DataFrame:
    """Track event time so a streaming aggregate can close windows and drop late rows."""
    return df.withWatermark(time_col, delay)


def flatten_window(df: DataFrame, zoneless: bool = False) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end`` at the front.

    With ``zoneless`` the bounds become ``timestamp_ntz`` holding UTC wall
    time (the session time zone must be UTC), as the serving tables store them.
    """
    rest = [c for c in df.columns if c != "window"]
    start, end = F.col("window.start"), F.col("window.end")
    if zoneless:
        start, end = start.cast("timestamp_ntz"), end.cast("timestamp_ntz")
    return df.select(start.alias("window_start"), end.alias("window_end"), *rest)


def window_end_of(ts: Column, seconds: int = 60) -> Column:
    """End of the epoch-aligned window of ``seconds`` holding ``ts``; NULL for NULL.

    Unlike ``window()`` in a projection, which drops rows whose time is
    NULL, this keeps every row.
    """
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, step) + step)


def hour_bucket(ts: Column) -> Column:
    """Start of the epoch-aligned UTC hour holding ``ts``, independent of the session time zone."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def _per_delivery_windows(
    silver: DataFrame, delivery: Column, time_col: str, size: str, keys: tuple[str, ...]
) -> DataFrame:
    """Rows and latest event time per (delivery, window, keys): the only pass over the input.

    Whether a row is late depends only on its delivery and its window, so
    everything after this works on aggregated rows, partially aggregated
    before the shuffle; hot keys cost one partial row per task. The last
    filter keeps every row; it makes all readers ask for the same columns, so
    Spark computes the aggregate once.
    """
    return (
        silver.where(F.col(time_col).isNotNull())
        .groupBy(delivery.alias("delivery"), F.window(time_col, size).alias("window"), *keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.max(time_col).alias("__max_time"))
        .where((F.col("rows") > 0) & F.col("__max_time").isNotNull())
    )


def _watermarks(per: DataFrame, delay_seconds: int) -> DataFrame:
    """Watermark after each delivery and the previous one (``late_before``); one row per delivery."""
    latest = per.groupBy("delivery").agg(F.max("__max_time").alias("__max_time"))
    upto = Window.orderBy("delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifted = F.col("__seen") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return (
        latest.withColumn("__seen", F.max("__max_time").over(upto))
        .withColumn("watermark", shifted)
        .withColumn("late_before", F.lag("watermark").over(Window.orderBy("delivery")))
        .select("delivery", "watermark", "late_before")
    )


def delivery_watermarks(
    silver: DataFrame, delivery: Column, time_col: str = "event_time", delay_seconds: int = 60
) -> DataFrame:
    """Watermark after each delivery of a stream, and the one each delivery is judged against.

    A delivery is the slice of input one trigger reads. ``watermark`` is the
    largest event time seen through the delivery minus the delay;
    ``late_before`` is the previous delivery's watermark (NULL for the
    first), the bar a row must clear not to be dropped as late. The result
    has one row per delivery, so it is small however large the input.
    """
    per = silver.where(F.col(time_col).isNotNull()).groupBy(delivery.alias("delivery")).agg(
        F.max(time_col).alias("__max_time")
    )
    return _watermarks(per, delay_seconds)


def _judged(per: DataFrame, delay_seconds: int) -> tuple[DataFrame, Column]:
    """Aggregated rows with their late verdict, and the final watermark as a scalar."""
    marks = _watermarks(per, delay_seconds)
    final_mark = marks.agg(F.max("watermark")).scalar()
    judged = per.join(marks.select("delivery", "late_before"), "delivery", "left").withColumn(
        "late", F.coalesce(F.col("window.end") <= F.col("late_before"), F.lit(False))
    )
    return judged, final_mark


def late_data_accounting(
    silver: DataFrame,
    delivery: Column,
    time_col: str = "event_time",
    size: str = WINDOW,
    delay_seconds: int = 60,
) -> DataFrame:
    """Per window: rows, rows a watermarked stream drops as late, rows it counts, and whether it emits.

    A row of a later delivery is late when its window ends at or before the
    watermark left by the delivery before; lateness is judged by the
    window's end, not the row's own time. A window is emitted once the final
    watermark reaches its end and it kept a row.
    """
    judged, final_mark = _judged(_per_delivery_windows(silver, delivery, time_col, size, ()), delay_seconds)
    return (
        judged.groupBy("window")
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.sum(F.when(F.col("late"), F.col("rows")).otherwise(0)).cast("bigint").alias("late_rows"),
        )
        .withColumn("counted", F.col("rows") - F.col("late_rows"))
        .withColumn("emitted", (F.col("window.end") <= final_mark) & (F.col("counted") > 0))
        .transform(flatten_window)
    )


def closed_window_counts(
    silver: DataFrame,
    delivery: Column,
    time_col: str = "event_time",
    size: str = WINDOW,
    keys: tuple[str, ...] = (),
    delay_seconds: int = 60,
) -> DataFrame:
    """What a watermarked append-mode stream over these deliveries emits, computed as one batch.

    Same rules as ``late_data_accounting``, with optional grouping keys.
    Useful to backfill or to check a gold table written by the stream.
    """
    judged, final_mark = _judged(_per_delivery_windows(silver, delivery, time_col, size, keys), delay_seconds)
    return (
        judged.where(~F.col("late"))
        .groupBy("window", *keys)
        .agg(F.sum("rows").cast("bigint").alias("count"))
        .where(F.col("window.end") <= final_mark)
    )
