"""Inspection and audit reports over the lake's layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventlake.functions.avro import header_magic, header_schema_id
from eventlake.operators.metrics import flatten_window, hour_bucket, window_end_of


def partition_distribution(bronze: DataFrame) -> DataFrame:
    """Rows per topic partition, ordered by partition: how the user key spreads the load."""
    return bronze.groupBy("partition").agg(F.count(F.lit(1)).alias("count")).orderBy("partition")


def layer_row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """One row per named layer with its row count, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count") for name, df in layers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def gold_total_events(gold_minute: DataFrame) -> DataFrame:
    """Sum of the per-minute counts; NULL for an empty table."""
    return gold_minute.agg(F.sum("count").cast("bigint").alias("total_events"))


def earliest_windows(gold: DataFrame, keys: tuple[str, ...] = (), n: int = 100) -> DataFrame:
    """The first ``n`` gold rows by window start, then keys (NULL first), then count, with their rank.

    The sort-and-limit runs as a top-k on each partition before one small
    merge, so only ``n`` rows per partition ever move.
    """
    order = [F.col("window.start").asc()] + [F.col(k).asc_nulls_first() for k in keys] + [F.col("count").asc()]
    top = gold.orderBy(*order).limit(n)
    flat = flatten_window(top)
    rank_order = [F.col("window_start").asc()] + [F.col(k).asc_nulls_first() for k in keys] + [F.col("count").asc()]
    ranked = flat.withColumn("rank", F.row_number().over(Window.orderBy(*rank_order)).cast("int"))
    return ranked.select("rank", "window_start", "window_end", *keys, "count")


def top_record_keys(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with most records (ties by key bytes, unsigned) and their share of all records.

    Keys are counted with a partial aggregate before the shuffle, so one hot
    key costs one row per partition, not a hot task.
    """
    total = records.agg(F.count(F.lit(1))).scalar()
    counts = records.where(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(n)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("key").asc())).cast("int")
    )
    return ranked.select(
        "rank",
        F.col("key").cast("string").alias("key_text"),
        "records",
        (F.col("records") / total).cast("double").alias("share"),
    )


def wire_header_audit(records: DataFrame, registered_ids: DataFrame) -> DataFrame:
    """Records per (magic byte, schema id), flagging ids the registry does not hold."""
    headers = records.select(
        header_magic(F.col("value")).alias("magic_byte"),
        header_schema_id(F.col("value")).alias("schema_id"),
    )
    counts = headers.groupBy("magic_byte", "schema_id").agg(F.count(F.lit(1)).alias("records"))
    ids = registered_ids.select(F.col("schema_id").cast("bigint").alias("schema_id")).distinct()
    flagged = counts.join(ids.withColumn("__known", F.lit(True)), "schema_id", "left")
    return flagged.select(
        "magic_byte",
        "schema_id",
        F.coalesce(F.col("__known"), F.lit(False)).alias("registered"),
        "records",
    )


def category_weight_drift(silver: DataFrame, weights: DataFrame) -> DataFrame:
    """Observed share of each category in silver against the share its generator weight predicts."""
    observed = silver.groupBy("category").agg(F.count(F.lit(1)).alias("events"))
    total_events = observed.agg(F.sum("events")).scalar()
    total_weight = weights.agg(F.sum("weight")).scalar()
    expected = weights.select("category", "weight")
    both = observed.join(expected, observed["category"].eqNullSafe(expected["category"]), "full_outer")
    return both.select(
        F.coalesce(observed["category"], expected["category"]).alias("category"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.try_divide("events", total_events), F.lit(0.0)).cast("double").alias("observed_share"),
        F.coalesce(F.col("weight") / total_weight, F.lit(0.0)).cast("double").alias("expected_share"),
    )


def ingest_lag_percentiles(bronze: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per broker hour: rows and approximate median, p95 and p99 of broker time minus event time (s).

    ``percentile_approx`` keeps a mergeable sketch per hour, so the shuffle
    carries sketches, not rows; rank error is about ``1 / accuracy``.
    """
    lag = (F.unix_micros("kafka_timestamp") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    timed = bronze.where(F.col("event_time").isNotNull()).select(
        hour_bucket(F.col("kafka_timestamp")).alias("hour_start"), lag.alias("lag")
    )
    return (
        timed.groupBy("hour_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy).alias("p"),
        )
        .select(
            "hour_start",
            "rows",
            F.col("p")[0].alias("p50"),
            F.col("p")[1].alias("p95"),
            F.col("p")[2].alias("p99"),
        )
    )


def event_fate_summary(bronze: DataFrame, delay_seconds: int = 60, size_seconds: int = 60) -> DataFrame:
    """Place every bronze row in one fate: dropped at silver, no time, open window or closed window.

    Rows are counted per window first, in one pass. What is compared with the
    latest event time afterwards is at most two rows per window.
    """
    per_window = bronze.groupBy(
        window_end_of(F.col("event_time"), size_seconds).alias("window_end"), F.col("product_id").isNull().alias("no_product")
    ).agg(F.count(F.lit(1)).alias("rows"), F.max("event_time").alias("latest"))
    cutoff = F.max("latest").over(Window.partitionBy()) - F.make_dt_interval(secs=F.lit(delay_seconds))
    fate = (
        F.when(F.col("no_product"), F.lit("no_product"))
        .when(F.col("window_end").isNull(), F.lit("no_time"))
        .when(F.col("window_end") > F.col("cutoff"), F.lit("open_window"))
        .otherwise(F.lit("closed_window"))
    )
    return per_window.withColumn("cutoff", cutoff).groupBy(fate.alias("fate")).agg(F.sum("rows").alias("rows"))


def gold_reconciliation(gold_minute: DataFrame, gold_category: DataFrame) -> DataFrame:
    """Windows where the per-minute count and the sum over categories differ (NULL against a value counts)."""
    minute = gold_minute.groupBy("window").agg(F.sum("count").cast("bigint").alias("minute_count"))
    category = gold_category.groupBy("window").agg(F.sum("count").cast("bigint").alias("category_sum"))
    both = minute.join(category, "window", "full_outer")
    return (
        both.where(~F.col("minute_count").eqNullSafe(F.col("category_sum")))
        .transform(flatten_window)
        .select("window_start", "window_end", "minute_count", "category_sum")
    )
