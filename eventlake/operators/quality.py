"""Silver filters and data-quality checks on bronze."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import is_blank
from eventlake.schemas import AVRO_TO_SPARK, CLEAN_COLUMNS, EVENT_COLUMNS, EVENT_FIELDS

POSITION = ["topic", "partition", "offset"]

# Strict silver rules, in the order a rejected row is labelled with.
RULES = ["null_field", "bad_time", "blank_id", "blank_category", "negative_id"]


def silver(bronze: DataFrame) -> DataFrame:
    """Default silver: every bronze row that has a product id, columns unchanged."""
    return bronze.where(F.col("product_id").isNotNull())


def rule_breaks(df: DataFrame) -> dict[str, Column]:
    """One boolean per strict rule (never NULL): does the row break it?"""
    no = F.lit(False)
    return {
        "null_field": F.greatest(*[F.col(c).isNull() for c in EVENT_COLUMNS]),
        "bad_time": F.col("event_time").isNull(),
        "blank_id": F.coalesce(is_blank(F.col("event_id")), no),
        "blank_category": F.coalesce(is_blank(F.col("category")), no),
        "negative_id": F.coalesce(F.col("user_id") < 0, no) | F.coalesce(F.col("product_id") < 0, no),
    }


def first_broken_rule(df: DataFrame) -> Column:
    """The first strict rule the row breaks, or NULL when it passes them all."""
    breaks = rule_breaks(df)
    reason = None
    for rule in RULES:
        reason = F.when(breaks[rule], F.lit(rule)) if reason is None else reason.when(breaks[rule], F.lit(rule))
    return reason


def clean_events(bronze: DataFrame) -> DataFrame:
    """Strict silver: rows passing every rule, projected to the five clean columns, values unchanged."""
    return bronze.where(first_broken_rule(bronze).isNull()).select(*CLEAN_COLUMNS)


def with_reject_reason(bronze: DataFrame, column: str = "reason") -> DataFrame:
    return bronze.withColumn(column, first_broken_rule(bronze))


def rejects(bronze: DataFrame) -> DataFrame:
    """Rejected positions: one row per (topic, partition, offset), its first broken rule and its copies."""
    return (
        with_reject_reason(bronze)
        .where(F.col("reason").isNotNull())
        .groupBy(*POSITION)
        .agg(F.min("reason").alias("reason"), F.count(F.lit(1)).alias("copies"))
    )


def quality_profile(bronze: DataFrame) -> DataFrame:
    """Rows and distinct positions breaking each rule, each rule on its own, plus the share of all rows.

    Only rows that break a rule are grouped by position (copies at one
    position are equal); all rows are merely counted.
    """
    breaks = rule_breaks(bronze)
    all_rows = bronze.agg(F.count(F.lit(1))).scalar()
    per_position = bronze.where(F.greatest(*breaks.values())).groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("copies"), *[F.max(breaks[r]).alias(r) for r in RULES]
    )
    totals = per_position.agg(
        *[F.sum(F.when(F.col(r), F.col("copies")).otherwise(0)).alias(f"{r}__rows") for r in RULES],
        *[F.count_if(F.col(r)).alias(f"{r}__positions") for r in RULES],
    )
    stack = ", ".join(f"'{r}', `{r}__rows`, `{r}__positions`" for r in RULES)
    return totals.select(F.expr(f"stack({len(RULES)}, {stack}) as (rule, rows, positions)")).select(
        "rule",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("positions").cast("bigint").alias("positions"),
        F.try_divide(F.coalesce(F.col("rows"), F.lit(0)), all_rows).cast("double").alias("share"),
    )


def contract_check(df: DataFrame, fields: list[tuple[str, str]] = EVENT_FIELDS) -> DataFrame:
    """Per schema field: expected and actual Spark type, status, and NULL rows, in one pass."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    present = [name for name, _ in fields if name in actual]
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{name}`").isNull()).alias(f"__null_{name}") for name in present],
    )
    entries = []
    for name, typ in fields:
        expected = AVRO_TO_SPARK[typ]
        got = actual.get(name)
        status = "missing" if got is None else ("ok" if got == expected else "wrong_type")
        nulls = f"`__null_{name}`" if got is not None else "CAST(NULL AS BIGINT)"
        got_sql = f"'{got}'" if got is not None else "CAST(NULL AS STRING)"
        entries.append(f"'{name}', '{expected}', {got_sql}, '{status}', {nulls}")
    return counts.select(
        F.expr(
            f"stack({len(entries)}, {', '.join(entries)}) as (field, expected_type, actual_type, status, null_rows)"
        )
    )


def offset_check(bronze: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct and repeated offsets, range and gaps inside the range."""
    per_offset = bronze.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("held"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.sum("held").alias("rows"),
            F.count(F.lit(1)).alias("distinct_offsets"),
            F.count_if(F.col("held") > 1).alias("repeated_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .withColumn(
            "gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")
        )
        .select(
            "topic",
            "partition",
            F.col("rows").cast("bigint"),
            "distinct_offsets",
            "repeated_offsets",
            "min_offset",
            "max_offset",
            "gaps",
        )
    )


def duplicate_events(bronze: DataFrame) -> DataFrame:
    """Event ids landed at two or more distinct positions, with copies and first/last broker time.

    Both steps aggregate partially before their shuffle, so an event id
    repeated at many positions, or a position landed many times, is
    combined on the map side instead of filling one task.
    """
    per_position = (
        bronze.where(F.col("event_id").isNotNull())
        .groupBy("event_id", *POSITION)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("kafka_timestamp").alias("first_ts"),
            F.max("kafka_timestamp").alias("last_ts"),
        )
    )
    return (
        per_position.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.sum("copies").cast("bigint").alias("rows"),
            F.min("first_ts").alias("first_kafka_timestamp"),
            F.max("last_ts").alias("last_kafka_timestamp"),
        )
        .where(F.col("positions") >= 2)
    )
