"""Single pipeline steps as jobs over the lake's tables, to inspect what each stage produces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.avro import encode_record, header_schema_id
from eventlake.operators import dashboards, ingest, serving
from eventlake.plans.sql import avro_fields
from eventlake.schemas import EVENT_COLUMNS, EVENT_FIELDS
from eventlake.session import configure
from eventlake.sources.tables import read_table
from eventlake.sources.topic import encodable

RECORDS = "topic_records"


def envelope_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each record's log position and broker time, with its value; the key is dropped."""
    configure(spark)
    return ingest.envelope(read_table(spark, root, RECORDS))


ENVELOPE_PROJECTION_SQL = """
SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, value FROM topic_records
"""


def strip_wire_header(spark: SparkSession, root: str) -> DataFrame:
    """Each record's schema id from its header and the Avro body after the five header bytes."""
    configure(spark)
    records = read_table(spark, root, RECORDS)
    return records.select(
        "topic",
        "partition",
        "offset",
        header_schema_id(F.col("value")).alias("schema_id"),
        F.expr("substring(value, 6)").alias("avro_value"),
    )


STRIP_WIRE_HEADER_SQL = """
SELECT topic, "partition", "offset",
       CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS schema_id,
       unhex(substr(hex(value), 11)) AS avro_value
FROM topic_records
"""


def decode_avro_events(spark: SparkSession, root: str) -> DataFrame:
    """Each record's value decoded into an ``event`` struct (NULL fields when unreadable)."""
    configure(spark)
    decoded = ingest.decode_events(ingest.envelope(read_table(spark, root, RECORDS)))
    return decoded.select("topic", "partition", "offset", F.struct(*EVENT_COLUMNS).alias("event"))


def flatten_event(spark: SparkSession, root: str) -> DataFrame:
    """Decoded event fields as columns beside the lineage columns (bronze before the time is parsed)."""
    configure(spark)
    decoded = ingest.decode_events(ingest.envelope(read_table(spark, root, RECORDS)))
    return decoded.select("topic", "partition", "offset", "kafka_timestamp", *EVENT_COLUMNS)


FLATTEN_EVENT_SQL = f"""
SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, event_id, user_id, product_id, category,
       event_timestamp
FROM ({avro_fields('topic_records', EVENT_FIELDS)}) d
"""


def flatten_window(spark: SparkSession, root: str) -> DataFrame:
    """Category gold as serving rows: window bounds as zone-less UTC, then category and count."""
    configure(spark)
    return serving.serving_rows(read_table(spark, root, "gold_category_counts"))


FLATTEN_WINDOW_SQL = """
SELECT CAST("window"."start" AS TIMESTAMP) AS window_start, CAST("window"."end" AS TIMESTAMP) AS window_end,
       category, "count"
FROM gold_category_counts
"""


def filter_after_high_water(spark: SparkSession, root: str) -> DataFrame:
    """Category gold rows an incremental load would insert: windows ending after the served mark."""
    configure(spark)
    rows = serving.serving_rows(read_table(spark, root, "gold_category_counts"))
    served = read_table(spark, root, "served_category_metrics")
    return serving.rows_after(rows, serving.high_water_value(served))


FILTER_AFTER_HIGH_WATER_SQL = """
WITH mark AS (SELECT max(window_end) AS m FROM served_category_metrics)
SELECT CAST("window"."start" AS TIMESTAMP) AS window_start, CAST("window"."end" AS TIMESTAMP) AS window_end,
       category, "count"
FROM gold_category_counts
WHERE (SELECT m FROM mark) IS NULL OR CAST("window"."end" AS TIMESTAMP) > (SELECT m FROM mark)
"""


def encode_avro_records(spark: SparkSession, root: str) -> DataFrame:
    """Each complete landed event as a keyed, framed Avro message, beside its landed position."""
    configure(spark)
    landed = read_table(spark, root, "landed_views")
    return landed.where(encodable(landed)).select(
        "topic",
        "partition",
        "offset",
        F.col("user_id").cast("string").cast("binary").alias("key"),
        encode_record(EVENT_FIELDS, 1).alias("value"),
    )


def dashboard_time_series(spark: SparkSession, root: str) -> DataFrame:
    """Views per hour and category over the whole category serving table."""
    configure(spark)
    return dashboards.time_series(read_table(spark, root, "served_category_metrics"), "hour", keys=("category",))


DASHBOARD_TIME_SERIES_SQL = """
SELECT date_trunc('hour', window_start) AS bucket, category, CAST(sum("count") AS BIGINT) AS events
FROM served_category_metrics GROUP BY ALL
"""
