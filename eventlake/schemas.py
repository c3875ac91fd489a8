"""Schemas of the event lake's datasets."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TOPIC = "product-views"
SUBJECT = "product-views-value"
TOPIC_PARTITIONS = 12

# The product-view event, in wire order (schema version 1). Every field is required.
EVENT_FIELDS: list[tuple[str, str]] = [
    ("event_id", "string"),
    ("user_id", "long"),
    ("product_id", "long"),
    ("category", "string"),
    ("event_timestamp", "string"),
]

EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]

# Avro primitive type -> Spark SQL type name.
AVRO_TO_SPARK = {"string": "string", "long": "bigint"}

# Columns a Kafka source returns for each record.
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

LINEAGE_COLUMNS = ["topic", "partition", "offset", "kafka_timestamp"]

# Bronze as landed by the ingest job, before the event time is parsed.
LANDED_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("kafka_timestamp", TimestampType()),
        StructField("event_id", StringType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("category", StringType()),
        StructField("event_timestamp", StringType()),
    ]
)

BRONZE_SCHEMA = StructType(LANDED_SCHEMA.fields + [StructField("event_time", TimestampType())])
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

CLEAN_COLUMNS = ["event_id", "user_id", "product_id", "category", "event_time"]

SERVING_MINUTE_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("count", LongType()),
    ]
)

SERVING_CATEGORY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("category", StringType()),
        StructField("count", LongType()),
    ]
)
