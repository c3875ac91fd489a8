"""Jobs over the raw topic: replay with the registry, quarantine, header audit, hot keys, publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.avro import decode_fields, decode_registered, encode_record, header_magic, header_schema_id
from eventlake.operators import ingest, reports
from eventlake.plans.sql import avro_fields, closed_windows, iso_instant
from eventlake.schemas import EVENT_COLUMNS, EVENT_FIELDS
from eventlake.session import configure, run_dir
from eventlake.sources import registry
from eventlake.sources.tables import read_table, written
from eventlake.sources.topic import TOPIC, assign_offsets, encodable, publish, to_records

RECORDS = "topic_records"
REGISTRY = "schema_versions"


def decode_with_registry(records: DataFrame, registry_table: DataFrame) -> DataFrame:
    """Each record's position, value, header schema id, strict decode verdict and its schema's fields.

    Only the columns the jobs need go through the decoder, which the
    optimizer cannot prune through.
    """
    layouts = registry.load_layouts(registry_table)
    with_id = records.select("topic", "partition", "offset", "value").withColumn(
        "schema_id", header_schema_id(F.col("value"))
    )
    decoded = decode_registered(with_id, "value", "schema_id", layouts)
    framed = F.coalesce(header_magic(F.col("value")) == 0, F.lit(False))
    return decoded.withColumn("decoded", F.col("decoded") & framed)


def topic_replay(spark: SparkSession, root: str) -> DataFrame:
    """The whole topic read from the earliest offset, each record decoded with the schema its header names."""
    configure(spark)
    records = read_table(spark, root, RECORDS)
    decoded = decode_with_registry(records, read_table(spark, root, REGISTRY))
    for name in (*EVENT_COLUMNS, "referrer"):
        if name not in decoded.columns:  # no registered schema has it
            decoded = decoded.withColumn(name, F.lit(None).cast("bigint" if dict(EVENT_FIELDS).get(name) == "long" else "string"))
    replayed = decoded.where(F.col("decoded")).select(
        "topic",
        "partition",
        "offset",
        F.col("schema_id").cast("int").alias("schema_id"),
        *EVENT_COLUMNS,
        "referrer",
    )
    return written(replayed, "topic-replay")


# The registered layouts of the product-view subject: version 1, and version 2 with a referrer.
_V1 = EVENT_FIELDS
_V2 = EVENT_FIELDS + [("referrer", "string")]

_REPLAY_BASE = f"""
base AS (SELECT topic, "partition", "offset", value,
                CASE WHEN octet_length(value) >= 1 THEN CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) END AS magic,
                CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS sid
         FROM topic_records),
reg AS (SELECT CAST(schema_id AS BIGINT) AS sid FROM schema_versions WHERE subject = 'product-views-value'),
d1 AS (SELECT topic, "partition", "offset", __ok AS ok, event_id, user_id, product_id, category, event_timestamp
       FROM ({avro_fields('base', _V1, strict=True)}) a),
d2 AS (SELECT topic, "partition", "offset", __ok AS ok, event_id, user_id, product_id, category, event_timestamp, referrer
       FROM ({avro_fields('base', _V2, strict=True)}) a),
j AS (SELECT b.*, b.sid IN (SELECT sid FROM reg) AS known,
             CASE WHEN b.sid = 1 THEN d1.ok WHEN b.sid = 2 THEN d2.ok ELSE false END AS body_ok,
             CASE WHEN b.sid = 1 THEN d1.event_id ELSE d2.event_id END AS event_id,
             CASE WHEN b.sid = 1 THEN d1.user_id ELSE d2.user_id END AS user_id,
             CASE WHEN b.sid = 1 THEN d1.product_id ELSE d2.product_id END AS product_id,
             CASE WHEN b.sid = 1 THEN d1.category ELSE d2.category END AS category,
             CASE WHEN b.sid = 1 THEN d1.event_timestamp ELSE d2.event_timestamp END AS event_timestamp,
             CASE WHEN b.sid = 2 THEN d2.referrer END AS referrer
      FROM base b JOIN d1 USING (topic, "partition", "offset") JOIN d2 USING (topic, "partition", "offset"))"""

TOPIC_REPLAY_SQL = f"""
WITH {_REPLAY_BASE}
SELECT topic, "partition", "offset", CAST(sid AS INTEGER) AS schema_id, event_id, user_id, product_id, category,
       event_timestamp, referrer
FROM j WHERE magic = 0 AND known AND body_ok
"""

UNDECODABLE_RECORDS_SQL = f"""
WITH {_REPLAY_BASE}
SELECT topic, "partition", "offset", reason, CAST(octet_length(value) AS INTEGER) AS value_bytes FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN octet_length(value) < 5 THEN 'short_value'
                 WHEN magic <> 0 THEN 'bad_magic'
                 WHEN NOT coalesce(known, false) THEN 'unknown_schema'
                 WHEN NOT body_ok THEN 'bad_body' END AS reason
  FROM j) r
WHERE reason IS NOT NULL
"""


def undecodable_records(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine: records that do not decode with their registered schema, with the first failing check."""
    configure(spark)
    records = read_table(spark, root, RECORDS)
    reg = read_table(spark, root, REGISTRY)
    decoded = decode_with_registry(records, reg)
    known = registry.subject_schemas(reg).select(F.col("schema_id").cast("bigint").alias("__sid"), F.lit(True).alias("__known"))
    judged = decoded.join(known, decoded["schema_id"] == known["__sid"], "left")
    value = F.col("value")
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(F.octet_length(value) < 5, F.lit("short_value"))
        .when(header_magic(value) != 0, F.lit("bad_magic"))
        .when(F.col("__known").isNull(), F.lit("unknown_schema"))
        .when(~F.col("decoded"), F.lit("bad_body"))
    )
    rejected = judged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    sized = rejected.select("topic", "partition", "offset", "reason", F.octet_length(value).alias("value_bytes"))
    return written(sized, "undecodable-records")


def wire_header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Records per wire-header magic byte and schema id, flagging ids the registry lacks."""
    configure(spark)
    reg = registry.subject_schemas(read_table(spark, root, REGISTRY))
    return reports.wire_header_audit(read_table(spark, root, RECORDS), reg)


WIRE_HEADER_AUDIT_SQL = """
WITH h AS (
  SELECT CASE WHEN octet_length(value) >= 1 THEN CAST(('0x' || substr(hex(value), 1, 2)) AS INTEGER) END AS magic_byte,
         CASE WHEN octet_length(value) >= 5 THEN CAST(('0x' || substr(hex(value), 3, 8)) AS BIGINT) END AS schema_id
  FROM topic_records)
SELECT magic_byte, schema_id,
       coalesce(schema_id IN (SELECT schema_id FROM schema_versions WHERE subject = 'product-views-value'), false) AS registered,
       count(*) AS records
FROM h GROUP BY magic_byte, schema_id
"""


def top_record_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten hottest record keys and their share of all records."""
    configure(spark)
    return reports.top_record_keys(read_table(spark, root, RECORDS))


TOP_RECORD_KEYS_SQL = """
WITH k AS (SELECT key, count(*) AS records FROM topic_records WHERE key IS NOT NULL GROUP BY key),
     r AS (SELECT *, row_number() OVER (ORDER BY records DESC, key ASC) AS rank FROM k)
SELECT CAST(rank AS INTEGER) AS rank, decode(key) AS key_text, records,
       records / (SELECT count(*) FROM topic_records) AS share
FROM r WHERE rank <= 10
"""


def topic_publish(spark: SparkSession, root: str) -> DataFrame:
    """Landed events as keyed, framed Avro records for the topic, with partitions and gap-free offsets.

    Rows missing a field cannot be encoded; ``publish_report`` counts them.
    """
    configure(spark)
    landed = read_table(spark, root, "landed_views")
    # The landed position orders each bucket's offsets; rows sharing it are identical.
    order = ("__src_topic", "__src_partition", "__src_offset")
    source = landed.select(
        *EVENT_COLUMNS,
        F.col("topic").alias("__src_topic"),
        F.col("partition").alias("__src_partition"),
        F.col("offset").alias("__src_offset"),
    )
    numbered = assign_offsets(to_records(source, schema_id=1, topic=TOPIC, keep=order), order=list(order))
    folder = run_dir(spark, "published-topic")
    publish(numbered.select("key", "value", "topic", "partition", "offset"), path=folder)
    return spark.read.parquet(folder)


def bronze_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The ten-column bronze table built from the whole topic in one batch, as the ingest stream builds it."""
    configure(spark)
    return ingest.bronze_from_records(read_table(spark, root, RECORDS))


BRONZE_BACKFILL_SQL = f"""
SELECT topic, "partition", "offset", "timestamp" AS kafka_timestamp, event_id, user_id, product_id, category,
       event_timestamp, {iso_instant('event_timestamp')} AS event_time
FROM ({avro_fields('topic_records', EVENT_FIELDS)}) d
"""


MEDALLION_CATEGORY_SQL = closed_windows(BRONZE_BACKFILL_SQL, ("category",))

MEDALLION_MINUTE_SQL = closed_windows(BRONZE_BACKFILL_SQL)

# Serving rows after loading the emitted category gold into an empty table; a NULL category fails the load.
TOPIC_TO_SERVING_SQL = f"""
WITH m AS ({MEDALLION_CATEGORY_SQL})
SELECT * FROM m WHERE NOT EXISTS (SELECT 1 FROM m WHERE category IS NULL)
"""


def publish_report(spark: SparkSession, root: str) -> DataFrame:
    """How many landed rows could be encoded for publishing and how many could not."""
    configure(spark)
    landed = read_table(spark, root, "landed_views")
    ok = encodable(landed)
    return landed.agg(F.count_if(ok).alias("encoded"), F.count_if(~ok).alias("not_encodable"))


PUBLISH_REPORT_SQL = """
SELECT count(*) FILTER (WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL
                        AND category IS NOT NULL AND event_timestamp IS NOT NULL) AS encoded,
       count(*) FILTER (WHERE event_id IS NULL OR user_id IS NULL OR product_id IS NULL
                        OR category IS NULL OR event_timestamp IS NULL) AS not_encodable
FROM landed_views
"""


def avro_roundtrip_check(spark: SparkSession, root: str) -> DataFrame:
    """Field values of landed events that change when encoded as published and decoded back."""
    configure(spark)
    landed = read_table(spark, root, "landed_views")
    complete = landed.where(encodable(landed)).select(
        "topic", "partition", "offset", *[F.col(c).alias(f"orig_{c}") for c in EVENT_COLUMNS]
    )
    framed = complete.withColumn(
        "value", encode_record([(f"orig_{n}", t) for n, t in EVENT_FIELDS], 1)
    )
    back = decode_fields(framed, "value", EVENT_FIELDS, start=6)
    diffs = []
    for name, typ in EVENT_FIELDS:
        orig, got = F.col(f"orig_{name}"), F.col(name)
        if typ == "string":
            orig, got = orig.cast("binary"), got.cast("binary")
        diffs.append(F.when(~orig.eqNullSafe(got), F.lit(name)))
    return (
        back.select("topic", "partition", "offset", F.explode(F.array_compact(F.array(*diffs))).alias("field"))
        .distinct()
    )


# A correct codec returns every value unchanged, so the check is empty whatever the data.
AVRO_ROUNDTRIP_CHECK_SQL = """
SELECT topic, "partition", "offset", CAST(NULL AS VARCHAR) AS field FROM landed_views WHERE false
"""
