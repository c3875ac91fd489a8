"""Jobs over landed bronze rows: time parsing, quality checks, silver and batch gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import ingest, metrics, quality, reports
from eventlake.operators.metrics import flatten_window, hour_bucket
from eventlake.plans.sql import bronze_view, closed_windows, delivery_marks, iso_instant
from eventlake.session import configure
from eventlake.sources.tables import read_table, written

LANDED = "landed_views"


def landed_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Landed bronze rows with the event time parsed from their text."""
    configure(spark)
    return ingest.with_event_time(read_table(spark, root, LANDED))


LANDED_BRONZE_SQL = f"""
SELECT * FROM ({bronze_view()}) b
"""


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each landed position once, with its event-time text and the instant it parses to (or NULL)."""
    configure(spark)
    stored = read_table(spark, root, LANDED).select("topic", "partition", "offset", "event_timestamp")
    return ingest.with_event_time(stored.distinct())


PARSE_EVENT_TIME_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", event_timestamp, {iso_instant('event_timestamp')} AS event_time
FROM landed_views
"""


def event_contract_check(spark: SparkSession, root: str) -> DataFrame:
    """Do landed rows carry the five event fields with their types? NULL rows per required field."""
    configure(spark)
    return quality.contract_check(read_table(spark, root, LANDED))


EVENT_CONTRACT_CHECK_SQL = """
SELECT * FROM (VALUES
  ('event_id', 'string', 'string', 'ok', (SELECT count(*) FROM landed_views WHERE event_id IS NULL)),
  ('user_id', 'bigint', 'bigint', 'ok', (SELECT count(*) FROM landed_views WHERE user_id IS NULL)),
  ('product_id', 'bigint', 'bigint', 'ok', (SELECT count(*) FROM landed_views WHERE product_id IS NULL)),
  ('category', 'string', 'string', 'ok', (SELECT count(*) FROM landed_views WHERE category IS NULL)),
  ('event_timestamp', 'string', 'string', 'ok', (SELECT count(*) FROM landed_views WHERE event_timestamp IS NULL))
) AS t(field, expected_type, actual_type, status, null_rows)
"""


def silver_clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Strict silver: landed events whose every field is present and valid, in five clean columns."""
    return quality.clean_events(landed_bronze(spark, root))


_BLANK = "trim({c}, ' ' || chr(9) || chr(10) || chr(13)) = ''"
_REASON = f"""
CASE
  WHEN event_id IS NULL OR user_id IS NULL OR product_id IS NULL OR category IS NULL OR event_timestamp IS NULL
    THEN 'null_field'
  WHEN event_time IS NULL THEN 'bad_time'
  WHEN {_BLANK.format(c='event_id')} THEN 'blank_id'
  WHEN {_BLANK.format(c='category')} THEN 'blank_category'
  WHEN user_id < 0 OR product_id < 0 THEN 'negative_id'
END"""


def clean_events_sql(bronze: str) -> str:
    """DuckDB query: the strict silver views among the rows of the query ``bronze``."""
    return f"SELECT event_id, user_id, product_id, category, event_time FROM ({bronze}) b WHERE ({_REASON}) IS NULL"


SILVER_CLEAN_EVENTS_SQL = clean_events_sql(bronze_view())


def silver_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine table of landed positions: the first strict rule each breaks, and its copies."""
    return written(quality.rejects(landed_bronze(spark, root)), "silver-rejects")


SILVER_REJECTS_SQL = f"""
SELECT topic, "partition", "offset", min(reason) AS reason, count(*) AS copies
FROM (SELECT *, {_REASON} AS reason FROM ({bronze_view()}) b) r
WHERE reason IS NOT NULL
GROUP BY topic, "partition", "offset"
"""


def silver_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landed row the strict silver rule rejects, all ten bronze columns, with its first broken rule."""
    bronze = landed_bronze(spark, root)
    return quality.with_reject_reason(bronze).where(F.col("reason").isNotNull())


SILVER_QUARANTINE_SQL = f"""
SELECT * FROM (SELECT *, {_REASON} AS reason FROM ({bronze_view()}) b) r WHERE reason IS NOT NULL
"""


def bronze_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positions breaking each strict rule, each rule counted on its own."""
    return quality.quality_profile(landed_bronze(spark, root))


_RULE_FLAGS = f"""
  (event_id IS NULL OR user_id IS NULL OR product_id IS NULL OR category IS NULL OR event_timestamp IS NULL) AS null_field,
  (event_time IS NULL) AS bad_time,
  coalesce({_BLANK.format(c='event_id')}, false) AS blank_id,
  coalesce({_BLANK.format(c='category')}, false) AS blank_category,
  (coalesce(user_id < 0, false) OR coalesce(product_id < 0, false)) AS negative_id"""

BRONZE_QUALITY_PROFILE_SQL = f"""
WITH f AS (SELECT topic, "partition", "offset", {_RULE_FLAGS} FROM ({bronze_view()}) b),
     n AS (SELECT count(*) AS total FROM landed_views),
     r AS (UNPIVOT f ON null_field, bad_time, blank_id, blank_category, negative_id INTO NAME rule VALUE broken)
SELECT rule, count(*) FILTER (WHERE broken) AS "rows",
       count(DISTINCT (topic, "partition", "offset")) FILTER (WHERE broken) AS positions,
       count(*) FILTER (WHERE broken) / (SELECT total FROM n) AS share
FROM r GROUP BY rule
"""


def silver_refine_batch(spark: SparkSession, root: str) -> DataFrame:
    """Default silver over landed bronze, as one batch."""
    return quality.silver(landed_bronze(spark, root))


SILVER_REFINE_SQL = f"""
SELECT * FROM ({bronze_view()}) b WHERE product_id IS NOT NULL
"""


def bronze_offset_check(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: is each log offset held once? Repeats and gaps."""
    configure(spark)
    return quality.offset_check(read_table(spark, root, LANDED))


BRONZE_OFFSET_CHECK_SQL = """
WITH o AS (SELECT topic, "partition", "offset", count(*) AS held FROM landed_views GROUP BY ALL)
SELECT topic, "partition", CAST(sum(held) AS BIGINT) AS "rows", count(*) AS distinct_offsets,
       count(*) FILTER (WHERE held > 1) AS repeated_offsets, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS gaps
FROM o GROUP BY topic, "partition"
"""


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Event ids landed at more than one topic position."""
    configure(spark)
    return quality.duplicate_events(read_table(spark, root, LANDED))


DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, count(DISTINCT (topic, "partition", "offset")) AS positions, count(*) AS "rows",
       min(kafka_timestamp) AS first_kafka_timestamp, max(kafka_timestamp) AS last_kafka_timestamp
FROM landed_views WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(DISTINCT (topic, "partition", "offset")) >= 2
"""


def partition_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows per topic partition, ordered by partition."""
    configure(spark)
    return reports.partition_distribution(read_table(spark, root, LANDED))


PARTITION_DISTRIBUTION_SQL = """
SELECT "partition", count(*) AS "count" FROM landed_views GROUP BY "partition" ORDER BY "partition"
"""


def layer_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of bronze, silver and both gold tables."""
    configure(spark)
    bronze = read_table(spark, root, LANDED)
    return reports.layer_row_counts(
        {
            "bronze": bronze,
            "silver": quality.silver(bronze),
            "gold_events_per_minute": read_table(spark, root, "gold_minute_counts"),
            "gold_category_metrics": read_table(spark, root, "gold_category_counts"),
        }
    )


LAYER_ROW_COUNTS_SQL = """
SELECT 'bronze' AS layer, count(*) AS row_count FROM landed_views
UNION ALL SELECT 'silver', count(*) FROM landed_views WHERE product_id IS NOT NULL
UNION ALL SELECT 'gold_events_per_minute', count(*) FROM gold_minute_counts
UNION ALL SELECT 'gold_category_metrics', count(*) FROM gold_category_counts
"""


def gold_total_events(spark: SparkSession, root: str) -> DataFrame:
    """Total of the per-minute gold counts, comparable with silver's row count."""
    configure(spark)
    return reports.gold_total_events(read_table(spark, root, "gold_minute_counts"))


GOLD_TOTAL_EVENTS_SQL = """
SELECT CAST(sum("count") AS BIGINT) AS total_events FROM gold_minute_counts
"""


def category_weight_drift(spark: SparkSession, root: str) -> DataFrame:
    """Observed category shares in silver against the generator's weights."""
    configure(spark)
    silver = quality.silver(read_table(spark, root, LANDED))
    return reports.category_weight_drift(silver, read_table(spark, root, "category_weights"))


CATEGORY_WEIGHT_DRIFT_SQL = """
WITH s AS (SELECT category, count(*) AS events FROM landed_views WHERE product_id IS NOT NULL GROUP BY category),
     n AS (SELECT count(*) AS total FROM landed_views WHERE product_id IS NOT NULL),
     w AS (SELECT sum(weight) AS total FROM category_weights)
SELECT coalesce(s.category, cw.category) AS category, coalesce(s.events, 0) AS events,
       coalesce(s.events, 0) / (SELECT total FROM n) AS observed_share,
       coalesce(cw.weight / (SELECT total FROM w), 0.0) AS expected_share
FROM s FULL OUTER JOIN category_weights cw ON s.category IS NOT DISTINCT FROM cw.category
"""


def ingest_lag_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Delivery lag per broker hour: approximate p50, p95, p99 of broker time minus event time."""
    return reports.ingest_lag_percentiles(landed_bronze(spark, root))


def event_fate_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every bronze row in exactly one fate, from dropped at silver to counted in a closed window."""
    return reports.event_fate_summary(landed_bronze(spark, root))


EVENT_FATE_SUMMARY_SQL = f"""
WITH b AS ({bronze_view()}),
     w AS (SELECT max(event_time) - INTERVAL 1 MINUTE AS mark FROM b)
SELECT fate, count(*) AS "rows" FROM (
  SELECT CASE WHEN product_id IS NULL THEN 'no_product'
              WHEN event_time IS NULL THEN 'no_time'
              WHEN date_trunc('minute', event_time) + INTERVAL 1 MINUTE > (SELECT mark FROM w) THEN 'open_window'
              ELSE 'closed_window' END AS fate
  FROM b) f
GROUP BY fate
"""


def events_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per one-minute window of event time, whole table as one batch, open windows included."""
    silver = quality.silver(landed_bronze(spark, root))
    return flatten_window(metrics.window_counts(silver))


EVENTS_PER_MINUTE_SQL = f"""
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, count(*) AS "count"
FROM ({bronze_view()}) b
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""


def category_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows per one-minute window and category, whole table as one batch."""
    silver = quality.silver(landed_bronze(spark, root))
    return flatten_window(metrics.window_counts(silver, keys=("category",)))


CATEGORY_METRICS_SQL = f"""
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end, category, count(*) AS "count"
FROM ({bronze_view()}) b
WHERE product_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
"""


def hourly_delivery(kafka_timestamp: str = "kafka_timestamp"):
    """The delivery a row arrived in when the feed lands once per broker hour."""
    return hour_bucket(F.col(kafka_timestamp))


def late_data_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per window: silver rows, rows the watermarked stream drops as late, rows counted, emitted or not.

    Deliveries are the broker hours the feed arrives in; the result is what
    the per-minute gold stream does with them, computed as one batch.
    """
    silver = quality.silver(landed_bronze(spark, root))
    return metrics.late_data_accounting(silver, hourly_delivery())


LATE_DATA_ACCOUNTING_SQL = f"""
WITH {delivery_marks(bronze_view())}
SELECT ws AS window_start, ws + INTERVAL 1 MINUTE AS window_end, count(*) AS "rows",
       count(*) FILTER (WHERE late) AS late_rows, count(*) FILTER (WHERE NOT late) AS counted,
       (ws + INTERVAL 1 MINUTE <= (SELECT max(watermark) FROM marks) AND count(*) FILTER (WHERE NOT late) > 0) AS emitted
FROM judged GROUP BY ws
"""

GOLD_MINUTE_STREAM_SQL = closed_windows(bronze_view())

GOLD_CATEGORY_STREAM_SQL = closed_windows(bronze_view(), ("category",))


def gold_minute_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Per-minute gold as the watermarked stream emits it over hourly deliveries, computed in one batch."""
    silver = quality.silver(landed_bronze(spark, root))
    return flatten_window(metrics.closed_window_counts(silver, hourly_delivery()))


def gold_category_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Category gold as the watermarked stream emits it over hourly deliveries, computed in one batch."""
    silver = quality.silver(landed_bronze(spark, root))
    return flatten_window(metrics.closed_window_counts(silver, hourly_delivery(), keys=("category",)))
