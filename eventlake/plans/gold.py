"""Jobs over the gold and serving tables: inspection, reconciliation, key and consistency checks, dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import dashboards, reports, serving
from eventlake.session import configure
from eventlake.sources.tables import read_table

GOLD_MINUTE = "gold_minute_counts"
GOLD_CATEGORY = "gold_category_counts"
SERVED_MINUTE = "served_minute_counts"
SERVED_CATEGORY = "served_category_metrics"

# Serving table names as the database and dashboards know them.
SERVING_NAMES = {SERVED_MINUTE: "events_per_minute", SERVED_CATEGORY: "category_metrics"}


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def earliest_category_windows(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 category gold rows in window order, ranked."""
    return reports.earliest_windows(_read(spark, root, GOLD_CATEGORY), keys=("category",))


EARLIEST_CATEGORY_WINDOWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "window"."start", category ASC NULLS FIRST, "count") AS INTEGER) AS rank,
       "window"."start" AS window_start, "window"."end" AS window_end, category, "count"
FROM gold_category_counts
ORDER BY "window"."start", category ASC NULLS FIRST, "count" LIMIT 100
"""


def earliest_minute_windows(spark: SparkSession, root: str) -> DataFrame:
    """The first 100 per-minute gold rows in window order, ranked."""
    return reports.earliest_windows(_read(spark, root, GOLD_MINUTE))


EARLIEST_MINUTE_WINDOWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY "window"."start", "count") AS INTEGER) AS rank,
       "window"."start" AS window_start, "window"."end" AS window_end, "count"
FROM gold_minute_counts
ORDER BY "window"."start", "count" LIMIT 100
"""


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Windows where per-minute gold disagrees with the sum of category gold."""
    return reports.gold_reconciliation(_read(spark, root, GOLD_MINUTE), _read(spark, root, GOLD_CATEGORY))


GOLD_RECONCILIATION_SQL = """
WITH m AS (SELECT "window" AS w, CAST(sum("count") AS BIGINT) AS minute_count FROM gold_minute_counts GROUP BY ALL),
     c AS (SELECT "window" AS w, CAST(sum("count") AS BIGINT) AS category_sum FROM gold_category_counts GROUP BY ALL)
SELECT coalesce(m.w, c.w)."start" AS window_start, coalesce(m.w, c.w)."end" AS window_end, minute_count, category_sum
FROM m FULL OUTER JOIN c ON m.w = c.w
WHERE minute_count IS DISTINCT FROM category_sum
"""


def serving_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Category gold keys that would break the serving primary key: NULL parts or repeats."""
    rows = serving.serving_rows(_read(spark, root, GOLD_CATEGORY))
    return serving.key_violations(rows, serving.CATEGORY_KEYS).select(
        "window_start", "window_end", "category", "copies", "reason"
    )


SERVING_KEY_CHECK_SQL = """
SELECT CAST("window"."start" AS TIMESTAMP) AS window_start, CAST("window"."end" AS TIMESTAMP) AS window_end,
       category, count(*) AS copies,
       CASE WHEN "window"."start" IS NULL OR "window"."end" IS NULL OR category IS NULL THEN 'null_key'
            ELSE 'repeated_key' END AS reason
FROM gold_category_counts
GROUP BY ALL
HAVING count(*) > 1 OR "window"."start" IS NULL OR "window"."end" IS NULL OR category IS NULL
"""


def serving_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, stale and extra rows of the category serving table against category gold."""
    return serving.consistency_check(_read(spark, root, SERVED_CATEGORY), _read(spark, root, GOLD_CATEGORY))


SERVING_CONSISTENCY_CHECK_SQL = """
WITH g AS (SELECT CAST("window"."start" AS TIMESTAMP) AS window_start, CAST("window"."end" AS TIMESTAMP) AS window_end,
                  category, "count" FROM gold_category_counts WHERE category IS NOT NULL),
     gk AS (SELECT window_start, window_end, category, min("count") AS gold_count FROM g GROUP BY ALL),
     mark AS (SELECT max(window_end) AS m FROM served_category_metrics),
     j AS (SELECT coalesce(s.window_start, gk.window_start) AS window_start,
                  coalesce(s.window_end, gk.window_end) AS window_end,
                  coalesce(s.category, gk.category) AS category,
                  s.window_start IS NOT NULL AS has_served, gk.window_start IS NOT NULL AS has_gold,
                  s."count" AS served_count, gk.gold_count,
                  EXISTS (SELECT 1 FROM g WHERE g.window_start = s.window_start AND g.window_end = s.window_end
                          AND g.category = s.category AND g."count" = s."count") AS agrees
           FROM served_category_metrics s FULL OUTER JOIN gk
             ON s.window_start = gk.window_start AND s.window_end = gk.window_end AND s.category = gk.category)
SELECT window_start, window_end, category,
       CASE WHEN NOT has_served THEN 'missing' WHEN has_gold THEN 'stale' ELSE 'extra' END AS status,
       served_count, gold_count
FROM j
WHERE (NOT has_served AND window_end <= (SELECT m FROM mark)) OR (has_served AND has_gold AND NOT agrees)
   OR (has_served AND NOT has_gold)
"""


def serving_high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """Each serving table's newest loaded window end, where its incremental load starts."""
    parts = [
        _read(spark, root, table).agg(F.max("window_end").alias("high_water")).select(
            F.lit(name).alias("table_name"), "high_water"
        )
        for table, name in SERVING_NAMES.items()
    ]
    return parts[0].unionByName(parts[1])


SERVING_HIGH_WATER_MARK_SQL = """
SELECT 'events_per_minute' AS table_name, max(window_end) AS high_water FROM served_minute_counts
UNION ALL SELECT 'category_metrics', max(window_end) FROM served_category_metrics
"""


def serving_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each serving table, as checked after a load."""
    parts = [
        _read(spark, root, table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for table, name in SERVING_NAMES.items()
    ]
    return parts[0].unionByName(parts[1])


SERVING_ROW_COUNT_SQL = """
SELECT 'events_per_minute' AS table_name, count(*) AS row_count FROM served_minute_counts
UNION ALL SELECT 'category_metrics', count(*) FROM served_category_metrics
"""


def dashboard_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Total product views per hour, from the per-minute serving table."""
    return dashboards.time_series(_read(spark, root, SERVED_MINUTE), "hour")


DASHBOARD_HOURLY_SERIES_SQL = """
SELECT date_trunc('hour', window_start) AS bucket, CAST(sum("count") AS BIGINT) AS events
FROM served_minute_counts GROUP BY ALL
"""


def dashboard_daily_category_series(spark: SparkSession, root: str) -> DataFrame:
    """Product views per day and category, from the category serving table."""
    return dashboards.time_series(_read(spark, root, SERVED_CATEGORY), "day", keys=("category",))


DASHBOARD_DAILY_CATEGORY_SERIES_SQL = """
SELECT date_trunc('day', window_start) AS bucket, category, CAST(sum("count") AS BIGINT) AS events
FROM served_category_metrics GROUP BY ALL
"""

# The chart's default range: the first week of March 2026, zone-less UTC, end excluded.
CATEGORY_MINUTES_RANGE = ("2026-03-01 00:00:00", "2026-03-08 00:00:00")


def dashboard_category_minutes_range(spark: SparkSession, root: str) -> DataFrame:
    """Views per minute and category inside the chart's time range, from the category serving table."""
    start, end = CATEGORY_MINUTES_RANGE
    return dashboards.time_series(_read(spark, root, SERVED_CATEGORY), "minute", keys=("category",), start=start, end=end)


DASHBOARD_CATEGORY_MINUTES_RANGE_SQL = """
SELECT date_trunc('minute', window_start) AS bucket, category, CAST(sum("count") AS BIGINT) AS events
FROM served_category_metrics
WHERE window_start >= TIMESTAMP '2026-03-01 00:00:00' AND window_start < TIMESTAMP '2026-03-08 00:00:00'
GROUP BY ALL
"""


def dashboard_category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Views per category and each category's share of all views."""
    return dashboards.category_distribution(_read(spark, root, SERVED_CATEGORY))


DASHBOARD_CATEGORY_DISTRIBUTION_SQL = """
SELECT category, CAST(sum("count") AS BIGINT) AS events,
       sum("count") / (SELECT sum("count") FROM served_category_metrics) AS share
FROM served_category_metrics GROUP BY category
"""


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One KPI row from both serving tables."""
    return dashboards.kpis(_read(spark, root, SERVED_MINUTE), _read(spark, root, SERVED_CATEGORY))


DASHBOARD_KPIS_SQL = """
WITH m AS (SELECT CAST(coalesce(sum("count"), 0) AS BIGINT) AS total_events,
                  count(*) FILTER (WHERE "count" > 0) AS active_minutes,
                  max("count") AS peak_per_minute FROM served_minute_counts),
     c AS (SELECT category, sum("count") AS events FROM served_category_metrics
           WHERE category IS NOT NULL GROUP BY category)
SELECT total_events, active_minutes,
       CASE WHEN active_minutes > 0 THEN total_events / active_minutes END AS mean_per_minute,
       peak_per_minute,
       (SELECT count(*) FROM c) AS category_count,
       (SELECT category FROM c WHERE events IS NOT NULL ORDER BY events DESC, category ASC LIMIT 1) AS top_category
FROM m
"""
