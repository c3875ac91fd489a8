import datetime as dt

from eventlake.operators import dashboards, reports, serving
from eventlake.schemas import SERVING_CATEGORY_SCHEMA, SERVING_MINUTE_SCHEMA

T = dt.datetime(2026, 3, 1, 10, 0)
GOLD_MINUTE_DDL = "window struct<start: timestamp, end: timestamp>, count bigint"
GOLD_CATEGORY_DDL = "window struct<start: timestamp, end: timestamp>, category string, count bigint"


def test_kpis_on_empty_tables(spark):
    minute = spark.createDataFrame([], SERVING_MINUTE_SCHEMA)
    category = spark.createDataFrame([], SERVING_CATEGORY_SCHEMA)
    row = dashboards.kpis(minute, category).collect()
    assert [tuple(r) for r in row] == [(0, 0, None, None, 0, None)]


def test_kpis_break_ties_by_smallest_category_and_ignore_null_counts(spark):
    end = T + dt.timedelta(minutes=1)
    minute = spark.createDataFrame([(T, end, 5), (end, end + dt.timedelta(minutes=1), 0), (T, T, None)], SERVING_MINUTE_SCHEMA)
    category = spark.createDataFrame(
        [(T, end, "toys", 3), (T, end, "books", 3), (T, end, "Books", 2), (T, end, "zzz", None)], SERVING_CATEGORY_SCHEMA
    )
    row = dashboards.kpis(minute, category).first()
    assert tuple(row) == (5, 1, 5.0, 5, 4, "books")


def test_distribution_and_series_on_empty_table(spark):
    empty = spark.createDataFrame([], SERVING_CATEGORY_SCHEMA)
    assert dashboards.category_distribution(empty).count() == 0
    assert dashboards.time_series(empty, "hour").count() == 0


def test_gold_total_is_null_for_empty_gold(spark):
    assert reports.gold_total_events(spark.createDataFrame([], GOLD_MINUTE_DDL)).first()[0] is None


def test_reconciliation_counts_missing_windows_and_repeats(spark):
    w1, w2, w3 = [(T + dt.timedelta(minutes=i), T + dt.timedelta(minutes=i + 1)) for i in range(3)]
    minute = spark.createDataFrame([(w1, 3), (w2, 2), (w2, 2)], GOLD_MINUTE_DDL)
    category = spark.createDataFrame([(w1, "a", 1), (w1, None, 2), (w2, "a", 4), (w3, "b", 1)], GOLD_CATEGORY_DDL)
    got = {r["window_start"]: (r["minute_count"], r["category_sum"]) for r in reports.gold_reconciliation(minute, category).collect()}
    assert got == {w3[0]: (None, 1)}


def test_key_violations_group_null_parts(spark):
    w = (T, T + dt.timedelta(minutes=1))
    gold = spark.createDataFrame([(w, "a", 1), (w, "a", 2), (w, None, 1), (w, None, 5), (w, "A", 1)], GOLD_CATEGORY_DDL)
    got = {(r["category"], r["copies"], r["reason"]) for r in serving.key_violations(serving.serving_rows(gold), serving.CATEGORY_KEYS).collect()}
    assert got == {("a", 2, "repeated_key"), (None, 2, "null_key")}


def test_delivery_watermarks_follow_the_running_maximum(spark):
    from pyspark.sql import functions as F

    from eventlake.operators.metrics import delivery_watermarks

    t = [T + dt.timedelta(minutes=m) for m in (0, 10, 5, 20)]
    rows = [(1, t[0]), (1, None), (2, t[1]), (3, t[2]), (4, t[3])]
    df = spark.createDataFrame(rows, "d int, event_time timestamp")
    got = {r["delivery"]: (r["watermark"], r["late_before"]) for r in delivery_watermarks(df, F.col("d")).collect()}
    minute = dt.timedelta(minutes=1)
    assert got == {
        1: (t[0] - minute, None),
        2: (t[1] - minute, t[0] - minute),
        3: (t[1] - minute, t[1] - minute),
        4: (t[3] - minute, t[1] - minute),
    }


def test_bucket_helpers_are_exact_at_boundaries_and_before_1970(spark):
    from pyspark.sql import functions as F

    from eventlake.operators.metrics import hour_bucket, window_end_of

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cases = [
        (dt.datetime(2026, 3, 14, 10, 0, 0), dt.datetime(2026, 3, 14, 10, 1), dt.datetime(2026, 3, 14, 10)),
        (dt.datetime(2026, 3, 14, 10, 0, 59, 999999), dt.datetime(2026, 3, 14, 10, 1), dt.datetime(2026, 3, 14, 10)),
        (dt.datetime(1969, 12, 31, 23, 59, 30), dt.datetime(1970, 1, 1), dt.datetime(1969, 12, 31, 23)),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases] + [(None,)], "ts timestamp")
    got = df.select(window_end_of(F.col("ts")).alias("e"), hour_bucket(F.col("ts")).alias("h")).collect()
    assert [(r["e"], r["h"]) for r in got[:3]] == [(c[1], c[2]) for c in cases]
    assert tuple(got[3]) == (None, None)
