import math
import re
import time

import pytest

from eventlake.sources import synthetic

WEIGHTS = [("garden", 96), ("office", 52), ("toys", 1), ("books", 1)]


@pytest.fixture(scope="module")
def weights(spark):
    return synthetic.weight_ranges(spark.createDataFrame(WEIGHTS + [("none", 0)], "category string, weight int"))


def test_synthetic_events_are_repeatable_and_fair(spark, weights):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    n = 20000
    a = synthetic.synthetic_events(spark, n, 7, weights)
    rows = a.orderBy("event_timestamp").collect()
    assert rows == synthetic.synthetic_events(spark, n, 7, weights).orderBy("event_timestamp").collect()
    assert len({r["event_id"] for r in rows}) == n
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r["event_id"]) for r in rows[:100])
    other = synthetic.synthetic_events(spark, 10, 8, weights).collect()
    assert {r["event_id"] for r in other}.isdisjoint({r["event_id"] for r in rows})
    tol = max(0.01, 5 / math.sqrt(n))
    total = sum(w for _, w in WEIGHTS)
    for cat, w in WEIGHTS:
        share = sum(r["category"] == cat for r in rows) / n
        assert abs(share - w / total) <= tol
    for tenth in range(10):
        lo, hi = tenth * 10000 + 1, (tenth + 1) * 10000
        assert abs(sum(lo <= r["user_id"] <= hi for r in rows) / n - 0.1) <= tol
    assert rows[0]["event_timestamp"] == "2026-03-18T00:00:00.000000+00:00"
    assert rows[1001]["event_timestamp"] == "2026-03-18T00:00:01.001000+00:00"


def test_more_categories_than_fit_in_an_expression(spark):
    many = spark.range(30_000).selectExpr("concat('c', lpad(id, 5, '0')) AS category", "IF(id = 7, 30000, 1) AS weight")
    drawn = synthetic.synthetic_events(spark, 60_000, 7, synthetic.weight_ranges(many))
    counts = {r["category"]: r["count"] for r in drawn.groupBy("category").count().collect()}
    assert sum(counts.values()) == 60_000
    assert abs(counts["c00007"] - 30_000) < 1_000 and len(counts) > 15_000


def test_synthetic_stream_yields_the_batch_rows(spark, tmp_path, weights):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    stream = synthetic.synthetic_event_stream(spark, 500, 7, weights)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", str(tmp_path / "ck"))
        .trigger(processingTime="100 milliseconds")
        .start(str(tmp_path / "out"))
    )
    deadline = time.time() + 60
    try:
        while len([p for p in query.recentProgress if p["numInputRows"] > 0]) < 3 and time.time() < deadline:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    n = len(got)
    assert n > 0 and n % 500 == 0
    batch = synthetic.synthetic_events(spark, n, 7, weights).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, batch))


def test_synthetic_stream_at_a_row_rate(spark, tmp_path, weights):
    stream = synthetic.synthetic_event_stream(spark, None, 7, weights, rows_per_second=200)
    query = stream.writeStream.format("memory").queryName("synthetic_rate").start()
    deadline = time.time() + 60
    try:
        while time.time() < deadline and spark.table("synthetic_rate").count() < 200:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    got = spark.table("synthetic_rate").collect()
    n = len(got)
    assert n >= 200
    want = synthetic.synthetic_events(spark, n, 7, weights).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
