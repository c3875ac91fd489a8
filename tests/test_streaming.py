import datetime as dt

from eventlake.operators.metrics import flatten_window
from eventlake.schemas import BRONZE_SCHEMA
from eventlake.streaming import health, jobs

D = dt.datetime(2026, 1, 1)


def at(m, s, us=0):
    return D + dt.timedelta(minutes=m, seconds=s, microseconds=us)


# Four deliveries of event times; the delivery before decides what is late.
DELIVERIES = [
    [at(0, 10), at(0, 59, 999999), at(1, 0), at(3, 0), None],
    [at(0, 30), at(3, 10)],
    [at(0, 40), at(1, 59), at(2, 5), at(3, 20)],
    [at(6, 0)],
]


def bronze_rows(times, first_offset):
    return [
        ("t", 0, first_offset + i, D, f"e{first_offset + i}", 1, 2, "c", "x", ts)
        for i, ts in enumerate(times)
    ]


def run_gold(spark, base, deliveries_per_run):
    spec = jobs.StreamSpec(f"{base}/gold", f"{base}/ck")
    offset = 0
    for run in deliveries_per_run:
        for times in run:
            spark.createDataFrame(bronze_rows(times, offset), BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/silver")
            offset += len(times)
        stream = jobs.bronze_stream(spark, f"{base}/silver", maxFilesPerTrigger=1)
        jobs.await_run(jobs.start_gold(spark, stream, spec, available_now=True))
    out = flatten_window(spark.read.parquet(spec.path)).collect()
    return {r["window_start"].replace(tzinfo=None): r["count"] for r in out}


EXPECTED = {at(0, 0): 2, at(1, 0): 1, at(2, 0): 1, at(3, 0): 3}


def test_watermark_drops_rows_late_against_previous_delivery(spark, tmp_path):
    assert run_gold(spark, str(tmp_path / "one"), [DELIVERIES]) == EXPECTED


def test_restart_from_checkpoint_gives_the_same_gold(spark, tmp_path):
    assert run_gold(spark, str(tmp_path / "two"), [DELIVERIES[:2], DELIVERIES[2:]]) == EXPECTED
    assert run_gold(spark, str(tmp_path / "each"), [[d] for d in DELIVERIES]) == EXPECTED


def test_silver_stream_keeps_repeats_and_drops_missing_products(spark, tmp_path):
    base = str(tmp_path / "silver")
    rows = bronze_rows([at(0, 1), at(0, 2)], 0)
    rows = rows + [rows[0]] + [("t", 0, 9, D, "e9", 1, None, "c", "x", None)]
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(f"{base}/bronze")
    spec = jobs.StreamSpec(f"{base}/out", f"{base}/ck")
    jobs.await_run(jobs.start_silver(jobs.bronze_stream(spark, f"{base}/bronze"), spec, available_now=True))
    jobs.await_run(jobs.start_silver(jobs.bronze_stream(spark, f"{base}/bronze"), spec, available_now=True))
    assert sorted(r["offset"] for r in spark.read.parquet(spec.path).collect()) == [0, 0, 1]


def test_write_once_skips_a_committed_batch(spark, tmp_path):
    path = str(tmp_path / "batch=0")
    df = spark.createDataFrame([(1,), (2,)], "x int")
    assert jobs.write_once(df, path) is True
    assert jobs.write_once(df, path) is False
    assert spark.read.parquet(path).count() == 2


def test_live_trigger_processes_then_stops(spark, tmp_path):
    import time

    base = str(tmp_path / "live")
    spark.createDataFrame(bronze_rows([at(0, 1), at(0, 2), None], 0), BRONZE_SCHEMA).write.parquet(f"{base}/bronze")
    spec = jobs.StreamSpec(f"{base}/silver", f"{base}/ck", name="live_silver")
    query = jobs.start_silver(jobs.bronze_stream(spark, f"{base}/bronze"), spec, interval="1 second")
    deadline = time.time() + 60
    try:
        while time.time() < deadline and not any(p["numInputRows"] for p in query.recentProgress):
            query.awaitTermination(0.5)
    finally:
        query.stop()
    assert query.name == "live_silver"
    assert spark.read.parquet(spec.path).count() == 3


def test_gold_settings_do_not_leak_into_the_session(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base = str(tmp_path / "settings")
    spark.createDataFrame(bronze_rows([at(0, 1)], 0), BRONZE_SCHEMA).write.parquet(f"{base}/silver")
    spec = jobs.StreamSpec(f"{base}/gold", f"{base}/ck")
    jobs.await_run(jobs.start_gold(spark, jobs.bronze_stream(spark, f"{base}/silver"), spec, available_now=True))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.streaming.statefulOperator.allowMultiple") == "true"


def test_write_once_retries_without_repeats(spark, tmp_path):
    path = tmp_path / "batch=1"
    df = spark.createDataFrame([(1,), (2,)], "x int")
    jobs.write_once(df, str(path))
    (path / "_SUCCESS").unlink()
    jobs.write_once(df, str(path))
    assert spark.read.parquet(str(path)).count() == 2


def test_default_triggers(spark, tmp_path):
    base = str(tmp_path / "triggers")
    spark.createDataFrame(bronze_rows([at(0, 1)], 0), BRONZE_SCHEMA).write.parquet(f"{base}/in")
    stream = jobs.bronze_stream(spark, f"{base}/in")
    queries = [
        jobs.start_silver(stream, jobs.StreamSpec(f"{base}/silver", f"{base}/ck1")),
        jobs.start_gold(spark, stream, jobs.StreamSpec(f"{base}/minute", f"{base}/ck2")),
        jobs.start_gold(spark, stream, jobs.StreamSpec(f"{base}/category", f"{base}/ck3"), keys=("category",)),
    ]
    try:
        assert [jobs.trigger_seconds(q) for q in queries] == [10, 0, 30]
    finally:
        for query in queries:
            query.stop()


def test_health_log_counts_late_rows_singly(spark, tmp_path):
    base = str(tmp_path / "health")
    spark.createDataFrame([], BRONZE_SCHEMA).write.parquet(f"{base}/silver")
    stream = lambda: jobs.bronze_stream(spark, f"{base}/silver")
    gold = jobs.start_gold(spark, stream(), jobs.StreamSpec(f"{base}/gold", f"{base}/ck"), keys=("category",), interval="0 seconds")
    monitor = health.start_late_monitor(spark, stream(), f"{base}/late", "0 seconds")
    log, rows = health.HealthLog(gold, monitor), []
    try:
        for i, times in enumerate([*DELIVERIES, [at(0, 1)] * 5]):
            spark.createDataFrame(bronze_rows(times, 10 * i), BRONZE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/silver")
            gold.processAllAvailable()
            monitor.processAllAvailable()
            rows.append(log.next())
    finally:
        gold.stop()
        monitor.stop()
    assert [(r.rows_read, r.untimed_rows, r.late_rows, r.published_rows, r.open_rows) for r in rows] == [
        (5, 1, 0, 2, 1), (2, 0, 1, 0, 1), (4, 0, 2, 0, 2), (1, 0, 0, 2, 1), (5, 0, 5, 0, 1),
    ]


def test_copies_are_dropped_after_a_restart(spark, tmp_path):
    base = str(tmp_path / "dedup")
    view = bronze_rows([at(0, 1)], 0)[0]
    copy = lambda offset, minute, event_id="e0": ("t", 0, offset, D + dt.timedelta(minutes=minute), event_id, *view[5:])
    deliveries = [
        [copy(5, 2), copy(4, 1), copy(3, 1), copy(7, 0, None), copy(7, 0, None)],
        [copy(9, 60), copy(7, 0, None), copy(8, 60, None), copy(10, 61, "new")],
        [copy(11, 9000), copy(12, 9000, "new"), copy(13, 9000, "last")],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, BRONZE_SCHEMA).repartition(3).write.mode("append").parquet(f"{base}/silver")
        stream = jobs.bronze_stream(spark, f"{base}/silver")
        jobs.await_run(jobs.start_dedup(spark, stream, f"{base}/out", f"{base}/ck", available_now=True, state_partitions=2))
    assert sorted(r["offset"] for r in spark.read.parquet(f"{base}/out").collect()) == [3, 7, 8, 10, 13]
