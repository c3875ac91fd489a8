import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from eventlake.operators.serving import CATEGORY_KEYS, serving_rows
from eventlake.plans.loads import KeyViolation, full_refresh, incremental_load, merge_load
from eventlake.schemas import SERVING_CATEGORY_SCHEMA
from eventlake.sources.serving import FolderStore, JdbcStore, LoadConflict

M = [dt.datetime(2026, 1, 1, 0, i) for i in range(4)]
GOLD = [((M[0], M[1]), "books", 2), ((M[0], M[1]), "toys", 1), ((M[1], M[2]), "books", 5), ((M[2], M[3]), "toys", 3)]
GOLD_DDL = "window struct<start: timestamp, end: timestamp>, category string, count bigint"


def gold_rows(spark, rows=GOLD):
    return serving_rows(spark.createDataFrame(rows, GOLD_DDL))


def store_with(spark, tmp_path, rows):
    store = FolderStore(spark, str(tmp_path / "serving"), prefix=f"{tmp_path.name}_", max_folders=3)
    store.create("category_metrics", SERVING_CATEGORY_SCHEMA)
    if rows:
        seen = store.current("category_metrics")
        part = store.stage("category_metrics", serving_rows(spark.createDataFrame(rows, GOLD_DDL)))
        store.publish("category_metrics", part, replace=True, seen=seen)
    return store


def content(store):
    return sorted((r[0], r[2], r[3]) for r in store.read("category_metrics").collect())


@pytest.mark.parametrize(
    "before, inserted",
    [([], 4), (GOLD[:2], 2), (GOLD, 0), (GOLD[3:], 0)],
)
def test_incremental_load_from_the_mark(spark, tmp_path, before, inserted):
    store = store_with(spark, tmp_path, before)
    report = incremental_load(store, "category_metrics", gold_rows(spark), CATEGORY_KEYS)
    assert report.rows_loaded == inserted
    assert report.target_rows == len(before) + inserted
    again = incremental_load(store, "category_metrics", gold_rows(spark), CATEGORY_KEYS)
    assert again.rows_loaded == 0


def test_full_refresh_replaces_stale_rows(spark, tmp_path):
    # Stale and discontinued serving rows, made up for the test.
    stale = [((M[0], M[1]), "books", 99), ((M[3], M[3] + dt.timedelta(minutes=1)), "discontinued_01", 7)]
    store = store_with(spark, tmp_path, stale)
    report = full_refresh(store, "category_metrics", gold_rows(spark), CATEGORY_KEYS)
    assert report.rows_loaded == 4 and report.target_rows == 4
    assert content(store) == sorted((r[0][0], r[1], r[2]) for r in GOLD)


def test_failed_load_leaves_target_unchanged(spark, tmp_path):
    store = store_with(spark, tmp_path, GOLD[:1])
    before = content(store)
    repeated = GOLD + [GOLD[3]]
    with pytest.raises(KeyViolation):
        full_refresh(store, "category_metrics", gold_rows(spark, repeated), CATEGORY_KEYS)
    assert content(store) == before
    with pytest.raises(KeyViolation):
        incremental_load(store, "category_metrics", gold_rows(spark, GOLD + [((M[2], M[3]), None, 1)]), CATEGORY_KEYS)
    assert content(store) == before


def test_racing_loads_cannot_both_commit(spark, tmp_path):
    store = store_with(spark, tmp_path, [])
    seen = store.current("category_metrics")
    a = store.stage("category_metrics", gold_rows(spark))
    b = store.stage("category_metrics", gold_rows(spark))
    store.publish("category_metrics", a, replace=True, seen=seen)
    with pytest.raises(LoadConflict):
        store.publish("category_metrics", b, replace=True, seen=seen)
    assert len(content(store)) == 4


def test_loads_at_the_same_time_cannot_both_commit(spark, tmp_path):
    store = store_with(spark, tmp_path, [])
    seen = store.current("category_metrics")
    parts = [store.stage("category_metrics", gold_rows(spark)) for _ in range(6)]

    def load(part):
        try:
            store.publish("category_metrics", part, replace=False, seen=seen)
            return 1
        except LoadConflict:
            return 0

    with ThreadPoolExecutor(6) as pool:
        assert sum(pool.map(load, parts)) == 1
    assert len(content(store)) == 4


def test_a_users_view_survives(spark, tmp_path):
    name = f"{tmp_path.name}_category_metrics"
    spark.sql(f"CREATE VIEW `{name}` AS SELECT 'mine' AS owner")
    with pytest.raises(ValueError, match="doesn't belong"):
        store_with(spark, tmp_path, [])
    assert spark.table(f"`{name}`").first()["owner"] == "mine"


def test_many_loads_leave_a_short_view(spark, tmp_path):
    store = store_with(spark, tmp_path, [])
    for minute in range(8):
        at = dt.datetime(2026, 1, 1, 1, minute)
        incremental_load(store, "category_metrics", gold_rows(spark, [((at, at + dt.timedelta(minutes=1)), "toys", minute)]), CATEGORY_KEYS)
        assert store.current("category_metrics").count("parquet.`") <= 3
    assert [count for _, _, count in content(store)] == list(range(8))


def test_merge_fills_gaps_and_corrects_counts(spark, tmp_path):
    store = store_with(spark, tmp_path, [((M[0], M[1]), "books", 99), ((M[2], M[3]), "gone", 7), ((M[1], M[2]), "books", 5)])
    rows = gold_rows(spark, GOLD + [GOLD[0][:2] + (1,), ((M[0], M[1]), None, 3)])
    report = merge_load(store, "category_metrics", rows, CATEGORY_KEYS)
    assert (report.inserted, report.updated, report.quarantined) == (2, 1, 1)
    assert content(store) == sorted([(w[0], c, n) for w, c, n in GOLD] + [(M[2], "gone", 7)])
    before = store.current("category_metrics")
    again = merge_load(store, "category_metrics", rows, CATEGORY_KEYS)
    assert (again.inserted, again.updated, again.quarantined) == (0, 0, 1)
    assert store.current("category_metrics") == before
    assert store.read("category_metrics_quarantine").count() == 1


def test_refresh_leaves_one_folder(spark, tmp_path):
    store = store_with(spark, tmp_path, GOLD[:2])
    incremental_load(store, "category_metrics", gold_rows(spark), CATEGORY_KEYS)
    before = content(store)
    assert store.current("category_metrics").count("part-") == 2
    full_refresh(store, "category_metrics", gold_rows(spark), CATEGORY_KEYS)
    assert store.current("category_metrics").count("part-") == 1
    assert content(store) == before


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_mark_does_not_depend_on_the_local_time_zone(spark, monkeypatch, zone):
    import time

    from eventlake.operators.serving import high_water_value, rows_after

    rows = gold_rows(spark)
    mark = high_water_value(rows.filter("window_end <= TIMESTAMP_NTZ'2026-01-01 00:01:00'"))
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert rows_after(rows, mark).count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_readers_see_the_table_before_or_after_a_load(spark, tmp_path):
    store = store_with(spark, tmp_path, GOLD[:2])
    before, opened = content(store), store.read("category_metrics")
    seen = store.current("category_metrics")
    part = store.stage("category_metrics", gold_rows(spark))
    assert content(store) == before
    store.publish("category_metrics", part, replace=True, seen=seen)
    assert len(content(store)) == 4
    assert opened.count() == 2


class RecordedDatabase(JdbcStore):
    """Stands in for a database: tables are DataFrames, and the connection only records what it is told."""

    def __init__(self, spark, rows, fails=False):
        super().__init__(spark, "jdbc:none", {})
        self.tables, self.told, self.fails = {"category_metrics": rows}, [], fails

    def read(self, table):
        return self.tables[table]

    def stage(self, table, rows):
        self.tables["staging"] = rows
        return "staging"

    def connect(self):
        return self

    def createStatement(self):
        return self

    def execute(self, sql):
        self.told.append(sql.split()[0])
        self.statement = sql

    def executeUpdate(self, sql):
        if self.fails and sql.startswith("INSERT"):
            raise OSError("connection lost")
        self.told.append(sql.split()[0])
        if sql.startswith("INSERT"):
            self.statement = sql

    def executeQuery(self, sql):
        return self

    def next(self):
        return True

    def getString(self, position):
        return str(self.tables["category_metrics"].count())

    def setAutoCommit(self, on):
        assert not on

    def commit(self):
        self.told.append("commit")

    def rollback(self):
        self.told.append("rollback")

    def close(self):
        self.told.append("close")


def test_database_loads_run_in_one_transaction(spark):
    loaded = gold_rows(spark, GOLD[:2])
    store = RecordedDatabase(spark, loaded)
    assert incremental_load(store, "category_metrics", gold_rows(spark), CATEGORY_KEYS).rows_loaded == 2
    assert store.told == ["commit", "close", "LOCK", "INSERT", "DROP", "commit", "close"]
    store = RecordedDatabase(spark, loaded)
    assert full_refresh(store, "category_metrics", gold_rows(spark), CATEGORY_KEYS).rows_loaded == 4
    assert store.told == ["commit", "close", "LOCK", "DELETE", "INSERT", "DROP", "commit", "close"]
    store = RecordedDatabase(spark, loaded, fails=True)
    with pytest.raises(OSError):
        full_refresh(store, "category_metrics", gold_rows(spark), CATEGORY_KEYS)
    assert store.told == ["commit", "close", "LOCK", "DELETE", "rollback", "close"]


def test_database_tables_get_their_primary_key(spark):
    store = RecordedDatabase(spark, gold_rows(spark))
    store.create("category_metrics", SERVING_CATEGORY_SCHEMA, CATEGORY_KEYS)
    assert store.statement == (
        "CREATE TABLE IF NOT EXISTS category_metrics (window_start TIMESTAMP, window_end TIMESTAMP, category TEXT, "
        "count BIGINT, PRIMARY KEY (window_start, window_end, category))"
    )


def test_database_merge_updates_by_key(spark):
    store = RecordedDatabase(spark, gold_rows(spark))
    store.merge("category_metrics", "staging", CATEGORY_KEYS, seen="4")
    assert store.statement.endswith("ON CONFLICT (window_start, window_end, category) DO UPDATE SET count = excluded.count")
    assert store.told == ["LOCK", "INSERT", "DROP", "commit", "close"]


def test_shares_without_events_are_zero(spark):
    from eventlake.operators.dashboards import category_distribution

    rows = spark.createDataFrame([("a", 0), ("b", 0)], "category string, count long")
    assert [r["share"] for r in category_distribution(rows).collect()] == [0.0, 0.0]
