"""Erasing users and compacting tables over small made-up layers."""

import datetime as dt

import pytest

from eventlake.plans import upkeep
from eventlake.schemas import BRONZE_SCHEMA
from eventlake.sources.serving import FolderStore

D = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
ROWS = [
    ("t", 0, i, D, f"e{i}", user, product, "c", "x", time)
    for i, (user, product, time) in enumerate(
        [(1, 1, D), (2, 1, D), (2, 1, D), (2, None, D), (None, 3, D), (3, 4, None), (1, 5, D + dt.timedelta(days=1))]
    )
]


@pytest.fixture
def store(spark, tmp_path):
    store = FolderStore(spark, str(tmp_path / "lake"), prefix=f"{tmp_path.name}_")
    for name, rows in upkeep.layers_of(spark.createDataFrame(ROWS + ROWS[:1], BRONZE_SCHEMA)).items():
        store.create(name, rows.schema)
        store.publish(name, store.stage(name, rows), replace=True, seen=store.current(name))
    return store


def test_erased_users_are_gone_from_every_layer(spark, store):
    users = spark.createDataFrame([(2,), (2,), (None,)], "user_id long")
    changes = {c.layer: (c.rows_before, c.rows_after, c.views_before, c.views_after) for c in upkeep.erase_users(store, users)}
    assert changes == {
        "bronze": (8, 5, 8, 5), "silver": (7, 5, 7, 5), "gold_events_per_minute": (2, 2, 6, 4), "gold_category_metrics": (2, 2, 6, 4),
    }
    for layer in ("bronze", "silver"):
        assert sorted(r["user_id"] or 0 for r in store.read(layer).collect()) == [0, 1, 1, 1, 3]
    for again in upkeep.erase_users(store, users):
        assert (again.rows_before, again.views_before) == (again.rows_after, again.views_after)


def test_compaction_keeps_every_row(spark, store):
    before = store.read("silver").collect()
    for _ in range(2):
        days = {r["event_day"]: (r["rows"], r["files"]) for r in upkeep.compact_by_day(store, "silver").collect()}
        assert days == {D.date(): (5, 1), D.date() + dt.timedelta(days=1): (1, 1), None: (1, 1)}
        after = store.read("silver").drop("event_day").collect()
        assert sorted(after, key=str) == sorted(before, key=str)


def test_a_stopped_compaction_leaves_the_old_table(store, monkeypatch):
    before = store.current("silver")

    def stop(*args, **kwargs):
        raise OSError("stopped")

    monkeypatch.setattr(store, "publish", stop)
    with pytest.raises(OSError):
        upkeep.compact_by_day(store, "silver")
    assert store.current("silver") == before and store.read("silver").count() == 7


def test_a_lossy_rewrite_is_refused(store, monkeypatch):
    before, stage = store.current("silver"), store.stage
    monkeypatch.setattr(store, "stage", lambda table, rows, **how: stage(table, rows.where("offset <> 1"), **how))
    with pytest.raises(upkeep.RowsDiffer):
        upkeep.compact_by_day(store, "silver")
    assert store.current("silver") == before
