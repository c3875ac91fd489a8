"""Serving loads: full refresh, incremental append and merge of gold rows, all or nothing.

The first two check the new rows' keys before writing anything, stage the rows
with Spark, and publish them in one step, so a failed load leaves the
serving table exactly as it was and readers never see part of a load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators import serving
from eventlake.sources.serving import FolderStore, JdbcStore
from eventlake.sources.tables import written


class KeyViolation(ValueError):
    """New rows would break the serving table's primary key."""


@dataclass
class LoadReport:
    table: str
    rows_loaded: int
    target_rows: int
    mark: object = None


def check_keys(rows: DataFrame, keys: tuple[str, ...], sample: int = 5) -> None:
    """Raise if any key has a NULL part or occurs twice; shows a few offending keys."""
    bad = serving.key_violations(rows, keys).limit(sample).collect()
    if bad:
        raise KeyViolation(f"{len(bad)}+ keys break the primary key {keys}: {[tuple(r) for r in bad]}")


def full_refresh(store: FolderStore | JdbcStore, table: str, rows: DataFrame, keys: tuple[str, ...]) -> LoadReport:
    """Replace the serving table with ``rows`` in one transaction."""
    check_keys(rows, keys)
    seen = store.current(table)
    part = store.stage(table, rows)
    loaded = store.staged(part).count()
    store.publish(table, part, replace=True, seen=seen)
    return LoadReport(table, loaded, store.read(table).count())


def incremental_load(store: FolderStore | JdbcStore, table: str, rows: DataFrame, keys: tuple[str, ...]) -> LoadReport:
    """Append only the rows whose window ends after the newest window the table holds.

    With an empty table there is no mark and every row is new. Rows at or
    before the mark are never loaded, even when the table lacks them; a full
    refresh repairs such gaps. Nothing is written when there are no new rows.
    """
    seen = store.current(table)
    mark_value = serving.high_water_value(store.read(table))
    new_rows = serving.rows_after(rows, mark_value)
    check_keys(new_rows, keys)
    if new_rows.isEmpty():
        return LoadReport(table, 0, store.read(table).count(), mark_value)
    part = store.stage(table, new_rows)
    loaded = store.staged(part).count()
    store.publish(table, part, replace=False, seen=seen)
    return LoadReport(table, loaded, store.read(table).count(), mark_value)


@dataclass
class MergeReport:
    table: str
    inserted: int
    updated: int
    quarantined: int


def merge_load(store: FolderStore | JdbcStore, table: str, rows: DataFrame, keys: tuple[str, ...], value: str = "count") -> MergeReport:
    """Bring the table in line with ``rows``: add keys it lacks and correct differing values, in one transaction.

    Keys that only the table holds stay. Of several rows with one key, the largest value holds. Rows with a NULL key
    part replace the table ``{table}_quarantine``. A second run with the same rows changes nothing.
    """
    keyless = F.greatest(*[F.col(k).isNull() for k in keys])
    quarantine = f"{table}_quarantine"
    store.create(quarantine, rows.schema)
    before = store.current(quarantine)
    held_back = store.stage(quarantine, rows.where(keyless))
    quarantined = store.staged(held_back).count()
    store.publish(quarantine, held_back, replace=True, seen=before)

    seen = store.current(table)
    best = rows.where(~keyless).groupBy(*keys).agg(F.max(value).alias(value))
    held = store.read(table).select(*keys, F.col(value).alias("held_value"), F.lit(True).alias("held"))
    changes = written(
        best.join(held, list(keys), "left").where(F.col("held").isNull() | ~F.col(value).eqNullSafe(F.col("held_value"))), "merge-changes"
    )
    inserted, updated = changes.agg(F.count_if(F.col("held").isNull()), F.count("held")).first()
    if inserted or updated:
        store.merge(table, store.stage(table, changes.select(*keys, value)), keys, seen)
    return MergeReport(table, inserted, updated, quarantined)
