"""Upkeep of lake tables held in a store: erasing users from every layer, and rewriting small files by day.

Both jobs write new folders beside the old ones and then point each table at its new folder in one step. A job that
stops midway leaves the old table readable, and running it again finishes the work. The old folders are no longer part
of any table; remove them once no reader can still have them open.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.operators import metrics, quality
from eventlake.sources.serving import FolderStore

BRONZE, SILVER, GOLD_MINUTE, GOLD_CATEGORY = "bronze", "silver", "gold_events_per_minute", "gold_category_metrics"
LAYERS = (BRONZE, SILVER, GOLD_MINUTE, GOLD_CATEGORY)


class RowsDiffer(RuntimeError):
    """A rewritten table doesn't hold the rows it should."""


@dataclass
class LayerChange:
    layer: str
    rows_before: int
    rows_after: int
    views_before: int
    views_after: int


def layers_of(bronze: DataFrame) -> dict[str, DataFrame]:
    """Silver and both gold tables as they follow from ``bronze``, every window included."""
    silver = quality.silver(bronze)
    return {BRONZE: bronze, **gold_of(silver), SILVER: silver}


def gold_of(silver: DataFrame) -> dict[str, DataFrame]:
    return {
        GOLD_MINUTE: metrics.flatten_window(metrics.window_counts(silver)),
        GOLD_CATEGORY: metrics.flatten_window(metrics.window_counts(silver, keys=("category",))),
    }


def _size(rows: DataFrame) -> tuple[int, int]:
    """Rows of a layer, and the product views they stand for."""
    views = F.sum("count") if "count" in rows.columns else F.count(F.lit(1))
    return rows.agg(F.count(F.lit(1)), F.coalesce(views, F.lit(0))).first()


def erase_users(store: FolderStore, users: DataFrame) -> list[LayerChange]:
    """Remove all rows of the users in ``users`` (column ``user_id``) from bronze and silver, and recount gold.

    Rows without a user id stay. All four tables are written and checked before the first one changes for readers.
    Erasing the same users again changes nothing. Returns the size of every layer before and after.
    """
    users = users.select("user_id").where("user_id IS NOT NULL").distinct()
    seen = {layer: store.current(layer) for layer in LAYERS}
    parts = {layer: store.stage(layer, store.read(layer).join(users, "user_id", "left_anti").select(*store.read(layer).columns)) for layer in (BRONZE, SILVER)}
    parts |= {layer: store.stage(layer, rows) for layer, rows in gold_of(store.staged(parts[SILVER])).items()}
    for layer in (BRONZE, SILVER):
        if not store.staged(parts[layer]).join(users, "user_id", "left_semi").isEmpty():
            raise RowsDiffer(f"{layer} still holds rows of erased users")
    changes = []
    for layer in LAYERS:
        (rows, views), (rows_after, views_after) = _size(store.read(layer)), _size(store.staged(parts[layer]))
        changes.append(LayerChange(layer, rows, rows_after, views, views_after))
    for layer in LAYERS:
        store.publish(layer, parts[layer], replace=True, seen=seen[layer])
    return changes


def _fingerprint(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Number and checksum of the rows of each day; equal for the same rows in any order, repeats counted."""
    checksum: Column = F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))
    return rows.groupBy("event_day").agg(F.count(F.lit(1)).alias("rows"), checksum.alias("checksum"))


def compact_by_day(store: FolderStore, table: str, time_col: str = "event_time") -> DataFrame:
    """Rewrite ``table`` into few large files per UTC day of ``time_col``, without changing a row.

    The table gains the column ``event_day`` (NULL for rows without a time), by which readers skip files. Spark splits
    large days over several files and tasks. If the rows before and after differ, the old table stays and the job
    fails. Returns ``event_day, rows, files`` of the new table.
    """
    seen = store.current(table)
    before = store.read(table)
    columns = [c for c in before.columns if c != "event_day"]
    by_day = before.select(*columns, F.to_date(time_col).alias("event_day"))
    part = store.stage(table, by_day.hint("rebalance", "event_day"), partition_by=("event_day",))
    after = store.staged(part).withColumn("event_day", F.col("event_day").cast("date"))
    changed = _fingerprint(by_day, columns).exceptAll(_fingerprint(after, columns))
    if not changed.isEmpty() or by_day.count() != after.count():
        raise RowsDiffer(f"the rewritten {table} differs from the old one")
    store.publish(table, part, replace=True, seen=seen)
    return after.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("_metadata.file_path").alias("files")
    )
