"""Balanced label propagation: shards of near-equal size that cut few links between documents.

Documents are linked through a shared ``link`` value (for instance equal texts), never as pairs. Every document
starts in the shard its own hash names. In each round, every group of linked documents looks up which shard holds
most of its bytes, and its members in other shards ask to move there. Moves are granted, in a fixed order, as long
as the receiving shard stays within its quota, so a group too large for one shard remains spread. At the end the
shards are levelled: those above the average hand over single documents first and linked ones only if those do not
suffice.

The rounds work on one row per group and shard, and levelling on a histogram per shard, so texts do not move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import saved, small_side, uniform

SLICES = 4096


def shard_columns(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes plus 1), ``link`` (equal texts share it; NULL links nothing), ``start`` and ``u``."""
    return docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "link": F.when(F.col("text").isNotNull(), F.xxhash64("text")),
        "start": F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("int"),
        "u": uniform("doc_id", "text"),
    })


def _running(df: DataFrame, key: str, order: str, value: str, ties: str) -> DataFrame:
    """``df`` with ``upto``, the running total of ``value`` per ``key`` in the order of ``order`` (0 to 1), then ``ties``.

    Totals of slices come first, so no task orders more than one slice.
    """
    sliced = df.withColumn("slice", F.floor(F.col(order) * SLICES).cast("int"))
    by_slice = Window.partitionBy(key).orderBy("slice")
    before = (
        sliced.groupBy(key, "slice").agg(F.sum(value).alias("_total"))
        .select(F.col(key).alias("_key"), F.col("slice").alias("_slice"), (F.sum("_total").over(by_slice) - F.col("_total")).alias("_before"))
    )
    inside = Window.partitionBy(key, "slice").orderBy(order, ties).rowsBetween(Window.unboundedPreceding, 0)
    return (
        sliced.join(before, (F.col(key) == F.col("_key")) & (F.col("slice") == F.col("_slice")))
        .withColumn("upto", F.col("_before") + F.sum(value).over(inside))
        .drop("_key", "_slice", "_before", "slice")
    )


def _bytes(df: DataFrame, shard: str, value: str = "size") -> dict[int, int]:
    """Bytes per shard: one entry for each shard."""
    return {r[0]: r[1] for r in df.groupBy(shard).agg(F.sum(value)).collect()}


def _lookup(shard: Column, values: list[float]) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), shard + 1)


def propagate(rows: DataFrame, shards: int = 8, rounds: int = 4, slack: float = 0.25) -> DataFrame:
    """Where linked documents go: ``link, start, shard``, one row for each group and first shard.

    ``rows`` has ``link, start, size``. No move takes a shard above ``1 + slack`` times the average size. Stops
    early once no move is granted.
    """
    members = rows.filter("link IS NOT NULL").groupBy("link", "start").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    cells = saved(
        members.withColumn("all", F.sum("n").over(Window.partitionBy("link"))).filter("all > 1")
        .select("link", "start", F.col("start").alias("shard"), "bytes", F.lit(False).alias("moved")),
        "shard-cells",
    )
    total, linked = _bytes(rows, "start"), _bytes(cells, "start", "bytes")
    quota = (1 + slack) * sum(total.values()) / shards
    for _ in range(rounds):
        now = _bytes(cells, "shard", "bytes")
        room = [quota - total.get(s, 0) + linked.get(s, 0) - now.get(s, 0) for s in range(shards)]
        best = cells.groupBy("link", "shard").agg(F.sum("bytes").alias("bytes")).groupBy("link").agg(
            F.max_by("shard", F.struct("bytes", -F.col("shard"))).alias("best")
        )
        asked = cells.join(best, "link").filter("best != shard").withColumn("room", _lookup(F.col("best"), room))
        granted = _running(asked.filter("bytes <= room").withColumn("order", uniform("link")), "best", "order", "bytes", "start")
        granted = granted.filter("upto <= room").select("link", "start", F.col("best").alias("to"))
        cells = saved(
            cells.join(granted, ["link", "start"], "left").select(
                "link", "start", F.coalesce("to", "shard").alias("shard"), "bytes", F.col("to").isNotNull().alias("moved")
            ),
            "shard-cells",
        )
        if cells.filter("moved").isEmpty():
            break
    return cells.select("link", "start", "shard")


def _placed(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` with the shard that propagation gives them and their ``slice`` in the order in which a shard gives rows away."""
    moves = cells.select(F.col("link").alias("_link"), F.col("start").alias("_start"), F.col("shard").alias("_shard"))
    linked = F.col("_shard").isNotNull().cast("int")
    return (
        rows.join(moves, (F.col("link") == F.col("_link")) & (F.col("start") == F.col("_start")), "left")
        .withColumns({"shard": F.coalesce("_shard", "start"), "slice": F.floor((linked + F.col("u")) / 2 * SLICES).cast("int")})
        .drop("_link", "_start", "_shard")
    )


def _levelling(placed: DataFrame, shards: int) -> DataFrame:
    """Slices that full shards hand to emptier ones: ``shard, slice, to``. At most ``shards * SLICES`` rows."""
    slices = saved(placed.groupBy("shard", "slice").agg(F.sum("size").alias("bytes")), "shard-slices")
    held = _bytes(slices, "shard", "bytes")
    over = [held.get(s, 0) - sum(held.values()) / shards for s in range(shards)]
    upto, bounds, takers = 0.0, [], []
    for s in range(shards):
        if over[s] < 0:
            upto -= over[s]
            bounds.append(upto)
            takers.append(s)
    if not takers:
        return slices.select("shard", "slice", F.lit(None).cast("int").alias("to")).limit(0)
    order = Window.partitionBy("shard").orderBy("slice")
    before = [sum(max(x, 0) for x in over[:s]) for s in range(shards)]
    given = slices.withColumn("upto", F.sum("bytes").over(order)).filter(F.col("upto") <= _lookup(F.col("shard"), over))
    middle = F.col("upto") - F.col("bytes") / 2 + _lookup(F.col("shard"), before)
    taker = F.size(F.filter(F.array(*[F.lit(b) for b in bounds[:-1]]), lambda b: b < middle))
    return given.select("shard", "slice", F.element_at(F.array(*[F.lit(s) for s in takers]), taker + 1).alias("to"))


def assign_shards(rows: DataFrame, shards: int = 8, **options) -> DataFrame:
    """``rows``, which have the columns of :func:`shard_columns`, with their final ``shard``."""
    narrow = saved(rows.select("link", "start", "size", "u"), "shard-rows")
    cells = small_side(propagate(narrow, shards, **options), "shard-moves")
    levels = small_side(_levelling(_placed(narrow, cells), shards), "shard-levels")
    levels = levels.select(F.col("shard").alias("_shard"), F.col("slice").alias("_slice"), "to")
    placed = _placed(rows, cells)
    same = (F.col("shard") == F.col("_shard")) & (F.col("slice") == F.col("_slice"))
    return placed.join(levels, same, "left").withColumn("shard", F.coalesce("to", "shard")).drop("_shard", "_slice", "to", "slice")


def shard_report(docs: DataFrame, shards: int = 8, **options) -> DataFrame:
    """Shard and place in it for each document: ``doc_id, size, text_crc32, law, shard, slot, grown_shard``.

    Shards have near-equal sizes in bytes (law ``bytes``); ``grown_shard`` is NULL under that law. A NULL text has
    size 1 and no checksum, and links with nothing. Slots count from 0 in each shard without gaps. Repeated rows each
    get their own slot. An empty table gives no rows. Other columns are ignored.
    """
    checksum = F.crc32(F.encode(F.col("text"), "UTF-8"))
    rows = saved(shard_columns(docs, shards).select("doc_id", "size", "link", "start", "u", checksum.alias("text_crc32")), "shard-docs")
    placed = assign_shards(rows, shards, **options).withColumns({"one": F.lit(1).cast("long"), "order": uniform("doc_id", F.lit("slot"))})
    return _running(placed, "shard", "order", "one", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", (F.col("upto") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard(docs: DataFrame, shards: int = 8, **options) -> DataFrame:
    """``docs`` with the ``shard`` of each document."""
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "text")
    placed = assign_shards(shard_columns(row, shards), shards, **options)
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "shard"], "shard")
