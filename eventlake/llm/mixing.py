"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words, and every document an expected
number of copies: longer texts are taken more often than short ones of their
source, and the expected words of a source add up to its target. The whole
copies are certain; the rest of the target is a sample without replacement,
with the fraction that is left over as inclusion probability ``p``. Each
document draws a random number ``u`` and is ranked by its random odds divided
by its inclusion odds, ``(u / (1 - u)) / (p / (1 - p))``, and the lowest ranks
are taken until the words are used up.

The ranks are never sorted as a whole: a histogram per source finds the slice
that holds the last document taken, and only that slice is ordered. What comes
out is one cut per source, so documents are chosen without moving their texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import saved, small_side, uniform, word_count

SLICES = 4096

#: Words at which a text is halfway between the least and the most favoured length.
USUAL_WORDS = 300


def source_targets(
    totals: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_copies: float = 2.0
) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources in code-point order, NULL last, take ``weights`` in turn. Together they get ``share`` of all words,
    by weight. No target exceeds ``max_copies`` times the source's size; what is cut off goes to the others by
    weight. The level ``target / weight`` that all uncapped sources share is the largest of those found by capping
    the sources one after another, smallest cap per weight first. ``share`` may not exceed ``max_copies``.

    Works on one row per source.
    """
    if not 0 <= share <= max_copies:
        raise ValueError("share must lie between 0 and max_copies")
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = totals.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
    order = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = capped.withColumn("level", left / F.sum("weight").over(onwards))
    return levels.select(
        "source", "source_size",
        F.least("cap", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def _favour() -> Column:
    """Thousandths from 0 to 1,000 that grow with a text's length. Whole numbers add up alike in every order."""
    return F.floor(1000 * F.col("size") / (F.col("size") + USUAL_WORDS))


def with_odds(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan, the ``whole`` copies and ``part`` of one expected of each, and its ``rank``.

    The expected copies are those of the source, moved by up to ``spread`` by how the document's length compares with
    the mean over the source's words. The rank is random odds over inclusion odds, brought into (0, 1) in the same
    order; NULL if no part is expected.
    """
    expected = F.col("mean_copies") + F.col("spread") * (_favour() - F.col("mean_favour")) / 1000
    odds = F.col("u") / (1 - F.col("u")) * F.try_divide(1 - F.col("part"), F.col("part"))
    return (
        _join(rows, plan, "left")
        .withColumn("expected", expected)
        .withColumn("whole", F.floor("expected").cast("int"))
        .withColumn("part", F.col("expected") - F.col("whole"))
        .withColumn("rank", odds / (1 + odds))
    )


def sampling_plan(rows: DataFrame, preference: float = 0.8, max_copies: float = 2.0, **targets) -> DataFrame:
    """What decides how often a source's documents are taken: ``source, source_size, target, ..., cut``.

    ``rows`` has ``source, size, u``. ``with_odds`` gives each document its expected copies. It is taken ``whole``
    times, and once more if its rank is at most ``cut`` (NULL: none are). ``preference``, from 0 to below 1, says how
    much longer texts are favoured; no document is expected more than ``max_copies`` times.
    """
    if not 0 <= preference < 1:
        raise ValueError("preference must be at least 0 and below 1")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * _favour()).alias("favoured"))
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    room = F.least(F.col("mean_copies"), max_copies - F.col("mean_copies"))
    plan = (
        _join(source_targets(totals, max_copies=max_copies, **targets), totals.select("source", "favoured"), "left")
        .withColumn("mean_copies", copies)
        .withColumn("spread", preference * F.greatest(room, F.lit(0.0)))
        .withColumn("mean_favour", F.coalesce(F.try_divide("favoured", "source_size"), F.lit(0.0)))
        .drop("favoured")
    )
    plan = small_side(plan, "mix-targets")
    ranked = (
        with_odds(rows, plan)
        .filter("part > 0")
        .select("source", "size", F.floor(F.col("part") * F.col("size") * 1000).alias("need"), "rank")
        .withColumn("slice", F.floor(F.col("rank") * SLICES).cast("int"))
    )
    of_source, by_slice = Window.partitionBy("source"), Window.partitionBy("source").orderBy("slice")
    slices = (
        ranked.groupBy("source", "slice").agg(F.sum("size").alias("words"), F.sum("need").alias("need"))
        .withColumn("need", F.sum("need").over(of_source) / 1000)
        .withColumn("before", F.sum("words").over(by_slice) - F.col("words"))
        .filter("before < need AND before + words >= need")
        .select("source", "slice", "before", "need")
    )
    last = small_side(slices, "mix-slices")
    same = ranked["source"].eqNullSafe(last["source"]) & (ranked["slice"] == last["slice"])
    by_rank = Window.partitionBy("source").orderBy("rank")
    within = ranked.join(last, same).select(ranked["source"], last["need"], "rank", "size", "before")
    cuts = (
        within.groupBy("source", "rank")
        .agg(F.sum("size").alias("size"), F.first("need").alias("need"), F.first("before").alias("before"))
        .withColumn("upto", F.col("before") + F.sum("size").over(by_rank))
        # the document that crosses the target is taken if more than half of it is still wanted
        .groupBy("source").agg(F.max(F.when(F.col("upto") - F.col("size") / 2 <= F.col("need"), F.col("rank"))).alias("cut"))
    )
    starts = last.select("source", (F.col("slice") / SLICES).alias("start"))
    cuts = _join(starts, cuts, "left").select("source", F.coalesce("cut", "start").alias("cut"))
    return small_side(_join(plan, cuts, "left"), "mix-plan")


def _join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on source, NULL being a source like any other."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, left["source"].eqNullSafe(renamed["_source"]), how).drop("_source")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's plan and ``copies``, the times each document is taken."""
    extra = F.when(F.col("rank") <= F.col("cut"), 1).otherwise(0)
    return with_odds(rows, plan).withColumn("copies", F.col("whole") + extra)


def sampling_columns(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``size`` (words) and ``u``, the random number drawn for the document."""
    return docs.withColumns({"size": word_count(F.col("text")), "u": uniform("doc_id", "text", F.lit(seed))})


def mix_report(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """Words taken per document: ``doc_id, size, source_size, target, taken, copies``.

    A NULL or empty text has size 0 and takes no words. NULL is a source of its own. Rows equal in ``doc_id`` and
    text are taken equally often. An empty table gives no rows. Other columns are ignored.
    """
    rows = saved(sampling_columns(docs, seed).select("doc_id", "source", "size", "u"), "mix-rows")
    return with_copies(rows, sampling_plan(rows, **targets)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: each document as many times as it is taken, with the columns of ``docs``."""
    plan = sampling_plan(saved(sampling_columns(docs, seed).select("source", "size", "u"), "mix-rows"), **targets)
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "text", "source")
    taken = with_copies(sampling_columns(row, seed), plan)
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")
