"""Documents linked by similar word shingles: an exact Jaccard join over grouped prefixes.

Every text is the set of its distinct five-word shingles. All sets order their shingles alike, rare ones first. If two
sets are similar enough, the first part of one, its prefix, shares a shingle with the prefix of the other. So only sets
that meet in a prefix can be linked:

1. Sets with the same prefix and size form one group. Groups, not documents, are filed under their prefix shingles.
2. Groups that meet are filtered by size and by where in their prefixes they meet.
3. Each group is first compared with one leader, its most promising neighbour. Links found this way join most copies
   of a text into one class without comparing all of them with each other.
4. Groups that still lie in different classes are expanded into their members, and every pair of members that passes
   the filter is verified on the whole sets.

Frequent shingles are found by counting within each task and go last. That order only saves work: a shingle missed by
the count still takes part, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import chunks, shingle_sets
from eventlake.llm.common import saved, small_batches, small_side

#: Frequent shingles whose order is sent to every executor: 8 bytes each.
FREQUENT_SHINGLES = 1_000_000


#: Shingles held in a task while it counts them: 8 bytes each.
COUNTED_TOGETHER = 5_000_000


def _repeated(sets: list[np.ndarray]) -> Iterator[pd.DataFrame]:
    """``shingle, n`` of shingles in more than two of the sorted ``sets``; an eighth of the hash range is sorted at a time."""
    edges = np.arange(1, 8, dtype=np.uint64) << np.uint64(61)
    cuts = [np.concatenate(([0], np.searchsorted(s, edges), [len(s)])) for s in sets]
    for i in range(8 if sets else 0):
        found, n = np.unique(np.concatenate([s[c[i] : c[i + 1]] for s, c in zip(sets, cuts)]), return_counts=True)
        yield pd.DataFrame({"shingle": found[n > 2].view(np.int64), "n": n[n > 2]})


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles that several documents of one task share, the most frequent last."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for _, texts in chunks(batch["text"]):
                for s in shingle_sets(texts, words):
                    held.append(s)
                    size += len(s) + 16  # an array takes about as much as 16 shingles more
                if size >= COUNTED_TOGETHER:
                    yield from _repeated(held)
                    held, size = [], 0
        yield from _repeated(held)

    counts = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toArrow().to_pandas()
    return top["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)


def _prefixes(docs: DataFrame, common: np.ndarray, words: int, similarity: int) -> DataFrame:
    """``doc_id, text_hash, n, set_key, group_key, prefix`` for each document."""
    order = np.argsort(common)
    known = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, ranks = known.value
        for batch in batches:
            rows = []
            for _, texts in chunks(batch.pop("text")):
                for s in shingle_sets(texts, words):
                    n = len(s)
                    if len(hashes) and n:
                        at = np.minimum(np.searchsorted(hashes, s), len(hashes) - 1)
                        frequent = hashes[at] == s
                        late = s[frequent][np.argsort(ranks[at[frequent]])]
                        ordered = np.concatenate((s[~frequent], late))
                    else:
                        ordered = s
                    prefix = ordered[: n - -(-similarity * n // 100) + 1] if n else s
                    rows.append((n, _digest(s), _digest(prefix) ^ n, prefix.view(np.int64)))
            batch[["n", "set_key", "group_key", "prefix"]] = pd.DataFrame(rows, index=batch.index, columns=list("abcd"))
            yield batch

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.mapInPandas(cut, f"doc_id {kind}, text_hash long, n long, set_key long, group_key long, prefix array<long>")


def _digest(s: np.ndarray) -> int:
    """One 64-bit value for an ordered run of hashes."""
    import xxhash

    return xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63)


def _may_link(a: str, b: str, similarity: int) -> Column:
    """Whether sets of sizes ``a.n`` and ``b.n`` that first meet at ``a.pos`` and ``b.pos`` can be similar enough."""
    need = (F.col(f"{a}.n") + F.col(f"{b}.n")) * similarity
    return F.least(F.col(f"{a}.n") - F.col(f"{a}.pos"), F.col(f"{b}.n") - F.col(f"{b}.pos")) * (100 + similarity) >= need


def _verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame, words: int, similarity: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``: set keys) that are similar enough, by their whole sets."""
    pairs = saved(pairs.select("a", "b").distinct(), "similar-candidates")
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    wanted = small_side(sets.join(keys, "set_key").select("set_key", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")), "similar-texts")

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start, texts in chunks(batch["text"]):
                keys = batch["set_key"].iloc[start : start + len(texts)]
                yield pd.DataFrame({"set_key": keys, "shingles": [s.view(np.int64) for s in shingle_sets(texts, words)]})

    same = docs["doc_id"].eqNullSafe(wanted["_id"]) & (F.xxhash64(docs["text"]) == wanted["_hash"])
    texts = docs.join(wanted, same).select("set_key", docs["text"])
    whole = saved(texts.mapInPandas(shingles, "set_key long, shingles array<long>"), "similar-sets")
    if whole.count() > wanted.count():  # only rows repeated in full give a set twice
        whole = saved(whole.dropDuplicates(["set_key"]), "similar-sets")
    left = whole.select(F.col("set_key").alias("a"), F.col("shingles").alias("left"))
    right = whole.select(F.col("set_key").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    enough = common * (100 + similarity) >= (F.size("left") + F.size("right")) * similarity
    return saved(pairs.join(left, "a").join(right, "b").filter(enough).select("a", "b"), "similar-links")


def classes(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a, b``): ``set_key, class``, the smallest key reachable."""
    edges = saved(links.union(links.select("b", "a")).distinct(), "class-edges")
    labels = saved(edges.groupBy(F.col("a").alias("set_key")).agg(F.least(F.min("b"), F.col("a")).alias("class")), "class-labels")
    while True:
        near = edges.join(labels, edges["b"] == labels["set_key"]).groupBy("a").agg(F.min("class").alias("near"))
        lower = labels.join(near, labels["set_key"] == near["a"]).select("set_key", F.least("class", "near").alias("next"), "class")
        # follow the new label to that set's own label, so long chains shrink by half each time
        jump = labels.select(F.col("set_key").alias("next"), F.col("class").alias("further"))
        moved = saved(lower.join(jump, "next").select("set_key", F.least("next", "further").alias("class"), (F.least("next", "further") < F.col("class")).alias("moved")), "class-labels")
        labels = moved.select("set_key", "class")
        if moved.filter("moved").isEmpty():
            return labels


def link_documents(docs: DataFrame, words: int = 5, similarity: int = 80) -> DataFrame:
    """The class of each document: ``doc_id, text_hash, n_shingles, class, component_id``.

    Documents are linked if ``100 * intersection >= similarity * union`` of their shingle sets. ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included. A NULL or empty text has no shingles, links
    with nothing and has a NULL ``class``. Repeated rows keep their rows and share a class. An empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    rows = saved(_prefixes(docs, _common_shingles(docs, words), words, similarity), "similar-prefixes")
    filled = rows.filter("n > 0")
    sets = saved(
        filled.groupBy("set_key", "group_key", "n").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))
        .select("set_key", "group_key", "n", "first.*"), "similar-texts",
    )
    groups = filled.dropDuplicates(["group_key"]).select("group_key", "n", F.posexplode("prefix").alias("pos", "shingle"))
    meeting = groups.groupBy("shingle").agg(F.count("*").alias("groups")).filter("groups > 1").select("shingle")
    met = saved(groups.join(meeting, "shingle"), "similar-meetings")
    leaders = met.groupBy("shingle").agg(F.min(F.struct("pos", "group_key", "n")).alias("leader"))

    heads = sets.groupBy("group_key").agg(F.min("set_key").alias("head"))
    own = sets.join(heads, "group_key").filter("set_key != head").select(F.col("set_key").alias("a"), F.col("head").alias("b"))
    best = (
        met.join(leaders, "shingle").select(F.struct("group_key", "n", "pos").alias("x"), F.col("leader").alias("y"))
        .filter((F.col("x.group_key") != F.col("y.group_key")) & _may_link("x", "y", similarity))
        .groupBy(F.col("x.group_key").alias("group_key")).agg(F.min("y").alias("leader"))
    )
    to_leader = (
        best.select("group_key", F.col("leader.group_key").alias("other")).join(heads, "group_key").withColumnRenamed("head", "a")
        .join(heads.select(F.col("group_key").alias("other"), F.col("head").alias("b")), "other").select("a", "b")
    )
    links = _verified(own.union(to_leader), docs, sets, words, similarity)
    found = classes(links)

    member = sets.join(found, "set_key", "left").select("group_key", "set_key", F.coalesce("class", "set_key").alias("class"))
    entries = met.select("shingle", "group_key", "n", "pos").join(member, "group_key")
    split = entries.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    entries = saved(entries.join(split.select("shingle"), "shingle"), "similar-entries")
    across = (
        entries.alias("x").join(entries.alias("y"), "shingle")
        .filter((F.col("x.class") < F.col("y.class")) & _may_link("x", "y", similarity))
        .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"))
    )
    apart = member.alias("x").join(member.alias("y"), "group_key").filter("x.class < y.class")
    rest = across.union(apart.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")))
    found = classes(links.union(_verified(rest, docs, sets, words, similarity)))

    member = sets.join(found, "set_key", "left").select("set_key", "doc_id", F.coalesce("class", "set_key").alias("class"))
    lowest = member.groupBy("class").agg(F.min("doc_id").alias("component_id"))
    final = member.select("set_key", "class").join(lowest, "class")
    return rows.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "set_key").join(final, "set_key", "left").select(
        "doc_id", "text_hash", "n_shingles", "class", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def similarity_report(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each document; see :func:`link_documents`."""
    return link_documents(docs, **options).select("doc_id", "n_shingles", "component_id")


def drop_similar(docs: DataFrame, **options) -> DataFrame:
    """One document of each class of linked ones: that with the smallest id. Documents without words all stay."""
    found = saved(link_documents(docs, **options), "similar-classes")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = found.filter("class IS NOT NULL").groupBy("class").agg(F.min(order).alias("kept"))
    gone = found.join(kept, "class").filter(order != F.col("kept")).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    gone = small_side(gone.distinct(), "similar-dropped")
    left = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_hash"]), "left_anti")
    repeated = found.filter("class IS NOT NULL").groupBy("doc_id", "text_hash").count().filter("count > 1")
    if repeated.isEmpty():
        return left
    worded = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return left.filter(worded).dropDuplicates(["doc_id", "text"]).union(left.filter(~F.coalesce(worded, F.lit(False))))
