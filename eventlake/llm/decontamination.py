"""Remove benchmark passages from training text.

Benchmark items are cut into windows of ten consecutive words. Each window is filed under its longest word, its
anchor. Documents are scanned word by word against the set of anchors, which is small enough to be on every executor;
only where an anchor stands are the words around it compared with the whole window. Every word of a document is
looked at, and a hit is always an exact match of all words of a window.

Words are runs of ASCII letters, digits and non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import lower_ascii, small_side

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def windows(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Windows of the items: ``item_id, window`` (words joined by spaces), ``words`` (their number), ``anchor, at``.

    An item with fewer than ``length`` words is one window; one without words has none. ``anchor`` is the longest word,
    lower-cased by the rules of Unicode, and ``at`` its place in the window.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(lower_ascii(F.col("text"))).alias("item"))
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.size("item") - length + 1, F.lit(1))))
    cut = items.filter(F.size("item") > 0).select("item_id", "item", first.alias("first"))
    cut = cut.select("item_id", F.slice("item", F.col("first"), F.lit(length)).alias("window"))
    longest = F.array_max(F.transform("window", lambda w, i: F.struct(F.length(w).alias("n"), (-i).alias("at"), w.alias("word"))))
    return cut.withColumn("longest", longest).select(
        "item_id", F.array_join("window", " ").alias("window"), F.size("window").alias("words"),
        F.lower("longest.word").alias("anchor"), (-F.col("longest.at")).alias("at"),
    ).distinct()


def _key(docs: DataFrame) -> DataFrame:
    """What tells documents apart where ids are missing or repeated: id and text hash."""
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def find_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Documents that hold a benchmark window: ``doc_id, text_hash, spans, items, n_hit``.

    ``spans`` are the matches, as first word (from 0) and end (exclusive); ``items`` the ids of the items they come
    from; ``n_hit`` the number of words inside any match.
    """
    targets = small_side(windows(benchmark, length), "benchmark-windows")
    words = _key(docs).select("doc_id", "text_hash", words_of(F.col("text")).alias("all"))
    places = words.select("doc_id", "text_hash", "all", F.posexplode("all").alias("place", "word"))
    first = F.col("place") - F.col("at")
    near = places.join(targets, F.lower("word") == F.col("anchor")).filter(first >= 0)
    same = lower_ascii(F.array_join(F.slice("all", first + 1, F.col("words")), " ")) == F.col("window")
    hits = near.filter(same).select("doc_id", "text_hash", F.struct(first.alias("start"), (first + F.col("words")).alias("end")).alias("span"), "item_id")
    found = hits.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.collect_set("item_id")).alias("items")
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")
        ),
        lambda a: a["n"].cast("long"),
    )
    return found.withColumn("n_hit", covered)


def contamination_report(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    A NULL or empty text has no words and no hits. Repeated rows each keep their row. ``items_sha256`` is the digest
    of the sorted item ids, comma-joined. An item without an id still hits words but is not counted. Empty tables give
    no rows or no hits. Other columns are ignored.
    """
    found = find_passages(docs, benchmark, length).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    counted = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")), "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, length: int = 10, remove: str = "document") -> DataFrame:
    """``docs`` without documents that hold a benchmark window, or (``remove="span"``) without the matched words.

    A removed word takes the separators before it along. Documents without a match are returned unchanged.
    """
    if remove not in ("document", "span"):
        raise ValueError(f"remove must be 'document' or 'span', not {remove!r}")
    found = small_side(find_passages(docs, benchmark, length).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("spans").alias("_spans")), "benchmark-hits")
    same = docs["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"])
    if remove == "document":
        return docs.join(found, same, "left_anti")
    pieces = F.regexp_extract_all(docs["text"], F.lit(f"(?:{BETWEEN_WORDS})?{WORD}|{BETWEEN_WORDS}$"), 0)
    kept = F.filter(pieces, lambda p, i: ~F.exists(found["_spans"], lambda s: (s["start"] <= i) & (i < s["end"])))
    text = F.when(found["_spans"].isNotNull(), F.array_join(kept, "")).otherwise(docs["text"])
    return docs.join(found, same, "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
