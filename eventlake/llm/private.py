"""Find personal data: strict patterns first, then identifiers that stand where such data usually stands.

Strict patterns find e-mail addresses, IPv4 addresses, payment cards and international phone numbers. These are the
seeds of a bootstrap: the word before each of them is a lexical pattern ("phone:", "call"). Patterns and the
identifiers they stand before form a graph. In each round, a pattern's score for a kind is the share of its
identifiers that are of that kind, and an identifier's confidence is the score of its best pattern. Patterns that score
high with enough different identifiers then mark identifiers the strict patterns miss, such as local phone numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import saved, small_side

KINDS = ("email", "ip", "card", "phone")

#: Possessive repeats and the looks behind only keep long runs of characters from being searched again and again.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"

#: Every match holds one of these, which is quicker to see than a match.
SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+", "mention": "[0-9@]"}

#: A word without digits, and the list of identifiers after it.
MENTION = r"(?<!\S)[^\s0-9@]++\s++[^\s0-9@]*+[0-9@]\S*+(?:\x20(?:(?:and|or|[,;/|&])\x20)?[^\s0-9@]*+[0-9@]\S*+)*+"

#: One identifier of such a list, with any groups of digits that follow.
ITEM = r"[^\s0-9@]*+[0-9@]\S*+(?:(?<![,;/|&])\x20[0-9(][0-9().-]*+)*+"

#: What an identifier of each kind may look like where a learned pattern announces it.
LOOSE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]*[A-Za-z0-9]",
    "ip": r"(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
    "card": r"(?:[0-9][\x20-]?){12,18}[0-9]",
    "phone": r"[(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}",
}


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _places(text: Column, found: Column, pattern: str) -> Column:
    """``start, end, value`` of the matches ``found`` of ``pattern``, counted in characters.

    A match starts after all text between matches, and all matches, before it.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    steps = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    walked = F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda a, s: F.struct(
            (a["at"] + s["gap"] + F.length(s["value"])).alias("at"),
            F.array_append(a["spans"], F.struct(
                (a["at"] + s["gap"]).alias("start"), (a["at"] + s["gap"] + F.length(s["value"])).alias("end"), s["value"].alias("value"),
            )).cast("array<struct<start:int,end:int,value:string>>").alias("spans"),
        ),
        lambda a: a["spans"],
    )
    return F.when(F.size(found) > 0, walked).otherwise(none)


def _strict(number: int, kind: str) -> Column:
    """The valid matches of one kind, as ``start, kind, end``."""
    valid = F.filter(kind, lambda s: _valid(kind, s["value"]))
    return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))


def _count(number: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == number)).cast("long")


def _search(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash``, strict spans ``base`` and the ``mentions`` of identifiers with the word before them."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    patterns = STRICT | {"mention": MENTION}
    found = {k: F.when(F.col("text").rlike(SIGNS[k]), F.regexp_extract_all("text", F.lit(p), 0)) for k, p in patterns.items()}
    rows = rows.withColumns({f"{k}_found": F.coalesce(f, F.array().cast("array<string>")) for k, f in found.items()})
    rows = rows.withColumns({k: _places(F.col("text"), F.col(f"{k}_found"), p) for k, p in patterns.items()})
    kept = [_strict(i, k) for i, k in enumerate(KINDS)]
    return rows.select("doc_id", "text_hash", F.array_sort(F.concat(*kept)).alias("base"), F.col("mention").alias("mentions"))


def _edges(rows: DataFrame) -> DataFrame:
    """A row per identifier of each mention: the word before the list (``pattern``), the ``identifier``, where it starts,
    the strict spans in it (``seeds``), and the ``kind`` of the first of them."""
    one = rows.select("doc_id", "text_hash", "base", F.explode("mentions").alias("m"))
    word = F.regexp_extract("m.value", r"^(\S+)", 1)
    gap = F.length(F.regexp_extract("m.value", r"^(\S+\s+)", 1))
    one = one.select("doc_id", "text_hash", "base", F.lower(word).alias("pattern"), (F.col("m.start") + gap).alias("at"), F.substring("m.value", gap + 1, F.length("m.value")).alias("list"))
    one = one.withColumn("found", F.regexp_extract_all("list", F.lit(ITEM), F.lit(0)))
    one = one.withColumn("item", F.explode(_places(F.col("list"), F.col("found"), ITEM)))
    one = one.select("doc_id", "text_hash", "base", "pattern", (F.col("at") + F.col("item.start")).alias("start"), (F.col("at") + F.col("item.end")).alias("end"), F.col("item.value").alias("identifier"))
    seeds = F.filter("base", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    return one.withColumn("seeds", seeds).withColumn("kind", F.try_element_at("seeds", F.lit(1))["kind"]).drop("base")


def learn_patterns(mentions: DataFrame, rounds: int = 3, score: float = 0.7, support: int = 5) -> DataFrame:
    """Words that announce personal data: ``pattern, kind, score``.

    Each needs ``support`` different identifiers of its kind, and a share of at least ``score`` among all different
    identifiers after it.
    """
    graph = saved(mentions.groupBy("pattern", "identifier").agg(F.max("kind").alias("kind")), "private-graph")
    seeds = graph.filter("kind IS NOT NULL").groupBy("identifier", "kind").agg(F.lit(1.0).alias("confidence"))
    totals = graph.groupBy("pattern").agg(F.count("*").alias("total")).filter(F.col("total") >= support)
    known = seeds
    for _ in range(rounds):
        told = graph.drop("kind").join(known, "identifier").groupBy("pattern", "kind").agg(F.sum("confidence").alias("weight"))
        good = told.filter(F.col("weight") >= support).join(totals, "pattern").withColumn("score", F.col("weight") / F.col("total"))
        good = saved(good.filter(F.col("score") >= score).select("pattern", "kind", "score"), "private-patterns")
        if good.isEmpty():
            return good
        heard = graph.filter("kind IS NULL").drop("kind").join(good, "pattern").groupBy("identifier", "kind").agg(F.max("score").alias("confidence"))
        known = seeds.union(heard.join(seeds.select("identifier"), "identifier", "left_anti"))
    return good


def _added(mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    """``doc_id, text_hash, added``: all that learned patterns announce, looks like their kind and is in no strict span."""
    told = mentions.drop("kind").join(patterns, "pattern")
    loose = [(F.col("kind") == i, LOOSE[k]) for i, k in enumerate(KINDS)]
    told = told.withColumn("found", F.coalesce(*[F.when(same, F.regexp_extract_all("identifier", F.lit(p), F.lit(0))) for same, p in loose]))
    told = told.filter(F.size("found") > 0).withColumn("place", F.explode(F.coalesce(*[F.when(same, _places(F.col("identifier"), F.col("found"), p)) for same, p in loose])))
    told = told.select("doc_id", "text_hash", "seeds", "kind", (F.col("start") + F.col("place.start")).alias("from"), (F.col("start") + F.col("place.end")).alias("to"))
    new = told.filter(~F.exists("seeds", lambda s: (s["start"] < F.col("to")) & (s["end"] > F.col("from"))))
    return new.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(F.col("from").alias("start"), F.col("kind"), F.col("to").alias("end"))).alias("added"))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_private(docs: DataFrame, **options) -> DataFrame:
    """Personal data per document: ``doc_id, base, spans``, arrays of ``start, kind, end`` (``kind`` counts in ``KINDS``).

    ``base`` holds the strict matches, ``spans`` also those that learned patterns add. A NULL or empty text has none.
    Repeated rows each keep their row; an empty table gives no rows. Other columns are ignored.
    """
    rows = saved(_search(docs), "private-spans")
    mentions = saved(_edges(rows), "private-mentions")
    patterns = learn_patterns(mentions, **options)
    if patterns.isEmpty():
        return rows.select("doc_id", "base", F.col("base").alias("spans"))
    more = _added(mentions, small_side(patterns, "private-patterns")).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    spans = F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added")))
    return rows.join(more, same, "left").select("doc_id", "base", spans.alias("spans"))


def private_report(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, the number of strict matches of each kind, their digest, and all spans as ``kind:start:end``."""
    counts = [_count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return find_private(docs, **options).select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
