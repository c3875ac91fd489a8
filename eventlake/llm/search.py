"""The best documents for each text of a set of queries, by the terms they share.

A term weighs more the fewer documents hold it, and a document gains less from each further occurrence and from terms
in a long text. All scores are integers, so every run and every cluster ranks alike.

Tasks search blocks of documents. In a block, each term has a list of its documents, those that gain most from it
first. A query reads the lists of its terms in step, from the top. What was read bounds a document's score from below;
the next entries of the lists not yet seen to hold it bound it from above. Reading ends when no document but the best
can reach them, and their own scores are certain. The best of all blocks are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.arrays import chunks, word_hashes
from eventlake.llm.common import saved, small_batches

#: Bytes that belong to no term: ASCII other than letters and digits.
_APART = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

#: Bytes of documents searched at once.
BLOCK = 4 << 20

#: Characters of queries that one pass over the documents answers; more queries take more passes.
QUERY_CHARS = 16 << 20

#: Entries read from each list in the first step; each further step reads twice as many.
FIRST_READ = 64


def _held_terms(texts: list[bytes], terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a term (its place in the sorted ``terms``) and a text that holds it, with its occurrences there.

    Sorted by term, then text. Also returns the number of terms of each text, known or not.
    """
    found, bounds = word_hashes(texts, _APART)
    sizes = np.diff(bounds)
    at = np.searchsorted(terms, found)
    known = terms[np.minimum(at, len(terms) - 1)] == found
    pairs, times = np.unique(at[known] * len(texts) + np.repeat(np.arange(len(texts)), sizes)[known], return_counts=True)
    return pairs // len(texts), pairs % len(texts), times, sizes


def _statistics(docs: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and how many documents hold each of ``terms``; over all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms = shared.value
        n = np.zeros(len(terms) + 2, np.int64)
        for batch in batches:
            for _, part in chunks(batch["text"], BLOCK):
                held, _, _, sizes = _held_terms(part, terms)
                n[:-2] += np.bincount(held, minlength=len(terms))
                n[-2:] += np.count_nonzero(sizes), sizes.sum()
        yield pd.DataFrame({"term": np.flatnonzero(n), "n": n[n > 0]})

    totals = np.zeros(len(terms) + 2, np.int64)
    for term, n in docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        totals[term] = n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def best_of_lists(lists: list[tuple[np.ndarray, np.ndarray]], docs: int, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents (numbers below ``docs``) with the highest sums of at least ``floor``, and their sums.

    Each list holds documents and what they gain, the largest gain first. Equal sums go to the smaller number.
    """
    low = np.zeros(docs, np.int64)
    unseen = np.ones((docs, len(lists)), bool)
    start, end = 0, FIRST_READ
    while True:
        for i, (who, gain) in enumerate(lists):
            low[who[start:end]] += gain[start:end]
            unseen[who[start:end], i] = False
        ahead = np.array([gain[end] if end < len(gain) else 0 for _, gain in lists], np.int64)
        high = low + unseen @ ahead
        bar = max(floor, int(np.partition(low, docs - k)[docs - k]) if docs > k else floor)
        able = np.flatnonzero(high >= bar)
        if (high[able] == low[able]).all():
            best = able[np.argsort(-low[able], kind="stable")[:k]]
            return best, low[best]
        start, end = end, 3 * end - 2 * start


def _search(docs: DataFrame, queries: list[np.ndarray], k: int) -> DataFrame:
    """``query, doc_id, score``: for each query (hashes of its terms), rows that include its ``k`` best documents."""
    terms = np.unique(np.concatenate(queries))
    count, length, held_by = _statistics(docs, terms)
    weight = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    wanted = [np.unique(np.searchsorted(terms, q), return_counts=True) for q in queries]
    shared = docs.sparkSession.sparkContext.broadcast((terms, weight, wanted))
    schema = docs.select(F.lit(0).alias("query"), "doc_id", F.lit(0).cast("long").alias("score")).schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight, wanted = shared.value
        leading = [np.ones(k, np.int64) for _ in wanted]  # the best scores so far in this task
        for batch in batches:
            order = pc.sort_indices(batch.column(0))  # equal scores go to the smaller id
            ids, texts = batch.column(0).take(order), batch.column(1).take(order).to_pylist()
            for at, part in chunks(texts, BLOCK):
                term, doc, times, sizes = _held_terms(part, terms)
                size = 75 + 25 * sizes * count // max(length, 1)
                gain = weight[term] * (1_000_000_000 * times // (1000 * times + 12 * size[doc]))
                by_gain = np.lexsort((-gain, term))
                doc, gain = doc[by_gain], gain[by_gain]
                first = np.searchsorted(term, np.arange(len(terms) + 1))
                for query, (own, repeats) in enumerate(wanted):
                    lists = [(doc[first[t] : first[t + 1]], n * gain[first[t] : first[t + 1]]) for t, n in zip(own, repeats) if first[t] < first[t + 1]]
                    best, score = best_of_lists(lists, len(part), k, int(leading[query].min())) if lists else ([], [])
                    if len(best):
                        leading[query] = np.sort(np.concatenate((leading[query], score)))[-k:]
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query, np.int32)), ids.take(pa.array(best + at)), pa.array(score)], names=["query", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, schema)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents with a score above 0 for each text in ``items``.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as a-z. A term that an item repeats counts
    each time. Equal scores go to the smaller ``doc_id``, one without an id last. Repeated documents each take a rank.
    Equal rows of ``items`` count once; different texts with one ``item_id`` are each answered. A NULL or empty text,
    as a document or an item, has no terms and matches nothing.
    """
    small_batches(docs.sparkSession)
    items = saved(items.select("item_id", "text").distinct(), "search-items")
    passes = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    answers = []
    for turn in range(passes):
        asked = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).toArrow()
        found, bounds = word_hashes([(t or "").encode() for t in asked["text"].to_pylist()], _APART)
        numbers = np.flatnonzero(np.diff(bounds))
        if len(numbers):
            queries = [found[bounds[i] : bounds[i + 1]] for i in numbers]
            named = docs.sparkSession.createDataFrame(pa.table({"query": pa.array(np.arange(len(numbers), dtype=np.int32)), "item_id": asked["item_id"].take(pa.array(numbers))}))
            ranked = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            best = _search(docs, queries, k).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            answers.append(best.join(named, "query").select("item_id", "rank", "doc_id", "score"))
    if not answers:
        return items.join(docs.select("doc_id"), F.lit(False)).select("item_id", F.lit(1).alias("rank"), "doc_id", F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, answers)
