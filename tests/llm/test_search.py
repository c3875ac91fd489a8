"""Ranked search against scores of every document computed in plain Python, over small made-up texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from eventlake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def every_score(docs, item):
    held = [(i, Counter(terms(t))) for i, t in docs]
    count, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    scores = []
    for doc, own in held:
        m = 75 + 25 * own.total() * count // length
        scores.append((sum(
            math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m))
            for t in terms(item) if t in own
        ), doc))
    return sorted(((s, d) for s, d in scores if s > 0), key=lambda x: (-x[0], x[1]))


def test_search_equals_scores_of_all_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK", 3000)  # many blocks
    draw = random.Random(3)
    words = ["the", "The", "of", "a1", "größe", "数", "e-mail", "x_y"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(draw.choice(words[: draw.choice([4, 20, 68])]) for _ in range(n))
    docs = [(2**60 + i, text(draw.choice([1, 10, 200]))) for i in range(300)]
    docs += [(i, docs[5][1]) for i in range(30)] + [(50, None), (51, ""), (52, "-- !"), (53, "the " * 3000)]
    items = [("one", text(12)), ("two", "the the of"), ("copy", docs[5][1]), ("none", "zzz"), (None, "w1 W2 w3"), ("null", None), ("two", "the the of")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    rows = search.search_documents(table, spark.createDataFrame(items, "item_id string, text string")).collect()
    want = {(i, rank, d, s) for i, t in items for rank, (s, d) in enumerate(every_score(docs, t)[:20], 1)}
    assert len(rows) == len(want) and set(map(tuple, rows)) == want


def test_lists_are_read_only_as_far_as_needed():
    rare = (np.array([7, 3]), np.array([900, 800]))
    gain = np.ones(100_000, np.int64)
    gain[search.FIRST_READ + 1 :] = 10**6  # would change the result if it were read
    best, score = search.best_of_lists([rare, (np.arange(100_000), gain)], 100_000, 2)
    assert best.tolist() == [7, 3] and score.tolist() == [901, 801]


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a c"), ("j", "")], "item_id string, text string")
    assert search.search_documents(docs.limit(0), items).collect() == []
    assert search.search_documents(docs, items.limit(0)).collect() == []
    assert [r["item_id"] for r in search.search_documents(docs, items).collect()] == ["i"]
