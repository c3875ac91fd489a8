"""Runs against a brute-force search over all stretches of small made-up texts."""

import hashlib
import random

import numpy as np

from eventlake.llm import repeats


def brute_force(words):
    """Every stretch of at least 12 words and two of its smallest periods that can't be longer with that period."""
    runs = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(12, 2 * period):
                stretch = words[start : start + length]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    runs.add((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_text(draw):
    words = []
    while len(words) < draw.choice([5, 30, 150, 400]):
        piece = [draw.choice("abcdefghij"[: draw.choice([1, 2, 3, 10])]) for _ in range(draw.choice([1, 3, 7, 20, 60]))]
        words += piece * draw.choice([1, 1, 2, 3, 5]) + piece[: draw.randrange(len(piece) + 1)]
    return words


def test_runs_equal_brute_force():
    draw = random.Random(5)
    for _ in range(40):
        texts = [made_up_text(draw) for _ in range(draw.randrange(1, 8))]
        for words, (runs, collapsed) in zip(texts, repeats._repeats([" ".join(t) for t in texts])):
            want = brute_force(words)
            assert runs == want
            gone = {i for start, length, period in want for i in range(start + period, start + length)}
            assert collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_one_word_half_a_million_times():
    runs = list(repeats.find_runs(np.zeros(500_000, np.int64), np.array([0, 500_000])))
    assert runs == [(0, 500_000, 1)]


def test_report_of_odd_documents(spark):
    line = "to be or not "
    texts = [None, "", " \t\n", line * 4, line * 4, "To be or not " + line * 2, "a b " * 20, "x\x1cy " * 11]
    docs = spark.createDataFrame([(2**60 + i, t, "x") for i, t in enumerate(texts)] + [(None, "q " * 12, "y")], "doc_id long, text string, repeats string")
    rows = {r["doc_id"]: r for r in repeats.repeats_report(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i in (0, 1, 2):
        assert tuple(rows[2**60 + i])[1:] == (0, None, None, None, None, sha(""), sha(""))
    for i in (3, 4):
        assert tuple(rows[2**60 + i])[1:] == (1, 0, 16, 4, 4000, sha("0,16,4\n"), sha("to be or not"))
    assert rows[2**60 + 5]["n_runs"] == 0
    assert tuple(rows[2**60 + 6])[1:] == (1, 0, 20, 1, 20000, sha("0,20,1\n"), sha("a b"))
    assert rows[2**60 + 7]["n_runs"] == 0
    assert rows[None]["period"] == 1
    assert repeats.repeats_report(docs.limit(0)).collect() == []
