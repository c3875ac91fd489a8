"""Work done in pieces gives what it gives at once."""

from __future__ import annotations

import numpy as np
import pandas as pd

from eventlake.llm import quality, similarity


def test_repeated_shingles_are_counted_over_the_whole_hash_range():
    rng = np.random.default_rng(1)
    pool = np.concatenate((rng.integers(0, 1 << 64, 60, dtype=np.uint64), np.array([0, 1 << 61, (1 << 64) - 1], np.uint64)))
    sets = [np.unique(rng.choice(pool, 20)) for _ in range(30)] + [np.zeros(0, np.uint64)]
    found = pd.concat(similarity._repeated(sets))
    counts = pd.Series(np.concatenate(sets).view(np.int64)).value_counts()
    assert dict(zip(found["shingle"], found["n"])) == counts[counts > 2].to_dict()
    assert list(similarity._repeated([])) == []


def test_perplexity_does_not_depend_on_the_piece_size(monkeypatch):
    runs = [(np.array([2, 3]), np.array([0.6, 0.3]))] + [(np.zeros(0, np.int64), np.zeros(0))] * 3
    contexts = [(np.array([0]), np.array([0.1]))] + [(np.zeros(0, np.int64), np.zeros(0))] * 3
    model = quality.CharacterModel([ord("a"), ord("b")], runs, contexts)
    texts = pd.Series(["abab" * 9 + "?", "a", "", None])
    whole = model.perplexity(texts)
    monkeypatch.setattr(quality, "PIECE", 5)
    np.testing.assert_allclose(model.perplexity(texts), whole)
    assert np.isnan(whole[2:]).all() and whole[1] < whole[0]
