"""Packing: every token lies in exactly one place, sequences are full, and sources keep their shares."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlake.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


TOKENIZER = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))


def expected_ids(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids + [0]


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(1)
    texts = [None, "", "  \n\n x\t ", "it's größer 数据 🙂 12345", "a<|endoftext|>b", "a" * 5000]
    rows = [(2**60 + i, t, None, 1) for i, t in enumerate(texts)]
    rows += [(i, "word " * draw.choice([1, 50, 700]), "big" if i % 3 else f"s{i % 4}", 2) for i in range(400)]
    return spark.createDataFrame(rows + rows[:2] + [(None, "no id", "s1", 3)], "doc_id long, text string, source string, start int").repartition(5, "doc_id")


def test_every_token_is_packed_once(docs):
    pieces = packing.pack(docs, FOLDER).collect()
    spots = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    at = 0
    for sequence, offset, length in spots:  # no gaps, no overlaps, and only the last sequence isn't full
        assert (sequence * packing.SEQUENCE + offset, length > 0) == (at, True) and offset + length <= packing.SEQUENCE
        at += length
    found = defaultdict(dict)
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        found[p["doc_id"]].setdefault(p["start"], []).append((bytes(p["ids"]), p["doc_tokens"]))
    copies = Counter(r["doc_id"] for r in docs.collect())
    for row in docs.collect():
        want = np.array(expected_ids(row["text"]), "<u4").tobytes()
        parts = found[row["doc_id"]]
        if copies[row["doc_id"]] == 1:
            assert b"".join(parts[start][0][0] for start in sorted(parts)) == want
        assert {n for same in parts.values() for _, n in same} == {len(want) // 4}
    assert at == sum(len(expected_ids(r["text"])) for r in docs.collect())


def test_sources_keep_their_share_throughout():
    tokens = [50 * 256 + 9, 300 * 256 + 255, 0, 7, 1000 * 256]
    turns = packing.Turns(tokens)
    owner = np.full(sum(tokens), -1)
    for queue, n in enumerate(tokens):
        at = np.arange(0, n, packing.SLOT)
        for begin, place in zip(at, turns.place(np.full(len(at), queue), at)):
            size = min(packing.SLOT, n - begin)
            assert (owner[place : place + size] == -1).all()
            owner[place : place + size] = queue
    assert (owner >= 0).all()
    for queue, n in enumerate(tokens):
        got = np.cumsum(owner == queue)[packing.SEQUENCE - 1 :: packing.SEQUENCE]
        owed = np.arange(1, len(got) + 1) * packing.SEQUENCE * n / sum(tokens)
        assert np.abs(got - owed).max() <= 2 * packing.SLOT


def test_places_of_very_large_queues():
    turns = packing.Turns([10**15, 3 * 10**15])
    assert turns.exact is object
    places = turns.place(np.array([0, 1, 1]), np.array([10**15 - 256, 0, 3 * 10**15 - 256]))
    assert 0 <= places.min() and places.max() < 4 * 10**15 and len(set(places.tolist())) == 3


def test_sequences_hold_the_ids_in_order(docs):
    pieces = packing.pack(docs, FOLDER)
    whole = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(pieces).collect()}
    assert {len(whole[i]) for i in sorted(whole)[:-1]} == {4 * packing.SEQUENCE}
    for row in packing.pack(docs, FOLDER).limit(50).collect():
        assert bytes(row["ids"]) == whole[row["sequence_id"]][4 * row["offset"] : 4 * (row["offset"] + row["length"])]


def test_report_and_empty_table(docs):
    report = packing.packing_report(docs.where("doc_id = 3"), FOLDER).collect()
    assert report[0]["ids_crc32"] == zlib.crc32(np.array(expected_ids(docs.where("doc_id = 3").first()["text"])[: report[0]["length"]], "<u4").tobytes())
    assert packing.pack(docs.limit(0), FOLDER).collect() == []


def test_more_sources_than_queues(docs, monkeypatch):
    monkeypatch.setattr(packing, "QUEUES", 2)
    lengths = packing.pack(docs, FOLDER).groupBy("sequence_id").sum("length").orderBy("sequence_id").collect()
    assert {r[1] for r in lengths[:-1]} == {packing.SEQUENCE}
