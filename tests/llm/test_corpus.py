"""The corpus jobs against brute-force versions on small rows, odd ones included. All texts are made up for the tests."""

import collections
import hashlib
import io
import math
import random
import re
import zipfile
import zlib

import numpy as np
import pandas as pd
import pytest

from eventlake.llm import archives, decontamination, licences, mixing, neighbours, neural, private, quality, sharding, similarity

DOCS = "doc_id long, text string, lang string, source string, size string, u string"
LONG = " ".join(f"w{i}" for i in range(30_000))


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, NULLs, repeated rows, a very long text, and columns that clash with working names."""
    rng = random.Random(3)
    base = [" ".join(rng.choice(["the", "Aé", "zoo", "run", "far", "ten", "sky", "ÉT", "x1"]) + str(rng.randrange(30)) for _ in range(60)) for _ in range(8)]
    texts = [None, "", "   ", "one two", "ONE two", LONG, LONG + " end"]
    for text in base:
        words = text.split()
        texts += [text, text, text.upper().lower()]
        for _ in range(4):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(60)] = f"new{rng.randrange(99)}"
            texts.append(" ".join(changed))
    rows = [(i, t, "en" if i % 3 else None, rng.choice(["a", "b", None]), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[8:9] + [(None, "alone here", None, None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_documents_match_all_pairs(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", low(t))
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    smallest = {i: i for i in sets}
    for _ in range(10):
        for a in sets:
            for b in sets:
                n = len(sets[a] & sets[b])
                if n and a is not None and b is not None and 100 * n >= 80 * len(sets[a] | sets[b]):
                    smallest[a] = min(smallest[a], smallest[b])
    got = similarity.similarity_report(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), smallest[i]) for i in sets}
    kept = [r.doc_id for r in similarity.drop_similar(docs).collect()]
    assert collections.Counter(kept) == collections.Counter(i for i in sets if smallest[i] == i)


def test_mixture_meets_targets(docs):
    rows = mixing.mix_report(docs).collect()
    again = {(r.doc_id, r.taken) for r in mixing.mix_report(docs.repartition(5)).collect()}
    assert {(r.doc_id, r.taken) for r in rows} == again
    assert all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size for r in rows)
    largest = max(r["size"] for r in rows)
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target, size = collections.Counter(), {}, {}
    for r in rows:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]], size[source[r.doc_id]] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert mixing.mix(docs).columns == docs.columns


def test_longer_texts_are_taken_more_often_and_targets_hold(spark):
    rows = [(i, "w " * (20 if i % 2 else 2000), "en", "abc"[i % 3], None, None) for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS)
    got = pd.DataFrame([r.asDict() for r in mixing.mix_report(docs).collect()])
    got["source"] = ["abc"[i % 3] for i in got["doc_id"]]
    size = got.groupby("source")["size"].sum()
    assert (size == 2_020_000).all()
    # by hand: weights 3, 1, 2 share 1.5 times all words; a is cut to twice its size, b and c share the rest as 1 to 2
    want = {"a": 2 * 2_020_000, "b": 2.5 / 3 * 2_020_000, "c": 5 / 3 * 2_020_000}
    for source, part in got.groupby("source"):
        assert part["target"].iloc[0] == pytest.approx(want[source])
        assert abs(part["taken"].sum() - want[source]) <= 1001
        rate = part.groupby("size")["copies"].mean()
        if source == "a":
            assert set(part["copies"]) == {2}
        else:
            assert rate[2000] > rate[20] + 0.1 and part["copies"].max() <= 2


def test_shards_are_even_and_gapless(spark, docs):
    rows = [(i, f"text number {i % 150} " + "x" * (i % 40), None, None, None, None) for i in range(400)]
    got = sharding.shard_report(spark.createDataFrame(rows, DOCS), 4).collect()
    held, slots = collections.Counter(), collections.defaultdict(list)
    for r in got:
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(got) == 400 and max(held.values()) - min(held.values()) <= 150
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_report(docs).count() == docs.count()
    assert sharding.shard(docs).columns == [*docs.columns, "shard"]


def test_benchmark_words_match_brute_force(spark, docs):
    texts = [r.text for r in docs.filter("doc_id > 6").orderBy("doc_id").collect()]
    items = [(1, texts[0][30:200]), (2, "ONE, two!"), (3, None), (4, ""), (5, texts[9])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low(t))
    windows = {tuple(w[j : j + 10]): i for i, t in items for w in [words(t)] if w for j in range(max(1, len(w) - 9))}
    want = {}
    for r in docs.collect():
        w, hit = words(r.text), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j : j + n]) in windows:
                    hit.update(range(j, j + n))
        want[r.doc_id] = (len(w), len(hit))
    got = decontamination.contamination_report(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit) for r in got} == want and len(got) == docs.count()
    clean = decontamination.decontaminate(docs, benchmark)
    assert {r.doc_id for r in clean.collect()} == {i for i, (_, n) in want.items() if not n}
    cut = {r.doc_id: r.text for r in decontamination.decontaminate(docs, benchmark, remove="span").collect()}
    assert {i: len(words(t)) for i, t in cut.items()} == {i: n - hit for i, (n, hit) in want.items()}


def test_personal_data_and_learned_words(spark):
    texts = ["a@b.c_d@e.f x@y@z.com 1.2.3.4.5.6.7.8 999.1.1.1", "é😀 +1 (644) 555-7859 and 4111 1111 1111 1111", None, "", "1" * 3000 + "a" * 3000 + "@"]
    texts += [f"so phone: +1 (644) 555-{1000 + i} end" for i in range(20)] + ["so phone: 555-0199 now"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in private.private_report(rows).collect()}
    assert got[0] == "email:0:5,email:5:11,email:14:21,ip:22:29,ip:30:37"
    assert got[1] == "phone:3:20,card:25:44"
    assert got[2] == got[3] == got[4] == "" and got[25] == "phone:10:18"


def test_learned_words_announce_whole_lists(spark):
    texts = [f"so phone: +1 (644) 555-{1000 + i} end" for i in range(20)]
    texts += ["phone: 555-0199, 555-0200", "phone: +1 (644) 555-1234, 555-0200 and 555-0201", "phone: 555-0199/555-0200 now"]
    got = {r.doc_id: r.spans for r in private.private_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[20] == "phone:7:15,phone:17:25"
    assert got[21] == "phone:7:24,phone:26:34,phone:39:47"
    assert got[22] == "phone:7:15,phone:16:24"


def test_quality_and_likelihood(spark, docs, none):
    good = [(i, " ".join(random.Random(i).choices(["sun", "moon", "star", "sky"], k=50)), "en") for i in range(200)]
    junk = [(200 + i, "#$%! " * 40 + str(i), "en") for i in range(5)]
    rows = spark.createDataFrame([*good, *junk, (300, None, None), (301, "", "xx")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(rows, labels).collect()}
    assert len(kept & set(range(200))) >= 190 and not kept - set(range(200))
    assert quality.judge(docs, labels.limit(0)).count() == docs.count()
    scores = neural.score_documents(docs).collect()
    assert len(scores) == docs.count() and all(r.score < 0 for r in scores)
    for job in (neural.score_documents, private.find_private, mixing.mix_report, sharding.shard_report, similarity.similarity_report, licences.find_licences):
        assert job(none).count() == 0, job.__name__


def test_small_languages_keep_their_threshold_when_the_model_sees_a_sample(spark):
    words = {"en": ["sun", "moon"], "xx": ["qzv", "kjw", "pfy", "hgb"]}
    rows = [(i, " ".join(random.Random(i).choices(words[lang], k=30)), lang) for i in range(600) for lang in ["xx" if i % 5 == 0 else "en"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(600)], "doc_id long, quality int, toxic int")
    got = quality.quality_report(docs, labels, limit=60).collect()
    limits = {r.lang: r.threshold for r in got}
    worst = {lang: max(r.perplexity for r in got if r.lang == lang) for lang in words}
    assert limits["en"] <= worst["en"] < limits["xx"] <= worst["xx"]


def test_rare_scripts_are_told_from_junk(spark):
    latin = ["".join(random.Random(i).sample([chr(c) for c in range(33, 127)], 94)) * 5 for i in range(50)]
    others = ["солнце и луна на небе " * 3, "ο ήλιος και το φεγγάρι " * 3]
    model = quality.fit(spark.createDataFrame([(t,) for t in latin + others], "text string"))
    for text in others:
        clean, junk = model.perplexity(pd.Series([text, "".join(random.Random(1).sample(text, len(text)))]))
        assert clean * 2 < junk


def test_neural_model_is_normalised():
    model = neural.Bilinear(np.arange(19, 0, -1.0))
    words = np.arange(19)
    model.train(np.tile(words, 50), np.tile(words[::-1], 50), np.repeat(words, 50))
    for a, b in ((0, 0), (3, 7)):
        assert np.exp(model.log_probabilities(np.full(19, a), np.full(19, b), words)).sum() == pytest.approx(1, abs=1e-4)


def test_word_counts_and_base_scores(spark):
    draw = random.Random(4)
    texts = [None, "", " ", "never seen"] + [" ".join(draw.choice("aAbé") + str(int(draw.paretovariate(0.7))) for _ in range(draw.randrange(80))) for _ in range(200)]
    docs = [(2**60 + i, t) for i, t in enumerate(texts)]
    held = {i for i, _ in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    tokens = {i: [low(w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t in docs}
    counts = collections.Counter(w for i in tokens if i not in held for w in tokens[i])
    rows = neural.score_documents(spark.createDataFrame(docs + [(None, "a1")], "doc_id long, text string")).collect()
    counts.update(["a1", None])
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(docs) + 1 and got[None].n_known == 2
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in words)
        assert (got[i].held_out, got[i].n_tokens, got[i].n_known) == (i in held, len(words), sum(counts[w] > 0 for w in words))
        assert got[i].train_tokens == counts.total() and got[i].base_score == pytest.approx(base)


def test_neural_model_learns_rare_words_from_their_context(spark):
    """Each of 2,000 rare words is followed by one of two words, and only its own vector can tell by which."""
    rng = random.Random(1)
    pairs = [f"k{i} {'left' if i % 2 else 'right'}" for i in range(2000)]
    texts = [" ".join(rng.sample(pairs, 2000)) for _ in range(30)]
    tests = [" ".join(pairs), " ".join(p.replace("left", "x").replace("right", "left").replace("x", "right") for p in pairs)]
    ids = [i for i in range(999) if zlib.crc32(str(i).encode()) % 7 != 2][:30] + [i for i in range(999) if zlib.crc32(str(i).encode()) % 7 == 2][:2]
    got = {r.doc_id: r for r in neural.score_documents(spark.createDataFrame(list(zip(ids, texts + tests)), "doc_id long, text string").coalesce(2)).collect()}
    right, wrong = got[ids[30]], got[ids[31]]
    assert right.held_out and wrong.held_out and right.base_score == pytest.approx(wrong.base_score)
    assert right.score > wrong.score + 200


def test_words_with_vectors_grow_with_the_corpus():
    assert neural.known_words(100, 50) == (50, 1)
    assert neural.known_words(10**6, 10**6)[0] * 9 < neural.known_words(10**8, 10**7)[0]


def test_equally_near_vectors_are_ranked_by_id(spark):
    rows = [(i, [1.0, float(i // 2), float(i % 7)]) for i in range(200)] + [(1000, [1.0, 0.0, 0.0])]
    vectors = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4))
    got = neighbours.search(vectors, vectors.where("vec_id = 1000")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == [(i, 1.0) for i in range(20)]


def test_neighbours_reach_the_promised_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 500)  # several partitions and blocks
    x = np.random.default_rng(1).normal(size=(3000, 16)).astype(np.float32)
    x[5:30] = x[5]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<float>")
    usable = neighbours.usable(rows)
    got = neighbours.search(usable, usable.filter("vec_id % 20 = 0"), k=10).collect()
    found = collections.defaultdict(dict)
    for r in got:
        found[r.query_id][r.rank] = r.vec_id
    hits = 0
    for q in range(0, 3000, 20):
        score = (x.astype(float) * x[q]).sum(1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:10]) & set(found[q].values()))
    assert len(found) == 150 and hits >= 0.9 * 1500


def test_archives_return_the_pages(spark):
    html = ["<p>é" + "a" * 200, "<p>é" + "a" * 200, "short", "short", None, "", "b" * 300_000]
    pages = spark.createDataFrame([(i, f"http://x/é {i}" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in archives.archive_pages(pages).collect()}
    assert len(got) == 7 and got[1].record_type == "revisit" and got[1].refers_to == 0 and got[1].payload is None
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert i == 1 or bytes(got[i].payload) == data and got[i].record_type == "response"


def test_members_found_in_zip64():
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        with archive.open("a", "w", force_zip64=True) as member:
            member.write(b"first")
        for i in range(66_000):  # more members than the short directory can count
            archive.writestr(f"m{i}", b"")
        archive.writestr("b", b"last")
    members = archives.find_members(data, data.getbuffer().nbytes)
    assert [archives.read_range(data, *members[k]) for k in "ab"] == [b"first", b"last"] and len(members) == 66_002


def test_licences_need_their_version(spark):
    texts = ["x\nLicensed under the Apache License, Version 2.0.\ny", "Licensed under the Apache License, Version 1.1.", "Read the license plate.", None, "All Rights Reserved"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.line, r.licence) for r in licences.find_licences(rows).collect()} == {(0, 1, "Apache-2.0"), (4, 0, "All rights reserved")}


def test_licences_over_several_lines_and_several_in_one():
    mit = "Copyright\n\n# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated documentation files (the \"Software\"), to deal"
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    gpl = """x
    This program is free software; you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation; either version 2 of the License, or
    (at your option) any later version."""
    both = "Released under the MIT License. Licensed under the Apache License, Version 2.0. All rights reserved."
    find = licences.Matcher(licences.TEMPLATES, 0.8).find
    assert [f[:2] for f in find(mit)] == [(2, "MIT")]
    assert [f[:2] for f in find(bsd)] == [(0, "BSD-3-Clause")]
    assert [f[:2] for f in find(gpl)] == [(1, "GPL-2.0-or-later")]
    assert [f[:2] for f in find(both)] == [(0, "MIT"), (0, "Apache-2.0"), (0, "All rights reserved")]
    for name, wordings in licences.TEMPLATES.items():
        for text in wordings:
            assert re.search(licences.MENTIONS, text)
            assert [f[1] for f in find("so " + text.replace(" ", "\n") + " so")] == [name]


@pytest.mark.parametrize(
    "text, names",
    [
        ("SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: Apache-2.0 OR MIT", ["Apache-2.0", "MIT"]),
        ("Apache License\n      Version 2.0, January 2004\n  http://www.apache.org/licenses/", ["Apache-2.0"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007", ["GPL-3.0"]),
        ("Licensed under the BSD 3-Clause License", ["BSD-3-Clause"]),
        ("released under the GPLv3 license", ["GPL-3.0"]),
        ("under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
        ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("The driving license of a member of the public", []),
    ],
)
def test_licence_names_in_usual_spellings(text, names):
    assert [f[1] for f in licences.Matcher(licences.TEMPLATES, 0.8).find(text)] == names


def test_licence_rows_keep_large_ids(spark):
    docs = spark.createDataFrame([(2**60 + 1, "MIT License"), (None, "MIT License")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in licences.find_licences(docs).collect()} == {2**60 + 1, None}
