"""Stretches of text that repeat themselves: the same words again and again with a fixed period.

A run is a stretch of words in which words one period apart are equal. It spans at least two periods and ``SHORTEST``
words, and can't be longer in either direction. Every word of a run occurs in it twice or more. So a word that occurs
only once in a segment lies in no run there and splits it. Splitting goes on within the pieces until nothing changes,
which leaves little of ordinary prose. The remaining segments are compared with themselves, shifted by each possible
period.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import small_batches

#: Words of the shortest run, whatever its period.
SHORTEST = 12

#: Characters of text compared at once; a longer text is taken alone.
CHUNK = 1 << 21

_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def surviving_segments(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
    """Parts of the texts in ``words`` that may hold runs; text ``i`` lies between ``bounds[i]`` and ``bounds[i + 1]``."""
    starts, ends = bounds[:-1], bounds[1:]
    stable = []
    while len(starts):
        long = ends - starts >= SHORTEST
        starts, ends = starts[long], ends[long]
        sizes = ends - starts
        segment = np.repeat(np.arange(len(starts)), sizes)
        place = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        order = np.lexsort((words[place], segment))
        same = (np.diff(segment[order]) == 0) & (np.diff(words[place[order]]) == 0)
        lonely = np.ones(len(place), bool)
        lonely[order[1:][same]] = False
        lonely[order[:-1][same]] = False
        split = np.zeros(len(starts), bool)
        split[segment[lonely]] = True
        stable += zip(starts[~split].tolist(), ends[~split].tolist())
        keep = np.flatnonzero(~lonely & split[segment])
        if not len(keep):
            break
        cut = np.flatnonzero((np.diff(place[keep]) != 1) | (np.diff(segment[keep]) != 0)) + 1
        starts = place[keep[np.concatenate(([0], cut))]]
        ends = place[keep[np.concatenate((cut - 1, [len(keep) - 1]))]] + 1
    return stable


def find_runs(words: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of every run in the texts, by period.

    Shifted by its period, a run matches itself for a period or more. So it is enough to compare every place that is a
    multiple of a quarter of the period, and to look closer where several in a row match.
    """
    segments = sorted(surviving_segments(words, bounds), key=lambda s: s[0] - s[1])
    if not segments:
        return
    sizes = np.array([b - a for a, b in segments])
    joined = np.concatenate([np.append(words[a:b], -1 - i) for i, (a, b) in enumerate(segments)])  # a word of its own ends each
    first = np.concatenate(([0], np.cumsum(sizes + 1)))
    covered, reach = np.full(len(joined), -1), np.zeros(len(joined), np.int64)  # the longest known run at each place
    runs: list[tuple[int, int, int]] = []
    seen = set()
    for period in range(1, int(sizes[0]) // 2 + 1):
        size = first[np.searchsorted(-sizes, -2 * period, "right")]  # shorter segments come later
        shortest = max(period, SHORTEST - period)
        step = max(period // 4, 1)
        equal = joined[: size - period : step] == joined[period:size:step]
        if np.count_nonzero(equal) < shortest // step:
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([False], equal, [False]))))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if b - a < shortest // step:
                continue
            known = covered[a * step]
            if known >= 0:
                start, end, shorter = runs[known]
                if period % shorter == 0 and end - start >= period + shorter and (b - 1) * step + period < end:
                    continue  # only the known run again, with a multiple of its period
            low, high = max((a - 1) * step + 1, 0), min(b * step, size - period)
            near = joined[low:high] == joined[low + period : high + period]
            exact = np.flatnonzero(np.diff(np.concatenate(([False], near, [False]))))
            for c, d in zip(exact[::2].tolist(), exact[1::2].tolist()):
                run = (low + c, low + d + period)
                if d - c < shortest or run in seen:
                    continue
                seen.add(run)
                inside = slice(*run)
                longest = reach[inside] < run[1] - run[0]
                covered[inside][longest], reach[inside][longest] = len(runs), run[1] - run[0]
                runs.append((*run, period))
                of = int(np.searchsorted(first, run[0], "right")) - 1
                yield int(segments[of][0] + run[0] - first[of]), run[1] - run[0], period


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def _repeats(texts: list[str]) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Runs of each text by start and period, and the text without what only repeats."""
    split = [_WORDS.findall(text) for text in texts]
    bounds = np.cumsum([0] + [len(words) for words in split])
    words = pd.factorize(np.array([w for ws in split for w in ws], object))[0]
    dropped = np.zeros(len(words), bool)
    runs = [[] for _ in texts]
    for start, length, period in find_runs(words, bounds):
        dropped[start + period : start + length] = True
        text = int(np.searchsorted(bounds, start, "right")) - 1
        runs[text].append((int(start - bounds[text]), length, period))
    for own, found, a, b in zip(split, runs, bounds[:-1], bounds[1:]):
        gone = dropped[a:b]
        yield sorted(found, key=lambda r: (r[0], r[2])), " ".join(own if not gone.any() else [w for w, g in zip(own, gone) if not g])


def _of_batch(texts: pd.Series) -> pd.DataFrame:
    rows = [row for chunk in _chunks(texts.fillna("").tolist()) for row in _repeats(chunk)]
    return pd.DataFrame({
        "runs": [[{"start": s, "length": n, "period": p} for s, n, p in runs] for runs, _ in rows],
        "collapsed": [text for _, text in rows],
    })


def collapse_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the column ``repeats``: the runs of each text, and the text with each run cut to one period.

    ``repeats.runs`` lists start (a word's number, from 0), length and period, by start and period.
    ``repeats.collapsed`` joins the remaining words by one space. Words compare exactly. A NULL or empty text has no
    runs and collapses to an empty one. Other columns and repeated rows stay as they are; a column ``repeats`` is
    replaced.
    """
    small_batches(docs.sparkSession)
    repeats = F.pandas_udf(_of_batch, "runs array<struct<start long, length long, period long>>, collapsed string")
    return docs.withColumn("repeats", repeats(text))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def repeats_report(docs: DataFrame) -> DataFrame:
    """Runs of each document: how many, the longest one, and checksums of all of them and of the collapsed text.

    The longest run is the first one of the greatest length, and of these the one with the shortest period.
    """
    runs = F.col("repeats.runs")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return (
        collapse_repeats(docs.select("doc_id", "text"))
        .withColumn("longest", longest)
        .select(
            "doc_id",
            F.size(runs).cast("long").alias("n_runs"),
            (-F.col("longest.start")).alias("start"),
            F.col("longest.length").alias("length"),
            (-F.col("longest.period")).alias("period"),
            F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
            _sha256(F.concat(F.array_join(lines, "\n"), F.when(F.size(runs) > 0, F.lit("\n")).otherwise(F.lit("")))).alias("runs_sha256"),
            _sha256(F.col("repeats.collapsed")).alias("collapsed_sha256"),
        )
    )
