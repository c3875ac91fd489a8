"""Nearest neighbours through learned partitions.

A bounded sample of vectors is linked to its nearest neighbours, and that graph is cut into partitions of equal size by
moving vectors towards their neighbours' partitions while there is room. A softmax classifier learns which partition a
vector belongs to. Every row of the table is filed under its most probable partition; a query visits its most
probable ones and ranks all vectors there by their true inner product in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import saved

#: Vectors compared at once in one task.
BLOCK = 8192


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of rows that can be compared: an id, and a vector with finite numbers only, not all zero."""
    v = F.col(column)
    # NULL, NaN and infinite components fail the comparison with the largest float
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x.cast("double")) <= 3.5e38, F.lit(False)))
    return vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).select("vec_id", v.alias("vector"))


def _matrix(column: pd.Series, kind: type = np.float64) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(kind)


def neighbour_graph(x: np.ndarray, k: int = 10) -> np.ndarray:
    """The ``k`` nearest others of each vector by inner product."""
    near, x = [], x.astype(np.float32)
    for start in range(0, len(x), 256):
        scores = x[start : start + 256] @ x.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        near.append(np.argpartition(scores, -k, axis=1)[:, -k:].astype(np.int32))
    return np.concatenate(near)


def balanced_partition(x: np.ndarray, near: np.ndarray, parts: int, rounds: int = 20, slack: float = 0.1, seed: int = 0) -> np.ndarray:
    """Label each vector so that neighbours agree and no label has more than ``1 + slack`` times its share."""
    rng = np.random.default_rng(seed)
    room = int(np.ceil(len(x) / parts * (1 + slack)))
    centres = x[rng.choice(len(x), parts, replace=False)]
    wish = x @ centres.T
    labels = np.full(len(x), -1)
    for r in range(rounds + 1):
        if r:
            wish = np.zeros((len(x), parts), np.float32)
            np.add.at(wish, (np.repeat(np.arange(len(x)), near.shape[1]), labels[near].ravel()), 1)
            np.add.at(wish, (near.ravel(), np.repeat(labels, near.shape[1])), 1)
            wish[np.arange(len(x)), labels] += 0.5
        left, free = np.full(parts, room), np.ones(len(x), bool)
        ranked = np.argsort(-wish, axis=1, kind="stable")
        for choice in range(parts):  # those with the strongest wish are served first; the rest turn to their next choice
            todo = np.flatnonzero(free)
            if not len(todo):
                break
            want = ranked[todo, choice]
            order = np.lexsort((-wish[todo, want], want))
            place = np.arange(len(todo)) - np.searchsorted(want[order], want[order])
            served = order[place < left[want[order]]]
            labels[todo[served]] = want[served]
            free[todo[served]] = False
            left -= np.bincount(want[served], minlength=parts)
    return labels


def train_classifier(x: np.ndarray, labels: np.ndarray, parts: int, epochs: int = 30, seed: int = 0) -> np.ndarray:
    """Weights of a softmax classifier (a row per input and one for the bias), trained with Adam."""
    rng = np.random.default_rng(seed)
    x = _with_bias(x)
    w = np.zeros((x.shape[1], parts))
    m, v, step = np.zeros_like(w), np.zeros_like(w), 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(x)), max(len(x) // 256, 1)):
            p = _softmax(x[batch] @ w)
            p[np.arange(len(batch)), labels[batch]] -= 1
            g, step = x[batch].T @ p / len(batch), step + 1
            m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
            w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def _with_bias(x: np.ndarray) -> np.ndarray:
    """Vectors of length one, with a constant input added."""
    return np.column_stack((x / np.linalg.norm(x, axis=1, keepdims=True), np.ones(len(x))))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(vectors: DataFrame, parts: int, sample: int = 20_000) -> np.ndarray:
    """The classifier, fitted to at most ``sample`` vectors picked by a hash of their ids.

    Vectors that fit into one block stay together, as comparing them all costs no more than choosing among them.
    """
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow().to_pandas()
    x = _matrix(picked["vector"])
    if len(x) <= max(parts, BLOCK):
        return np.zeros((x.shape[1] + 1, 1))
    return train_classifier(x, balanced_partition(x, neighbour_graph(x), parts), parts)


def _best(q: np.ndarray, ids: np.ndarray, x: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ``k`` nearest of ``x``; equal vectors are compared once and count in the order of their ids."""
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    distinct, which = np.unique(x[order], axis=0, return_inverse=True)
    members = np.argsort(which.ravel(), kind="stable")
    starts = np.searchsorted(which.ravel()[members], np.arange(len(distinct) + 1))
    length = np.linalg.norm(distinct, axis=1).max()
    for at in range(0, len(q), 256):
        scores = q[at : at + 256] @ distinct.T
        last = max(len(distinct) - k - 1, 0)  # the query's own vector may be among the best
        bar = np.partition(scores, last, axis=1)[:, last]
        doubt = 1e-12 * length * np.linalg.norm(q[at : at + 256], axis=1)  # the last bits of a matrix product vary
        for i, row in enumerate(scores):
            columns = np.flatnonzero(row >= bar[i] - doubt[i])
            exact = (distinct[columns] * q[at + i]).sum(axis=1)
            rows = [members[starts[c] : starts[c + 1]][: k + 1] for c in columns]
            found, score = ids[np.concatenate(rows)], np.repeat(exact, [len(r) for r in rows])
            other = found != own[at + i]
            found, score = found[other], score[other]
            best = np.lexsort((found, -score))[:k]
            yield own[at + i], found[best], score[best]


def search(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = 16, probes: int = 13, sample: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors of each query, nearest first: ``query_id, rank, vec_id, score``.

    ``vectors`` and ``queries`` come from :func:`usable`; rows that carry the query's own id are not its neighbours.
    Equal scores are ordered by id. With fewer than ``k`` candidates all are returned. All vectors need the same length.
    Empty tables give no rows.
    """
    spark = vectors.sparkSession
    vectors = saved(vectors, "neighbour-vectors")
    columns = "query_id long, vec_id long, score double"
    if vectors.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    model = spark.sparkContext.broadcast(fit(vectors, parts, sample))

    def route(visits: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    chances = _with_bias(_matrix(batch["vector"])) @ model.value
                    n = min(visits, chances.shape[1])
                    batch["part"] = list(np.argsort(-chances, axis=1, kind="stable")[:, :n].astype(np.int32))
                    yield batch

        return run

    kind = "vec_id long, vector array<float>, part array<int>"
    filed = saved(vectors.mapInPandas(route(1), kind).withColumn("part", F.explode("part")), "neighbour-index")
    asked = saved(queries.mapInPandas(route(probes), kind).withColumn("part", F.explode("part")), "neighbour-queries")

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    def spread(df: DataFrame, own: str, other: str) -> DataFrame:
        """Rows in one block of their own side, repeated for every block of the other."""
        own_block = F.pmod(F.xxhash64("vec_id", "vector"), F.col(f"{own}s")).cast("int").alias(own)
        return df.join(sizes, "part").select("vec_id", "vector", "part", own_block, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))

    sizes = saved(blocks(filed, "blocks").join(blocks(asked, "turns"), "part"), "neighbour-blocks")  # a row per partition

    def compare(candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if candidates.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = _best(_matrix(queries["vector"]), candidates["vec_id"].to_numpy(), _matrix(candidates["vector"]), queries["vec_id"].to_numpy(), k)
        return pd.concat([pd.DataFrame({"query_id": q, "vec_id": ids, "score": scores}) for q, ids, scores in found])

    key = ["part", "block", "turn"]
    pairs = spread(filed, "block", "turn").groupBy(*key).cogroup(spread(asked, "turn", "block").groupBy(*key)).applyInPandas(compare, columns)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
