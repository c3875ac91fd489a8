"""Log-probabilities of documents under a log-bilinear language model.

The model predicts each word from the two before it. It learns by telling the words that follow from noise words, which
costs the same for any vocabulary. Words are dealt into classes; the probability of a word is that of its class times
that of the word within it, each normalised over all choices. Tasks train on every word of their own part of the
corpus from the same start. Each vector is then averaged over the tasks that used it.

The number of words with vectors of their own grows with the square root of the corpus. All rarer words are dealt over
groups by their hash. A group has vectors like a word, and a word's share of its group follows its count.

Counts of all words stay in a table. The most frequent ones go to every executor; the other words of each document
are joined with the table.
"""

from __future__ import annotations

import math
from copy import copy
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.arrays import chunks, word_hashes
from eventlake.llm.common import saved

FREQUENT_WORDS = 200_000
END = np.uint64(0)

#: Numbers per vector; the last one of a context is always 1, so that of a choice is its bias.
WIDTH = 16

#: Tokens trained at once.
STEP = 2048

#: Tokens scored at once; their scores against a class stay in a processor's cache.
SCORED = 128

#: Noise words, and noise classes, that each step tells from the true ones.
NOISE = 64

#: Vectors per row of a table of models.
PIECE = 8192


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts, each followed by the end token; and the place of each end."""
    words, bounds = word_hashes(texts)
    return np.insert(words, bounds[1:], END), bounds[1:] + np.arange(len(texts))


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each word, and the end token, occurs in ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(_tokens(part)[0], return_counts=True) for _, part in chunks(batch["text"], 4 << 20)]
            for word, n in found:
                yield pd.DataFrame({"word": word.view(np.int64), "n": n.astype(np.int64)})

    return texts.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def known_words(tokens: int, types: int) -> tuple[int, int]:
    """How many words have vectors of their own, and how many groups (a power of two) the others share."""
    known = min(types, 16 * math.isqrt(tokens))
    return known, 1 << max(known // 16, 1).bit_length() if types > known else 1


class Vocabulary:
    """Hashes and counts of frequent words, sorted by hash, with the symbol of each.

    The ``known`` most frequent have the first symbols. ``groups`` has the count of all other words in each group.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, known: int, groups: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts, self.known, self.last = words[order], counts[order], known, np.uint64(len(groups) - 1)
        self.symbols = np.where(order < known, order, self._group(self.words)).astype(np.int32)
        self.frequency = np.concatenate((counts[:known], groups))

    def _group(self, words: np.ndarray) -> np.ndarray:
        return self.known + (words & self.last).astype(np.int64)

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each word; count 0 for those not held here."""
        if not len(self.words):
            return self._group(words).astype(np.int32), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[at] == words
        return np.where(held, self.symbols[at], self._group(words)).astype(np.int32), np.where(held, self.counts[at], 0)


def _contexts(symbols: np.ndarray, ends: np.ndarray, end_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """The two symbols before each token; the end token stands for what lies before a text."""
    one = np.concatenate(([end_symbol], symbols[:-1])).astype(np.int32)
    two = np.concatenate(([end_symbol], one[:-1])).astype(np.int32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    two[starts] = end_symbol
    return two, one


def _spans(symbols: int) -> int:
    """Symbols of a class: about the square root of all, so that choosing the class and the symbol cost the same."""
    return max(math.isqrt(symbols), 1)


class Bilinear:
    """Vectors of the contexts two words and one word back, of the words to predict, and of their classes.

    A class holds ``span`` symbols of similar frequency. The last number of a predicted vector is its bias.
    """

    def __init__(self, frequency: np.ndarray, seed: int = 0):
        self.n, self.span = len(frequency), _spans(len(frequency))
        share = (frequency + 1.0) / (frequency + 1.0).sum()
        classes = np.add.reduceat(share, np.arange(0, self.n, self.span))
        self.classes = len(classes)
        self.random = np.random.default_rng(seed)
        self.vectors = self.random.normal(0, 0.1, (3 * self.n + self.classes, WIDTH)).astype(np.float32)
        self.expected = np.log(np.concatenate((share, classes))).astype(np.float32)
        self.vectors[2 * self.n :, -1] = self.expected
        self.upto = np.cumsum(share), np.cumsum(classes)
        self.used = np.zeros(len(self.vectors))
        self.squares = np.full(self.vectors.shape, 1e-3, np.float32)

    def copy(self, seed: int) -> Bilinear:
        """The same model, unused so far and with noise of its own."""
        other = copy(self)
        other.vectors, other.squares, other.used = self.vectors.copy(), self.squares.copy(), np.zeros(len(self.used))
        other.random = np.random.default_rng(seed)
        return other

    def _context(self, far: np.ndarray, near: np.ndarray) -> np.ndarray:
        context = self.vectors.take(far, 0) + self.vectors.take(self.n + near, 0)
        context[:, -1] = 1
        return context

    def _contrast(self, context: np.ndarray, true: np.ndarray, upto: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tell the ``true`` rows from noise that all tokens share; rows to change, their gradients and the context's."""
        noise = first + np.minimum(np.searchsorted(upto, self.random.random(NOISE)), len(upto) - 1)
        odds = self.expected + np.float32(math.log(NOISE))  # of noise, less than the true one's by the number of noise words
        right, wrong = self.vectors.take(true, 0), self.vectors.take(noise, 0)
        pull = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, right) - odds[true - 2 * self.n]))[:, None]
        push = -1 / (1 + np.exp(odds[noise - 2 * self.n] - context @ wrong.T))
        return np.concatenate((true, noise)), np.concatenate((pull * context, push.T @ context)), pull * right + push @ wrong

    def train(self, far: np.ndarray, near: np.ndarray, word: np.ndarray, rate: float = 0.1) -> None:
        """One pass of noise-contrastive steps over all tokens; vectors that changed a lot change less and less."""
        for at in range(0, len(word), STEP):
            f, c, w = far[at : at + STEP], near[at : at + STEP], word[at : at + STEP]
            context = self._context(f, c)
            words, of_words, back = self._contrast(context, 2 * self.n + w, self.upto[0], 2 * self.n)
            classes, of_classes, more = self._contrast(context, 3 * self.n + w // self.span, self.upto[1], 3 * self.n)
            back += more
            back[:, -1] = 0
            rows = np.concatenate((f, self.n + c, words, classes))
            order = np.argsort(rows, kind="stable")
            rows = rows[order]
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            change = np.add.reduceat(np.concatenate((back, back, of_words, of_classes))[order], first)
            rows, times = rows[first], np.diff(np.append(first, len(rows)))
            self.used[rows] += times
            squares = self.squares[rows] + change * change
            self.squares[rows] = squares
            self.vectors[rows] += np.float32(rate) * change / np.sqrt(squares)

    def _chosen(self, context: np.ndarray, first: int, last: int, chosen: np.ndarray) -> np.ndarray:
        """Log-probability of each ``chosen`` row among the rows from ``first`` to ``last``."""
        choices, ones = self.vectors[first:last].T.copy(), np.ones(last - first, np.float32)
        total = np.empty(len(chosen), np.float32)
        with np.errstate(over="ignore"):
            for at in range(0, len(chosen), SCORED):
                scores = context[at : at + SCORED] @ choices
                total[at : at + SCORED] = np.exp(scores, out=scores) @ ones
        own = np.einsum("ij,ij->i", context, self.vectors[chosen])
        for i in np.flatnonzero(~((total > 1e-30) & (total < 1e30))):  # beyond single precision
            scores = context[i].astype(np.float64) @ choices
            own[i], total[i] = own[i] - scores.max(), np.exp(scores - scores.max()).sum()
        return own - np.log(total)

    def log_probabilities(self, far: np.ndarray, near: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Of each word's class, and of the word within it; over all words they sum to 1."""
        out = np.zeros(len(word))
        kind = word // self.span
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(self.classes + 1))
        for c in range(self.classes):
            first = 2 * self.n + c * self.span
            own = order[cuts[c] : cuts[c + 1]]
            context = self._context(far[own], near[own])
            out[own] = self._chosen(context, first, min(first + self.span, 3 * self.n), 2 * self.n + word[own])
            out[own] += self._chosen(context, 3 * self.n, 3 * self.n + self.classes, 3 * self.n + kind[own])
        return out


def _pieces(trainer: int, rows: np.ndarray, used: np.ndarray, state: np.ndarray) -> Iterator[pd.DataFrame]:
    """Sorted ``rows`` of a model, ``PIECE`` neighbours at most in each row of the table."""
    cuts = np.flatnonzero(np.diff(rows // PIECE)) + 1
    for r, u, v in zip(np.split(rows, cuts), np.split(used, cuts), np.split(state, cuts)):
        if len(r):
            yield pd.DataFrame({"piece": [r[0] // PIECE], "trainer": [trainer], "places": [(r % PIECE).astype(np.uint16).tobytes()], "used": [u.astype(np.float32).tobytes()], "state": [v.astype(np.float16).tobytes()]})


def _average(models: pd.DataFrame) -> pd.DataFrame:
    """One piece of several models as one: each vector is the mean by how often each model used it."""
    piece = int(models["piece"].iloc[0])
    used, total = np.zeros(PIECE), np.zeros((PIECE, 2 * WIDTH))
    for r, u, v in zip(models["places"], models["used"], models["state"]):
        at, times = np.frombuffer(r, np.uint16), np.frombuffer(u, np.float32)
        used[at] += times
        total[at] += times[:, None] * np.frombuffer(v, np.float16).reshape(-1, 2 * WIDTH)
    at = np.flatnonzero(used)
    return next(_pieces(int(models["trainer"].iloc[0]) // 64, at + piece * PIECE, used[at], total[at] / used[at, None]))


def _train_on(texts: DataFrame, tasks: int, vocabulary: Vocabulary, model: Bilinear) -> None:
    """Let up to ``tasks`` tasks each train a copy of the model on all tokens of their texts; average these into it."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, model))
    columns = "piece long, trainer long, places binary, used binary, state binary"

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, start = shared.value
        task = TaskContext.get().partitionId()
        own = start.copy(seed=task)
        end = int(known.look_up(np.array([END]))[0][0])
        for batch in batches:
            for _, part in chunks(batch["text"]):
                words, ends = _tokens(part)
                symbols = known.look_up(words)[0]
                own.train(*_contexts(symbols, ends, end), symbols)
        rows = np.flatnonzero(own.used)
        yield from _pieces(task, rows, own.used[rows], np.hstack((own.vectors[rows], np.sqrt(own.squares[rows]))))

    models, trainers = texts.select("text").mapInPandas(train, columns), tasks
    while trainers:  # 64 at a time, so no task holds many
        models = saved(models.groupBy("piece", F.floor(F.col("trainer") / 64)).applyInPandas(_average, columns), "neural-models")
        trainers = (trainers - 1) // 64
    for row in models.toLocalIterator():
        at = np.frombuffer(row["places"], np.uint16).astype(np.int64) + row["piece"] * PIECE
        state = np.frombuffer(row["state"], np.float16).reshape(-1, 2 * WIDTH).astype(np.float32)
        model.vectors[at], model.squares[at] = state[:, :WIDTH], state[:, WIDTH:] ** 2
    shared.unpersist()


def _train(texts: DataFrame, vocabulary: Vocabulary, tokens: int) -> Bilinear:
    """A model trained once on every token.

    Tasks start from the average of what all have learned so far: after an eighth of the texts, and after half of them.
    Only so many tasks train that their models together are no larger than the texts.
    """
    model = Bilinear(vocabulary.frequency)
    trainers = tokens // (36 * model.n)  # about 6 bytes a token, and 72 for each of three vectors a symbol
    turn = F.pmod(F.xxhash64("text"), F.lit(8))
    for first, last in ((0, 0), (1, 3), (4, 7)):
        tasks = max(trainers * (last - first + 1) // 8, 1)
        _train_on(texts.filter(turn.between(first, last)).coalesce(tasks), tasks, vocabulary, model)
    return model


def held_out(doc_id: Column) -> Column:
    """One document in seven, by a checksum of its id; never one without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 probability of each whole text under the neural model (``score``) and under smoothed counts (``base_score``).

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Held-out documents are scored but
    not learned from. A NULL or empty text consists of the end token alone. Repeated rows each keep their row. An empty
    table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType
    docs = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"), held_out(F.col("doc_id")).alias("held_out"))
    training = docs.filter("NOT held_out")
    counts = saved(count_words(training), "neural-counts")
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known, groups = known_words(total, types)
    top = counts.orderBy(F.desc("n"), "word").limit(max(FREQUENT_WORDS, known)).toArrow().to_pandas()
    words, n = top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64)
    sums = counts.groupBy(F.col("word").bitwiseAND(F.lit(groups - 1)).alias("of")).agg(F.sum("n").alias("n"), F.count("*").alias("types")).toArrow().to_pandas()
    own = (words[:known] & np.uint64(groups - 1)).astype(np.int64)
    group_words = np.bincount(sums["of"], sums["n"], groups) - np.bincount(own, n[:known], groups)
    group_types = np.bincount(sums["of"], sums["types"], groups) - np.bincount(own, minlength=groups)
    vocabulary = Vocabulary(words, n, known, group_words)
    base_log = np.log10(total + types + 1)
    group_log = np.log10(group_words + group_types + 1)  # one part stays for words never seen
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, _train(training, vocabulary, total)))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, model = shared.value
        end = int(vocabulary.look_up(np.array([END]))[0][0])
        for batch in batches:
            for at, part in chunks(batch["text"]):
                words, ends = _tokens(part)
                symbols, n = vocabulary.look_up(words)
                far, near = _contexts(symbols, ends, end)
                neural = model.log_probabilities(far, near, symbols) / np.log(10)
                seen = np.log10(n + 1)
                group = symbols - known
                starts = np.concatenate(([0], ends[:-1] + 1))
                rows = batch.iloc[at : at + len(part)][["doc_id", "held_out", "row_key"]].copy()
                rows["n_tokens"] = np.diff(np.append(starts, len(words)))
                rows["n_known"] = np.add.reduceat((n > 0).astype(np.int64), starts)
                rows["base_score"] = np.add.reduceat(seen - base_log, starts)
                rows["score"] = np.add.reduceat(neural + np.where(group >= 0, seen - group_log[np.maximum(group, 0)], 0), starts)
                missing = np.flatnonzero(n == 0)
                cuts = np.searchsorted(missing, starts[1:])
                rows["rare"] = np.split(words[missing].view(np.int64), cuts)
                yield rows

    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    columns = "doc_id string, held_out boolean, row_key long, n_tokens long, n_known long, base_score double, score double, rare array<long>"
    rows = saved(keyed.mapInPandas(score, columns), "neural-scores")
    if types > len(words):
        rare = rows.filter(F.size("rare") > 0).dropDuplicates(["row_key"]).select("row_key", F.explode("rare").alias("word"))
        found = rare.join(counts, "word").groupBy("row_key").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
        rows = rows.join(found, "row_key", "left")
    else:
        rows = rows.withColumns({"more": F.lit(0), "gain": F.lit(0.0)})
    gain = F.coalesce("gain", F.lit(0.0))
    return rows.select(
        F.col("doc_id").cast(kind), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )
