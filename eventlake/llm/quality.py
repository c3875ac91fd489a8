"""Tell running text from junk by how well a language model of trusted text predicts it.

The model is an interpolated, modified Kneser-Ney model of four characters in a row. Its counts come from documents
labelled as good; shards of them are counted where they lie, and joins of the summed counts with their contexts turn
them into probabilities. A document is rejected if its perplexity is above nearly all trusted documents of its language.

Each of the 32,766 most frequent characters has a symbol of its own, which covers the scripts in use side by side. The
model has at most one entry per character and run length of the text it was fitted on, and goes to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import saved, small_batches, small_side

ORDER = 4
BITS = 15
SYMBOLS = 1 << BITS
START, OTHER = 0, 1

#: Characters looked up at once; working arrays take about 100 bytes for each.
PIECE = 1 << 18


class CharacterModel:
    """Log-probabilities of runs of up to ``ORDER`` symbols, and what their contexts leave to shorter runs.

    Both are kept as sorted lists of what was seen, so a worker holds no table of all runs.
    """

    def __init__(self, alphabet: list[int], seen: list[tuple[np.ndarray, np.ndarray]], backoff: list[tuple[np.ndarray, np.ndarray]]):
        self.alphabet, self.size = alphabet, len(alphabet) + 2
        self.seen, self.backoff = [_sorted_logs(*x) for x in seen], [_sorted_logs(*x) for x in backoff]

    def log_probabilities(self, runs: np.ndarray) -> np.ndarray:
        """Of the last symbol of each run after the others."""
        out, open_ = np.zeros(len(runs)), np.arange(len(runs))
        for n in range(ORDER, 0, -1):
            found, logs = _look_up(runs, *self.seen[n - 1])
            out[open_[found]] += logs
            open_, runs = open_[~found], runs[~found]
            found, logs = _look_up(runs >> BITS, *self.backoff[n - 1])
            out[open_[found]] += logs
            runs = runs & (SYMBOLS ** (n - 1) - 1)
        out[open_] -= np.log(self.size)
        return out

    def perplexity(self, texts: pd.Series) -> np.ndarray:
        """Per character; NaN for texts without characters."""
        symbols = symbols_of(self.alphabet)
        out = np.full(len(texts), np.nan)
        for i, text in enumerate(texts):
            if isinstance(text, str) and text:
                runs = runs_of(text, symbols)
                total = sum(self.log_probabilities(runs[at : at + PIECE]).sum() for at in range(0, len(runs), PIECE))
                out[i] = np.exp(-total / len(runs))
        return out


def _sorted_logs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    return keys[order], np.log(values[order])


def _look_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``wanted`` are among the sorted ``keys``, and the values of those."""
    if not len(keys):
        return np.zeros(len(wanted), bool), values
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[at] == wanted
    return found, values[at[found]]


def symbols_of(alphabet: list[int]) -> np.ndarray:
    """The symbol of each code point."""
    symbols = np.full(0x110000, OTHER, np.int32)
    symbols[alphabet] = np.arange(2, 2 + len(alphabet))
    return symbols


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)


def runs_of(text: str, symbols: np.ndarray) -> np.ndarray:
    """For each character, the number of the run of ``ORDER`` symbols that ends with it."""
    s = np.concatenate((np.full(ORDER - 1, START, np.int32), symbols[_codes(text)]))
    runs = np.zeros(len(s) - ORDER + 1, np.int64)
    for k in range(ORDER):
        runs = (runs << BITS) + s[k : k + len(runs)]
    return runs


def _alphabet(texts: DataFrame) -> list[int]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n = np.zeros(0x110000, np.int64)
            for text in batch["text"]:
                found, times = np.unique(_codes(text), return_counts=True)
                n[found] += times
            code = np.flatnonzero(n)
            yield pd.DataFrame({"code": code, "n": n[code]})

    counts = texts.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))
    return [r["code"] for r in counts.orderBy(F.desc("n"), "code").limit(SYMBOLS - 2).collect()]


def _count_runs(texts: DataFrame, alphabet: list[int]) -> DataFrame:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbols = symbols_of(alphabet)
        for batch in batches:
            held, size = [], 0
            for text in batch["text"]:
                held.append(runs_of(text, symbols))
                size += len(held[-1])
                if size >= 8 * PIECE:
                    yield counted(held)
                    held, size = [], 0
            if held:
                yield counted(held)

    def counted(runs: list[np.ndarray]) -> pd.DataFrame:
        run, n = np.unique(np.concatenate(runs), return_counts=True)
        return pd.DataFrame({"run": run, "n": n.astype(np.int64)})

    return texts.select("text").mapInPandas(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """What to take off runs counted once, twice and more often."""
    n1, n2, n3, n4 = counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 0.9]
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), k - 0.05) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def fit(texts: DataFrame) -> CharacterModel:
    """The model of the non-NULL ``text`` in ``texts``."""
    texts = texts.filter("text IS NOT NULL AND text != ''")
    alphabet = _alphabet(texts)
    counts = {ORDER: saved(_count_runs(texts, alphabet), "quality-counts")}
    for n in range(ORDER - 1, 0, -1):  # shorter runs count how many different characters come before them
        counts[n] = saved(counts[n + 1].groupBy(F.col("run").bitwiseAND(F.lit(SYMBOLS**n - 1)).alias("run")).agg(F.count("*").alias("n")), "quality-counts")
    seen, backoff, shorter = [], [], None
    for n in range(1, ORDER + 1):
        once, twice, more = _discounts(counts[n])
        off = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(more)
        rows = counts[n].select("run", "n", off.alias("off"), F.shiftright("run", BITS).alias("context"), F.col("run").bitwiseAND(F.lit(SYMBOLS ** (n - 1) - 1)).alias("shorter"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("share"))
        joined = rows.join(contexts, "context")
        lower = joined.join(shorter, "shorter") if shorter is not None else joined.withColumn("p_shorter", F.lit(1 / (len(alphabet) + 2)))
        p = saved(lower.select("run", ((F.col("n") - F.col("off")) / F.col("total") + F.col("share") * F.col("p_shorter")).alias("p")), "quality-model")
        shorter = p.select(F.col("run").alias("shorter"), F.col("p").alias("p_shorter"))
        seen.append(_columns(p, np.float64))
        backoff.append(_columns(contexts.select("context", "share"), np.float64))
    return CharacterModel(alphabet, seen, backoff)


def _columns(df: DataFrame, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Two columns of a model table, which has at most as many rows as the fitted text has characters."""
    rows = df.toArrow().to_pandas()
    return rows.iloc[:, 0].to_numpy(np.int64), rows.iloc[:, 1].to_numpy(kind)


def _trusted_ids(labels: DataFrame) -> DataFrame:
    """``_id`` of the documents labelled good and not toxic."""
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    return good.filter("doc_id IS NOT NULL AND quality = 1 AND toxic = 0").select(F.col("doc_id").alias("_id"))


def trusted_sample(docs: DataFrame, labels: DataFrame, limit: int = 20_000) -> DataFrame:
    """Text of documents labelled good and not toxic: all, or ``limit`` of them picked by a hash of the id."""
    good = F.broadcast(_trusted_ids(labels).orderBy(F.xxhash64("_id"), "_id").limit(limit))  # at most `limit` ids
    return docs.join(good, docs["doc_id"] == good["_id"], "left_semi").select(docs["text"])


def scorer(docs: DataFrame, model: CharacterModel):
    """A column function: the perplexity of a text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def perplexity(text: pd.Series) -> pd.Series:
        return pd.Series(shared.value.perplexity(text))

    return perplexity


def _thresholds(scored: DataFrame, quantile: float, least: int) -> tuple[DataFrame, float | None]:
    """The highest perplexity accepted per language with enough trusted texts, and that of all of them."""
    worst = F.percentile_approx("perplexity", F.lit(quantile), F.lit(10_000))
    overall = scored.agg(worst).first()[0]
    return scored.groupBy("lang").agg(worst.alias("limit"), F.count("*").alias("n")).filter(F.col("n") >= least).select(F.col("lang").alias("_lang"), "limit"), overall


def _fitted(docs: DataFrame, labels: DataFrame, quantile: float, least: int, limit: int) -> tuple:
    """The perplexity function, the scores of all documents, and the thresholds per language and overall."""
    small_batches(docs.sparkSession)
    score = scorer(docs, fit(saved(trusted_sample(docs, labels, limit), "quality-trusted")))

    def perplexity(text: Column) -> Column:
        return F.nanvl(score(text), F.lit(None)).alias("perplexity")

    scores = saved(docs.select("doc_id", "lang", perplexity(docs["text"])), "quality-scores")
    trusted = scores.filter("perplexity IS NOT NULL").join(_trusted_ids(labels), F.col("doc_id") == F.col("_id"), "left_semi")
    limits, overall = _thresholds(saved(trusted.select("lang", "perplexity"), "quality-trusted-scores"), quantile, least)
    return perplexity, scores, small_side(limits, "quality-limits"), overall


def _judged(scored: DataFrame, limits: DataFrame, overall: float | None) -> DataFrame:
    threshold = F.coalesce(limits["limit"], F.lit(overall), F.lit(float("inf"))).alias("threshold")
    joined = scored.join(limits, scored["lang"].eqNullSafe(limits["_lang"]), "left").select(*[scored[c] for c in scored.columns], threshold)
    return joined.withColumn("accepted", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def judge(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, least: int = 100, limit: int = 20_000) -> DataFrame:
    """``docs`` with ``perplexity``, ``threshold`` and ``accepted``.

    The model is fitted on at most ``limit`` trusted documents. The threshold is the ``quantile`` of all trusted
    documents in the same language; languages with fewer than ``least`` of them, and NULL, use that of all trusted
    documents. A NULL or empty text has a NULL perplexity and is rejected. Without any trusted text nothing can be
    judged, and every text with characters is accepted. Repeated rows are judged alike; an empty table gives no rows.
    """
    perplexity, _, limits, overall = _fitted(docs, labels, quantile, least, limit)
    names = [c for c in docs.columns if c.lower() not in ("perplexity", "threshold", "accepted")]
    return _judged(docs.select(*[docs[c] for c in names], perplexity(docs["text"])), limits, overall)


def quality_report(docs: DataFrame, labels: DataFrame, quantile: float = 0.995, least: int = 100, limit: int = 20_000) -> DataFrame:
    """``doc_id, lang, perplexity, threshold, accepted``, as in ``judge``."""
    _, scores, limits, overall = _fitted(docs, labels, quantile, least, limit)
    return _judged(scores, limits, overall)


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The accepted documents, with the columns of ``docs``."""
    row = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "doc_id", "lang", "text")
    return judge(row, labels, **options).filter("accepted").select("row.*")
