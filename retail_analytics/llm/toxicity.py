"""Toxic passages as the best-scoring stretches of a text."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_analytics.llm.batches import map_texts
from retail_analytics.session import materialize

# Most labelled documents that a model is fitted on, and most words it holds.
FIT_DOCUMENTS = 20_000
COUNTED_WORDS = 50_000  # different words that a task counts before it passes them on
PRIOR_SHARE = 0.1  # weight of the Dirichlet prior, as a share of the words counted
LEAST_Z = 2.5  # standard errors by which a word's log-odds must differ from 0
LEAST_ODDS = 1.0  # and the difference itself: smaller ones follow topic or language
# Segments expected by chance in a text, up to which one counts as significant.
LEAST_EXPECTED = 0.05


def words_of(text: str) -> list[str]:
    return re.findall(r"\w+", text.lower())


@dataclass
class ToxicityModel:
    """Word scores (log-odds, toxic over clean), the score of all other words,
    and the constants that turn a segment's score into a probability."""

    scores: dict[str, float]
    other: float
    rate: float = 1.0  # segments of score 0 that a clean word starts by chance
    slope: float = 1.0
    bias: float = 0.0

    def segments(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of words, and each maximal-scoring segment (first word, end, score).

        One pass keeps candidate segments with the running totals before and
        after them. A new one is joined to the nearest earlier candidate that
        began at a lower total, if it also ends higher. Each candidate keeps the
        place of that earlier one, so that none is passed twice. Runs of words
        outside the vocabulary only lower the total, so only the others are visited.
        """
        words = words_of(text)
        found: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, place of the earlier one
        total, reached = 0.0, 0
        for i, score in enumerate(map(self.scores.get, words)):
            if score is None:
                continue
            before = total + (i - reached) * self.other
            total, reached = before + score, i + 1
            if score <= 0:
                continue
            first, end, low, high = i, i + 1, before, total
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            while at >= 0 and found[at][3] < high:
                first, _, low, _, earlier = found[at]
                del found[at:]
                at = earlier
            found.append((first, end, low, high, at))
        return len(words), [(a, b, high - low) for a, b, low, high, _ in found]

    def significance(self, n_words: int, score: float) -> float:
        """Minus the log of how many segments of this score a clean text of ``n_words`` holds by chance."""
        return score - math.log(1 + self.rate * n_words)

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The probability that a text is toxic, and its significant segments."""
        n, found = self.segments(text)
        best = max((s for _, _, s in found), default=0.0)
        x = self.slope * self.significance(n, best) + self.bias
        least = -math.log(LEAST_EXPECTED)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, x)))), [s for s in found if self.significance(n, s[2]) >= least]


def log_odds(counts: Iterable[tuple[str, int, int]], toxic_words: int, clean_words: int) -> tuple[dict[str, float], float]:
    """Log-odds of words, toxic over clean, under a Dirichlet prior with their overall frequencies.

    ``counts`` are (word, toxic texts with it, clean texts with it). Only words that
    differ from 0 by ``LEAST_ODDS`` and ``LEAST_Z`` standard errors get a score of their own; the
    second result is the log-odds of all the others together.
    """
    scores: dict[str, float] = {}
    weight = PRIOR_SHARE * (toxic_words + clean_words)
    rest = np.array([toxic_words + weight, clean_words + weight], float)
    for word, toxic, clean in counts:
        prior = PRIOR_SHARE * (toxic + clean)
        a, b = toxic + prior, clean + prior
        odds = math.log(a / (toxic_words + weight - a)) - math.log(b / (clean_words + weight - b))
        if abs(odds) >= max(LEAST_ODDS, LEAST_Z * math.sqrt(1 / a + 1 / b)):
            scores[word] = odds
            rest -= a, b
    other = math.log(rest[0] / (toxic_words + weight)) - math.log(rest[1] / (clean_words + weight))
    return scores, min(other, -1e-3)


def fit(documents: DataFrame, labels: DataFrame, sample: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit a model to the ``documents`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers.

    It learns from at most ``sample`` labels, those with the least hash of
    their id. A word counts once per text, in the cluster; of the words that
    occur in at least 3 toxic or 50 clean texts, all that differ significantly
    form the model. Without both kinds of label every text scores as the share of
    toxic ones.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = materialize(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}

        def part() -> pa.RecordBatch:
            words = list(seen[0] | seen[1])
            return pa.record_batch({"word": pa.array(words, pa.string()), "toxic": pa.array([seen[1][w] for w in words], pa.int64()),
                                    "clean": pa.array([seen[0][w] for w in words], pa.int64())})

        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                seen[int(toxic)].update(set(words_of(text or "")))
                if len(seen[0]) > COUNTED_WORDS:
                    yield part()
                    seen = {0: Counter(), 1: Counter()}
        yield part()

    counts = materialize(rows.select("text", "toxic").mapInArrow(count, "word string, toxic bigint, clean bigint")
                         .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    toxic, clean = (n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        share = rows.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel({}, -1.0, slope=0.0, bias=math.log((share + 1e-6) / (1 - share + 1e-6)))
    frequent = counts.where("toxic >= 3 OR clean >= 50").orderBy("word")  # the sample bounds their number
    model = ToxicityModel(*log_odds([tuple(r) for r in frequent.collect()], toxic, clean))

    def best(texts: list[str]) -> dict:
        found = [model.segments(t) for t in texts]
        return {"n": pa.array([n for n, _ in found], pa.int64()),
                "best": pa.array([max((s[2] for s in segs), default=0.0) for _, segs in found], pa.float64())}

    scored = map_texts(rows, best, "n bigint, best double", keep=["doc_id", "toxic"])
    # One row a label, also where several documents have its id.
    seen = scored.groupBy("doc_id", "toxic").agg(F.max(F.struct("best", "n")).alias("s")).select("toxic", "s.best", "s.n").toPandas()
    return calibrate(model, seen["n"].to_numpy(float), seen["best"].to_numpy(float), seen["toxic"].to_numpy(float))


def calibrate(model: ToxicityModel, n: np.ndarray, best: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Set the model's constants from texts of ``n`` words with best segments ``best``.

    The best of many chance segments follows an extreme-value law: for
    log-odds, a clean text of n words stays below s with probability
    exp(-rate * n * exp(-s)). Its maximum-likelihood rate comes from the clean
    texts; a logistic curve then maps the significance to the labels.
    """
    clean = toxic == 0
    model.rate = float(clean.sum() / max(1e-9, (n[clean] * np.exp(-best[clean])).sum()))
    x = np.clip(best - np.log1p(model.rate * n), -20, 20)
    design, weights = np.stack([x, np.ones_like(x)], 1), np.zeros(2)

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float((np.logaddexp(0, z) - toxic * z).sum() + 5e-4 * w @ w)

    for _ in range(30):  # Newton's method, each step halved until it helps
        p = 1 / (1 + np.exp(-(design @ weights)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2),
                               design.T @ (toxic - p) - 1e-3 * weights)
        while loss(weights + step) > loss(weights) and np.abs(step).max() > 1e-9:
            step = step / 2
        weights = weights + step
    model.slope, model.bias = map(float, weights)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep: list | None = None) -> DataFrame:
    """Per document: ``score``, the probability that it is toxic, and ``first_words`` and
    ``end_words``, the word ranges of its significant toxic passages.

    Null and empty texts score as texts without any toxic passage; repeated
    rows give repeated rows. ``keep`` are the columns to return before these
    (default: ``doc_id``). The model is bounded, so each task gets it whole.
    """
    def run(texts: list[str]) -> dict:
        found = [model.score(t) for t in texts]
        return {"score": pa.array([s for s, _ in found], pa.float64()),
                "first_words": pa.array([[a for a, _, _ in segs] for _, segs in found], pa.list_(pa.int64())),
                "end_words": pa.array([[b for _, b, _ in segs] for _, segs in found], pa.list_(pa.int64()))}

    return map_texts(documents, run, "score double, first_words array<bigint>, end_words array<bigint>", keep)
