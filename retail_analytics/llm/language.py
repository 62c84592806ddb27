"""Language of documents by a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_analytics.llm.batches import map_texts

# Most documents of each language that a network learns from, the parts that they
# are drawn from (Spark cuts a part before the shuffle if it gives at most 1,000),
# and windows taken from each document.
FIT_DOCUMENTS = 3_000
FIT_PARTS = 3
FIT_WINDOWS = 8
WINDOW = 64  # bytes that the network reads at a time
HIDDEN = 8  # units of each direction
STEPS, BATCH = 200, 512
COLUMNS = 4_096  # windows computed together
UNKNOWN = "und"


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Whole texts cut into windows, a column each (the last one of a text
    padded with zeros), and the number of windows of each text."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    data = b"".join(t.ljust(int(n) * WINDOW, b"\0") for t, n in zip(texts, counts))
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW).T, counts


@dataclass
class ByteNetwork:
    """Two gated recurrent units, one per reading direction, and a softmax at each byte.

    ``weights`` holds for each direction the gates' inputs per byte (3H x 256) and
    their recurrent weights (3H x H), then the output weights (L x 2H) and bias.
    Gates are, in order: update, reset, candidate.
    """

    languages: list[str]
    weights: list[np.ndarray]

    def read(self, data: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """The states (bytes x H x windows) after each byte; ``keep`` collects the gates."""
        table, inner = self.weights[2 * direction:2 * direction + 2]
        units = inner.shape[1]
        states = np.empty((len(data), units, data.shape[1]), np.float32)
        state = np.zeros((units, data.shape[1]), np.float32)
        for t in range(len(data)) if direction == 0 else range(len(data) - 1, -1, -1):
            given, own = np.take(table, data[t], axis=1), inner @ state
            gates = given[:2 * units]
            gates += own[:2 * units]
            gates *= 0.5  # the logistic function by tanh
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new = given[2 * units:]
            new += gates[units:] * own[2 * units:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((t, state, gates, new, own[2 * units:]))
            state = np.subtract(state, new, out=states[t])
            state *= gates[:units]
            state += new
        return states

    def label(self, data: np.ndarray) -> np.ndarray:
        """The probability of each language at each byte (bytes x L x windows)."""
        both = np.concatenate([self.read(data, 0), self.read(data, 1)], axis=1)
        odds = np.matmul(self.weights[4], both) + self.weights[5][:, None]
        odds -= odds.max(axis=1, keepdims=True)
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=1, keepdims=True)
        return odds

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """The mean probability of each language over all bytes of each text."""
        data, counts = windows_of(texts)
        sums = np.zeros((data.shape[1], len(self.languages)))
        for i in range(0, data.shape[1], COLUMNS):
            part = np.ascontiguousarray(data[:, i:i + COLUMNS])
            sums[i:i + COLUMNS] = np.einsum("tlb,tb->bl", self.label(part), (part != 0).astype(np.float32))
        ends = np.cumsum(np.r_[0, counts])
        totals = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(sums, axis=0)])
        found = totals[ends[1:]] - totals[ends[:-1]]
        return found / np.maximum(found.sum(axis=1, keepdims=True), 1e-12)

    def gradients(self, data: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """The gradients of the mean log loss over all bytes, by backpropagation through time."""
        kept: tuple[list, list] = ([], [])
        both = np.concatenate([self.read(data, d, kept[d]) for d in (0, 1)], axis=1)
        odds = np.matmul(self.weights[4], both) + self.weights[5][:, None]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        odds /= odds.sum(axis=1, keepdims=True)
        odds[:, target, np.arange(data.shape[1])] -= 1
        odds *= (data != 0)[:, None, :] / np.float32(data.size)
        out = [np.zeros_like(w) for w in self.weights]
        out[4] = np.einsum("tlb,thb->lh", odds, both, optimize=True)
        out[5] = odds.sum(axis=(0, 2))
        upper = np.matmul(self.weights[4].T, odds)
        for d in (0, 1):
            inner = self.weights[2 * d + 1]
            units = inner.shape[1]
            back = np.zeros((units, data.shape[1]), np.float32)
            given = np.empty((len(data), 3 * units, data.shape[1]), np.float32)
            for t, state, gates, new, own in reversed(kept[d]):
                back = back + upper[t, d * units:(d + 1) * units]
                update, reset = gates[:units], gates[units:]
                at_new = back * (1 - update) * (1 - new * new)
                at_update = back * (state - new) * update * (1 - update)
                at_reset = at_new * own * reset * (1 - reset)
                given[t] = np.concatenate([at_update, at_reset, at_new])
                through = np.concatenate([at_update, at_reset, at_new * reset])
                out[2 * d + 1] += through @ state.T
                back = back * update + inner.T @ through
            flat, seen = given.transpose(1, 0, 2).reshape(3 * units, -1), data.ravel()
            out[2 * d] = np.stack([np.bincount(seen, row, 256) for row in flat]).astype(np.float32)
        return out


def train(data: np.ndarray, target: np.ndarray, languages: list[str], steps: int = STEPS, seed: int = 1) -> ByteNetwork:
    """Fit a network to windows ``data`` (bytes x windows) of the languages numbered ``target``, by Adam."""
    rng = np.random.default_rng(seed)
    shapes = [(3 * HIDDEN, 256), (3 * HIDDEN, HIDDEN)] * 2 + [(len(languages), 2 * HIDDEN)]
    network = ByteNetwork(languages, [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes] + [np.zeros(len(languages), np.float32)])
    mean, square = ([np.zeros_like(w) for w in network.weights] for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(data.shape[1], size=BATCH)
        rate = 0.03 * (1 - step / (steps + 1))
        for w, g, m, s in zip(network.weights, network.gradients(np.ascontiguousarray(data[:, chosen]), target[chosen]), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def fit(documents: DataFrame, sample: int = FIT_DOCUMENTS, windows: int = FIT_WINDOWS) -> ByteNetwork | None:
    """Train on about ``sample`` of ``documents`` (``doc_id``, ``text``, ``lang`` not null) of each
    language at most, those with the least hash of their id in each of ``FIT_PARTS`` parts, and
    ``windows`` windows of ``WINDOW`` bytes spread over the whole of each. Every language is learned, with the same weight.
    None if there are no texts."""
    hashed = F.xxhash64("doc_id")
    part = Window.partitionBy("lang", F.pmod(hashed, F.lit(FIT_PARTS))).orderBy(hashed, "doc_id")
    chosen = (documents.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "lang")
              .withColumn("place", F.row_number().over(part)).where(F.col("place") <= -(-sample // FIT_PARTS))
              .select("doc_id", "lang").distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, parts = [], []
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                body = text.encode()
                starts = np.unique(np.linspace(0, max(0, len(body) - WINDOW), windows).astype(int))
                parts += [body[i:i + WINDOW] for i in starts]
                langs += [lang] * len(starts)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary())], names=["lang", "part"])

    rows = documents.where("lang IS NOT NULL AND length(text) > 0").join(F.broadcast(chosen), ["doc_id", "lang"]).select("text", "lang")
    parts = sorted((r.lang, bytes(r.part)) for r in rows.mapInArrow(cut, "lang string, part binary").collect())
    if not parts:
        return None
    languages = sorted({lang for lang, _ in parts})
    target = np.array([languages.index(lang) for lang, _ in parts])
    rng, counts = np.random.default_rng(2), np.bincount(target)
    even = np.concatenate([rng.permutation(np.resize(np.flatnonzero(target == k), counts.max())) for k in range(len(languages))])
    return train(windows_of([part for _, part in parts])[0][:, even], target[even], languages)


def identify_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Per document: ``lang_pred``, the language most probable over all bytes of
    its whole text, and ``score``, that mean probability.

    A null text or one without a letter gets ``und`` and 0, as does every text
    if there is no network. Repeated rows give repeated rows. The network is a
    few kilobytes, so each task gets it whole.
    """
    def run(texts: list[str]) -> dict:
        import regex

        known = [network is not None and regex.search(r"\p{L}", t) is not None for t in texts]
        langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = np.flatnonzero(known)
        if len(rows):
            found = network.predict([texts[i].encode() for i in rows])
            scores[rows] = found.max(axis=1)
            for i, best in zip(rows, found.argmax(axis=1)):
                langs[i] = network.languages[best]
        return {"lang_pred": langs, "score": pa.array(np.clip(scores, 0, 1))}

    return map_texts(documents, run, "lang_pred string, score double")
