"""Finding stretches of words that repeat with a fixed period.

The words of a batch of texts become one array of numbers, in which a number
of its own follows each text, so that nothing matches across it. Periods under
``FIRST`` are found by comparing the array with itself at each lag. For longer
ones, each scale covers the periods from P to 2 P - 1:

* Every stretch of P words is represented by the smallest hash of the strings
  of P / 4 words in it. A run of period q repeats its first stretch q words on,
  so both copies choose the same string, q apart.
* Places with equal strings less than 2 P apart give candidate periods, and
  comparing hashes of strings of 1, 2, 4, ... words shows how far each reaches.

A string that itself repeats with a short period would be chosen at very many
places. It lies in a run already found at an earlier scale, and that run stands
for all of them: two such runs can only be one period apart at their starts, at
their ends, or, where they touch, at distances that keep them in step.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from retail_analytics.llm.batches import map_texts
from retail_analytics.llm.hashing import MIXERS, mix

FIRST = 32  # shortest period that the scales cover; a power of two, 32 at least


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` neighbours."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


class Strings:
    """Hashes of the strings of 1, 2, 4, ... words, to tell how far two places agree.

    ``reach(n)`` is the length of the part that holds all texts of ``n`` words or more.
    """

    def __init__(self, words: np.ndarray, reach):
        self.levels = [mix(words, 0)]
        while reach(2 << len(self.levels) - 1):
            width = 1 << len(self.levels) - 1
            last = self.levels[-1][:reach(2 * width) - width + 1]
            self.levels.append(mix(last[:-width] * MIXERS[-1, 0] + last[width:], len(self.levels)))

    def agree(self, left: np.ndarray, right: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``left`` on (or before it) equal those from ``right`` on; ``left < right``."""
        total = np.zeros(len(left), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            hashes, width = self.levels[level], 1 << level
            a, b = (left - total - width, right - total - width) if back else (left + total, right + total)
            inside = np.flatnonzero((a >= 0) & (b < len(hashes)))
            total[inside[hashes[a[inside]] == hashes[b[inside]]]] += width
        return total


def short_runs(words: np.ndarray, reach) -> list[np.ndarray]:
    """Runs of each period under ``FIRST``, found by comparing the words at that lag."""
    found = []
    for lag in range(1, FIRST):
        part = words[:reach(2 * lag)]
        same = np.flatnonzero(part[lag:] == part[:-lag]) if len(part) else part
        cuts = np.flatnonzero(np.diff(same) > 1) + 1
        starts, ends = np.r_[same[:1], same[cuts]], np.r_[same[cuts - 1], same[-1:]] + 1 + lag
        long = ends - starts >= max(2 * lag, FIRST // 4)
        found.append(np.array([starts[long], ends[long], np.full(long.sum(), lag)], np.int64))
    return found


def chosen_strings(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the strings that have the smallest hash among some ``width`` neighbours."""
    lowest = np.pad(slide(hashes, width, np.minimum), width - 1)
    return np.flatnonzero(slide(lowest, width, np.maximum) == hashes)


def candidates(places: np.ndarray, hashes: np.ndarray, runs: np.ndarray, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a place and a period of ``scale`` to ``2 * scale - 1`` that may hold there.

    ``places`` are those of the chosen strings of ``size`` words, ``hashes``
    belong to all places, and ``runs`` hold every run of a period under ``scale``.
    """
    runs = runs[:, (runs[2] <= size // 2) & (runs[1] - runs[0] >= size)]
    runs = runs[:, np.argsort(runs[0])]
    begins, ends, steps = places, places + size, np.zeros_like(places)
    if runs.shape[1]:
        run = np.maximum(np.searchsorted(runs[0], places, "right") - 1, 0)
        inside = (runs[0, run] <= places) & (places + size <= runs[1, run])
        first = runs[0, run] + (places - runs[0, run]) % runs[2, run]
        places, kept = np.unique(np.where(inside, first, places), return_index=True)
        run, inside = run[kept], inside[kept]
        begins = np.where(inside, runs[0, run], places)
        ends = np.where(inside, runs[1, run], places + size)
        steps = np.where(inside, runs[2, run], 0)
    order = np.lexsort((places, hashes[places]))
    values = hashes[places[order]]
    at, lags = [], []
    for ahead in range(1, len(order)):
        near = np.flatnonzero(values[ahead:] == values[:-ahead])
        a, b = order[near], order[near + ahead]
        close = begins[b] - ends[a] < 2 * scale
        a, b = a[close], b[close]
        if not len(a):
            break
        at.append(begins[a])
        lags.append(begins[b] - begins[a])
        stepped = steps[a] > 0
        a, b = a[stepped], b[stepped]
        at.append(ends[a])
        lags.append(ends[b] - ends[a])
        touch = begins[b] <= ends[a]
        a, b = a[touch], b[touch]
        least = scale + (places[b] - places[a] - scale) % steps[a]
        most = np.minimum(np.minimum(ends[a] - begins[a], ends[b] - begins[b]), 2 * scale - 1)
        times = np.maximum((most - least) // steps[a] + 1, 0)
        a, b, least = (np.repeat(x, times) for x in (a, b, least))
        lag = least + steps[a] * (np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times))
        at.append(np.maximum(begins[a], begins[b] - lag))
        lags.append(lag)
    at, lags = (np.concatenate([np.empty(0, np.int64), *x]) for x in (at, lags))
    fit = (lags >= scale) & (lags < 2 * scale)
    return at[fit], lags[fit]


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All stretches of at least two periods in which words a period apart are
    equal and that cannot be extended, as rows of starts, ends and periods.

    ``words`` holds texts of ``lengths`` words, longest first, each followed by
    a number found nowhere else. Stretches of fewer than 8 words are left out.
    """
    ends = np.cumsum(lengths + 1)

    def reach(least: int) -> int:
        texts = np.searchsorted(-lengths, -least, "right")
        return int(ends[texts - 1]) if texts else 0

    found = short_runs(words, reach)
    strings, scale = None, FIRST
    while total := reach(2 * scale):
        strings = strings or Strings(words.view(np.uint64), reach)
        size = scale // 4
        hashes = strings.levels[size.bit_length() - 1][:total - size + 1]
        places = chosen_strings(hashes, scale - size + 1)
        at, lags = candidates(places, hashes, np.concatenate(found, axis=1), size, scale)
        starts = at - strings.agree(at, at + lags, back=True)
        stops = at + strings.agree(at, at + lags)
        whole = stops - starts >= lags
        found.append(np.array([starts[whole], (stops + lags)[whole], lags[whole]]))
        scale *= 2
    starts, stops, periods = np.concatenate(found, axis=1)
    # A run is found again at multiples of its period; the smallest counts.
    order = np.lexsort((periods, stops, starts))
    runs = np.array([starts[order], stops[order], periods[order]])
    return runs[:, np.r_[True, (np.diff(runs[:2]) != 0).any(axis=0)][:runs.shape[1]]]


def collapse_runs(documents: DataFrame, min_length: int = 12, keep: list | None = None) -> DataFrame:
    """Per document: ``n_words``, its ``runs`` and the text ``collapsed``.

    Words are separated by ASCII white space. A run is a stretch of
    ``min_length`` words or more (8 at least) and of two periods or more, in
    which words a period apart are equal, and that no neighbouring word
    extends; its period is the smallest such distance. ``runs`` lists start,
    length and period of each, by start, then period. ``collapsed`` joins by
    one space the words left when of each run only the first period stays.

    A null text has no words. Repeated rows give repeated rows and a null id
    stays null. ``keep`` are the columns to return before these (default:
    ``doc_id``). Memory is about 8 bytes for each word of a text and each
    doubling of its length.
    """
    if min_length < 8:
        raise ValueError("runs of fewer than 8 words are not looked for")

    def collapse(texts: list[str]) -> dict:
        split = [t.encode().split() for t in texts]
        order = sorted(range(len(split)), key=lambda i: -len(split[i]))
        lengths = np.array([len(split[i]) for i in order], np.int64)
        begins = np.cumsum(lengths + 1) - lengths - 1
        words = np.empty(int(lengths.sum()) + len(order), np.int64)
        for rank, i in enumerate(order):
            words[begins[rank]:begins[rank] + lengths[rank]] = np.fromiter(map(hash, split[i]), np.int64, lengths[rank])
            words[begins[rank] + lengths[rank]] = hash((rank, "end"))
        starts, ends, periods = find_runs(words, lengths)
        long = ends - starts >= min_length
        starts, ends, periods = starts[long], ends[long], periods[long]
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, starts + periods, 1)
        np.add.at(depth, ends, -1)
        stays = np.cumsum(depth) == 0
        owners = np.searchsorted(begins, starts, "right") - 1
        ranks = np.argsort(order)
        bounds = np.searchsorted(owners, np.arange(len(order) + 1))
        joined = []
        for i, rank in enumerate(ranks):
            if bounds[rank] < bounds[rank + 1]:
                split[i] = list(compress(split[i], stays[begins[rank]:begins[rank] + lengths[rank]].tolist()))
            joined.append(b" ".join(split[i]).decode())
        sizes = np.diff(bounds)[ranks]
        offsets = np.r_[0, np.cumsum(sizes)]
        rows = np.repeat(bounds[ranks] - offsets[:-1], sizes) + np.arange(offsets[-1])
        fields = {"start": (starts - begins[owners])[rows], "length": (ends - starts)[rows], "period": periods[rows]}
        runs = pa.StructArray.from_arrays([pa.array(v, pa.int64()) for v in fields.values()], names=list(fields))
        return {"n_words": pa.array(lengths[ranks], pa.int64()),
                "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), runs), "collapsed": joined}

    return map_texts(documents, collapse, "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                     "collapsed string", keep)
