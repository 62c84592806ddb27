"""Periodic runs, common lines and resampling, against plain versions on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from retail_analytics.llm import batches, common_lines, periodic, resampling
from tests.llm.rows import documents, odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def slow_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at - start >= period and at + period - start >= least:
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive_words(rng):
    """Words of few kinds in which parts, and parts of parts, repeat."""
    words = [rng.choice("ab") for _ in range(rng.randint(1, 9))]
    for _ in range(rng.randint(1, 6)):
        words = words * rng.randint(1, 4) + rng.choices("abc", k=rng.randint(0, 3)) + words[:rng.randint(0, len(words))]
        words = words[:400]
    return words


def test_runs_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [" ".join(repetitive_words(rng)) for _ in range(150)] + ["a " * 3000, " ".join("a" * 70 + "b" + "a" * 90)] + odd_texts(20)
    rows = periodic.collapse_runs(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = WORD.findall(texts[row.doc_id - 1] or "")
        expected = [(0, 3000, 1)] if len(words) == 3000 else slow_runs(words, 12)
        repeated = {i for a, n, p in expected for i in range(a + p, a + n)}
        assert row.n_words == len(words)
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_long_periods_and_short_minimum():
    rng = np.random.default_rng(4)
    block = rng.integers(1 << 40, size=9_000)
    words = np.r_[rng.integers(1 << 40, size=777), block, block, block[:5], -1, block, -2]
    runs = periodic.find_runs(words, np.array([777 + 18_005, 9_000]))
    assert runs.T.tolist() == [[777, 777 + 18_005, 9_000]]
    with pytest.raises(ValueError):
        periodic.collapse_runs(None, min_length=3)


def test_perfect_hash_gives_each_key_a_slot():
    keys = np.unique(np.random.default_rng(1).integers(1 << 63, size=20_000, dtype=np.uint64))
    slots = common_lines.PerfectHash.unpack(common_lines.PerfectHash.over(keys).pack())
    assert sorted(slots.find(keys)) == list(range(len(keys)))
    assert len(common_lines.PerfectHash.unpack(b"").find(keys)) == len(keys)


def test_common_lines_equal_brute_force(spark):
    rng = random.Random(6)
    pool = ["A line found in many places", "  a LINE found in many places\t", "short", "", "é" * 19, "é" * 20, "\x1c" + "x" * 19, "y" * 300]
    texts = ["\n".join(rng.choices(pool + [f"a line of its own {i} {j}" for j in range(3)], k=rng.randint(0, 9))) for i in range(80)]
    texts += [None, "\n", "A line found in many places", texts[0], "z" * 100_000 + "\n" + "é" * 20]
    ids = list(range(1, len(texts) - 1)) + [5, None]
    holders = defaultdict(list)
    for i, text in zip(ids, texts):
        for key in {lower(line.strip(" \t\n\r\x0b\x0c")) for line in (text or "").split("\n")}:
            holders[key].append(-1 if i is None else i)
    expected = Counter()
    for i, text in zip(ids, texts):
        lines = (text or "").split("\n")
        keys = [lower(line.strip(" \t\n\r\x0b\x0c")) for line in lines]
        kept = [line for line, k in zip(lines, keys) if len(k) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        expected[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    found = common_lines.drop_common_lines(documents(spark, texts, ids=ids))
    assert Counter(tuple(r) for r in found.collect()) == expected


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    rng = random.Random(9)
    texts = odd_texts(40) + [" ".join(rng.choices(["tax", "Law", "sun", "é", "10", "w" * 40], k=rng.randint(0, 60))) for _ in range(80)]
    texts += ["sun " * 30] * 3
    target = ["the sun, the SUN", None, "é sun-sun"]

    def buckets(text):
        words = TERM.findall(lower(text or ""))
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 500 for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    source, wanted = (Counter(b for t in part for b in buckets(t)[0]) for part in (texts, target))
    total, most = source.total() + 500.0, wanted.total() + 500.0
    gains = {b: math.floor(1000 * math.log((wanted[b] + 1.0) * total / ((source[b] + 1.0) * most))) for b in source}
    rows = []
    for i, text in enumerate(texts, 1):
        found, words = buckets(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        rows.append((words < 20, -(weight + math.floor(-1000 * math.log(-math.log(chance)))), i, len(found), weight))
    rows.sort()
    drawn = sum(not r[0] for r in rows) * 30 // 100
    expected = [(i, n, weight, -loss, k if k <= drawn else None) for k, (_, loss, i, n, weight) in enumerate(rows, 1)]
    got = resampling.resample(documents(spark, texts), documents(spark, target), percent=30, longest=longest, buckets=500, seed=7)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_long_texts_are_handled_in_slices():
    batch = pa.record_batch({"text": ["a" * (5 << 20), "b" * (5 << 20), "c" * (20 << 20), "", "d"]})
    assert [b.num_rows for b in batches.slices([batch])] == [1, 1, 1, 2]


@pytest.mark.parametrize("longest", [1, 2])
def test_buckets_of_a_slice_are_those_of_its_texts(longest):
    texts = ["Some tax LAW", "the Sun, the sun", "", "é10 " + "W" * 40, "end"]
    part = resampling.bucket_rows(pa.array(texts).slice(1, 3), longest, 500)
    alone = resampling.bucket_rows(pa.array(texts[1:4]), longest, 500)
    assert [found.tolist() for found in part] == [found.tolist() for found in alone]
    assert part[2].tolist() == [4, 0, 2]


def test_empty_tables(spark):
    none, some = documents(spark, []), documents(spark, ["one text"])
    assert periodic.collapse_runs(none).count() == common_lines.drop_common_lines(none).count() == 0
    assert resampling.resample(none, some).count() == 0
    assert resampling.resample(some, none).count() == 1
