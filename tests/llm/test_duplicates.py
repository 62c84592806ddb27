import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from retail_analytics.functions import graph
from retail_analytics.llm import embeddings, repeats, simhash
from tests.llm.rows import documents


def components(ids, linked):
    """Brute force: the smallest id that each one reaches."""
    found = {i: i for i in ids}
    while True:
        new = {i: min([found[i], *[found[j] for j in ids if linked(i, j)]]) for i in ids}
        if new == found:
            return found
        found = new


def test_connected_components(spark):
    rng = random.Random(2)
    links = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(5, 5)]
    both = {(a, b) for a, b in links} | {(b, a) for a, b in links}
    nodes = {a for a, b in both if a != b}
    expected = components(nodes, lambda a, b: (a, b) in both)
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == expected
    assert len(found) == len(expected)


def slow_fingerprint(text):
    from xxhash import xxh64_intdigest

    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) * 2 > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [rng.choice("abcdefghij") * 3 + str(rng.randint(0, 99)) for _ in range(400)]
    texts = [None, "", " \t", "one", "One  TWO"]
    for _ in range(60):  # near copies: a word or two changed
        words = base[:]
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(400)] = "other"
        texts.append(" ".join(words))
    texts += [" ".join(rng.choices(base, k=50)) for _ in range(20)] + [texts[-1]] * 3
    prints = [slow_fingerprint(t or "") for t in texts]
    expected = components(range(len(texts)), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = simhash.group_near_duplicates(documents(spark, texts, ids=list(range(len(texts))))).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in rows} == {i: (prints[i], expected[i]) for i in expected}
    kept = simhash.drop_near_duplicates(documents(spark, texts, ids=list(range(len(texts)))))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert kept.columns == documents(spark, ["x"]).columns


def test_one_document_stays_of_each_group(spark):
    base = [f"word{i}" for i in range(400)]
    text = " ".join(base)
    changed = (" ".join([*base[:i], "other", *base[i + 1:]]) for i in range(400))
    near = next(t for t in changed if 0 < (slow_fingerprint(t) ^ slow_fingerprint(text)).bit_count() <= 2)
    for ids in ([None, None], [3, 3]):
        kept = simhash.drop_near_duplicates(documents(spark, [text, near, "apart"], ids=[*ids, 9])).collect()
        assert sorted((r.doc_id or 0) for r in kept) == [ids[0] or 0, 9]


def test_large_blocks_link_as_small_ones():
    rng = np.random.default_rng(4)
    free = [1, 5, 9, 20, 33, 40, 41, 47, 50, 61, 62, 63]
    picks = rng.choice(1 << len(free), 900, replace=False)
    prints = np.array([sum((p >> k & 1) << bit for k, bit in enumerate(free)) for p in picks.tolist()], np.uint64).astype(np.int64)
    large = dict(simhash.link_block(prints, free, 2).tolist())
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 2
    values = prints.copy()
    while (new := np.where(near, values[None], values.max()).min(1)).tolist() != values.tolist():
        values = new
    assert large == dict(zip(prints.tolist(), values.tolist()))


@pytest.mark.parametrize("bits, linked", [((63, 0), True), ((63, 60), True), ((63,), True), ((61, 62, 63), False), ((0, 1, 2), False)])
def test_small_blocks_count_the_top_bit(bits, linked):
    other = np.array([sum(1 << b for b in bits)], np.uint64).astype(np.int64)[0]
    found = dict(simhash.link_block(np.array([0, other]), list(bits), 2).tolist())
    assert (found[0] == found[other]) == linked


def slow_removal(rows, length):
    first = {}
    for doc, text in rows:
        for i in range(len(text) - length + 1):
            first[text[i:i + length]] = min(doc, first.get(text[i:i + length], doc))
    out = []
    for doc, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = True
        out.append((doc, int(gone.sum()), hashlib.sha256(np.frombuffer(text, np.uint8)[~gone].tobytes()).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("most", [6 << 20, 3000, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, most):
    """Also where few bytes may be sorted at once, so that common passages are sent window by window."""
    monkeypatch.setattr(repeats, "SORT_BYTES", most)
    monkeypatch.setattr(repeats, "COMMON_BYTES", most)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 4000)
    rng = random.Random(most)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (30, 49, 50, 51, 90, 400)]
    texts = ["".join(rng.choice([letters(rng.randint(0, 80)), rng.choice(shared)]) for _ in range(rng.randint(0, 8))) for _ in range(80)]
    texts += [None, "", "a" * 300, "a" * 120, "\0" * 200, "\0" * 70, texts[5], texts[6]]
    ids = [*range(len(texts) - 1), 6]
    found = repeats.remove_repeats(documents(spark, texts, ids=ids)).collect()
    got = sorted((r.doc_id, sum(b - a for a, b in zip(r.starts, r.ends)), hashlib.sha256(r.kept).hexdigest()) for r in found)
    assert got == slow_removal([(i, (t or "").encode()) for i, t in zip(ids, texts)], 50)


def test_no_more_text_is_sorted_at_once_than_allowed(spark, monkeypatch):
    """One passage in many surroundings: in portions, or window by window once it is too much for one sort."""
    rng = np.random.default_rng(3)
    codes, sizes = rng.integers(40, size=500).astype(np.uint64), rng.integers(50, 200, size=500)
    monkeypatch.setattr(repeats, "SORT_BYTES", 5000)
    found = repeats.portions(codes, sizes)
    assert sorted(np.concatenate(found).tolist()) == list(range(500))
    assert len({(int(c), k) for k, part in enumerate(found) for c in codes[part]}) == len(set(codes.tolist()))
    assert max(sizes[part].sum() for part in found) < 5000 + max(sizes[codes == c].sum() for c in range(40))


def test_cut_passages_leave_whole_characters(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(70))
    # Made up for the test: a text that holds a replacement character, and characters that share their first byte.
    docs = documents(spark, [passage + "\u00e9 one", "a\ufffdb " + passage + "\u00e8 two"], ids=[1, 2])
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [r.text for r in cut] == [passage + "\u00e9 one", "a\ufffdb  two"]


def test_repeats_of_nothing(spark):
    assert repeats.remove_repeats(documents(spark, ["x"]).where("false")).count() == 0
    row, other = sorted(repeats.remove_repeats(documents(spark, ["b" * 60] * 2, ids=[3, None])).collect(), key=lambda r: r.doc_id is None)
    assert (row.kept, other.kept) == (b"b" * 60, b"")  # a missing id counts as the largest


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    points = [*rng.normal(size=(150, 16))]
    points += [points[0] + rng.normal(size=16) * 0.12 for _ in range(120)] + [points[0]] * 5 + [3 * points[1]]
    rows = [(i, [float(x) for x in p], int(i % 2) if i < 150 else 0) for i, p in enumerate(points)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, rows[0][1], None)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows if i < 1000}
    label = {i: lab for i, _, lab in rows}
    near = lambda a, b: a != b and a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.98
    expected = components(label, near)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(table).collect()}
    assert found == {i: (sum(near(i, j) for j in label), expected[i]) for i in label}
    assert sum(n for n, _ in found.values()) > 1000
    assert embeddings.link_embeddings(table.where("false")).count() == 0


def test_vectors_of_odd_length_link_with_their_equals(spark):
    rows = [(0, [1.0], 0), (1, [1.0], 0), *((i, [1.0, i / 1000], 0) for i in range(2, 8))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").coalesce(1)
    found = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.link_embeddings(table).collect()}
    assert found == {0: (1, 0), 1: (1, 0)} | {i: (5, 2) for i in range(2, 8)}


def test_no_link_at_the_limit_is_missed(spark, monkeypatch):
    """Pairs made to have a cosine just above or below 0.98, in cells split over several tasks."""
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(12)
    rows, expected = [], {}
    for i in range(600):
        a, b = rng.normal(size=(2, 32))
        a /= np.linalg.norm(a)
        b -= a * (a @ b)
        b /= np.linalg.norm(b)
        cosine = 0.9801 if i % 2 else 0.9799
        rows += [(2 * i, [float(x) for x in a], 1), (2 * i + 1, [float(x) for x in 5 * (cosine * a + (1 - cosine ** 2) ** 0.5 * b)], 1)]
        expected |= {2 * i: (i % 2, 2 * i), 2 * i + 1: (i % 2, 2 * i + 1 - i % 2)}
    found = embeddings.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.collect()} == expected
