import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from retail_analytics.llm import language, mixing, queries, top_search, toxicity
from retail_analytics.sources.tables import read_table
from tests.llm.rows import documents


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    data, target = rng.integers(1, 256, (9, 7)).astype(np.uint8), rng.integers(0, 3, 7)
    network = language.train(data, target, ["a", "b", "c"], steps=1)
    network.weights = [w.astype(float) for w in network.weights]
    loss = lambda: -np.log(network.label(data)[:, target, np.arange(7)]).mean()
    for weights, gradient in zip(network.weights, network.gradients(data, target)):
        place = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, step = weights[place], 1e-2
        weights[place] = kept + step
        above = loss()
        weights[place] = kept - step
        assert gradient[place] == pytest.approx((above - loss()) / (2 * step), rel=0.02)
        weights[place] = kept


def test_languages_of_held_out_documents(spark, location):
    found = queries.document_languages(spark, location).join(read_table(spark, location, "documents"), "doc_id")
    right = found.where("held_out AND lang IS NOT NULL").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    network = language.train(np.full((4, 2), 97, np.uint8), np.array([0, 0]), ["en"], steps=1)
    rows = language.identify_languages(documents(spark, [None, "", "12 ½!", "a" * 500]), network).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["und", "und", "und", "en"]


def test_rare_languages_are_learned(spark):
    rows = [(i, f"common text {i}", "en") for i in range(200)] + [(200, "seldom", "xx")]
    assert language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=3).languages == ["en", "xx"]


def test_segments_equal_brute_force():
    """Maximal segments, by repeatedly taking the best one and searching both sides of it."""
    rng = np.random.default_rng(8)
    model = toxicity.ToxicityModel({"good": -1.5, "bad": 1.0, "worse": 2.5}, other=-0.4)
    values = {**model.scores, "plain": -0.4}

    def slow(words, start, end):
        sums = np.r_[0, np.cumsum([values[w] for w in words])]
        best = max(((round(sums[j] - sums[i], 9), i - j, -i, i, j) for i in range(start, end) for j in range(i + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        return [*slow(words, start, best[3]), (best[3], best[4], best[0]), *slow(words, best[4], end)]

    for _ in range(200):
        words = rng.choice(list(values), rng.integers(0, 25)).tolist()
        n, found = model.segments(" ".join(words))
        assert n == len(words)
        assert sum(s for _, _, s in found) == pytest.approx(sum(s for _, _, s in slow(words, 0, n)))
        assert max((s for _, _, s in found), default=0) == pytest.approx(max((s for _, _, s in slow(words, 0, n)), default=0))


def test_segments_of_long_clean_text_take_linear_time():
    model = toxicity.ToxicityModel({"bad": 1.0}, -1.0)
    began = time.process_time()
    n, found = model.segments("bad fine fine " * 40_000)
    assert time.process_time() - began < 5
    assert n == 120_000 and found == [(i, i + 1, 1.0) for i in range(0, n, 3)]


def test_toxicity_of_held_out_documents(spark, location):
    labels = read_table(spark, location, "labels")
    seen = queries.toxicity_scores(spark, location).join(labels, "doc_id").where("held_out").toPandas()
    assert ((seen.predicted == seen.toxic).mean()) > 0.93
    assert seen[seen.toxic == 0].predicted.mean() < 0.03
    model = toxicity.fit(documents(spark, ["x"]), labels.where("false"))
    rows = toxicity.score_toxicity(documents(spark, [None, "", "text"]), model).collect()
    assert len(rows) == 3 and all(0 <= r.score <= 1 for r in rows)


def slow_targets(sizes, weights=(5, 2, 1)):
    names = sorted([s for s in sizes if s is not None]) + ([None] if None in sizes else [])
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: 3.0 * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        over = {s for s in sizes if target[s] > 3 * sizes[s] and s not in full}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(9)
    sources = ["b"] * 900 + ["a"] * 60 + ["c"] * 400 + [None] * 300 + ["é"] * 20 + ["B"]
    texts = [None if i % 97 == 5 else "w " * int(rng.integers(0, 60)) for i in range(len(sources))]
    docs = documents(spark, texts, sources=sources)
    docs = docs.union(docs.limit(3))
    mix = mixing.mix_sources(docs).toPandas()
    sizes = mix.groupby("source", dropna=False)["size"].sum()
    expected = slow_targets({None if pd.isna(s) else s: int(n) for s, n in sizes.items()})
    for source, rows in mix.groupby("source", dropna=False):
        target = expected[None if pd.isna(source) else source]
        assert rows.target.iloc[0] == pytest.approx(target)
        assert (rows["size"] * rows.copies).sum() == pytest.approx(target, abs=120)
        assert rows.source_size.iloc[0] == rows["size"].sum()
    assert len(mix) == len(sources) + 3 and mix.copies.between(0, 3).all()
    again = mixing.mix_sources(docs.repartition(5)).toPandas()
    columns = ["doc_id", "copies"]
    assert sorted(map(tuple, mix[columns].to_numpy())) == sorted(map(tuple, again[columns].to_numpy()))
    assert mixing.mix_sources(docs.where("false")).count() == 0
    assert mixing.mix_sources(documents(spark, [None, ""])).toPandas().copies.sum() == 0


def test_search_leaves_out_vectors_of_odd_length_alone(spark):
    rows = [(0, [1.0]), *((i, [float(i), 1.0]) for i in range(1, 6))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    found = top_search.search_top(table, F.col("vec_id") < 2, k=2).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(1, 5), (1, 4)]


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_search, "BLOCK_ROWS", 8)
    monkeypatch.setattr(top_search, "GROUP_ROWS", 64)
    monkeypatch.setattr(top_search, "MOST_GROUPS", 3)
    rng = np.random.default_rng(10)
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(rng.integers(-3, 4, (400, 5)) / 100)]
    odd = [None, [float("nan")] * 5, [None] * 5]
    table = spark.createDataFrame(rows + [(500 + 50 * i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    expected = []
    for q in range(0, 400, 50):
        ranked = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(ranked, 1)]
    found = top_search.search_top(table, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == expected
    assert top_search.search_top(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert top_search.search_top(table.where("false"), F.lit(True)).count() == 0


def test_search_answers_a_repeated_id_once_and_bears_large_values(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), (1, [0.5, 0.0]), (1, [0.5, 0.0]), (2, [0.0, 2.0]), (3, [0.25, 0.25]), (4, [1e12, -1e12])]
    found = top_search.search_top(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 4), k=3)
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()
    best = sorted(map(tuple, found.collect()))
    assert best[:3] == [(0, 1, 4, 256 * 256 * 10 ** 12), (0, 2, 2, 256 * 512), (0, 3, 1, 256 * 128)]
    assert [r[:3] for r in best[3:]] == [(4, 1, 0), (4, 2, 1), (4, 3, 3)]
    huge = spark.createDataFrame([(0, [1e200]), (1, [1e200])], "vec_id long, embedding array<double>")
    assert top_search.search_top(huge, F.lit(True)).where("score > 9e18").count() == 2
