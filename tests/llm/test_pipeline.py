"""The corpus pipeline, stage by stage and as a whole, on made-up documents with odd rows and column names."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files")

CLEAN = "the river runs past quiet fields and old stone houses where people meet to talk about weather harvest music and boats".split()
TOXIC = "vile scum filth".split()  # stand-ins for insults
PASSAGE = "This sentence of well over fifty bytes stands in two of the documents."


@pytest.fixture(scope="module")
def location(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(CLEAN, k=rng.randint(30, 90))) for _ in range(220)]
    toxic = set(range(0, 200, 4))
    texts = [t + " " + " ".join(rng.choices(TOXIC, k=12)) if i in toxic else t for i, t in enumerate(texts)]
    texts += [texts[201], texts[201], texts[202] + " " + PASSAGE, texts[203] + " " + PASSAGE, None, "", "é" * 4000]
    ids = [*range(len(texts) - 2), None, 205]
    rows = [(i, t, f"s{k % 3}" if k % 7 else None, len(t or ""), k, "x", None) for k, (i, t) in enumerate(zip(ids, texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, _left int, `a b` string, row string")
    made = tempfile.mkdtemp(prefix="corpus-")
    docs.write.parquet(f"{made}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{made}/labels.parquet")
    return made


def ids_of(rows):
    return sorted(r["_left"] for r in rows.select("_left").collect())


def test_each_stage_keeps_what_it_should(spark, location):
    docs = spark.read.parquet(f"{location}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, location)
    assert clean.schema == docs.schema
    assert ids_of(clean) == [k for k in range(docs.count()) if k >= 200 or k % 4]
    single = corpus_pipeline.drop_near_duplicates(spark, docs, location)
    assert single.schema == docs.schema
    assert {220, 221}.isdisjoint(ids_of(single)) and 201 in ids_of(single)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, location)
    assert cut.schema == docs.schema and cut.count() == docs.count()
    texts = {r["_left"]: r for r in cut.collect()}
    assert PASSAGE in texts[222].text and PASSAGE not in texts[223].text
    assert texts[223].n_chars == len(texts[223].text) and texts[224].text is None
    mixed = corpus_pipeline.mix_sources(spark, docs, location)
    assert mixed.schema == docs.schema and mixed.count() > 0
    sizes = {r[0]: r[1] for r in mixed.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect()}
    assert sizes["s0"] > sizes["s1"] > sizes["s2"]


def test_whole_run_ends_in_ids_that_decode(spark, location):
    found = corpus_pipeline.run(spark, location)
    rows = found.collect()
    assert rows and {"doc_id", "source", "ids", "decoded"} <= set(found.columns)
    assert not any("scum" in (r.decoded or "") for r in rows)


def test_run_on_empty_tables(spark, location):
    none = tempfile.mkdtemp(prefix="corpus-")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{location}/{name}.parquet").limit(0).write.parquet(f"{none}/{name}.parquet")
    assert corpus_pipeline.run(spark, none).count() == 0
