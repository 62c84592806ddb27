"""The corpus operators applied to whole tables of a location."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retail_analytics.llm import (common_lines, embeddings, language, mixing, periodic, repeats, resampling, simhash, token_counts, token_files,
                                   top_search, toxicity, transducer)
from retail_analytics.session import checkpoint_dir
from retail_analytics.sources.tables import read_table


def tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model of the labels outside the held-out fifth."""
    return toxicity.fit(documents, labels.where(~held_out()))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """The words that each document gives to a mix of its sources weighted 5, 2, 1 in turn."""
    mix = mixing.mix_sources(read_table(spark, location, "documents"), weights=(5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Documents whose fingerprints of 3-word shingles differ in at most 2 bits, by group."""
    groups = simhash.group_near_duplicates(read_table(spark, location, "documents"), words=3, distance=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, location: str) -> DataFrame:
    """Where each document's ids lie in token files written and read again."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, location, "documents"), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def encoded_documents(spark: SparkSession, location: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = transducer.encode_and_decode(read_table(spark, location, "documents"), tokenizer("word_bpe_49k.json"))
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast(LongType()).alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of each document, and those too long for a context of 4096."""
    return token_counts.count_tokens(read_table(spark, location, "documents"), tokenizer("piece_bpe_32k.model"), limit=4096)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """What each document keeps once passages of 50 bytes that an earlier one holds are gone."""
    cut = repeats.remove_repeats(read_table(spark, location, "documents"), length=50)
    removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast(LongType()), lambda a, b: a + b)
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("starts").cast(LongType()).alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labelled ones outside the held-out fifth."""
    documents = read_table(spark, location, "documents")
    model = toxicity_model(documents, read_table(spark, location, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of each document, by a network trained outside the held-out fifth."""
    documents = read_table(spark, location, "documents")
    found = language.identify_languages(documents, language.fit(documents.where(~held_out())))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")


def embedding_groups(spark: SparkSession, location: str) -> DataFrame:
    """Embeddings of a label with a cosine of 0.98 or more, by group."""
    links = embeddings.link_embeddings(read_table(spark, location, "embeddings"), cosine=0.98)
    return links.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others."""
    return top_search.search_top(read_table(spark, location, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """How many stretches of 12 words or more repeat with a fixed period in each document, the longest one, and
    digests of them all and of the text without their repetitions."""
    found = periodic.collapse_runs(documents, min_length=12)
    order = F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", F.array_max(order)).select(
        "doc_id", F.size("runs").cast(LongType()).alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def common_lines_dropped(spark: SparkSession, location: str) -> DataFrame:
    """What each document keeps once lines of 20 characters found in 3 documents stay in the last of them only."""
    cut = common_lines.drop_common_lines(read_table(spark, location, "documents"), min_documents=3, min_length=20)
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_resample(spark: SparkSession, location: str) -> DataFrame:
    """The tenth of the documents whose words are distributed most like the benchmark's, drawn at random by weight."""
    return resampling.resample(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"), percent=10)
