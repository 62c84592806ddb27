"""From raw documents to token ids: drop toxic ones, near duplicates and repeated
passages, mix the sources, and encode what is left.

Each stage takes the session, the documents that the stage before it kept and
the location of the raw tables. All but the last return the columns of their
input. Rows with nulls, blank texts or repeated ids pass through; what each
stage does with them is said in the operator that it calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_analytics.llm import mixing, queries, repeats, simhash, toxicity, transducer
from retail_analytics.session import materialize
from retail_analytics.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents that are more likely clean than toxic."""
    model = queries.toxicity_model(docs, read_table(spark, location, "labels"))
    return toxicity.score_toxicity(docs, model, keep=[F.struct("*").alias("row")]).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each group whose fingerprints of 3-word shingles differ in at most 2 bits."""
    return simhash.drop_near_duplicates(docs, words=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """All documents, without the passages of 50 bytes or more that an earlier one holds.

    A character of which only some bytes went is dropped whole, and
    ``n_chars`` follows the new text. Null texts stay null.
    """
    cut = repeats.remove_repeats(docs, length=50, keep=[F.struct("*").alias("row")], whole_characters=True)
    text = F.when(F.size("starts") == 0, F.col("row.text")).otherwise(F.col("kept").cast("string"))
    made = {"text": text, "n_chars": F.length(text)}
    return cut.select(*[made[f.name].cast(f.dataType).alias(f.name) if f.name in made else F.col("row")[f.name].alias(f.name)
                        for f in docs.schema.fields])


def mix_sources(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The documents of a mix of sources weighted 5, 2, 1 in turn, each as often as the mix takes it.

    Rows that repeat an id are all taken as often as the one taken most.
    """
    copies = mixing.mix_sources(docs, weights=(5, 2, 1)).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.select("doc_id", F.struct("*").alias("row")).alias("d").join(copies.alias("c"), F.expr("d.doc_id <=> c.doc_id"))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """The token ids of each document, and the text that they decode to."""
    return transducer.encode_and_decode(docs, queries.tokenizer("word_bpe_49k.json"), keep=["doc_id", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents of a location, each written before the next reads it."""
    docs = read_table(spark, location, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, location))
    return docs
