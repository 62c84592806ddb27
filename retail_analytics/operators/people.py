"""Customer records that belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_analytics.functions.graph import connected_components
from retail_analytics.session import materialize

MAX_EDITS = 2
PIECES = MAX_EDITS + 1


def plain_name(name: Column) -> Column:
    """``name`` in lower case, without outer white space and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"[\s\x{A0}]+", " "))


def _piece(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and length of the ``i``-th of ``PIECES`` about equal pieces of a name."""
    sizes = [F.floor((length + k) / PIECES).cast("int") for k in range(i + 1)]
    return sum(sizes[:-1], F.lit(0)), sizes[-1]


def similar_names(records: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``records`` (``id``, ``birthday``, ``name``, no two alike) with equal
    birthdays and names at most ``MAX_EDITS`` edits apart.

    Two edits leave one of three pieces of a name whole, and move it by two
    characters at most. Each record is filed under its three pieces and looked
    up under every piece of its own name that could match one of a name as long
    or up to two characters shorter. What meets there is compared in full.
    """
    known = records.where("birthday IS NOT NULL AND name IS NOT NULL").withColumn("length", F.char_length("name"))
    filed, asked = [], []
    for i in range(PIECES):
        start, size = _piece(F.col("length"), i)
        filed.append(F.struct(F.col("length").alias("of"), F.lit(i).alias("i"), F.substring("name", start + 1, size).alias("piece")))
        for shorter in range(MAX_EDITS + 1):
            of = F.col("length") - shorter
            start, size = _piece(of, i)
            for shift in range(-((MAX_EDITS - shorter) // 2), (MAX_EDITS + shorter) // 2 + 1):
                inside = (of >= 0) & (start + shift >= 0) & (start + shift + size <= F.col("length"))
                asked.append(F.when(inside, F.struct(of.alias("of"), F.lit(i).alias("i"), F.substring("name", start + shift + 1, size).alias("piece"))))
    keys = ["birthday", "of", "i", "piece"]
    left = known.select("birthday", F.col("id").alias("a"), F.col("name").alias("name_a"), F.explode(F.array(*filed)).alias("key")).select("*", "key.*")
    right = known.select("birthday", F.col("id").alias("b"), F.col("name").alias("name_b"),
                         F.explode(F.array_distinct(F.array_compact(F.array(*asked)))).alias("key")).select("*", "key.*")
    close = F.levenshtein("name_a", "name_b", MAX_EDITS) >= 0
    return left.drop("key").join(right.drop("key"), keys).where((F.col("a") != F.col("b")) & close).select("a", "b").distinct()


def merge_duplicates(customers: DataFrame) -> DataFrame:
    """Per customer record (``customer_id``, ``name``, ``birthday``) the id of its person, ``person_id``.

    Records match if their birthdays are equal and their names at most two
    edits apart, where case and white space don't count. All that a chain of
    matches links are one person, with the least id among them. A record without
    a birthday or a name is a person of its own.
    """
    records = customers.select("customer_id", "birthday", plain_name(F.col("name")).alias("name"))
    # Records alike in both are one from the start, however many there are.
    firsts = materialize(records.where("birthday IS NOT NULL AND name IS NOT NULL").groupBy("birthday", "name").agg(F.min("customer_id").alias("id")))
    persons = connected_components(similar_names(firsts))
    merged = firsts.join(persons, F.col("id") == F.col("node"), "left").select("birthday", "name", F.coalesce("component", "id").alias("person_id"))
    return records.join(merged, ["birthday", "name"], "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))
