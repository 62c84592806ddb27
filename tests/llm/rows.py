"""Small document tables made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, size int, score string, row string, ids int"


def documents(spark, texts, ids=None, sources=None):
    """Documents with further columns whose names the operators use themselves."""
    ids = list(range(1, len(texts) + 1)) if ids is None else ids
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(i, t, s, 7, "x", "y", None) for i, t, s in zip(ids, texts, sources)], SCHEMA)


def odd_texts(n: int = 60, seed: int = 5) -> list[str | None]:
    """Made-up texts with blanks, accents, controls, special strings and one very long word."""
    pieces = ["a", "the", "there", " ", "  ", "\n", "\t", "é", "é", "İ", "ß", "漢", "😀", "'s", "123", "▁", "...", "\x00",
              " ", "<s>", "<0x0A>", "<|endoftext|>", "Zebra", "\x1c"]
    rng = random.Random(seed)
    made = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(n)]
    return [None, "", " ", "aaab" * 6000, *made, made[0]]
