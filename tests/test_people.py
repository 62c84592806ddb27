"""Records of one person are found however their name is misspelled."""

from __future__ import annotations

import datetime as dt
import random

from retail_analytics.operators import people


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_persons_equal_brute_force(spark):
    """Made-up names of a few letters, so that many are close to each other."""
    rng = random.Random(5)
    names = ["".join(rng.choices("abé漢 ", k=rng.choice([0, 1, 2, 3, 5, 8, 13]))) for _ in range(300)]
    names += [n[:4] + "x" * rng.randint(0, 3) + n[4:] for n in names[:60]] + ["Long name " * 28, " LONG  name " * 28 + "a", None, "abab"]
    rows = [(i, name, None if i % 40 == 7 else dt.date(2000, 1, 1 + i % 9)) for i, name in enumerate(names)]
    plain = {i: " ".join((name or "").lower().split()) for i, name, _ in rows}
    person = {i: i for i, _, _ in rows}
    pairs = [(i, j) for i, n, b in rows for j, m, c in rows if i < j and b and b == c and n is not None and m is not None and edits(plain[i], plain[j]) <= 2]
    for _ in range(len(rows)):
        before = dict(person)
        for i, j in pairs:
            person[i] = person[j] = min(person[i], person[j])
        if person == before:
            break
    found = people.merge_duplicates(spark.createDataFrame(rows, "customer_id long, name string, birthday date")).collect()
    assert len(pairs) > 500
    assert {r.customer_id: r.person_id for r in found} == person
