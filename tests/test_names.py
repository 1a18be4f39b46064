"""Most similar names against brute force, on made-up names."""

from __future__ import annotations

import random
import re

from transitreach.operators.names import most_similar


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def simple(name: str) -> str:
    return re.sub(r"[\W_]+", " ", name.lower()).strip()


def test_suggestions_equal_brute_force(spark):
    rng = random.Random(1)
    stops = ["East 34th Street", "Wall St/Pier 11", "St. George", "Étoile", "Red Hook", "Bay Ridge", "A", "red  hook", "RED HOOK", "Rockaway", "日本橋"]
    names = [*stops[:5], "", "!!", "x", "Wal Street Pier 11", "A completely different and very long name", "Ridge Bay", "étoiles", "日本"]
    for _ in range(60):
        letters = list(rng.choice(stops))
        for _ in range(rng.randint(0, 5)):
            letters.insert(rng.randint(0, len(letters)), rng.choice("abs t"))
            del letters[rng.randrange(len(letters))]
        names.append("".join(letters))
    weights = {s: rng.choice([None, 1, 1, 5]) for s in stops}
    asked = spark.createDataFrame([(n,) for n in names], "name string")
    known = spark.createDataFrame(list(weights.items()), "candidate string, weight long")
    found = {r.name: (r.suggestion, r.edits) for r in most_similar(asked, known).collect()}
    assert found.keys() == set(names)
    for name in names:
        best = min((edits(simple(name), simple(s)), -(weights[s] or 0), s.encode()) for s in stops)
        assert found[name] == (best[2].decode(), best[0])
    assert {(r.suggestion, r.edits) for r in most_similar(asked, known.limit(0)).collect()} == {(None, None)}
