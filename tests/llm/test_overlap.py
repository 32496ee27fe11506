"""Groups of overlapping documents against comparing all pairs of small made-up texts."""

from __future__ import annotations

import random

import pytest

from podium.llm import overlap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = lambda n: [f"W{rng.randint(0, 10**6)}" for _ in range(n)]
    texts = []
    for copies in (3, 60, 10, 5, 2, 30, 40, 7):
        base = words(rng.randint(30, 90))
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randint(0, 3)):
                text[rng.randrange(len(text))] = f"X{rng.randint(0, 10**6)}"
            texts.append(" ".join(text[rng.randint(0, 3) if rng.random() < 0.3 else 0 :]))
    common = words(40)
    texts += [" ".join(words(rng.randint(1, 60))) for _ in range(100)] + [" ".join(words(30) + common + words(30)) for _ in range(60)]
    texts += [None, "", None, " ", "a", "A", "a b", "a b c", "a b c d", "b a", "x " * 500, "x " * 400]
    rng.shuffle(texts)
    return [(i, text, 0) for i, text in enumerate(texts, 5)]


def by_comparing(rows: list[tuple], size: int, percent: int) -> set[tuple]:
    sets = []
    for _, text, _ in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                root[max(a, b)] = min(a, b)
    return {(row[0], len(own), rows[top(i)][0]) for i, (row, own) in enumerate(zip(rows, sets, strict=True))}


@pytest.mark.parametrize("centres", [4, 1])
def test_groups_are_those_of_all_pairs(spark, rows, monkeypatch, centres):
    monkeypatch.setattr(overlap, "CENTRES", centres)
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    assert {tuple(r) for r in overlap.overlap_groups(docs).collect()} == by_comparing(rows, 4, 85)


def test_odd_tables(spark, rows):
    docs = spark.createDataFrame([(None, "a b"), (3, "A b"), (3, "a  b"), (None, None), (None, "c")], "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in overlap.overlap_groups(docs).collect()))
    assert found == [(0, 0, 0), (0, 1, 0), (0, 1, 3), (3, 1, 3), (3, 1, 3)]
    assert overlap.overlap_groups(docs.limit(0)).count() == 0
