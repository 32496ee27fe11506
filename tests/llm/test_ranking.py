"""Ranked search against scoring every document of a small made-up table."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from podium.llm import ranking

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_scoring(docs: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    counts = [Counter(words(text)) for _, text, _ in docs]
    n, length, held = sum(map(bool, counts)), sum(c.total() for c in counts), Counter(w for c in counts for w in c)
    found = set()
    for item, text in queries:
        scores = []
        for (doc, _, _), own in zip(docs, counts, strict=True):
            m = 75 + 25 * own.total() * n // length
            weight = lambda w: math.floor(1_000 * math.log((2 * n + 2) / (2 * held[w] + 1)))
            score = sum(weight(w) * (10**9 * own[w] // (1_000 * own[w] + 12 * m)) for w in words(text) if own[w])
            scores += [(-score, doc)] if score else []
        found |= {(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:k])}
    return found


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(1)
    vocabulary = [f"W{int(rng.paretovariate(0.7)) % 400}" for _ in range(3_000)]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 80)), 1) for i in range(1_500)]
    docs += [(2_000 + i, t, 1) for i, t in enumerate([None, "", "é É!", "w1 w2 w3"] * 8)]
    queries = [(i, text(rng.randint(1, 30))) for i in range(20)] + [(50, None), (51, "é"), (52, "nowhere")]
    return docs, queries, spark.createDataFrame(docs, "doc_id long, text string, score int"), spark.createDataFrame(queries, "item_id long, text string")


@pytest.mark.parametrize(("cells", "part_bytes"), [(1 << 24, 1 << 20), (40_000, 1 << 20), (1 << 24, 1_000)])
def test_best_documents_are_those_of_a_full_scan(tables, monkeypatch, cells, part_bytes):
    monkeypatch.setattr(ranking, "CELLS", cells)
    docs, queries, doc_table, query_table = tables
    found = ranking.ranked_documents(doc_table, query_table.union(query_table.limit(3)), part_bytes=part_bytes).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == by_scoring(docs, queries, 20)


def test_lists_are_left_early():
    import numpy as np

    # Two words with 5,000 documents each; one document leads both lists by far.
    docs = np.concatenate([np.arange(5_000), np.arange(5_000)[::-1]])
    parts = np.where(docs == 7, 1_000_000, 1_000)
    lists = ranking.ImpactLists(np.repeat([0, 1], 5_000), docs, parts, 2, 5_000)
    scores = lists.best(np.array([0, 1]), np.array([3, 2]), 1)
    assert scores.argmax() == 7 and scores[7] == 5_000_000 and np.count_nonzero(scores) < 200


def test_odd_tables(tables):
    _, _, docs, queries = tables
    assert ranking.ranked_documents(docs.limit(0), queries).count() == 0
    assert ranking.ranked_documents(docs, queries.limit(0)).count() == 0
    twice = docs.where("doc_id = 2003").selectExpr("null as doc_id", "text").unionByName(docs.where("doc_id in (2002, 2003)").select("doc_id", "text"))
    assert [(r.rank, r.doc_id) for r in ranking.ranked_documents(twice, queries.where("item_id = 51")).collect()] == [(1, 2002)]
