"""Similarity joins, as-of joins, quantiles, column rules, summaries and expectations against brute force."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from podium.operators import matching, quantiles
from podium.operators.matching import join_as_of, similar_texts
from podium.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_similar_texts_are_those_of_all_pairs(spark, least):
    rng = random.Random(4)
    text = lambda: "".join(rng.choice("aab c\U0001f600é") for _ in range(rng.randint(0, 14)))
    left, right = [text() for _ in range(150)] + [None, "aaaa", "aaaa"], [text() for _ in range(150)] + [None, "aaaaaa"]
    pieces = lambda x: {x[i : i + 3] for i in range(len(x) - 2)}
    want = {(a, b) for a in left if a for b in right if b and (n := len(pieces(a) & pieces(b))) and n / len(pieces(a) | pieces(b)) >= least}
    found = similar_texts(spark.createDataFrame([(x,) for x in left], "a string"), spark.createDataFrame([(x,) for x in right], "b string"), least).collect()
    assert {(r.text, r.other) for r in found} == want and len(found) == len(want) > 1
    assert all(r.similarity == len(pieces(r.text) & pieces(r.other)) / len(pieces(r.text) | pieces(r.other)) for r in found)


def test_pieces_travel_only_to_meet(spark):
    texts = spark.createDataFrame([("torjor daine",), ("lijor daine",)], "text string")
    plan = similar_texts(texts, texts)._jdf.queryExecution().executedPlan().toString()
    # Once from each side; they are counted and put in order where their texts are.
    assert plan.count("Exchange hashpartitioning(piece") == 2


def test_pieces_that_are_counted_together_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(matching, "SLOTS", 3)
    test_similar_texts_are_those_of_all_pairs(spark, 0.5)


def test_latest_row_up_to_a_time(spark):
    left = [("a", 5, 1), ("a", 5, 1), ("a", 2, 2), ("b", 9, 3), (None, 5, 4), ("a", None, 5), ("c", 1, 6)]
    right = [("a", 3, "old"), ("a", 5, "now"), ("a", 5, "later text"), ("a", 6, "future"), ("b", 1, None), (None, 1, "x"), ("c", None, "x")]
    found = join_as_of(spark.createDataFrame(left, "k string, t int, v int"), spark.createDataFrame(right, "k string, t int, v string"), "k", "t", [])
    assert found.count() == len(left)
    known = spark.createDataFrame(right, "k string, t int, w string")
    got = Counter((r.v, r.w) for r in join_as_of(spark.createDataFrame(left, "k string, t int, v int"), known, "k", "t", ["w"]).collect())
    assert got == Counter([(1, "now"), (1, "now"), (2, None), (3, None), (4, None), (5, None), (6, None)])


@pytest.mark.parametrize("bits", [2, 10])
def test_quantiles_are_those_of_sorted_values(spark, bits):
    rng = random.Random(5)
    top = 2**63 - 1
    columns = {
        "wide": [rng.randint(-top - 1, top) for _ in range(500)] + [top, -top - 1],
        "equal": [7] * 50,
        "tied": [rng.choice([-3, 0, 0, 8]) for _ in range(99)],
        "one": [-1],
        "small": [1, 2, 3, 10],
        "none": [None],
    }
    df = spark.createDataFrame([(name, v) for name, values in columns.items() for v in values + [None]], "name string, value long")
    del columns["none"]
    for parts in (4, 3):
        want = {n: [min(v), *(sorted(v)[math.ceil(i * len(v) / parts) - 1] for i in range(1, parts)), max(v)] for n, v in columns.items()}
        assert exact_quantiles(df, parts, bits) == want
    assert exact_quantiles(df.limit(0)) == {}


def test_quantiles_of_whole_seconds_need_few_passes(spark, monkeypatch):
    rng = random.Random(10)
    seconds = [1_627_000_000 + rng.randrange(2_000_000) for _ in range(300)] * 2
    passes, counting = [], quantiles._counts
    monkeypatch.setattr(quantiles, "_counts", lambda *more: passes.append(1) or counting(*more))
    found = exact_quantiles(spark.createDataFrame([("at", 1_000_000 * s) for s in seconds], "name string, value long"))
    assert found == {"at": [1_000_000 * sorted(seconds)[i] for i in (0, 149, 299, 449, 599)]}
    assert len(passes) <= 3


def rules_by_counting(rows: set[tuple], names: list[str]) -> dict[tuple, tuple]:
    """Every rule that holds, with tested and broken rows."""
    found = {}
    for size in (1, 2):
        for det in combinations(range(len(names)), size):
            groups = defaultdict(list)
            for row in rows:
                if None not in (own := tuple(row[i] for i in det)):
                    groups[own].append(row)
            groups = [g for g in groups.values() if len(g) > 1]
            tested = sum(map(len, groups))
            for dep in set(range(len(names))) - set(det):
                broken = tested - sum(max(Counter(r[dep] for r in g).values()) for g in groups)
                known = size == 2 and any(((names[i],), names[dep]) in found for i in det)
                if tested and 10 * tested >= len(rows) and 50 * broken <= tested and not known:
                    found[tuple(names[i] for i in det), names[dep]] = (tested, broken)
    return found


def test_pieces_are_not_compared_within_the_join(spark):
    texts = spark.createDataFrame([("torjor daine",), ("lijor daine",)], "text string")
    plan = similar_texts(texts, texts)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    joins = [x for x in plan if "Join" in x]
    assert joins and not any("array_intersect" in x for x in joins)


def medal(i: int, day: int, athlete: str) -> tuple:
    return (i, f"2021-08-{day:02d} 00:00:00.0", athlete)


def teams(*rows: tuple) -> list[tuple]:
    return [("olympic", f"team {i}", population, medals) for i, (population, medals) in enumerate(rows)]
