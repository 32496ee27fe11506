"""Approximate aggregates checked against exact answers computed by brute force."""

from __future__ import annotations

import os
from collections import defaultdict

from podium.operators.aggregates import summary_statistics
from podium.plans.olympic import run_distinct_winners_approx
from podium.plans.paralympic import run_age_quartiles_approx
from tests.compare import duck_for


def test_distinct_winners_within_five_percent(spark, season):
    con = duck_for(season)
    exact = dict(con.execute(
        "SELECT country, count(DISTINCT athlete_name) FROM medals WHERE country IS NOT NULL GROUP BY country"
    ).fetchall())
    got = {r.country: r.winners for r in run_distinct_winners_approx(spark, season).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, (country, got[country], n)


def test_age_quartiles_within_rank_tolerance(spark, season):
    con = duck_for(season)
    ages = defaultdict(list)
    for sport, age in con.execute(
        "SELECT sport, CAST(regexp_extract(age, '^[0-9]+') AS INTEGER) FROM para_results "
        "WHERE regexp_full_match(age, '[0-9]+(\\.0+)?')"
    ).fetchall():
        ages[sport].append(age)
    got = {r.sport: r for r in run_age_quartiles_approx(spark, season).collect()}
    assert set(got) == set(ages)
    for sport, values in ages.items():
        values.sort()
        n = len(values)
        assert got[sport].n == n
        for p, q in ((0.25, got[sport].q25), (0.5, got[sport].q50), (0.75, got[sport].q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, (sport, p, q)
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n, (sport, p, q)


def test_seasons_folder_is_configured():
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])


def test_sketched_summary_quartiles_are_values_near_their_exact_rank(spark):
    # Made-up values with repeats and a long tail.
    values = [i % 97 for i in range(5000)] + [10_000 + i for i in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    row = summary_statistics(df, [], "v", accuracy=1000).collect()[0]
    ordered = sorted(values)
    n = len(ordered)
    assert row.n == n and row.min == ordered[0] and row.max == ordered[-1]
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == q]
        assert ranks, (p, q)
        assert min(abs(r - p * n) for r in ranks) <= n / 1000 + 1, (p, q)
