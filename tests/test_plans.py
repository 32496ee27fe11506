"""Physical-plan checks: the plans stay JVM-side, push filters down, prune
columns, broadcast only country-level tables and never sort globally for
top-k lists."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from podium.operators.aggregates import top_k, top_k_per_group
from podium.plans import analytics, documents, olympic, paralympic, population, reports, timeline

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

LAZY_QUERIES = [
    population.run_population_dimension,
    olympic.run_olympic_medalists_compat,
    olympic.run_athlete_country_medals,
    olympic.run_country_medal_grid,
    olympic.run_join_count_audit,
    paralympic.run_paralympic_medalists_compat,
    paralympic.run_para_sheet_reconciliation,
    analytics.run_top_medalists,
    analytics.run_country_medal_table,
    analytics.run_age_histogram,
    reports.run_paralympic_medal_report,
    documents.run_collection_medal_report,
    documents.run_scan_collection,
    timeline.run_medals_by_day,
    timeline.run_late_award_report,
    paralympic.run_para_medal_table_by_code,
    analytics.run_discipline_gender_balance,
    analytics.run_youngest_oldest_medalists,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("run", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_in_plans(spark, tiny_season, run):
    text = plan_text(run(spark, tiny_season))
    assert not any(node in text for node in PYTHON_NODES)


def test_population_filter_reaches_the_scan(spark, tiny_season):
    text = plan_text(population.run_population_dimension(spark, tiny_season))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2018)" in text


def test_medal_scan_reads_only_needed_columns(spark, tiny_season):
    text = plan_text(olympic.olympic_medalists(
        spark.read.parquet(f"{tiny_season}/medals.parquet"),
        spark.read.parquet(f"{tiny_season}/athletes.parquet"),
        population.run_population_dimension(spark, tiny_season),
    ))
    medal_scan = [line for line in text.splitlines() if "ReadSchema" in line and "award_id" in line][0]
    assert "event" not in medal_scan and "published_at" not in medal_scan and "athlete_link" not in medal_scan


def test_country_dimension_join_is_broadcast(spark, tiny_season):
    text = plan_text(paralympic.build_paralympic_medalists(spark, tiny_season))
    assert "BroadcastHashJoin" in text


def test_top_k_has_no_global_sort(spark):
    df = spark.range(1000).select(F.col("id").alias("v"))
    text = plan_text(top_k(df, 10, [F.desc("v")]))
    assert "TakeOrderedAndProject" in text


def executed_plan(df) -> str:
    """The final physical plan after running ``df`` (adaptive decisions included)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_per_group_top_k_limits_each_task_before_the_shuffle(spark):
    # Made-up rows: one group holds nine tenths of them.
    df = spark.range(20000).select(
        F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("hot")).alias("g"),
        F.col("id").cast("string").alias("athlete"),
        (F.col("id") % 97).alias("medals"),
    )
    lines = executed_plan(top_k_per_group(df, ["g"], 10, [F.desc("medals"), F.asc("athlete")], "athlete")).splitlines()
    partial = next(n for n, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    # The partial limit sits below (runs before) the shuffle by group.
    assert any("Exchange hashpartitioning" in line for line in lines[:partial])


def test_wide_audit_pairs_medals_where_they_are_scanned(spark, scratch):
    # Made-up tables shaped like the real ones: many medal rows, one country
    # holding most of them, and a roster that collapses to a few rows.
    medals_path, athletes_path = f"{scratch}/medals", f"{scratch}/athletes"
    spark.range(200000).select(
        F.when(F.col("id") % 3 == 0, F.lit("Isle")).otherwise(F.lit("Land")).alias("country"),
        F.lit("Gold Medal").alias("medal_type"),
        F.concat(F.lit("W"), F.col("id").cast("string")).alias("athlete_name"),
        F.lit("Single").alias("event"),
        F.lit("Rowing").alias("discipline"),
    ).write.parquet(medals_path)
    spark.range(300).select(
        F.when(F.col("id") % 2 == 0, F.lit("Isle")).otherwise(F.lit("Land")).alias("country"),
        F.when(F.col("id") % 5 == 0, F.lit("Male")).otherwise(F.lit("Female")).alias("gender"),
        F.concat((F.col("id") % 7 + 1990).cast("string"), F.lit("-01-01")).alias("birth_date"),
    ).write.parquet(athletes_path)
    out = olympic.athlete_country_medals(spark.read.parquet(athletes_path), spark.read.parquet(medals_path))
    # The output is too large to run here; the plan chosen from the file sizes is inspected.
    lines = out._jdf.queryExecution().executedPlan().toString().splitlines()
    i = next(n for n, line in enumerate(lines) if "FileScan" in line and "medal_type" in line)
    depth = len(lines[i]) - len(lines[i].lstrip(" :+-"))
    for line in reversed(lines[:i]):
        d = len(line) - len(line.lstrip(" :+-"))
        if d < depth:
            depth = d
            if "Join" in line:
                assert "BroadcastHashJoin" in line
                break
            # No shuffle of the medal rows between their scan and the join.
            assert "Exchange" not in line
    else:
        raise AssertionError("no join above the medal scan")
