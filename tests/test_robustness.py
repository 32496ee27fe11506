"""Empty tables, empty strings, time zones, small groups and counts in place of pairs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.quality import check_rules, write_verdicts
from podium.plans.olympic import athlete_country_medals, country_athlete_medals, distinct_winners_approx, medal_events_by_gender
from podium.plans.timeline import late_award_report
from podium.sources.delimited import read_csv, write_csv
from tests.rows import table


@pytest.mark.parametrize("values", [[], [1, 2], [-1, -2], [1, -1]])
def test_verdicts_on_empty_and_one_sided_tables(spark, scratch, values):
    checked = check_rules(spark.createDataFrame([(v,) for v in values], "v long"), [("v", F.col("v") < 0)])
    written = write_verdicts(spark, checked, os.path.join(scratch, "verdicts"))
    assert written.dtypes == checked.dtypes
    assert sorted((r.v, r.valid) for r in written.collect()) == sorted((v, v >= 0) for v in values)


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_keeps_empty_strings_apart_from_nulls(spark, scratch, multi_line):
    rows = [("", None, 1), (None, "", None), ("a,b", '"q"', 3), (" x ", "NA", 4)]
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType()), T.StructField("n", T.LongType())])
    write_csv(spark.createDataFrame(rows, schema), os.path.join(scratch, "csv"))
    assert {tuple(r) for r in read_csv(spark, os.path.join(scratch, "csv"), schema, multi_line).collect()} == set(rows)


def test_late_awards_do_not_depend_on_the_time_zone(spark):
    # A made-up award, published late in the evening of its day in UTC.
    published = dt.datetime(2021, 7, 24, 23, 30, tzinfo=dt.UTC)
    medals = table(spark, "medals", [{"award_id": 1, "country": "L", "medal_date": "2021-07-24 00:00:00.0", "published_at": published}])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [tuple(r) for r in late_award_report(medals).collect()] == [("L", 1, 0, 0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_winner_estimates_of_many_small_groups(spark):
    medals = spark.range(4_000 * 15).select((F.col("id") % 4_000).cast("string").alias("country"), F.col("id").cast("string").alias("athlete_name"))
    large = spark.range(50_000).select(F.lit("large").alias("country"), F.col("id").cast("string").alias("athlete_name"))
    found = distinct_winners_approx(medals.union(large)).where("abs(winners / if(country = 'large', 50000, 15) - 1) > 0.05")
    assert found.count() == 0


def test_mixed_events_keep_their_own_sex(spark):
    # Made-up awards: one delivered twice, one in a mixed event.
    rows = [(1, "W"), (1, "W"), (2, "X"), (3, "M")]
    medals = table(spark, "medals", [{"award_id": i, "discipline": "d", "event": "e", "athlete_sex": s} for i, s in rows])
    assert {tuple(r) for r in medal_events_by_gender(medals).collect()} == {("d", "e", "W", 1), ("d", "e", "X", 1), ("d", "e", "M", 1)}


def test_counts_say_how_many_pairs_there_are(spark, season):
    athletes, medals = (spark.read.parquet(os.path.join(season, f"{x}.parquet")) for x in ("athletes", "medals"))
    pairs = country_athlete_medals(athletes, medals).agg(F.sum("pairs")).first()[0]
    assert pairs == athlete_country_medals(athletes, medals).count()
