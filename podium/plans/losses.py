"""What became of every medal on its way into the medalist tables.

A medalist table leaves out medals whose winner, age, gender or population is
unknown. Here each medal keeps its row and gets an outcome instead, so the
tables' gaps can be counted per country and repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.parsing import age_in_year, medal_class, whole_number
from podium.plans.olympic import AGE_YEAR, roster_by_name
from podium.plans.paralympic import MEDAL_PLACINGS_SQL, medal_placings
from podium.plans.population import POPULATION_DIMENSION_SQL, population_dimension
from podium.tables import GamesTables
from podium.workspace import fresh_folder

KEPT = "kept"


def medal_outcomes(medals: DataFrame, athletes: DataFrame, records: DataFrame, results: DataFrame, dimension: DataFrame, age_year: int = AGE_YEAR) -> DataFrame:
    """Every medal of both competitions with its ``outcome``.

    ``source_id`` is the award's or the Paralympic record's id. The outcome is the first
    that applies: ``no_athlete`` (no roster athlete of that name and country), ``no_age``,
    ``no_gender``, ``no_population``, else ``kept``.
    """
    awards = medals.select("award_id", "athlete_name", "country", "discipline", "medal_type").distinct()
    roster = roster_by_name(athletes).withColumnRenamed("name", "athlete_name").withColumn("found", F.lit(True))
    olympic = awards.join(roster, ["athlete_name", "country"], "left").select(
        F.lit("olympic").alias("competition"),
        F.col("award_id").alias("source_id"),
        F.col("athlete_name").alias("athlete"),
        age_in_year("birth_date", age_year).alias("age"),
        "gender",
        "discipline",
        medal_class("medal_type").alias("medal"),
        "country",
        F.coalesce("found", F.lit(False)).alias("found"),
    )
    paralympic = medal_placings(records, results).select(
        F.lit("paralympic").alias("competition"),
        F.col("entry_id").alias("source_id"),
        F.col("name").alias("athlete"),
        whole_number("age").alias("age"),
        F.col("sex").alias("gender"),
        F.col("sport").alias("discipline"),
        "medal",
        F.col("team").alias("country"),
        F.lit(True).alias("found"),
    )
    outcome = (
        F.when(~F.col("found"), "no_athlete")
        .when(F.col("age").isNull(), "no_age")
        .when(F.col("gender").isNull(), "no_gender")
        .when(F.col("population").isNull(), "no_population")
        .otherwise(KEPT)
    )
    return olympic.unionByName(paralympic).join(dimension, "country", "left").withColumn("outcome", outcome).drop("found")


def write_medal_outcomes(outcomes: DataFrame, path: str) -> DataFrame:
    """Write the medals, one folder per outcome, and return the written table.

    A repair job reads only the folders of the outcomes that it mends.
    """
    outcomes.write.partitionBy("outcome").parquet(path)
    return outcomes.sparkSession.read.schema(outcomes.schema).parquet(path)


def medalist_loss_report(outcomes: DataFrame) -> DataFrame:
    """Medals per competition, country and outcome."""
    return outcomes.groupBy("competition", "country", "outcome").agg(F.count("*").alias("medals"))


def run_medalist_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write every medal with its outcome, then count them from the written table."""
    t = GamesTables(spark, folder)
    dimension = population_dimension(t.population, t.country_aliases, t.population_extra)
    outcomes = medal_outcomes(t.medals, t.athletes, t.para_athletes, t.para_results, dimension)
    return medalist_loss_report(write_medal_outcomes(outcomes, fresh_folder(spark, "medal-outcomes")))


# ---------------------------------------------------------------------------
# The same result in SQL over the raw tables.

MEDALIST_LOSS_REPORT_SQL = f"""
WITH dim AS ({POPULATION_DIMENSION_SQL}),
roster AS (SELECT * FROM athletes QUALIFY row_number() OVER (PARTITION BY name, country ORDER BY athlete_id) = 1),
m AS (
  SELECT 'olympic' AS competition, a.country, r.athlete_id IS NOT NULL AS found, r.gender,
         TRY_CAST(regexp_extract(r.birth_date, '^[0-9]{{4}}') AS INTEGER) AS age
  FROM (SELECT DISTINCT award_id, athlete_name, country FROM medals) a
  LEFT JOIN roster r ON r.name = a.athlete_name AND r.country = a.country
  UNION ALL SELECT 'paralympic', team, true, sex, age FROM ({MEDAL_PLACINGS_SQL}))
SELECT competition, m.country, CASE WHEN NOT found THEN 'no_athlete' WHEN age IS NULL THEN 'no_age' WHEN gender IS NULL THEN 'no_gender'
  WHEN dim.population IS NULL THEN 'no_population' ELSE 'kept' END AS outcome, count(*) AS medals
FROM m LEFT JOIN dim ON dim.country = m.country GROUP BY ALL
"""
