"""Analyses over both competitions' medalist tables.

Every analysis takes the combined medalist table (the Olympic and Paralympic
tables stacked with a ``competition`` tag) and is one aggregation, plus at
most one window over an already aggregated, bounded table (countries of a
competition, countries of a discipline). Leaderboards over athletes, whose
number grows with the data, use the per-group top-k of
``podium.operators.aggregates``, which keeps at most k rows per group in each
task before the shuffle, so no task ever holds a whole competition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.formatting import with_thousands_separator
from podium.operators.aggregates import (
    bottom_k_per_group,
    equal_width_histogram,
    label_counts,
    summary_statistics,
    top_k_per_group,
)
from podium.plans.olympic import MEDALIST_COLUMNS, OLYMPIC_MEDALISTS_SQL, build_olympic_medalists, run_olympic_medalists
from podium.plans.paralympic import (
    MEDAL_CLASSES,
    PARALYMPIC_MEDALISTS_SQL,
    build_paralympic_medalists,
    run_paralympic_medalists,
)
from podium.tables import GamesTables

COMPETITIONS = ("olympic", "paralympic")

_CLASS_COLUMNS = {"gold": "Gold", "silver": "Silver", "bronze": "Bronze"}


def combined_medalists(olympic: DataFrame, paralympic: DataFrame) -> DataFrame:
    """Both medalist tables stacked by column name, tagged with their competition."""
    cols = [F.col(c) for c in MEDALIST_COLUMNS]
    first = olympic.select(F.lit("olympic").alias("competition"), *cols)
    second = paralympic.select(F.lit("paralympic").alias("competition"), *cols)
    return first.unionByName(second)


def _athlete_counts(combined: DataFrame) -> DataFrame:
    return combined.groupBy("competition", "athlete").agg(F.count(F.lit(1)).alias("medals"))


def _most_first() -> list:
    return [F.desc("medals"), F.asc("athlete")]


def _most_last() -> list:
    return [F.asc("medals"), F.desc("athlete")]


def top_medalists(combined: DataFrame, k: int = 10) -> DataFrame:
    """The k athletes with most medalist rows per competition (ties by name)."""
    top = top_k_per_group(_athlete_counts(combined), ["competition"], k, _most_first(), "athlete")
    return top.select("competition", "pos", "athlete", "medals")


def bottom_medalists(combined: DataFrame, k: int = 10) -> DataFrame:
    """The last k entries of each competition's most-medals list."""
    tail = bottom_k_per_group(
        _athlete_counts(combined), ["competition"], k, _most_first(), _most_last(), "athlete"
    )
    return tail.select("competition", "pos", "athlete", "medals")


# One extreme of one competition: the first medalist row by age in the given
# direction, ties broken by athlete, discipline, medal and country.
_EXTREME_SQL = """
SELECT competition, :extreme AS extreme, athlete, age, discipline, medal, country
FROM {medalists}
WHERE competition = :competition AND age IS NOT NULL
ORDER BY age {direction}, athlete, discipline, medal, country
LIMIT 1
"""


def youngest_oldest_medalists(combined: DataFrame, competitions: tuple[str, ...] = COMPETITIONS) -> DataFrame:
    """Youngest and oldest medalist per competition, ties broken by name and event fields.

    One ``ORDER BY ... LIMIT 1`` query per competition and direction, in
    SQL over the medalist table. Spark runs each as a per-task top-1 kept
    in a bounded heap and a merge of one row per task, so nothing is sorted
    whole; the competition filter prunes the stacked table to one branch.
    """
    spark = combined.sparkSession
    parts = [
        spark.sql(
            _EXTREME_SQL.replace("{direction}", direction),
            args={"competition": competition, "extreme": extreme},
            medalists=combined,
        )
        for competition in competitions
        for extreme, direction in (("youngest", "ASC"), ("oldest", "DESC"))
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "competition", "extreme", "athlete", F.col("age").cast("int").alias("age"), "discipline", "medal", "country"
    )


def age_outlier_medalists(combined: DataFrame, over: int = 60, under: int = 15) -> DataFrame:
    """Medalist rows older than ``over`` or younger than ``under`` (strict bounds)."""
    bound = F.when(F.col("age") > over, F.lit(f"over_{over}")).when(F.col("age") < under, F.lit(f"under_{under}"))
    return (
        combined.withColumn("bound", bound)
        .where(F.col("bound").isNotNull())
        .select("competition", "bound", *MEDALIST_COLUMNS)
    )


def country_medal_table(combined: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total per country, placed gold first.

    ``place`` is 1 + the number of countries with a better (gold, silver,
    bronze) triple, so equal triples share a place. The window covers one
    competition's countries, a table bounded by the number of countries.
    """
    counts = label_counts(combined, ["competition", "country"], "medal", _CLASS_COLUMNS)
    counts = counts.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    w = Window.partitionBy("competition").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return counts.withColumn("place", F.rank().over(w).cast("int")).select(
        "competition", "country", "gold", "silver", "bronze", "total", "place"
    )


def medals_per_capita(combined: DataFrame) -> DataFrame:
    """Medals per million inhabitants per competition and country."""
    agg = combined.groupBy("competition", "country").agg(
        F.count(F.lit(1)).alias("medals"), F.max("population").alias("population")
    )
    return agg.withColumn(
        "per_million", F.col("medals").cast("double") * F.lit(1_000_000.0) / F.col("population").cast("double")
    )


def discipline_top_countries(combined: DataFrame, k: int = 3) -> DataFrame:
    """The k countries with most medals in each discipline of each competition."""
    counts = combined.groupBy("competition", "discipline", "country").agg(F.count(F.lit(1)).alias("medals"))
    w = Window.partitionBy("competition", "discipline").orderBy(F.desc("medals"), F.asc("country"))
    ranked = counts.withColumn("pos", F.row_number().over(w).cast("int")).where(F.col("pos") <= k)
    return ranked.select("competition", "discipline", "pos", "country", "medals")


def athlete_medal_counts(combined: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total per athlete and country in each competition."""
    counts = label_counts(combined, ["competition", "athlete", "country"], "medal", _CLASS_COLUMNS)
    return counts.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


def gender_medal_tally(combined: DataFrame) -> DataFrame:
    """Gold, silver and bronze per gender, addressed by label, zero when absent."""
    return label_counts(combined, ["competition", "gender"], "medal", _CLASS_COLUMNS)


def gender_medal_totals(combined: DataFrame) -> DataFrame:
    """Medals of the three classes per gender; other labels are left out."""
    return combined.groupBy("competition", "gender").agg(
        F.count_if(F.col("medal").isin(*MEDAL_CLASSES)).alias("total")
    )


def gender_medal_bars(combined: DataFrame) -> DataFrame:
    """One bar per competition, gender and medal class (all three classes always)."""
    tally = gender_medal_tally(combined)
    bars = tally.select(
        "competition",
        "gender",
        F.explode(
            F.array(*[F.struct(F.lit(label).alias("medal"), F.col(col).alias("count")) for col, label in _CLASS_COLUMNS.items()])
        ).alias("_b"),
    )
    return bars.select("competition", "gender", "_b.medal", F.col("_b.count").cast("bigint").alias("count"))


def formatted_medal_totals(combined: DataFrame, sep: str = ".") -> DataFrame:
    """The bar counts with display text using ``sep`` as thousands separator."""
    return gender_medal_bars(combined).withColumn("text", with_thousands_separator("count", sep))


def age_histogram(combined: DataFrame, bins: int = 15) -> DataFrame:
    """Equal-width age histogram per competition between its youngest and oldest age."""
    return equal_width_histogram(combined, ["competition"], "age", bins)


def multi_medalists(combined: DataFrame, k: int = 2) -> DataFrame:
    """(athlete, country) pairs with at least k medalist rows in a competition."""
    counts = combined.groupBy("competition", "athlete", "country").agg(F.count(F.lit(1)).alias("medals"))
    return counts.where(F.col("medals") >= k)


def discipline_gender_balance(combined: DataFrame) -> DataFrame:
    """Medalist rows per competition, discipline and gender, with each gender's share of the discipline.

    Rows with a null discipline are left out; a null gender is its own
    group. The share's denominator is a window over the aggregated rows of
    one discipline, a handful of genders.
    """
    counts = (
        combined.where(F.col("discipline").isNotNull())
        .groupBy("competition", "discipline", "gender")
        .agg(F.count(F.lit(1)).alias("medals"))
    )
    total = F.sum("medals").over(Window.partitionBy("competition", "discipline"))
    return counts.select(
        "competition",
        "discipline",
        "gender",
        F.col("medals").cast("bigint").alias("medals"),
        (F.col("medals") / total).cast("double").alias("share"),
    )


def medalist_age_summary(combined: DataFrame) -> DataFrame:
    """Age statistics per competition and gender over non-null ages."""
    return summary_statistics(combined, ["competition", "gender"], "age")


def distinct_disciplines(medals: DataFrame, para_athletes: DataFrame) -> DataFrame:
    """Distinct non-null disciplines of each competition (sports for Paralympics)."""
    olympic = medals.select(F.lit("olympic").alias("competition"), F.col("discipline"))
    paralympic = para_athletes.select(F.lit("paralympic").alias("competition"), F.col("sport").alias("discipline"))
    return olympic.unionByName(paralympic).where(F.col("discipline").isNotNull()).distinct()


# ---------------------------------------------------------------------------
# Entry points over a season folder.


def build_combined_medalists(spark: SparkSession, folder: str) -> DataFrame:
    """Both medalist tables of a season folder, stacked, as a lazy plan."""
    return combined_medalists(build_olympic_medalists(spark, folder), build_paralympic_medalists(spark, folder))


def written_combined_medalists(spark: SparkSession, folder: str) -> DataFrame:
    """Both medalist tables written once to the shared folder, read back and stacked.

    For analyses that read their input more than once, so the roster,
    result-sheet and population joins run once.
    """
    return combined_medalists(run_olympic_medalists(spark, folder), run_paralympic_medalists(spark, folder))


def run_combined_medalists(spark: SparkSession, folder: str) -> DataFrame:
    return build_combined_medalists(spark, folder)


def run_top_medalists(spark: SparkSession, folder: str) -> DataFrame:
    return top_medalists(build_combined_medalists(spark, folder))


def run_bottom_medalists(spark: SparkSession, folder: str) -> DataFrame:
    return bottom_medalists(build_combined_medalists(spark, folder))


def run_youngest_oldest_medalists(spark: SparkSession, folder: str) -> DataFrame:
    return youngest_oldest_medalists(written_combined_medalists(spark, folder))


def run_age_outlier_medalists(spark: SparkSession, folder: str) -> DataFrame:
    return age_outlier_medalists(build_combined_medalists(spark, folder))


def run_country_medal_table(spark: SparkSession, folder: str) -> DataFrame:
    return country_medal_table(build_combined_medalists(spark, folder))


def run_medals_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    return medals_per_capita(build_combined_medalists(spark, folder))


def run_discipline_top_countries(spark: SparkSession, folder: str) -> DataFrame:
    return discipline_top_countries(build_combined_medalists(spark, folder))


def run_athlete_medal_counts(spark: SparkSession, folder: str) -> DataFrame:
    return athlete_medal_counts(build_combined_medalists(spark, folder))


def run_gender_medal_tally(spark: SparkSession, folder: str) -> DataFrame:
    return gender_medal_tally(build_combined_medalists(spark, folder))


def run_gender_medal_totals(spark: SparkSession, folder: str) -> DataFrame:
    return gender_medal_totals(build_combined_medalists(spark, folder))


def run_gender_medal_bars(spark: SparkSession, folder: str) -> DataFrame:
    return gender_medal_bars(build_combined_medalists(spark, folder))


def run_formatted_medal_totals(spark: SparkSession, folder: str) -> DataFrame:
    return formatted_medal_totals(build_combined_medalists(spark, folder))


def run_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return age_histogram(written_combined_medalists(spark, folder))


def run_multi_medalists(spark: SparkSession, folder: str) -> DataFrame:
    return multi_medalists(build_combined_medalists(spark, folder))


def run_discipline_gender_balance(spark: SparkSession, folder: str) -> DataFrame:
    return discipline_gender_balance(build_combined_medalists(spark, folder))


def run_medalist_age_summary(spark: SparkSession, folder: str) -> DataFrame:
    return medalist_age_summary(build_combined_medalists(spark, folder))


def run_distinct_disciplines(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return distinct_disciplines(t.medals, t.para_athletes)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

COMBINED_MEDALISTS_SQL = f"""
SELECT 'olympic' AS competition, * FROM ({OLYMPIC_MEDALISTS_SQL})
UNION ALL
SELECT 'paralympic' AS competition, * FROM ({PARALYMPIC_MEDALISTS_SQL})
"""

_WITH = f"WITH combined AS ({COMBINED_MEDALISTS_SQL})"

TOP_MEDALISTS_SQL = f"""{_WITH},
c AS (SELECT competition, athlete, count(*) AS medals FROM combined GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY competition ORDER BY medals DESC, athlete ASC) AS pos FROM c)
SELECT competition, pos::INTEGER AS pos, athlete, medals FROM r WHERE pos <= 10
"""

BOTTOM_MEDALISTS_SQL = f"""{_WITH},
c AS (SELECT competition, athlete, count(*) AS medals FROM combined GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY competition ORDER BY medals DESC, athlete ASC) AS i,
             count(*) OVER (PARTITION BY competition) AS n FROM c)
SELECT competition, (i - greatest(n - 10, 0))::INTEGER AS pos, athlete, medals FROM r WHERE i > n - 10
"""

YOUNGEST_OLDEST_MEDALISTS_SQL = f"""{_WITH},
y AS (SELECT *, row_number() OVER (PARTITION BY competition ORDER BY age ASC, athlete, discipline, medal, country) AS r
      FROM combined WHERE age IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY competition ORDER BY age DESC, athlete, discipline, medal, country) AS r
      FROM combined WHERE age IS NOT NULL)
SELECT competition, 'youngest' AS extreme, athlete, age, discipline, medal, country FROM y WHERE r = 1
UNION ALL
SELECT competition, 'oldest', athlete, age, discipline, medal, country FROM o WHERE r = 1
"""

AGE_OUTLIER_MEDALISTS_SQL = f"""{_WITH}
SELECT competition, CASE WHEN age > 60 THEN 'over_60' ELSE 'under_15' END AS bound,
       athlete, age, gender, discipline, medal, country, population
FROM combined WHERE age > 60 OR age < 15
"""

_COUNTRY_COUNTS_SQL = """
SELECT competition, country,
       count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze
FROM combined GROUP BY competition, country
"""

COUNTRY_MEDAL_TABLE_SQL = f"""{_WITH},
c AS ({_COUNTRY_COUNTS_SQL})
SELECT competition, country, gold, silver, bronze, gold + silver + bronze AS total,
       rank() OVER (PARTITION BY competition ORDER BY gold DESC, silver DESC, bronze DESC)::INTEGER AS place
FROM c
"""

DISCIPLINE_GENDER_BALANCE_SQL = f"""{_WITH},
c AS (SELECT competition, discipline, gender, count(*) AS medals FROM combined WHERE discipline IS NOT NULL GROUP BY ALL)
SELECT competition, discipline, gender, medals::BIGINT AS medals,
       medals / sum(medals) OVER (PARTITION BY competition, discipline) AS share
FROM c
"""

MEDALS_PER_CAPITA_SQL = f"""{_WITH}
SELECT competition, country, count(*) AS medals, max(population) AS population,
       count(*) * 1000000.0 / max(population) AS per_million
FROM combined GROUP BY competition, country
"""

DISCIPLINE_TOP_COUNTRIES_SQL = f"""{_WITH},
c AS (SELECT competition, discipline, country, count(*) AS medals FROM combined GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY competition, discipline ORDER BY medals DESC, country ASC) AS pos FROM c)
SELECT competition, discipline, pos::INTEGER AS pos, country, medals FROM r WHERE pos <= 3
"""

ATHLETE_MEDAL_COUNTS_SQL = f"""{_WITH}
SELECT competition, athlete, country,
       count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze,
       count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS total
FROM combined GROUP BY competition, athlete, country
"""

GENDER_MEDAL_TALLY_SQL = f"""{_WITH}
SELECT competition, gender,
       count(*) FILTER (WHERE medal = 'Gold') AS gold,
       count(*) FILTER (WHERE medal = 'Silver') AS silver,
       count(*) FILTER (WHERE medal = 'Bronze') AS bronze
FROM combined GROUP BY competition, gender
"""

GENDER_MEDAL_TOTALS_SQL = f"""{_WITH}
SELECT competition, gender, count(*) FILTER (WHERE medal IN ('Gold', 'Silver', 'Bronze')) AS total
FROM combined GROUP BY competition, gender
"""

GENDER_MEDAL_BARS_SQL = f"""{_WITH},
g AS (SELECT DISTINCT competition, gender FROM combined),
m AS (SELECT * FROM (VALUES ('Gold'), ('Silver'), ('Bronze')) v(medal))
SELECT g.competition, g.gender, m.medal,
       (SELECT count(*) FROM combined c WHERE c.competition = g.competition
          AND c.gender IS NOT DISTINCT FROM g.gender AND c.medal = m.medal) AS count
FROM g CROSS JOIN m
"""

FORMATTED_MEDAL_TOTALS_SQL = f"""
SELECT *, replace(format('{{:,}}', count), ',', '.') AS text FROM ({GENDER_MEDAL_BARS_SQL})
"""

AGE_HISTOGRAM_SQL = f"""{_WITH},
b AS (SELECT competition, min(age)::DOUBLE AS lo0, max(age)::DOUBLE AS hi0,
             (max(age)::DOUBLE - min(age)::DOUBLE) / 15 AS w
      FROM combined WHERE age IS NOT NULL GROUP BY competition),
bins AS (SELECT b.*, s.bin, lo0 + (s.bin - 1) * w AS lo, lo0 + s.bin * w AS hi
         FROM b CROSS JOIN (SELECT unnest(range(1, 16)) AS bin) s)
SELECT bins.competition, bins.bin::INTEGER AS bin, bins.lo, bins.hi,
       (SELECT count(*) FROM combined c WHERE c.competition = bins.competition AND c.age IS NOT NULL
          AND (CASE WHEN bins.w = 0 THEN bins.bin = 1
                    ELSE c.age >= bins.lo AND (c.age < bins.hi OR bins.bin = 15)
                         AND (bins.bin = 1 OR c.age >= bins.lo) END)) AS count
FROM bins
"""

MULTI_MEDALISTS_SQL = f"""{_WITH}
SELECT competition, athlete, country, count(*) AS medals FROM combined
GROUP BY competition, athlete, country HAVING count(*) >= 2
"""

MEDALIST_AGE_SUMMARY_SQL = f"""{_WITH}
SELECT competition, gender, count(*) AS n, avg(age::DOUBLE) AS mean, stddev_samp(age::DOUBLE) AS std,
       min(age)::DOUBLE AS min, quantile_cont(age::DOUBLE, 0.25) AS q25,
       quantile_cont(age::DOUBLE, 0.5) AS q50, quantile_cont(age::DOUBLE, 0.75) AS q75,
       max(age)::DOUBLE AS max
FROM combined WHERE age IS NOT NULL GROUP BY competition, gender
"""

DISTINCT_DISCIPLINES_SQL = """
SELECT DISTINCT 'olympic' AS competition, discipline FROM medals WHERE discipline IS NOT NULL
UNION
SELECT DISTINCT 'paralympic', sport FROM para_athletes WHERE sport IS NOT NULL
"""
