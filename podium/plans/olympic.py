"""Olympic medalist table and the audits of the roster-to-medal join.

The medal feed names each winner and country; the roster gives age and
gender. The corrected table joins them on name and country, one roster row
per pair, so each award keeps its own winner. The compatibility table keeps
the historical country-only pairing, but deduplicates both sides before the
join, so its cost stays linear in the medals instead of medals times
compatriots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.parsing import age_in_year, medal_class
from podium.operators.aggregates import numbered
from podium.operators.cleaning import cast_columns
from podium.operators.joins import collapsed_left_join
from podium.plans.population import (
    POPULATION_DIMENSION_SQL,
    POPULATION_YEAR,
    population_dimension,
    population_in_year,
)
from podium.tables import GamesTables
from podium.workspace import fresh_folder

# Year in which ages are counted: the games season.
AGE_YEAR = 2021

MEDALIST_COLUMNS = ("athlete", "age", "gender", "discipline", "medal", "country", "population")

MEDAL_TYPES = ("Gold Medal", "Silver Medal", "Bronze Medal")


def roster_by_name(athletes: DataFrame) -> DataFrame:
    """One roster row per (name, country): the one with the smallest athlete_id.

    A single aggregation keyed on (name, country); the minimum of a struct led
    by athlete_id picks that athlete's fields deterministically.
    """
    picked = athletes.groupBy("name", "country").agg(
        F.min(F.struct("athlete_id", "gender", "birth_date")).alias("_r")
    )
    return picked.select("name", "country", F.col("_r.gender").alias("gender"), F.col("_r.birth_date").alias("birth_date"))


def olympic_medalists(
    medals: DataFrame,
    athletes: DataFrame,
    dimension: DataFrame,
    age_year: int = AGE_YEAR,
) -> DataFrame:
    """One row per Olympic award with the winner's own age and gender.

    Exact repeated awards count once: rows sharing an award_id are copies,
    so a distinct over the projected columns (award_id included) removes
    them with a hash aggregation spread by every column, never a sort.
    The country's population comes first, through a join with the
    country-level dimension that Spark broadcasts, so awards without a
    population never reach the shuffle of the roster join. Awards without a
    roster row, or with a null among the seven columns, are left out.
    """
    awards = (
        medals.select("award_id", "athlete_name", "country", "discipline", "medal_type")
        .distinct()
    )
    with_pop = awards.join(dimension, "country")
    roster = roster_by_name(athletes)
    joined = with_pop.join(
        roster,
        (with_pop["athlete_name"] == roster["name"]) & (with_pop["country"] == roster["country"]),
    )
    out = joined.select(
        with_pop["athlete_name"].alias("athlete"),
        age_in_year(roster["birth_date"], age_year).alias("age"),
        roster["gender"],
        with_pop["discipline"],
        medal_class(with_pop["medal_type"]).alias("medal"),
        with_pop["country"],
        with_pop["population"].cast("bigint").alias("population"),
    )
    return out.dropna(how="any", subset=list(MEDALIST_COLUMNS))


def olympic_medalists_compat(
    medals: DataFrame,
    athletes: DataFrame,
    population: DataFrame,
    year: int = POPULATION_YEAR,
    age_year: int = AGE_YEAR,
) -> DataFrame:
    """The historical Olympic table: medals paired with every compatriot.

    Every distinct (athlete, discipline, medal, country) of the medals is
    paired with every distinct (age, gender) of the same country's roster,
    population is the raw value of ``year`` cast to a 32-bit int (null, and
    so dropped, when it does not fit), and each distinct row is kept once.
    Because each side is reduced before the join, the join emits each final
    row exactly once: no medals-times-athletes intermediate, no final
    distinct.
    """
    awards = (
        medals.select(
            F.col("athlete_name").alias("athlete"),
            "discipline",
            F.col("medal_type").alias("medal"),
            "country",
        )
        .dropna(how="any")
        .distinct()
    )
    people = (
        athletes.select("country", age_in_year("birth_date", age_year).alias("age"), "gender")
        .dropna(how="any")
        .distinct()
    )
    pop = (
        population_in_year(population, year)
        .select(F.col("country_name").alias("country"), F.col("value").alias("population"))
        .transform(lambda df: cast_columns(df, ["population"], "int"))
        .dropna(how="any")
        .distinct()
    )
    return awards.join(pop, "country").join(people, "country").select(*MEDALIST_COLUMNS)


def athlete_country_medals(athletes: DataFrame, medals: DataFrame, age_year: int = AGE_YEAR) -> DataFrame:
    """Every roster athlete beside every medal won by their country.

    A left join on country: nothing is filtered or deduplicated, so the
    output has one row per (athlete row, medal row of the same country), or
    one row with null medal fields. The output is quadratic per country by
    definition, and one country may hold a large share of both sides. Only
    country, gender and age of an athlete reach the output, so the roster
    collapses to those distinct triples with a count (bounded by countries x
    genders x ages, whatever the roster size), each medal row is paired with
    its country's triples where it was scanned, and the copies are generated
    in place.
    """
    people = athletes.select("country", "gender", age_in_year("birth_date", age_year).alias("age"))
    won = medals.select("country", "medal_type", "athlete_name", "event", "discipline")
    return collapsed_left_join(people, won, "country").select(
        "country", "gender", "medal_type", "athlete_name", "event", "discipline", "age"
    )


def country_athlete_medals(athletes: DataFrame, medals: DataFrame, age_year: int = AGE_YEAR) -> DataFrame:
    """Athletes per country, gender and age beside their country's medals of each type.

    Counts say what pairing every athlete with every medal of the country would
    show: ``pairs`` is the number of such rows, where an athlete whose country won
    nothing still gives one. Both tables are counted before they are joined.
    """
    people = athletes.groupBy("country", "gender", age_in_year("birth_date", age_year).alias("age")).agg(F.count("*").alias("athletes"))
    kinds = {"gold": "Gold Medal", "silver": "Silver Medal", "bronze": "Bronze Medal"}
    won = medals.groupBy("country").agg(F.count("*").alias("medals"), *(F.count_if(F.col("medal_type") == v).alias(k) for k, v in kinds.items()))
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in (*kinds, "medals")]
    return people.join(won, "country", "left").select("country", "gender", "age", "athletes", *counts).withColumn("pairs", F.col("athletes") * F.greatest("medals", F.lit(1)))


def medal_events_by_gender(medals: DataFrame) -> DataFrame:
    """Distinct awards per discipline, event and the award's own sex: W, M, or X for mixed events."""
    return medals.groupBy("discipline", "event", "athlete_sex").agg(F.count_distinct("award_id").alias("awards"))


def event_podiums(medals: DataFrame) -> DataFrame:
    """The countries that took gold, silver and bronze in each event, in alphabetical order.

    A set of countries is kept per event and medal while rows are combined on the map
    side, so team medals and repeated rows never travel. Without a medal of a type the list is empty.
    """
    countries = lambda medal_type: F.array_sort(F.collect_set(F.when(F.col("medal_type") == medal_type, F.col("country"))))
    return medals.groupBy("discipline", "event").agg(*(countries(t).alias(name) for t, name in zip(MEDAL_TYPES, ("gold", "silver", "bronze"))))


def athlete_ages(athletes: DataFrame, age_year: int = AGE_YEAR) -> DataFrame:
    """Age in ``age_year`` of every roster row, from the year its birth date starts with."""
    return athletes.select("athlete_id", "name", "birth_date", age_in_year("birth_date", age_year).alias("age"))


def medals_with_population(medals: DataFrame, population: DataFrame, year: int = POPULATION_YEAR) -> DataFrame:
    """Each medal row with its population row of ``year`` by exact name, kept when unmatched."""
    pop = population_in_year(population, year).select("country_name", "value")
    m = medals.select("award_id", "country", "medal_type")
    return m.join(pop, m["country"] == pop["country_name"], "left").select(
        "award_id", "country", "medal_type", "country_name", "value"
    )


def population_medals_right_join(
    medals: DataFrame, population: DataFrame, year: int = POPULATION_YEAR
) -> DataFrame:
    """The same match as a right outer join from the population side."""
    pop = population_in_year(population, year).select("country_name", "value")
    m = medals.select("award_id", "country", "medal_type")
    return pop.join(m, pop["country_name"] == m["country"], "right").select(
        "award_id", "country", "medal_type", "country_name", "value"
    )


def country_medal_grid(medals: DataFrame, medal_types: Sequence[str] = MEDAL_TYPES) -> DataFrame:
    """Every medal-winning country against each medal type, zeros included.

    Distinct awards are counted per country with one conditional counter per
    type, then unpivoted to one row per type; no cross join is needed.
    """
    awards = medals.where(F.col("country").isNotNull()).select("award_id", "country", "medal_type").distinct()
    names = [f"_t{i}" for i in range(len(medal_types))]
    counts = awards.groupBy("country").agg(
        *[F.count_if(F.col("medal_type") == F.lit(t)).alias(n) for t, n in zip(medal_types, names)]
    )
    stacked = counts.select(
        "country",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("medal_type"), F.col(n).alias("awards")) for t, n in zip(medal_types, names)])
        ).alias("_g"),
    )
    return stacked.select("country", "_g.medal_type", F.col("_g.awards").cast("bigint").alias("awards"))


def unmatched_countries(medals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Medal countries without a dimension row, with the medal rows each loses."""
    counts = medals.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(dimension.select("country"), "country", "left_anti")


def unmatched_medal_athletes(medals: DataFrame, athletes: DataFrame) -> DataFrame:
    """Winners whose (name, country) has no roster row, with their distinct awards."""
    roster = athletes.select(F.col("name").alias("athlete_name"), "country").distinct()
    lost = medals.select("athlete_name", "country", "award_id").join(
        roster, ["athlete_name", "country"], "left_anti"
    )
    return lost.groupBy("athlete_name", "country").agg(F.count_distinct("award_id").alias("awards"))


def join_count_audit(medals: DataFrame, athletes: DataFrame) -> DataFrame:
    """Input and output row counts of the country-only left join, without the join.

    Per-country counts of both sides meet in one full outer join; the
    joined size is the sum of medals(c) * max(1, athletes(c)), null
    countries matching nothing.
    """
    m = medals.groupBy(F.col("country").alias("_cm")).agg(F.count(F.lit(1)).alias("n_m"))
    a = athletes.groupBy(F.col("country").alias("_ca")).agg(F.count(F.lit(1)).alias("n_a"))
    both = m.join(a, m["_cm"] == a["_ca"], "full")
    return both.agg(
        F.coalesce(F.sum("n_m"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("n_a"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.col("n_m") * F.coalesce("n_a", F.lit(1))), F.lit(0)).cast("bigint").alias("joined_rows"),
    )


def country_coverage(medals: DataFrame, population: DataFrame, n: int = 35, year: int = POPULATION_YEAR) -> DataFrame:
    """Medal rows per country beside its population match, unmatched and smallest first."""
    counts = medals.groupBy("country").agg(F.count(F.lit(1)).alias("row_count"))
    pop = population_in_year(population, year).select("country_name", "value")
    joined = counts.join(pop, counts["country"] == pop["country_name"], "left").select(
        "country",
        F.col("country_name").alias("matched_name"),
        F.col("value").alias("population"),
        "row_count",
    )
    return joined.orderBy(F.asc_nulls_first("population"), F.asc_nulls_first("country")).limit(n)


def namesake_athletes(athletes: DataFrame) -> DataFrame:
    """(name, country) pairs held by two or more distinct athlete ids.

    One aggregation: the set of ids is deduplicated on the map side, so
    repeated roster rows never travel, and the ids are sorted per pair.
    """
    ids = athletes.groupBy("name", "country").agg(F.array_sort(F.collect_set("athlete_id")).alias("ids"))
    return ids.select("name", "country", "ids", F.size("ids").cast("int").alias("n_ids")).where(F.col("n_ids") >= 2)


def attach_list_by_order(athletes: DataFrame, items: Sequence[str]) -> DataFrame:
    """Give the i-th distinct roster row, by athlete_id, the i-th item of ``items``.

    Only the first len(items) ids are ordered (a distributed top-n), numbered
    and joined back; rows past the list get a null item.
    """
    # Rows with equal ids are copies, so two columns tell rows apart.
    rows = athletes.select("athlete_id", "name").distinct()
    n = len(items)
    if n == 0:
        return rows.select("athlete_id", "name", F.lit(None).cast("string").alias("item"))
    head = numbered(rows.select("athlete_id").orderBy("athlete_id").limit(n), [F.col("athlete_id")], "_i")
    head = head.select("athlete_id", F.element_at(F.array(*[F.lit(x) for x in items]), F.col("_i")).alias("item"))
    return rows.select("athlete_id", "name").join(head, "athlete_id", "left")


def distinct_winners_approx(medals: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct winner names per country, from a HyperLogLog sketch.

    The sketch counts small groups exactly; with 2^14 buckets large ones are off
    by about 0.6%, so 5% is far beyond any estimate. Sketches merge from
    per-partition partials, so a hot country costs no more than any other.
    """
    return (
        medals.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("athlete_name", lg_buckets)).cast("double").alias("winners"))
    )


def dedup_medals(medals: DataFrame) -> DataFrame:
    """Medal rows with exact repeats removed, all columns unchanged."""
    return medals.dropDuplicates()


# ---------------------------------------------------------------------------
# Entry points over a season folder.


def _dimension(t: GamesTables) -> DataFrame:
    return population_dimension(t.population, t.country_aliases, t.population_extra)


def build_olympic_medalists(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected Olympic medalist table of a season folder, as a lazy plan."""
    t = GamesTables(spark, folder)
    return olympic_medalists(t.medals, t.athletes, _dimension(t))


def run_olympic_medalists(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Olympic medalist table, write it for the reports and the load, read it back."""
    out = fresh_folder(spark, "olympic-medalists")
    build_olympic_medalists(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def run_olympic_medalists_compat(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return olympic_medalists_compat(t.medals, t.athletes, t.population)


def run_country_athlete_medals(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return country_athlete_medals(t.athletes, t.medals)


def run_medal_events_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return medal_events_by_gender(GamesTables(spark, folder).medals)


def run_event_podiums(spark: SparkSession, folder: str) -> DataFrame:
    return event_podiums(GamesTables(spark, folder).medals)


def run_athlete_country_medals(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return athlete_country_medals(t.athletes, t.medals)


def run_athlete_ages(spark: SparkSession, folder: str) -> DataFrame:
    return athlete_ages(GamesTables(spark, folder).athletes)


def run_medals_with_population(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return medals_with_population(t.medals, t.population)


def run_population_medals_right_join(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return population_medals_right_join(t.medals, t.population)


def run_country_medal_grid(spark: SparkSession, folder: str) -> DataFrame:
    return country_medal_grid(GamesTables(spark, folder).medals)


def run_unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return unmatched_countries(t.medals, _dimension(t))


def run_unmatched_medal_athletes(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return unmatched_medal_athletes(t.medals, t.athletes)


def run_join_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return join_count_audit(t.medals, t.athletes)


def run_country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return country_coverage(t.medals, t.population)


def run_namesake_athletes(spark: SparkSession, folder: str) -> DataFrame:
    return namesake_athletes(GamesTables(spark, folder).athletes)


# Items handed out in roster order by the list-attachment job.
DEFAULT_LIST_ITEMS = ("gold", "silver", "bronze", "fourth")


def run_attach_list_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return attach_list_by_order(GamesTables(spark, folder).athletes, DEFAULT_LIST_ITEMS)


def run_distinct_winners_approx(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_winners_approx(GamesTables(spark, folder).medals)


def run_dedup_medals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated medal table and read it back."""
    out = fresh_folder(spark, "medals-dedup")
    dedup_medals(GamesTables(spark, folder).medals).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

_AGE_SQL = (
    "CASE WHEN regexp_full_match(substr({d}, 1, 4), '[0-9]{{4}}') "
    "THEN 2021 - CAST(substr({d}, 1, 4) AS INTEGER) END"
)

OLYMPIC_MEDALISTS_SQL = f"""
WITH dim AS ({POPULATION_DIMENSION_SQL}),
awards AS (SELECT DISTINCT * FROM medals),
roster AS (
  SELECT name, country, gender, birth_date FROM (
    SELECT *, row_number() OVER (PARTITION BY name, country ORDER BY athlete_id) AS rn FROM athletes)
  WHERE rn = 1),
rows AS (
  SELECT a.athlete_name AS athlete, {_AGE_SQL.format(d="r.birth_date")} AS age, r.gender,
         a.discipline, regexp_replace(a.medal_type, ' Medal$', '') AS medal, a.country,
         d.population
  FROM awards a JOIN roster r ON a.athlete_name = r.name AND a.country = r.country
  JOIN dim d ON d.country = a.country)
SELECT * FROM rows
WHERE athlete IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND discipline IS NOT NULL
  AND medal IS NOT NULL AND country IS NOT NULL AND population IS NOT NULL
"""

OLYMPIC_MEDALISTS_COMPAT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT m.athlete_name AS athlete, {_AGE_SQL.format(d="a.birth_date")} AS age, a.gender,
         m.discipline, m.medal_type AS medal, m.country, TRY_CAST(p.value AS INTEGER) AS population
  FROM medals m JOIN athletes a ON m.country = a.country
  JOIN population p ON p.country_name = m.country AND p.year = 2018)
WHERE athlete IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND discipline IS NOT NULL
  AND medal IS NOT NULL AND country IS NOT NULL AND population IS NOT NULL
"""

ATHLETE_COUNTRY_MEDALS_SQL = f"""
SELECT a.country, a.gender, m.medal_type, m.athlete_name, m.event, m.discipline,
       {_AGE_SQL.format(d="a.birth_date")} AS age
FROM athletes a LEFT JOIN medals m ON a.country = m.country
"""

COUNTRY_ATHLETE_MEDALS_SQL = f"""
WITH p AS (SELECT country, gender, {_AGE_SQL.format(d="birth_date")} AS age, count(*) AS athletes FROM athletes GROUP BY ALL),
m AS (SELECT country, count(*) AS medals, count(*) FILTER (medal_type = 'Gold Medal') AS gold,
      count(*) FILTER (medal_type = 'Silver Medal') AS silver, count(*) FILTER (medal_type = 'Bronze Medal') AS bronze
      FROM medals GROUP BY country)
SELECT p.country, gender, age, athletes, coalesce(gold, 0) AS gold, coalesce(silver, 0) AS silver,
       coalesce(bronze, 0) AS bronze, coalesce(medals, 0) AS medals, athletes * greatest(coalesce(medals, 0), 1) AS pairs
FROM p LEFT JOIN m ON p.country = m.country
"""

MEDAL_EVENTS_BY_GENDER_SQL = """
SELECT discipline, event, athlete_sex, count(DISTINCT award_id) AS awards FROM medals GROUP BY ALL
"""

EVENT_PODIUMS_SQL = """
SELECT discipline, event,
  coalesce(list_sort(list(DISTINCT country) FILTER (WHERE medal_type = 'Gold Medal')), []) AS gold,
  coalesce(list_sort(list(DISTINCT country) FILTER (WHERE medal_type = 'Silver Medal')), []) AS silver,
  coalesce(list_sort(list(DISTINCT country) FILTER (WHERE medal_type = 'Bronze Medal')), []) AS bronze
FROM medals GROUP BY discipline, event
"""

ATHLETE_AGES_SQL = f"""
SELECT athlete_id, name, birth_date, {_AGE_SQL.format(d="birth_date")} AS age FROM athletes
"""

MEDALS_WITH_POPULATION_SQL = """
SELECT m.award_id, m.country, m.medal_type, p.country_name, p.value
FROM medals m LEFT JOIN (SELECT * FROM population WHERE year = 2018) p ON m.country = p.country_name
"""

POPULATION_MEDALS_RIGHT_JOIN_SQL = """
SELECT m.award_id, m.country, m.medal_type, p.country_name, p.value
FROM (SELECT * FROM population WHERE year = 2018) p RIGHT JOIN medals m ON p.country_name = m.country
"""

COUNTRY_MEDAL_GRID_SQL = """
WITH c AS (SELECT DISTINCT country FROM medals WHERE country IS NOT NULL),
t AS (SELECT * FROM (VALUES ('Gold Medal'), ('Silver Medal'), ('Bronze Medal')) v(medal_type)),
a AS (SELECT country, medal_type, count(DISTINCT award_id) AS n FROM medals GROUP BY ALL)
SELECT c.country, t.medal_type, coalesce(a.n, 0)::BIGINT AS awards
FROM c CROSS JOIN t LEFT JOIN a ON a.country = c.country AND a.medal_type = t.medal_type
"""

UNMATCHED_COUNTRIES_SQL = f"""
WITH dim AS ({POPULATION_DIMENSION_SQL})
SELECT country, count(*) AS rows FROM medals m
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.country = m.country)
GROUP BY country
"""

UNMATCHED_MEDAL_ATHLETES_SQL = """
SELECT athlete_name, country, count(DISTINCT award_id) AS awards FROM medals m
WHERE NOT EXISTS (SELECT 1 FROM athletes a WHERE a.name = m.athlete_name AND a.country = m.country)
GROUP BY athlete_name, country
"""

JOIN_COUNT_AUDIT_SQL = """
SELECT (SELECT count(*) FROM medals) AS left_rows,
       (SELECT count(*) FROM athletes) AS right_rows,
       (SELECT count(*) FROM medals m LEFT JOIN athletes a ON m.country = a.country) AS joined_rows
"""

COUNTRY_COVERAGE_SQL = """
SELECT m.country, p.country_name AS matched_name, p.value AS population, m.row_count
FROM (SELECT country, count(*) AS row_count FROM medals GROUP BY country) m
LEFT JOIN (SELECT * FROM population WHERE year = 2018) p ON m.country = p.country_name
ORDER BY p.value ASC NULLS FIRST, m.country ASC NULLS FIRST
LIMIT 35
"""

NAMESAKE_ATHLETES_SQL = """
SELECT name, country, list_sort(list(DISTINCT athlete_id)) AS ids, count(DISTINCT athlete_id)::INTEGER AS n_ids
FROM athletes GROUP BY name, country HAVING count(DISTINCT athlete_id) >= 2
"""

ATTACH_LIST_BY_ORDER_SQL = """
WITH d AS (SELECT DISTINCT * FROM athletes),
n AS (SELECT athlete_id, name, row_number() OVER (ORDER BY athlete_id) AS i FROM d)
SELECT athlete_id, name,
       CASE i WHEN 1 THEN 'gold' WHEN 2 THEN 'silver' WHEN 3 THEN 'bronze' WHEN 4 THEN 'fourth' END AS item
FROM n
"""

DEDUPLICATED_MEDALS_SQL = "SELECT DISTINCT * FROM medals"
