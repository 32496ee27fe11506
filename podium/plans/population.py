"""Population dimension and country-name reconciliation.

The population file spells countries its own way ('X, Rep.', 'X, The', no
accents, long forms) and mixes in regional and income aggregates. These plans
respell it to the games spelling through alias pairs, add rows for teams the
file lacks, and audit the alias pairs against the data.

All inputs here are country-level dimensions: their size follows the number
of countries and years, not the number of athletes or medals, so every join
against them is planned by Spark as a broadcast hash join once AQE measures
them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.aggregates import summary_statistics
from podium.operators.cleaning import clean_alias_pairs, respell
from podium.operators.matching import join_as_of
from podium.tables import GamesTables

# Census year whose population is attached to the medalist tables.
POPULATION_YEAR = 2018


def population_in_year(population: DataFrame, year: int = POPULATION_YEAR) -> DataFrame:
    """Population rows of one year (the filter reaches the Parquet scan)."""
    return population.where(F.col("year") == F.lit(year))


def population_series(population: DataFrame, aliases: DataFrame, extra: DataFrame) -> DataFrame:
    """One (country, year, population) row per country and year, games spelling.

    Names are respelled once through the cleaned alias pairs. Rows from
    ``extra`` are respelled the same way and count only for the years in which
    the base rows lack the country. When two rows end on the same country the larger
    value is kept; aggregates stay and null values are dropped.

    Base and extra rows are tagged and resolved in one aggregation per
    country and year: the largest base value if there is one, else the
    largest extra value. One shuffle, and the base rows are read once.
    """
    pairs = clean_alias_pairs(aliases)
    sides = [
        respell(rows.where(F.col("value").isNotNull()).select("country_name", "year", "value"), "country_name", pairs).withColumn("_extra", F.lit(added))
        for rows, added in ((population, False), (extra, True))
    ]
    value = F.coalesce(F.max(F.when(~F.col("_extra"), F.col("value"))), F.max(F.when(F.col("_extra"), F.col("value"))))
    return sides[0].unionByName(sides[1]).groupBy(F.col("country_name").alias("country"), "year").agg(value.cast("bigint").alias("population"))


def population_dimension(
    population: DataFrame,
    aliases: DataFrame,
    extra: DataFrame,
    year: int = POPULATION_YEAR,
) -> DataFrame:
    """One (country, population) row per country: the population series in ``year``."""
    series = population_series(population_in_year(population, year), aliases, population_in_year(extra, year))
    return series.select("country", "population")


def medal_population_as_of(medals: DataFrame, series: DataFrame) -> DataFrame:
    """The population of each distinct award's country in the latest year up to the award's own.

    Award years are the first four digits of ``medal_date``. ``population_year`` says which year the figure
    is of; both are null where the series has none so early, or where the award has no year.
    """
    year = F.regexp_extract("medal_date", "^[0-9]{4}", 0).try_cast("int")
    awards = medals.select("award_id", "country", year.alias("year")).distinct()
    known = series.withColumn("population_year", F.col("year"))
    return join_as_of(awards, known, "country", "year", ["population_year", "population"]).select("award_id", "country", "population_year", "population")


def recode_country_names(population: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every population row with its name respelled once to the games spelling."""
    pairs = clean_alias_pairs(aliases)
    out = respell(population, "country_name", pairs, keep_original="original_name")
    return out.select("original_name", "country_name", "country_code", "year", "value")


def alias_audit(
    aliases: DataFrame, population: DataFrame, medals: DataFrame, para_athletes: DataFrame
) -> DataFrame:
    """Check each cleaned alias pair against the names found in the data.

    ``variant_found``: the variant is a population name. ``canonical_found``:
    the canonical is a team name (medal countries and Paralympic teams).
    ``reversed``: the variant is a team name and the canonical a population
    name, while the variant is not a population name - the pair points the
    wrong way.
    """
    pairs = clean_alias_pairs(aliases).select("variant", "canonical")
    pop_names = population.select(F.col("country_name").alias("_name")).distinct()
    teams = (
        medals.select(F.col("country").alias("_name"))
        .unionByName(para_athletes.select(F.col("team").alias("_name")))
        .distinct()
    )

    def flag(df: DataFrame, column: str, names: DataFrame, flag_name: str) -> DataFrame:
        marked = names.withColumn(flag_name, F.lit(True)).withColumnRenamed("_name", "_k_" + flag_name)
        return (
            df.join(marked, df[column] == marked["_k_" + flag_name], "left")
            .drop("_k_" + flag_name)
            .withColumn(flag_name, F.coalesce(flag_name, F.lit(False)))
        )

    out = flag(pairs, "variant", pop_names, "variant_found")
    out = flag(out, "canonical", teams, "canonical_found")
    out = flag(out, "variant", teams, "_variant_team")
    out = flag(out, "canonical", pop_names, "_canonical_pop")
    return out.select(
        "variant",
        "canonical",
        "variant_found",
        "canonical_found",
        (F.col("_variant_team") & F.col("_canonical_pop") & ~F.col("variant_found")).alias("reversed"),
    )


def countries_only(
    population: DataFrame, aggregate_names: Iterable[str], year: int = POPULATION_YEAR
) -> DataFrame:
    """Population rows of ``year`` whose name is none of ``aggregate_names`` (exact text).

    Population files mix in World and regional and income groups, under names of
    their own, so the caller says which names are no countries.
    """
    names = list(aggregate_names)
    rows = population_in_year(population, year)
    return rows.where(~F.col("country_name").isin(names)).select("country_name", "country_code", "value")


def population_summary(population: DataFrame, year: int = POPULATION_YEAR) -> DataFrame:
    """Count, mean, deviation, minimum, quartiles and maximum of one year's values."""
    rows = population_in_year(population, year).select("value")
    stats = summary_statistics(rows, [], "value")
    # An empty input still gives its one summary row.
    return stats


# Text normalisation used to match spellings of one country: lower case,
# accents folded, quotes and punctuation dropped, the ', The' / ', Rep.'
# style suffixes removed.
_ACCENTED = "áàâäãåéèêëíìîïóòôöõúùûüçñýÁÀÂÄÃÅÉÈÊËÍÌÎÏÓÒÔÖÕÚÙÛÜÇÑÝ"
_PLAIN = "aaaaaaeeeeiiiiooooouuuucnyAAAAAAEEEEIIIIOOOOOUUUUCNY"


def _name_key(c: F.Column) -> F.Column:
    folded = F.lower(F.translate(c, _ACCENTED, _PLAIN))
    folded = F.regexp_replace(folded, r",\s*(the|rep\.?)\s*$", "")
    folded = F.regexp_replace(folded, r"\b(the|republic of|rep\.?|islamic|federation)\b", " ")
    folded = F.regexp_replace(folded, r"[^a-z0-9]+", " ")
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def country_name_reconciliation(
    population: DataFrame,
    medals: DataFrame,
    para_athletes: DataFrame,
    aliases: DataFrame,
    year: int = POPULATION_YEAR,
) -> DataFrame:
    """Propose alias pairs for teams that find no population row.

    A team spelling is unresolved when neither it nor its respelling through
    the existing alias pairs names a population row of ``year``. Candidates
    come from two equi-joins, never from comparing all pairs of names:

    * ``code``: the Olympic medal feed carries a three-letter country code
      per team, and the population file carries one per name; the same code
      on both sides is strong evidence of the same country.
    * ``name``: both spellings reduce to the same normalised key (accents
      folded, case and punctuation ignored, 'The' / 'Rep.' style words
      dropped).

    One row per unresolved team and candidate spelling: variant (population
    spelling), canonical (team spelling), evidence ('code', 'name' or
    'code+name'), already_paired (the variant is already a cleaned alias,
    pointing elsewhere), and team_rows (medal and Paralympic rows of the
    team, to rank the work by impact).
    """
    pairs = clean_alias_pairs(aliases)
    pop = population_in_year(population, year).select("country_name", "country_code").distinct()
    pop_spelled = respell(pop, "country_name", pairs, keep_original="variant")
    resolved = pop_spelled.select(F.col("country_name").alias("team")).distinct()

    team_rows = (
        medals.select(F.col("country").alias("team"))
        .unionByName(para_athletes.select("team"))
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.count(F.lit(1)).alias("team_rows"))
    )
    unresolved = team_rows.join(resolved, "team", "left_anti")
    team_codes = (
        medals.where(F.col("country_code").isNotNull())
        .select(F.col("country").alias("team"), F.col("country_code").alias("code"))
        .distinct()
    )
    by_code = (
        unresolved.join(team_codes, "team")
        .join(pop.select(F.col("country_name").alias("variant"), F.col("country_code").alias("code")), "code")
        .select("team", "variant", F.lit("code").alias("evidence"))
    )
    by_name = (
        unresolved.withColumn("_key", _name_key(F.col("team")))
        .join(pop.select(F.col("country_name").alias("variant"), _name_key(F.col("country_name")).alias("_key")), "_key")
        .select("team", "variant", F.lit("name").alias("evidence"))
    )
    candidates = (
        by_code.unionByName(by_name)
        .groupBy("team", "variant")
        .agg(F.array_join(F.array_sort(F.collect_set("evidence")), "+").alias("evidence"))
    )
    paired = pairs.select(F.col("variant"), F.lit(True).alias("already_paired"))
    return (
        candidates.join(team_rows, "team")
        .join(paired, "variant", "left")
        .select(
            "variant",
            F.col("team").alias("canonical"),
            "evidence",
            F.coalesce("already_paired", F.lit(False)).alias("already_paired"),
            "team_rows",
        )
    )


# ---------------------------------------------------------------------------
# Entry points over a season folder.


def run_population_dimension(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return population_dimension(t.population, t.country_aliases, t.population_extra)


def run_medal_population_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return medal_population_as_of(t.medals, population_series(t.population, t.country_aliases, t.population_extra))


def run_recode_country_names(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return recode_country_names(t.population, t.country_aliases)


def run_strip_country_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return clean_alias_pairs(GamesTables(spark, folder).country_aliases)


def run_alias_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return alias_audit(t.country_aliases, t.population, t.medals, t.para_athletes)


def run_population_summary(spark: SparkSession, folder: str) -> DataFrame:
    return population_summary(GamesTables(spark, folder).population)


def run_country_name_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return country_name_reconciliation(t.population, t.medals, t.para_athletes, t.country_aliases)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

CLEAN_ALIAS_PAIRS_SQL = r"""
SELECT variant, min(canonical) AS canonical, count(*) AS pairs
FROM (
  SELECT regexp_replace(regexp_replace(variant, '"', '', 'g'), '^[ \t]+|[ \t]+$', '', 'g') AS variant,
         regexp_replace(regexp_replace(canonical, '"', '', 'g'), '^[ \t]+|[ \t]+$', '', 'g') AS canonical
  FROM country_aliases
) WHERE variant IS NOT NULL AND variant <> '' AND canonical IS NOT NULL AND canonical <> ''
GROUP BY variant
"""

POPULATION_DIMENSION_SQL = rf"""
WITH pairs AS ({CLEAN_ALIAS_PAIRS_SQL}),
base AS (
  SELECT coalesce(p.canonical, b.country_name) AS country, b.value
  FROM population b LEFT JOIN pairs p ON b.country_name = p.variant
  WHERE b.year = 2018 AND b.value IS NOT NULL),
extra AS (
  SELECT coalesce(p.canonical, e.country_name) AS country, e.value
  FROM population_extra e LEFT JOIN pairs p ON e.country_name = p.variant
  WHERE e.year = 2018 AND e.value IS NOT NULL)
SELECT country, max(value) AS population FROM (
  SELECT * FROM base
  UNION ALL
  SELECT * FROM extra x WHERE NOT EXISTS (SELECT 1 FROM base b WHERE b.country = x.country)
) GROUP BY country
"""

MEDAL_POPULATION_AS_OF_SQL = rf"""
WITH pairs AS ({CLEAN_ALIAS_PAIRS_SQL}),
rows AS (
  SELECT coalesce(p.canonical, country_name) AS country, year, value, extra
  FROM (SELECT country_name, year, value, false AS extra FROM population UNION ALL SELECT country_name, year, value, true FROM population_extra)
  LEFT JOIN pairs p ON country_name = p.variant WHERE value IS NOT NULL),
series AS (
  SELECT country, year, coalesce(max(value) FILTER (WHERE NOT extra), max(value)) AS population FROM rows GROUP BY country, year),
awards AS (SELECT DISTINCT award_id, country, TRY_CAST(regexp_extract(medal_date, '^[0-9]{{4}}') AS INTEGER) AS year FROM medals)
SELECT award_id, a.country, max(s.year) AS population_year, max_by(s.population, s.year) AS population
FROM awards a LEFT JOIN series s ON s.country = a.country AND s.year <= a.year
GROUP BY award_id, a.country
"""

RECODED_COUNTRY_NAMES_SQL = rf"""
WITH pairs AS ({CLEAN_ALIAS_PAIRS_SQL})
SELECT b.country_name AS original_name, coalesce(p.canonical, b.country_name) AS country_name,
       b.country_code, b.year, b.value
FROM population b LEFT JOIN pairs p ON b.country_name = p.variant
"""

ALIAS_AUDIT_SQL = rf"""
WITH pairs AS ({CLEAN_ALIAS_PAIRS_SQL}),
pop AS (SELECT DISTINCT country_name AS name FROM population),
teams AS (SELECT country AS name FROM medals UNION SELECT team FROM para_athletes)
SELECT variant, canonical,
       variant IN (SELECT name FROM pop WHERE name IS NOT NULL) AS variant_found,
       canonical IN (SELECT name FROM teams WHERE name IS NOT NULL) AS canonical_found,
       variant IN (SELECT name FROM teams WHERE name IS NOT NULL)
         AND canonical IN (SELECT name FROM pop WHERE name IS NOT NULL)
         AND NOT variant IN (SELECT name FROM pop WHERE name IS NOT NULL) AS reversed
FROM pairs
"""

POPULATION_SUMMARY_SQL = """
SELECT count(*) AS n, avg(value::DOUBLE) AS mean, stddev_samp(value::DOUBLE) AS std,
       min(value)::DOUBLE AS min,
       quantile_cont(value::DOUBLE, 0.25) AS q25, quantile_cont(value::DOUBLE, 0.5) AS q50,
       quantile_cont(value::DOUBLE, 0.75) AS q75, max(value)::DOUBLE AS max
FROM population WHERE year = 2018 AND value IS NOT NULL
"""
