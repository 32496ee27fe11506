"""Paralympic medalist table from nested athlete records and the result sheet.

Athlete records carry parallel ``event`` and ``rank`` lists; the result sheet
carries one row per placing with its medal label. The corrected table gives
every numeric place one medal label chosen by majority over the sheet, so a
few mislabelled sheet rows never multiply placings. The compatibility table
keeps the historical text-equality lookup with all observed labels.

The rank lookup has one row per distinct place or (rank, medal) pair, a
domain bounded by the number of places in an event, so Spark broadcasts it
and the placings are labelled without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.parsing import truncated_number, whole_number
from podium.operators.aggregates import numbered, value_counts
from podium.operators.cleaning import cast_columns
from podium.operators.nested import explode_positions, zip_longest, zip_shortest
from podium.plans.olympic import MEDALIST_COLUMNS
from podium.plans.population import (
    POPULATION_DIMENSION_SQL,
    POPULATION_YEAR,
    population_dimension,
    population_in_year,
)
from podium.tables import GamesTables
from podium.workspace import fresh_folder

MEDAL_CLASSES = ("Gold", "Silver", "Bronze")

# Sheet label meaning "no medal", besides null.
NO_MEDAL = "NA"


def _label(medal: F.Column) -> F.Column:
    """Medal label with the 'NA' sentinel and null both turned into null."""
    return F.when(medal.isNull() | (medal == F.lit(NO_MEDAL)), F.lit(None).cast("string")).otherwise(medal)


def rank_medal_lookup(results: DataFrame) -> DataFrame:
    """Observed (rank, medal) pairs of the sheet with their row counts, as written."""
    return results.groupBy("rank", "medal").agg(F.count(F.lit(1)).alias("rows"))


def rank_medal_resolved(results: DataFrame) -> DataFrame:
    """One medal label per numeric place, by majority over the sheet.

    'NA' and null count together as "no medal" (label null). Ties go to the
    alphabetically first label, "no medal" last. ``support`` counts the rows
    with the chosen label, ``rows`` all rows of the place. Two small
    aggregations: per (place, label), then per place.
    """
    rows = results.select(whole_number("rank").alias("place"), _label(F.col("medal")).alias("label"))
    per_label = (
        rows.where(F.col("place").isNotNull())
        .groupBy("place", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_label.groupBy("place").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("label").isNull().alias("none"), "label")).alias("_b"),
        F.sum("n").alias("rows"),
    )
    return best.select(
        "place",
        F.col("_b.label").alias("label"),
        (-F.col("_b.neg")).cast("bigint").alias("support"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def rank_label_conflicts(results: DataFrame) -> DataFrame:
    """Numeric places whose sheet rows carry two or more distinct labels."""
    rows = results.select(
        whole_number("rank").alias("place"),
        F.coalesce(_label(F.col("medal")), F.lit("none")).alias("label"),
    ).where(F.col("place").isNotNull())
    return (
        rows.groupBy("place")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("labels") >= 2)
    )


def medal_placings(records: DataFrame, results: DataFrame) -> DataFrame:
    """One row per placing that won a medal, with its record's fields.

    Exact repeated records count once (records sharing an entry_id are
    copies). Every rank element that reads as a whole number is a placing;
    its medal is the majority label of that place on the sheet, and only
    Gold, Silver and Bronze placings are kept.
    """
    labels = rank_medal_resolved(results).select("place", F.col("label").alias("medal"))
    labels = labels.where(F.col("medal").isin(*MEDAL_CLASSES))
    recs = records.select("entry_id", "age", "name", "sex", "sport", "team", "rank").distinct()
    placings = (
        recs.select("entry_id", "age", "name", "sex", "sport", "team", F.explode("rank").alias("_elem"))
        .withColumn("place", whole_number("_elem"))
        .where(F.col("place").isNotNull())
        .drop("_elem")
    )
    return placings.join(labels, "place")


def paralympic_medalists(records: DataFrame, results: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row per medal-winning placing, with age, gender, sport, team and population.

    Rows with a null among the seven output columns are dropped; identical
    output rows stay.
    """
    won = medal_placings(records, results)
    labelled = won.join(dimension, won["team"] == dimension["country"])
    out = labelled.select(
        F.col("name").alias("athlete"),
        whole_number("age").alias("age"),
        F.col("sex").alias("gender"),
        F.col("sport").alias("discipline"),
        "medal",
        F.col("team").alias("country"),
        F.col("population").cast("bigint").alias("population"),
    )
    return out.dropna(how="any", subset=list(MEDALIST_COLUMNS))


def paralympic_medalists_compat(
    records: DataFrame, results: DataFrame, population: DataFrame, year: int = POPULATION_YEAR
) -> DataFrame:
    """The historical Paralympic table: text lookup of every observed label.

    Each rank element joins every distinct (rank, medal) pair of the sheet
    with the same text; sentinel labels such as 'NA' stay, null medals go.
    Records with a null age, name, noc, sex, sport, team or event list are
    dropped, and so are teams without a population row of ``year`` (exact
    name, no aliases). Age is the numeric text truncated (null when not
    numeric, row kept) and population a 32-bit int. Repeats stay.
    """
    lookup = results.where(F.col("rank").isNotNull()).select(F.col("rank").alias("_rank"), "medal").distinct()
    recs = records.dropna(how="any", subset=["age", "name", "noc", "sex", "sport", "team", "event"])
    elems = recs.select("age", "name", "sex", "sport", "team", F.explode("rank").alias("_elem"))
    pop = population_in_year(population, year).select(F.col("country_name").alias("_pname"), "value")
    joined = (
        elems.join(lookup, elems["_elem"] == lookup["_rank"])
        .where(F.col("medal").isNotNull())
        .join(pop, F.col("team") == F.col("_pname"))
    )
    out = joined.select(
        F.col("name").alias("athlete"),
        truncated_number("age").alias("age"),
        F.col("sex").alias("gender"),
        F.col("sport").alias("discipline"),
        "medal",
        F.col("team").alias("country"),
        F.col("value").alias("population"),
    )
    return cast_columns(out, ["population"], "int")


def placings(records: DataFrame) -> DataFrame:
    """(entry_id, name, pos, event, place) while both lists have element pos."""
    return zip_shortest(records, "event", "rank", "event", "place", keep=["entry_id", "name"])


def para_placings_with_results(records: DataFrame, results: DataFrame) -> DataFrame:
    """Record placings matched to sheet rows by athlete, event and rank text."""
    pl = placings(records)
    sheet = results.select(
        F.col("name").alias("_n"), F.col("event").alias("_e"), F.col("rank").alias("_r"), "result_id", "medal"
    )
    cond = (pl["name"] == sheet["_n"]) & (pl["event"] == sheet["_e"]) & (pl["place"] == sheet["_r"])
    return pl.join(sheet, cond).select("entry_id", "name", "pos", "event", "place", "result_id", "medal")


def para_sheet_reconciliation(records: DataFrame, results: DataFrame) -> DataFrame:
    """Distinct (name, event, place) keys matched, only in records, only on the sheet.

    Both key sets meet in one aggregation (a bit per side) instead of a full
    outer join; keys with a null part never match and count on their side.
    """
    rec_keys = placings(records).select("name", "event", F.col("place").alias("key")).distinct()
    sheet_keys = results.select("name", "event", F.col("rank").alias("key")).distinct()
    tagged = rec_keys.withColumn("_side", F.lit(1)).unionByName(sheet_keys.withColumn("_side", F.lit(2)))
    complete = F.col("name").isNotNull() & F.col("event").isNotNull() & F.col("key").isNotNull()
    merged = (
        tagged.where(complete)
        .groupBy("name", "event", "key")
        .agg(F.bit_or("_side").alias("_s"))
        .unionByName(tagged.where(~complete).select("name", "event", "key", F.col("_side").alias("_s")))
    )
    totals = merged.agg(
        F.count_if(F.col("_s") == 3).alias("matched"),
        F.count_if(F.col("_s") == 1).alias("records_only"),
        F.count_if(F.col("_s") == 2).alias("sheet_only"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("status"), F.col(s).cast("bigint").alias("keys"))
                    for s in ("matched", "records_only", "sheet_only")
                ]
            )
        ).alias("_r")
    ).select("_r.status", "_r.keys")


def para_ranks_outer(records: DataFrame) -> DataFrame:
    """One row per rank element; null or empty lists give one row of nulls."""
    return explode_positions(records, "rank", "place", keep_empty=True, keep=["entry_id", "name"])


def para_events_inner(records: DataFrame) -> DataFrame:
    """One row per event element; null or empty lists give no row."""
    return explode_positions(records, "event", "event", keep_empty=False, keep=["entry_id", "name"])


def para_event_ranks(records: DataFrame) -> DataFrame:
    """Events and ranks paired by position, the shorter list padded with nulls."""
    return zip_longest(records, "event", "rank", "event", "place", keep=["entry_id", "name"])


def unmatched_para_teams(records: DataFrame, dimension: DataFrame) -> DataFrame:
    """Teams without a dimension row, with the records each loses."""
    counts = records.groupBy("team").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(dimension, counts["team"] == dimension["country"], "left_anti")


def rank_value_counts(results: DataFrame) -> DataFrame:
    """Rows per non-null rank text, most frequent first, with positions."""
    counts = value_counts(results, "rank")
    return numbered(counts, [F.desc("count"), F.asc("rank")]).select("rank", "count", "pos")


def medal_label_shares(results: DataFrame) -> DataFrame:
    """Each non-null medal label's share of the rows with a label.

    The total is a window over the per-label counts, a table with one row
    per distinct label.
    """
    counts = value_counts(results, "medal")
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("medal", "count", (F.col("count") / total).alias("share"))


def para_medal_table_by_code(results: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total per three-letter code, from the sheet's medal labels as written.

    Repeated sheet rows count once (rows sharing a result_id are copies);
    codes without any medal row are left out. ``place`` is 1 + the number
    of codes with a better (gold, silver, bronze) triple; its window runs
    over one row per code, a table bounded by the number of codes. Unlike
    the medalist table, no rank is read and no team name or population is
    needed, so comparing the two shows what the rank lookup and the name
    match change.
    """
    rows = (
        results.select("result_id", "noc", "medal")
        .distinct()
        .where(F.col("noc").isNotNull() & F.col("medal").isin(*MEDAL_CLASSES))
    )
    counts = rows.groupBy("noc").agg(
        *[F.count_if(F.col("medal") == F.lit(m)).alias(m.lower()) for m in MEDAL_CLASSES]
    )
    w = Window.orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return counts.select(
        "noc",
        F.col("gold").cast("bigint").alias("gold"),
        F.col("silver").cast("bigint").alias("silver"),
        F.col("bronze").cast("bigint").alias("bronze"),
        (F.col("gold") + F.col("silver") + F.col("bronze")).cast("bigint").alias("total"),
        F.rank().over(w).cast("int").alias("place"),
    )


def para_results_without_na(results: DataFrame) -> DataFrame:
    """Sheet rows with a real label: not null and not exactly 'NA'."""
    return results.where(F.col("medal").isNotNull() & (F.col("medal") != F.lit(NO_MEDAL)))


def age_quartiles_approx(results: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles per sport over ages that read as whole numbers.

    ``percentile_approx`` keeps a mergeable quantile sketch per sport, so a
    sport holding most rows costs one sketch, not one sorted list; with
    accuracy 10000 every quartile's rank error is at most n / 10000.
    """
    ages = results.select("sport", whole_number("age").alias("a")).where(F.col("a").isNotNull())
    q = F.percentile_approx("a", [0.25, 0.5, 0.75], accuracy)
    out = ages.groupBy("sport").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(
        "sport",
        "n",
        F.col("_q")[0].cast("int").alias("q25"),
        F.col("_q")[1].cast("int").alias("q50"),
        F.col("_q")[2].cast("int").alias("q75"),
    )


# ---------------------------------------------------------------------------
# Entry points over a season folder.


def _dimension(t: GamesTables) -> DataFrame:
    return population_dimension(t.population, t.country_aliases, t.population_extra)


def build_paralympic_medalists(spark: SparkSession, folder: str) -> DataFrame:
    """The corrected Paralympic medalist table of a season folder, as a lazy plan."""
    t = GamesTables(spark, folder)
    return paralympic_medalists(t.para_athletes, t.para_results, _dimension(t))


def run_paralympic_medalists(spark: SparkSession, folder: str) -> DataFrame:
    """Build the Paralympic medalist table, write it for the reports and the load, read it back."""
    out = fresh_folder(spark, "paralympic-medalists")
    build_paralympic_medalists(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def run_paralympic_medalists_compat(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return paralympic_medalists_compat(t.para_athletes, t.para_results, t.population)


def run_para_medal_table_by_code(spark: SparkSession, folder: str) -> DataFrame:
    return para_medal_table_by_code(GamesTables(spark, folder).para_results)


def run_rank_medal_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return rank_medal_lookup(GamesTables(spark, folder).para_results)


def run_rank_medal_resolved(spark: SparkSession, folder: str) -> DataFrame:
    return rank_medal_resolved(GamesTables(spark, folder).para_results)


def run_rank_label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return rank_label_conflicts(GamesTables(spark, folder).para_results)


def run_para_placings_with_results(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return para_placings_with_results(t.para_athletes, t.para_results)


def run_para_sheet_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return para_sheet_reconciliation(t.para_athletes, t.para_results)


def run_para_ranks_outer(spark: SparkSession, folder: str) -> DataFrame:
    return para_ranks_outer(GamesTables(spark, folder).para_athletes)


def run_para_events_inner(spark: SparkSession, folder: str) -> DataFrame:
    return para_events_inner(GamesTables(spark, folder).para_athletes)


def run_para_event_ranks(spark: SparkSession, folder: str) -> DataFrame:
    return para_event_ranks(GamesTables(spark, folder).para_athletes)


def run_unmatched_para_teams(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return unmatched_para_teams(t.para_athletes, _dimension(t))


def run_rank_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rank_value_counts(GamesTables(spark, folder).para_results)


def run_medal_label_shares(spark: SparkSession, folder: str) -> DataFrame:
    return medal_label_shares(GamesTables(spark, folder).para_results)


def run_para_results_without_na(spark: SparkSession, folder: str) -> DataFrame:
    return para_results_without_na(GamesTables(spark, folder).para_results)


def run_age_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return age_quartiles_approx(GamesTables(spark, folder).para_results)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

_PLACE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]+(\\.0+)?') "
    "THEN TRY_CAST(regexp_extract({c}, '^[0-9]+') AS INTEGER) END"
)

RESOLVED_RANK_MEDALS_SQL = f"""
WITH r AS (
  SELECT {_PLACE_SQL.format(c="rank")} AS place,
         CASE WHEN medal IS NULL OR medal = 'NA' THEN NULL ELSE medal END AS label
  FROM para_results),
c AS (SELECT place, label, count(*) AS n FROM r WHERE place IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY place ORDER BY n DESC, label ASC NULLS LAST) AS rn,
             sum(n) OVER (PARTITION BY place) AS total FROM c)
SELECT place, label, n::BIGINT AS support, total::BIGINT AS rows FROM o WHERE rn = 1
"""

MEDAL_PLACINGS_SQL = f"""
WITH lab AS (SELECT place, label AS medal FROM ({RESOLVED_RANK_MEDALS_SQL}) WHERE label IN ('Gold', 'Silver', 'Bronze')),
recs AS (SELECT DISTINCT * FROM para_athletes),
pl AS (SELECT entry_id, name, age, sex, sport, team, unnest(rank) AS elem FROM recs)
SELECT pl.entry_id, pl.name, {_PLACE_SQL.format(c="pl.age")} AS age, pl.sex, pl.sport, lab.medal, pl.team
FROM pl JOIN lab ON lab.place = {_PLACE_SQL.format(c="pl.elem")}
"""

PARALYMPIC_MEDALISTS_SQL = f"""
WITH dim AS ({POPULATION_DIMENSION_SQL}),
rows AS (
  SELECT p.name AS athlete, p.age, p.sex AS gender, p.sport AS discipline, p.medal, p.team AS country, dim.population
  FROM ({MEDAL_PLACINGS_SQL}) p JOIN dim ON dim.country = p.team)
SELECT * FROM rows
WHERE athlete IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND discipline IS NOT NULL
  AND medal IS NOT NULL AND country IS NOT NULL AND population IS NOT NULL
"""

PARALYMPIC_MEDALISTS_COMPAT_SQL = """
WITH lk AS (SELECT DISTINCT rank, medal FROM para_results WHERE rank IS NOT NULL),
recs AS (SELECT * FROM para_athletes
         WHERE age IS NOT NULL AND name IS NOT NULL AND noc IS NOT NULL AND sex IS NOT NULL
           AND sport IS NOT NULL AND team IS NOT NULL AND event IS NOT NULL),
pl AS (SELECT name, age, sex, sport, team, unnest(rank) AS elem FROM recs)
SELECT pl.name AS athlete, TRY_CAST(trunc(TRY_CAST(pl.age AS DOUBLE)) AS INTEGER) AS age,
       pl.sex AS gender, pl.sport AS discipline, lk.medal, pl.team AS country,
       TRY_CAST(p.value AS INTEGER) AS population
FROM pl JOIN lk ON pl.elem = lk.rank
JOIN population p ON p.country_name = pl.team AND p.year = 2018
WHERE lk.medal IS NOT NULL
"""

PARA_MEDAL_TABLE_BY_CODE_SQL = """
WITH r AS (SELECT DISTINCT result_id, noc, medal FROM para_results
           WHERE noc IS NOT NULL AND medal IN ('Gold', 'Silver', 'Bronze')),
c AS (SELECT noc, count(*) FILTER (WHERE medal = 'Gold') AS gold, count(*) FILTER (WHERE medal = 'Silver') AS silver,
             count(*) FILTER (WHERE medal = 'Bronze') AS bronze FROM r GROUP BY noc)
SELECT noc, gold::BIGINT AS gold, silver::BIGINT AS silver, bronze::BIGINT AS bronze,
       (gold + silver + bronze)::BIGINT AS total,
       rank() OVER (ORDER BY gold DESC, silver DESC, bronze DESC)::INTEGER AS place
FROM c
"""

RANK_MEDAL_LOOKUP_SQL = "SELECT rank, medal, count(*) AS rows FROM para_results GROUP BY rank, medal"

RANK_LABEL_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT {_PLACE_SQL.format(c="rank")} AS place,
         CASE WHEN medal IS NULL OR medal = 'NA' THEN 'none' ELSE medal END AS label
  FROM para_results)
SELECT place, list_sort(list(DISTINCT label)) AS labels, count(*) AS rows
FROM r WHERE place IS NOT NULL GROUP BY place HAVING count(DISTINCT label) >= 2
"""

_PLACINGS_UNNEST_SQL = """
SELECT entry_id, name, i AS pos, event[i] AS event, rank[i] AS place
FROM (SELECT entry_id, name, event, rank, unnest(range(1, least(len(event), len(rank)) + 1)) AS i
      FROM para_athletes WHERE event IS NOT NULL AND rank IS NOT NULL)
"""

PARA_PLACINGS_WITH_RESULTS_SQL = f"""
WITH pl AS ({_PLACINGS_UNNEST_SQL})
SELECT pl.entry_id, pl.name, pl.pos::INTEGER AS pos, pl.event, pl.place, r.result_id, r.medal
FROM pl JOIN para_results r ON pl.name = r.name AND pl.event = r.event AND pl.place = r.rank
"""

PARA_SHEET_RECONCILIATION_SQL = f"""
WITH pl AS (SELECT DISTINCT name, event, place AS k FROM ({_PLACINGS_UNNEST_SQL})),
sh AS (SELECT DISTINCT name, event, rank AS k FROM para_results),
m AS (SELECT count(*) AS n FROM pl JOIN sh ON pl.name = sh.name AND pl.event = sh.event AND pl.k = sh.k),
a AS (SELECT count(*) AS n FROM pl),
b AS (SELECT count(*) AS n FROM sh)
SELECT 'matched' AS status, m.n::BIGINT AS keys FROM m
UNION ALL SELECT 'records_only', (a.n - m.n)::BIGINT FROM a, m
UNION ALL SELECT 'sheet_only', (b.n - m.n)::BIGINT FROM b, m
"""

PARA_RANKS_OUTER_SQL = """
SELECT entry_id, name, CASE WHEN len(rank) > 0 THEN i END::INTEGER AS pos, CASE WHEN len(rank) > 0 THEN rank[i] END AS place
FROM (SELECT entry_id, name, rank,
             unnest(CASE WHEN rank IS NULL OR len(rank) = 0 THEN [1] ELSE range(1, len(rank) + 1) END) AS i
      FROM para_athletes)
"""

PARA_EVENTS_INNER_SQL = """
SELECT entry_id, name, i::INTEGER AS pos, event[i] AS event
FROM (SELECT entry_id, name, event, unnest(range(1, len(event) + 1)) AS i
      FROM para_athletes WHERE event IS NOT NULL)
"""

PARA_EVENT_RANKS_SQL = """
SELECT entry_id, name, i::INTEGER AS pos, ev[i] AS event, rk[i] AS place
FROM (SELECT entry_id, name, coalesce(event, []) AS ev, coalesce(rank, []) AS rk,
             unnest(range(1, greatest(len(coalesce(event, [])), len(coalesce(rank, []))) + 1)) AS i
      FROM para_athletes)
"""

UNMATCHED_PARA_TEAMS_SQL = f"""
WITH dim AS ({POPULATION_DIMENSION_SQL})
SELECT team, count(*) AS records FROM para_athletes a
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.country = a.team)
GROUP BY team
"""

RANK_VALUE_COUNTS_SQL = """
SELECT rank, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, rank ASC)::INTEGER AS pos
FROM para_results WHERE rank IS NOT NULL GROUP BY rank
"""

MEDAL_LABEL_SHARES_SQL = """
SELECT medal, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM para_results WHERE medal IS NOT NULL GROUP BY medal
"""

PARA_RESULTS_WITHOUT_NA_SQL = "SELECT * FROM para_results WHERE medal IS NOT NULL AND medal <> 'NA'"
