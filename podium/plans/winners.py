"""Who won each Olympic award, and how successful each delegation was.

Every award links to its winner's profile. The link names the athlete even
where names are spelled differently or shared by several athletes; the name
decides only where there is no usable link.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.matching import similar_texts
from podium.plans.paralympic import MEDAL_PLACINGS_SQL, medal_placings
from podium.tables import GamesTables
from podium.workspace import fresh_folder


def comparable_name(name: str) -> Column:
    """A name in lower case, without outer spaces and with single spaces between words."""
    return F.lower(F.regexp_replace(F.trim(F.col(name)), " +", " "))


def with_athlete(awards: DataFrame, athletes: DataFrame) -> DataFrame:
    """``awards``, a table or a stream, with the roster athlete of each (``athlete_id``) and what found them (``matched_by``).

    ``link``: the profile link holds the id of a roster athlete. ``name``: one
    athlete of the award's country has the winner's name. ``ambiguous``: several have,
    so none is chosen. ``none``: no one has. Both lookups have one row per
    key, so no award is doubled, and namesakes are told by the smallest and largest id.
    """
    linked = F.regexp_extract("athlete_link", "/detail/([0-9]+)", 1).try_cast("bigint")
    ids = athletes.select(F.col("athlete_id").alias("_id")).distinct()
    names = athletes.groupBy("country", comparable_name("name").alias("_name")).agg(F.min("athlete_id").alias("_first"), F.max("athlete_id").alias("_last"))
    if awards.isStreaming:
        # Streams are planned by the size of the compressed files, so without the hint the whole roster may go to every executor, in each batch anew.
        ids, names = ids.hint("merge"), names.hint("merge")
    found = awards.withColumn("_linked", linked).join(ids, F.col("_linked") == F.col("_id"), "left")
    found = found.withColumn("_name", comparable_name("athlete_name")).join(names, ["country", "_name"], "left")
    matched_by = (
        F.when(F.col("_id").isNotNull(), "link")
        .when(F.col("_first") == F.col("_last"), "name")
        .when(F.col("_first").isNotNull(), "ambiguous")
        .otherwise("none")
    )
    own = F.coalesce("_id", F.when(F.col("_first") == F.col("_last"), F.col("_first")))
    return found.select(*awards.columns, own.alias("athlete_id"), matched_by.alias("matched_by"))


def award_athlete_links(medals: DataFrame, athletes: DataFrame) -> DataFrame:
    """The roster athlete of each distinct award, as :func:`with_athlete` finds them."""
    awards = medals.select("award_id", "country", "athlete_name", "athlete_link").distinct()
    return with_athlete(awards, athletes).select("award_id", "athlete_id", "matched_by")


def award_likely_athletes(medals: DataFrame, athletes: DataFrame, least: float = 0.5) -> DataFrame:
    """Roster athletes whose names are like those of winners that the roster lacks.

    One row for each award without an athlete and each athlete, of any country, whose name shares at least ``least`` of its runs
    of three characters with the winner's. ``same_country`` tells the likelier ones.

    Names and rows of the awards without an athlete are needed in several places, so these awards are found once and written.
    """
    awards = medals.select("award_id", "country", "athlete_name", "athlete_link").distinct()
    awards = with_athlete(awards, athletes).where("matched_by = 'none'").select("award_id", "country", comparable_name("athlete_name").alias("text"))
    path = fresh_folder(awards.sparkSession, "awards-without-athlete")
    awards.write.parquet(path)
    awards = awards.sparkSession.read.schema(awards.schema).parquet(path)
    roster = athletes.select("athlete_id", F.col("country").alias("_country"), comparable_name("name").alias("other")).distinct()
    alike = similar_texts(awards.select("text"), roster.select("other"), least)
    # Written tables are planned by the size of the compressed files, so without the hint large ones may go to every executor.
    found = awards.hint("merge").join(alike, "text").join(roster, "other")
    return found.select("award_id", "athlete_id", "similarity", F.col("country").eqNullSafe(F.col("_country")).alias("same_country"))


def delegation_success(medals: DataFrame, athletes: DataFrame, records: DataFrame, results: DataFrame) -> DataFrame:
    """Athletes per competition, country and gender, and how many of them won a medal.

    An athlete counts once, however many medals they won. Delegations without
    a medal have 0 medalists. Neither age nor population is needed.
    """
    olympic = athletes.select(F.lit("olympic").alias("competition"), F.col("athlete_id").alias("id"), "country", "gender")
    paralympic = records.select(F.lit("paralympic").alias("competition"), F.col("entry_id").alias("id"), F.col("team").alias("country"), F.col("sex").alias("gender"))
    winners = award_athlete_links(medals, athletes).where("athlete_id is not null").select(F.lit("olympic").alias("competition"), F.col("athlete_id").alias("id"))
    winners = winners.unionByName(medal_placings(records, results).select(F.lit("paralympic").alias("competition"), F.col("entry_id").alias("id")))
    team = olympic.unionByName(paralympic).distinct()
    marked = team.join(winners.distinct().withColumn("won", F.lit(True)), ["competition", "id"], "left")
    counts = marked.groupBy("competition", "country", "gender").agg(F.count("*").alias("athletes"), F.count("won").alias("medalists"))
    return counts.withColumn("share", F.col("medalists") / F.col("athletes"))


def run_award_athlete_links(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return award_athlete_links(t.medals, t.athletes)


def run_award_likely_athletes(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return award_likely_athletes(t.medals, t.athletes)


def run_delegation_success(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return delegation_success(t.medals, t.athletes, t.para_athletes, t.para_results)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

_NAME_SQL = "lower(regexp_replace(trim({c}), ' +', ' ', 'g'))"

AWARD_ATHLETE_LINKS_SQL = f"""
WITH a AS (SELECT DISTINCT award_id, country, {_NAME_SQL.format(c="athlete_name")} AS name,
                  TRY_CAST(regexp_extract(athlete_link, '/detail/([0-9]+)', 1) AS BIGINT) AS linked FROM medals),
r AS (SELECT DISTINCT athlete_id, country, {_NAME_SQL.format(c="name")} AS name FROM athletes),
f AS (SELECT award_id, (SELECT any_value(athlete_id) FROM r WHERE r.athlete_id = a.linked) AS by_link,
             (SELECT list(DISTINCT athlete_id) FROM r WHERE r.name = a.name AND r.country = a.country) AS by_name FROM a)
SELECT award_id, CASE WHEN by_link IS NOT NULL THEN by_link WHEN len(by_name) = 1 THEN by_name[1] END AS athlete_id,
  CASE WHEN by_link IS NOT NULL THEN 'link' WHEN len(by_name) = 1 THEN 'name' WHEN len(by_name) > 1 THEN 'ambiguous' ELSE 'none' END AS matched_by
FROM f
"""

_PIECES_SQL = "list_distinct(list_transform(range(1, length({c}) - 1), lambda i: substr({c}, i, 3)))"

AWARD_LIKELY_ATHLETES_SQL = f"""
WITH a AS (
  SELECT DISTINCT award_id, country, {_PIECES_SQL.format(c=_NAME_SQL.format(c="athlete_name"))} AS pieces FROM medals
  WHERE award_id IN (SELECT award_id FROM ({AWARD_ATHLETE_LINKS_SQL}) WHERE matched_by = 'none')),
r AS (SELECT DISTINCT athlete_id, country, {_PIECES_SQL.format(c=_NAME_SQL.format(c="name"))} AS pieces FROM athletes),
p AS (SELECT award_id, athlete_id, len(list_intersect(a.pieces, r.pieces)) AS n, len(a.pieces) + len(r.pieces) - n AS m, a.country = r.country AS same_country FROM a, r)
SELECT award_id, athlete_id, n / m AS similarity, same_country FROM p WHERE n > 0 AND n / m >= 0.5
"""

DELEGATION_SUCCESS_SQL = f"""
WITH t AS (
  SELECT DISTINCT 'olympic' AS competition, country, gender, athlete_id AS id,
         athlete_id IN (SELECT athlete_id FROM ({AWARD_ATHLETE_LINKS_SQL}) WHERE athlete_id IS NOT NULL) AS won FROM athletes
  UNION ALL
  SELECT DISTINCT 'paralympic', team, sex, entry_id, entry_id IN (SELECT entry_id FROM ({MEDAL_PLACINGS_SQL})) FROM para_athletes)
SELECT competition, country, gender, count(*) AS athletes, count(*) FILTER (WHERE won) AS medalists,
       count(*) FILTER (WHERE won) / count(*) AS share
FROM t GROUP BY competition, country, gender
"""
