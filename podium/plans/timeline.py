"""When medals were won and when the feed published them.

The medal feed dates each award (``medal_date``, a day written as
``YYYY-MM-DD 00:00:00.0``) and stamps its publication (``published_at``).
The timeline counts the awards of each day of the games and their running
total per medal type; the lateness report measures, per country, how many
awards were published a day or more after they were won, the delay that
forces the live tally to accept late rows instead of closing a day.

Both are one aggregation keyed by a small domain (days and medal types, or
countries) over distinct awards. The running total is a window over the
per-day table, which has one row per day and type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.tables import GamesTables


def _medal_day(medal_date: str = "medal_date") -> F.Column:
    """The award's day: the leading ``YYYY-MM-DD`` of its date text, null when unreadable."""
    return F.try_to_date(F.substring(F.col(medal_date), 1, 10), "yyyy-MM-dd")


def _awards(medals: DataFrame) -> DataFrame:
    """One row per award id: rows sharing an award id are copies, so a hash distinct removes them."""
    return medals.select("award_id", "country", "medal_type", "medal_date", "published_at").distinct()


def medals_by_day(medals: DataFrame) -> DataFrame:
    """Distinct awards per medal day and medal type, with the running total per type.

    Awards whose date cannot be read are left out. ``running`` counts the
    awards of that type on this day and every earlier day.
    """
    per_day = (
        _awards(medals)
        .select(_medal_day().alias("day"), "medal_type")
        .where(F.col("day").isNotNull() & F.col("medal_type").isNotNull())
        .groupBy("day", "medal_type")
        .agg(F.count(F.lit(1)).alias("awards"))
    )
    so_far = Window.partitionBy("medal_type").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "day",
        "medal_type",
        "awards",
        F.sum("awards").over(so_far).cast("bigint").alias("running"),
    )


def _utc_day(column: str) -> Column:
    """The day of a point in time in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86_400).cast("int"))


def late_award_report(medals: DataFrame, late_days: int = 1) -> DataFrame:
    """Per country: distinct awards, those published ``late_days`` or more days after the medal day, and the longest delay.

    The delay of an award is the number of calendar days (UTC) from its
    medal day to the day it was published. Awards with an unreadable date
    or no publication time count as awards but not as late, and do not set
    the longest delay.
    """
    awards = _awards(medals).where(F.col("country").isNotNull())
    delay = F.datediff(_utc_day("published_at"), _medal_day())
    return (
        awards.select("country", delay.alias("_delay"))
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("awards"),
            F.count_if(F.col("_delay") >= F.lit(late_days)).alias("late_awards"),
            F.max("_delay").alias("max_delay_days"),
        )
        .select(
            "country",
            F.col("awards").cast("bigint").alias("awards"),
            F.col("late_awards").cast("bigint").alias("late_awards"),
            F.col("max_delay_days").cast("int").alias("max_delay_days"),
        )
    )


# ---------------------------------------------------------------------------
# Entry points over a season folder.


def run_medals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return medals_by_day(GamesTables(spark, folder).medals)


def run_late_award_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_award_report(GamesTables(spark, folder).medals)


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

_DAY_SQL = "TRY_STRPTIME(substr(medal_date, 1, 10), '%Y-%m-%d')::DATE"

MEDALS_BY_DAY_SQL = f"""
WITH awards AS (SELECT DISTINCT award_id, medal_type, medal_date FROM medals),
per_day AS (
  SELECT {_DAY_SQL} AS day, medal_type, count(*) AS awards FROM awards
  WHERE {_DAY_SQL} IS NOT NULL AND medal_type IS NOT NULL
  GROUP BY ALL)
SELECT day, medal_type, awards,
       sum(awards) OVER (PARTITION BY medal_type ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT
         AS running
FROM per_day
"""

LATE_AWARD_REPORT_SQL = f"""
WITH awards AS (SELECT DISTINCT award_id, country, medal_date, published_at FROM medals WHERE country IS NOT NULL),
d AS (SELECT country, date_diff('day', {_DAY_SQL}, CAST(published_at AS DATE)) AS delay FROM awards)
SELECT country, count(*)::BIGINT AS awards, count(*) FILTER (WHERE delay >= 1)::BIGINT AS late_awards,
       max(delay)::INTEGER AS max_delay_days
FROM d GROUP BY country
"""
