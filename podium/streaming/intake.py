"""Takes in the award feed: sound awards are passed on, the others are quarantined with the checks they failed.

Awards arrive as Parquet files in a feed folder. Each award counts once, however often it is delivered. Both
tables are written by one file sink, whose log makes every row appear exactly once, whatever stops the job; the folder ``accepted=true`` holds the awards
that passed and ``accepted=false`` the quarantine. All award ids are remembered, in state spread over the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.operators.quality import check_rules
from podium.plans.olympic import MEDAL_TYPES
from podium.plans.winners import with_athlete

AWARD_COLUMNS = "award_id long, medal_type string, medal_code int, medal_date string, athlete_name string, athlete_link string, country string, published_at timestamp"
DAY_MICROS = 86_400_000_000


def award_rules() -> list[tuple[str, Column]]:
    """Failure conditions of an award that has been matched with the roster (``athlete_id``)."""
    place = F.coalesce(F.array_position(F.array(*map(F.lit, MEDAL_TYPES)), F.col("medal_type")), F.lit(0))
    text = F.substring("medal_date", 1, 10)
    day = F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return [
        ("medal_type", place == 0),
        ("medal_code", (place == 0) | ~F.coalesce(place == F.col("medal_code"), F.lit(False))),
        ("medal_date", day.isNull()),
        ("published_at", F.unix_micros("published_at") < F.unix_date(day) * F.lit(DAY_MICROS)),
        ("athlete", F.col("athlete_id").isNull()),
    ]


def checked_awards(awards: DataFrame, athletes: DataFrame) -> DataFrame:
    """Each award of a table or a stream once, with its roster athlete, its ``failed`` checks and whether it is ``accepted``."""
    matched = with_athlete(awards.dropDuplicates(["award_id"]), athletes)
    return check_rules(matched, award_rules()).withColumnRenamed("valid", "accepted")


def start_award_intake(spark: SparkSession, feed_path: str, athletes: DataFrame, table_path: str, checkpoint_path: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start checking the awards of ``feed_path`` into ``table_path``; the roster is read anew for each batch.

    With ``available_now`` the query takes in everything present and stops; otherwise it keeps polling the feed folder.
    """
    feed = spark.readStream.schema(AWARD_COLUMNS).option("maxFilesPerTrigger", files_per_batch).parquet(feed_path)
    writer = checked_awards(feed, athletes).writeStream.format("parquet").outputMode("append").partitionBy("accepted")
    writer = writer.option("checkpointLocation", checkpoint_path)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start(table_path)


def run_award_intake(spark: SparkSession, feed_path: str, athletes: DataFrame, table_path: str, checkpoint_path: str, files_per_batch: int = 1) -> DataFrame:
    """Take in what the feed folder holds and return every award so far with its failed checks."""
    start_award_intake(spark, feed_path, athletes, table_path, checkpoint_path, files_per_batch).awaitTermination()
    return spark.read.parquet(table_path).select("award_id", "failed", F.col("accepted").cast("boolean"))
