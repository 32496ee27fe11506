"""Live medal tally per country and medal type from the award feed.

Awards arrive as Parquet files in a feed folder, in publication order, and
may be re-delivered or published days after the medal date. The stream

1. counts each ``award_id`` once, however often it is delivered;
2. keeps a running count and latest publication time per (country, medal
   type) in the state store;
3. after each micro-batch upserts the changed tally rows into the tally
   table.

Awards may arrive in any order and at any distance in time, so every award id
is remembered. That state grows with the number of awards; it is spread over
the executors by id, and the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) keeps it on their disks. The final
table does not depend on batch boundaries or restarts: progress and state are
checkpointed, and a replayed batch writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podium.streaming.upsert import read_table, upsert_batch

# Columns of the award feed the tally needs.
AWARD_FEED_SCHEMA = T.StructType(
    [
        T.StructField("award_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("medal_type", T.StringType()),
        T.StructField("medal_date", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

TALLY_KEYS = ("country", "medal_type")


def medal_tally(awards: DataFrame) -> DataFrame:
    """Distinct awards and latest publication per (country, medal type).

    Works on a batch DataFrame as well as on a stream. Every repeated award id
    counts once, but a later stamp on a re-delivered award is the latest publication.
    """
    stamps = awards.select(*TALLY_KEYS, "published_at", F.lit(0).alias("_new"))
    unique = awards.dropDuplicates(["award_id"]).select(*TALLY_KEYS, "published_at", F.lit(1).alias("_new"))
    return stamps.unionByName(unique).groupBy(*TALLY_KEYS).agg(F.sum("_new").alias("awards"), F.max("published_at").alias("last_published"))


def start_live_medal_tally(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the tally stream over ``feed_path``, upserting into ``table_path``.

    With ``available_now`` the query processes everything present and
    stops; otherwise it keeps polling the feed folder.
    """
    feed = spark.readStream.schema(AWARD_FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table_path, TALLY_KEYS)

    writer = (
        medal_tally(feed)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_tally(spark: SparkSession, table_path: str) -> DataFrame:
    """The current tally table."""
    table = read_table(spark, table_path, TALLY_KEYS)
    if table is None:
        return spark.createDataFrame([], "country string, medal_type string, awards bigint, last_published timestamp")
    return table.select(*TALLY_KEYS, "awards", "last_published")


def run_live_medal_tally(
    spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str, files_per_batch: int = 1
) -> DataFrame:
    """Bring the tally table up to date with the feed folder and return it."""
    query = start_live_medal_tally(spark, feed_path, table_path, checkpoint_path, files_per_batch)
    query.awaitTermination()
    return read_tally(spark, table_path)
