"""Deduplicating merge of newly loaded medalist documents.

Documents arrive as Parquet files in a feed folder, in load order. The
stream keeps, per (collection, body), the earliest-loaded document (ties:
smallest doc_id) and the number of distinct documents seen, and upserts the
changed keys into the target table after each micro-batch. A document id
seen twice counts once, so re-delivered files and re-runs over the same
documents leave the target unchanged. All seen ids
are remembered, in state spread over the executors; see the tally on keeping it
on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podium.streaming.upsert import read_table, upsert_batch

DOCUMENT_FEED_SCHEMA = T.StructType(
    [
        T.StructField("doc_id", T.StringType()),
        T.StructField("collection", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MERGE_KEYS = ("collection", "body")

def deduplicated_documents(docs: DataFrame) -> DataFrame:
    """One row per (collection, body): earliest document and number of copies.

    Works on a batch DataFrame as well as on a stream.
    """
    unique = docs.dropDuplicates(["doc_id"])
    merged = unique.groupBy(*MERGE_KEYS).agg(
        F.min(F.struct("loaded_at", "doc_id")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return merged.select(
        *MERGE_KEYS,
        F.col("_first.doc_id").alias("doc_id"),
        F.col("_first.loaded_at").alias("loaded_at"),
        "copies",
    )


def start_docs_dedup_merge(
    spark: SparkSession,
    feed_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the merge stream over ``feed_path``, upserting into ``table_path``."""
    feed = spark.readStream.schema(DOCUMENT_FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(feed_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table_path, MERGE_KEYS)

    writer = (
        deduplicated_documents(feed)
        .writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_merged(spark: SparkSession, table_path: str) -> DataFrame:
    """The current deduplicated document table."""
    table = read_table(spark, table_path, MERGE_KEYS)
    if table is None:
        return spark.createDataFrame(
            [], "collection string, body string, doc_id string, loaded_at timestamp, copies bigint"
        )
    return table.select(*MERGE_KEYS, "doc_id", "loaded_at", "copies")


def run_docs_dedup_merge(
    spark: SparkSession, feed_path: str, table_path: str, checkpoint_path: str, files_per_batch: int = 1
) -> DataFrame:
    """Bring the deduplicated table up to date with the feed folder and return it."""
    query = start_docs_dedup_merge(spark, feed_path, table_path, checkpoint_path, files_per_batch)
    query.awaitTermination()
    return read_merged(spark, table_path)
