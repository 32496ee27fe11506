"""How much of a feed folder a stream takes at once when it has to catch up."""

from __future__ import annotations

from pyspark.sql import SparkSession


def files_per_batch(spark: SparkSession, feed_path: str, batches: int) -> int:
    """Files in a micro-batch, so that those the folder holds now come in at most ``batches``.

    Every task of a micro-batch reports on its state to Spark's driver, however few rows it got. So a longer backlog
    should come in larger batches, not in more of them.
    """
    return max(1, -(-len(spark.read.parquet(feed_path).inputFiles()) // batches))
