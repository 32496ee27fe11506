"""Tables with one row per key that streams keep current, for ``foreachBatch`` sinks.

A micro-batch appends its changed rows, stamped with the batch's number, and
the table is read as the latest row of each key. The stream's checkpoint keeps these
numbers rising, whatever the clocks of the machines say; a stream that starts anew comes after all before it. Nothing
is ever rewritten or deleted: a small batch costs what its own rows cost, a replayed one adds the same
rows again, and a stop at any point loses nothing.

Changes lie in a folder for every hundred batches. At the end of each, the latest rows
are written together as a version, and reading takes the last complete version and the folders after it. So the files
to read don't grow with the age of the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
BATCHES_PER_VERSION = 100
# A stamp is the number of a stream's start, times this, and the number of its batch.
START = 1 << 40


def _names(spark: SparkSession, path: str) -> list[str]:
    """What a folder holds; nothing if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in store.listStatus(folder)] if store.exists(folder) else []


def read_table(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The latest row of each key, or None when nothing was written yet."""
    # A version is named after the first folder of changes that it lacks, and by what was writing it.
    names = sorted(_names(spark, f"{path}/versions"), key=lambda x: int(x.split("-")[0]), reverse=True)
    version = next((x for x in names if "_SUCCESS" in _names(spark, f"{path}/versions/{x}")), None)
    first = int(version.split("-")[0]) if version else 0
    parts = [f"{path}/changes/{x}" for x in _names(spark, f"{path}/changes") if int(x) >= first]
    parts = [x for x in parts if any(y.startswith("part-") for y in _names(spark, x))] + ([f"{path}/versions/{version}"] if version else [])
    if not parts:
        return None
    rows = reduce(DataFrame.unionByName, map(spark.read.parquet, parts))
    others = [c for c in rows.columns if c not in (*keys, BATCH)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), BATCH).alias("_row"), F.max(BATCH).alias(BATCH))
    return latest.select(*keys, "_row.*", BATCH)


def upsert_batch(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> None:
    """Insert a micro-batch's rows, one for each key, in place of those with equal keys."""
    written = [int(x) for x in _names(batch.sparkSession, f"{path}/changes")]
    start = (max(written) * BATCHES_PER_VERSION + BATCHES_PER_VERSION - 1) // START if written else -1
    # The first batch of a stream opens a new start; if it is replayed, so does the replay.
    stamp = max(0, start + (batch_id == 0)) * START + batch_id
    folder = stamp // BATCHES_PER_VERSION
    batch.withColumn(BATCH, F.lit(stamp).cast("long")).write.mode("append").parquet(f"{path}/changes/{folder}")
    if stamp % BATCHES_PER_VERSION == BATCHES_PER_VERSION - 1:
        read_table(batch.sparkSession, path, keys).write.parquet(f"{path}/versions/{folder + 1}-{uuid.uuid4().hex}")
