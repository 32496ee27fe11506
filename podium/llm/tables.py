"""Intermediate tables in the shared folder, and ordinal numbers without a global sort."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.workspace import fresh_folder

# Spark's setting that removes a query's shuffle files when the query ends, not when the driver next collects garbage.
REMOVE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage.

    A lost executor then costs a re-read, not a recomputation, and later steps
    may read the rows several times. The known schema is used on reading, so an
    empty table comes back with its columns. Nothing reads the shuffle files
    after the write, so they go at its end.
    """
    spark = df.sparkSession
    folder = fresh_folder(spark, purpose)
    before = spark.conf.get(REMOVE_SHUFFLE_FILES)
    spark.conf.set(REMOVE_SHUFFLE_FILES, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(REMOVE_SHUFFLE_FILES, before)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` returned, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def numbered(df: DataFrame, group: str, key: Column, order: list[Column], name: str, rows_per_bucket: int = 20_000) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each value of ``group``.

    Rows are dealt into buckets by a hash of ``key``; each bucket is numbered
    on its own and starts where the earlier buckets of its group end. So no
    task holds a whole group, however many of the rows share it. The buckets'
    counts are a small table: one row per group and bucket.
    """
    buckets = max(1, -(-df.count() // rows_per_bucket))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b"))
        .agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .drop("_n")
    )
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (
        dealt.withColumn("_at", within)
        .join(starts, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_bucket") == F.col("_b")), "left")
        .withColumn(name, F.col("_start") + F.col("_at"))
        .drop("_bucket", "_at", "_g", "_b", "_start")
    )


def packed(docs: DataFrame) -> DataFrame:
    """``text``, and ``own``, which holds all other columns, so that no added column can clash with them."""
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
    return docs.select(own.alias("own"), "text")


def keyed(docs: DataFrame) -> DataFrame:
    """``packed`` documents in a table that also has ``row``, a unique number, as ids may be null or repeated."""
    return stored(packed(docs).withColumn("row", F.monotonically_increasing_id()), "documents")


def unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The original columns again, except that those named in ``changed`` are replaced or added."""
    own = {c: F.col("text") if c == "text" else F.col("own").getField(c) for c in columns} | changed
    return rows.select(*(value.alias(c) for c, value in own.items()))
