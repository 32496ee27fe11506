"""Delimited text: CSV read under a declared or inferred schema, CSV export,
and raw line splitting.

The CSV options are set for real-world exports: inner quotes are doubled
(``escape='"'``), quoted fields may span lines, blanks around values are kept as
written, and an empty field is null unless it is quoted. One task reads a whole
file whose fields may span lines; with ``multi_line=False`` large files are split
between tasks. Every reader accepts a folder or a glob.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_READ = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "mode": "PERMISSIVE",
    # No field holds this character, so a quoted empty field stays apart from a missing one.
    "nullValue": "\0",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CSV_WRITE = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read CSV under a declared schema, bound by position.

    The header line is skipped and its names ignored; a cell that does not
    parse as its column's type becomes null while the rest of the row stays.
    """
    return spark.read.options(**_CSV_READ, multiLine=multi_line, enforceSchema=True).schema(schema).csv(path)


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read CSV taking names from the header and types from all values.

    Inference costs one extra pass over the input; use ``read_csv`` with a
    schema for large inputs.
    """
    return spark.read.options(**_CSV_READ, multiLine=multi_line, inferSchema=True).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of UTF-8 CSV files, each with a header line.

    Fields holding the separator, quotes or line breaks are quoted with
    inner quotes doubled; nulls are written as nothing and empty strings as
    ``""``, so the files read back to the same rows.
    """
    df.write.options(**_CSV_WRITE).mode("errorifexists").csv(path)


def split_lines(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Every line of the text files at ``path`` cut at each ``sep``.

    Quotes are ordinary characters. Output: ``line_no`` (1-based line number
    within its file), ``fields`` (empty pieces are empty strings) and
    ``n_fields``. Line numbers are exact and distributed: each file split
    counts its own lines, the counts of earlier splits of the same file are
    summed in a small per-split table, and every line adds its offset within
    its split. Rows whose values contained ``sep`` show up with more fields.
    """
    lines = spark.read.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    splits = lines.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(splits, ["_file", "_start"])
    fields = F.split(F.col("value"), re.escape(sep), -1)
    return numbered.select(
        (F.col("_before") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint").alias("line_no"),
        fields.alias("fields"),
        F.size(fields).cast("int").alias("n_fields"),
    )
