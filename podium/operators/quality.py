"""Data-quality operators: per-row rule checks, type checks and table audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``failed`` (names of the failing rules, in rule order) and ``valid``.

    Each rule is a (name, failure condition) pair. A condition that evaluates
    to null counts as passing, so conditions should spell out their null
    handling. Everything runs as one projection, row by row, with no shuffle.
    """
    flags = [F.when(cond, F.lit(name)) for name, cond in rules]
    failed = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return df.withColumn("failed", failed).withColumn("valid", F.size("failed") == 0)


def write_verdicts(spark: SparkSession, checked: DataFrame, path: str) -> DataFrame:
    """Write checked rows once, split by verdict, and return the written table.

    The rows go to Parquet under ``path`` partitioned by ``valid``: the
    ``valid=false`` folder is the quarantine (each failing row with its
    ``failed`` list) and the ``valid=true`` folder holds the rows passed on
    to later jobs. The checks run once; the returned DataFrame reads the
    written files, so the verdicts never recompute them.
    """
    checked.write.mode("errorifexists").partitionBy("valid").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def quarantine_path(path: str) -> str:
    """The quarantine folder of a table written by ``write_verdicts``."""
    return f"{path}/valid=false"


def passed_path(path: str) -> str:
    """The folder of rows that passed, in a table written by ``write_verdicts``."""
    return f"{path}/valid=true"


def simple_type_name(dtype: T.DataType) -> str:
    """Lower-case simple type name such as ``bigint`` or ``array<string>``."""
    return dtype.simpleString()


def column_type_report(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    expected: dict[str, list[tuple[str, str]]],
) -> DataFrame:
    """One row per column of each table: actual and documented type.

    Only schemas are inspected (metadata held by the driver); no data is read.
    """
    rows = []
    for table_name, df in tables.items():
        documented = dict(expected.get(table_name, []))
        for field in df.schema.fields:
            actual = simple_type_name(field.dataType)
            exp = documented.get(field.name)
            rows.append((table_name, field.name, actual, exp, actual == exp))
    schema = "table_name string, column_name string, actual_type string, expected_type string, matches boolean"
    return spark.createDataFrame(rows, schema)


def row_and_column_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows (all of them, nulls and repeats included) and columns per table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint").alias("rows"),
            F.lit(len(df.columns)).cast("int").alias("columns"),
        )
        for name, df in tables.items()
    ]
    return _union_all(parts)


def repeated_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and exact repeats per table.

    Rows are equal when every column is equal, nulls equal to nulls and
    lists compared element by element, as in ``DataFrame.distinct``. Each
    table is read once: a count per distinct row (combined on the map side,
    so repeats never travel) gives both the rows, as the sum of the counts,
    and the distinct rows, as the number of counts.
    """
    parts = []
    for name, df in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        totals = per_row.agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        )
        parts.append(
            totals.select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
            )
        )
    return _union_all(parts)


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
