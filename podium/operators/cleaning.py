"""Cleaning operators: alias pairs, respelling, bulk casts and duplicate removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.parsing import clean_name_text


def clean_alias_pairs(aliases: DataFrame) -> DataFrame:
    """One (variant, canonical, pairs) row per distinct cleaned variant.

    Both sides lose their double quotes and leading/trailing blanks; pairs
    left empty or null are ignored. A variant with several canonicals keeps
    the smallest by code point, so every name has at most one target and a
    respelling is deterministic. ``pairs`` counts the input rows that gave
    the variant.
    """
    cleaned = aliases.select(
        clean_name_text("variant").alias("variant"),
        clean_name_text("canonical").alias("canonical"),
    ).where(
        F.col("variant").isNotNull()
        & (F.col("variant") != "")
        & F.col("canonical").isNotNull()
        & (F.col("canonical") != "")
    )
    return cleaned.groupBy("variant").agg(
        F.min("canonical").alias("canonical"), F.count(F.lit(1)).alias("pairs")
    )


def respell(df: DataFrame, column: str, pairs: DataFrame, keep_original: str | None = None) -> DataFrame:
    """Replace ``column`` by its canonical spelling where it equals a variant.

    All pairs apply at once through one equi-join, so a name is respelled at
    most once and never chained (with X->Y and Y->Z, X becomes Y). The pairs
    table holds one row per variant, so the join never multiplies rows; it is
    small and Spark broadcasts it when its measured size is under the
    broadcast threshold. ``keep_original`` names a column that keeps the
    name as it was.
    """
    lookup = pairs.select(
        F.col("variant").alias("_variant"), F.col("canonical").alias("_canonical")
    )
    joined = df.join(lookup, df[column] == lookup["_variant"], "left")
    if keep_original:
        joined = joined.withColumn(keep_original, F.col(column))
    return joined.withColumn(column, F.coalesce("_canonical", column)).drop(
        "_variant", "_canonical"
    )


def cast_columns(df: DataFrame, names: Sequence[str], data_type: str, strict: bool = False) -> DataFrame:
    """Cast the listed columns to one type, in place, in one projection.

    Column positions are kept. A value that does not convert (text that is
    not a number, a number that does not fit, such as a world population in
    32 bits) becomes null; with ``strict`` Spark's plain cast is used, which
    raises on such a value under ANSI mode, the default.
    """
    def cast(name: str) -> F.Column:
        return F.col(name).cast(data_type) if strict else F.col(name).try_cast(data_type)

    return df.withColumns({name: cast(name) for name in names})
