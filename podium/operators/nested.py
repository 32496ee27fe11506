"""Flattening of array fields: ranks and events of Paralympic records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_positions(
    df: DataFrame, array_col: str, value_name: str, keep_empty: bool, keep: list[str]
) -> DataFrame:
    """One row per array element with its 1-based position ``pos``.

    With ``keep_empty`` a null or empty array gives one row whose position and
    value are null (outer explode); otherwise it gives no row. Null elements
    are kept either way.
    """
    gen = F.posexplode_outer if keep_empty else F.posexplode
    out = df.select(*keep, gen(array_col).alias("_pos", value_name))
    return out.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), value_name)


def zip_longest(
    df: DataFrame, left: str, right: str, left_name: str, right_name: str, keep: list[str]
) -> DataFrame:
    """Pair two arrays by position, padding the shorter one with nulls.

    A null array counts as empty; rows with both arrays empty give nothing.
    """
    zipped = F.arrays_zip(
        F.coalesce(F.col(left), F.array().cast(df.schema[left].dataType)).alias("a"),
        F.coalesce(F.col(right), F.array().cast(df.schema[right].dataType)).alias("b"),
    )
    out = df.select(*keep, F.posexplode(zipped).alias("_pos", "_pair"))
    return out.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.col("_pair.a").alias(left_name),
        F.col("_pair.b").alias(right_name),
    )


def zip_shortest(
    df: DataFrame, left: str, right: str, left_name: str, right_name: str, keep: list[str]
) -> DataFrame:
    """Pair two arrays by position while both have an element at that position.

    Elements may themselves be null; only the list lengths bound the pairs.
    """
    out = df.select(*keep, left, F.posexplode(right).alias("_pos", right_name))
    out = out.where(F.col("_pos") < F.size(left))
    return out.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("pos"),
        F.try_element_at(left, (F.col("_pos") + 1).cast("int")).alias(left_name),
        right_name,
    )
