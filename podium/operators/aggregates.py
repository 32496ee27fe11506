"""Counting, ranking and distribution operators.

Aggregations are single ``groupBy().agg()`` passes, so Spark combines partial
results on the map side before the shuffle and a hot key never moves more
than one partial row per task. Top-k lists use ``orderBy().limit()``, which
Spark runs as a per-partition top-k followed by a merge of k rows per task,
never a global sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per non-null value of ``column``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def numbered(df: DataFrame, order: Sequence[Column], pos_name: str = "pos") -> DataFrame:
    """Attach 1-based positions in ``order`` to a small, already reduced table.

    The window has no partition key, so it must only see bounded inputs:
    the output of a ``limit`` or an aggregate over a small key domain.
    """
    return df.withColumn(pos_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], pos_name: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with their positions 1..k."""
    return numbered(df.orderBy(*order).limit(k), order, pos_name)


def bottom_k(
    df: DataFrame, k: int, order: Sequence[Column], reverse: Sequence[Column], pos_name: str = "pos"
) -> DataFrame:
    """The last ``k`` rows of the list in ``order``, numbered 1..k in list order.

    ``reverse`` must be the exact reverse of ``order`` (including the tie
    breakers), so the last k rows are the first k of the reversed list. All
    rows are returned when there are fewer than k.
    """
    tail = df.orderBy(*reverse).limit(k)
    return numbered(tail, order, pos_name)


def label_counts(
    df: DataFrame, group_cols: Sequence[str], label_col: str, labels: dict[str, str]
) -> DataFrame:
    """Rows per group carrying each label, addressed by label, zero when absent.

    ``labels`` maps an output column name to the label value it counts. The
    counts come from one aggregation pass with conditional counters.
    """
    aggs = [
        F.count_if(F.col(label_col) == F.lit(value)).alias(name) for name, value in labels.items()
    ]
    return df.groupBy(*group_cols).agg(*aggs)


def summary_statistics(
    df: DataFrame, group_cols: Sequence[str], value: str, accuracy: int | None = None
) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum.

    Quartiles interpolate linearly between closest ranks (values 1, 2, 3, 10
    give 1.75, 2.5, 4.75). Spark's exact ``percentile`` keeps one counter per
    distinct value, so its memory follows the number of distinct values
    (ages, yearly country populations), not the number of rows. For a
    column with an unbounded number of distinct values pass ``accuracy``:
    the quartiles then come from a mergeable quantile sketch of that
    accuracy (rank error about n / accuracy) and are values of the column,
    not interpolations. Nulls are ignored and the deviation is null below
    two values.
    """
    v = F.col(value).cast("double")
    probs = [0.25, 0.5, 0.75]
    if accuracy is None:
        q = F.percentile(v, F.array(*[F.lit(p) for p in probs]))
    else:
        q = F.percentile_approx(v, probs, accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    )
    return agg.select(
        *group_cols,
        "n",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("q25"),
        F.col("_q")[1].alias("q50"),
        F.col("_q")[2].alias("q75"),
        "max",
    )


def equal_width_histogram(
    df: DataFrame, group_cols: Sequence[str], value: str, bins: int
) -> DataFrame:
    """Equal-width histogram per group between the group's minimum and maximum.

    Bin b covers [lo + (b-1)w, lo + bw) with w = (max - min) / bins; the last
    bin also holds the maximum, and every value falls in bin 1 when min equals
    max. Empty bins appear with count 0. The bin of a value is computed from
    the same bounds that are reported, so counts and bounds always agree.

    The data is read once, into a count per (group, value) combined on the
    map side; bounds, bins and the empty-bin grid are computed from that
    table, which for ages or other bounded domains is a few hundred rows
    whatever the input size.
    """
    vals = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).cast("double").alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # The total is not reported; reading every column of ``vals`` here, and
    # joining on null-safe keys below, keeps the two reads of ``vals``
    # identical after optimization, so Spark computes it once and reuses it.
    bounds = vals.groupBy(*group_cols).agg(
        F.min("_v").alias("_lo0"), F.max("_v").alias("_hi0"), F.sum("_c").alias("_n")
    )
    bounds = bounds.where(F.col("_n") > 0).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_cols)],
        "_lo0",
        ((F.col("_hi0") - F.col("_lo0")) / F.lit(bins)).alias("_w"),
    )
    cond = [vals[g].eqNullSafe(bounds[f"_g{i}"]) for i, g in enumerate(group_cols)]
    joined = vals.join(bounds, cond).select(*group_cols, "_v", "_c", "_lo0", "_w")

    def lower(b: Column) -> Column:
        return F.col("_lo0") + (b - 1) * F.col("_w")

    guess = F.when(F.col("_w") > 0, F.floor((F.col("_v") - F.col("_lo0")) / F.col("_w")) + 1).otherwise(1)
    guess = F.least(F.greatest(guess, F.lit(1)), F.lit(bins)).cast("int")
    # Correct a floating-point off-by-one against the reported bounds.
    adjusted = (
        F.when(F.col("_w") <= 0, F.lit(1))
        .when((guess > 1) & (F.col("_v") < lower(guess)), guess - 1)
        .when((guess < bins) & (F.col("_v") >= lower(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    per_bin = (
        joined.withColumn("bin", adjusted.cast("int"))
        .groupBy(*group_cols, "bin")
        .agg(F.sum("_c").alias("count"), F.min("_lo0").alias("_lo0"), F.min("_w").alias("_w"))
    )
    # At most ``bins`` entries per group.
    per_group = per_bin.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("_m"),
        F.min("_lo0").alias("_lo0"),
        F.min("_w").alias("_w"),
    )
    grid = per_group.select(*group_cols, "_m", "_lo0", "_w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.select(
        *group_cols,
        F.col("bin").cast("int").alias("bin"),
        lower(F.col("bin")).alias("lo"),
        (F.col("_lo0") + F.col("bin") * F.col("_w")).alias("hi"),
        F.coalesce(F.element_at("_m", F.col("bin")), F.lit(0)).cast("bigint").alias("count"),
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    order: Sequence[Column],
    tie_key: str,
    pos_name: str = "pos",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    A group may hold most of the rows, so it is never ranked whole in one task:
    it is cut into ``buckets`` slices by a hash of ``tie_key`` and ranked per slice.
    Any row of the group's top k is in its slice's top k, so only the
    ``buckets * k`` survivors per group are ranked together.
    """
    slice_col = F.pmod(F.xxhash64(F.col(tie_key)), F.lit(buckets))
    local = Window.partitionBy(*group_cols, slice_col).orderBy(*order)
    survivors = df.withColumn("_rn", F.row_number().over(local)).where(F.col("_rn") <= k).drop("_rn")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = survivors.withColumn(pos_name, F.row_number().over(final).cast("int"))
    return ranked.where(F.col(pos_name) <= k)


def bottom_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    k: int,
    order: Sequence[Column],
    reverse: Sequence[Column],
    tie_key: str,
    pos_name: str = "pos",
    buckets: int = 64,
) -> DataFrame:
    """The last ``k`` rows of each group's list in ``order``, numbered in list order.

    ``reverse`` is the exact reverse of ``order``; the tail is the top k of
    the reversed list, renumbered so position 1 comes first in ``order``.
    """
    tail = top_k_per_group(df, group_cols, k, reverse, tie_key, "_rev", buckets)
    size = F.count(F.lit(1)).over(Window.partitionBy(*group_cols))
    return tail.withColumn(pos_name, (size - F.col("_rev") + 1).cast("int")).drop("_rev")
