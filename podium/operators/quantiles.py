"""Exact quantiles of columns with many distinct values, without sorting them.

The values are counted by their leading bits. That tells in which range a quantile
lies, and the next pass counts within that range by the bits that follow. Each pass
sends only counts, at most ``2 ** bits + 1`` for a range, so no task and no message
grows with the values. A range reaches from the smallest to the largest value that is
there, so the passes end once it holds a single one: whole numbers of 41 bits take five
passes of ten at most, and sparse ones fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _counts(values: DataFrame, ranges: dict[str, set[tuple[int, int]]], bits: int) -> dict[tuple[str, int], list[tuple[int, int, int]]]:
    """For each name and first value of a range, (count, smallest, largest) of the values with equal leading bits, in order."""
    asked = [(name, lo, hi, max(0, (hi - lo).bit_length() - bits)) for name, own in ranges.items() for lo, hi in own]
    table = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(lo).cast("long").alias("lo"), F.lit(hi).cast("long").alias("hi"), F.lit(shift).alias("shift")) for n, lo, hi, shift in asked))
    own = F.filter(table, lambda r: (r["name"] == F.col("name")) & F.col("value").between(r["lo"], r["hi"]))
    counted = values.select("value", F.explode(own).alias("r")).groupBy("r.name", "r.lo", "r.shift", F.expr("shiftright(value, r.shift)").alias("leading"))
    found: dict = {(name, lo): [] for name, lo, _, _ in asked}
    for row in counted.agg(F.count("*").alias("n"), F.min("value").alias("least"), F.max("value").alias("most")).orderBy("leading").collect():
        found[row["name"], row["lo"]].append((row["n"], row["least"], row["most"]))
    return found


def exact_quantiles(values: DataFrame, parts: int = 4, bits: int = 10) -> dict[str, list[int]]:
    """The smallest value, the ``parts - 1`` quantiles between and the largest value of each name.

    ``values`` has ``name``, of which there are few, and ``value``, a whole number; nulls don't count, and names
    without a value are left out. The i-th quantile is the smallest value that at least i of ``parts`` of all
    values don't exceed; nothing is interpolated. ``values`` is read at most once for every ``bits`` bits of the widest range.
    """
    values = values.select("name", F.col("value").cast("long").alias("value")).where("value is not null")
    ends = {r["name"]: (r["lo"], r["hi"], r["n"]) for r in values.groupBy("name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("*").alias("n")).collect()}
    # Where each quantile lies, and how many values of that range come up to it.
    open_ = {(name, i): (lo, hi, -(-i * n // parts)) for name, (lo, hi, n) in ends.items() for i in range(1, parts)}
    while wide := {key: x for key, x in open_.items() if x[0] < x[1]}:
        ranges: dict[str, set] = {}
        for (name, _), (lo, hi, _) in wide.items():
            ranges.setdefault(name, set()).add((lo, hi))
        counts = _counts(values, ranges, bits)
        for (name, i), (lo, _, rank) in wide.items():
            for n, least, most in counts[name, lo]:
                if rank <= n:
                    open_[name, i] = least, most, rank
                    break
                rank -= n
    return {name: [lo, *(open_[name, i][0] for i in range(1, parts)), hi] for name, (lo, hi, _) in ends.items()}
