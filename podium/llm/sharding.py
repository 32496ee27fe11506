"""Shards of nearly equal size that keep groups of rows together.

Groups are put in one fixed order, and each shard takes a contiguous run of
them. The smallest capacity that fits every group into the given number of
shards is found by binary search; a greedy pass checks each candidate. Groups
larger than an even share stand alone in the first shards, so that they don't
force the same capacity on the others.

The order of the groups is that of their hash. A row's shard then follows from
comparing its own hash with the cut points, so rows are never joined with their
groups, and a group that holds a third of all rows costs no more than others.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import stored

GRID = 4096


class GroupEnds:
    """What is known of the running total of group sizes at each group's end.

    ``ends`` are known group ends, in order, from 0 to the total. ``open`` holds
    the starts of gaps that may hide further ends.
    """

    def __init__(self, total: int):
        self.total = total
        self.ends = [0, total]
        self.open = {0}

    def cuts(self, capacity: int, optimistic: bool) -> list[int]:
        """Greedy cuts under ``capacity``: each shard takes all that still fits.

        The optimistic pass may cut anywhere inside an open gap, so no real
        division does better; the other cuts at known ends only. The last cut
        is below the total if some group doesn't fit.
        """
        cuts, at = [], 0
        while at < self.total:
            end = self.ends[bisect_right(self.ends, at + capacity) - 1]
            if optimistic and end in self.open:
                end = at + capacity
            if end <= at:
                break
            cuts.append(at := end)
        return cuts

    def least_capacity(self, shards: int, optimistic: bool) -> int:
        """Binary search for the smallest capacity that needs at most ``shards`` shards."""
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            cuts = self.cuts(middle, optimistic)
            if cuts and cuts[-1] == self.total and len(cuts) <= shards:
                high = middle
            else:
                low = middle + 1
        return low

    def unclear(self, shards: int) -> list[tuple[int, int]]:
        """Ranges with open gaps that could hold a cut of the best division; none: the capacity is exact."""
        least, known = (self.least_capacity(shards, x) for x in (True, False))
        if least == known:
            return []
        low, high = self.cuts(least, False), self.cuts(known, True)
        ranges: list[tuple[int, int]] = []
        for n, last in enumerate(high[:shards]):
            first = low[n] if n < len(low) else ranges[-1][0] if ranges else 0
            gaps = [i for i in range(max(0, bisect_right(self.ends, first) - 1), bisect_left(self.ends, last)) if self.ends[i] in self.open]
            if gaps:
                start, end = self.ends[gaps[0]], self.ends[gaps[-1] + 1]
                if ranges and start <= ranges[-1][1]:
                    start, end = ranges[-1][0], max(end, ranges.pop()[1])
                ranges.append((start, end))
        return ranges

    def refine(self, ranges: list[tuple[int, int]], runs: list[tuple[int, int, int]]) -> None:
        """Take in (first end, last end, number of ends) of all runs of groups inside ``ranges``."""
        for start, end in ranges:
            self.open -= set(self.ends[bisect_left(self.ends, start) : bisect_left(self.ends, end)])
        self.ends = sorted({*self.ends, *(x for run in runs for x in run[:2])})
        for first, last, count in runs:
            if count > 2:
                self.open |= set(self.ends[bisect_left(self.ends, first) : bisect_left(self.ends, last)])

    def even_cuts(self, shards: int) -> list[int]:
        """Cuts within the least capacity, each as near as possible to an even share of what is left."""
        capacity = self.least_capacity(shards, False)
        earliest = [self.total]
        while len(earliest) < shards:
            earliest.append(self.ends[bisect_left(self.ends, max(0, earliest[-1] - capacity))])
        cuts, at = [], 0
        for left, first in zip(range(shards, 0, -1), reversed(earliest), strict=True):
            goal = at + (self.total - at) / left
            choices = self.ends[bisect_left(self.ends, max(first, min(at + 1, self.total))) : bisect_right(self.ends, at + capacity)]
            cuts.append(at := min(choices, key=lambda end: abs(end - goal)))
        return cuts


def _with_ends(groups: DataFrame, buckets: int) -> DataFrame:
    """Add ``upto``, the running total of ``size`` in the groups' order, bucket by bucket."""
    placed = groups.withColumn("_b", F.floor((F.shiftright("_order.hash", 40) + (1 << 23)) * buckets / (1 << 24)))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_b").agg(F.sum("size").alias("_n")).select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    upto = F.sum("size").over(Window.partitionBy("_b").orderBy("_order"))
    return placed.withColumn("upto", upto).join(starts, "_b").select("_order", (F.col("upto") + F.col("_start")).alias("upto"))


def assign_shards(rows: DataFrame, group: Column, size: Column, shards: int, column: str = "shard") -> DataFrame:
    """Add ``column``, the shard from 0 to ``shards`` - 1 of each row.

    Rows with equal ``group`` (null is a group too) share a shard. ``size`` is
    a row's size, a positive whole number. Existing columns stay as they are;
    one named ``column`` is replaced. An empty table stays empty.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    order = F.struct(F.xxhash64(group).alias("hash"), F.crc32(F.coalesce(group.cast("string"), F.lit("")).cast("binary")).alias("crc"))
    groups = rows.select(order.alias("_order"), size.cast("long").alias("_size")).groupBy("_order").agg(F.sum("_size").alias("size"))
    groups = stored(groups, "group-sizes")
    total, count = groups.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    if not count:
        return rows.withColumn(column, F.lit(None).cast("int"))

    alone = []
    for largest in groups.orderBy(F.desc("size"), "_order").limit(shards - 1).collect():
        if largest["size"] * (shards - len(alone)) < total:
            break
        alone.append(largest["_order"])
        total -= largest["size"]
    value = lambda o: F.struct(F.lit(o["hash"]).alias("hash"), F.lit(o["crc"]).alias("crc"))
    shard = F.lit(len(alone))
    if total:
        rest = groups.where(~F.col("_order").isin([value(o) for o in alone])) if alone else groups
        cuts = _cut_points(stored(_with_ends(rest, max(1, count // 50_000)), "group-ends"), total, shards - len(alone))
        for cut in cuts:
            shard = shard + F.when(order > value(cut), 1).otherwise(0)
    for n, o in enumerate(alone):
        shard = F.when(order == value(o), n).otherwise(shard)
    return rows.withColumn(column, shard.cast("int"))


def _cut_points(groups: DataFrame, total: int, shards: int) -> list:
    """The last group of each shard but the last.

    Only summaries reach the driver: at most ``GRID`` runs of groups at a time,
    from the few ranges that still matter.
    """
    known, ranges = GroupEnds(total), [(0, total)]
    while ranges:
        steps = GRID // len(ranges) + 1
        run = F.lit(None)
        for n, (start, end) in enumerate(ranges):
            at = F.floor((F.col("upto") - start) / (end - start) * steps) + n * (steps + 1)
            run = F.when((F.col("upto") > start) & (F.col("upto") < end), at).otherwise(run)
        runs = groups.groupBy(run.alias("run")).agg(F.min("upto"), F.max("upto"), F.count("*")).where("run is not null").drop("run")
        known.refine(ranges, [tuple(x) for x in runs.collect()])
        ranges = known.unclear(shards)
    cuts = sorted({x for x in known.even_cuts(shards) if x < total})
    return [r["_order"] for r in groups.where(F.col("upto").isin(cuts)).collect()] if cuts else []
