"""Joins by closeness instead of equality: the latest row before a time, and texts that are alike."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Pieces are counted by a hash with so many values. So every executor can have all counts: they take a few MB at most, for any number of texts in any script.
SLOTS = 1 << 16


def join_as_of(left: DataFrame, right: DataFrame, key: str, time: str, columns: Sequence[str]) -> DataFrame:
    """``left`` with ``columns`` of the row of ``right`` that has its ``key`` and the latest ``time`` up to its own.

    They are null if there is no such row, or if the key or the time is null. Of rows of one time, that with the largest
    ``columns`` counts. ``left`` keeps its rows. Only its distinct keys and times are put in order with ``right``, so a key
    that many rows share costs no more than another; ``time`` is a number or a time.
    """
    asked = left.select(key, time).distinct().dropna().withColumn("_found", F.lit(None)).withColumn("_asked", F.lit(True))
    known = right.select(key, time, F.struct(time, *(F.col(c).alias(f"_{c}") for c in columns)).alias("_found"), F.lit(False).alias("_asked"))
    # Rows of equal times are in each other's frame, whichever side they are from.
    so_far = Window.partitionBy(key).orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    latest = known.where(F.col(time).isNotNull()).unionByName(asked).withColumn("_found", F.max("_found").over(so_far)).where("_asked")
    found = left.join(latest.select(key, time, "_found"), [key, time], "left")
    return found.select(*left.columns, *(F.col(f"_found._{c}").alias(c) for c in columns))


def text_pieces(text: str, size: int) -> F.Column:
    """The distinct runs of ``size`` characters in a text; a shorter text has none."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.col(text).substr(i, F.lit(size))))


def similar_texts(left: DataFrame, right: DataFrame, least: float = 0.5, size: int = 3) -> DataFrame:
    """All pairs of a text of ``left`` and one of ``right`` that share enough of their pieces.

    Both have one column of text. The result has ``text``, ``other`` and ``similarity``: the pieces in both texts over those
    in either, ``least`` or more (above 0). Equal texts count once; null and short ones have no pieces and are like no other.

    Texts aren't compared all with all. If pieces are put in one order everywhere, rare ones first, two similar texts have one in common
    among the first few of each, and only texts that meet there are compared. A piece's place also bounds how many more
    the two can share, and so do 64 marks that say which pieces a text has. That leaves out most of those that meet at a common one
    before their pieces are compared.
    """
    # These rows are few bytes that meet in many pairs, so they are spread by number, not by size.
    parts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def single(texts: DataFrame) -> DataFrame:
        """A row for each piece of each distinct text; a text's pieces stay in one partition, so they are put in order where they are."""
        # With as many partitions as distinct() has, Spark would leave this step out and size them by the texts' bytes.
        distinct = texts.toDF("text").where("text is not null").distinct().repartition(2 * parts, "text")
        pieces = distinct.select("text", text_pieces("text", size).alias("pieces"))
        pieces = pieces.select("text", F.size("pieces").alias("n"), F.explode("pieces").alias("piece"))
        return pieces.withColumn("slot", F.pmod(F.xxhash64("piece"), F.lit(SLOTS)).cast("int"))

    sides = [single(left), single(right)]
    counted = reduce(DataFrame.unionByName, (one.select("slot", F.lit(side).alias("side")) for side, one in enumerate(sides)))
    frequency = counted.groupBy("slot").agg(F.count("*").alias("texts"), F.count_if(F.col("side") == 0).alias("lefts"))
    # Slots that only one side has keep their place in the order, but nothing can meet at them.
    place = F.struct("texts", "piece", F.col("lefts").between(1, F.col("texts") - 1).alias("meets"))
    marks = F.bit_or(F.expr("shiftleft(1L, cast(pmod(xxhash64(piece), 64) as int))"))

    def first_pieces(one: DataFrame) -> DataFrame:
        ordered = one.join(F.broadcast(frequency), "slot").groupBy("text", "n")
        ordered = ordered.agg(F.array_sort(F.collect_list(place)).alias("ordered"), marks.alias("marks"))
        prefix = F.slice("ordered", 1, (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1).cast("int"))
        first = ordered.select("text", "n", "marks", F.posexplode(prefix).alias("at", "first")).where("first.meets")
        return first.withColumn("piece", F.col("first.piece")).drop("first").repartition(parts, "piece")

    a, b = first_pieces(sides[0]), first_pieces(sides[1]).withColumnsRenamed({"text": "other", "n": "m", "at": "to", "marks": "others"})
    # Each mark that only one text has stands for a piece, at least, that the other lacks.
    lacking = lambda one, two: F.bit_count(F.col(one).bitwiseAND(F.bitwise_not(two)))
    possible = F.least(F.col("n") - F.greatest("at", lacking("marks", "others")), F.col("m") - F.greatest("to", lacking("others", "marks")))
    met = a.join(b, "piece").where(possible >= least / (1 + least) * (F.col("n") + F.col("m")) - 1e-9)
    # Sizes come out of the aggregation, so that Spark can't move the comparison of pieces into the join.
    met = met.groupBy("text", "other").agg(F.max("n").alias("n"), F.max("m").alias("m"))
    both = F.size(F.array_intersect(text_pieces("text", size), text_pieces("other", size)))
    met = met.withColumn("both", both).withColumn("similarity", F.col("both") / (F.col("n") + F.col("m") - F.col("both")))
    return met.where(F.col("similarity") >= least).select("text", "other", "similarity")
