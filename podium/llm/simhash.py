"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A fingerprint has two halves, so of two linked ones at least one half differs by
one bit at most. Each distinct fingerprint is indexed under each half as it is and
with each of its bits left out; fingerprints that meet under a key are compared.

Keys with many fingerprints, as large groups of near copies have, aren't
compared pair by pair. There the other half is indexed too, with as many bits left
out as may still differ. All that meet under such a double key are within the
distance, so links to the smallest of them are enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import components
from podium.llm.tables import stored
from podium.llm.words import pieces

HALF = (1 << 32) - 1


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of a text's shingles, as an unsigned 64-bit number; 0 for a text without words."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words] if words else []
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(seed)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every row.

    Words are split at white space and only A to Z are put in lower case. Shingles
    count as often as they occur; a text with fewer words is one shingle. Null and
    empty texts get 0. Other columns don't matter.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = np.array([fingerprint(x, shingle) for x in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(measure, "doc_id long, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int = 2, compared: int = 64) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` within ``max_bits`` (1 or 2).

    Up to ``compared`` fingerprints under one key are compared with each other;
    beyond that, double keys do the work. The result links the same fingerprints
    either way, directly or through others within the distance.
    """
    if max_bits not in (1, 2):
        raise ValueError("two halves serve for one or two bits")
    high, low = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(HALF)
    halves = F.explode(F.array(*(F.struct(F.lit(n).alias("half"), own.alias("own"), other.alias("other")) for n, own, other in ((0, high, low), (1, low, high)))))
    # Fingerprints are few bytes that become 66 rows each, so they are spread by number, not by size.
    prints = prints.repartition(int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    # Place 32 leaves no bit out.
    places = prints.select("fingerprint", halves.alias("h")).select("fingerprint", "h.*", F.explode(F.sequence(F.lit(0), F.lit(32))).alias("place"))
    bit = F.expr("if(place = 32, 0L, shiftleft(1L, place))")
    keyed = places.select("fingerprint", "half", "place", "other", F.col("own").bitwiseAND(F.bitwise_not(bit)).alias("rest"), (F.col("own").bitwiseAND(bit) != 0).alias("bit"))
    key = ["half", "place", "rest"]
    # Fingerprints with equal halves meet at place 32; elsewhere the bit must differ.
    shared = keyed.groupBy(*key).agg(F.count("*").alias("n"), F.min("bit").alias("x"), F.max("bit").alias("y")).where("n > 1 and (place = 32 or x != y)")
    # Spark takes exploded rows to be as small as what they come from, so without the hint it may send all of them to every executor.
    met = stored(keyed.join(shared.select(*key, "n").hint("merge"), key), "shared-keys")

    few = met.where(F.col("n") <= compared).groupBy(*key).agg(F.collect_list("fingerprint").alias("all"))
    near = few.select("all", F.explode("all").alias("a")).select("a", F.explode(F.expr(f"filter(all, b -> b > a and bit_count(a ^ b) <= {max_bits})")).alias("b"))

    masks = lambda bits: F.array(*(F.lit(HALF - sum(1 << i for i in x)).cast("long") for x in combinations(range(32), bits)))
    many = met.where(F.col("n") > compared)
    double = many.withColumn("mask", F.explode(F.when(F.col("place") == 32, masks(max_bits)).otherwise(masks(max_bits - 1))))
    double = double.select("fingerprint", *key, "mask", F.col("other").bitwiseAND(F.col("mask")).alias("masked"))
    stars = double.groupBy(*key, "mask", "masked").agg(F.min("fingerprint").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    linked = double.join(stars.hint("merge"), [*key, "mask", "masked"]).where("fingerprint != a").select("a", F.col("fingerprint").alias("b"))
    return near.unionByName(linked).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    at most ``max_bits`` different bits, its own included; null if none has an id.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(close_pairs(first.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = stored(first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted-fingerprints")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
