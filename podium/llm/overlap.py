"""Groups of documents whose sets of word shingles overlap, by prefix filters under several token orders.

Two sets with a Jaccard similarity of 0.85 share so many shingles that, in whatever order all
shingles are put, they have one in common among the first 15% or so of each. Under the first
order, rare shingles first, that gives the candidates; these must also meet under two other orders
before their sets are compared.

Only groups are asked for, not all links. So the documents that meet at a shingle are first compared with a
few of them. Most then belong to one group, and only pairs of different groups are left to compare.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.components import components
from podium.llm.decontamination import shingles
from podium.llm.hashes import HashFilter, shared_hashes
from podium.llm.tables import stored
from podium.llm.words import Words, lower_case, pieces, recoded, texts_of

LOWER = lower_case()
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
CENTRES = 4
# Bytes of text whose shingles a task has in memory at a time, with some twenty times as much for sorting them.
SLICE = 2 << 20
# How often a shingle occurs decides its place in all orders, in these steps.
COMMON = (2, 8, 64, 1_024)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, in order, and where each text's begin.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    from xxhash import xxh64_intdigest

    words = Words(recoded(texts, LOWER))
    hashes = np.fromiter(map(xxh64_intdigest, words.table), np.uint64, len(words.table))[words.codes]
    owner = np.repeat(np.arange(len(texts)), words.counts)
    runs = shingles(hashes, size)
    whole = owner[: len(runs)] == owner[size - 1 :]
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    single = [shingles(hashes[words.starts[i] : words.starts[i + 1]], words.counts[i]) for i in short]
    values, owner = np.concatenate([runs[whole], *single]), np.concatenate([owner[: len(runs)][whole], short])
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[: len(values)]
    return values[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _prefixes(values: np.ndarray, starts: np.ndarray, level: np.ndarray, mix: np.uint64, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Each set's first shingles in one order: by how common they are, then by a hash of their own."""
    n = np.diff(starts)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((level << np.uint64(60) | (values * mix) >> np.uint64(4), owner))
    length = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
    first = np.arange(len(values)) - starts[owner] < length[owner]
    return values[order][first], np.concatenate([[0], np.cumsum(length)])


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.view(np.int64)))


def _links(pairs: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct pairs ``a``, ``b`` that meet under all orders and are as similar as asked."""
    side = lambda name, *columns: near.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))
    for filtered in (["second", "third"], ["shingles"]):
        pairs = pairs.join(side("a", *filtered), "a").join(side("b", *filtered), "b")
        if len(filtered) == 2:
            pairs = pairs.where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")).select("a", "b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return pairs.withColumn("both", both).where(100 * F.col("both") >= percent * (F.size("shingles_a") + F.size("shingles_b") - F.col("both"))).select("a", "b")


def _connected(members: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of linked documents; ``members`` has each ``node``, its size ``n`` and a ``token`` it can be met at, and the ``rest`` of its shingles from there on.

    Two sets that first meet at a token share no more than the rest of each. So the smaller of two similar sets has the token among its first
    8% of shingles, not just the first 15%; it is ``early``. Where only others meet, as at a passage that many longer texts share, there is nothing to compare.
    """
    links = None
    rooted = members.withColumn("root", F.col("node")).withColumn("early", (100 + percent) * F.col("rest") >= 2 * percent * F.col("n"))
    columns = ["node", "n", "rest", "root"]
    for turn in count():
        # Shingles at which different groups still meet, and how many of their pairs are of different groups.
        groups = rooted.groupBy("token", "root").agg(F.count("*").alias("n"), F.count_if("early").alias("early")).groupBy("token")
        still = groups.agg(F.sum("n").alias("all"), F.sum("early").alias("first"), F.sum(F.col("n") * F.col("early")).alias("same"), F.count("*").alias("roots")).where("roots > 1 and first > 0")
        rows, apart = still.agg(F.coalesce(F.sum("all"), F.lit(0)), F.coalesce(F.sum(F.col("all") * F.col("first") - F.col("same")), F.lit(0))).first()
        if not rows:
            break
        rooted = stored(rooted.join(still.select("token"), "token"), "open-shingles")
        last = turn > 0 and (apart <= CENTRES * rows or 100 * new < rows)
        if last:
            other = rooted.where("early").select("token", *(F.col(c).alias(f"other_{c}") for c in columns))
            pairs = rooted.join(other, "token").where("(other_n, other_node) < (n, node)")
        else:
            centres = [F.min(F.struct(F.xxhash64("node", F.lit(CENTRES * turn + i)), *columns)) for i in range(CENTRES)]
            centre = rooted.where("early").groupBy("token").agg(F.array_distinct(F.array(*centres)).alias("centres")).select("token", F.explode("centres").alias("c"))
            centre = centre.select("token", *(F.col(f"c.{c}").alias(f"other_{c}") for c in columns))
            pairs = rooted.join(centre, "token")
        pairs = pairs.where("root != other_root").where((100 + percent) * F.least("rest", "other_rest") >= percent * (F.col("n") + F.col("other_n")))
        pairs = pairs.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct()
        found = stored(_links(pairs, near, percent), "links")
        new = found.count()
        links = found if links is None else links.unionByName(found)
        if last:
            break
        roots = components(links)
        rooted = rooted.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return components(links) if links is not None else members.selectExpr("node", "node as root").limit(0)


def overlap_groups(docs: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are split at white space and only A to Z are put in lower case. Documents link if the shingles in both sets
    are at least ``percent`` of those in either; ``component_id`` is the smallest ``doc_id`` that can be reached, its own
    included, or null if none has an id. Texts that are null or without words link with nothing. Repeated rows are in one
    group; other columns don't matter.
    """
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumn("node", F.monotonically_increasing_id()), "documents")
    every = lambda batch: np.concatenate([np.zeros(0, np.uint64), *(shingle_sets(texts_of(x), shingle)[0] for x in pieces([batch], limit=SLICE))])
    common = stored(shared_hashes(rows.select("text"), every), "common-shingles")
    filters = [HashFilter(common.where(F.col("n") >= n)) for n in COMMON]
    level = lambda values: np.sum([f(values) for f in filters], 0).astype(np.uint64)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=SLICE):
            values, starts = shingle_sets(texts_of(batch), shingle)
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)]) for x in (values, (values ^ values >> np.uint64(31)) * MIX[1])]
            prints = [pa.array((x[starts[1:]] - x[starts[:-1]]).view(np.int64)) for x in sums]
            columns = [batch["node"], batch["doc_id"], pa.array(np.diff(starts)), *prints, _lists(*_prefixes(values, starts, level(values), MIX[0], percent))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "doc_id", "n", "x", "y", "prefix"])

    sets = stored(rows.mapInArrow(measure, "node long, doc_id long, n long, x long, y long, prefix array<long>"), "shingle-sets")
    # Equal sets are one node.
    same = ["n", "x", "y"]
    distinct = stored(sets.where("n > 0").groupBy(*same).agg(F.min("node").alias("node"), F.min("doc_id").alias("first")), "distinct-sets")
    prefix = sets.join(distinct.select("node"), "node", "left_semi").select("node", "n", "prefix")
    tokens = prefix.select(F.explode("prefix").alias("token")).groupBy("token").count().where("count > 1").select("token")
    tokens = stored(tokens, "shared-prefixes")
    shared = HashFilter(tokens)

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token = batch["prefix"].flatten().to_numpy()
            owner = np.repeat(np.arange(batch.num_rows), batch["prefix"].value_lengths().to_numpy())
            kept = shared(token.view(np.uint64))
            rest = batch["n"].to_numpy()[owner] - np.arange(len(owner)) + np.searchsorted(owner, owner)
            yield pa.RecordBatch.from_arrays([*(batch[c].take(pa.array(owner[kept])) for c in ("node", "n")), pa.array(token[kept]), pa.array(rest[kept])], ["node", "n", "token", "rest"])

    members = stored(prefix.mapInArrow(meeting, "node long, n long, token long, rest long").join(tokens, "token", "left_semi"), "shared-shingles")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, limit=SLICE):
            found = shingle_sets(texts_of(batch), shingle)
            orders = [_lists(*_prefixes(*found, level(found[0]), mix, percent)) for mix in MIX[1:]]
            yield pa.RecordBatch.from_arrays([batch["node"], *orders, _lists(*found)], ["node", "second", "third", "shingles"])

    near = rows.select("node", "text").join(members.select("node").distinct(), "node", "left_semi")
    near = stored(near.mapInArrow(whole, "node long, second array<long>, third array<long>, shingles array<long>"), "compared-sets")

    rooted = stored(distinct.join(_connected(members, near, percent), "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted-sets")
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = sets.join(rooted.join(least, "root").select(*same, "component_id"), same, "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
