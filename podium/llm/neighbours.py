"""Exact top-k search by inner product, over vectors grouped around pivots.

Each vector belongs to its nearest pivot. A group's size and radius bound the inner
products that a query can reach in it: they are within |query| times the radius
of the query's product with the pivot. So the summaries alone tell which groups
can hold none of the best, and a query is sent only to the others, where it is
solved against blocks of their vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import stored


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of ``width`` columns, filled up with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return rows


def nearest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest scores in each row; of equal ones, the first."""
    k = min(k, scores.shape[1])
    row, column = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[kept], column[kept]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, block: int = 5_000, max_groups: int = 1_024) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` best other rows for each query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; ``is_query`` is
    over ``vec_id``. Rows with a null in either or in the array take no part, and short
    arrays count as filled up with zeros. Ties go to the smaller ``vec_id``. Of
    repeated rows only the query's own is left out. Scores are exact up to 2^53.
    Groups have about ``block`` vectors while there are at most ``max_groups``
    of them; larger ones, such as many equal vectors, are searched in blocks of that size.
    """
    valid = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where("vec_id is not null and forall(vector, x -> x is not null)")
    valid = stored(valid.withColumn("row", F.monotonically_increasing_id()).withColumn("query", is_query), "vectors")
    count, queries, width = valid.agg(F.count("*"), F.count_if("query"), F.max(F.size("vector"))).first()
    result = "query_id long, row long, vec_id long, score long"
    if not queries:
        return valid.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    groups = min(max_groups, -(-count // block))
    pivots = np.unique(matrix(pa.array([r[0] for r in valid.orderBy(F.xxhash64("row")).limit(groups).select("vector").collect()], pa.list_(pa.float64())), width), axis=0)
    squares = (pivots**2).sum(1)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"], width)
            far = (x**2).sum(1)[:, None] - 2 * x @ pivots.T + squares
            own = far.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), pa.array(np.sqrt(np.maximum(far.min(1), 0)))], [*batch.schema.names, "cell", "far"])

    kind = "vec_id long, vector array<double>, row long, query boolean, cell long, far double"
    grouped = stored(valid.mapInArrow(group, kind), "grouped-vectors")
    cells = sorted(tuple(r) for r in grouped.groupBy("cell").agg(F.count("*"), F.max("far")).collect())
    cell, size, radius = (np.array(x) for x in zip(*cells, strict=True))
    centre, blocks = pivots[cell], -(-size // block)
    query_blocks = -(-queries // (2 * block))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A query's copies for each block of the groups that may hold one of its best."""
        for whole in batches:
            for batch in (whole.slice(i, 1_000) for i in range(0, whole.num_rows, 1_000)):
                q = matrix(batch["vector"], width)
                middle, reach = q @ centre.T, np.sqrt((q**2).sum(1))[:, None] * radius + 1e-6
                low = middle - reach
                order = np.argsort(-low, axis=1)
                # The bound that k vectors beside the query itself are sure to reach.
                enough = np.minimum((np.cumsum(size[order], axis=1) <= k).sum(1), len(size) - 1)
                sure = np.where(size.sum() > k, np.take_along_axis(low, order, 1)[np.arange(len(q)), enough], -np.inf)
                at, to = np.nonzero(middle + reach >= sure[:, None])
                at, to = np.repeat(at, blocks[to]), np.repeat(to, blocks[to])
                part = np.arange(len(at)) - np.searchsorted(at * len(size) + to, at * len(size) + to)
                sent = batch.select(["vec_id", "vector", "row"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cell[to]), pa.array(part)], ["vec_id", "vector", "row", "cell", "part"])

    def solve(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            held = held.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            x, rows, ids = matrix(held["vector"], width), held["row"].to_numpy(), held["vec_id"].to_numpy()
            for i in range(0, asked.num_rows, 512):
                some = asked.slice(i, 512)
                scores = matrix(some["vector"], width) @ x.T
                scores[some["row"].to_numpy()[:, None] == rows] = -np.inf
                at, best = nearest(scores, k)
                real = np.isfinite(scores[at, best])
                at, best = at[real], best[real]
                found.append(np.column_stack([some["vec_id"].to_numpy()[at], some["row"].to_numpy()[at], ids[best], scores[at, best].astype(np.int64)]))
        every = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
        return pa.table([pa.array(every[:, i]) for i in range(4)], ["query_id", "row", "vec_id", "score"])

    key = ["cell", "part", "turn"]
    turn = lambda df: df.withColumn("turn", F.pmod(F.xxhash64("row"), F.lit(query_blocks)))
    sizes = F.element_at(F.create_map(*(F.lit(int(x)) for pair in zip(cell, blocks, strict=True) for x in pair)), F.col("cell"))
    asked = turn(grouped.where("query").select("vec_id", "vector", "row").mapInArrow(route, "vec_id long, vector array<double>, row long, cell long, part long"))
    held = grouped.select("vec_id", "vector", "row", "cell", F.pmod(F.xxhash64("row"), sizes).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("turn"))
    found = asked.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(solve, result)
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
