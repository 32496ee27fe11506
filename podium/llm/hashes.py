"""Summaries of hashes over whole tables, in arrays of bounded size that all tasks can hold."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashFilter:
    """Passes all hashes of a table, and few others: a bit is set for the first bits of each.

    It has some 16 bits for each hash, up to 2^``max_bits`` (128 MB at 30). Beyond that, more of the others
    pass as well, so what relies on it may only take longer, never change its result. The first column of
    ``hashes``, a written table, is read twice.
    """

    def __init__(self, hashes: DataFrame, max_bits: int = 30):
        known = hashes.select(F.col(hashes.columns[0]).alias("hash"))
        bits = min(max_bits, max(12, (16 * known.count()).bit_length()))
        self.shift = np.uint64(64 - bits)
        first = F.shiftrightunsigned("hash", 64 - bits)
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), first.bitwiseAND(63).cast("int"))
        words = known.groupBy(F.shiftright(first, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
        self.words = np.zeros(1 << (bits - 6), np.int64)
        self.words[words["word"].to_numpy()] = words["bits"].to_numpy()

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        first = hashes >> self.shift
        return (self.words[first >> np.uint64(6)] >> (first & np.uint64(63)).astype(np.int64) & 1).astype(bool)


def shared_hashes(docs: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray]) -> DataFrame:
    """``hash`` and ``n`` of all hashes that occur twice or more in ``docs``, each hash as its first 38 bits or more.

    ``hashes`` gives those of a batch, in an array of its own. They travel sorted and as differences, which takes some three bytes each.
    """
    bits = max(6, min(20, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 1))
    low = np.uint64(32 - bits)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = hashes(batch)
            found >>= low
            found.sort()
            ends = np.append(np.searchsorted(found, np.arange(1 << bits, dtype=np.uint64) << np.uint64(32)), len(found))
            parts, planes = np.flatnonzero(np.diff(ends)), []
            for part in parts:
                steps = np.diff(found[ends[part] : ends[part + 1]].astype("<u4"), prepend=np.uint32(0))
                # The four bytes of all steps one after the other: the highest are mostly zero and compress well.
                planes.append(steps.view(np.uint8).reshape(-1, 4).T.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(planes, pa.binary())], ["part", "steps"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held = None, []
        for batch in batches:
            for part, steps in zip(batch["part"].to_pylist(), batch["steps"].to_pylist(), strict=True):
                if part != own and held:
                    yield repeated(own, held)
                    held = []
                own = part
                held.append(np.cumsum(np.ascontiguousarray(np.frombuffer(steps, np.uint8).reshape(4, -1).T).view("<u4")[:, 0], dtype=np.uint32))
        if held:
            yield repeated(own, held)

    def repeated(part: int, held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        found = (found[n > 1].astype(np.uint64) | np.uint64(part) << np.uint64(32)) << low
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n[n > 1])], ["hash", "n"])

    parts = docs.mapInArrow(sort, "part long, steps binary").repartition("part").sortWithinPartitions("part")
    return parts.mapInArrow(count, "hash long, n long")
