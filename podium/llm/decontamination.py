"""Finds passages of a benchmark in documents.

For each benchmark item, a document is read through windows of as many words as the
item has; a shorter document is one window as a whole. A window's SimHash is looked
up by its eight blocks of eight bits: if it is within 23 bits of an item's, one block
differs by two bits at most. What is found is then compared exactly, by the weighted
Jaccard similarity of shingles, a shingle's weight being its number of occurrences.

At a similarity of 0.8, SimHashes of a few dozen shingles differ by ten bits on
average and practically never by over 23; a document of four shingles differs so much
from a similar item of five once in 4,000 times. Windows without the least number of the
items' shingles that such a similarity takes are passed over beforehand.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.words import Words, pieces, texts_of

MARKS = re.compile(r"[\W_]+")
RADIUS, NEAR = 23, 2
BITS = np.array([i.bit_count() for i in range(256)], np.uint8)


def word_hashes(words: list[str]) -> np.ndarray:
    """A hash of each word's letters and digits in lower case; 0 if it has none."""
    from xxhash import xxh64_intdigest

    plain = (MARKS.sub("", x.lower()) for x in words)
    return np.fromiter((xxh64_intdigest(x) | 1 if x else 0 for x in plain), np.uint64, len(words))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def simhash(windows: np.ndarray) -> np.ndarray:
    """The fingerprint of each row of shingles, as eight bytes."""
    bits = np.unpackbits(windows.view(np.uint8).reshape(*windows.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(1, dtype=np.int32) > windows.shape[1], axis=1)


def similarity(a: np.ndarray, b: Counter) -> float:
    """Weighted Jaccard: shared occurrences over all."""
    shared = sum((Counter(a.tolist()) & b).values())
    return shared / (len(a) + b.total() - shared)


@dataclass
class Items:
    """Benchmark items of one length in words."""

    ids: list[int] = field(default_factory=list)
    shingles: list[np.ndarray] = field(default_factory=list)

    def index(self) -> Items:
        self.known = np.unique(np.concatenate(self.shingles))
        self.counts = [Counter(x.tolist()) for x in self.shingles]
        self.prints = np.concatenate([simhash(x[None]) for x in self.shingles])
        # near[b][v]: which items have a block b that differs from v by NEAR bits at most.
        self.near = [BITS[np.arange(256, dtype=np.uint8)[:, None] ^ self.prints[:, b]] <= NEAR for b in range(8)]
        return self

    def search(self, own: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """Item, first word and similarity of the windows of a document's shingles that match."""
        n = len(self.shingles[0])
        size = min(n, len(own))
        # Even if all of a shorter document is in the item, the rest of the item counts against it.
        if size < max(1, least * n - 1e-9):
            return
        known = np.concatenate([[0], np.cumsum(np.isin(own, self.known))])
        starts = np.flatnonzero(known[size:] - known[:-size] >= least * (n + size) / (1 + least) - 1e-9)
        for i in range(0, len(starts), 1_000):
            windows = own[starts[i : i + 1_000, None] + np.arange(size)]
            prints = simhash(windows)
            found = np.logical_or.reduce([self.near[b][prints[:, b]] for b in range(8)])
            for w, item in np.argwhere(found):
                if BITS[prints[w] ^ self.prints[item]].sum() <= RADIUS and (s := similarity(windows[w], self.counts[item])) >= least:
                    yield item, int(starts[i + w]), s


def _contained(docs: DataFrame, rows: list, shingle: int, least: float) -> DataFrame:
    """Matches with the items of ``rows``, which are few enough to be sent to all executors."""
    by_length: dict[tuple[int, int], Items] = defaultdict(Items)
    words = Words(pa.array([text or "" for _, text in rows], pa.large_string()), wide=True)
    every = word_hashes(words.table)[words.codes]
    for (item_id, _), start, end in zip(rows, words.starts, words.starts[1:], strict=False):
        if len(hashes := every[start:end][every[start:end] > 0]):
            group = by_length[min(shingle, len(hashes)), len(hashes)]
            group.ids.append(item_id)
            group.shingles.append(shingles(hashes, min(shingle, len(hashes))))
    groups = {k: v.index() for k, v in by_length.items()}
    known = {size: np.unique(np.concatenate([g.known for k, g in groups.items() if k[0] == size])) for size, _ in groups}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(texts_of(batch), wide=True)
            hashes = word_hashes(words.table)[words.codes]
            starts = np.concatenate([[0], np.cumsum(hashes > 0)])[words.starts]
            hashes, found = hashes[hashes > 0], []
            for size, every in known.items():
                runs = shingles(hashes, size)
                hits = np.concatenate([[0], np.cumsum(every[np.minimum(np.searchsorted(every, runs), len(every) - 1)] == runs), np.full(size, 0)])
                hits[len(runs) + 1 :] = hits[len(runs)]
                for i in np.flatnonzero(hits[starts[1:]] > hits[starts[:-1]]) if len(runs) else ():
                    own, best = runs[starts[i] : max(starts[i], starts[i + 1] - size + 1)], {}
                    for (k, length), items in groups.items():
                        if k == size:
                            for item, at, s in items.search(own, least):
                                best[length, item] = max(best.get((length, item), (0, 0)), (s, -at))
                    found += [(int(i), groups[size, n].ids[item], -at, min(n, len(own) + size - 1), s) for (n, item), (s, at) in best.items()]
            columns = list(zip(*found, strict=True)) if found else [[]] * 5
            ids = batch["doc_id"].take(pa.array(columns[0], pa.int64()))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, t) for c, t in zip(columns[1:], kinds, strict=True))], ["doc_id", "item_id", "first_word", "n_words", "similarity"])

    return docs.mapInArrow(search, "doc_id long, item_id long, first_word int, n_words int, similarity double")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, least: float = 0.8, at_once: int = 20_000) -> DataFrame:
    """Each document with each item of ``benchmark`` it holds, and the window most like the item.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``.
    Words are split at white space of any script and compared by their letters and digits,
    in lower case; ``first_word`` counts such words from 0, and ``n_words`` is the window's length: the item's, or that of a
    shorter document. Items shorter than ``shingle`` words match only as a
    whole; null texts and those without words never match. Of equally similar windows the first
    counts; repeated documents and repeated items are each reported. A larger benchmark is
    searched for ``at_once`` items at a time.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = max(1, -(-benchmark.count() // at_once))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    found = None
    for n in range(parts):
        rows = benchmark.where(part == n).select(F.col("item_id").cast("long"), F.col("text").cast("string")).collect()
        own = _contained(texts, rows, shingle, least)
        found = own if found is None else found.unionByName(own)
    return found
