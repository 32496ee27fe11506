"""The words of a batch of texts as codes into a table of its distinct words.

Operators that run in Arrow batches do their costly work once for each
distinct word and then look results up by position with numpy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with about ``limit`` bytes of text or one row, so memory stays bounded.

    Workers serve one task after another, so what a task no longer needs is given back at its end.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, done + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The texts of a batch, null as empty, in an array that begins at offset 0."""
    return pa.concat_arrays([pc.fill_null(batch[column], "")]).cast(pa.large_string())


def recoded(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """The texts with each byte replaced by what ``table`` holds for it; ``texts`` is from :func:`texts_of`."""
    _, offsets, data = texts.buffers()
    return pa.Array.from_buffers(texts.type, len(texts), [None, offsets, pa.py_buffer(table[np.frombuffer(data or b"", np.uint8)])])


def lower_case(spaces: bytes = b"") -> np.ndarray:
    """A table for :func:`recoded` that puts A to Z in lower case and makes ``spaces`` blanks."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(spaces, np.uint8)] = 32
    return table


class Words:
    """White-space separated words: ``table[codes[starts[i]:starts[i + 1]]]`` are those of text ``i``.

    White space is that of ASCII, or with ``wide`` that of all scripts, no-break and ideographic blanks included.
    """

    def __init__(self, texts: pa.Array, wide: bool = False):
        split = (pc.utf8_split_whitespace if wide else pc.ascii_split_whitespace)(texts)
        words = split.values.dictionary_encode()
        codes, starts = words.indices.to_numpy(), split.offsets.to_numpy().astype(np.int64)
        self.table: list[str] = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        # Leading and trailing white space makes empty words; they go.
        empty = self.table.index("") if "" in self.table else -1
        if empty >= 0:
            kept = codes != empty
            starts = np.concatenate([[0], np.cumsum(kept)])[starts]
            codes = codes[kept]
        self.codes, self.starts = codes, starts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` within each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


class WordTable:
    """Token ids of distinct words, as little-endian 32-bit integers, each word encoded once.

    Beyond ``limit`` words, only those of the latest texts are kept; the others
    are encoded anew when they come again.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self.encode, self.limit, self.ids = encode, limit, {}

    def find(self, words: list[str]) -> list[bytes]:
        missing = [x for x in dict.fromkeys(words) if x not in self.ids]
        self.ids.update(zip(missing, self.encode(missing), strict=True))
        found = [self.ids[x] for x in words]
        if len(self.ids) > self.limit:
            self.ids = dict(zip(words, found, strict=True))
        return found


def by_position(found: list[bytes], codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of texts whose words are ``found[codes]``, and where each text's ids begin."""
    lengths = np.fromiter((len(x) // 4 for x in found), np.int64, len(found))
    each = lengths[codes]
    ids = np.frombuffer(b"".join(found), "<i4")[ranges((np.cumsum(lengths) - lengths)[codes], each)]
    return ids, np.concatenate([[0], np.cumsum(each)])[starts]
