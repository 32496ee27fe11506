"""SentencePiece ids of whole texts and back.

If no piece of a model goes on past a white-space marker, a marked word is
segmented alike wherever it stands. So each distinct marked word is segmented
once, kept in a table, and the ids are put together by the words' positions.
With any other model, whole texts are segmented.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.words import WordTable, by_position, pieces, ranges, texts_of

MARK = "\u2581"
# A word with all markers before it; the last one also takes those at the end of the text.
MARKED = re.compile(rf"[ {MARK}]+[^ {MARK}]+(?:[ {MARK}]+\Z)?|[ {MARK}]+\Z")


class MarkedWords:
    """Segments texts by their distinct marked words."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model)
        self.table = WordTable(lambda words: [np.array(x, "<i4").tobytes() for x in self.model.encode(words, num_threads=1)])
        names = (self.model.id_to_piece(i) for i in range(self.model.vocab_size()))
        plain = self.model.normalize(" \uff21  b ") == f"{MARK}{MARK}\uff21{MARK}{MARK}b{MARK}"
        self.by_word = plain and not any(MARK in x.lstrip(MARK) for x in names)

    def encode(self, texts: pa.Array, end: bool) -> pa.Array:
        """The ids of each text, with the end id after them if ``end``."""
        if not self.by_word:
            return pa.array(self.model.encode(texts.to_pylist(), num_threads=1, add_eos=end), pa.list_(pa.int32()))
        # Texts with runs of markers are cut by the pattern, all others at each blank.
        odd = np.flatnonzero(pc.match_substring_regex(texts, f"^ |  | $|{MARK}|^$").to_numpy(zero_copy_only=False))
        cut = [[x[1:] for x in MARKED.findall(" " + t)] for t in texts.take(pa.array(odd)).to_pylist()]
        usual = np.setdiff1d(np.arange(len(texts)), odd)
        split = pc.split_pattern(texts.take(pa.array(usual)), " ")
        words = pa.concat_arrays([split.values, pa.array([x for c in cut for x in c], split.type.value_type)]).dictionary_encode()
        counts = np.concatenate([np.diff(split.offsets.to_numpy()), [len(c) for c in cut]]).astype(np.int64)
        codes, table = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()

        # Back to the order of the texts.
        order = np.argsort(np.concatenate([usual, odd]))
        codes = codes[ranges((np.cumsum(counts) - counts)[order], counts[order])]
        ids, ends = by_position(self.table.find(table), codes, np.concatenate([[0], np.cumsum(counts[order])]))
        if end:
            ids, ends = np.insert(ids, ends[1:], self.model.eos_id()), ends + np.arange(len(ends))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))


@cache
def marked_words(model: str) -> MarkedWords:
    """One table for all tasks of a Python worker."""
    return MarkedWords(model)


def encode_subwords(docs: DataFrame, model: str, end: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``, as the sentencepiece library segments its whole text.

    A null text counts as empty; an empty text has the end id only. Rows with
    equal or null ids stay apart. Other columns don't matter.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = marked_words(model)
        for batch in pieces(batches, limit=4 << 20):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], table.encode(texts_of(batch), end)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


class PieceTexts:
    """Decodes ids by looking up each piece's bytes, which is what the library's decoder joins."""

    def __init__(self, model: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=model)
        found = [self._bytes(i) for i in range(self.model.vocab_size())]
        self.lengths = np.array([len(x) for x in found], np.int64)
        self.starts, self.flat = np.cumsum(self.lengths) - self.lengths, np.frombuffer(b"".join(found), np.uint8)

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        if self.model.is_control(i):
            return b""
        # No text decodes to byte 255, so the library takes over where the unknown piece occurs.
        return b"\xff" if self.model.is_unknown(i) else bytes([int(piece[3:-1], 16)]) if self.model.is_byte(i) else piece.replace(MARK, " ").encode()

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; the marker before the first word isn't part of it."""
        codes, bounds = ids.values.to_numpy()[ids.offsets[0].as_py() : ids.offsets[-1].as_py()], ids.offsets.to_numpy().astype(np.int64)
        bounds -= bounds[0]
        ends = np.concatenate([[0], np.cumsum(self.lengths[codes])])[bounds]
        text = self.flat[ranges(self.starts[codes], self.lengths[codes])]
        filled = np.flatnonzero(np.diff(ends))
        marked = filled[text[ends[filled]] == 32]
        text, ends = np.delete(text, ends[marked]), ends - np.searchsorted(marked, np.arange(len(ends)))
        found = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(ends), pa.py_buffer(text))
        try:
            found.validate(full=True)
        except pa.ArrowInvalid:
            return pa.array([self.model.decode(codes[a:b].tolist()) for a, b in zip(bounds, bounds[1:])], pa.string())
        return found.cast(pa.string())


def decode_subwords(encoded: DataFrame, model: str) -> DataFrame:
    """Add ``text``, decoded from ``ids`` as by the library; null ids count as none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = PieceTexts(model)
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                ids = pa.concat_arrays([pc.fill_null(batch["ids"], [])])
                yield pa.RecordBatch.from_arrays([batch["doc_id"], ids, texts.decode(ids)], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
