"""Token ids in flat binary files that training jobs can map into memory.

A file holds the ids of a run of documents as unsigned integers, two bytes each
if the vocabulary allows it, else four, little-endian. Then come the documents'
offsets in ids, as 64-bit integers, one more than there are documents. A manifest
table names the files. Ids count on from file to file by the prefix sums of
the files' sizes.

Each attempt of a task writes a file of its own name, and only the attempt
that Spark commits gets into the manifest. So lost executors leave at most
unused files behind.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import stored
from podium.llm.words import Words, WordTable, by_position, pieces, texts_of

MANIFEST = "part long, path string, width int, doc_ids array<bigint>, n_tokens long"


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    That is exact for a tokenizer that drops white space and splits words at
    it; with any other, whole texts are encoded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.table = Tokenizer.from_file(path), WordTable(self._encode_words)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        steps = {x["type"] for x in (spec["normalizer"] or {}).get("normalizers", [])}
        self.by_word = split.get("behavior") == "Removed" and split.get("invert") and steps <= {"NFC", "Replace", "Lowercase"} and "\\s" in str(split["pattern"])
        self.lower = self.by_word and "Lowercase" in steps
        suffix = spec["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.last[[i for x, i in self.tokenizer.get_vocab().items() if suffix and x.endswith(suffix)]] = True

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str], at_once: int = 512) -> list[bytes]:
        """Words of letters are encoded many at once, and told apart by the tokens that end a word."""
        found = dict.fromkeys(words, b"")
        letters = [x for x in words if x.isalpha()]
        for i in range(0, len(letters), at_once):
            own = letters[i : i + at_once]
            ids = self._encode([" ".join(own)])[0]
            ends = 4 * (np.flatnonzero(self.last[np.frombuffer(ids, "<u4")]) + 1)
            parts = [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)] if len(ends) == len(own) else self._encode(own)
            found.update(zip(own, parts, strict=True))
        rest = [x for x in words if not x.isalpha()]
        found.update(zip(rest, self._encode(rest), strict=True))
        return list(found.values())

    def _parts(self, word: str) -> tuple[str, str]:
        """A word of letters in lower case, and the punctuation after it, which is a token of its own."""
        stem = word.rstrip(".,;:!?")
        small = stem.lower()
        # A dotted capital I becomes an i and a combining dot, which forms one token with punctuation after it.
        if self.lower and stem.isalpha() and "Σ" not in stem and (small.isalpha() or stem == word):
            return small, word[len(stem) :]
        return word, ""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if not self.by_word:
            found = self._encode(texts.to_pylist())
            return np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found], np.int64)
        words = Words(texts)
        parts = self.table.find([x for word in words.table for x in self._parts(word)])
        ids, starts = by_position([a + b for a, b in zip(parts[::2], parts[1::2], strict=True)], words.codes, words.starts)
        return ids, np.diff(starts)


@cache
def word_encoder(path: str) -> WordEncoder:
    """One table of words for all tasks of a Python worker."""
    return WordEncoder(path)


def _append(ids: np.ndarray, counts: np.ndarray, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's ids with ``end_id`` after them."""
    if end_id is None:
        return ids, counts
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = None) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) in ascending order of ``doc_id``.

    Whole texts are encoded without special tokens; ``end_id`` follows each
    document. A null text is empty, and a null ``doc_id`` sorts first; repeated
    ids keep all their rows. Returns the manifest, one row for each file; an
    empty table gives an empty one. ``folder`` is a path or URI that all
    executors share and :mod:`pyarrow.fs` can write. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = word_encoder(tokenizer)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id or 0) <= 1 << 16 else 4
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        path, doc_ids, counts = f"{base}/{uuid.uuid4().hex}.ids", [], [np.zeros(1, np.int64)]
        with store.open_output_stream(path) as out:
            for batch in pieces(batches, limit=4 << 20):
                ids, lengths = _append(*encoder.encode(texts_of(batch)), end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                doc_ids.append(batch["doc_id"])
                counts.append(lengths)
            offsets = np.cumsum(np.concatenate(counts))
            out.write(offsets.astype("<i8").tobytes())
        if doc_ids:
            every = pa.concat_arrays(doc_ids)
            row = [[TaskContext.get().partitionId()], [path], [width], pa.ListArray.from_arrays([0, len(every)], every), [int(offsets[-1])]]
            yield pa.RecordBatch.from_arrays([pa.array(row[0], pa.int64()), pa.array(row[1]), pa.array(row[2], pa.int32()), row[3], pa.array(row[4], pa.int64())], ["part", "path", "width", "doc_ids", "n_tokens"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents read from mapped files: ``doc_id``, ``start``, ``n_tokens``, ``tokens``.

    ``start`` counts the ids of all documents before it, over all files.
    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = manifest.select("part", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                n, width, size = len(row["doc_ids"]), row["width"], row["n_tokens"] * row["width"]
                file = pa.memory_map(row["path"]) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(row["path"])
                with file:
                    offsets = np.frombuffer(file.read_at(8 * (n + 1), size), "<i8")
                    at = 0
                    while at < n:
                        end = min(n, max(at + 1, int(np.searchsorted(offsets, offsets[at] + (2 << 20)))))
                        own = offsets[at : end + 1]
                        ids = np.frombuffer(file.read_at(int(own[-1] - own[0]) * width, int(own[0]) * width), f"<u{width}").astype("<u4")
                        tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - at, [None, pa.py_buffer((own - own[0]) * 4), pa.py_buffer(ids)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(row["doc_ids"][at:end], pa.int64()), pa.array(own[:-1] + row["base"]), pa.array(np.diff(own)), tokens.cast(pa.binary())],
                            ["doc_id", "start", "n_tokens", "tokens"],
                        )
                        at = end

    files = manifest.join(bases, "part").repartition("path")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")
