"""Toxic documents and the sentences that make them so.

Only documents are labelled, while the insult sits in one sentence: each
sentence gets a probability from its words, and a document is toxic unless none
of its sentences is (noisy-or). Fitting the documents' labels through that
formula teaches the words' weights, which then also point to the sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.llm.labels import labelled_sample
from podium.llm.tables import stored
from podium.llm.words import Words, pieces, ranges, texts_of

MARKS = re.compile(r"[\W_]+")
ADDED = "score double, sentences array<struct<first_word:int,n_words:int,score:double>>"


def signs(word: str) -> set[str]:
    """What may tell of a word: itself, in letters and digits only, and its first 4, 5 and 6 characters.

    Beginnings catch a stem in all its inflections and compounds.
    """
    word = MARKS.sub("", word.lower())
    return {word + "$", word[:4], word[:5], word[:6]} if len(word) > 3 else {word + "$"} if word else set()


@dataclass
class Sentences:
    """The sentences of some texts, and the known signs in them.

    ``owner`` has each sentence's text, ``first`` and ``length`` its words.
    ``hit`` and ``word`` pair sentences with numbers of known signs, once each.
    """

    owner: np.ndarray
    first: np.ndarray
    length: np.ndarray
    hit: np.ndarray
    word: np.ndarray


def sentences(texts: pa.Array, numbers: dict[str, int]) -> Sentences:
    """Split texts after words that end in a full stop, question or exclamation mark."""
    words = Words(texts)
    ends = np.fromiter((x.rstrip("\"')]*")[-1:] in (".", "!", "?") for x in words.table), bool, len(words.table))[words.codes]
    known = [[numbers[s] for s in signs(x) if s in numbers] for x in words.table]
    each = np.fromiter(map(len, known), np.int64, len(known))
    flat = np.fromiter((n for x in known for n in x), np.int64, each.sum())
    opens = np.zeros(len(ends) + 1, bool)
    opens[1:] = ends
    opens[words.starts] = True
    opens = opens[:-1]
    first = np.flatnonzero(opens)
    owner = np.searchsorted(words.starts, first, side="right") - 1
    at = np.flatnonzero(each[words.codes])
    codes = words.codes[at]
    sentence = np.repeat((np.cumsum(opens) - 1)[at], each[codes])
    pairs = np.unique(np.column_stack([sentence, flat[ranges((np.cumsum(each) - each)[codes], each[codes])]]), axis=0)
    return Sentences(owner, first - words.starts[owner], np.diff(np.append(first, len(ends))), pairs[:, 0], pairs[:, 1])


@dataclass
class SentenceModel:
    """A weight for each known sign, and one that every sentence has."""

    numbers: dict[str, int]
    weights: np.ndarray
    base: float

    def odds(self, found: Sentences) -> np.ndarray:
        return self.base + np.bincount(found.hit, self.weights[found.word], len(found.owner))


def noisy_or(odds: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The log of the chance that no sentence of a text is toxic, negated."""
    return np.bincount(owner, np.logaddexp(0, odds), n)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_words: int = 2_000, steps: int = 400) -> SentenceModel:
    """Fit on at most ``max_rows`` labelled documents and ``max_words`` telling signs of words.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null in either
    are left out. The signs are those whose share of toxic documents differs
    most from that of others, by the chi-squared statistic. Without labelled
    documents, no text is toxic.
    """
    sample = stored(labelled_sample(docs, labels, max_rows), "toxicity-sample")

    def vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(texts_of(batch))
            known, flat, each = {}, [], []
            for found in map(signs, words.table):
                flat += [known.setdefault(s, len(known)) for s in found]
                each.append(len(found))
            flat, each = np.array(flat, np.int64), np.array(each, np.int64)
            owner = np.repeat(np.arange(batch.num_rows), words.counts)
            at = ranges((np.cumsum(each) - each)[words.codes], each[words.codes])
            pairs = np.unique(np.repeat(owner, each[words.codes]) * len(known) + flat[at])
            bad = np.array(batch["label"].to_pylist(), float)[pairs // max(len(known), 1)]
            counts = [np.bincount(pairs % max(len(known), 1), w, len(known)).astype(np.int64) for w in (None, bad)]
            yield pa.RecordBatch.from_arrays([pa.array(list(known), pa.string()), *map(pa.array, counts)], ["word", "n", "bad"])

    total, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    counts = sample.mapInArrow(vocabulary, "word string, n long, bad long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    expected = F.col("n") * toxic / max(total, 1)
    telling = counts.where((F.col("bad") >= 3) & (F.col("bad") > 2 * expected)).withColumn("chi", (F.col("bad") - expected) ** 2 / expected).where("chi > 10")
    numbers = {r["word"]: i for i, r in enumerate(telling.orderBy(F.desc("chi"), "word").limit(max_words).collect())}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found, label = sentences(texts_of(batch), numbers), batch["label"].to_pylist()
            sizes = np.bincount(found.owner, minlength=batch.num_rows)
            at = np.split(np.arange(len(found.hit)), np.searchsorted(found.owner[found.hit], np.arange(1, batch.num_rows)))
            start = np.cumsum(sizes) - sizes
            rows = [{"label": y, "n": int(n), "hit": (found.hit[i] - s).tolist(), "word": found.word[i].tolist()} for y, n, s, i in zip(label, sizes, start, at, strict=True)]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("label", pa.int32()), ("n", pa.int64()), ("hit", pa.list_(pa.int64())), ("word", pa.list_(pa.int64()))]))

    rows = sorted(map(tuple, sample.mapInArrow(measure, "label int, n long, hit array<long>, word array<long>").collect()))
    return _fit(rows, numbers, steps)


def _fit(rows: list[tuple], numbers: dict[str, int], steps: int) -> SentenceModel:
    """Adam on the noisy-or likelihood; sentences without known signs count together."""
    weights, y, plain_ones = np.zeros(len(numbers) + 1), np.array([r[0] for r in rows], float), np.zeros(len(rows))
    owner, hit, word = [], [], []
    for i, (_, n, at, own) in enumerate(rows):
        places = {s: len(owner) + k for k, s in enumerate(dict.fromkeys(at))}
        owner += [i] * len(places)
        plain_ones[i] = n - len(places)
        hit += [places[s] for s in at]
        word += own
    owner, hit, word = (np.array(x, np.int64) for x in (owner, hit, word))
    weights[-1] = -8.0
    if not y.any():
        return SentenceModel(numbers, weights[:-1], -50.0)
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        odds = weights[-1] + np.bincount(hit, weights[word], len(owner))
        none = noisy_or(odds, owner, len(y)) + plain_ones * np.logaddexp(0, weights[-1])
        pull = np.where(y > 0, 1 / np.expm1(np.clip(none, 1e-9, 500)), -1.0)
        each = pull[owner] / (1 + np.exp(-odds))
        slope = np.append(np.bincount(word, each[hit], len(numbers)), each.sum() + (pull * plain_ones).sum() / (1 + np.exp(-weights[-1])))
        slope[:-1] -= 0.05 * weights[:-1]
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        weights += 0.1 * speed / (1 - 0.9**step) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(numbers, weights[:-1], float(weights[-1]))


def score_toxicity(docs: DataFrame, model: SentenceModel, sentence_score: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` and the offending ``sentences``, which replace columns of these names.

    A sentence is given by its first word and number of words, both counted
    between white space, if its own score is at least ``sentence_score``. A null
    or empty text scores 0. All rows and other columns are kept.
    """
    docs = docs.withColumn("text", F.col("text").cast("string")).drop("score", "sentences")
    schema = T.StructType(docs.schema.fields + T.StructType.fromDDL(ADDED).fields)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = sentences(texts_of(batch), model.numbers)
            odds = model.odds(found)
            bad: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            own = 1 / (1 + np.exp(-odds))
            for i in np.flatnonzero(own >= sentence_score):
                bad[found.owner[i]].append({"first_word": int(found.first[i]), "n_words": int(found.length[i]), "score": float(own[i])})
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(-np.expm1(-noisy_or(odds, found.owner, batch.num_rows))), pa.array(bad, kind)], schema.names)

    return docs.mapInArrow(score, schema)
