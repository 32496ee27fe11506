"""Phrases whose words occur together more often than their parts suggest.

Each batch of texts counts its phrases in weighted acyclic automata: the sorted phrases share the states of their
common beginnings, and a phrase's count is the weight at its end. Automata are cut by the phrases' first words,
and those that begin alike are united by adding their weights. What is frequent is then joined with itself,
each phrase's path with the paths of its parts, to look up the parts' counts.

A phrase can only be frequent if the shorter phrases in it are. So shorter phrases are counted first, and a filter of bounded
size keeps longer ones out of the automata that have no chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.decontamination import shingles
from podium.llm.hashes import HashFilter
from podium.llm.tables import stored
from podium.llm.words import Words, lower_case, pieces, recoded, texts_of

# Full stops, commas and the like, and line ends, separate pieces of text; no phrase goes across.
BREAKS = lower_case()
BREAKS[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = 10
PATHS = 4_000_000


@dataclass
class Automaton:
    """A weighted acyclic automaton that accepts paths of one length, in order.

    ``symbols[d]`` are the transitions from all states at depth ``d``, those of one state together;
    ``fans[d]`` says how many transitions follow each of them. ``weights`` belong to the last ones.
    """

    symbols: list[np.ndarray]
    fans: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def of(cls, columns: list[np.ndarray], weights: np.ndarray) -> Automaton:
        """From paths, given by their symbols at each depth; weights of equal paths are added."""
        order = np.lexsort(columns[::-1])
        columns, new, fresh = [c[order] for c in columns], np.zeros(len(order), bool), []
        new[:1] = True
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
            fresh.append(np.flatnonzero(new))
        fans = [np.diff(np.searchsorted(b, np.append(a, len(order)))) for a, b in zip(fresh, fresh[1:], strict=False)]
        total = np.add.reduceat(weights[order], fresh[-1]) if len(order) else weights
        return cls([c[i] for c, i in zip(columns, fresh, strict=True)], fans, total)

    def paths(self) -> list[np.ndarray]:
        """The symbols of all paths at each depth."""
        columns = [self.symbols[-1]]
        reach = np.ones(len(self.symbols[-1]), np.int64)
        for symbols, fans in zip(self.symbols[-2::-1], self.fans[::-1], strict=True):
            reach = np.add.reduceat(reach, np.cumsum(fans) - fans) if len(fans) else fans
            columns.insert(0, np.repeat(symbols, reach))
        return columns

    @classmethod
    def union(cls, automata: list[Automaton]) -> Automaton:
        return cls.of([np.concatenate(c) for c in zip(*(a.paths() for a in automata), strict=True)], np.concatenate([a.weights for a in automata]))

    def row(self) -> dict:
        return {"symbols": [x.tobytes() for x in self.symbols], "fans": [x.astype(np.uint32).tobytes() for x in self.fans], "weights": self.weights.tobytes()}

    @classmethod
    def read(cls, row: dict) -> Automaton:
        fans = [np.frombuffer(x, np.uint32).astype(np.int64) for x in row["fans"]]
        return cls([np.frombuffer(x, np.uint64) for x in row["symbols"]], fans, np.frombuffer(row["weights"], np.int64))


class Text:
    """The words of a batch: ``words.table[codes]``, with their hashes, language and piece."""

    def __init__(self, batch: pa.RecordBatch):
        from xxhash import xxh64_intdigest

        split = pc.split_pattern(recoded(texts_of(batch), BREAKS), "\n")
        self.words = Words(split.values)
        self.hashes = np.fromiter(map(xxh64_intdigest, self.words.table), np.uint64, len(self.words.table))
        self.codes = self.words.codes
        self.piece = np.repeat(np.arange(len(self.words.counts)), self.words.counts)
        langs = batch["lang"].dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(self.words.starts[split.offsets.to_numpy()]))
        self.lang_hashes = np.array([xxh64_intdigest(x) for x in self.langs], np.uint64)


def _keys(symbols: list[np.ndarray]) -> np.ndarray:
    """A hash of each path."""
    return shingles(np.stack(symbols, 1).reshape(-1), len(symbols))[:: len(symbols)]


def _words(docs: DataFrame) -> DataFrame:
    """``lang``, ``word``, their hashes ``path`` and the number ``a`` of occurrences."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text = Text(batch)
            size = max(1, len(text.hashes))
            pairs, n = np.unique(text.lang * np.int64(size) + text.codes, return_counts=True)
            lang, word = pairs // size, pairs % size
            path = np.stack([text.lang_hashes[lang], text.hashes[word]], 1).reshape(-1).view(np.int64)
            path = pa.ListArray.from_arrays(pa.array(np.arange(0, len(path) + 1, 2, dtype=np.int32)), pa.array(path))
            names = [pa.array([table[i] for i in at], pa.string()) for table, at in ((text.langs, lang), (text.words.table, word))]
            yield pa.RecordBatch.from_arrays([*names, path, pa.array(n)], ["lang", "word", "path", "a"])

    counts = docs.mapInArrow(tally, "lang string, word string, path array<long>, a long")
    return counts.groupBy("lang", "word", "path").agg(F.sum("a").alias("a"))


def _frequent(docs: DataFrame, lengths: list[int], shorter: HashFilter, least: int, slots: int) -> DataFrame:
    """``path`` and count ``a`` of the phrases of these lengths that occur ``least`` times; ``shorter`` knows those with a word less than the first length."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            text = Text(batch)
            lang, hashes = text.lang_hashes[text.lang], text.hashes[text.codes]
            known = lengths[0] - 1
            at = np.flatnonzero(text.piece[: max(0, len(hashes) - known + 1)] == text.piece[known - 1 :])
            at = at[shorter(_keys([lang[at], *(hashes[at + i] for i in range(known))]))]
            rows = []
            for length in lengths:
                # Both the phrase without its last and that without its first word must be left.
                at = at[:-1][(at[1:] == at[:-1] + 1) & (text.piece[at[:-1]] == text.piece[np.minimum(at[:-1] + length - 1, len(hashes) - 1)])]
                columns = [lang[at], *(hashes[at + i] for i in range(length))]
                slot = (columns[1] ^ columns[2] * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(slots)
                order = np.argsort(slot, kind="stable")
                for part in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1):
                    if len(part):
                        rows.append({"length": length, "slot": int(slot[part[0]])} | Automaton.of([c[part] for c in columns], np.ones(len(part), np.int64)).row())
            for i in range(0, len(rows), 64):
                yield pa.RecordBatch.from_pylist(rows[i : i + 64], schema)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, held, size = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if own != (row["length"], row["slot"]):
                    yield from finished(held)
                    own, held, size = (row["length"], row["slot"]), [], 0
                held.append(Automaton.read(row))
                size += len(held[-1].weights)
                if size > PATHS + 2 * len(held[0].weights):
                    held, size = [Automaton.union(held)], 0
        yield from finished(held)

    def finished(held: list[Automaton]) -> Iterator[pa.RecordBatch]:
        if held:
            whole = Automaton.union(held)
            often = whole.weights >= least
            columns = [c[often] for c in whole.paths()]
            path = np.stack(columns, 1).reshape(-1).view(np.int64)
            path = pa.ListArray.from_arrays(pa.array(np.arange(0, len(path) + 1, len(columns), dtype=np.int32)), pa.array(path))
            yield pa.RecordBatch.from_arrays([path, pa.array(whole.weights[often]), pa.array(_keys(columns).view(np.int64))], ["path", "a", "key"])

    schema = pa.schema([("length", pa.int32()), ("slot", pa.int32()), ("symbols", pa.list_(pa.binary())), ("fans", pa.list_(pa.binary())), ("weights", pa.binary())])
    automata = docs.mapInArrow(build, "length int, slot int, symbols array<binary>, fans array<binary>, weights binary")
    return automata.repartition(slots, "slot").sortWithinPartitions("length", "slot").mapInArrow(unite, "path array<long>, a long, key long")


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, k: int = 2_000) -> DataFrame:
    """The ``k`` best phrases of each language: ``lang``, ``rank``, ``phrase``, its count ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns don't matter, and repeated rows count as often as they occur. Phrases have two to
    ``longest`` words and occur ``least`` times or more, all within a piece of text between marks or line ends. Only A to Z are put
    in lower case. The score compares a phrase's count with that expected from its parts ``l`` and ``r``, cut where that is least; ``n`` is the number of
    the language's words. Phrases that only ever occur within a longer one are left out. Equal scores are in the order of the count, then of the phrase.
    Words are told apart by 64-bit hashes.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    slots = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = stored(_words(texts), "words")
    totals = words.groupBy("lang").agg(F.sum("a").alias("n"), F.first(F.get("path", F.lit(0))).alias("first"))
    common = words.where(F.col("a") >= least)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path = batch["path"].flatten().to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(_keys([path[::2], path[1::2]]).view(np.int64))], ["key"])

    frequent, shorter = common.select("path", "a"), HashFilter(stored(common.select("path").mapInArrow(keyed, "key long"), "common-words"))
    for lengths in ([2], [3], list(range(4, longest + 1))):
        if lengths and lengths[0] <= longest:
            found = stored(_frequent(texts, lengths, shorter, least, slots), "phrases")
            frequent, shorter = frequent.unionByName(found.select("path", "a")), HashFilter(found.select("key"))

    # Each phrase at each cut, with the counts of both parts.
    cuts = frequent.where(F.size("path") > 2).withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("path") - 2)))
    cuts = cuts.withColumn("left", F.slice("path", 1, F.col("cut") + 1)).withColumn("right", F.concat(F.slice("path", 1, 1), F.slice("path", F.col("cut") + 2, F.size("path"))))
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select(F.col("path").alias(part), F.col("a").alias(count)), part)
    cuts = stored(cuts.withColumn("first", F.get("path", F.lit(0))).join(totals, "first"), "cuts")
    big = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", big("a") * big("n") * F.lit(1_000).cast("decimal(4,0)"), big("l") * big("r"))
    worst = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("worst")
    scored = cuts.groupBy("lang", "path", "a", "n").agg(worst).select("lang", "path", "a", "n", "worst.*")
    # A longer phrase with the same count makes the two in it that have one word less superfluous.
    inner = cuts.where((F.size("path") > 3) & (F.col("l") == F.col("a")) & (F.col("cut") == F.size("path") - 2)).select(F.col("left").alias("path"))
    inner = inner.union(cuts.where((F.size("path") > 3) & (F.col("r") == F.col("a")) & (F.col("cut") == 1)).select("right"))
    scored = scored.join(inner.distinct(), "path", "left_anti")

    # The best of each slice of a language, then of all, still with all that are equal to the last; only these need their words.
    order = [F.desc("score"), F.desc("a")]
    for group in (["lang", F.pmod(F.xxhash64("path"), F.lit(slots))], ["lang"]):
        scored = scored.withColumn("place", F.rank().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("place") <= k)
    best = stored(scored.drop("place"), "best-phrases")
    spelled = best.select("lang", F.col("path").alias("all"), F.posexplode(F.slice("path", 2, longest)).alias("at", "hash"))
    names = common.select("lang", "word", F.get("path", F.lit(1)).alias("hash"))
    spelled = spelled.join(names, ["lang", "hash"]).groupBy(F.col("all").alias("path")).agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    best = best.join(spelled, "path").withColumn("phrase", F.array_join("words.word", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
