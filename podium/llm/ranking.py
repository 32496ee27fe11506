"""Ranks documents for queries by the words they share, exactly, with the Best Position Algorithm.

Documents are searched in blocks. Within a block, each query word has an impact list: its
documents by falling contribution to a score. A query reads its words' lists from the top,
a step at a time, and looks up each new document's contributions in all of them directly. A
list's best position ends its unbroken run of documents that were seen, in whichever list.
No unseen document can have more than the contributions at the best positions together, so
reading stops when these fall below the k-th score. The blocks' best are ranked at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.tables import stored
from podium.llm.words import Words, lower_case, pieces, ranges, recoded, texts_of

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
LETTERS = lower_case(bytes(x for x in range(128) if not chr(x).isalnum()))
CELLS = 1 << 24


def _postings(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``doc_id``, ``length`` in words, and the ``terms`` of the vocabulary that occur, with their ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(recoded(texts_of(batch), LETTERS))
            known = np.fromiter((vocabulary.get(x, -1) for x in words.table), np.int64, len(words.table))[words.codes]
            owner = np.repeat(np.arange(batch.num_rows), words.counts)
            pairs, counts = np.unique((owner * len(vocabulary) + known)[known >= 0], return_counts=True)
            ends = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x.astype(np.int32))) for x in (pairs % len(vocabulary), counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words.counts), *lists], ["doc_id", "length", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>")


class ImpactLists:
    """The lists of a block of documents: those of term ``t`` are ``docs[ends[t]:ends[t + 1]]``, by falling ``parts``."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, parts: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((-parts, terms))
        self.docs, self.parts = docs[order], parts[order]
        self.ends = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # For direct access.
        self.table = np.zeros((n_terms, n_docs), np.int32)
        self.table[terms, docs] = parts

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, step: int = 64) -> np.ndarray:
        """Scores of all documents, exact for the ``k`` best and those equal to the last of them; others may be 0."""
        scores, seen = np.zeros(self.table.shape[1], np.int64), np.zeros(self.table.shape[1], bool)
        full = self.ends[terms + 1] > self.ends[terms]
        terms, weights = terms[full], weights[full]
        start, stop = self.ends[terms], self.ends[terms + 1]
        read, position = start.copy(), start.copy()
        while len(terms):
            new = np.unique(self.docs[ranges(read, np.minimum(step, stop - read))])
            new = new[~seen[new]]
            seen[new] = True
            scores[new] = weights @ self.table[np.ix_(terms, new)].astype(np.int64)
            read = np.minimum(read + step, stop)
            # Best positions move on over what has been seen, up to two steps at once.
            ahead = np.minimum(2 * step, stop - position)
            rows = np.repeat(np.arange(len(terms)), ahead)
            at = ranges(position, ahead)
            position = position + ahead
            missed = ~seen[self.docs[at]]
            np.minimum.at(position, rows[missed], at[missed])
            bound = int(weights @ np.where(position < stop, self.parts[np.maximum(position - 1, start)], 0))
            if bound == 0 or len(scores) > k and bound < np.partition(scores, -k)[-k]:
                break
            step *= 2
        return scores


def _search(postings: DataFrame, queries: list[Counter], weights: np.ndarray, documents: int, words: int, k: int) -> DataFrame:
    """``query``, ``doc_id`` and ``score`` of each block's best documents."""
    asked = [(np.fromiter(q, np.int64, len(q)), np.fromiter((weights[t] * n for t, n in q.items()), np.int64, len(q))) for q in queries]
    size = max(1, CELLS // max(1, len(weights)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, size) for whole in batches for i in range(0, whole.num_rows, size)):
            each = batch["terms"].value_lengths().to_numpy(zero_copy_only=False)
            terms, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            length = 75 + 25 * batch["length"].to_numpy() * documents // max(1, words)
            parts = 10**9 * counts // (1_000 * counts + 12 * np.repeat(length, each))
            lists = ImpactLists(terms, np.repeat(np.arange(batch.num_rows), each), parts, len(weights), batch.num_rows)
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            found = []
            for number, (own, weight) in enumerate(asked):
                scores = lists.best(own, weight, k)
                least = max(1, np.partition(scores, -k)[-k]) if len(scores) > k else 1
                best = np.flatnonzero(scores >= least)
                best = best[np.lexsort((ids[best], -scores[best]))[:k]]
                found.append((np.full(len(best), number), best, scores[best]))
            query, best, scores = (np.concatenate(x) for x in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(query), batch["doc_id"].take(pa.array(best)), pa.array(scores)], ["query", "doc_id", "score"])

    return postings.mapInArrow(search, "query long, doc_id long, score long")


def _document_counts(postings: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["term", "n"])

    counts = postings.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_terms, np.int64)
    total[counts["term"].to_numpy()] = counts["n"].to_numpy()
    return total


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 20, part_bytes: int = 1 << 20) -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents for each query.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other columns don't matter. A
    word's weight grows with its rarity among the documents; its occurrences count less the more there are and the longer
    the document is. Scores are whole numbers, and equal ones are in the order of ``doc_id``, null last. Documents without
    any of a query's words aren't listed, so texts that are null or without words never are. Repeated documents are listed each;
    of repeated equal queries one counts, and different queries under one ``item_id`` are ranked apart. Some ``part_bytes`` of
    queries are sent to all tasks at a time; for more, documents are read again.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    asked = queries.select(F.col("item_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).distinct()
    parts = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes) or 1
    every = None
    for part in range(parts):
        rows = sorted(asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect(), key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
        words = Words(recoded(pa.array([r["text"] for r in rows], pa.large_string()), LETTERS))
        vocabulary = {x: i for i, x in enumerate(words.table)}
        postings = stored(_postings(texts, vocabulary or {"": 0}), "postings")
        documents, length = postings.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
        held = _document_counts(postings, len(vocabulary))
        weights = np.array([math.floor(1_000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        counters = [Counter(words.codes[a:b].tolist()) for a, b in zip(words.starts, words.starts[1:], strict=False)]
        names = docs.sparkSession.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], "query long, item_id long")
        if rows:
            found = _search(postings, counters, weights, documents, length, k)
        else:
            found = docs.sparkSession.createDataFrame([], "query long, doc_id long, score long")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found = found.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        every = found if every is None else every.unionByName(found)
    return every
