"""Text quality from statistics of a document, by gradient-boosted trees.

Statistics are counted over the whole text. The trees are grown on histograms
of their values and kept as flat arrays, one row for each tree, so scoring walks
all trees and documents at once with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.labels import labelled_sample
from podium.llm.words import Words, pieces, sums, texts_of

# Byte classes: lower case, upper case, digits, blanks, line ends, sentence marks, other ASCII marks, bytes of other letters.
CLASSES = np.array(
    [7 if b > 127 else 0 if chr(b).islower() else 1 if chr(b).isupper() else 2 if chr(b).isdigit() else 4 if b == 10 else 3 if chr(b).isspace() else 5 if chr(b) in ".,;:?'\"-()" else 6 for b in range(256)],
    np.uint8,
)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row for each text: length, shares of byte classes, and how its words vary and repeat.

    An empty text has zeros only.
    """
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    kinds = CLASSES[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    n_bytes, ends = np.diff(ends), ends - ends[0]
    some = np.maximum(n_bytes, 1)
    words = Words(texts)
    count = np.maximum(words.counts, 1)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    again = np.zeros(len(words.codes))
    again[1:] = (words.codes[1:] == words.codes[:-1]) & (owner[1:] == owner[:-1])
    marked = np.fromiter((not x[-1:].isalnum() for x in words.table), bool, len(words.table))
    short = np.fromiter((len(x) <= 2 for x in words.table), bool, len(words.table))
    distinct = np.bincount(np.unique(owner * (len(words.table) + 1) + words.codes) // (len(words.table) + 1), minlength=len(texts))
    return np.column_stack(
        [np.log1p(n_bytes), np.log1p(words.counts), n_bytes / count, distinct / count]
        + [sums(x, words.starts) / count for x in (again, marked[words.codes], short[words.codes])]
        + [sums(kinds == k, ends) / some for k in range(8)]
    )


@dataclass
class Trees:
    """Complete binary trees of one depth; inner node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        inner = self.feature.shape[1]
        tree, node = np.arange(len(self.feature)), np.zeros((len(x), len(self.feature)), np.int64)
        while inner and node.size and node[0, 0] < inner:
            right = np.take_along_axis(x, self.feature[tree, node], 1) > self.threshold[tree, node]
            node = 2 * node + 1 + right
        return 1 / (1 + np.exp(-self.base - self.leaf[tree, node - inner].sum(1)))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, smooth: float = 2.0) -> Trees:
    """Boosted trees for the logistic loss; splits are searched on histograms of at most ``bins`` values."""
    n, width = x.shape
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)])
    share = np.clip(y.mean(), 0.001, 0.999)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = y - p, p * (1 - p), np.zeros(n, np.int64)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            best = np.full(many, 1e-6)
            for j in range(width):
                at = (node - first) * bins + binned[:, j]
                g, h = (np.bincount(at, w, many * bins).reshape(many, bins) for w in (slope, curve))
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain = left_g**2 / (left_h + smooth) + (all_g - left_g) ** 2 / (all_h - left_h + smooth) - all_g**2 / (all_h + smooth)
                gain[:, len(edges[j]) :] = 0
                cut = gain.argmax(1)
                for k in np.flatnonzero(gain[np.arange(many), cut] > best):
                    best[k] = gain[k, cut[k]]
                    model.feature[t, first + k], model.threshold[t, first + k] = j, edges[j][cut[k]]
            node = 2 * node + 1 + (x[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, curve))
        model.leaf[t] = rate * g / (h + smooth)
        total += model.leaf[t, node - inner]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> Trees:
    """Fit on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows with a null in either
    are left out. Without any labelled document, every score is 0.5.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = statistics(texts_of(batch))
            yield pa.RecordBatch.from_arrays([batch["label"], pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.float64()))], ["label", "x"])

    rows = labelled_sample(docs, labels, max_rows).mapInArrow(measure, "label int, x array<double>").collect()
    if not rows:
        return Trees(np.zeros((1, 0), np.int64), np.zeros((1, 0)), np.zeros((1, 1)), 0.0)
    # Sorted, so that the order in which rows arrive doesn't change sums.
    rows = sorted((r["x"], r["label"]) for r in rows)
    return fit_trees(np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float))


def score_quality(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` of every row; a null text counts as empty. Other columns don't matter."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.scores(statistics(texts_of(batch))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
