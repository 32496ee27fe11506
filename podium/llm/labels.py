"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``max_rows`` labelled documents.

    Documents are taken in the order of a hash of their id, so the sample is the
    same in each run. Of repeated labels the largest holds, of documents with
    one id any. The sampled labels are few enough to be sent to all executors.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("int")).dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.join(F.broadcast(chosen), "doc_id")
