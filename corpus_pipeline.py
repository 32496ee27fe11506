"""From raw documents to training tokens, stage by stage.

Toxic documents go, then passages that occurred before, near-duplicates and
documents that hold benchmark passages; what is left becomes SentencePiece ids.
Each stage's result is written to the shared folder and read by the next, so a
lost executor never sets the work back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import decontamination, lines, simhash, subwords, toxicity
from podium.llm.jobs import tokenizer_file, training_labels
from podium.llm.tables import keyed, packed, stored, unpacked
from podium.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5, learned from the folder's labels."""
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    return unpacked(toxicity.score_toxicity(packed(docs), model).where("score < 0.5"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of passages; those that consist of nothing else go."""
    left = lines.drop_repeated_runs(docs)
    changed = F.size("removed") > 0
    left = left.where(~changed | (F.col("text") != ""))
    return left.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "text"), shingle=3, max_bits=2)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row"))
    return unpacked(rows.join(first, "row", "left_semi"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    # Equal texts hold the same passages, so a hash of the text serves as the id.
    rows = packed(docs).withColumn("row", F.xxhash64("text"))
    leaks = decontamination.benchmark_matches(rows.select(F.col("row").alias("doc_id"), "text"), read_table(spark, folder, "benchmark"))
    return unpacked(rows.join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti"), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's SentencePiece ids, with an end id."""
    return subwords.encode_subwords(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
