"""Jobs over the tables of a folder, one for each operator.

Each takes (spark, folder) and returns a table with a row for each document,
conversation or result, with digests of long results in place of their text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import chat, collocations, decontamination, lines, neighbours, overlap, quality, ranking, sharding, simhash, subwords, tokens, toxicity
from podium.llm.tables import numbered, stored
from podium.tables import read_table
from podium.workspace import fresh_folder


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Shard and slot of each document; shards are near equal in bytes and equal texts share one.

    A document's size is that of its text in bytes, and 8 for its offset.
    """
    text = F.col("text").cast("binary")
    docs = read_table(spark, folder, "documents")
    placed = sharding.assign_shards(docs, F.col("text"), F.coalesce(F.octet_length(text), F.lit(0)) + 8, shards)
    placed = placed.select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    slotted = numbered(stored(placed, "shards"), "shard", F.struct("doc_id", "text_crc32"), ["doc_id", "text_crc32"], "slot")
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the token files, and their CRC, as read back from the files."""
    files = fresh_folder(spark, "token-files")
    manifest = tokens.write_token_files(read_table(spark, folder, "documents"), files, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return tokens.read_token_files(manifest, files).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def held_out() -> Column:
    """A fifth of all documents, by their id, whose labels no classifier sees; rows without an id belong to it."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return read_table(spark, folder, "labels").where(~held_out()).select("doc_id", F.col(label).alias("label"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of each document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, training_labels(spark, folder, "quality")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of each document and its offending sentences, learned like the quality score."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def document_subwords(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids, with an end id, and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    ids = subwords.encode_subwords(read_table(spark, folder, "documents"), model)
    return subwords.decode_subwords(ids, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from their formatted text and segments."""
    done = chat.format_conversations(turns)
    done = done.withColumn("formatted", F.array_join("segments.text", ""))
    done = done.select("conv_id", "valid", "formatted", chat.learned_text(F.col("segments")).alias("learned"), chat.read_turns(F.col("formatted")).alias("turns"))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place."""
    return decontamination.benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint in hexadecimal digits and its group of near-duplicates."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))).select("doc_id", "fingerprint", "component_id")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others, after scaling to whole numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = read_table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return neighbours.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without passages that occurred before, and where these were."""
    return lines.drop_repeated_runs(read_table(spark, folder, "documents").select("doc_id", "text"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"), least=100, longest=5, k=2_000)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return ranking.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of 4-word shingles and its group of documents that share 85% of theirs."""
    return overlap.overlap_groups(read_table(spark, folder, "documents"), shingle=4, percent=85)
