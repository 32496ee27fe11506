"""Brings loaded medalist collections in line with the current medalist tables.

Loads only append, so collections gather repeated and outdated documents. Here
documents are counted by content on both sides; where the numbers differ,
surplus documents go and missing ones are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.parsing import medal_class
from podium.plans.documents import DOCUMENT_KEYS, OLYMPIC_COLLECTION, PARALYMPIC_COLLECTION, SCANNED_DOCUMENTS_SQL, document_fields
from podium.plans.olympic import MEDALIST_COLUMNS, OLYMPIC_MEDALISTS_SQL, build_olympic_medalists
from podium.plans.paralympic import PARALYMPIC_MEDALISTS_SQL, build_paralympic_medalists
from podium.tables import GamesTables
from podium.workspace import fresh_folder

CONTENT = ("collection", *MEDALIST_COLUMNS)


def expected_contents(olympic: DataFrame, paralympic: DataFrame) -> DataFrame:
    """The content of each document that the collections should hold."""
    tables = {OLYMPIC_COLLECTION: olympic, PARALYMPIC_COLLECTION: paralympic}
    return reduce(DataFrame.unionByName, (df.select(F.lit(name).alias("collection"), *MEDALIST_COLUMNS) for name, df in tables.items()))


def loaded_contents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``loaded_at`` and content of each document of the two collections."""
    own = docs.where(F.col("collection").isin(OLYMPIC_COLLECTION, PARALYMPIC_COLLECTION))
    return document_fields(own, ("doc_id", "loaded_at", "collection")).withColumn("medal", medal_class("medal"))


def collection_differences(loaded: DataFrame, expected: DataFrame) -> DataFrame:
    """Contents that are ``loaded`` more or less often than ``expected``; nulls are equal to each other.

    Both sides are counted in one aggregation, which combines copies on the map side.
    """
    sides = loaded.select(*CONTENT, F.lit(1).alias("l"), F.lit(0).alias("e")).unionByName(expected.select(*CONTENT, F.lit(0).alias("l"), F.lit(1).alias("e")))
    return sides.groupBy(*CONTENT).agg(F.sum("l").alias("loaded"), F.sum("e").alias("expected")).where("loaded != expected")


def corrected_documents(docs: DataFrame, loaded: DataFrame, differences: DataFrame) -> DataFrame:
    """``docs`` without surplus documents and with the missing ones.

    Of documents with the same content the earliest loaded stay, then those with the
    smallest id. All that stay are unchanged, and so are other collections. Only
    contents with a surplus are ranked, by narrow rows.
    """
    surplus = differences.where("loaded > expected").select(*(F.col(c).alias(f"_{c}") for c in CONTENT), "expected")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CONTENT))
    order = Window.partitionBy(*CONTENT).orderBy("loaded_at", "doc_id")
    gone = loaded.join(surplus, same).withColumn("n", F.row_number().over(order)).where("n > expected").select("doc_id")

    fields = F.struct(*(F.col(c).alias(k) for c, k in zip(MEDALIST_COLUMNS, DOCUMENT_KEYS)))
    missing = differences.where("loaded < expected").select(
        "collection",
        F.current_timestamp().cast(docs.schema["loaded_at"].dataType).alias("loaded_at"),
        F.to_json(fields, {"ignoreNullFields": "false"}).alias("body"),
        F.explode(F.sequence(F.col("loaded") + 1, F.col("expected"))).alias("n"),
    )
    # An id of 24 hexadecimal digits, like those of loaded documents.
    doc_id = F.substring(F.sha2(F.concat_ws("\n", "collection", "loaded_at", "n", "body"), 256), 1, 24)
    columns = ["doc_id", "collection", "loaded_at", "body"]
    return docs.select(*columns).join(gone, "doc_id", "left_anti").unionByName(missing.withColumn("doc_id", doc_id).select(*columns))


def sync_collections(docs: DataFrame, expected: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the differences and the corrected documents under ``folder``; ``docs`` stays as it is.

    Document bodies are parsed once, into a written table of typed fields.
    Returns both as written.
    """

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    loaded = written(loaded_contents(docs), "contents")
    differences = written(collection_differences(loaded, expected), "differences")
    return differences, written(corrected_documents(docs, loaded, differences), "documents")


def run_collection_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corrected collections and return every difference that they mend."""
    expected = expected_contents(build_olympic_medalists(spark, folder), build_paralympic_medalists(spark, folder))
    return sync_collections(GamesTables(spark, folder).medalist_docs, expected, fresh_folder(spark, "synced-collections"))[0]


# ---------------------------------------------------------------------------
# The same differences in SQL over the raw tables.

COLLECTION_DIFFERENCES_SQL = f"""
WITH d AS (
  SELECT collection, athlete, age, gender, discipline, regexp_replace(medal, ' Medal$', '') AS medal, country, population, 1 AS l, 0 AS e
  FROM ({SCANNED_DOCUMENTS_SQL}) WHERE collection IN ('olympic_medalists', 'paralympic_medalists')
  UNION ALL SELECT 'olympic_medalists', *, 0, 1 FROM ({OLYMPIC_MEDALISTS_SQL})
  UNION ALL SELECT 'paralympic_medalists', *, 0, 1 FROM ({PARALYMPIC_MEDALISTS_SQL}))
SELECT collection, athlete, age, gender, discipline, medal, country, population, sum(l)::BIGINT AS loaded, sum(e)::BIGINT AS expected
FROM d GROUP BY ALL HAVING sum(l) <> sum(e)
"""
