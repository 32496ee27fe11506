"""Document collections kept as folders of files.

A collection is a folder; by default each document is one JSON object on one
line (JSON Lines), and any other file-based Spark format (Parquet, ORC, ...)
with its options can be chosen per store.
Loads are grouped by a run identifier: every run writes its own partition
(``load_run=<run_id>``) through Spark's dynamic partition overwrite, so

* a run that stops half-way and is restarted with the same run id replaces
  its own partial output and leaves exactly one copy of each document
  (uncommitted files sit in Spark's staging folders, which readers ignore);
* a run with a new id appends a further copy, like an insert into a
  document database.

Writes and reads are ordinary parallel Spark jobs: every executor writes and
reads its own files, nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN_PARTITION = "load_run"


class DocumentStore:
    """A root folder holding one sub-folder per named collection.

    ``file_format`` and ``options`` are passed to Spark's file writer and
    reader; JSON documents keep their null fields.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "json", options: dict[str, str] | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.format = file_format
        self.options = dict(options or {})
        if file_format == "json":
            self.options.setdefault("ignoreNullFields", "false")

    def path(self, collection: str) -> str:
        return f"{self.root}/{collection}"

    def append(self, df: DataFrame, collection: str, run_id: str) -> None:
        """Write one document per row of ``df`` into ``collection`` for ``run_id``.

        Each document also carries ``run_id`` as a field. Null fields are
        written as JSON null, not omitted, so every document has every key.
        """
        docs = df.withColumn("run_id", F.lit(run_id)).withColumn(RUN_PARTITION, F.lit(run_id))
        (
            docs.write.format(self.format)
            .options(**self.options)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN_PARTITION)
            .save(self.path(collection))
        )

    def read(self, collection: str, schema: T.StructType, run_id: str | None = None) -> DataFrame:
        """All documents of ``collection`` under ``schema`` (one run's when given)."""
        full = T.StructType(list(schema.fields) + [T.StructField(RUN_PARTITION, T.StringType())])
        df = self.spark.read.format(self.format).options(**self.options).schema(full).load(self.path(collection))
        if run_id is not None:
            df = df.where(F.col(RUN_PARTITION) == F.lit(run_id))
        return df.drop(RUN_PARTITION)
