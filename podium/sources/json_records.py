"""Multi-line JSON records: files holding pretty-printed objects or arrays of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Paralympic athlete records: parallel event and rank lists per athlete.
PARA_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("age", T.StringType()),
        T.StructField("event", T.ArrayType(T.StringType())),
        T.StructField("name", T.StringType()),
        T.StructField("noc", T.StringType()),
        T.StructField("rank", T.ArrayType(T.StringType())),
        T.StructField("sex", T.StringType()),
        T.StructField("sport", T.StringType()),
        T.StructField("team", T.StringType()),
    ]
)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType = PARA_RECORD_SCHEMA) -> DataFrame:
    """Read JSON files whose records span lines (one object or one array per file).

    A top-level array yields one row per element. Each file is parsed whole
    by one task, so parallelism comes from the number of files. With the
    declared schema there is no inference pass; numbers declared as text
    (an age of 34) come back as their JSON text. Only the schema's fields
    are returned, so folder-derived partition columns do not leak in.
    """
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    return df.select(*schema.fieldNames())
