"""A profile of every column of a season's raw tables, to notice changed or damaged deliveries before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.quantiles import exact_quantiles
from podium.tables import DOCUMENTED_TYPES, GAMES_TABLES, GamesTables

MEASURES = ("min", "q25", "q50", "q75", "max")
NUMBERS = (T.IntegerType, T.LongType, T.TimestampType)


def _number(field: T.StructField) -> F.Column:
    return F.unix_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name).cast("long")


def _text(field: T.StructField) -> F.Column:
    """Text that is equal for equal values only; null for null."""
    plain = F.col(field.name).cast("string")
    return plain if not isinstance(field.dataType, T.ArrayType) else F.when(F.col(field.name).isNotNull(), F.to_json(field.name))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its gaps, distinct values, commonest text and exact quartiles.

    Repeated rows count. Ties for the commonest text go to the smallest by code point. Points in time are whole microseconds since 1970
    (UTC). What doesn't apply to a column's type, or lacks any value, is null. All columns of all tables are counted in one aggregation
    that combines equal values before they are sent, and quartiles never sort a column.
    """
    fields = {f"{name}.{f.name}": (name, f) for name, df in tables.items() for f in df.schema.fields}
    values, numbers = [], []
    for name, df in tables.items():
        own = [(key, f) for key, (table, f) in fields.items() if table == name]
        of = lambda pairs: F.explode(F.array(*(F.struct(F.lit(key).alias("name"), x.alias("value")) for key, x in pairs))).alias("v")
        values.append(df.select(of([(key, _text(f)) for key, f in own])).select("v.*"))
        if own := [(key, _number(f)) for key, f in own if isinstance(f.dataType, NUMBERS)]:
            numbers.append(df.select(of(own)).select("v.*"))
    counts = reduce(DataFrame.unionByName, values).groupBy("name", "value").agg(F.count("*").alias("n"))
    known = F.col("value").isNotNull()
    summary = counts.groupBy("name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(F.when(known, F.struct((-F.col("n")).alias("less"), "value"))).alias("top"),
    )
    quartiles = exact_quantiles(reduce(DataFrame.unionByName, numbers)) if numbers else {}
    rows = [(key, table, f.name, isinstance(f.dataType, T.StringType), *quartiles.get(key, [None] * 5)) for key, (table, f) in fields.items()]
    kinds = "name string, table_name string, column_name string, text boolean, " + ", ".join(f"{m} long" for m in MEASURES)
    columns = summary.sparkSession.createDataFrame(rows, kinds).join(summary, "name", "left")
    return columns.select(
        "table_name",
        "column_name",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("row_count", "nulls", "distinct_values")),
        F.when(F.col("text"), F.col("top.value")).alias("commonest"),
        F.when(F.col("text"), -F.col("top.less")).alias("commonest_rows"),
        *MEASURES,
    )


def run_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = GamesTables(spark, folder)
    return table_profile({name: t.table(name) for name in GAMES_TABLES})


# ---------------------------------------------------------------------------
# The same profile in SQL over the raw tables.


def _column_sql(table: str, column: str, kind: str) -> str:
    number = {"timestamp": f"epoch_us({column})", "int": f"{column}::BIGINT", "bigint": column}.get(kind)
    at = lambda i: f"list_sort(list(v) FILTER (WHERE v IS NOT NULL))[({i} * count(v) + 3) // 4]"
    quartiles = f"min(v), {at(1)}, {at(2)}, {at(3)}, max(v)" if number else "NULL, NULL, NULL, NULL, NULL"
    top = f"(SELECT {{}} FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"
    common = f"{top.format(column)}, {top.format('count(*)')}" if kind == "string" else "NULL, NULL"
    return f"SELECT '{table}', '{column}', count(*), count(*) - count(c), count(DISTINCT c), {common}, {quartiles} FROM (SELECT {column} AS c, {number or 'NULL'} AS v FROM {table})"


TABLE_PROFILE_SQL = " UNION ALL ".join(_column_sql(table, column, kind) for table, columns in DOCUMENTED_TYPES.items() for column, kind in columns)
