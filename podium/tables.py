"""Access to the input tables of a games season stored as Parquet files.

A season folder holds one ``<name>.parquet`` file (or folder) per table. The
tables are read lazily: a DataFrame is only a plan until an action runs, and
Catalyst prunes the columns and pushes the filters each query needs into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eight tables of a games season.
GAMES_TABLES = (
    "athletes",
    "medals",
    "para_athletes",
    "para_results",
    "medalist_docs",
    "population",
    "population_extra",
    "country_aliases",
)

# Documented column types of each table, in table column order.
DOCUMENTED_TYPES: dict[str, list[tuple[str, str]]] = {
    "athletes": [
        ("athlete_id", "bigint"),
        ("name", "string"),
        ("short_name", "string"),
        ("gender", "string"),
        ("birth_date", "string"),
        ("birth_place", "string"),
        ("birth_country", "string"),
        ("country", "string"),
        ("country_code", "string"),
        ("discipline", "string"),
        ("discipline_code", "string"),
        ("residence_place", "string"),
        ("residence_country", "string"),
        ("height_m_ft", "string"),
        ("url", "string"),
    ],
    "medals": [
        ("award_id", "bigint"),
        ("medal_type", "string"),
        ("medal_code", "int"),
        ("medal_date", "string"),
        ("athlete_short_name", "string"),
        ("athlete_name", "string"),
        ("athlete_sex", "string"),
        ("athlete_link", "string"),
        ("country_code", "string"),
        ("discipline_code", "string"),
        ("event", "string"),
        ("country", "string"),
        ("discipline", "string"),
        ("published_at", "timestamp"),
    ],
    "para_athletes": [
        ("entry_id", "bigint"),
        ("age", "string"),
        ("event", "array<string>"),
        ("name", "string"),
        ("noc", "string"),
        ("rank", "array<string>"),
        ("sex", "string"),
        ("sport", "string"),
        ("team", "string"),
    ],
    "para_results": [
        ("result_id", "bigint"),
        ("rank", "string"),
        ("medal", "string"),
        ("age", "string"),
        ("name", "string"),
        ("event", "string"),
        ("sport", "string"),
        ("noc", "string"),
        ("published_at", "timestamp"),
    ],
    "medalist_docs": [
        ("doc_id", "string"),
        ("collection", "string"),
        ("loaded_at", "timestamp"),
        ("body", "string"),
    ],
    "population": [
        ("country_name", "string"),
        ("country_code", "string"),
        ("year", "int"),
        ("value", "bigint"),
    ],
    "population_extra": [
        ("country_name", "string"),
        ("year", "int"),
        ("value", "bigint"),
    ],
    "country_aliases": [
        ("variant", "string"),
        ("canonical", "string"),
    ],
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a season folder (local path or URI)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a season folder."""
    return spark.read.parquet(table_path(folder, name))


class GamesTables:
    """Lazily opened tables of one season folder, one attribute per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in GAMES_TABLES:
            return self.table(name)
        raise AttributeError(name)
