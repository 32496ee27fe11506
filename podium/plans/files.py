"""Jobs that start from raw files: roster and medal CSV exports, the population
CSV, Paralympic record JSON, and the medalist CSV export.

The entry jobs take paths and parameters, read the files under declared
schemas, build the medalist table, write it, and return the report computed
from the written table, so the report reads what was published.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.plans.documents import load_medalists_collection
from podium.plans.olympic import olympic_medalists
from podium.plans.paralympic import build_paralympic_medalists, paralympic_medalists
from podium.plans.population import POPULATION_YEAR, population_dimension
from podium.plans.reports import olympic_medal_report, paralympic_medal_report
from podium.sources.collections import DocumentStore
from podium.sources.delimited import read_csv, read_csv_inferred, split_lines, write_csv
from podium.sources.json_records import read_json_records
from podium.workspace import fresh_folder

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Roster export: 15 columns bound by position; height parsed as a number.
ROSTER_CSV_SCHEMA = _schema(
    ("athlete_id", L), ("name", S), ("short_name", S), ("gender", S), ("birth_date", S),
    ("birth_place", S), ("birth_country", S), ("country", S), ("country_code", S),
    ("discipline", S), ("discipline_code", S), ("residence_place", S), ("residence_country", S),
    ("height_m_ft", T.FloatType()), ("url", S),
)

# Medal feed export.
MEDALS_CSV_SCHEMA = _schema(
    ("award_id", L), ("medal_type", S), ("medal_code", I), ("medal_date", S),
    ("athlete_short_name", S), ("athlete_name", S), ("athlete_sex", S), ("athlete_link", S),
    ("country_code", S), ("discipline_code", S), ("event", S), ("country", S), ("discipline", S),
    ("published_at", T.TimestampType()),
)

# Paralympic result sheet export.
RESULTS_CSV_SCHEMA = _schema(
    ("result_id", L), ("rank", S), ("medal", S), ("age", S), ("name", S), ("event", S),
    ("sport", S), ("noc", S), ("published_at", T.TimestampType()),
)

# Population file: header 'Country Name,Country Code,Year,Value'.
POPULATION_CSV_SCHEMA = _schema(("country_name", S), ("country_code", S), ("year", I), ("value", L))

# Exported medalist table.
MEDALIST_CSV_SCHEMA = _schema(
    ("athlete", S), ("age", I), ("gender", S), ("discipline", S), ("medal", S), ("country", S), ("population", L)
)

POPULATION_COLUMNS = ("country_name", "country_code", "year", "value")


def read_roster_csv(spark: SparkSession, path: str) -> DataFrame:
    """The roster export under its declared schema (unparsable heights become null)."""
    return read_csv(spark, path, ROSTER_CSV_SCHEMA)


def read_population_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """The population export with header names and inferred types.

    Columns are renamed by position to snake case; inferred numeric types are
    widened to the documented ones (year int, value bigint: the world total
    exceeds 32 bits, so inference already yields a 64-bit value).
    """
    raw = read_csv_inferred(spark, path)
    renamed = raw.toDF(*POPULATION_COLUMNS)
    return renamed.select(
        "country_name", "country_code", F.col("year").cast("int").alias("year"), F.col("value").cast("bigint").alias("value")
    )


def read_text_split(spark: SparkSession, path: str) -> DataFrame:
    """Raw roster lines cut at every comma, with line numbers."""
    return split_lines(spark, path, ",")


def export_medalists_csv(spark: SparkSession, medalists: DataFrame, path: str) -> DataFrame:
    """Write a medalist table as CSV files with a header and read the folder back."""
    write_csv(medalists.select(*MEDALIST_CSV_SCHEMA.fieldNames()), path)
    return read_csv(spark, path, MEDALIST_CSV_SCHEMA)


def _write_attempt(medalists: DataFrame, out_folder: str) -> DataFrame:
    """Write a table to a folder of its own inside ``out_folder`` and read it back."""
    folder = f"{out_folder.rstrip('/')}/{uuid.uuid4().hex}"
    medalists.write.parquet(folder)
    return medalists.sparkSession.read.schema(medalists.schema).parquet(folder)


def paralympic_files_to_report(
    spark: SparkSession,
    records_path: str,
    results_path: str,
    population_path: str,
    aliases: DataFrame,
    extra: DataFrame,
    out_folder: str,
    year: int = POPULATION_YEAR,
) -> DataFrame:
    """From Paralympic record JSON, result-sheet CSV and population CSV to the report.

    Writes the medalist table as Parquet and returns the report rows computed
    from the written table. Each call writes to a new folder inside ``out_folder``,
    so the job can be run again after a stop.
    """
    records = read_json_records(spark, records_path)
    results = read_csv(spark, results_path, RESULTS_CSV_SCHEMA)
    population = read_csv(spark, population_path, POPULATION_CSV_SCHEMA)
    dimension = population_dimension(population, aliases, extra, year)
    written = _write_attempt(paralympic_medalists(records, results, dimension), out_folder)
    return paralympic_medal_report(written)


def olympic_files_to_report_and_load(
    spark: SparkSession,
    roster_path: str,
    medals_path: str,
    population_path: str,
    aliases: DataFrame,
    extra: DataFrame,
    out_folder: str,
    store: DocumentStore,
    collection: str,
    run_id: str,
    year: int = POPULATION_YEAR,
) -> DataFrame:
    """From roster, medal and population CSV files to the report and the load.

    Writes the medalist table to a new folder inside ``out_folder``, appends it as documents to
    ``collection`` under ``run_id`` (restartable: a rerun with the same id
    replaces that run's documents), and returns the report rows computed
    from the written table.
    """
    athletes = read_roster_csv(spark, roster_path)
    medals = read_csv(spark, medals_path, MEDALS_CSV_SCHEMA)
    population = read_csv(spark, population_path, POPULATION_CSV_SCHEMA)
    dimension = population_dimension(population, aliases, extra, year)
    written = _write_attempt(olympic_medalists(medals, athletes, dimension), out_folder)
    load_medalists_collection(store, written, collection, run_id)
    return olympic_medal_report(written)


# ---------------------------------------------------------------------------
# Entry points over a season folder.


def run_sink_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export the Paralympic medalist table as CSV and read the export back."""
    medalists = build_paralympic_medalists(spark, folder)
    return export_medalists_csv(spark, medalists, fresh_folder(spark, "medalists-csv"))
