"""Medalist documents: loading, reading, reporting and validating collections.

Documents carry the medalist fields under their original keys (``Atleta``,
``Idade``, ``Gênero``, ``Modalidade``, ``Medalha``, ``País``,
``População_Total``). Bodies are parsed once into Spark's VARIANT type, which
keeps each value's JSON type, so integers, floats and numeric text can be
told apart without a schema and without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.functions.parsing import is_blank, medal_class
from podium.operators.quality import check_rules, write_verdicts
from podium.plans.olympic import MEDALIST_COLUMNS, build_olympic_medalists
from podium.plans.paralympic import build_paralympic_medalists
from podium.plans.reports import medal_report, medal_report_sql
from podium.sources.collections import DocumentStore
from podium.tables import GamesTables
from podium.workspace import fresh_folder

# Keys of a medalist document, in field order.
DOCUMENT_KEYS = ("Atleta", "Idade", "Gênero", "Modalidade", "Medalha", "País", "População_Total")

# Medal labels a document may carry (both competitions' spellings).
DOCUMENT_MEDALS = ("Gold", "Silver", "Bronze", "Gold Medal", "Silver Medal", "Bronze Medal")

OLYMPIC_COLLECTION = "olympic_medalists"
PARALYMPIC_COLLECTION = "paralympic_medalists"

MEDALIST_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("athlete", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("discipline", T.StringType()),
        T.StructField("medal", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("run_id", T.StringType()),
    ]
)


PARSED = "_parsed_body"


def _body() -> Column:
    return F.col(PARSED)


# Per-document facts computed once, in their own projection: whether the
# body is a JSON object, and each key's JSON type and text. Spark does not
# inline an expensive expression into a projection that reads it several
# times, so every rule and field below reads these columns instead of
# re-walking the body.
OBJECT_FACT = "_is_obj"


def _type_fact(key: str) -> str:
    return f"_type{DOCUMENT_KEYS.index(key)}"


def _text_fact(key: str) -> str:
    return f"_text{DOCUMENT_KEYS.index(key)}"


FACT_COLUMNS = (OBJECT_FACT, *[_type_fact(k) for k in DOCUMENT_KEYS], *[_text_fact(k) for k in DOCUMENT_KEYS])


def with_parsed_body(docs: DataFrame) -> DataFrame:
    """Parse each body once into a VARIANT column, and add the per-key facts the field expressions read."""
    parsed = docs.withColumn(PARSED, F.try_parse_json("body"))
    facts = {OBJECT_FACT: F.coalesce(F.schema_of_variant(_body()).startswith("OBJECT"), F.lit(False))}
    for key in DOCUMENT_KEYS:
        facts[_type_fact(key)] = F.schema_of_variant(F.try_variant_get(_body(), f"$['{key}']", "variant"))
        facts[_text_fact(key)] = F.try_variant_get(_body(), f"$['{key}']", "string")
    return parsed.withColumns(facts)


def without_parsed_body(df: DataFrame) -> DataFrame:
    """Drop the parsed body and the facts added by ``with_parsed_body``."""
    return df.drop(PARSED, *FACT_COLUMNS)


def _type(key: str) -> Column:
    """JSON type of a key's value: 'BIGINT', 'STRING', 'DECIMAL(p,s)', 'VOID' for null; null when absent."""
    return F.col(_type_fact(key))


def _text(key: str) -> Column:
    """A key's value as text (numbers rendered), null when absent or JSON null."""
    return F.col(_text_fact(key))


def _is_object() -> Column:
    return F.col(OBJECT_FACT)


def _string(key: str) -> Column:
    return F.when(_is_object(), _text(key))


def _integer_or_integer_text(key: str) -> Column:
    """An integer number, or text of one; else null."""
    text = _text(key)
    return (
        F.when(_type(key) == "BIGINT", F.try_variant_get(_body(), f"$['{key}']", "int"))
        .when((_type(key) == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
    )


def _integral_number(key: str) -> Column:
    """An integer number, or a float with a zero fraction; else null."""
    t = _type(key)
    dec = F.try_variant_get(_body(), f"$['{key}']", "decimal(38,6)")
    return (
        F.when(t == "BIGINT", F.try_variant_get(_body(), f"$['{key}']", "bigint"))
        .when((t.startswith("DECIMAL") | (t == "DOUBLE")) & (dec == F.floor(dec)), dec.try_cast("bigint"))
    )


def document_fields(docs: DataFrame, keep: Sequence[str] = ("doc_id", "collection")) -> DataFrame:
    """One typed row per document: the columns of ``keep`` and the seven fields.

    A body that is not a JSON object gives nulls; missing keys give null and
    extra keys are ignored. Key names match after JSON unescaping.
    """
    return with_parsed_body(docs).select(
        *keep,
        _string("Atleta").alias("athlete"),
        _integer_or_integer_text("Idade").alias("age"),
        _string("Gênero").alias("gender"),
        _string("Modalidade").alias("discipline"),
        _string("Medalha").alias("medal"),
        _string("País").alias("country"),
        _integral_number("População_Total").alias("population"),
    )


def scan_collection(docs: DataFrame, collection: str) -> DataFrame:
    """The documents of one named collection as typed medalist rows."""
    rows = document_fields(docs.where(F.col("collection") == F.lit(collection)))
    return rows.drop("collection")


def report_fields(docs: DataFrame) -> DataFrame:
    """The typed fields a collection report needs, one row per document.

    Medal labels lose a trailing ' Medal' so both competitions' spellings
    tally together.
    """
    return document_fields(docs).select(
        "collection", "athlete", "gender", "discipline", medal_class("medal").alias("medal")
    )


def collection_medal_report(docs: DataFrame, k: int = 10) -> DataFrame:
    """The medal report of every collection, read straight from its documents.

    Documents loaded twice count twice. Each report section reads the
    fields again; ``run_collection_medal_report`` writes them once first so
    the bodies are parsed once.
    """
    return medal_report(report_fields(docs), group_cols=["collection"], k=k, totals=True, disciplines=True)


def collection_duplicate_docs(docs: DataFrame) -> DataFrame:
    """Bodies stored more than once in a collection, with all their ids."""
    return (
        docs.groupBy("collection", "body")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.array_sort(F.collect_list("doc_id")).alias("doc_ids"),
        )
        .where(F.col("copies") >= 2)
    )


def _non_blank_string(key: str) -> Column:
    return (_type(key) == "STRING") & ~is_blank(_text(key))


def document_rules() -> list[tuple[str, Column]]:
    """Failure conditions per key, in report order; all false when the body fails.

    The conditions read the parsed body added by ``with_parsed_body``.
    """
    obj = _is_object()

    def fails(ok: Column) -> Column:
        return obj & ~F.coalesce(ok, F.lit(False))

    age = F.try_variant_get(_body(), "$['Idade']", "bigint")
    pop = F.try_variant_get(_body(), "$['População_Total']", "bigint")
    gender = _text("Gênero")
    medal = _text("Medalha")
    keys = F.json_object_keys("body")
    extra = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in DOCUMENT_KEYS]))) > 0
    return [
        ("body", ~obj),
        ("Atleta", fails(_non_blank_string("Atleta"))),
        ("Idade", fails((_type("Idade") == "BIGINT") & age.between(0, 120))),
        ("Gênero", fails(_non_blank_string("Gênero") & gender.isin("Female", "Male"))),
        ("Modalidade", fails(_non_blank_string("Modalidade"))),
        ("Medalha", fails(_non_blank_string("Medalha") & medal.isin(*DOCUMENT_MEDALS))),
        ("País", fails(_non_blank_string("País"))),
        ("População_Total", fails((_type("População_Total") == "BIGINT") & (pop >= 0))),
        ("extra", obj & F.coalesce(extra, F.lit(False))),
    ]


def validate_medalist_docs(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, the failing checks in key order, and ``valid``."""
    checked = check_rules(with_parsed_body(docs), document_rules())
    return checked.select("doc_id", "failed", "valid")


def load_medalists_collection(store: DocumentStore, medalists: DataFrame, collection: str, run_id: str) -> None:
    """Append one medalist table to ``collection``, one document per row.

    Restartable: a rerun with the same ``run_id`` replaces that run's
    documents, a new ``run_id`` appends another copy.
    """
    store.append(medalists.select(*MEDALIST_COLUMNS), collection, run_id)


def load_medalists(
    store: DocumentStore, olympic: DataFrame, paralympic: DataFrame, run_id: str
) -> DataFrame:
    """Append both medalist tables to their collections and read this run back."""
    load_medalists_collection(store, olympic, OLYMPIC_COLLECTION, run_id)
    load_medalists_collection(store, paralympic, PARALYMPIC_COLLECTION, run_id)
    return read_loaded(store, run_id)


def read_loaded(store: DocumentStore, run_id: str) -> DataFrame:
    """The documents of one run in both medalist collections."""
    parts = []
    for name in (OLYMPIC_COLLECTION, PARALYMPIC_COLLECTION):
        docs = store.read(name, MEDALIST_DOCUMENT_SCHEMA, run_id)
        parts.append(
            docs.select(
                F.lit(name).alias("collection"),
                "run_id",
                "athlete",
                "age",
                "gender",
                "discipline",
                "medal",
                "country",
                "population",
            )
        )
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# Entry points over a season folder.

# Run id used by the scheduled load.
DEFAULT_RUN_ID = "season-load"


def run_load_medalists(spark: SparkSession, folder: str) -> DataFrame:
    store = DocumentStore(spark, fresh_folder(spark, "collections"))
    return load_medalists(
        store, build_olympic_medalists(spark, folder), build_paralympic_medalists(spark, folder), DEFAULT_RUN_ID
    )


def run_scan_collection(spark: SparkSession, folder: str) -> DataFrame:
    return scan_collection(GamesTables(spark, folder).medalist_docs, OLYMPIC_COLLECTION)


def run_collection_medal_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the whole collection once into typed fields, write them, and report from the written table."""
    out = fresh_folder(spark, "collection-report-fields")
    report_fields(GamesTables(spark, folder).medalist_docs).write.parquet(out)
    return medal_report(spark.read.parquet(out), group_cols=["collection"], totals=True, disciplines=True)


def run_collection_duplicate_docs(spark: SparkSession, folder: str) -> DataFrame:
    return collection_duplicate_docs(GamesTables(spark, folder).medalist_docs)


def run_validate_medalist_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every document, quarantine the failing ones, pass valid ones on, return the verdicts."""
    docs = GamesTables(spark, folder).medalist_docs
    checked = without_parsed_body(check_rules(with_parsed_body(docs), document_rules()))
    written = write_verdicts(spark, checked, fresh_folder(spark, "validated-medalist-docs"))
    return written.select("doc_id", "failed", "valid")


# ---------------------------------------------------------------------------
# The same results in SQL over the raw tables.

_J = "json_extract(body, '$.\"{k}\"')"
_S = "json_extract_string(body, '$.\"{k}\"')"
_T = "json_type(json_extract(body, '$.\"{k}\"'))"


def _jt(k: str) -> str:
    return _T.format(k=k)


def _js(k: str) -> str:
    return _S.format(k=k)


SCANNED_DOCUMENTS_SQL = f"""
SELECT doc_id, collection,
  CASE WHEN json_type(body) = 'OBJECT' THEN {_js("Atleta")} END AS athlete,
  CASE WHEN {_jt("Idade")} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({_js("Idade")} AS INTEGER)
       WHEN {_jt("Idade")} = 'VARCHAR' AND regexp_full_match({_js("Idade")}, '[+-]?[0-9]+')
       THEN TRY_CAST({_js("Idade")} AS INTEGER) END AS age,
  CASE WHEN json_type(body) = 'OBJECT' THEN {_js("Gênero")} END AS gender,
  CASE WHEN json_type(body) = 'OBJECT' THEN {_js("Modalidade")} END AS discipline,
  CASE WHEN json_type(body) = 'OBJECT' THEN {_js("Medalha")} END AS medal,
  CASE WHEN json_type(body) = 'OBJECT' THEN {_js("País")} END AS country,
  CASE WHEN {_jt("População_Total")} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({_js("População_Total")} AS BIGINT)
       WHEN {_jt("População_Total")} = 'DOUBLE'
            AND TRY_CAST({_js("População_Total")} AS DOUBLE) = floor(TRY_CAST({_js("População_Total")} AS DOUBLE))
       THEN TRY_CAST(TRY_CAST({_js("População_Total")} AS DOUBLE) AS BIGINT) END AS population
FROM medalist_docs
"""

SCANNED_COLLECTION_SQL = f"SELECT * EXCLUDE (collection) FROM ({SCANNED_DOCUMENTS_SQL}) WHERE collection = 'olympic_medalists'"

DUPLICATE_DOCS_SQL = """
SELECT collection, body, count(*) AS copies, min(loaded_at) AS first_loaded_at,
       list_sort(list(doc_id)) AS doc_ids
FROM medalist_docs GROUP BY collection, body HAVING count(*) >= 2
"""


def _nonblank(k: str) -> str:
    return f"({_jt(k)} = 'VARCHAR' AND NOT regexp_full_match({_js(k)}, '\\s*'))"


VALIDATED_MEDALIST_DOCS_SQL = f"""
WITH d AS (SELECT doc_id, body, json_valid(body) AND json_type(body) = 'OBJECT' AS obj FROM medalist_docs),
f AS (
  SELECT doc_id, obj,
    NOT obj AS f_body,
    obj AND NOT coalesce({_nonblank("Atleta")}, false) AS f_atleta,
    obj AND NOT coalesce({_jt("Idade")} IN ('UBIGINT', 'BIGINT')
                         AND TRY_CAST({_js("Idade")} AS BIGINT) BETWEEN 0 AND 120, false) AS f_idade,
    obj AND NOT coalesce({_nonblank("Gênero")} AND {_js("Gênero")} IN ('Female', 'Male'), false) AS f_genero,
    obj AND NOT coalesce({_nonblank("Modalidade")}, false) AS f_modalidade,
    obj AND NOT coalesce({_nonblank("Medalha")}
                         AND {_js("Medalha")} IN ('Gold', 'Silver', 'Bronze', 'Gold Medal', 'Silver Medal', 'Bronze Medal'), false) AS f_medalha,
    obj AND NOT coalesce({_nonblank("País")}, false) AS f_pais,
    obj AND NOT coalesce({_jt("População_Total")} IN ('UBIGINT', 'BIGINT')
                         AND TRY_CAST({_js("População_Total")} AS BIGINT) >= 0, false) AS f_pop,
    obj AND len(list_filter(json_keys(body), lambda k: NOT list_contains(
        ['Atleta', 'Idade', 'Gênero', 'Modalidade', 'Medalha', 'País', 'População_Total'], k))) > 0 AS f_extra
  FROM d)
SELECT doc_id,
  list_filter([CASE WHEN f_body THEN 'body' END, CASE WHEN f_atleta THEN 'Atleta' END,
               CASE WHEN f_idade THEN 'Idade' END, CASE WHEN f_genero THEN 'Gênero' END,
               CASE WHEN f_modalidade THEN 'Modalidade' END, CASE WHEN f_medalha THEN 'Medalha' END,
               CASE WHEN f_pais THEN 'País' END, CASE WHEN f_pop THEN 'População_Total' END,
               CASE WHEN f_extra THEN 'extra' END], lambda x: x IS NOT NULL) AS failed,
  NOT (f_body OR f_atleta OR f_idade OR f_genero OR f_modalidade OR f_medalha OR f_pais OR f_pop OR f_extra) AS valid
FROM f
"""

_DOCUMENT_FIELDS_SQL = f"""
SELECT collection,
  CASE WHEN json_type(body) = 'OBJECT' THEN {_js("Atleta")} END AS athlete,
  CASE WHEN json_type(body) = 'OBJECT' THEN {_js("Gênero")} END AS gender,
  CASE WHEN json_type(body) = 'OBJECT' THEN {_js("Modalidade")} END AS discipline,
  regexp_replace(CASE WHEN json_type(body) = 'OBJECT' THEN {_js("Medalha")} END, ' Medal$', '') AS medal
FROM medalist_docs
"""

COLLECTION_MEDAL_REPORT_SQL = medal_report_sql(_DOCUMENT_FIELDS_SQL, totals=True, disciplines=True, group="collection")
