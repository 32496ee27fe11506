"""Round trips through the file sources and sinks, on small made-up rows."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

from pyspark.sql import functions as F

from podium.plans.documents import (
    DEFAULT_RUN_ID,
    MEDALIST_DOCUMENT_SCHEMA,
    OLYMPIC_COLLECTION,
    PARALYMPIC_COLLECTION,
    document_fields,
    load_medalists,
    read_loaded,
    validate_medalist_docs,
)
from podium.plans.files import (
    ROSTER_CSV_SCHEMA,
    export_medalists_csv,
    read_population_csv_inferred,
    read_roster_csv,
    read_text_split,
)
from podium.sources.collections import DocumentStore
from podium.sources.delimited import write_csv
from podium.sources.json_records import read_json_records
from tests.rows import athlete, table

MEDALIST_SCHEMA = (
    "athlete string, age int, gender string, discipline string, medal string, country string, population bigint"
)

# Made-up medalist rows with quotes, commas, accents, blanks and a line break.
AWKWARD = [
    ('O"Neil, Ann', 21, "Female", "Rowing", "Gold", "Côte d'Ivoire", 26_000_000),
    ("  DOUBLE  blank ", 30, "Male", "Judo", "Silver", "Land", 7_500_000_000),
    ("Line\nbreak", None, "Male", "Judo", "Bronze", "Land", 1),
    ("", 40, "Female", "Judo", "Bronze", "Land", 2),
]


def test_medalist_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(AWKWARD, MEDALIST_SCHEMA).repartition(3)
    back = export_medalists_csv(spark, df, os.path.join(scratch, "out"))
    got = Counter(tuple(r) for r in back.collect())
    assert got == Counter(AWKWARD)


def test_roster_csv_declared_schema_binds_by_position(spark, scratch):
    # Made-up roster rows; the header names differ from the schema on purpose.
    path = os.path.join(scratch, "roster.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("ID,NOME,a,b,c,d,e,f,g,h,i,j,k,HEIGHT,URL\n")
        f.write("1,\"SMITH, Jo\",S J.,Female,2000-01-01,,,Land,LND,Row,ROW,,,1.78/5'10,u1\n")
        f.write("2,Zoë \"Z\" Q,Z Q.,Male,NA,,,Land,LND,Row,ROW,,,0,u2\n")
        f.write("3,\"Multi\nLine\",M L.,Male,,,,Land,LND,Row,ROW,,,1.5,u3\n")
    df = read_roster_csv(spark, path)
    assert df.schema == ROSTER_CSV_SCHEMA
    got = {r.athlete_id: (r.name, r.height_m_ft, r.birth_date) for r in df.collect()}
    assert got == {1: ("SMITH, Jo", None, "2000-01-01"), 2: ('Zoë "Z" Q', 0.0, "NA"), 3: ("Multi\nLine", 1.5, None)}


def test_population_csv_inference_widens_to_64_bits(spark, scratch):
    # Made-up population rows; the world total needs 64 bits.
    path = os.path.join(scratch, "pop.csv")
    rows = [("World", "WLD", 2018, 7_594_270_356), ('Bahamas, "The"', "BHS", 2018, 385_640), ("Côte", "CIV", 2017, 1)]
    df = spark.createDataFrame(rows, "`Country Name` string, `Country Code` string, Year int, Value bigint")
    write_csv(df, path)
    back = read_population_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["string", "string", "int", "bigint"]
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)


def test_multiline_json_records_across_files(spark, scratch):
    # Made-up Paralympic records spread over pretty-printed files.
    recs = [
        {"entry_id": 1, "age": "34.0", "event": ["a", "b"], "name": "Ana É", "noc": None, "rank": ["1", None],
         "sex": "Female", "sport": "S", "team": 'T "q"'},
        {"entry_id": 2, "age": None, "event": [], "name": "B", "noc": "N", "rank": None, "sex": "Male",
         "sport": "S", "team": "T"},
        {"entry_id": 2, "age": None, "event": [], "name": "B", "noc": "N", "rank": None, "sex": "Male",
         "sport": "S", "team": "T"},
    ]
    for i, part in enumerate([recs[:1], recs[1:]]):
        with open(os.path.join(scratch, f"part{i}.json"), "w", encoding="utf-8") as f:
            json.dump(part, f, indent=2, ensure_ascii=False)
    df = read_json_records(spark, scratch)
    got = Counter(json.dumps(r.asDict(), sort_keys=True) for r in df.collect())
    assert got == Counter(json.dumps(r, sort_keys=True) for r in recs)


def test_text_split_line_numbers_match_a_plain_read(spark, scratch):
    # Made-up raw lines, with quotes, empty pieces and enough lines to span splits.
    path = os.path.join(scratch, "roster.txt")
    lines = ["id,name,note"] + [f'{i},"N{i}, x",{"" if i % 3 else "a,b"}' for i in range(20000)]
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_split(spark, path)
        got = {r.line_no: (list(r.fields), r.n_fields) for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    with open(path, encoding="utf-8") as f:
        plain = re.split(r"\r\n|\r|\n", f.read())[:-1]
    assert got == {i + 1: (line.split(","), len(line.split(","))) for i, line in enumerate(plain)}


def _medalists(spark, rows):
    return spark.createDataFrame(rows, MEDALIST_SCHEMA)


def test_document_load_is_restartable_and_appends_per_run(spark, scratch):
    store = DocumentStore(spark, os.path.join(scratch, "collections"))
    oly = _medalists(spark, AWKWARD[:2] + [AWKWARD[0]])
    para = _medalists(spark, [AWKWARD[2], (None, None, None, None, None, None, None)])
    first = load_medalists(store, oly, para, "run-a")
    assert first.count() == 5
    # A restart of the same run leaves one copy of each document.
    again = load_medalists(store, oly, para, "run-a")
    assert again.count() == 5
    # Output left in the run's folder by a stopped attempt (a made-up stray
    # document) is replaced when the run is restarted.
    stray = os.path.join(store.path(OLYMPIC_COLLECTION), "load_run=run-a", "part-stray.json")
    with open(stray, "w", encoding="utf-8") as f:
        f.write(json.dumps({"athlete": "Stray", "run_id": "run-a"}) + "\n")
    assert read_loaded(store, "run-a").count() == 6
    restarted = load_medalists(store, oly, para, "run-a")
    assert restarted.count() == 5 and restarted.where(F.col("athlete") == "Stray").count() == 0
    # A new run appends another copy.
    load_medalists(store, oly, para, "run-b")
    assert read_loaded(store, "run-a").count() == 5
    everything = store.read(OLYMPIC_COLLECTION, MEDALIST_DOCUMENT_SCHEMA, None)
    assert everything.count() == 6
    got = Counter(tuple(r)[2:] for r in read_loaded(store, "run-a").where(F.col("collection") == PARALYMPIC_COLLECTION).collect())
    assert got == Counter({AWKWARD[2]: 1, (None,) * 7: 1})
    # Null fields are written as null, not omitted.
    files = [os.path.join(dp, f) for dp, _, fs in os.walk(store.path(PARALYMPIC_COLLECTION)) for f in fs if f.endswith(".json")]
    docs = [json.loads(line) for p in files for line in open(p, encoding="utf-8")]
    assert all(set(d) == {"athlete", "age", "gender", "discipline", "medal", "country", "population", "run_id"} for d in docs)
    assert DEFAULT_RUN_ID


def test_document_fields_and_validation(spark):
    # Made-up medalist documents, some deliberately malformed.
    bodies = [
        ("d1", '{"Atleta": "A", "Idade": 27, "Gênero": "Female", "Modalidade": "Row", "Medalha": "Gold Medal", '
               '"País": "L", "População_Total": 100}'),
        ("d2", '{"Atleta": "B", "Idade": "31", "G\\u00eanero": "Male", "Modalidade": "Row", "Medalha": "Silver", '
               '"Pa\\u00eds": "L", "Popula\\u00e7\\u00e3o_Total": 518709.0, "Notas": "x"}'),
        ("d3", "not json"),
        ("d4", '{"Atleta": " ", "Idade": 130, "Gênero": "f", "Medalha": "Tin", "País": "L", "População_Total": -1}'),
        ("d5", "[1, 2]"),
    ]
    docs = spark.createDataFrame([(i, "olympic_medalists", b) for i, b in bodies], "doc_id string, collection string, body string")
    fields = {r.doc_id: tuple(r)[2:] for r in document_fields(docs).collect()}
    assert fields["d1"] == ("A", 27, "Female", "Row", "Gold Medal", "L", 100)
    assert fields["d2"] == ("B", 31, "Male", "Row", "Silver", "L", 518709)
    assert fields["d3"] == (None,) * 7 and fields["d5"] == (None,) * 7
    checks = {r.doc_id: list(r.failed) for r in validate_medalist_docs(docs).collect()}
    assert checks["d1"] == []
    assert checks["d2"] == ["Idade", "População_Total", "extra"]
    assert checks["d3"] == ["body"] and checks["d5"] == ["body"]
    assert checks["d4"] == ["Atleta", "Idade", "Gênero", "Modalidade", "Medalha", "População_Total"]


def test_collections_in_another_file_format(spark, scratch):
    store = DocumentStore(spark, os.path.join(scratch, "parquet-collections"), file_format="parquet")
    oly = _medalists(spark, AWKWARD[:2])
    para = _medalists(spark, [AWKWARD[2], (None, None, None, None, None, None, None)])
    load_medalists(store, oly, para, "run-a")
    again = load_medalists(store, oly, para, "run-a")
    got = Counter(tuple(r)[2:] for r in again.collect())
    assert got == Counter(AWKWARD[:3] + [(None,) * 7])
    assert any(f.endswith(".parquet") for _, _, fs in os.walk(store.path(OLYMPIC_COLLECTION)) for f in fs)
