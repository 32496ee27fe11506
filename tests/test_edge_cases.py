"""Edge cases of the medalist jobs and operators on small hand-made tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from podium.functions.formatting import with_thousands_separator
from podium.functions.parsing import age_in_year, whole_number
from podium.operators.aggregates import (
    bottom_k,
    bottom_k_per_group,
    equal_width_histogram,
    summary_statistics,
    top_k,
    top_k_per_group,
    value_counts,
)
from podium.operators.cleaning import cast_columns, clean_alias_pairs, respell
from podium.plans import olympic, paralympic, population
from podium.plans.analytics import combined_medalists, country_medal_table, gender_medal_bars, gender_medal_tally
from podium.plans.reports import paralympic_medal_report
from tests.rows import athlete, medal, pop, record, result, table


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def dimension(spark, pops, aliases=(), extra=()):
    return population.population_dimension(
        table(spark, "population", list(pops)),
        table(spark, "country_aliases", [dict(variant=v, canonical=c) for v, c in aliases]),
        table(spark, "population_extra", list(extra)),
    )


def test_olympic_winner_keeps_own_age_and_gender(spark):
    athletes = table(spark, "athletes", [athlete(1, "A", "Land", "Female", "2000-05-05"),
                                         athlete(2, "B", "Land", "Male", "1990-05-05")])
    medals = table(spark, "medals", [medal(10, "A", "Land")])
    dim = dimension(spark, [pop("Land", 1000)])
    fixed = olympic.olympic_medalists(medals, athletes, dim)
    assert rows(fixed) == Counter({("A", 21, "Female", "Rowing", "Gold", "Land", 1000): 1})
    compat = olympic.olympic_medalists_compat(medals, athletes, table(spark, "population", [pop("Land", 1000)]))
    assert rows(compat) == Counter({("A", 21, "Female", "Rowing", "Gold Medal", "Land", 1000): 1,
                                    ("A", 31, "Male", "Rowing", "Gold Medal", "Land", 1000): 1})


def test_namesakes_pick_smallest_id(spark):
    athletes = table(spark, "athletes", [athlete(7, "A", "Land", "Male", "1980-01-01"),
                                         athlete(3, "A", "Land", "Female", "1999-01-01")])
    medals = table(spark, "medals", [medal(10, "A", "Land")])
    out = olympic.olympic_medalists(medals, athletes, dimension(spark, [pop("Land", 5)]))
    assert rows(out) == Counter({("A", 22, "Female", "Rowing", "Gold", "Land", 5): 1})


def test_two_golds_stay_two_rows_and_copies_count_once(spark):
    athletes = table(spark, "athletes", [athlete(1, "A", "Land")])
    medals = table(spark, "medals", [medal(10, "A", "Land", event="E1"), medal(11, "A", "Land", event="E2"),
                                     medal(11, "A", "Land", event="E2")])
    out = olympic.olympic_medalists(medals, athletes, dimension(spark, [pop("Land", 5)]))
    assert out.count() == 2
    compat = olympic.olympic_medalists_compat(medals, athletes, table(spark, "population", [pop("Land", 5)]))
    assert compat.count() == 1


def test_aliases_apply_once_never_chained(spark):
    pairs = clean_alias_pairs(table(spark, "country_aliases", [dict(variant="X", canonical="Y"),
                                                               dict(variant="Y", canonical="Z")]))
    names = spark.createDataFrame([("X",), ("Y",), ("W",), (None,)], "name string")
    out = respell(names, "name", pairs)
    assert rows(out) == Counter({("Y",): 1, ("Z",): 1, ("W",): 1, (None,): 1})


def test_alias_cleaning_quotes_blanks_and_conflicts(spark):
    # Made-up alias rows with stray quotes, blanks and a conflicting pair.
    aliases = table(spark, "country_aliases", [
        dict(variant='"Ab, The"', canonical="Ab"), dict(variant="Cd ", canonical="Cé"),
        dict(variant='"Ef', canonical="Ef"), dict(variant="Cd", canonical="Ca"),
        dict(variant=' " ', canonical="Zz"), dict(variant="Gh", canonical="\tGh\t"),
    ])
    out = rows(clean_alias_pairs(aliases))
    assert out == Counter({("Ab, The", "Ab", 1): 1, ("Cd", "Ca", 2): 1, ("Ef", "Ef", 1): 1, ("Gh", "Gh", 1): 1})


def test_extra_rows_only_for_missing_countries_and_larger_value_wins(spark):
    dim = dimension(
        spark,
        [pop("Land", 10), pop("Land, Rep.", 30), pop("Other", 7), pop("Old", 99, year=2017)],
        aliases=[("Land, Rep.", "Land")],
        extra=[dict(country_name="Other", year=2018, value=1), dict(country_name="New", year=2018, value=3),
               dict(country_name="Newer", year=2017, value=4)],
    )
    assert rows(dim) == Counter({("Land", 30): 1, ("Other", 7): 1, ("New", 3): 1})


def test_only_named_aggregates_are_left_out(spark):
    rows = table(spark, "population", [pop("World", 9), pop("World ", 8), pop("A", 1), pop("A", 2, year=2017)])
    assert {(r.country_name, r.value) for r in population.countries_only(rows, ["World", "absent"]).collect()} == {("World ", 8), ("A", 1)}
    assert population.countries_only(rows, []).count() == 3


def test_population_beyond_32_bits(spark):
    big = 7_500_000_000
    athletes = table(spark, "athletes", [athlete(1, "A", "World")])
    medals = table(spark, "medals", [medal(10, "A", "World")])
    fixed = olympic.olympic_medalists(medals, athletes, dimension(spark, [pop("World", big)]))
    assert [r.population for r in fixed.collect()] == [big]
    compat = olympic.olympic_medalists_compat(medals, athletes, table(spark, "population", [pop("World", big)]))
    assert compat.count() == 0


def _para(spark, records, results, pops=(pop("Land", 100),)):
    rec = table(spark, "para_athletes", records)
    res = table(spark, "para_results", results)
    fixed = paralympic.paralympic_medalists(rec, res, dimension(spark, pops))
    compat = paralympic.paralympic_medalists_compat(rec, res, table(spark, "population", list(pops)))
    return fixed, compat


def test_sentinel_na_is_not_a_medal(spark):
    fixed, compat = _para(spark, [record(1, "A", "Land", ["e1", "e2"], ["1", "4"])],
                          [result(1, "1", "Gold"), result(2, "4", "NA")])
    assert [r.medal for r in fixed.collect()] == ["Gold"]
    assert sorted(r.medal for r in compat.collect()) == ["Gold", "NA"]


def test_majority_label_per_place(spark):
    results = [result(1, "3", "Bronze"), result(2, "3.0", "Bronze"), result(3, "3", "Silver")]
    fixed, compat = _para(spark, [record(1, "A", "Land", ["e"], ["3"])], results)
    assert [r.medal for r in fixed.collect()] == ["Bronze"]
    assert sorted(r.medal for r in compat.collect()) == ["Bronze", "Silver"]


def test_stray_label_loses_to_no_medal(spark):
    results = [result(1, "4", "NA"), result(2, "4", None), result(3, "4", "Bronze")]
    fixed, compat = _para(spark, [record(1, "A", "Land", ["e"], ["4"])], results)
    assert fixed.count() == 0
    assert sorted(r.medal for r in compat.collect()) == ["Bronze", "NA"]


def test_resolved_ties_go_to_first_label_and_no_medal_last(spark):
    res = table(spark, "para_results", [result(1, "2", "Silver"), result(2, "2", "Bronze"),
                                        result(3, "5", None), result(4, "5", "Gold")])
    out = rows(paralympic.rank_medal_resolved(res))
    assert out == Counter({(2, "Bronze", 1, 2): 1, (5, "Gold", 1, 2): 1})


def test_null_noc_kept_by_default_dropped_by_compat(spark):
    fixed, compat = _para(spark, [record(1, "A", "Land", ["e"], ["1"], noc=None)], [result(1, "1", "Gold")])
    assert fixed.count() == 1
    assert compat.count() == 0


def test_compat_age_truncates_and_keeps_unparsable(spark):
    fixed, compat = _para(spark, [record(1, "A", "Land", ["e"], ["1"], age="34.7"),
                                  record(2, "B", "Land", ["e"], ["1"], age="NA")], [result(1, "1", "Gold")])
    assert sorted((r.athlete, r.age) for r in compat.collect()) == [("A", 34), ("B", None)]
    assert fixed.count() == 0


def test_event_rank_pairing_pads_and_truncates(spark):
    rec = table(spark, "para_athletes", [record(1, "A", "Land", ["a", "b"], ["1"]),
                                         record(2, "B", "Land", None, ["1", None]),
                                         record(3, "C", "Land", [], [])])
    assert rows(paralympic.para_event_ranks(rec)) == Counter({
        (1, "A", 1, "a", "1"): 1, (1, "A", 2, "b", None): 1, (2, "B", 1, None, "1"): 1, (2, "B", 2, None, None): 1})
    assert rows(paralympic.placings(rec)) == Counter({(1, "A", 1, "a", "1"): 1})


def test_outer_and_inner_flattening(spark):
    rec = table(spark, "para_athletes", [record(1, "A", "L", ["x", "y"], ["1", None]), record(2, "B", "L", [], []),
                                         record(3, "C", "L", None, None)])
    outer = rows(paralympic.para_ranks_outer(rec))
    assert outer == Counter({(1, "A", 1, "1"): 1, (1, "A", 2, None): 1, (2, "B", None, None): 1, (3, "C", None, None): 1})
    inner = rows(paralympic.para_events_inner(rec))
    assert inner == Counter({(1, "A", 1, "x"): 1, (1, "A", 2, "y"): 1})


def test_age_from_birth_date(spark):
    df = spark.createDataFrame([("2000-12-31",), ("NA",), (None,), ("1994",), ("",), ("19x4-01-01",)], "b string")
    assert [r.a for r in df.select(age_in_year("b", 2021).alias("a")).collect()] == [21, None, None, 27, None, None]


def test_whole_number_text(spark):
    df = spark.createDataFrame([("3",), ("3.0",), ("03",), ("3.5",), ("NA",), ("DNS",), (None,), ("",), ("5.00",)],
                               "r string")
    assert [r.p for r in df.select(whole_number("r").alias("p")).collect()] == [3, 3, 3, None, None, None, None, None, 5]


def test_counts_keep_nulls_where_asked(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,)], "v string")
    assert df.count() == 3
    assert rows(value_counts(df, "v")) == Counter({("x", 2): 1})
    assert rows(df.groupBy("v").count()) == Counter({("x", 2): 1, (None, 1): 1})


def test_histogram_last_bin_is_closed(spark):
    df = spark.createDataFrame([("g", 0), ("g", 5), ("g", 10)], "g string, v int")
    out = equal_width_histogram(df, ["g"], "v", 2).orderBy("bin").collect()
    assert [(r.bin, r.lo, r.hi, r["count"]) for r in out] == [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]


def test_histogram_single_value_and_empty_bins(spark):
    df = spark.createDataFrame([("g", 7), ("g", 7), ("h", 1), ("h", 16)], "g string, v int")
    out = {(r.g, r.bin): r["count"] for r in equal_width_histogram(df, ["g"], "v", 15).collect()}
    assert out[("g", 1)] == 2 and sum(v for (g, _), v in out.items() if g == "g") == 2
    assert out[("h", 1)] == 1 and out[("h", 15)] == 1 and sum(v for (g, _), v in out.items() if g == "h") == 2
    assert len(out) == 30


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,)], "v int")
    r = summary_statistics(df, [], "v").collect()[0]
    assert (r.q25, r.q50, r.q75, r.n, r.min, r.max) == (1.75, 2.5, 4.75, 4, 1.0, 10.0)


def test_summary_of_one_value_has_no_deviation(spark):
    df = spark.createDataFrame([(5,), (None,)], "v int")
    r = summary_statistics(df, [], "v").collect()[0]
    assert r.n == 1 and r.std is None


def test_ties_at_k(spark):
    df = spark.createDataFrame([("A", 1), ("B", 1), ("C", 1)], "athlete string, medals long")
    order = [F.desc("medals"), F.asc("athlete")]
    reverse = [F.asc("medals"), F.desc("athlete")]
    assert [(r.pos, r.athlete) for r in top_k(df, 2, order).orderBy("pos").collect()] == [(1, "A"), (2, "B")]
    assert [(r.pos, r.athlete) for r in bottom_k(df, 2, order, reverse).orderBy("pos").collect()] == [(1, "B"), (2, "C")]
    g = df.withColumn("g", F.lit("x"))
    assert [r.athlete for r in top_k_per_group(g, ["g"], 2, order, "athlete").orderBy("pos").collect()] == ["A", "B"]
    tail = bottom_k_per_group(g, ["g"], 2, order, reverse, "athlete").orderBy("pos").collect()
    assert [(r.pos, r.athlete) for r in tail] == [(1, "B"), (2, "C")]


def test_top_k_per_group_matches_full_sort(spark):
    data = [(f"g{i % 3}", f"a{i:04d}", (i * 37) % 11) for i in range(600)]
    df = spark.createDataFrame(data, "g string, athlete string, medals long")
    order = [F.desc("medals"), F.asc("athlete")]
    got = {(r.g, r.pos): r.athlete for r in top_k_per_group(df, ["g"], 5, order, "athlete", buckets=7).collect()}
    want = {}
    for g in ("g0", "g1", "g2"):
        ranked = sorted((x for x in data if x[0] == g), key=lambda x: (-x[2], x[1]))[:5]
        want.update({(g, i + 1): x[1] for i, x in enumerate(ranked)})
    assert got == want


def test_tally_zero_when_absent(spark):
    med = spark.createDataFrame(
        [("A", 20, "Female", "Row", "Gold", "L", 5), ("B", 20, "Male", "Row", "Bronze", "L", 5)],
        "athlete string, age int, gender string, discipline string, medal string, country string, population long",
    )
    comb = combined_medalists(med, med.limit(0))
    assert rows(gender_medal_tally(comb)) == Counter({("olympic", "Female", 1, 0, 0): 1, ("olympic", "Male", 0, 0, 1): 1})
    assert len(gender_medal_bars(comb).collect()) == 6
    report = {(r.section, r.label, r.category): r["count"] for r in paralympic_medal_report(med).collect()}
    assert report[("tally", "Female", "Silver")] == 0 and report[("total", "Male", "all")] == 1


def test_medal_table_shares_places(spark):
    med = spark.createDataFrame(
        [("a", "Gold", "X"), ("b", "Gold", "Y"), ("c", "Silver", "Z"), ("d", "Bronze", "Z")],
        "athlete string, medal string, country string",
    )
    full = med.select("athlete", F.lit(20).alias("age"), F.lit("Female").alias("gender"), F.lit("R").alias("discipline"),
                      "medal", "country", F.lit(5).cast("long").alias("population"))
    places = {r.country: r.place for r in country_medal_table(combined_medalists(full, full.limit(0))).collect()}
    assert places == {"X": 1, "Y": 1, "Z": 3}


def test_thousands_separator(spark):
    df = spark.createDataFrame([(1234567,), (999,), (0,), (1000,)], "n long")
    assert [r.t for r in df.select(with_thousands_separator("n", ".").alias("t")).collect()] == [
        "1.234.567", "999", "0", "1.000"]


def test_join_count_audit_counts_without_joining(spark):
    athletes = table(spark, "athletes", [athlete(1, "A", "L"), athlete(2, "B", "L"), athlete(3, "C", "M")])
    medals = table(spark, "medals", [medal(1, "A", "L"), medal(2, "X", "N"), medal(3, "Y", None)])
    r = olympic.join_count_audit(medals, athletes).collect()[0]
    joined = medals.join(athletes.select("country"), "country", "left").count()
    assert (r.left_rows, r.right_rows, r.joined_rows) == (3, 3, joined) == (3, 3, 4)


def test_empty_inputs_keep_schemas(spark):
    athletes = table(spark, "athletes", [])
    medals = table(spark, "medals", [])
    assert olympic.olympic_medalists(medals, athletes, dimension(spark, [])).count() == 0
    grid = olympic.country_medal_grid(medals)
    assert grid.count() == 0 and grid.columns == ["country", "medal_type", "awards"]
    r = olympic.join_count_audit(medals, athletes).collect()[0]
    assert (r.left_rows, r.right_rows, r.joined_rows) == (0, 0, 0)


def test_country_grid_counts_distinct_awards(spark):
    medals = table(spark, "medals", [medal(1, "A", "L"), medal(1, "A", "L"), medal(2, "B", "L", "Bronze Medal")])
    out = rows(olympic.country_medal_grid(medals))
    assert out == Counter({("L", "Gold Medal", 1): 1, ("L", "Silver Medal", 0): 1, ("L", "Bronze Medal", 1): 1})


def test_attach_list_by_order(spark):
    athletes = table(spark, "athletes", [athlete(5, "E", "L"), athlete(2, "B", "L"), athlete(2, "B", "L"),
                                         athlete(9, "I", "L")])
    out = rows(olympic.attach_list_by_order(athletes, ["gold", "silver"]))
    assert out == Counter({(2, "B", "gold"): 1, (5, "E", "silver"): 1, (9, "I", None): 1})


def test_verdicts_split_into_quarantine_and_passed_rows(spark, scratch):
    from podium.operators.quality import check_rules, passed_path, quarantine_path, write_verdicts

    # Made-up rows: one passes, one fails twice, one is a repeat of the failing row.
    df = spark.createDataFrame([(1, "a", 5), (2, None, -1), (2, None, -1)], "id bigint, name string, n int")
    checked = check_rules(df, [("name", F.col("name").isNull()), ("n", F.col("n") < 0)])
    path = f"{scratch}/checked"
    written = write_verdicts(spark, checked, path)
    verdicts = sorted((r.id, tuple(r.failed), r.valid) for r in written.collect())
    assert verdicts == [(1, (), True), (2, ("name", "n"), False), (2, ("name", "n"), False)]
    quarantined = spark.read.parquet(quarantine_path(path))
    assert sorted((r.id, tuple(r.failed)) for r in quarantined.collect()) == [(2, ("name", "n")), (2, ("name", "n"))]
    assert [r.id for r in spark.read.parquet(passed_path(path)).collect()] == [1]


def test_code_medal_table_counts_sheet_labels_once(spark):
    from podium.plans.paralympic import para_medal_table_by_code

    sheet = table(spark, "para_results", [
        result(1, "1", "Gold", noc="AAA"),
        result(1, "1", "Gold", noc="AAA"),  # repeated row
        result(2, "4", "Bronze", noc="AAA"),
        result(3, "2", "Silver", noc="BBB"),
        result(4, "1", "Gold", noc="BBB"),
        result(5, "5", "NA", noc="CCC"),
        result(6, "6", None, noc="CCC"),
    ])
    got = {r.noc: (r.gold, r.silver, r.bronze, r.total, r.place) for r in para_medal_table_by_code(sheet).collect()}
    assert got == {"BBB": (1, 1, 0, 2, 1), "AAA": (1, 0, 1, 2, 2)}


def test_gender_shares_sum_to_one_per_discipline(spark):
    from podium.plans.analytics import discipline_gender_balance

    # Made-up medalist rows.
    combined = spark.createDataFrame(
        [("olympic", "A", 20, "Female", "Rowing", "Gold", "Land", 10),
         ("olympic", "B", 21, "Male", "Rowing", "Gold", "Land", 10),
         ("olympic", "C", 22, "Male", "Rowing", "Silver", "Land", 10),
         ("olympic", "D", 23, None, "Judo", "Bronze", "Isle", 5),
         ("paralympic", "E", 24, "Female", "Rowing", "Gold", "Isle", 5)],
        "competition string, athlete string, age int, gender string, discipline string, medal string, country string, population bigint",
    )
    got = {(r.competition, r.discipline, r.gender): (r.medals, round(r.share, 6)) for r in discipline_gender_balance(combined).collect()}
    assert got == {
        ("olympic", "Rowing", "Female"): (1, round(1 / 3, 6)),
        ("olympic", "Rowing", "Male"): (2, round(2 / 3, 6)),
        ("olympic", "Judo", None): (1, 1.0),
        ("paralympic", "Rowing", "Female"): (1, 1.0),
    }


def test_extremes_break_age_ties_by_name_and_ignore_null_ages(spark):
    from podium.plans.analytics import youngest_oldest_medalists

    # Made-up medalist rows: two youngest share an age, one row has no age.
    combined = spark.createDataFrame(
        [("olympic", "Zed", 16, "Female", "Rowing", "Gold", "Land", 10),
         ("olympic", "Amy", 16, "Female", "Judo", "Silver", "Land", 10),
         ("olympic", "Old", 44, "Male", "Rowing", "Bronze", "Isle", 5),
         ("olympic", "Nul", None, "Male", "Rowing", "Gold", "Isle", 5),
         ("paralympic", "Una", 30, "Female", "Rowing", "Gold", "Isle", 5)],
        "competition string, athlete string, age int, gender string, discipline string, medal string, country string, population bigint",
    )
    got = {(r.competition, r.extreme): (r.athlete, r.age) for r in youngest_oldest_medalists(combined).collect()}
    assert got == {
        ("olympic", "youngest"): ("Amy", 16),
        ("olympic", "oldest"): ("Old", 44),
        ("paralympic", "youngest"): ("Una", 30),
        ("paralympic", "oldest"): ("Una", 30),
    }


def test_bulk_cast_keeps_positions_and_nulls_what_does_not_fit(spark):
    # Made-up values: a world total beyond 32 bits and a text sentinel.
    df = spark.createDataFrame([("World", 7_600_000_000, "34"), ("Land", 5, "NA")], "name string, value bigint, age string")
    out = cast_columns(df, ["value", "age"], "int")
    assert out.columns == ["name", "value", "age"]
    assert [tuple(r) for r in out.orderBy("name").collect()] == [("Land", 5, None), ("World", None, 34)]
    with pytest.raises(ArithmeticException):
        cast_columns(df, ["value"], "int", strict=True).collect()
