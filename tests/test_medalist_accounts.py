"""Award links, podiums, lost medals and the correction of loaded collections, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from podium.plans import losses, olympic, paralympic, sync, winners
from podium.tables import GamesTables
from tests.rows import athlete, medal, record, result, table


@pytest.fixture(scope="module")
def roster(spark):
    rows = [athlete(1, "DOE Ann", "A"), athlete(2, "DOE Ann", "A"), athlete(3, "ROE  Bo ", "A"), athlete(4, "Solo", "B", gender=None)]
    return table(spark, "athletes", [*rows, rows[0]])


def test_awards_find_their_athlete_by_link_then_by_name(spark, roster):
    link = lambda i: f"https://example.invalid/detail/{i}.htm"
    cases = {
        10: (medal(10, "other name", "B", athlete_link=link(2)), (2, "link")),
        11: (medal(11, "doe ann", "A", athlete_link=link(99)), (None, "ambiguous")),
        12: (medal(12, " Roe Bo", "A"), (3, "name")),
        13: (medal(13, "Roe Bo", "B", athlete_link=link("x")), (None, "none")),
        14: (medal(14, "SOLO", "B", athlete_link=link("9" * 30)), (4, "name")),
    }
    medals = table(spark, "medals", [m for m, _ in cases.values()] * 2)
    found = winners.award_athlete_links(medals, roster).collect()
    assert len(found) == len(cases)
    assert {r.award_id: (r.athlete_id, r.matched_by) for r in found} == {k: v for k, (_, v) in cases.items()}

    records = table(spark, "para_athletes", [record(7, "P", "A", ["e", "f"], ["1", "1.0"]), record(8, "Q", "A", ["e"], None)])
    results = table(spark, "para_results", [result(1, "1", "Gold")])
    success = winners.delegation_success(medals, roster, records, results).collect()
    assert {tuple(r) for r in success} == {
        ("olympic", "A", "Female", 3, 2, 2 / 3), ("olympic", "B", None, 1, 1, 1.0), ("paralympic", "A", "Female", 2, 1, 0.5)
    }


def test_winners_without_an_athlete_get_likely_ones(spark):
    # Made-up names; a repeated award whose country was corrected counts as two, and a repeated athlete as one.
    people = [athlete(1, "Torjor DAINE", "A"), athlete(2, "Lijor Daine", "B"), athlete(3, "Lijor Daine", None), athlete(4, None, "A"), athlete(5, "Al", "A")]
    lost = medal(10, " lijor  daine", "A")
    awards = [lost, lost, medal(10, " lijor  daine", "B1"), medal(11, "Torjor Daine", "A"), medal(12, "Al", "B"), medal(13, None, "A"), medal(14, "Lijor Dain", None)]
    found = winners.award_likely_athletes(table(spark, "medals", awards), table(spark, "athletes", [*people, people[1]]))
    assert sorted((r.award_id, r.athlete_id, round(r.similarity, 3), r.same_country) for r in found.collect()) == sorted(
        [(10, 1, 0.583, True), (10, 1, 0.583, False), *[(10, 2, 1.0, False), (10, 3, 1.0, False)] * 2]
        + [(14, 1, 0.5, False), (14, 2, 0.889, False), (14, 3, 0.889, True)]
    )
    # Which awards lack an athlete is settled by then, so links aren't looked up again for each use of these awards.
    assert "athlete_link" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_podium_names_each_country_once(spark):
    medals = [medal(1, "a", "B"), medal(2, "b", "B"), medal(3, "c", "A"), medal(4, "d", "A", "Bronze Medal"), medal(5, "a", "C", discipline="Judo")]
    found = {(r.discipline, r.event): (r.gold, r.silver, r.bronze) for r in olympic.event_podiums(table(spark, "medals", medals)).collect()}
    assert found == {("Rowing", "Single"): (["A", "B"], [], ["A"]), ("Judo", "Single"): (["C"], [], [])}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outcomes_account_for_every_medal(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    found = losses.run_medalist_loss_report(spark, folder).collect()
    kept = {c: sum(r.medals for r in found if r.competition == c and r.outcome == losses.KEPT) for c in ("olympic", "paralympic")}
    assert kept["olympic"] == olympic.build_olympic_medalists(spark, folder).count()
    assert kept["paralympic"] == paralympic.build_paralympic_medalists(spark, folder).count()
    awards = GamesTables(spark, folder).medals.select("award_id").distinct().count()
    assert sum(r.medals for r in found if r.competition == "olympic") == awards


def test_a_second_sync_finds_nothing_to_change(spark, scratch):
    day = lambda n: dt.datetime(2021, 9, n)
    body = '{"Atleta": "A", "Idade": "30", "Gênero": "Male", "Modalidade": "Judo", "Medalha": "Gold Medal", "País": "X", "População_Total": 5.0}'
    rows = [
        dict(doc_id="c", collection="olympic_medalists", loaded_at=day(2), body=body),
        dict(doc_id="b", collection="olympic_medalists", loaded_at=day(2), body=body),
        dict(doc_id="a", collection="olympic_medalists", loaded_at=day(3), body=body),
        dict(doc_id="d", collection="olympic_medalists", loaded_at=day(1), body="no object"),
        dict(doc_id="e", collection="other", loaded_at=day(1), body=body),
    ]
    docs = table(spark, "medalist_docs", rows)
    kind = "athlete string, age int, gender string, discipline string, medal string, country string, population bigint"
    won = spark.createDataFrame([("A", 30, "Male", "Judo", "Gold", "X", 5)], kind)
    twice = spark.createDataFrame([('é "q"', 20, "Female", "Judo", "Silver", "Y", 7)] * 2, kind)
    expected = sync.expected_contents(won, twice)

    differences, corrected = sync.sync_collections(docs, expected, f"{scratch}/first")
    assert {(r.athlete, r.loaded, r.expected) for r in differences.collect()} == {("A", 3, 1), (None, 1, 0), ('é "q"', 0, 2)}
    old = {r.doc_id: r for r in docs.collect()}
    stayed = {r.doc_id: r for r in corrected.collect() if r.doc_id in old}
    assert stayed == {k: old[k] for k in ("b", "e")} and corrected.select("doc_id").distinct().count() == 4

    again, same = sync.sync_collections(corrected, expected, f"{scratch}/second")
    assert again.count() == 0 and sorted(same.collect()) == sorted(corrected.collect())
    assert sync.sync_collections(docs.limit(0), expected.limit(0), f"{scratch}/empty")[1].count() == 0
