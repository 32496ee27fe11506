"""The kept medalist table against building it anew, on small made-up rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from podium.plans import upkeep
from podium.plans.olympic import olympic_medalists
from podium.plans.upkeep import MedalistTable, changes

AWARDS = "award_id long, athlete_name string, country string, discipline string, medal_type string, medal_code int"
ROSTER = "athlete_id long, name string, country string, gender string, birth_date string"


@pytest.fixture()
def history():
    """Runs of (added awards, withdrawn awards, added athletes, withdrawn athletes), and the rows after each."""
    rng = random.Random(9)
    awards, roster, runs = set(), set(), []
    for _ in range(4):
        new_awards = {(rng.randint(0, 60), f"n{rng.randint(0, 12)}", rng.choice("LMX"), "d", rng.choice(["Gold Medal", "Silver Medal"]), 1) for _ in range(25)}
        new_athletes = {(rng.randint(0, 40), f"n{rng.randint(0, 12)}", rng.choice("LM"), rng.choice(["F", None]), rng.choice(["1990-01-01", "2000", None, "1985"])) for _ in range(15)}
        # An id belongs to one row at a time, so what had it goes.
        gone = {a for a in awards if a[0] in {x[0] for x in new_awards} or rng.random() < 0.2}
        left = {a for a in roster if a[0] in {x[0] for x in new_athletes} or rng.random() < 0.2}
        new_awards, new_athletes = set({a[0]: a for a in sorted(new_awards)}.values()), set({a[0]: a for a in sorted(new_athletes, key=str)}.values())
        awards, roster = awards - gone | new_awards, roster - left | new_athletes
        runs.append(((new_awards, gone, new_athletes, left), awards, roster))
    return runs


def test_kept_table_equals_one_built_anew(spark, scratch, history, monkeypatch):
    monkeypatch.setattr(upkeep, "RUNS_PER_VERSION", 2)
    monkeypatch.setattr(upkeep, "SLOTS", 4)
    dimension = spark.createDataFrame([("L", 10), ("M", 20)], "country string, population long")
    frame = lambda rows, kind: spark.createDataFrame(list(rows) + list(rows)[:3], kind)
    table = MedalistTable(spark, scratch)
    rows = lambda: Counter(tuple(r) for r in table.read().collect())
    for number, ((new_awards, gone, new_athletes, left), awards, roster) in enumerate(history):
        run = (changes(frame(new_awards, AWARDS), frame(gone, AWARDS)), changes(frame(new_athletes, ROSTER), frame(left, ROSTER)), dimension)
        if number == 2:
            # A first attempt stops just before it is complete.
            with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
                stopped.setattr(MedalistTable, "_finish", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
                table.apply(number, *run)
        table.apply(number, *run)
        want = Counter(tuple(r) for r in olympic_medalists(frame(awards, AWARDS), frame(roster, ROSTER), dimension).collect())
        assert rows() == want and want
        table.apply(number, *run)
        assert rows() == want
    # A change and its reverse leave the table as it was.
    some = frame(sorted(awards)[:9], AWARDS)
    for number, change in ((10, changes(withdrawn=some)), (11, changes(added=some))):
        table.apply(number, change, changes(frame([], ROSTER)), dimension)
        assert (rows() == want) == (number == 11)


def test_only_facts_of_changed_winners_are_put_together(spark, scratch, monkeypatch):
    # Made-up rows, some without a name or country, and a run without any change.
    awards = [(1, "a", "L", "d", "Gold Medal", 1), (2, None, "L", "d", "Gold Medal", 1), (3, "b", None, "d", "Gold Medal", 1), (4, "b", "L", "d", "Gold Medal", 1)]
    roster = [(1, "a", "L", "F", "1990-01-01"), (2, None, "L", "F", "1990-01-01"), (3, "b", None, "F", "1990-01-01"), (4, "b", "L", "F", "1990-01-01")]
    awards, roster = spark.createDataFrame(awards + awards[:3], AWARDS), spark.createDataFrame(roster + roster[:3], ROSTER)
    dimension = spark.createDataFrame([("L", 10), (None, 20)], "country string, population long")
    read, facts = [], []
    reading, joining = MedalistTable._read, upkeep.olympic_medalists
    monkeypatch.setattr(MedalistTable, "_read", lambda self, name, *more: read.append(name) or reading(self, name, *more))
    monkeypatch.setattr(upkeep, "olympic_medalists", lambda *tables: facts.append(tables[:2]) or joining(*tables))
    table = MedalistTable(spark, scratch)
    table.apply(0, changes(awards), changes(roster), dimension)
    assert sorted(read) == ["athletes", "awards"]
    table.apply(1, changes(awards.limit(0)), changes(roster.limit(0)), dimension)
    table.apply(2, changes(withdrawn=awards.where("award_id < 4")), changes(roster.limit(0)), dimension)
    assert [(r.athlete, r.age, r.country, r.population) for r in table.read().collect()] == [("b", 31, "L", 10)]
    plan = facts[-1][0]._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Aggregate") < plan.index("Join LeftSemi")
