"""Small hand-made tables with the season schemas, for edge-case tests.

Every value in these tables is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from podium.tables import DOCUMENTED_TYPES


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A table with the documented columns of ``name``; missing fields are null."""
    cols = DOCUMENTED_TYPES[name]
    schema = ", ".join(f"`{c}` {t}" for c, t in cols)
    data = [tuple(r.get(c) for c, _ in cols) for r in rows]
    return spark.createDataFrame(data, schema)


T0 = dt.datetime(2021, 8, 1, 12, 0, 0)


def athlete(i: int, name: str, country: str, gender: str = "Female", birth: str | None = "2000-01-01", **kw) -> dict:
    row = dict(athlete_id=i, name=name, short_name=name, gender=gender, birth_date=birth, country=country,
               country_code=(country or "?")[:3].upper(), discipline="Rowing", discipline_code="ROW",
               url=f"https://example.invalid/{i}")
    row.update(kw)
    return row


def medal(i: int, name: str, country: str, medal_type: str = "Gold Medal", discipline: str = "Rowing",
          event: str = "Single", **kw) -> dict:
    row = dict(award_id=i, medal_type=medal_type, medal_code=1, medal_date="2021-08-01 00:00:00.0",
               athlete_short_name=name, athlete_name=name, athlete_sex="W", country_code=(country or "?")[:3].upper(),
               discipline_code="ROW", event=event, country=country, discipline=discipline, published_at=T0)
    row.update(kw)
    return row


def pop(name: str, value: int, year: int = 2018, code: str = "XXX") -> dict:
    return dict(country_name=name, country_code=code, year=year, value=value)


def record(i: int, name: str, team: str, events: list | None, ranks: list | None, age: str | None = "30",
           sex: str = "Female", noc: str | None = "NOC", sport: str = "Para Rowing") -> dict:
    return dict(entry_id=i, age=age, event=events, name=name, noc=noc, rank=ranks, sex=sex, sport=sport, team=team)


def result(i: int, rank: str | None, medal_label: str | None, name: str = "X", event: str = "E",
           age: str = "30", sport: str = "Para Rowing", noc: str = "NOC") -> dict:
    return dict(result_id=i, rank=rank, medal=medal_label, age=age, name=name, event=event, sport=sport, noc=noc,
                published_at=T0)
