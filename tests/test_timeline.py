"""Medal timeline and publication lateness on small hand-made tables (all values made up)."""

from __future__ import annotations

import datetime as dt

from podium.plans.timeline import late_award_report, medals_by_day
from tests.rows import T0, medal, table


def test_timeline_counts_each_award_once_and_runs_per_type(spark):
    medals = table(spark, "medals", [
        medal(1, "A", "Land", "Gold Medal", medal_date="2021-07-24 00:00:00.0"),
        medal(1, "A", "Land", "Gold Medal", medal_date="2021-07-24 00:00:00.0"),  # repeated row
        medal(2, "B", "Land", "Gold Medal", medal_date="2021-07-26 00:00:00.0"),
        medal(3, "C", "Isle", "Silver Medal", medal_date="2021-07-26 00:00:00.0"),
        medal(4, "D", "Isle", "Gold Medal", medal_date="not a date"),
    ])
    got = {(r.day, r.medal_type): (r.awards, r.running) for r in medals_by_day(medals).collect()}
    assert got == {
        (dt.date(2021, 7, 24), "Gold Medal"): (1, 1),
        (dt.date(2021, 7, 26), "Gold Medal"): (1, 2),
        (dt.date(2021, 7, 26), "Silver Medal"): (1, 1),
    }


def test_lateness_counts_days_from_medal_day_to_publication(spark):
    medals = table(spark, "medals", [
        medal(1, "A", "Land", medal_date="2021-08-01 00:00:00.0", published_at=T0),
        medal(2, "B", "Land", medal_date="2021-08-01 00:00:00.0", published_at=T0 + dt.timedelta(days=3)),
        medal(2, "B", "Land", medal_date="2021-08-01 00:00:00.0", published_at=T0 + dt.timedelta(days=3)),
        medal(3, "C", "Isle", medal_date="2021-08-01 00:00:00.0", published_at=None),
        medal(4, "D", "Isle", medal_date="garbled", published_at=T0),
    ])
    got = {r.country: (r.awards, r.late_awards, r.max_delay_days) for r in late_award_report(medals).collect()}
    assert got == {"Land": (2, 1, 3), "Isle": (2, 0, None)}
