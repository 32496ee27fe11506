"""The streaming jobs on small made-up feeds: restarts, re-deliveries, late rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from podium.streaming import upsert
from podium.streaming.backlog import files_per_batch
from podium.streaming.documents import deduplicated_documents, read_merged, run_docs_dedup_merge
from podium.streaming.intake import AWARD_COLUMNS, run_award_intake, start_award_intake
from podium.streaming.tally import AWARD_FEED_SCHEMA, medal_tally, read_tally, run_live_medal_tally

DAY = dt.timedelta(days=1)
T0 = dt.datetime(2021, 7, 24, 10, 0, 0)


def award(i, country, medal, day, late_days=0):
    published = T0 + day * DAY + late_days * DAY
    return (i, country, medal, (T0 + day * DAY).strftime("%Y-%m-%d 00:00:00.0"), published)


# Made-up award feed in three deliveries: a re-delivered copy and a late award arrive later.
BATCHES = [
    [award(1, "L", "Gold Medal", 0), award(2, "L", "Silver Medal", 0), award(3, "M", "Gold Medal", 1)],
    [award(4, "L", "Gold Medal", 2), award(1, "L", "Gold Medal", 0), award(5, "M", "Bronze Medal", 3)],
    [award(6, "L", "Gold Medal", 1, late_days=15), award(3, "M", "Gold Medal", 1), award(7, "N", "Gold Medal", 4)],
]


def _deliver(spark, folder, batch, name):
    spark.createDataFrame(batch, AWARD_FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_live_tally_survives_restarts_and_counts_copies_once(spark, scratch):
    feed, table, state = (os.path.join(scratch, x) for x in ("feed", "tally", "state"))
    os.makedirs(feed)
    _deliver(spark, feed, BATCHES[0], "d0")
    first = {(r.country, r.medal_type): r.awards for r in run_live_medal_tally(spark, feed + "/*", table, state).collect()}
    assert first == {("L", "Gold Medal"): 1, ("L", "Silver Medal"): 1, ("M", "Gold Medal"): 1}
    # The job stops; two more deliveries arrive; the restarted job resumes from its checkpoint.
    _deliver(spark, feed, BATCHES[1], "d1")
    _deliver(spark, feed, BATCHES[2], "d2")
    final = run_live_medal_tally(spark, feed + "/*", table, state)
    everything = spark.createDataFrame([a for b in BATCHES for a in b], AWARD_FEED_SCHEMA)
    assert Counter(tuple(r) for r in final.collect()) == Counter(tuple(r) for r in medal_tally(everything).collect())
    got = {(r.country, r.medal_type): r.awards for r in final.collect()}
    assert got[("L", "Gold Medal")] == 3 and got[("M", "Gold Medal")] == 1
    # A rerun with nothing new leaves the table unchanged.
    again = run_live_medal_tally(spark, feed + "/*", table, state)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in final.collect())


def test_read_tally_before_any_run(spark, scratch):
    assert read_tally(spark, os.path.join(scratch, "none")).count() == 0


DOC_SCHEMA = "doc_id string, collection string, loaded_at timestamp, body string"

# Made-up documents: the same body loaded twice, and one file delivered twice.
DOCS = [
    [("a1", "c", T0, '{"x": 1}'), ("a2", "c", T0 + DAY, '{"x": 2}')],
    [("a3", "c", T0 + 2 * DAY, '{"x": 1}'), ("a4", "d", T0 + 2 * DAY, '{"x": 1}')],
    [("a3", "c", T0 + 2 * DAY, '{"x": 1}'), ("a0", "c", T0, '{"x": 1}')],
]


def test_docs_merge_upserts_and_ignores_repeats(spark, scratch):
    feed, table, state = (os.path.join(scratch, x) for x in ("feed", "merged", "state"))
    os.makedirs(feed)
    for i, batch in enumerate(DOCS[:2]):
        spark.createDataFrame(batch, DOC_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, f"d{i}"))
    run_docs_dedup_merge(spark, feed + "/*", table, state)
    spark.createDataFrame(DOCS[2], DOC_SCHEMA).coalesce(1).write.parquet(os.path.join(feed, "d2"))
    merged = run_docs_dedup_merge(spark, feed + "/*", table, state)
    got = {(r.collection, r.body): (r.doc_id, r.copies) for r in merged.collect()}
    assert got == {("c", '{"x": 1}'): ("a0", 3), ("c", '{"x": 2}'): ("a2", 1), ("d", '{"x": 1}'): ("a4", 1)}
    everything = spark.createDataFrame([d for b in DOCS for d in b], DOC_SCHEMA)
    batch = Counter(tuple(r) for r in deduplicated_documents(everything).collect())
    assert Counter(tuple(r) for r in merged.collect()) == batch
    # Processing the same documents again from a fresh state leaves the table unchanged.
    rerun = run_docs_dedup_merge(spark, feed + "/*", table, os.path.join(scratch, "state2"))
    assert Counter(tuple(r) for r in rerun.collect()) == batch
    assert read_merged(spark, os.path.join(scratch, "missing")).count() == 0


def test_awards_in_any_order_and_months_apart_all_count(spark, scratch):
    feed, table, state = (os.path.join(scratch, x) for x in ("feed", "tally", "state"))
    os.makedirs(feed)
    days = [90, 45, 0, 90, 20]
    for i, day in enumerate(days):
        # The newest comes first; each award is delivered again with the next one.
        _deliver(spark, feed, [award(d, "L", "Gold Medal", d) for d in days[max(0, i - 1) : i + 1]], f"d{i}")
        got = [(r.country, r.awards) for r in run_live_medal_tally(spark, feed + "/*", table, state).collect()]
        assert got == [("L", len(set(days[: i + 1])))]


def test_replayed_batches_and_versions_keep_the_newest_row(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "BATCHES_PER_VERSION", 2)
    path = os.path.join(scratch, "table")
    batch = lambda *rows: spark.createDataFrame(rows, "k string, n long")
    for number, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 1)], [("c", 1)], [("b", 5), (None, 7)]]):
        upsert.upsert_batch(batch(*rows), number, path, ["k"])
        upsert.upsert_batch(batch(*rows), number, path, ["k"])
    # A version that was being written when its job stopped isn't read.
    os.makedirs(os.path.join(path, "versions", "9" * 18))
    assert {(r.k, r.n) for r in upsert.read_table(spark, path, ["k"]).collect()} == {("a", 2), ("b", 5), ("c", 1), (None, 7)}


def test_later_stamp_of_a_known_award_is_the_latest_publication(spark, scratch):
    feed, table, state = (os.path.join(scratch, x) for x in ("feed", "tally", "state"))
    os.makedirs(feed)
    for i, late in enumerate([0, 9, 3]):
        _deliver(spark, feed, [award(1, "L", "Gold Medal", 0, late_days=late)], f"d{i}")
        got = [tuple(r) for r in run_live_medal_tally(spark, feed + "/*", table, state).collect()]
        assert got == [("L", "Gold Medal", 1, T0 + min(i, 1) * 9 * DAY)]


def test_rows_don_t_depend_on_the_clock(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "table")
    batch = lambda n: spark.createDataFrame([("a", n)], "k string, n long")
    upsert.upsert_batch(batch(1), 0, path, ["k"])
    # Made up: the job goes on on a machine whose clock stands at 1970.
    monkeypatch.setattr("time.time", lambda: 0.0)
    monkeypatch.setattr("time.time_ns", lambda: 0)
    upsert.upsert_batch(batch(2), 1, path, ["k"])
    assert [r.n for r in upsert.read_table(spark, path, ["k"]).collect()] == [2]


def test_intake_passes_or_quarantines_each_award_once(spark, scratch):
    roster = spark.createDataFrame([(7, "DOE Jo", "L"), (8, "ROE Al", "L"), (9, "ROE Al", "L")], "athlete_id long, name string, country string")
    day, link = "2021-07-24 00:00:00.0", "x/detail/7"
    # Made-up awards with one fault each, some with several, and what they fail.
    feed_rows = [
        ((1, "Gold Medal", 1, day, "DOE Jo", None, "L", T0), []),
        ((2, "gold medal", 1, day, "DOE Jo", None, "L", T0), ["medal_type", "medal_code"]),
        ((3, "Silver Medal", None, day, "?", link, "L", T0), ["medal_code"]),
        ((4, "Bronze Medal", 2, "2021-02-30", "DOE Jo", None, "L", T0 - 900 * DAY), ["medal_code", "medal_date"]),
        ((5, "Gold Medal", 1, day, "ROE Al", None, "L", dt.datetime(2021, 7, 23, 23, 59, 59)), ["published_at", "athlete"]),
        ((6, "Gold Medal", 1, day, "DOE Jo", "x/detail/1", "M", dt.datetime(2021, 7, 24)), ["athlete"]),
        ((7, None, None, "2021-7-24 00", "doe  jo ", None, "L", T0), ["medal_type", "medal_code", "medal_date"]),
    ]
    feed, table, state = (os.path.join(scratch, x) for x in ("feed", "awards", "state"))
    os.makedirs(feed)
    want = {row[0]: failed for row, failed in feed_rows}
    for i, part in enumerate([feed_rows[:3], feed_rows[2:6], feed_rows[4:]]):
        spark.createDataFrame([row for row, _ in part], AWARD_COLUMNS).coalesce(1).write.parquet(os.path.join(feed, f"d{i}"))
        # The job stops after each delivery and starts again.
        found = run_award_intake(spark, feed + "/*", roster, table, state).collect()
        assert len(found) == len({r.award_id for r in found})
    assert {r.award_id: r.failed for r in found} == want and all(r.accepted == (not r.failed) for r in found)


def test_intake_does_not_broadcast_the_roster(spark, scratch):
    feed, table, state = (os.path.join(scratch, x) for x in ("feed", "awards", "state"))
    spark.createDataFrame([(1, "Gold Medal", 1, "2021-07-24", "DOE Jo", None, "L", T0)], AWARD_COLUMNS).write.parquet(feed)
    roster = spark.range(1).selectExpr("id as athlete_id", "'DOE Jo' as name", "'L' as country")
    query = start_award_intake(spark, feed, roster, table, state)
    query.awaitTermination()
    plan = query._jsq.explainInternal(False)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert [tuple(r) for r in spark.read.parquet(table).select("award_id", "athlete_id").collect()] == [(1, 0)]


def test_long_backlogs_come_in_larger_batches(spark, scratch):
    spark.range(90).repartition(9).write.parquet(scratch + "/feed")
    assert [files_per_batch(spark, scratch + "/feed", n) for n in (1, 4, 20)] == [9, 3, 1]
