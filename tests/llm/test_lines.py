"""Repeated runs of lines against a plain search."""

import random
from collections import defaultdict

import pyarrow as pa

from podium.llm import lines
from podium.llm.tables import stored


def plain_search(texts, min_words):
    """The lines that later copies hold, as (doc, first word, words), from comparing all runs that are just long enough."""
    cut = defaultdict(list)
    for doc, at, words, hashed in zip(*(x.tolist() for x in lines.short_lines(pa.array(texts, pa.large_string()))), strict=True):
        cut[doc].append((at, words, hashed))
    places = defaultdict(list)
    for doc, own in sorted(cut.items()):
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                words = [w for _, w, _ in own[i:j]]
                if sum(words) >= min_words > sum(words) - max(words[0], words[-1]):
                    places[tuple(h for _, _, h in own[i:j])].append((doc, i))
    gone = set()
    for run, found in places.items():
        first = found[0]
        for doc, i in found[1:]:
            begin = max(i, first[1] + len(run)) if doc == first[0] else i
            gone |= {(doc, *cut[doc][k][:2]) for k in range(begin, i + len(run))}
    return gone


def test_repeated_runs_equal_those_of_a_plain_search(spark):
    chance = random.Random(5)
    # Made-up texts, put together from parts of a few passages, so that runs of many lengths recur, overlap and end with a text.
    known = [" ".join(chance.choices("abcdefghijklmnop", k=chance.randint(1, 4))) for _ in range(12)]
    passages = [chance.choices(known, k=20) for _ in range(3)]
    texts = []
    for _ in range(40):
        parts = [chance.choice(passages)[chance.randint(0, 12) :][: chance.randint(0, 16)] for _ in range(chance.randint(0, 3))]
        texts.append("\n".join(sum(parts, [])))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").selectExpr("doc", "doc as doc_id", "text")
    found = {tuple(r) for r in lines.repeated_runs(docs, min_words=12).collect()}
    assert found == plain_search(texts, 12)
    assert len(found) > 50


def test_runs_of_few_lines_are_found_without_doubling(spark, monkeypatch):
    written = []
    monkeypatch.setattr(lines, "stored", lambda df, purpose: written.append(purpose) or stored(df, purpose))
    # Made-up passages of four lines of ten words, each in two texts.
    texts = ["\n".join(f"{k % 3} {i} " + "x " * 8 for i in range(4)) for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc long, text string").selectExpr("doc", "doc as doc_id", "text")
    found = {tuple(r) for r in lines.repeated_runs(docs, min_words=30).collect()}
    assert found == plain_search(texts, 30)
    assert {doc for doc, _, _ in found} == {3, 4, 5}
    assert written.count("cut-texts") == 1 and "ranked-suffixes" not in written


def test_removed_words_take_the_white_space_after_them_along():
    texts = pa.array(["", " a\tb  é c\n", "one two", "x\n\n漢 y "])
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32())]))
    runs = [[], [(1, 1), (3, 1)], [(0, 2)], [(0, 1)]]
    runs = pa.array([[{"first_word": first, "n_words": n} for first, n in x] for x in runs], kind)
    assert lines._without_runs(texts, runs).to_pylist() == ["", "a\té ", "", "漢 y "]


def test_runs_to_delete_are_not_broadcast(spark, monkeypatch):
    runs = spark.range(1).selectExpr("id as doc", "0 as at", "40 as words")
    monkeypatch.setattr(lines, "repeated_runs", lambda docs, min_words: runs)
    left = lines.drop_repeated_runs(spark.range(3).selectExpr("id as doc_id", "'a b' as text"))
    assert "BroadcastHashJoin" not in left._jdf.queryExecution().sparkPlan().toString()
