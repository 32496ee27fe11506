"""The training-data operators against brute force, round trips and held-out rows, on small tables."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import chat, decontamination, lines, neighbours, quality, sharding, simhash, subwords, tokens, toxicity
from podium.llm.components import components
from podium.llm.tables import numbered

# Made-up texts: null, empty, blank, repeated, very long, and with odd white space and marks.
TEXTS = [None, "", " ", "  a  b ", "one", "one", "Ein\tWort\n\nmehr", "x" * 5_000, "word " * 30_000, "▁x é́ \U0001f600", "Don't stop<|endoftext|>now, 3.14!", "IİΣ ΣΣ. a$.", "  a b \n", "TARİHİ. İ"]


@pytest.fixture(scope="module")
def docs(spark):
    """Every text, one without an id, one id twice, and columns named like those that operators add."""
    rows = [(i, t, "s", "own", "own") for i, t in enumerate(TEXTS)] + [(None, "one", "s", "own", "own"), (4, "two", "s", "own", "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, removed string, row string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def least_capacity(sizes: list[int], shards: int) -> int:
    """By trying every capacity."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        if used <= shards:
            return capacity
    raise AssertionError


@pytest.mark.parametrize("seed", range(20))
def test_capacity_is_the_least_possible(seed):
    rng = random.Random(seed)
    sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 60))]
    shards = rng.randint(1, 8)
    ends = np.cumsum(sizes).tolist()
    known, ranges = sharding.GroupEnds(ends[-1]), [(0, ends[-1])]
    while ranges:
        runs = []
        for start, end in ranges:
            inside = [x for x in ends if start < x < end]
            half = len(inside) // 2 or 1
            runs += [(x[0], x[-1], len(x)) for x in (inside[:half], inside[half:]) if x]
        known.refine(ranges, runs)
        ranges = known.unclear(shards)
    cuts = [0, *known.even_cuts(shards)]
    assert known.least_capacity(shards, False) == least_capacity(sizes, shards)
    assert max(np.diff(cuts)) <= least_capacity(sizes, shards) and cuts[-1] == ends[-1] and set(cuts[1:]) <= set(ends)


def test_shards_keep_groups_together(spark, docs, empty):
    rows = spark.range(3_000).select(F.when(F.col("id") < 1_000, "hot").otherwise((F.col("id") % 700).cast("string")).alias("g"), "id")
    placed = numbered(sharding.assign_shards(rows, F.col("g"), F.lit(1), 5), "shard", F.col("id"), ["id"], "slot", 100).toPandas()
    assert placed.groupby("g").shard.nunique().max() == 1
    sizes = placed.groupby("shard").size()
    assert sorted(sizes)[-1] == 1_000 and min(sizes) > 480 and len(sizes) == 5
    assert all(sorted(x) == list(range(len(x))) for _, x in placed.groupby("shard").slot)
    assert sharding.assign_shards(docs, F.col("text"), F.lit(1), 3).where("shard is null").count() == 0
    assert sharding.assign_shards(empty, F.col("text"), F.lit(1), 3).count() == 0


def test_token_files_hold_what_the_library_gives(docs, empty, scratch):
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        library = Tokenizer.from_file(path)
        folder = os.path.join(scratch, name)
        found = tokens.read_token_files(tokens.write_token_files(docs, folder, path, end_id=1), folder).orderBy("start").collect()
        want = Counter((r.doc_id, tuple([*library.encode(r.text or "", add_special_tokens=False).ids, 1])) for r in docs.collect())
        assert Counter((r.doc_id, tuple(np.frombuffer(r.tokens, "<u4").tolist())) for r in found) == want
        assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
        assert [r.doc_id for r in found if r.doc_id is not None] == sorted(r.doc_id for r in found if r.doc_id is not None)
        assert tokens.read_token_files(tokens.write_token_files(empty, folder, path), folder).count() == 0


def test_subwords_are_those_of_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    found = subwords.decode_subwords(subwords.encode_subwords(docs, path), path).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in found) == Counter((r.doc_id, tuple(library.encode(r.text or "", add_eos=True))) for r in docs.collect())
    assert all(r.text == library.decode(r.ids) for r in found)
    assert subwords.encode_subwords(empty, path).count() == 0


def labelled(spark, mark):
    """Made-up texts, a third of them changed by ``mark`` and labelled 1; a few labels are null or repeated."""
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    rows = []
    for i in range(600):
        text = [" ".join(word() for _ in range(8)) + "." for _ in range(rng.randint(1, 9))]
        rows.append((i, " ".join(mark(text) if i % 3 == 0 else text), int(i % 3 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return table.drop("label"), table.where("doc_id < 450").select("doc_id", "label").union(spark.sql("select 1L, null union all select null, 1 union all select 3L, 1")), rows[450:]


def test_quality_on_held_out_rows(spark, docs, empty):
    texts, labels, rest = labelled(spark, lambda text: [x.upper() + "!!" for x in text])
    model = quality.fit_quality(texts, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(texts, model).collect()}
    assert np.mean([(scores[i] >= 0.5) == y for i, _, y in rest]) > 0.97
    odd = [r.score for r in quality.score_quality(docs, model).collect()]
    assert len(odd) == docs.count() and all(0 <= x <= 1 for x in odd)
    assert quality.score_quality(empty, quality.fit_quality(empty, labels)).count() == 0


def test_toxicity_on_held_out_rows_and_its_sentences(spark, docs, empty):
    # "zorgl" and its inflections are made up for the test.
    texts, labels, rest = labelled(spark, lambda text: [*text[:1], f"you zorgl{'aeiou'[len(text) % 5]} there.", *text[1:]])
    model = toxicity.fit_toxicity(texts, labels)
    found = {r.doc_id: r for r in toxicity.score_toxicity(texts, model).collect()}
    assert np.mean([(found[i].score >= 0.5) == y for i, _, y in rest]) > 0.97
    assert [(s.first_word, s.n_words) for s in found[450].sentences] == [(8, 3)]
    assert toxicity.score_toxicity(docs, model).where("score >= 0.5 or score is null").count() == 0
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(empty, labels)).where("score >= 0.5").count() == 0


def test_benchmark_passages_are_found(spark, docs, empty):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
    items = [words(n) for n in (30, 30, 40, 60, 3)]
    changed = [*items[3][:-1], "other"]
    passages = [items[0], [w.upper() + "," for w in items[1]], changed, items[2][:20] + words(20), items[4], []]
    rows = [(i, " ".join(words(50) + p + words(50))) for i, p in enumerate(passages)]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, "")], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    for at_once in (20_000, 2):
        found = decontamination.benchmark_matches(texts, benchmark, at_once=at_once).collect()
        # The last word of item 3 was changed, so the window before is as much like it.
        assert {(r.doc_id, r.item_id, r.first_word) for r in found} == {(0, 0, 50), (1, 1, 50), (2, 3, 49), (4, 4, 50)}
        assert all(r.similarity == 1 or r.doc_id == 2 and 0.9 < r.similarity < 1 for r in found)
    # Documents shorter than item 3: without its last word, without its first six, and too little of it.
    short = [items[3][:-1], items[3][6:], items[3][:45]]
    texts = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(short)], "doc_id long, text string")
    found = decontamination.benchmark_matches(texts, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, round(r.similarity * 56)) for r in found} == {(0, 3, 0, 59, 55), (1, 3, 0, 54, 50)}
    assert decontamination.benchmark_matches(docs, benchmark).count() == 0
    assert decontamination.benchmark_matches(empty, benchmark.limit(0)).count() == 0


def test_fingerprint_keys_are_not_broadcast(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(simhash, "stored", lambda df, purpose: written.setdefault(purpose, df))
    links = simhash.close_pairs(spark.range(5).select(F.col("id").alias("fingerprint")), 2, compared=1)
    for df in (written["shared-keys"], links):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().sparkPlan().toString()


def test_near_duplicates_by_brute_force(spark, docs, empty):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for start in list(prints)[:5]:
        for _ in range(150):
            start ^= 1 << rng.randrange(64)
            prints.add(start ^ (1 << rng.randrange(64)))
    prints = sorted(x - (1 << 64) if x >> 63 else x for x in prints)
    root = {x: x for x in prints}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2 and top(a) != top(b):
                root[max(top(a), top(b))] = min(top(a), top(b))
    table = spark.createDataFrame([(x,) for x in prints], "fingerprint long")
    for compared in (1, 1_000):
        found = {r.node: r.root for r in components(simhash.close_pairs(table, 2, compared)).collect()}
        assert {x: found.get(x, x) for x in prints} == {x: top(x) for x in prints}
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert {(0, 0), (1, 0), (2, 0), (4, 4), (5, 4), (None, 4)} <= groups
    assert simhash.near_duplicates(empty).count() == 0


def test_later_copies_of_passages_go(spark, docs, empty):
    passage = "\n".join(f"line {i} " + "of words " * 8 for i in range(4))
    rows = [(1, f"first\n{passage}\nend"), (2, passage), (3, f"{passage[:150]}\nnew\n\n{passage}"), (4, "short line\nend"), (5, passage + "\n" + passage)]
    # A made-up passage pasted into the middle of lines, and one too short to go.
    rng = random.Random(5)
    words = lambda n: " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(n))
    pasted, short = words(80), words(20)
    rows += [(i, f"  {words(30)} {pasted} {words(30)}\n{words(9)} {short}  {words(40)} ") for i in (6, 7, 8)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.text, r.removed) for r in lines.drop_repeated_runs(texts).collect()}
    assert found[1] == (rows[0][1], []) and found[2][0] == "" and sum(x.n_words for x in found[2][1]) == 72 and found[4] == (rows[3][1], [])
    assert "line 3" not in found[3][0] and "new" in found[3][0] and found[5][0] == ""
    assert found[6] == (rows[5][1], [])
    for i in (7, 8):
        gone = {k for x in found[i][1] for k in range(x.first_word, x.first_word + x.n_words)}
        every = rows[i - 1][1].split()
        assert 50 <= len(gone) <= 80 and gone <= set(range(30, 110)) and found[i][0].split() == [w for k, w in enumerate(every) if k not in gone]
        assert short in found[i][0] and found[i][0].endswith(rows[i - 1][1].split("\n")[1])
    kept = lines.drop_repeated_runs(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text, r.row) for r in kept.collect()) == Counter((r.doc_id, r.text, r.row) for r in docs.collect())
    assert lines.drop_repeated_runs(empty).count() == 0


def test_top_k_by_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.integers(-9, 10, (300, 6)), np.ones((100, 6), int), 50 * np.eye(6, dtype=int)[rng.integers(0, 6, 100)]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None]), (None, [1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    want = set()
    for q in range(0, len(vectors), 10):
        scores = vectors @ vectors[q]
        others = sorted((x for x in range(len(vectors)) if x != q), key=lambda x: (-scores[x], x))[:7]
        want |= {(q, n + 1, x, scores[x]) for n, x in enumerate(others)}
    for block in (20, 5_000):
        assert {tuple(r) for r in neighbours.top_k(table, F.col("vec_id") % 10 == 0, 7, block).collect()} == want
    assert neighbours.top_k(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert neighbours.top_k(table.where("vec_id < 3"), F.lit(True)).count() == 6


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that hold control strings, and escaped ones.
    texts = ["", "</s>", "<\\/s>", "<|>", "<|user|>\n", "|\\>", "[INST] ok [/INST]\\", "<<|||>>", "$1", None]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)] + [(2, 0, "assistant", "a"), (3, None, None, None), (None, 1, "<|x|>\n", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns).withColumn("turns", chat.read_turns(F.array_join("segments.text", ""))).withColumn("learned", chat.learned_text(F.col("segments")))
    found = {r.conv_id: r for r in done.collect()}
    assert [(t.role, t.text) for t in found[1].turns] == [(r[2], r[3] or "") for r in rows[: len(texts)]]
    assert found[1].learned == "".join(t or "" for t in texts[1::2])
    assert [(t.role, t.text) for t in found[None].turns] == [("<|x|>\n", "b")]
    assert {k: r.valid for k, r in found.items()} == {1: True, 2: False, 3: False, None: False}
    assert chat.format_conversations(turns.limit(0)).count() == 0
