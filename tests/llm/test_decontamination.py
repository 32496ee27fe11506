"""Benchmark passages in documents against comparing every window of small made-up texts."""

from __future__ import annotations

import random
from collections import Counter

from podium.llm.decontamination import benchmark_matches

BLANKS = [" ", " ", "\n", "\u00a0", "\u3000", "\u2003", " - "]


def shingles(words: list[str], size: int) -> Counter:
    return Counter(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def by_comparing(docs: list[tuple], items: list[tuple], size: int, least: float) -> set[tuple]:
    plain = lambda text: [w for x in (text or "").split() if (w := "".join(c for c in x.lower() if c.isalnum()))]
    found = set()
    for doc, text in docs:
        for item, passage in items:
            want, own = plain(passage), plain(text)
            length, run = min(len(want), len(own)), min(size, len(want))
            scores = []
            for i in range(len(own) - length + 1 if length >= run > 0 else 0):
                a, b = shingles(own[i : i + length], run), shingles(want, run)
                scores.append(((a & b).total() / (a | b).total(), -i))
            if scores and max(scores)[0] >= least:
                found.add((doc, item, -max(scores)[1], length, round(max(scores)[0], 9)))
    return found


def test_matches_are_those_of_all_windows(spark):
    rng = random.Random(3)
    words = lambda n: [f"{rng.choice('aéB')}{rng.randint(0, 5_000)}" for _ in range(n)]
    joined = lambda x: "".join(w + rng.choice(BLANKS) for w in x)
    passages = [words(rng.randint(25, 60)) for _ in range(12)] + [words(3)]
    docs = []
    for i in range(150):
        own = list(rng.choice(passages))
        for _ in range(rng.choice([0, 0, 1, 4])):
            own[rng.randrange(len(own))] = "x"
        docs.append((i, joined(words(rng.randint(0, 40)) + own[rng.choice([0, 0, 2]) :] + words(rng.randint(0, 40)))))
    docs += [(500, None), (501, ""), (502, " "), (503, "?!")]
    items = [(i, joined(x)) for i, x in enumerate(passages)] + [(50, None), (51, "..."), (52, joined(passages[0]))]
    found = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = by_comparing(docs, items, 5, 0.8)
    assert {(r.doc_id, r.item_id, r.first_word, r.n_words, round(r.similarity, 9)) for r in found} == want
    assert len(found) == len(want) > 60
