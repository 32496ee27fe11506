"""Collocations against counting every phrase of small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from podium.llm.collocations import Automaton, collocations


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    vocabulary = ["A", "b", "Cé", "d", "e", "f", "g", "hh", "i", "X1", *(f"r{i}" for i in range(50))]
    runs = [[rng.choice(vocabulary) for _ in range(rng.randint(3, 8))] for _ in range(6)]

    def text():
        words = []
        for _ in range(rng.randint(0, 40)):
            words += rng.choice(runs) if rng.random() < 0.3 else [vocabulary[min(59, int(rng.paretovariate(0.8)) - 1)]]
            if rng.random() < 0.15:
                words.append(rng.choice([".", ",", "\n", "!?", "\t"]))
        return " ".join(words)

    odd = [(900, None, "en", "x"), (901, "", "xx", "x"), (902, "...", None, "x"), (903, "a", "en", "x")]
    return [(i, text(), rng.choice(["en", "de", None, "und"]), "x") for i in range(600)] + odd * 2


def by_counting(rows: list[tuple], least: int, k: int) -> set[tuple]:
    counts, total = Counter(), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + m])) for m in range(1, 6) for i in range(len(words) - m + 1))
    often = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inner = {(g, p[i : i + m]) for (g, p), a in often.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if counts[g, p[i : i + m]] <= a}
    found = set()
    for lang, n in total.items():
        scored = []
        for (_, p), a in ((key, a) for key, a in often.items() if key[0] == lang and key not in inner):
            score, cut = min((1_000 * a * n // (counts[lang, p[:c]] * counts[lang, p[c:]]), c) for c in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), counts[lang, p[:cut]], counts[lang, p[cut:]]))
        found |= {(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:k])}
    return found


@pytest.mark.parametrize(("least", "k"), [(20, 2_000), (5, 15)])
def test_phrases_are_those_found_by_counting(spark, rows, least, k):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, phrase string")
    want = by_counting(rows, least, k)
    assert {tuple(r) for r in collocations(docs, least=least, k=k).collect()} == want and len(want) > 40


def test_nothing_from_nothing(spark, rows):
    docs = spark.createDataFrame(rows[-8:], "doc_id long, text string, lang string, phrase string")
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0


def test_automata_add_up():
    rng = np.random.default_rng(2)
    whole, parts = Counter(), []
    for size in (0, 1, 50, 200):
        columns = [rng.integers(0, 4, size).astype(np.uint64) for _ in range(3)]
        whole.update(zip(*(c.tolist() for c in columns), strict=True))
        parts.append(Automaton.read(Automaton.of(columns, np.ones(size, np.int64)).row()))
    united = Automaton.union(parts)
    paths = list(zip(*(c.tolist() for c in united.paths()), strict=True))
    assert paths == sorted(whole) and united.weights.tolist() == [whole[p] for p in paths]
    assert len(united.symbols[0]) == 4 and len(united.symbols[1]) == 16
