"""Periodic runs against a plain search, on random words of small alphabets."""

import random

import numpy as np
from test_operators import ODD, documents

from velocast.llm import periodic_runs


def plain_runs(words):
    """All (start, length, period), by comparing the words a period apart for every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(seed):
    """Random words with stretches that repeat, also inside each other."""
    draw = random.Random(seed)
    words = []
    while len(words) < draw.choice([0, 30, 200, 900]):
        part = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.choice([1, 2, 5, 9, 17, 40, 100]))]
        if draw.random() < 0.3 and len(words) > 60:
            part = words[-draw.randint(5, 60) :]
        words += (part * draw.randint(1, 7))[: draw.randint(1, 500)]
    return words


def test_runs_equal_a_plain_search():
    texts = [made_up_words(seed) for seed in range(150)] + [["a"] * 5000, ["a"] * 90 + list("bcdefghijk")] * 2
    texts.append((["a"] * 90 + list("bcdefghijk")) * 5)
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    numbers = np.array([ord(w) for t in texts for w in t])
    got = {}
    for text, *run in periodic_runs.find_runs(numbers, bounds).tolist():
        got.setdefault(text, []).append(tuple(run))
    for n, words in enumerate(texts):
        assert got.get(n, []) == plain_runs(words), n
    assert len(got) > 50


def test_runs_are_cut_back_to_one_period(spark):
    rows = [*ODD, (10, "Start " + "one two\n three " * 9 + "end"), (11, "x " * 23), (12, "x\t" * 24), (13, "X x " * 12)]
    got = periodic_runs.collapse_runs(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got if (r["doc_id"] or 0) >= 10}
    assert by_id[10]["text"] == "Start one two three end" and [tuple(r) for r in by_id[10]["runs"]] == [(1, 27, 3)]
    assert by_id[11]["runs"] == [] and by_id[11]["text"] == " ".join("x" * 23)
    assert by_id[12]["text"] == "x" and by_id[13]["text"] == "X x"
    others = sorted(" ".join((t or "").split()) for i, t in ODD)
    assert sorted(r["text"] for r in got if (r["doc_id"] or 0) < 10) == others
    assert periodic_runs.collapse_runs(documents(spark, rows).limit(0)).count() == 0
