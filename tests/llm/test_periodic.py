"""Periodic runs against a check of every period and place; the texts are made up."""

from __future__ import annotations

import random

import numpy as np

from wattrise.llm.periodic import Grammar, batch_runs, periodic_runs, strongest, without_repeats


def _by_hand(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            if j > i and size >= max(6, 4 * q):
                found.setdefault((i, size), q)
            i = j + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def _some_texts(rng, n):
    for _ in range(n):
        words = []
        for _ in range(rng.randint(0, 6)):
            piece = [rng.choice("abcd") for _ in range(rng.randint(1, 7))]
            words += piece * rng.choice([1, 1, 2, 4, 5, 9]) + piece[: rng.randint(0, 3)]
        yield words


def test_runs_equal_those_of_a_full_search():
    rng = random.Random(1)
    for _ in range(60):
        texts = list(_some_texts(rng, 12))
        assert batch_runs(texts) == [_by_hand(t) for t in texts]


def test_common_extensions():
    rng = np.random.default_rng(2)
    for size in (1, 2, 5, 300):
        for kinds in (1, 2, 40):
            symbols = np.r_[rng.integers(1, kinds + 1, size), 0]
            pairs = [(i, j) for i in range(min(size, 40)) for j in range(i + 1, size + 1)]
            if not pairs:
                continue
            left, right = np.array(pairs).T
            expected = [next(k for k in range(size + 1) if symbols[i + k] != symbols[j + k]) for i, j in pairs]
            assert Grammar(symbols).common(left, right).tolist() == expected


def test_repeats_are_dropped_after_their_first_round(spark):
    texts = [None, "", " \n", "buy now " * 500 + "or never", "x " * 6, "x " * 5, "a b c d", "a b\ta\nb a  b a b"]
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, RUNS int")
    found = {r.doc_id: r for r in periodic_runs(table).collect()}
    assert [found[k].collapsed for k in range(8)] == ["", "", "", "buy now or never", "x", "x x x x x", "a b c d", "a b"]
    assert [len(found[k].runs) for k in range(8)] == [0, 0, 0, 1, 1, 0, 0, 1]
    assert tuple(found[3].strongest) == (0, 1000, 2) and found[6].strongest is None


def test_the_strongest_run_and_overlapping_ones():
    runs = [(0, 12, 3), (4, 8, 2), (9, 8, 2)]
    assert strongest(runs) == (0, 12, 3) and strongest([]) is None
    assert without_repeats(list("abcabcabcabcd"), [(0, 12, 3)]) == list("abcd")
