"""License phrases against a word-by-word search, and suppression of overlaps."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wattrise.llm import licenses

WORDS = ["gnu", "general", "public", "license", "GNU", "Apache", "mit", "cc", "by", "é", "x1", "-", "  ", "\n", "cc0", "version", "2.0"]
SCANNER = licenses.Scanner()


def _search(text: str) -> tuple[int, list[tuple[str, int]]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (label, k)
        for phrase, label in licenses.BASE_PHRASES.items()
        for k in range(len(words))
        if words[k : k + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(WORDS), max_size=30), st.sampled_from([" ", "-", ""]))
def test_base_phrases_equal_a_search_by_words(words, between):
    text = between.join(words)
    n, base, _ = SCANNER.scan(text)
    assert (n, sorted((d["label"], d["first_word"]) for d in base)) == _search(text)


def _labels(text: str) -> list[str]:
    return [d["label"] for d in SCANNER.scan(text)[2]]


def test_the_surest_rule_suppresses_what_lies_inside():
    assert "cc-by" not in _labels("released under CC BY-NC 4.0")
    assert "gpl" not in _labels("the GNU Lesser General Public License")
    assert _labels("Apache License, Version 2.0") == ["apache-2.0"]
    inner, outer = (5, 9, "b", 10), (0, 10, "a", 50)
    assert licenses.suppress_contained([inner, outer, outer]) == [outer]
    assert licenses.suppress_contained([(0, 6, "a", 50), (5, 9, "b", 10)]) == [(0, 6, "a", 50), (5, 9, "b", 10)]


def test_rules_are_many_and_each_matches_its_own_phrase():
    rules = licenses.signature_rules()
    assert len(rules) > 200
    for rule in rules:
        text = re.sub(r"\[cs\]", "c", rule.phrase).replace("?", "").encode()
        assert rule.keyword in text and licenses.phrase_pattern(rule.phrase).search(text)


def test_null_empty_and_extra_columns(spark):
    rows = spark.createDataFrame([(1, None, 7), (2, "", 8), (3, "MIT license", 9)], "doc_id int, text string, n_words int")
    found = {r.doc_id: (r.n_words, len(r.base)) for r in licenses.detect_licenses(rows).collect()}
    assert found == {1: (0, 0), 2: (0, 0), 3: (2, 1)}


def test_common_forms_give_their_label_with_version():
    cases = {
        "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0",
        "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
        "SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "licensed under GPLv3": "gpl-3",
        "GPL v3": "gpl-3",
        "the LGPL, version 2.1": "lgpl-2.1",
        "Licensed under the Apache 2.0 license": "apache-2.0",
        "License: MPL 2.0": "mpl-2.0",
        "MIT licensed": "mit",
    }
    for text, label in cases.items():
        assert label in _labels(text), text
        assert not {x for x in _labels(text) if x != label and label.startswith(x)}, text


def test_ordinary_text_gives_none():
    for text in (
        "American Sign Language (ASL)",
        "import matplotlib as mpl",
        "Neither the name of the king nor his age",
        "an MIT professor saw the EPL 2-0",
        "Apache 2.0 served the pages",
    ):
        assert _labels(text) == [], text
