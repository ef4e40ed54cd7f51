"""Benchmark matches against a search of every window at every place."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from wattrise.llm import phrases

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _search(documents, items) -> dict:
    windows = defaultdict(set)
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(item)
    found = {}
    for doc, text in documents:
        words, hit, own = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if here := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    own |= here
        found[doc] = (len(words), len(hit), sorted(str(i) for i in own if i is not None), 0 < len(hit) and 20 * len(hit) >= len(words))
    return found


def test_matches_equal_a_full_search(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK_TERMS", 7)  # several passes over the corpus
    r = random.Random(2)
    vocabulary = ["the", "of", "É", "é", "Kelvin", "\u212aelvin", "ΟΔΟΣ", "x1", "a", "b", "c", "dd", "İ"]
    items = [(k, " ".join(r.choices(vocabulary, k=r.randrange(0, 40)))) for k in range(20)]
    items += [(20, None), (21, "--"), (22, "a"), (3, items[3][1]), (None, items[4][1]), (30, "dd ΟΔΟΣ.a")]
    documents = []
    for k in range(80):
        text = " ".join(r.choices(vocabulary[:9], k=r.randrange(0, 60)))
        if k % 2:
            text = f"{text}, {r.choice(items[:20])[1].upper() if k % 3 else r.choice(items[:20])[1]}; {text}"
        documents.append((k, text))
    documents += [(100, None), (101, ""), (102, "."), (103, "ΟΔΟΣ.a dd ΟΔΟΣ a"), (104, "\x00a\x7fa")]
    found = phrases.find_contamination(
        spark.createDataFrame(documents, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    rows = {x.doc_id: (x.n_words, x.n_hit, x.item_ids, x.contaminated) for x in found.collect()}
    assert rows == _search(documents, items)


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert phrases.find_contamination(documents, items.limit(0)).collect() == [(1, 2, 0, [], False)]
    assert phrases.find_contamination(documents.limit(0), items).collect() == []


def test_proximity_matches(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    shuffled = "alpha gamma beta delta epsilon zeta eta theta iota kappa lambda mu other"
    documents = spark.createDataFrame([(1, item), (2, shuffled), (3, "alpha beta")], "doc_id bigint, text string")
    windows = phrases.test_windows(spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    terms = windows.selectExpr("explode(terms) term").distinct()
    anchored = phrases._anchored(windows, phrases._term_counts(documents, terms), near=0.9)
    postings = phrases.build_postings(documents, phrases.anchor_terms(anchored, near=0.9))
    found = phrases.match_windows(postings, anchored, near=0.9).select("doc_id", "exact").distinct().collect()
    assert (2, False) in found
    assert (1, True) in found and (3, True) not in found and (3, False) not in found


def test_near_copies_are_returned_beside_exact_ones(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    texts = [item, item.replace("alpha", "other"), item.replace("mu", "x y"), item.replace("beta", "x").replace("eta ", "y "), "nu " * 9]
    documents = spark.createDataFrame(list(enumerate(texts[1:], 1)), "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    found = {r.doc_id: r for r in phrases.find_contamination(documents, items, near=phrases.NEAR).collect()}
    assert [found[k].near_item_ids for k in (1, 2, 3, 4)] == [["7"], ["7"], [], []]  # "alpha" stands in no text but 2 and 3
    assert [found[k].nearly_contaminated for k in (1, 2, 3, 4)] == [True, True, False, False]
    assert not any(r.contaminated or r.n_hit for r in found.values())
    alone = phrases.find_contamination(documents.where("doc_id = 1"), items, near=phrases.NEAR).collect()
    assert [(r.n_near, r.near_item_ids) for r in alone] == [(13, ["7"])]  # the changed term is absent from the corpus


def test_a_common_word_as_an_item_stores_no_text_and_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PART_POSTINGS", 50)
    documents = spark.createDataFrame([(k, "the cat and the dog " * 30) for k in range(20)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "the"), (2, "cat and")], "item_id bigint, text string")
    windows = phrases.test_windows(items)
    terms = windows.selectExpr("explode(terms) term").distinct()
    for near in (None, phrases.NEAR):
        anchored = phrases._anchored(windows, phrases._term_counts(documents, terms), near)
        postings = phrases.build_postings(documents, phrases.anchor_terms(anchored, near)).where("term = 'the'")
        assert postings.selectExpr("max(size(around))", "count(*)", "count(distinct part)").first() == (1, 1200, 24)
    found = phrases.find_contamination(documents, items)
    assert {(r.n_words, r.n_hit, *r.item_ids) for r in found.collect()} == {(150, 120, "1", "2")}
