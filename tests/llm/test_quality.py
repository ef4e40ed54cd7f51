"""The classifier tells held-out texts apart. Its texts are made up for the test."""

from __future__ import annotations

import random

from wattrise.llm.quality import fit_quality, held_out, score_quality

SYLLABLES = "an er on the ing re st ti or ha nd".split()


def _text(r: random.Random, good: bool) -> str:
    words = ["".join(r.choices(SYLLABLES, k=r.randrange(1, 4))) for _ in range(r.randrange(20, 200))]
    return " ".join(words) if good else " ".join(w.upper() + "!!" for w in words)


def test_held_out_accuracy_and_odd_rows(spark):
    r = random.Random(1)
    rows = [(k, _text(r, k % 4 > 0), int(k % 4 > 0)) for k in range(2_000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))
    scored = score_quality(table, model).where(held_out()).collect()
    assert len(scored) > 300
    assert sum((x.score >= 0.5) == (x.quality == 1) for x in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "y")], "doc_id bigint, text string, Score string")
    scores = [x.score for x in score_quality(odd, model).collect()]
    assert scores[0] == scores[1] and 0 <= scores[0] <= 1


def test_labels_of_one_class_or_none(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id bigint, text string")
    for quality, kept in ((1, True), (0, False), (None, True)):
        labels = spark.createDataFrame([(k, quality) for k in range(5)], "doc_id bigint, quality int")
        scores = [r.score for r in score_quality(documents, fit_quality(documents, labels)).collect()]
        assert len(set(scores)) == 1 and (scores[0] >= 0.5) == kept


def test_what_tells_texts_apart_may_come_late(spark):
    r = random.Random(2)
    opening = "0123456789 " * 1_600
    rows = [(k, opening + " ".join(_text(r, k % 2 > 0) for _ in range(20)), k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    scored = score_quality(table, fit_quality(table.select("doc_id", "text"), table.select("doc_id", "quality"))).where(held_out()).collect()
    assert sum((x.score >= 0.5) == (x.quality == 1) for x in scored) >= 0.97 * len(scored) > 20
