"""Importance resampling against a word-by-word version; the texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import pytest
from conftest import data_dir

from wattrise.llm.queries import document_resampling, table
from wattrise.llm.resampling import resample

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def _features(text):
    words = WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def _by_hand(docs, target):
    s, t = [0] * 10_000, [0] * 10_000
    for counts, texts in ((s, [d for _, d in docs]), (t, target)):
        for text in texts:
            for b in _features(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((t[b] + 1) * (sum(s) + 10_000) / ((s[b] + 1) * (sum(t) + 10_000)))) for b in range(10_000)]
    rows, able = {}, []
    for key, text in docs:
        n, found = _features(text)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, score, None]
        if n >= 20:
            able.append((-score, key))
    for k, (_, key) in enumerate(sorted(able)[: 5 * len(able) // 100]):
        rows[key][3] = k + 1
    return {k: tuple(v) for k, v in rows.items()}


def test_weights_and_draws_equal_those_by_hand(spark):
    docs = [(k, " ".join(f"w{(k * j) % 37}É, THE" for j in range(k % 40))) for k in range(120)]
    docs += [(200, None), (201, ""), (202, "!?"), (203, "é" * 5000 + " x " + "ab" * 200), (204, docs[39][1]), (205, docs[39][1])]
    target = ["w1é the w2é the w3é", None, "x " + "é" * 5000]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = resample(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _by_hand(docs, target)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_the_query_over_whole_tables(spark, scale):
    docs = [tuple(r) for r in table(spark, data_dir(scale), "documents").select("doc_id", "text").collect()]
    target = [r.text for r in table(spark, data_dir(scale), "benchmark").select("text").collect()]
    found = document_resampling(spark, data_dir(scale)).collect()
    assert len(found) == len(docs) and {r.doc_id: tuple(r)[1:] for r in found} == _by_hand(docs, target)


def test_repeated_rows_are_each_returned_and_ranked_once(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(7, text)] * 60 + [(None, text)] * 20, "doc_id long, text string")
    found = resample(docs, docs).collect()
    assert len(found) == 80 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert resample(docs.where("false"), docs.where("false")).count() == 0
    assert [r["rank"] for r in resample(docs, docs.where("false")).collect()] == [None]
