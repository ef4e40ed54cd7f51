"""Every query over the corpus tables against a plain version that reads one row after another."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tokenizers
import xxhash
from conftest import data_dir

from wattrise.llm import queries

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCALES = ["odd", "sf0.001"]


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _rows(spark, scale, name, *columns):
    return [tuple(r) for r in queries.table(spark, data_dir(scale), name).select(*columns).collect()]


def _found(query, spark, scale, width):
    """First column to the others, up to ``width`` in all; every key stands once."""
    rows = query(spark, data_dir(scale)).collect()
    out = {r[0]: tuple(r)[1:width] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_document_tokens(spark, scale):
    encoder = tokenizers.Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    encoder.no_truncation()
    encoder.no_padding()
    expected = {}
    for key, text in _rows(spark, scale, "documents", "doc_id", "text"):
        ids = encoder.encode(text or "", add_special_tokens=False).ids
        packed = np.array(ids, dtype="<u4").tobytes()
        expected[key] = len(ids), hashlib.sha256(packed).hexdigest(), _sha(encoder.decode(ids, skip_special_tokens=False))
    assert _found(queries.document_tokens, spark, scale, 4) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_document_licenses(spark, scale):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    rows = {r.doc_id: r for r in queries.document_licenses(spark, data_dir(scale)).collect()}
    documents = _rows(spark, scale, "documents", "doc_id", "text")
    assert set(rows) == {k for k, _ in documents}
    for key, text in documents:
        words = WORDS.findall(_lower(text))
        places = [
            (i, label)
            for phrase, label in phrases.items()
            for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        ]
        starts, labels = [i for i, _ in places], {label for _, label in places}
        r = rows[key]
        expected = len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected
        found = r.labels.split(",") if r.labels else []
        assert labels <= set(found) and found == sorted(set(found)) and 0 <= r.score <= 1


def _luhn(digits):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


@pytest.mark.parametrize("scale", SCALES)
def test_document_personal_data(spark, scale):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and _luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15),
    }
    expected = {}
    for key, text in _rows(spark, scale, "documents", "doc_id", "text"):
        spans = [
            (m.start(), k, f"{kind}:{m.start()}:{m.end()}")
            for k, (kind, (pattern, holds)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "")
            if holds(m.group())
        ]
        counts = Counter(k for _, k, _ in spans)
        expected[key] = *(counts[k] for k in range(4)), _sha(",".join(s for _, _, s in sorted(spans)))
    found = _found(queries.document_personal_data, spark, scale, 7)
    assert {k: r[:5] for k, r in found.items()} == expected
    assert sum(sum(r[:4]) for r in expected.values()) > 0
    for *_, base, spans in found.values():
        listed = [s.split(":") for s in spans.split(",") if s]
        assert listed == sorted(listed, key=lambda s: (int(s[1]), list(kinds).index(s[0])))


@pytest.mark.parametrize("scale", SCALES)
def test_embedding_neighbours(spark, scale):
    vectors = {}
    for key, vector in _rows(spark, scale, "embeddings", "vec_id", "embedding"):
        if vector and None not in vector and np.isfinite(vector).all() and any(vector):
            vectors[key] = np.array(vector, dtype=np.float64)
    found = defaultdict(list)
    for r in queries.embedding_neighbours(spark, data_dir(scale)).orderBy("query_id", "rank").collect():
        assert r.rank == len(found[r.query_id]) + 1
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == {k for k in vectors if k % 50 == 0}
    right = total = 0
    for key, near in found.items():
        own = vectors[key]
        cosine = {k: own @ v / np.sqrt((own @ own) * (v @ v)) for k, v in vectors.items() if k != key and len(v) == len(own)}
        best = sorted(cosine, key=lambda k: (-cosine[k], k))[:5]
        assert [k for k, _ in near] == sorted((k for k, _ in near), key=lambda k: (-dict(near)[k], k))
        assert len(near) == len(best) and all(abs(s - cosine[k]) < 1e-12 for k, s in near)
        right, total = right + len({k for k, _ in near} & set(best)), total + len(best)
    assert right >= 0.9 * total


@pytest.mark.parametrize("scale", SCALES)
def test_document_near_duplicates(spark, scale):
    prints = {}
    for key, text in _rows(spark, scale, "documents", "doc_id", "text"):
        words = re.findall("[^\x20\x09-\x0d]+", _lower(text))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], dtype=">u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0) * 2 > len(hashes)
        prints[key] = int.from_bytes(np.packbits(bits).tobytes(), "big")
    keys = sorted(prints)
    values = np.array([prints[k] for k in keys], dtype=np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    group = np.arange(len(keys))
    while (least := np.where(near, group[None, :], len(keys)).min(axis=1)).tolist() != group.tolist():
        group = least
    expected = {k: (f"{prints[k]:016x}", keys[g]) for k, g in zip(keys, group)}
    assert _found(queries.document_near_duplicates, spark, scale, 3) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_page_archive_records(spark, scale):
    pages = {k: (html or "").encode() for k, html in _rows(spark, scale, "pages", "page_id", "html")}
    last = {html: max(k for k, other in pages.items() if other == html) for html in set(pages.values())}
    expected = {}
    for key, html in pages.items():
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        first = last[html] == key
        expected[key] = len(html), digest, "response" if first else "revisit", None if first else last[html]
    assert _found(queries.page_archive_records, spark, scale, 5) == expected


def test_document_quality(spark):
    quality = dict(_rows(spark, "odd", "labels", "doc_id", "quality"))
    found = _found(queries.document_quality, spark, "odd", 4)
    assert set(found) == {k for k, in _rows(spark, "odd", "documents", "doc_id")}
    for key, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(key).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == int(score >= 0.3)
    good, bad = ([s for k, (held_out, s, _) in found.items() if held_out and quality.get(k) == q] for q in (1, 0))
    assert good and bad and np.mean([(g > b) + 0.5 * (g == b) for g in good for b in bad]) >= 0.9


@pytest.mark.parametrize("scale", SCALES)
def test_document_contamination(spark, scale):
    windows = defaultdict(set)
    for item, text in _rows(spark, scale, "benchmark", "item_id", "text"):
        words = WORDS.findall(_lower(text))
        for i in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[i : i + 13])].add(item)
    expected = {}
    for key, text in _rows(spark, scale, "documents", "doc_id", "text"):
        words = WORDS.findall(_lower(text))
        hit, items = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i : i + size])) in windows:
                    hit.update(range(i, i + size))
                    items |= windows[window]
        digest = _sha(",".join(sorted(map(str, items))))
        expected[key] = len(words), len(hit), len(items), digest, len(hit) > 0 and 20 * len(hit) >= len(words)
    assert any(r[4] for r in expected.values())
    assert _found(queries.document_contamination, spark, scale, 6) == expected


@pytest.mark.parametrize("scale", SCALES)
def test_page_url_verdicts(spark, scale):
    found = _found(queries.page_url_verdicts, spark, scale, 5)
    pages = _rows(spark, scale, "pages", "page_id", "url")
    assert set(found) == {k for k, _ in pages}
    for key, url in pages:
        after = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", after).group()
        path = re.match("[^?#]*", after[len(host) :]).group()
        host = _lower(host)
        fits = [r for r in queries.PAGE_RULES if ("." + host).endswith("." + r.host) and path.startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert found[key][:3] == (host, path, best and best.host + best.path)
        assert found[key][3] == best.verdict if best else found[key][3] in ("allow", "block")
