"""Fingerprints bit by bit, and groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from wattrise.llm import simhash
from wattrise.llm.components import connected_components


def _slow(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_every_shingle():
    for text in ["", " \n", "One", "a b c d", "Ä É x\u00a0y z É", "the the the the the the", "a b c d e f g h i j " * 9]:
        assert simhash.fingerprint(text) % 2**64 == _slow(text)
    assert simhash.fingerprint(None) == 0


def _components(prints: dict[int, int], bits: int) -> dict[int, int]:
    least = dict.fromkeys(prints)
    for k in sorted(prints):
        front = [] if least[k] is not None else [k]
        while front:
            a = front.pop()
            if least[a] is None:
                least[a] = k
                front += [b for b in prints if least[b] is None and (prints[a] ^ prints[b]).bit_count() <= bits]
    return least


def test_links_join_what_chains_of_near_fingerprints_join(spark):
    r = random.Random(3)
    prints: dict[int, int] = {}
    for center in range(25):  # dense groups of near copies, and chains that drift away
        now = r.getrandbits(64)
        for k in range(40):
            near = now
            for _ in range(r.randrange(5)):
                near ^= 1 << r.randrange(64)
            prints[center * 100 + k] = near
            now = near if center % 2 else now
    prints = {k: v for v, k in {v: k for k, v in sorted(prints.items(), reverse=True)}.items()}
    rows = [(v - 2**64 if v >= 2**63 else v, k) for k, v in prints.items()]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint bigint, node bigint")).collect()
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links)
    found = {k: k for k in prints} | dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == _components(prints, 4)


def test_segments_leave_one_with_a_single_differing_bit():
    for bits in (0, 1, 3, 4, 7):
        assert 2 * len(simhash.segments(bits)) > bits
        assert sum(width for _, width in simhash.segments(bits)) == 64
    x = np.array([0, 1 << 5, (1 << 0) | (1 << 1) | (1 << 21)], dtype=np.uint64)
    assert simhash._first_key(x, 4).tolist() == [0, 5, 21]


def test_odd_documents(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (3, text.upper()), (9, None), (8, ""), (None, text), (7, "something else that is quite different"), (5, text)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = simhash.near_duplicates(documents).select("doc_id", "component_id").collect()
    assert sorted(found, key=str) == sorted([(5, 3), (5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (None, None)], key=str)
    assert simhash.near_duplicates(documents.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(1, k) for k in range(2, 50)] + [(7, 7), (500, 500)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {k: 100 for k in range(100, 161)} | {k: 1 for k in range(1, 50)}
