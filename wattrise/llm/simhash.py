"""SimHash near-duplicates, found through deletion variants of fingerprint segments.

A fingerprint of 64 bits is cut into so few segments that two within the distance
sought must agree in one of them but for one bit at most. Each segment is indexed
once for each of its bits, with that bit left out, so such pairs meet under an equal
key. Within a key fingerprints are grown into groups by distance; a group of
thousands of near copies gives as many links as members, never all their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattrise.llm.common import append_columns, stage_table
from wattrise.llm.components import connected_components

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Shingle hashes whose bits are counted at once.
COUNT_ROWS = 65_536
#: Keys with more fingerprints than this are grown group by group.
SHORT_RUN = 24

_CAPITALS = bytes(range(65, 91))
_LOWER = bytes.maketrans(_CAPITALS, _CAPITALS.lower())


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles; repeats count, no words give 0."""
    import xxhash

    tokens = (text or "").encode().translate(_LOWER).split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(len(t) + 1 for t in tokens))
    starts = [0, *ends]
    last = ends[words - 1 :] or [len(joined) + 1]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, last)]
    counts = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), COUNT_ROWS):
        part = np.array(hashes[k : k + COUNT_ROWS], dtype=">u8")
        counts += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(">i8")[0])


def add_fingerprints(
    df: DataFrame, text: str = "text", column: str = "fingerprint", words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the SimHash of each whole text (null: as empty, 0)."""

    def start() -> Callable[[list], Iterable[tuple]]:
        return lambda texts: ((fingerprint(t, words),) for t in texts)

    return append_columns(df, [text], start, f"`{column}` bigint")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment: one of them differs in at most one bit."""
    n = max_bits // 2 + 1
    ends = [64 * k // n for k in range(n + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _variant_keys(max_bits: int) -> list[str]:
    """For each bit, the segment around it without that bit, marked with the bit's place."""
    keys = []
    for first, width in segments(max_bits):
        for bit in range(width):
            kept = ((1 << width) - 1) & ~(1 << bit)
            place = (first + bit) << 40
            keys.append(f"(shiftrightunsigned(fingerprint, {first}) & {kept}L) + {place}L")
    return keys


def _first_key(difference: np.ndarray, max_bits: int) -> np.ndarray:
    """The left-out bit of the first key under which a pair with this difference meets."""
    place = np.full(len(difference), 64, dtype=np.int64)
    for first, width in reversed(segments(max_bits)):
        part = (difference >> np.uint64(first)) & np.uint64((1 << width) - 1)
        few = np.bitwise_count(part) <= 1
        bit = np.bitwise_count(np.maximum(part, np.uint64(1)) - np.uint64(1))
        place = np.where(few, first + bit.astype(np.int64), place)
    return place


def _grow(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (as positions) that join all fingerprints that a chain of near ones joins."""
    left = np.arange(len(prints))
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            node = front.pop()
            near = np.bitwise_count(prints[left] ^ prints[node]) <= max_bits
            found = left[near]
            if len(found):
                yield np.full(len(found), node), found
                front.extend(found.tolist())
                left = left[~near]


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of linked fingerprints in whole runs of equal keys, each pair under its first key."""
    bounds = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    sizes = np.diff(bounds)
    lefts, rights = [], []
    short = np.repeat(sizes <= SHORT_RUN, sizes)
    for lag in range(1, min(SHORT_RUN, int(sizes.max(initial=0)))):
        i = np.flatnonzero((keys[lag:] == keys[:-lag]) & short[lag:])
        if not len(i):
            break
        i = i[np.bitwise_count(prints[i] ^ prints[i + lag]) <= max_bits]
        lefts.append(i)
        rights.append(i + lag)
    for k in np.flatnonzero(sizes > SHORT_RUN):
        for a, b in _grow(prints[bounds[k] : bounds[k + 1]], max_bits):
            lefts.append(a + bounds[k])
            rights.append(b + bounds[k])
    if not lefts:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    left, right = np.concatenate(lefts), np.concatenate(rights)
    # Keys come in a fixed order; what this run links through an earlier key, that key's run joins.
    own = _first_key(prints[left] ^ prints[right], max_bits) == (keys[left] >> 40)
    return left[own], right[own]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between representatives of distinct fingerprints, enough to join each group.

    Takes ``fingerprint, node`` with each fingerprint once. Any two fingerprints within
    ``max_bits`` bits are joined by links, directly or through others.
    """
    variants = prints.select(
        F.explode(F.array(*map(F.expr, _variant_keys(max_bits)))).alias("key"), "fingerprint", "node"
    )
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(keys, prints, nodes):
            left, right = _links(keys, prints.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(nodes[left]), pa.array(nodes[right])], schema=schema)

        held: list[list[np.ndarray]] = []  # batches of the run of keys that is still open
        for batch in batches:
            if not batch.num_rows:
                continue
            now = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            cut = int(np.searchsorted(now[0], now[0][-1]))  # where the last key begins
            if cut or (held and held[-1][0][-1] != now[0][0]):
                held.append([c[:cut] for c in now])
                yield linked(*(np.concatenate(c) for c in zip(*held)))
                held = []
            held.append([c[cut:] for c in now])
        if held:
            yield linked(*(np.concatenate(c) for c in zip(*held)))

    ordered = variants.repartition("key").sortWithinPartitions("key", "fingerprint")
    return ordered.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Every row's ``fingerprint`` and ``component_id``, the smallest key that near links reach.

    Returns the key column and these two. Rows link where their fingerprints differ in
    at most ``max_bits`` bits; exact copies and texts without words meet in one
    fingerprint. Rows with a null key join no group and get a null component.
    """
    prints = stage_table(add_fingerprints(df.select(F.col(key).cast("bigint").alias("node"), text), text, words=words).drop(text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("node").alias("node")).where("node is not null")
    distinct = stage_table(distinct, "distinct-fingerprints")
    groups = connected_components(near_links(distinct, max_bits))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        F.col("node").alias(key), "fingerprint", F.expr("if(node is null, null, component_id)").alias("component_id")
    )
