"""Removal of text that repeats, across documents or within one, by hashing normalised pieces.

Pieces are whole lines and, as a passage is often pasted into the middle of a line,
units of a fixed number of words that begin at words which the text itself selects (the
smallest hash among the words around). Words are lower-cased and without punctuation.
Digests of all pieces are grouped globally, the earliest occurrence stays, and later
ones are reported with their original offsets. Around the first and last repeated unit
of each passage a second pass compares units from every word on, which finds the true
ends of the shared text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattrise.llm.common import append_columns, map_rows, stage_table

#: Words in a unit, and successive words of which one begins a unit.
UNIT_WORDS = 16
#: Least words of a repeated passage that holds no whole line.
MIN_WORDS = 20

_IN_WORD = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_NEVER = np.uint64(2**64 - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _spans_hash(values: np.ndarray, first: np.ndarray, end: np.ndarray, powers: np.ndarray, back: np.ndarray) -> np.ndarray:
    """A hash of each span of values: the difference of prefix sums, shifted to the span's own place."""
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values * powers[: len(values)])))
    return _mix((sums[end] - sums[first]) * back[first])


def _selected(words: np.ndarray, units: int) -> np.ndarray:
    """Where units begin: among any UNIT_WORDS successive places, at the last of the smallest hashes."""
    place = np.arange(len(words), dtype=np.uint64)
    order = (_mix(words) & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - place)
    order[units:] = _NEVER
    width = 1
    while width < UNIT_WORDS:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    return np.unique(np.uint64(0xFFFFFFFF) - (order & np.uint64(0xFFFFFFFF))).astype(np.int64)


PIECE = "digest bigint, word int, stop int, a int, b int, line boolean, again boolean"


def text_pieces(text: str | None, zones: Iterable[int] | None = None) -> list[tuple]:
    """The pieces of a text, as ``PIECE``: its lines and selected units.

    ``word`` and ``stop`` count words, ``a`` and ``b`` characters, ends exclusive. With
    ``zones``, the units from each of the UNIT_WORDS - 1 words on that follow a zone's
    start are returned instead. ``again`` tells a piece that the text holds before; one
    that overlaps its first occurrence begins where that ends.
    """
    data = np.frombuffer((text or "").encode(), dtype=np.uint8)
    inside = np.concatenate(([False], _IN_WORD[data], [False]))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(starts):
        return []
    powers, back = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
    words = _spans_hash(_FOLD[data], starts, ends, powers, back)
    units = max(0, len(starts) - UNIT_WORDS + 1)
    if zones is not None:
        first = np.unique((np.array(list(zones), dtype=np.int64)[:, None] + np.arange(UNIT_WORDS - 1)).ravel())
        first = first[(first >= 0) & (first < units)]
    else:
        first = _selected(words, units) if units else np.zeros(0, dtype=np.int64)
    digest = np.zeros(len(first), dtype=np.uint64)
    for k in range(UNIT_WORDS):
        digest = _mix(digest + words[first + k] + np.uint64(k + 1))
    stop, n_units = first + UNIT_WORDS, len(first)
    if zones is None:
        line = np.cumsum((data == 10) | (data == 13))[starts]
        begins = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1])))
        finish = np.append(begins[1:], len(words))
        whole = _mix(_spans_hash(words, begins, finish, powers, back) + (finish - begins).astype(np.uint64))
        first, stop, digest = np.append(first, begins), np.append(stop, finish), np.append(digest, whole)
    if not len(first):
        return []
    _, earliest, same = np.unique(digest, return_index=True, return_inverse=True)
    earliest = earliest[same]
    again = earliest != np.arange(len(first))
    first = np.where(again, np.maximum(first, stop[earliest]), first)
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    a, b = chars[starts[first]], chars[ends[stop - 1]]
    is_line = np.arange(len(first)) >= n_units
    return list(zip(*(x.tolist() for x in (digest.view(np.int64), first, stop, a, b, is_line, again))))


def _later(pieces: DataFrame, name: str) -> DataFrame:
    """All occurrences of repeated pieces but the earliest, with that one's document and last word."""
    first = F.when(~F.col("again"), F.col("doc"))
    kept = pieces.groupBy("digest").agg(
        F.min("doc").alias("kept_doc"),
        F.min_by("stop", first).alias("kept_stop"),
        F.max("doc").alias("last"),
        F.max("again").alias("within"),
    )
    # Written, so that the join reads it plainly and Spark can split a digest that many share.
    kept = stage_table(kept.where("kept_doc < last or within").select("digest", "kept_doc", "kept_stop"), f"{name}-digests")
    later = pieces.join(kept, "digest").where("doc > kept_doc or again")
    return stage_table(later.select("doc", "word", "stop", "a", "b", "line", "kept_doc", "kept_stop").distinct(), name)


def _passages(later: DataFrame) -> DataFrame:
    """``later`` with ``passage``: one number for pieces of a document that overlap or touch."""
    by_doc = Window.partitionBy("doc").orderBy("word", "stop", "a", "b", "kept_doc", "kept_stop", "line")
    reached = F.max("stop").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    new = later.withColumn("new", (F.col("word") > F.coalesce(reached, F.lit(-1))).cast("int"))
    return new.withColumn("passage", F.sum("new").over(by_doc.rowsBetween(Window.unboundedPreceding, 0)))


def _end_zones(later: DataFrame) -> DataFrame:
    """``zone_doc, zones``: where units from every word on can show a passage's true ends.

    These are the words before the first and after the last repeated unit of each
    passage, and those around the same units where they stay.
    """
    unit = F.struct("stop", "doc", "kept_doc", "kept_stop")
    ends = _passages(later.where("not line")).groupBy("doc", "passage").agg(F.min(unit).alias("low"), F.max(unit).alias("high"))
    places = [
        F.struct(F.col(f"{end}.{doc}").alias("doc"), (F.col(f"{end}.{stop}") - back).alias("zone"))
        for end, back in (("low", 2 * UNIT_WORDS - 1), ("high", UNIT_WORDS - 1))
        for doc, stop in (("doc", "stop"), ("kept_doc", "kept_stop"))
    ]
    zones = ends.select(F.explode(F.array(*places)).alias("at")).select("at.doc", "at.zone").distinct()
    return zones.groupBy(F.col("doc").alias("zone_doc")).agg(F.collect_list("zone").alias("zones"))


def repeated_passages(
    df: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS
) -> DataFrame:
    """Passages to remove: text that stands earlier too, in a document of a smaller key or the same one.

    Returns the key, ``start_char`` and ``end_char`` (code points, end exclusive),
    ``n_words`` and ``kept_<key>``, the earliest document that holds any of it, where it
    stays. Finds every whole line with a word in it, and every passage of at least
    ``2 * UNIT_WORDS - 1`` words wherever it stands, to its true ends; shorter ones inside
    lines are found where a unit falls into them, and stay below ``min_words``. Rows with
    a null key or text take no part; rows with equal keys count as one document.
    """

    def start() -> Callable[[list, list], Iterable[tuple]]:
        return lambda keys, texts: ((k, *piece) for k, t in zip(keys, texts) if k is not None for piece in text_pieces(t))

    def start_zones() -> Callable[[list, list, list], Iterable[tuple]]:
        return lambda keys, texts, zones: ((k, *piece) for k, t, z in zip(keys, texts, zones) for piece in text_pieces(t, z))

    source = df.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    later = _later(stage_table(map_rows(source, start, f"doc bigint, {PIECE}"), "pieces"), "repeated-pieces")
    zones = stage_table(_end_zones(later), "passage-ends")
    around = source.join(zones, F.col("doc") == F.col("zone_doc")).select("doc", "text", "zones")
    ends = _later(stage_table(map_rows(around, start_zones, f"doc bigint, {PIECE}"), "end-pieces"), "repeated-ends")
    found = _passages(later.unionByName(ends)).groupBy("doc", "passage").agg(
        F.min("a").alias("start_char"),
        F.max("b").alias("end_char"),
        (F.max("stop") - F.min("word")).cast("bigint").alias("n_words"),
        F.min("kept_doc").alias(f"kept_{key}"),
        F.max("line").alias("line"),
    )
    return found.where(F.col("line") | (F.col("n_words") >= min_words)).select(
        F.col("doc").alias(key), "start_char", "end_char", "n_words", f"kept_{key}"
    )


def remove_passages(df: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``df`` with the passages cut out of its texts; documents without one stay as they are."""
    own = "_spans" + "_" * max(map(len, df.columns))  # a name that no column can have
    spans = passages.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("start_char", "end_char"))).alias(own))

    def start() -> Callable[[list, list], Iterable[tuple]]:
        def cut(value: str | None, cuts: list[dict] | None) -> str | None:
            parts, done = [], 0
            for s in cuts or []:
                parts.append((value or "")[done : s["start_char"]])
                done = s["end_char"]
            return "".join([*parts, value[done:]]) if cuts and value is not None else value

        return lambda texts, found: ((cut(t, s),) for t, s in zip(texts, found))

    cleaned = append_columns(df.join(spans, key, "left"), [text, own], start, f"`{text}` string")
    return cleaned.select(*(F.col(f"`{c}`") for c in df.columns))
