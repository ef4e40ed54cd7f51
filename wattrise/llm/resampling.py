"""Draw documents that look like a target corpus, by importance weights over hashed word runs.

Every run of one to three consecutive words is a feature, hashed into a fixed number of
buckets. A bucket's gain is how much commoner it is in the target than in the documents, and
a document's weight is the sum of its features' gains. Noise of the Gumbel kind on each
weight makes taking the highest scores the same as drawing without replacement in proportion
to the weights.

Texts are read in batches, joined into one string: a single pass of a regular expression
finds all words with their places, and a search among the documents' offsets tells which
document each stands in, so that runs across two documents are left out before the buckets
are counted. Hashes of longer runs follow from those of their words. A task passes on one
count for each bucket, whatever it has read.

A null or empty text has no features and weight 0. Documents with too few words are weighed
but never drawn. Where there are no target texts, only the documents' own counts set the gains.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattrise.llm.common import slices, append_columns, stage_table

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BUCKETS = 10_000
LONGEST_RUN = 3
#: Words up to this many bytes have their hashes joined by table, longer ones one by one.
TABLE_BYTES = 64


@lru_cache(maxsize=None)
def _shift_table(size: int) -> np.ndarray:
    """What ``size`` more bytes make of each byte of a CRC-32, which is linear in them."""
    zeros = bytes(size)
    base = zlib.crc32(zeros)
    return np.array([[zlib.crc32(zeros, v << place) ^ base for v in range(256)] for place in (0, 8, 16, 24)], dtype=np.uint32)


def _append(before: np.ndarray, after: np.ndarray, sizes: np.ndarray, words: list[bytes]) -> np.ndarray:
    """CRC-32 of strings with CRC ``before``, each followed by the word with CRC ``after``."""
    out = np.empty_like(before)
    for size in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == size)
        if size > TABLE_BYTES:
            out[at] = [zlib.crc32(words[i], int(before[i])) for i in at.tolist()]
            continue
        table, c = _shift_table(size), before[at]
        out[at] = table[0][c & 255] ^ table[1][c >> 8 & 255] ^ table[2][c >> 16 & 255] ^ table[3][c >> 24] ^ after[at]
    return out


def run_buckets(texts: list[str | None], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all word runs of a batch, the text each stands in, and every text's number of words."""
    parts = [(t or "").encode("utf-8", "replace").lower() for t in texts]  # bytes.lower() changes A-Z only
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    words, places = [], []
    for m in WORD.finditer(b"\n".join(parts)):
        words.append(m.group())
        places.append(m.start())
    text = np.searchsorted(offsets, np.array(places, dtype=np.int64), side="right") - 1
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    single = np.array([zlib.crc32(w) for w in words], dtype=np.uint32)
    space = _shift_table(1)
    found, owners, run = [single % buckets], [text], single
    for length in range(2, LONGEST_RUN + 1):
        # Each run is the one before it, a space and the word after it.
        run = run[: len(words) - length + 1]
        spaced = space[0][run & 255] ^ space[1][run >> 8 & 255] ^ space[2][run >> 16 & 255] ^ space[3][run >> 24]
        run = _append(spaced ^ np.uint32(zlib.crc32(b" ")), single[length - 1 :], sizes[length - 1 :], words[length - 1 :])
        inside = text[length - 1 :] == text[: len(run)]
        found.append(run[inside] % buckets)
        owners.append(text[: len(run)][inside])
    return np.concatenate(found), np.concatenate(owners), np.bincount(text, minlength=len(texts))


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(run_buckets(part.columns[0].to_pylist(), buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counted = texts.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    out = np.zeros(buckets, dtype=np.int64)
    for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row for each bucket
        out[r.bucket] = r.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Whole thousandths of the logarithm of how much commoner each bucket is in the target."""
    n, size, wanted = len(corpus), float(corpus.sum()), float(target.sum())
    ratio = [(float(t) + 1) * (size + n) / ((float(s) + 1) * (wanted + n)) for s, t in zip(corpus, target)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], dtype=np.int64)


def weigh(df: DataFrame, gains: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight``, the sum of the gains of a text's features."""

    def start() -> Callable[[list], Iterable[tuple]]:
        def rows(texts: list) -> Iterable[tuple]:
            found, owners, words = run_buckets(texts, len(gains))
            order = np.argsort(owners, kind="stable")
            ends = np.searchsorted(owners[order], np.arange(len(texts) + 1))
            sums = np.concatenate([[0], np.cumsum(gains[found[order]])])
            return zip(words.tolist(), np.diff(ends).tolist(), np.diff(sums[ends]).tolist())

        return rows

    return append_columns(df, [text], start, "n_words bigint, n_features bigint, weight bigint")


def ranked(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank``, every row's place from 1 on in the given order, sorted in many tasks."""
    place = F.monotonically_increasing_id()  # task number above the 33 bits of the place in it
    placed = stage_table(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place), "ranks")
    placed = placed.withColumn("_task", F.shiftright("_place", 33))
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    tasks = placed.groupBy("_task").count().select("_task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(2**33 - 1) + 1
    return placed.join(F.broadcast(tasks), "_task").select(*df.columns, rank.alias("rank"))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; the rank only of those drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, rounded down.
    Repeated rows count one by one. A row with a null ``doc_id`` has no score and is never drawn.
    """
    gains = bucket_gains(bucket_counts(docs, buckets=buckets), bucket_counts(target, buckets=buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    noise = F.floor(F.log(-F.log(draw)) * -1000.0)
    weighed = weigh(docs.select("doc_id", "text"), gains).withColumn("score", F.col("weight") + noise)
    weighed = stage_table(weighed.drop("text"), "weights")
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    drawn = percent * weighed.where(able).count() // 100
    # Those that may be drawn come first, so that the ranks need no join by key.
    rows = ranked(weighed, F.desc(able), F.desc("score"), F.asc("doc_id"))
    return rows.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
