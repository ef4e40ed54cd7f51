"""Text quality by compression: which of two Zstandard dictionaries fits a text better.

One dictionary is trained on good and one on bad labelled texts. Each whole text is
compressed with both, in short blocks so that the dictionary and not the text's own
start decides; the normalised difference of the sizes, calibrated on labelled texts
that trained no dictionary, is the probability that the text is good.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from hashlib import blake2b

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattrise.llm.common import append_columns

#: Labelled texts that a fit reads at most, and blocks from all over each. Only fitting
#: is sampled; scoring covers whole texts.
FIT_ROWS = 12_000
FIT_BLOCKS = 32
BLOCK_BYTES = 512
DICTIONARY_BYTES = 65_536
#: Bytes added to the sizes before they are compared: a few words are weak evidence.
PRIOR_BYTES = 64


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from fitting: a fifth of all, by the checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[k : k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]


def _some_blocks(key: object, text: str | None, most: int) -> list[bytes]:
    """At most so many blocks of a whole text, chosen by hash and in their order."""
    blocks = _blocks(text)
    chosen = sorted(range(len(blocks)), key=lambda k: blake2b(f"{key} {k}".encode(), digest_size=8).digest())[:most]
    return [blocks[k] for k in sorted(chosen)]


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries (bad, good) and the logistic curve over the size difference."""

    dictionaries: tuple[bytes, bytes]
    slope: float
    intercept: float

    def scorer(self) -> Callable[[str | None], float]:
        sizes = _size_functions(self.dictionaries)
        return lambda text: _sigmoid(self.intercept + self.slope * _lean(_blocks(text), sizes))


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _size_functions(dictionaries: Sequence[bytes]) -> list[Callable[[bytes], bytes]]:
    options = {"level": 1, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
    return [
        zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **options).compress if d
        else zstandard.ZstdCompressor(**options).compress
        for d in dictionaries
    ]


def _lean(blocks: list[bytes], sizes: Sequence[Callable[[bytes], bytes]]) -> float:
    """How much smaller the good dictionary makes a text's blocks, from -1 to 1; 0 for none."""
    bad, good = (sum(len(compress(b)) for b in blocks) for compress in sizes)
    return (bad - good) / (bad + good + PRIOR_BYTES)


def _dictionary(texts: list[list[bytes]]) -> bytes:
    blocks = [b for t in texts for b in t]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=1).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _logistic(x: list[float], y: list[int]) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a slight pull to zero."""
    slope = intercept = 0.0
    for _ in range(60):
        g0 = g1 = 0.0
        h00 = h01 = h11 = 1e-3
        for a, b in zip(x, y):
            p = _sigmoid(intercept + slope * a)
            w = p * (1 - p)
            g0, g1 = g0 + b - p, g1 + (b - p) * a
            h00, h01, h11 = h00 + w, h01 + w * a, h11 + w * a * a
        g0, g1, det = g0 - 1e-3 * intercept, g1 - 1e-3 * slope, h00 * h11 - h01 * h01
        if abs(det) < 1e-12:
            break
        d0, d1 = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        intercept, slope = intercept + d0, slope + d1
        if abs(d0) + abs(d1) < 1e-9:
            break
    return slope, intercept


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, blocks: int = FIT_BLOCKS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fifth, and ``blocks`` of each.

    The sample is the labels with the smallest hashes of their id, so it is random but
    repeatable. Where a class has no label, every text scores the same.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out())
    chosen = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def start() -> Callable[[list, list], Iterable[tuple]]:
        return lambda keys, values: ((_some_blocks(k, t, blocks),) for k, t in zip(keys, values))

    sampled = append_columns(texts, ["doc_id", "text"], start, "blocks array<binary>").select("doc_id", "quality", "blocks")
    found = sorted((r.doc_id, r.quality, [bytes(b) for b in r.blocks]) for r in sampled.collect())  # bounded by rows x blocks
    groups = [[t for _, q, t in found if q == k] for k in (0, 1)]
    if not all(groups):
        return QualityModel((b"", b""), 0.0, 3.0 if groups[1] or not groups[0] else -3.0)
    dictionaries = tuple(_dictionary(g[::2] or g) for g in groups)
    sizes = _size_functions(dictionaries)
    rest = [(t, k) for k in (0, 1) for t in (groups[k][1::2] or groups[k])]
    slope, intercept = _logistic([_lean(t, sizes) for t, _ in rest], [k for _, k in rest])
    return QualityModel(dictionaries, slope, intercept)


def score_quality(df: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score``: the probability from 0 to 1 that each whole text is good (null: empty)."""

    def start() -> Callable[[list], Iterable[tuple]]:
        of = model.scorer()
        return lambda texts: ((of(t),) for t in texts)

    return append_columns(df, [text], start, f"`{score}` double")
