"""Find stretches of text that repeat themselves word by word, and keep their first round only.

A run is a longest stretch of words with period ``q``: words ``q`` apart are identical. It
counts if it is at least four periods and six words long.

Candidates come from a grid: a run of four periods ``q`` holds four successive multiples of
``q``, so the words there must agree. How far each candidate reaches is then read from a
grammar that recompression builds over the words of a whole batch of texts. Its levels take
turns: one replaces each block of equal symbols by a single symbol, the next replaces pairs of
a left and a right symbol. Equal stretches are cut alike but for their ends, so two places are
compared in few steps, upwards over ever larger equal symbols and down again to the first word
that differs.

A null or empty text has no words and no runs.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wattrise.llm.common import append_columns

WORD = re.compile("[^\x20\x09-\x0d]+")
LEAST_PERIODS = 4
LEAST_WORDS = 6
#: Grid places looked at together; bounds the memory that a long text takes.
GRID_CHUNK = 1 << 20


class Level(NamedTuple):
    """Symbols of one level, in order, and how they are grouped into those of the next."""

    symbols: np.ndarray
    block_end: np.ndarray | None  # where each symbol's block of equal ones ends; None on a level of pairs
    first: np.ndarray  # first symbol of each group
    group: np.ndarray  # group of each symbol


def _blocks(symbols: np.ndarray) -> tuple[Level, np.ndarray]:
    first = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    sizes = np.diff(np.r_[first, len(symbols)])
    group = np.repeat(np.arange(len(first)), sizes)
    names = symbols[first] * (len(symbols) + 1) + sizes
    return Level(symbols, (first + sizes)[group], first, group), np.unique(names, return_inverse=True)[1]


def _pairs(symbols: np.ndarray, rng: np.random.Generator) -> tuple[Level, np.ndarray]:
    right = rng.random(int(symbols.max()) + 1)[symbols] < 0.5
    if np.count_nonzero(right[:-1] & ~right[1:]) > np.count_nonzero(~right[:-1] & right[1:]):
        right = ~right  # join the commoner kind of pair
    second = np.r_[False, ~right[:-1] & right[1:]]
    first = np.flatnonzero(~second)
    paired = np.r_[second[1:], False][first]
    names = symbols[first] * (int(symbols.max()) + 2)
    names[paired] += symbols[first[paired] + 1] + 1
    return Level(symbols, None, first, np.cumsum(~second) - 1), np.unique(names, return_inverse=True)[1]


class Grammar:
    """Longest common extensions over a sequence whose last symbol stands nowhere else."""

    def __init__(self, symbols: np.ndarray) -> None:
        rng = np.random.default_rng(1)
        self.levels: list[Level] = []
        while len(symbols) > 1:
            level, symbols = _pairs(symbols, rng) if len(self.levels) % 2 else _blocks(symbols)
            self.levels.append(level)

    @staticmethod
    def _step(level: Level, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many symbols two places with the same symbol can pass together."""
        if level.block_end is None:
            return np.ones(len(x), dtype=np.int64)
        return np.minimum(level.block_end[x] - x, level.block_end[y] - y)

    def common(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols from there on are equal."""
        x, y = left.copy(), right.copy()
        height = np.zeros(len(x), dtype=np.int64)  # the level on which a pair was found to differ
        going = np.arange(len(x))
        for number, level in enumerate(self.levels):
            waiting = going
            while len(waiting):
                a, b = x[waiting], y[waiting]
                # Both at the start of a group: compare the groups instead, one level up.
                inside = (level.first[level.group[a]] != a) | (level.first[level.group[b]] != b)
                waiting, a, b = waiting[inside], a[inside], b[inside]
                equal = level.symbols[a] == level.symbols[b]
                height[waiting[~equal]] = number + 1
                waiting, a, b = waiting[equal], a[equal], b[equal]
                step = self._step(level, a, b)
                x[waiting] += step
                y[waiting] += step
            going = going[height[going] == 0]
            x[going], y[going] = level.group[x[going]], level.group[y[going]]
        height[going] = len(self.levels) + 1
        for number in range(len(self.levels), 0, -1):
            level = self.levels[number - 1]
            above = np.flatnonzero(height > number)
            x[above], y[above] = level.first[x[above]], level.first[y[above]]
            here = np.flatnonzero(height >= number)
            here = here[level.symbols[x[here]] == level.symbols[y[here]]]
            step = self._step(level, x[here], y[here])
            x[here] += step
            y[here] += step
        return x - left


def _grid(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``k q`` and periods ``q`` where four words, ``q`` apart, agree."""
    periods = np.arange(1, len(words) // LEAST_PERIODS + 1)
    counts = (len(words) - 1) // periods - LEAST_PERIODS + 2
    ends = np.cumsum(counts)
    start = 0
    while start < len(periods):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + GRID_CHUNK)))
        q = np.repeat(periods[start:stop], counts[start:stop])
        place = (np.arange(len(q)) - np.repeat(ends[start:stop] - counts[start:stop] - (ends[start - 1] if start else 0), counts[start:stop])) * q
        for k in range(1, LEAST_PERIODS):
            same = words[place] == words[place + k * q]
            place, q = place[same], q[same]
        yield place, q
        start = stop


def batch_runs(texts: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of each text, by start and then period."""
    known: dict[str, int] = {}
    offsets = np.cumsum([1] + [len(t) + 1 for t in texts])
    # A separator that stands nowhere else ends every text, and one precedes the first.
    whole = np.empty(offsets[-1], dtype=np.int64)
    whole[np.r_[0, offsets[1:] - 1]] = np.arange(len(texts) + 1)
    for t, at in zip(texts, offsets):
        whole[at : at + len(t)] = [known.setdefault(w, len(known) + len(texts) + 1) for w in t]
    runs: list[dict[tuple[int, int], int]] = [{} for _ in texts]
    forward = backward = None
    for k, (t, at) in enumerate(zip(texts, offsets)):
        if len(t) < LEAST_WORDS:
            continue
        for place, q in _grid(whole[at : at + len(t)]):
            if not len(place):
                continue
            if forward is None:
                forward, backward = Grammar(whole), Grammar(whole[::-1])
            place, last = place + at, len(whole) - 1
            after = forward.common(place, place + q)
            before = backward.common(last - place, last - place - q) - 1
            size = before + after + q
            keep = np.flatnonzero(size >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q))
            for start, length, period in zip((place - before - at)[keep].tolist(), size[keep].tolist(), q[keep].tolist()):
                # A multiple of the period spans the same words; the smallest one counts.
                runs[k][start, length] = min(period, runs[k].get((start, length), period))
    return [sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2])) for found in runs]


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> list[str]:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    cover = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        cover[start + period] += 1
        cover[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0).tolist()]


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods; of equal ones the first, then that of the smallest period."""
    return min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)


def periodic_runs(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, the ``strongest`` of them (null: none) and ``collapsed``, the text without repeats.

    ``collapsed`` joins the kept words by single spaces.
    """

    def start() -> Callable[[list], Iterable[tuple]]:
        def rows(texts: list) -> Iterable[tuple]:
            words = [WORD.findall(t or "") for t in texts]
            for own, runs in zip(words, batch_runs(words)):
                yield [_named(r) for r in runs], _named(strongest(runs)), " ".join(without_repeats(own, runs))

        return rows

    run = "struct<start:bigint,length:bigint,period:bigint>"
    return append_columns(df, [text], start, f"runs array<{run}>, strongest {run}, collapsed string")


def _named(run: tuple[int, int, int] | None) -> dict | None:
    return None if run is None else dict(zip(("start", "length", "period"), run))
