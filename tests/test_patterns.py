"""Rising-average matching: published sample, edge cases, repeats, property checks."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import AVERAGES, at
from wattrise.plans.published import alerts_from_matches, matches_over_published, steps_from_matches

# Each case: one key's averages by 6-hour slot (None = empty slot) and the slots that alert.
CASES = {
    "three": ([1, 2, 3], []),
    "tie": ([1, 2, 2, 3, 4], []),
    "reset": ([1, 2, 3, 1, 2, 3, 4], [6]),
    "overlap": ([1, 2, 3, 4, 5, 6], [3, 4, 5]),
    "gap": ([1, None, 2, None, None, 3, 4], [6]),
    "zero": ([0, 1, 2, 3, 4], [4]),
    "negative": ([-4, -3, -2, -1], []),
    "interrupted": ([1, 2, -1, 3, 4], []),
    "nan_last": ([1, 2, 3, float("nan")], []),
    "nan_inside": ([1, 2, float("nan"), 3, 4], []),
    "infinite": ([1, 2, 3, float("inf")], [3]),
}


def brute_force(rows):
    """Alerts by the definition: sort each key's rows, test every run of four."""
    out = []
    by_key = {}
    for r in rows:
        if r[1] is None or r[3] is None:
            continue
        by_key.setdefault(r[0], []).append(r)
    for key, seq in by_key.items():
        seq.sort(key=lambda r: (r[1], math.isnan(r[3]), 0.0 if math.isnan(r[3]) else r[3]))
        vals = [r[3] for r in seq]
        for j in range(3, len(seq)):
            w = vals[j - 3 : j + 1]
            if not any(math.isnan(v) for v in w) and w[0] > 0 and all(b > a for a, b in zip(w, w[1:])):
                out.append((key, seq[j - 3][1], seq[j][1], seq[j][3]))
    return sorted(out)


value = st.one_of(
    st.sampled_from([0.0, -1.0, 1.0, 2.0, 3.0, float("nan"), float("inf")]),
    st.integers(min_value=-2, max_value=12).map(float),
)
published_row = st.tuples(
    st.integers(min_value=0, max_value=2),
    st.one_of(st.none(), st.integers(min_value=0, max_value=8)),
    value,
)


@settings(max_examples=20, deadline=None)
@given(st.lists(published_row, min_size=0, max_size=40))
def test_repeated_rows_match_brute_force(spark, draws):
    rows = []
    for key, slot, v in draws:
        start = None if slot is None else at(6 * slot).replace(tzinfo=None)
        end = at(6 * (slot or 0) + 6).replace(tzinfo=None)
        rows.append((key, start, end, v))
    df = spark.createDataFrame(rows, AVERAGES) if rows else spark.createDataFrame([], AVERAGES)
    matches = matches_over_published(df)
    got = sorted(
        (r.house_id, r.first_start, r.fourth_start, r.fourth_avg) for r in steps_from_matches(matches).collect()
    )
    assert got == brute_force(rows)
    assert alerts_from_matches(matches).count() == len(got)


step_change = st.sampled_from([1.0, 1.0, 2.0, 0.0, -1.0, None, "nan"])


def _rising_slots(changes: list) -> list:
    """Slot values from mostly rising steps, with gaps (None) and NaN readings."""
    level, slots = 0.0, []
    for change in changes:
        if change is None:
            slots.append(None)
        elif change == "nan":
            slots.append(float("nan"))
        else:
            level += change
            slots.append(level)
    return slots
