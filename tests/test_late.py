"""The zero-delay lateness rule against a row-by-row model."""

from __future__ import annotations

import random

from helpers import READINGS, at, ms
from wattrise.plans.late import late_readings

WINDOW = 6 * 3_600_000


def model(rows, carry=None):
    """A reading is late when an earlier arrival has event time at or past its window end."""
    out = []
    for house, event, power, arrival in rows:
        if house is None or event is None or power is None:
            continue
        seen = [e for h, e, p, a in rows if h is not None and e is not None and p is not None and a < arrival]
        if carry is not None:
            seen.append(carry)
        end = event - event % WINDOW + WINDOW
        out.append(bool(seen) and max(seen) >= end)
    return out


def test_late_data_sequence(spark):
    # One key, one reading per arrival: 01:00 and 06:00, then 02:00 (late: 06:00 arrived before),
    # then 03:00 (late), then 12:00.
    rows = [(1, ms(at(1)), 10.0, 1), (1, ms(at(6)), 1.0, 1), (1, ms(at(2)), 20.0, 2), (1, ms(at(3)), 90.0, 3),
            (1, ms(at(12)), 5.0, 4)]
    got = late_readings(spark.createDataFrame(rows, READINGS)).orderBy("ingest_ms", "event_ms").collect()
    assert [r.late for r in got] == [False, False, True, True, False]


def test_equal_arrivals_never_make_each_other_late(spark):
    rows = [(1, ms(at(1)), 1.0, 5), (2, ms(at(13)), 1.0, 5), (1, ms(at(2)), 1.0, 6)]
    got = {(r.house_id, r.late) for r in late_readings(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {(1, False), (2, False), (1, True)}
