"""Doubles as text in the layout Java uses for ``Double.toString``.

The record layouts print numbers the way the metering jobs' Java records do:
the shortest decimal digits that read back to the same double (when one digit
would do, the closest two-digit decimal), plain notation with at least one
fractional digit when ``0.001 <= |x| < 10^7``, and ``d.dddE<n>`` otherwise;
``NaN``, ``Infinity``, ``-Infinity``, ``0.0`` and ``-0.0`` as written.

The shortest digits come from Python's ``repr``, which is correctly rounded;
the JVM available to Spark may print longer digit strings for some values, so
Spark's own cast cannot be used. The conversion runs as an Arrow-batched pandas
UDF over the one column, never per row through the JVM bridge.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Magnitudes printed in plain notation: 10^-3 <= |x| < 10^7.
PLAIN_LOW = 1e-3
PLAIN_HIGH = 1e7


def _digits_and_exponent(x: float) -> tuple[str, int]:
    """Shortest round-trip significant digits of ``|x|`` and its decimal exponent."""
    text = repr(abs(x))
    mantissa, _, exp = text.partition("e")
    whole, _, frac = mantissa.partition(".")
    raw = whole + frac
    lead = len(raw) - len(raw.lstrip("0"))
    digits = raw.strip("0") or "0"
    exponent = len(whole) + (int(exp) if exp else 0) - lead - 1
    if len(digits) == 1:
        two = f"{abs(x):.1e}"
        m2, _, e2 = two.partition("e")
        digits = m2.replace(".", "").rstrip("0") or "0"
        exponent = int(e2)
    return digits, exponent


def java_double_text(x: float | None) -> str | None:
    """``Double.toString`` text of ``x`` with shortest round-trip digits."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exponent = _digits_and_exponent(x)
    if PLAIN_LOW <= abs(x) < PLAIN_HIGH:
        if exponent >= 0:
            whole = digits[: exponent + 1].ljust(exponent + 1, "0")
            frac = digits[exponent + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exponent - 1) + digits
        return f"{sign}{whole}.{frac}"
    return f"{sign}{digits[0]}.{digits[1:] or '0'}E{exponent}"


@F.pandas_udf(T.StringType())
def _java_double_udf(values: pd.Series) -> pd.Series:
    return pd.Series([java_double_text(v) for v in values.astype("float64").tolist()], dtype=object)


def java_double(col: str | Column) -> Column:
    """Column of ``Double.toString`` texts for a double column (null stays null).

    Arrow hands nulls to pandas as NaN, so the null test stays on the JVM side.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), _java_double_udf(c))
