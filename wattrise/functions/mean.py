"""An exact mean of doubles that no partitioning or row order can change.

Spark's ``avg`` over doubles adds values in whatever order partitions arrive, so
its last bits change with the partition count, and large values that cancel out
leave nothing but those errors. Rising-average alerts compare neighbouring means
strictly, so that noise would let the parallelism decide the result.

``exact_mean`` adds integers instead. Values are grouped by band: band ``b`` holds
magnitudes from ``2^(56b-28)`` to ``2^(56b+28)``, and band 0, which also takes zero,
holds every ordinary reading. Inside a band each value is four whole digits of 28 bits,
cut off by exact floating-point steps, and each digit is summed as a 64-bit integer,
which has room for 2^35 readings of one window. A second, much smaller aggregation
brings together the bands of a group, rarely more than one, and divides their exact
total by the count, rounding once. All finite doubles are treated alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per digit, digits per value; a band is two digits wide, so that any value of it
#: fits four digits with all its bits.
DIGIT_BITS = 28
DIGITS = 4
#: Bands of the values that have no digits.
NOT_A_NUMBER, POSITIVE_INFINITY, NEGATIVE_INFINITY = 99, 98, 97
#: A leading part of the total from this size on has more bits than a double.
ENOUGH = 2**57
WHOLE = "decimal(38,0)"


def _times_power_of_two(v: Column, exponent: Column) -> Column:
    """``v * 2^exponent`` in two steps, as the whole factor may be no double."""
    half = F.floor(exponent / 2)
    return v * F.pow(F.lit(2.0), half) * F.pow(F.lit(2.0), exponent - half)


def _band(v: Column) -> Column:
    size = F.abs(v)
    edge = float(2**DIGIT_BITS)
    return (
        F.when((size < edge) & ((size >= 1 / edge) | (size == 0)), 0)
        .when(F.isnan(v), NOT_A_NUMBER)
        .when(size == float("inf"), F.when(v > 0, POSITIVE_INFINITY).otherwise(NEGATIVE_INFINITY))
        .otherwise(F.floor((F.log2(size) + DIGIT_BITS) / (2 * DIGIT_BITS)))
        .cast("int")
    )


def _digits(v: Column, band: Column) -> list[Column]:
    """The digits of ``v``, highest first, all of its sign; none for NaN and infinities."""
    rest = F.when(band == 0, v).when(band < NEGATIVE_INFINITY, _times_power_of_two(v, band * (-2 * DIGIT_BITS)))
    out = []
    for _ in range(DIGITS):
        digit = rest.cast("long")
        out.append(digit)
        rest = (rest - digit) * F.lit(float(2**DIGIT_BITS))
    return out


def _place_total(place: Column) -> Column:
    """Sum of the digits that the bands in ``_parts`` have at ``place``, whose weight is ``2^(28 place)``."""
    zero = F.lit(0).cast("long")
    return F.aggregate("_parts", zero, lambda s, p: s + F.coalesce(F.get(p.digits, p.band * 2 - place), zero))


def _with_next(read: Column, digit: Column) -> Column:
    """What has been read of a total, and its next digit unless it has enough bits."""
    longer = F.struct((read.total * 2**DIGIT_BITS + digit).cast(WHOLE).alias("total"), (read.digits + 1).alias("digits"))
    return F.when(F.abs(read.total) < ENOUGH, longer).otherwise(read)


def _divided(place: Column) -> Column:
    """The total in ``_read``, whose last digit stands at ``place``, divided by ``_count``."""
    # At most 26 digits before the point and twelve after it, whatever the count.
    ratio = (F.col("_read.total").cast("decimal(26,0)") / F.col("_count").cast("decimal(11,0)")).cast("double")
    return _times_power_of_two(ratio, place * DIGIT_BITS)


def _with_mean(groups: DataFrame) -> DataFrame:
    """Add up the digits of all bands in ``_parts`` and divide by ``_count``, rounding once, as ``_mean``.

    Digits are carried upwards from the lowest place. Then the total is read from its
    highest place down until it has more bits than a double can hold; what cancels out
    higher up has vanished by then.
    """
    places = F.sequence(F.col("_lowest"), F.array_max("_parts.band") * 2)
    carried = F.aggregate(
        F.transform(places, _place_total),
        F.struct(F.lit(0).cast("long").alias("carry"), F.array().cast("array<bigint>").alias("lower")),
        lambda s, total: F.struct(
            F.shiftright(s.carry + total, DIGIT_BITS).alias("carry"),
            F.array_prepend(s.lower, F.pmod(s.carry + total, F.lit(2**DIGIT_BITS))).alias("lower"),
        ),
        lambda s: F.array_prepend(s.lower, s.carry),
    )
    read = F.aggregate("_carried", F.struct(F.lit(0).cast(WHOLE).alias("total"), F.lit(0).alias("digits")), _with_next)
    place = F.col("_lowest") + F.size("_carried") - F.col("_read.digits")
    return (
        groups.withColumn("_lowest", F.array_min("_parts.band") * 2 - (DIGITS - 1))
        .withColumn("_carried", carried)
        .withColumn("_read", read)
        .withColumn("_mean", _divided(place))
    )


def digit_rows(df: DataFrame, value: str) -> DataFrame:
    """``df`` with the sums that each row comes to alone: ``_band, _count, _digit0...``."""
    v = F.col(value)
    split = df.withColumn("_band", _band(v)).withColumn("_count", v.isNotNull().cast("long"))
    return split.select("*", *(d.alias(f"_digit{i}") for i, d in enumerate(_digits(v, F.col("_band")))))


def added_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`digit_rows`, :func:`band_sums` or a union of both, added up by group and band."""
    digits = [f"_digit{i}" for i in range(DIGITS)]
    return sums.groupBy(*keys, "_band").agg(*(F.sum(n).alias(n) for n in ["_count", *digits]))


def band_sums(df: DataFrame, keys: Sequence[str], value: str, window: Column | None = None) -> DataFrame:
    """Exact sums of ``value`` by group and band: ``keys..., _band, _count, _digit0...``.

    Sums of several tables can be put together with ``unionByName`` before :func:`mean_of_sums`.
    """
    windows = [] if window is None else [window.alias("window")]
    digits = (F.sum(f"_digit{i}").alias(f"_digit{i}") for i in range(DIGITS))
    # Counted, not summed: checkpoints of running streams hold a count.
    return digit_rows(df, value).groupBy(*keys, *windows, "_band").agg(F.count(value).alias("_count"), *digits)


def mean_of_sums(sums: DataFrame, keys: Sequence[str], name: str = "avg_power") -> DataFrame:
    """The mean of each group from its :func:`band_sums`: ``keys..., name``."""
    digits = F.array(*(f"_digit{i}" for i in range(DIGITS))).alias("digits")
    groups = sums.groupBy(*keys).agg(
        F.sum("_count").alias("_count"), F.collect_list(F.struct(F.col("_band").alias("band"), digits)).alias("_parts")
    )
    nan, up, down = (F.array_contains("_parts.band", b) for b in (NOT_A_NUMBER, POSITIVE_INFINITY, NEGATIVE_INFINITY))
    special = F.when(nan | (up & down), float("nan")).when(up, float("inf")).when(down, float("-inf"))
    finite = F.filter("_parts", lambda p: p.band < NEGATIVE_INFINITY)
    groups = _with_mean(groups.withColumn("_special", special).withColumn("_parts", finite))
    return groups.select(*keys, F.coalesce("_special", "_mean").alias(name))


def mean_of_ordinary_sums(sums: DataFrame, keys: Sequence[str], name: str = "avg_power") -> DataFrame:
    """:func:`mean_of_sums` where :func:`added_sums` found band 0 alone: a row for each group, divided in place."""
    digits = [F.col(f"_digit{i}") for i in range(DIGITS)]
    for i in reversed(range(DIGITS - 1)):
        digits[i] = digits[i] + F.shiftright(digits[i + 1], DIGIT_BITS)
    # The highest sum keeps what is carried out of it, and so counts as two digits.
    read = sums.withColumn("_read", F.struct(digits[0].cast(WHOLE).alias("total"), F.lit(2).alias("digits")))
    for lower in digits[1:]:
        read = read.withColumn("_read", _with_next(F.col("_read"), F.pmod(lower, F.lit(2**DIGIT_BITS))))
    return read.select(*keys, _divided(F.lit(2) - F.col("_read.digits")).alias(name))


def exact_mean(
    df: DataFrame, keys: Sequence[str], value: str, name: str = "avg_power", window: Column | None = None
) -> DataFrame:
    """The IEEE mean of ``value`` for each group: ``keys..., name``.

    NaN if any value is NaN or both infinities occur; otherwise plus or minus infinity
    if one of them occurs; otherwise the exact mean of the finite values. Nulls are
    ignored like in ``avg``. On a stream, ``window`` is the event-time window to group
    by as well; the result has it as the column ``window``.
    """
    return mean_of_sums(band_sums(df, keys, value, window), [*keys, *([] if window is None else ["window"])], name)


def integer_mean(value: str | Column) -> Column:
    """Aggregate expression: the mean of an integer column as a double.

    The sum is a 64-bit integer, so ``2147483647`` and other large readings never
    wrap; the single division is correctly rounded while the sum stays below 2^53.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v.cast("long")).cast("double") / F.count(v)
