"""Parse, validate and compare numeric columns. *Missing* means null or NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnan,
    lit,
    min_by,
    nanvl,
    rint,
    shiftrightunsigned,
    try_divide,
    try_sum,
    when,
    xxhash64,
)

# Spark's cast also accepts Java literals such as "12d" and "0x1p3", which should be treated as text in a CSV file.
_NUMBER = r"^\s*+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:inf|infinity))\s*+\z"

# Two model predictions are considered equal within these absolute and relative tolerances.
_ABSOLUTE_TOLERANCE = 1e-8
_RELATIVE_TOLERANCE = 1e-5


def parse_double(text: Column) -> Column:
    """Parse a decimal number or infinity as a double. Return null for anything else, including NaN."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_whole(text: Column) -> Column:
    """Parse an integer as a long, accepting forms such as ``1.0``. Return null for anything else."""
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long")).otherwise(
        integer_or_null(parse_double(text))
    )


def integer_or_null(value: Column) -> Column:
    return when(value % 1 == 0, value.try_cast("long"))


def is_missing(value: Column) -> Column:
    return value.isNull() | isnan(value)


def is_finite(value: Column) -> Column:
    """Check that the value is neither missing nor infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def nan_to_null(value: Column) -> Column:
    return nanvl(value, lit(None))


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest``, this preserves missing values."""
    return when(value <= 0, 0.0).otherwise(value)


def differs(value: Column, other: Column) -> Column:
    """Check whether two finite values differ by more than the floating-point tolerance."""
    return F.abs(value - other) > _ABSOLUTE_TOLERANCE + _RELATIVE_TOLERANCE * F.abs(
        other
    )


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, matching NumPy.

    Doubles of magnitude 2^52 or more are left unchanged: they are already integers, and scaling could overflow.
    """
    scale = 10.0**decimals
    return when(F.abs(value) < 2.0**52, rint(value * scale) / scale).otherwise(value)


def repeatable_mean(value: Column) -> Column:
    """Compute a mean that is independent of summation order, so identical groups get identical results.

    The sum uses decimal arithmetic. Groups with infinite or very large values fall back to ``avg``.
    """
    decimal_value = value.try_cast("decimal(38, 18)")
    exact_mean = try_divide(try_sum(decimal_value).cast("double"), count(value))
    return coalesce(when(F.max(F.abs(value)) < 1e19, exact_mean), avg(value))


def histogram_median(
    value: str, cumulative_count_col: str, total_count_col: str
) -> Column:
    """Aggregate histogram bins to their median, given each bin's cumulative count and the total count."""
    cumulative_count = col(cumulative_count_col)
    total_count = col(total_count_col)
    lower_median = min_by(
        value, when(2 * cumulative_count >= total_count, cumulative_count)
    )
    upper_median = min_by(
        value, when(2 * cumulative_count > total_count, cumulative_count)
    )
    return lower_median / 2 + upper_median / 2


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a uniform 64-bit hash per key. Unlike ``rand``, it is stable across repartitioning and task retries."""
    return xxhash64(lit(seed).cast("long"), *keys)


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Map ``seeded_hash`` to a uniformly distributed double in (0, 1]."""
    return (shiftrightunsigned(seeded_hash(seed, *keys), 11) + 1) / 2.0**53
