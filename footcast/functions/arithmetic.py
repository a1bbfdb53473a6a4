"""Exact rounding, statistics that handle zero variance, and deterministic random numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    covar_pop,
    lit,
    shiftrightunsigned,
    signum,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)

_INTEGER_DECIMAL_TYPE = "decimal(38,0)"
_UNIFORM_BITS = 53


def divide_and_round(
    numerator: Column, denominator: Column, scale: int, halves_to_even: bool = False
) -> Column:
    """Divide an integer by a count and round exactly to ``scale`` decimals; null if the count is 0.

    Ties round away from zero unless ``halves_to_even`` is set. Rounding uses the integer
    remainder, because floating-point error can push a quotient across the rounding boundary.
    """
    scaled = F.abs(numerator.cast(_INTEGER_DECIMAL_TYPE)) * 10**scale
    divisor = when(denominator > 0, denominator.cast(_INTEGER_DECIMAL_TYPE))
    quotient = call_function("div", scaled, divisor)
    midpoint_diff = scaled % divisor * 2 - divisor
    if halves_to_even:
        round_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
    else:
        round_up = midpoint_diff >= 0
    return (quotient + round_up.cast("int")) * signum(numerator).cast("int") / 10**scale


def has_multiple_values(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values. Exact, unlike a variance check."""
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute a group's Pearson correlation, or null if either column is constant."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def deterministic_uniform(seed: int, salt: str, *id_cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed, salt and ID columns.

    Unlike ``rand``, it is stable across repartitioning and task retries. Different salts give
    independent values for the same IDs.
    """
    hash_value = xxhash64(lit(f"{seed}:{salt}"), *id_cols)
    return shiftrightunsigned(hash_value, 64 - _UNIFORM_BITS) / float(2**_UNIFORM_BITS)
