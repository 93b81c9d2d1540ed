"""Arithmetic helpers and deterministic pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schemas import LONG

_DOUBLE_PRECISION_BITS = 53


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator, denominator)


def indicator_weight(condition: Column, weight: Column) -> Column:
    """Return ``weight`` if the condition is true, or 0 if it is false or null."""
    return F.when(condition, weight).otherwise(0).cast(LONG)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def _random_bits(sample_id: Column, seed: int, salt: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(salt), sample_id)


def random_index(sample_id: Column, size: Column | int, seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom integer in [1, ``size``] for each ``sample_id``.

    Unlike ``rand``, the value is a hash of the arguments, so it is unaffected by partitioning or task
    retries. Different salts give independent values for the same ``sample_id``.
    """
    return F.pmod(_random_bits(sample_id, seed, salt), F.lit(size)) + 1


def random_fraction(sample_id: Column, seed: int, salt: str) -> Column:
    """Return a uniform pseudorandom double in [0, 1) for each ``sample_id``, deterministic like ``random_index``."""
    bits = F.shiftrightunsigned(
        _random_bits(sample_id, seed, salt), 64 - _DOUBLE_PRECISION_BITS
    )
    return bits / float(2**_DOUBLE_PRECISION_BITS)
