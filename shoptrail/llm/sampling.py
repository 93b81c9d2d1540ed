"""Deterministic fold assignment and bounded sampling of labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import random_fraction


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows, taking those with the lowest ``key`` hashes.

    Pre-filtering on the hash limits the top-k input to about twice ``max_rows``, regardless of table size.
    """
    random_value = random_fraction(F.col(key), seed, "training sample")
    sample_fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(random_value < sample_fraction)
        .distinct()
        .orderBy(random_value, *df.columns)
        .limit(max_rows)
    )
