"""Score, count and share aggregations. All of them use partial aggregation before any shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import SALE_DAY
from shoptrail.functions.numbers import indicator_weight, ratio, sum_or_zero
from shoptrail.operators.filters import drop_null_rows, filter_day, filter_purchases
from shoptrail.operators.reshape import expand_rows

# The buckets to count: either a list of codes, or a mapping from bucket name to codes.
Domain = Sequence[int] | Mapping[str, Sequence[int]]


def action_score(log: DataFrame, *keys: str) -> DataFrame:
    """Sum the action codes per key as a popularity ``score``. Keys with only clicks are kept with a score of 0."""
    valid_rows = drop_null_rows(log, [*keys, "action_type"])
    return valid_rows.groupBy(*keys).agg(F.sum("action_type").alias("score"))


def distinct_buyers(
    log: DataFrame, day: str | None = SALE_DAY, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group and user who purchased on ``day``, or on any day if ``day`` is None."""
    purchases = filter_purchases(log if day is None else filter_day(log, day))
    return drop_null_rows(purchases.select(*group_cols, "user_id")).distinct()


def _weight(column: str | None) -> Column:
    return F.lit(1) if column is None else F.col(column)


def count_by(
    df: DataFrame, *columns: str, weight: str | None = None, name: str = "count"
) -> DataFrame:
    """Count rows grouped by ``columns``, weighted by the ``weight`` column if given."""
    return df.groupBy(*columns).agg(F.sum(_weight(weight)).alias(name))


def conditional_counts(
    df: DataFrame,
    conditions: Mapping[str, Column],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute the ``total`` row count and one count column per condition in a single pass."""
    count_exprs = [
        sum_or_zero(indicator_weight(cond, _weight(weight))).alias(name)
        for name, cond in conditions.items()
    ]
    return df.groupBy(*group_cols).agg(
        sum_or_zero(_weight(weight)).alias("total"), *count_exprs
    )


def bucket_shares(
    df: DataFrame,
    domains: Mapping[str, Domain],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group, column (``dimension``) and ``bucket``, with ``n``, ``total`` and ``share``.

    Empty buckets have a count of 0. Values outside a column's domain count towards the total only.
    """
    buckets = [
        (column, bucket, domain[bucket] if isinstance(domain, Mapping) else [bucket])
        for column, domain in domains.items()
        for bucket in domain
    ]
    conditions = {
        f"_n{index}": F.col(column).isin(*codes)
        for index, (column, _, codes) in enumerate(buckets)
    }
    rows = [
        {"dimension": column, "bucket": bucket, "n": F.col(count_col)}
        for (column, bucket, _), count_col in zip(buckets, conditions)
    ]
    bucket_counts = expand_rows(
        conditional_counts(df, conditions, group_cols, weight),
        rows,
        keep=[*group_cols, "total"],
    )
    return bucket_counts.select(
        *group_cols,
        "dimension",
        "bucket",
        "n",
        "total",
        ratio("n", "total").alias("share"),
    )


def share_by(
    df: DataFrame, column: str, domain: Domain, weight: str | None = None
) -> DataFrame:
    """Compute ``bucket_shares`` for a single column, renaming ``bucket`` to that column's name."""
    return (
        bucket_shares(df, {column: domain}, weight=weight)
        .drop("dimension")
        .withColumnRenamed("bucket", column)
    )


def value_frequencies(df: DataFrame, domains: Mapping[str, Domain]) -> DataFrame:
    """Count rows per ``column_name`` and ``code`` in the given domains, with 0 for codes that do not occur."""
    counts = bucket_shares(df, domains)
    return counts.select(
        F.col("dimension").alias("column_name"), F.col("bucket").alias("code"), "n"
    )


def non_null_counts_by(df: DataFrame, key: str = "label") -> DataFrame:
    """For each non-null key, count the non-null values in every other column."""
    count_exprs = [F.count(name).alias(name) for name in df.columns if name != key]
    return drop_null_rows(df, [key]).groupBy(key).agg(*count_exprs)


def class_balance(df: DataFrame) -> DataFrame:
    """Return each label's row count ``n`` and ``share`` of all rows. Unlabelled rows count towards ``total`` only."""
    label_counts = count_by(df, "label", name="n")
    total = label_counts.agg(F.sum("n")).scalar()
    return (
        drop_null_rows(label_counts, ["label"])
        .withColumn("total", total)
        .withColumn("share", ratio("n", "total"))
    )
