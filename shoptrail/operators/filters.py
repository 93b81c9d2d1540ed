"""Row filters. Each is a plain predicate that Spark pushes down to the scan."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import (
    CLICK,
    LABELS,
    ONE_TIME_BUYER,
    PURCHASE,
    REPEAT_BUYER,
    SALE_DAY,
)


def filter_day(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Keep the actions on ``day``, using an exact string match."""
    return log.filter(F.col("time_stamp") == day)


def filter_non_clicks(log: DataFrame) -> DataFrame:
    """Drop clicks and rows with a null ``action_type``."""
    return log.filter(F.col("action_type") != CLICK)


def filter_purchases(log: DataFrame) -> DataFrame:
    """Keep purchases."""
    return log.filter(F.col("action_type") == PURCHASE)


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    columns = df.columns if subset is None else subset
    return df.filter(
        reduce(and_, (F.col(name).isNotNull() for name in columns), F.lit(True))
    )


def filter_labelled(pairs: DataFrame) -> DataFrame:
    """Keep the pairs that are labelled as repeat or one-time buyers."""
    return pairs.filter(F.col("label").isin(*LABELS))


def split_by_label(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the repeat buyers (minority class) and the one-time buyers (majority class)."""
    return pairs.filter(F.col("label") == REPEAT_BUYER), pairs.filter(
        F.col("label") == ONE_TIME_BUYER
    )
