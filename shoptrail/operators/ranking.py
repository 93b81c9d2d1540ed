"""Sorting and top-k operators. Ties are broken by ascending key, so rankings are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.ordering import number_rows

LEADERBOARD_SIZE = 100


def _ranking_order(score_col: str, tiebreak_col: str) -> list[Column]:
    return [F.desc(score_col), F.asc(tiebreak_col)]


def _with_rank(small_df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return small_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def sort_descending(df: DataFrame, score_col: str, tiebreak_col: str) -> DataFrame:
    """Sort all rows by descending score."""
    return df.orderBy(*_ranking_order(score_col, tiebreak_col))


def top_k(
    df: DataFrame, score_col: str, tiebreak_col: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` rows by score, with their rank in ``place``. Each task emits only its local top ``k``."""
    return _with_rank(
        sort_descending(df, score_col, tiebreak_col).limit(k),
        _ranking_order(score_col, tiebreak_col),
    )


def top_k_per_group(
    df: DataFrame,
    group_col: str,
    score_col: str,
    tiebreak_col: str,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return each group's top ``k`` rows by score, with their rank in ``place``.

    Spark applies the limit in each task before the shuffle, so even a large group shuffles only ``k`` rows per task.
    """
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*_ranking_order(score_col, tiebreak_col))
    )
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("place"), *other_cols).filter(
        F.col("place") <= k
    )


def rank_all(df: DataFrame, score_col: str, tiebreak_col: str) -> DataFrame:
    """Return all rows sorted by descending score, with their rank in ``place``."""
    return number_rows(df, _ranking_order(score_col, tiebreak_col), "place").select(
        "place", *df.columns
    )


def preview(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_col``, with their row number in ``place``.

    The cutoff is computed from that column alone. Predicate pushdown then lets the scan skip most of the table.
    """
    cutoff = (
        df.select(order_col)
        .orderBy(order_col)
        .limit(n)
        .agg(F.max(order_col))
        .first()[0]
    )
    return _with_rank(
        df.filter(F.col(order_col) <= F.lit(cutoff)).orderBy(order_col).limit(n),
        [order_col],
    )
