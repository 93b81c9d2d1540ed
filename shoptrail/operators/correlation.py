"""A single-pass Pearson correlation matrix with pairwise deletion of nulls.

Each task sums the moments of every column pair after shifting each column by an anchor, a typical value of that
column. Subtracting the anchor in integer arithmetic keeps the result accurate for ids beyond double precision, and
makes a constant column exactly zero. Spark then shifts the partial sums to a common anchor and aggregates them.
"""

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMS = ("n", "x", "y", "xx", "yy", "xy")
# Anchors are stored in the "whole" fields for integer columns and in the "real" fields for floating-point columns.
_MOMENTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("a", "b", "x_whole", "y_whole")]
    + [(name, pa.float64()) for name in ("x_real", "y_real", *_SUMS)]
)


def _offsets(values: np.ndarray, anchor: np.generic) -> np.ndarray:
    """Return ``values - anchor`` as doubles. Integers use integer subtraction unless it would overflow."""
    float_offsets = values.astype(np.float64) - float(anchor)
    return np.where(np.abs(float_offsets) < 2**62, values - anchor, float_offsets)


def _sum_moments(
    batches: Iterator[pa.RecordBatch], n_columns: int
) -> Iterator[pa.RecordBatch]:
    pairs = list(combinations_with_replacement(range(n_columns), 2))
    sums = {pair: np.zeros(len(_SUMS)) for pair in pairs}
    anchors = {}
    for batch in batches:
        values = [column.fill_null(0).to_numpy() for column in batch.columns]
        is_valid = [
            ~column.is_null(nan_is_null=True).to_numpy(zero_copy_only=False)
            for column in batch.columns
        ]
        for a, b in pairs:
            both_valid = is_valid[a] & is_valid[b]
            if both_valid.any():
                pair_values = values[a][both_valid], values[b][both_valid]
                if (a, b) not in anchors:
                    anchors[a, b] = [
                        np.sort(col_values)[len(col_values) // 2]
                        for col_values in pair_values
                    ]
                x, y = map(_offsets, pair_values, anchors[a, b])
                sums[a, b] += (len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y)

    rows = []
    for a, b in pairs:
        row = (
            dict.fromkeys(_MOMENTS_SCHEMA.names, 0)
            | {"a": a, "b": b}
            | dict(zip(_SUMS, sums[a, b]))
        )
        for prefix, anchor in zip("xy", anchors.get((a, b), ())):
            row[
                (
                    f"{prefix}_whole"
                    if isinstance(anchor, np.integer)
                    else f"{prefix}_real"
                )
            ] = anchor.item()
        rows.append(row)
    yield pa.RecordBatch.from_pylist(rows, _MOMENTS_SCHEMA)


def _anchor_shift(prefix: str) -> Column:
    """Return the offset of a partition's anchor from the anchor of the partition with the most rows."""
    window = Window.partitionBy("a", "b").orderBy(F.desc("n"))
    int_anchor = F.col(f"{prefix}_whole").cast("decimal(20, 0)")
    float_anchor = F.col(f"{prefix}_real")
    return (int_anchor - F.first(int_anchor).over(window)).cast("double") + (
        float_anchor - F.first(float_anchor).over(window)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every ordered pair of columns, over the ``n`` rows where both have a value.

    ``r`` is null if either column is constant on those rows.
    """
    n_columns = len(columns)
    numeric_df = df.select(
        [
            F.col(c).cast(
                "long" if isinstance(df.schema[c].dataType, IntegralType) else "double"
            )
            for c in columns
        ]
    )
    # An all-null row affects no statistic, but ensures a complete matrix when the input has no partitions.
    null_row = df.sparkSession.range(1, numPartitions=1).select(
        [F.lit(None)] * n_columns
    )
    moments = numeric_df.union(null_row).mapInArrow(
        lambda batches: _sum_moments(batches, n_columns),
        from_arrow_schema(_MOMENTS_SCHEMA),
    )

    n, x, y, xx, yy, xy, dx, dy = map(F.col, (*_SUMS, "dx", "dy"))
    totals = (
        moments.withColumns({"dx": _anchor_shift("x"), "dy": _anchor_shift("y")})
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            F.sum(x + n * dx).alias("x"),
            F.sum(y + n * dy).alias("y"),
            F.sum(xx + 2 * dx * x + n * dx * dx).alias("xx"),
            F.sum(yy + 2 * dy * y + n * dy * dy).alias("yy"),
            F.sum(xy + dx * y + dy * x + n * dx * dy).alias("xy"),
        )
    )
    scaled_var_x = n * xx - x * x
    scaled_var_y = n * yy - y * y
    pearson = F.greatest(
        F.lit(-1.0),
        F.least((n * xy - x * y) / F.sqrt(scaled_var_x * scaled_var_y), F.lit(1.0)),
    )
    r = F.when(
        (scaled_var_x > 0) & (scaled_var_y > 0),
        F.when(F.col("a") == F.col("b"), 1.0).otherwise(pearson),
    )

    name_a, name_b = (
        F.get(F.lit(list(columns)), F.col(index).cast("int")) for index in ("a", "b")
    )
    symmetric_pairs = F.array(
        F.struct(name_a.alias("col_a"), name_b.alias("col_b")),
        F.struct(name_b.alias("col_a"), name_a.alias("col_b")),
    )
    return totals.select(
        F.inline(F.array_distinct(symmetric_pairs)), n.cast("long"), r.alias("r")
    )
