"""Order-dependent operators that avoid moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from shoptrail.functions.arrays import collection_literal
from shoptrail.operators.ranges import RangeBounds, sample_range_bounds
from shoptrail.operators.reshape import create_small_df
from shoptrail.sources.workspace import checkpoint, materialize

# Minimum target number of rows per range partition in a forward fill.
MIN_ROWS_PER_FILL = 2**14

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_INDEX_BITS = 33


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = ("user_id", "item_id"),
    order_col: str = "log_seq",
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order_col`` and adding the row count ``n_rows``.

    ``order_col`` must be unique. Aggregating instead of using a window lets each task reduce a hot key to one row
    before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order_col)]
    if all(isinstance(df.schema[name].dataType, NumericType) for name in value_cols):
        # Fixed-width buffers allow hash aggregation. Strings force sort aggregation, where one struct is cheaper.
        first_row = F.struct(
            F.min(order_col).alias(order_col),
            *(F.min_by(name, order_col).alias(name) for name in value_cols),
        )
    else:
        first_row = F.min(F.struct(order_col, *value_cols))
    deduplicated = df.groupBy(*keys).agg(
        first_row.alias("_first"), F.count("*").alias("n_rows")
    )
    return deduplicated.select(
        *(name if name in keys else f"_first.{name}" for name in df.columns), "n_rows"
    )


def position_range(df: DataFrame, position_col: str) -> tuple[int, int]:
    """Return the minimum and maximum of ``position_col``, or (0, 0) if ``df`` is empty."""
    low, high = df.agg(F.min(position_col), F.max(position_col)).first()
    return low or 0, high or 0


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_col: str = "row_id",
    within: Sequence[str] = (),
    positions: DataFrame | None = None,
    min_rows_per_range: int = MIN_ROWS_PER_FILL,
) -> DataFrame:
    """Replace each null in ``columns`` with the last preceding non-null value. Leading nulls are preserved.

    ``order_col`` must be unique within each group of the non-null ``within`` columns. Rows are range-partitioned on
    sampled bounds, so ranges are similar in size even if ``order_col`` is unevenly distributed. Each range is filled
    independently, seeded with one row of values carried forward from the preceding ranges.

    This reads ``df`` several times. If it is expensive to compute, pass a materialized table with the same ``within``
    and ``order_col`` values as ``positions``, so that ``df`` is computed only once.
    """
    key = F.struct(*within, order_col)
    bounds = sample_range_bounds(
        df if positions is None else positions,
        key,
        min_rows_per_range=min_rows_per_range,
    )
    ranged_df = df.withColumn("_range", bounds.range_of(key))
    if positions is not None and bounds.count:
        ranged_df = materialize(ranged_df, "unfilled")
    running_window = (
        Window.partitionBy("_range", *within)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    last_values = {
        name: F.last(name, ignorenulls=True).over(running_window) for name in columns
    }
    filled = bounds.deal(ranged_df, "_range").withColumns(last_values)
    if bounds.count:
        carried_values = F.broadcast(
            _carry_forward_values(ranged_df, columns, order_col, within, bounds)
        )
        joined = filled.join(carried_values, ["_range", *within], "left")
        filled = joined.withColumns(
            {name: F.coalesce(name, f"_inherited_{name}") for name in columns}
        )
    return filled.select(df.columns)


def _carry_forward_values(
    ranged_df: DataFrame,
    columns: Sequence[str],
    order_col: str,
    within: Sequence[str],
    bounds: RangeBounds,
) -> DataFrame:
    """For each range after the first, return the last preceding non-null values of the group at its lower bound."""
    upper_bound = bounds.last_key(F.col("_range"))
    last_group = ranged_df.filter(upper_bound.isNotNull())
    for name in within:
        last_group = last_group.filter(F.col(name) == upper_bound[name])
    boundary_values = last_group.groupBy(
        (F.col("_range") + 1).alias("_range"), *within
    ).agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), F.col(order_col))).alias(
                f"_inherited_{name}"
            )
            for name in columns
        )
    )

    def carry_forward(previous: dict, current: dict) -> dict:
        if any(previous[name] != current[name] for name in within):
            return current
        return previous | {
            name: value for name, value in current.items() if value is not None
        }

    carried_rows = accumulate(
        boundary_values.toArrow().sort_by("_range").to_pylist(), carry_forward
    )
    return create_small_df(
        ranged_df.sparkSession,
        [tuple(row.values()) for row in carried_rows],
        boundary_values.schema,
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort by ``order_by``, which should have no ties, and add a global row number starting at 1.

    Spark's distributed sort yields ordered partitions, so a row's number is its index within its partition
    plus the sizes of the preceding partitions. The checkpoint keeps the partitioning stable, and only partition
    sizes are collected to the driver.
    """
    checkpointed = checkpoint(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    sizes = dict(checkpointed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    index_in_partition = F.col(output_col).bitwiseAND(2**_INDEX_BITS - 1)
    return checkpointed.withColumn(
        output_col,
        F.get(collection_literal(list(offsets), "array<bigint>"), partition_id)
        + index_in_partition,
    )
