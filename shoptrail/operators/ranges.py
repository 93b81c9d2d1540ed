"""Range partitioning on sampled bounds, for global ordering without an unpartitioned window.

The bounds are sampled once and embedded in the plan as literals. A row's range ID is then an ordinary column
that a window can partition by and that is deterministic across task retries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.arrays import collection_literal, let

SAMPLES_PER_RANGE = 64
# Below this many narrow rows, a range does not justify the overhead of a separate task.
MIN_ROWS_PER_SUM = 4_096


@dataclass(frozen=True)
class RangeBounds:
    """A sorted array of ``count`` inclusive upper bounds. Key ``i`` ends range ``i``; range ``count`` is unbounded."""

    keys: Column
    count: int

    def range_of(self, key: Column) -> Column:
        """Return the range ID of ``key`` (the number of bounds below it) using binary search."""
        steps = collection_literal(
            [1 << bit for bit in reversed(range(self.count.bit_length()))], "array<int>"
        )

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return F.when(
                    self.last_key(index + step - 1) < target, index + step
                ).otherwise(index)

            return F.aggregate(steps, F.lit(0), advance)

        return let(key, binary_search)

    def last_key(self, range_id: Column) -> Column:
        """Return the upper bound of a range, or null if it has none."""
        return F.get(self.keys, range_id)

    def deal(self, ranged_df: DataFrame, range_col: str) -> DataFrame:
        """Repartition to one partition per range. Hash partitioning would cause collisions and empty partitions."""
        return (
            ranged_df.repartitionById(self.count + 1, range_col)
            if self.count
            else ranged_df.repartition(range_col)
        )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_range_bounds(
    df: DataFrame,
    key: Column,
    n_rows: int | None = None,
    min_rows_per_range: int = SAMPLES_PER_RANGE,
) -> RangeBounds:
    """Sample bounds that split ``df`` into ranges of similar row counts. ``key`` is a struct of small fields.

    The sample size scales with the number of shuffle partitions, not the data. Pass ``n_rows`` to avoid a count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    n_ranges = min(
        shuffle_partitions(df), n_rows // max(min_rows_per_range, SAMPLES_PER_RANGE)
    )
    keys = df.select(key.alias("key"))
    array_type = keys.select(F.array("key")).schema[0].dataType
    if n_ranges < 2:
        return RangeBounds(F.from_json(F.lit("[]"), array_type), 0)

    sample = keys.sample(n_ranges * SAMPLES_PER_RANGE / n_rows, seed=0)
    quantile_keys = F.filter(
        F.sort_array(F.collect_list("key")),
        lambda _, index: (index + 1) % SAMPLES_PER_RANGE == 0,
    )
    summary = let(
        F.array_distinct(quantile_keys),
        lambda bounds: F.struct(F.to_json(bounds), F.size(bounds)),
    )
    bounds_json, count = sample.agg(summary).first()[0]
    return RangeBounds(F.sort_array(F.from_json(F.lit(bounds_json), array_type)), count)


def range_offsets(
    ranged_df: DataFrame, range_col: str, value_col: str, bounds: RangeBounds
) -> Column:
    """Return each row's sum of ``value_col`` over all preceding ranges. Collects one total per range."""
    totals = (
        dict(ranged_df.groupBy(range_col).agg(F.sum(value_col)).collect())
        if bounds.count
        else {}
    )
    offsets = accumulate(
        (totals.get(range_id, 0) for range_id in range(bounds.count)), initial=0
    )
    return F.get(collection_literal(list(offsets), "array<bigint>"), F.col(range_col))


def with_exclusive_prefix_sum(
    df: DataFrame,
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of the non-null integer column ``value_col`` over all preceding rows.

    The order is ascending with nulls first, and ties are ordered arbitrarily. ``df`` is read three
    times, so it should be materialized or cheap to recompute.
    """
    key = F.struct(*order_by)
    bounds = sample_range_bounds(df, key, n_rows, MIN_ROWS_PER_SUM)
    ranged_df = df.withColumn("_range", bounds.range_of(key))
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sum = (
        range_offsets(ranged_df, "_range", value_col, bounds)
        + F.sum(value_col).over(running_window)
        - F.col(value_col)
    )
    return (
        bounds.deal(ranged_df, "_range")
        .withColumn(output_col, prefix_sum)
        .drop("_range")
    )
