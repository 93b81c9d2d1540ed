"""Table-level descriptive statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.aggregates import conditional_counts, count_by
from shoptrail.operators.filters import drop_null_rows
from shoptrail.operators.reshape import expand_rows

# Wide enough for the difference of any two 64-bit integers.
_EXACT_DECIMAL_TYPE = "decimal(20, 0)"


def compute_histogram(
    df: DataFrame, column: str, bins: int = 9, weight: str | None = None
) -> DataFrame:
    """Compute an equal-width histogram of an integer column, as ``bin``, ``lo``, ``hi`` and ``n``.

    The bins span the minimum to the maximum, which falls in the last bin, and are assigned using exact
    arithmetic. A constant column's range is padded by 0.5 on each side. Empty or all-null input returns no rows.
    """
    counts = count_by(drop_null_rows(df, [column]), column, weight=weight, name="n")
    extent = counts.agg(
        F.struct(F.min(column).alias("low"), F.max(column).alias("high"))
    ).scalar()
    low = F.col("extent.low").cast(_EXACT_DECIMAL_TYPE)
    high = F.col("extent.high").cast(_EXACT_DECIMAL_TYPE)

    scaled = F.call_function("div", (F.col(column) - low) * bins, high - low)
    bin_index = F.when(low == high, bins // 2).otherwise(
        F.least(scaled, F.lit(bins - 1))
    )
    binned = counts.withColumn("extent", extent).withColumn("bin", bin_index)
    bin_counts = conditional_counts(
        binned, {f"_n{i}": F.col("bin") == i for i in range(bins)}, ["extent"], "n"
    )

    padding = F.when(low == high, 0.5).otherwise(0.0)
    start = low.cast("double") - padding
    width = (high - low).cast("double") + 2 * padding
    return expand_rows(
        bin_counts,
        ({"bin": i, "n": F.col(f"_n{i}")} for i in range(bins)),
        keep=["extent"],
    ).select(
        "bin",
        (start + F.col("bin") * width / bins).alias("lo"),
        (start + (F.col("bin") + 1) * width / bins).alias("hi"),
        "n",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``dtype`` and ``non_null`` count, plus the total row count, in a single pass."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*map(F.count, df.columns)).alias("non_null"),
    )
    rows = [
        {
            "column_name": name,
            "dtype": dtype,
            "non_null": F.col("non_null")[index],
            "n_rows": F.col("n_rows"),
        }
        for index, (name, dtype) in enumerate(df.dtypes)
    ]
    return expand_rows(counts, rows)
