"""Feature drift between the train and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.numbers import ratio
from shoptrail.operators.reshape import create_small_df
from shoptrail.schemas import FEATURE_COLUMNS, LONG, STRING, build_schema

_SOURCES = ("train", "test")
# Wide enough for the product of two row counts.
_EXACT_DECIMAL_TYPE = "decimal(18, 0)"


def compute_feature_drift(
    features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Compute each feature's non-null count and mean per ``source``, and its Kolmogorov-Smirnov ``distance``.

    The distance is the maximum difference between the train and test empirical CDFs, and ``at_value`` is the lowest
    value where it occurs, found using exact arithmetic. Both are null if either source has no values. The CDFs are
    computed over one row per distinct value; count features from an n-row log have at most about sqrt(2n) of these.
    """
    values = features.unpivot("source", list(columns), "feature", "value").filter(
        F.col("value").isNotNull()
    )
    counts = values.groupBy("feature", F.col("value").cast(LONG).alias("value")).agg(
        *(F.count_if(F.col("source") == source).alias(source) for source in _SOURCES)
    )

    feature_window = Window.partitionBy("feature")
    train_cumsum, test_cumsum = (
        F.sum(source).over(feature_window.orderBy("value")).cast(_EXACT_DECIMAL_TYPE)
        for source in _SOURCES
    )
    train_size, test_size = (
        F.sum(source).over(feature_window).cast(_EXACT_DECIMAL_TYPE)
        for source in _SOURCES
    )
    cdf_gaps = counts.withColumn(
        "gap", F.abs(train_cumsum * test_size - test_cumsum * train_size)
    )

    size_product = F.sum("train").cast(_EXACT_DECIMAL_TYPE) * F.sum("test").cast(
        _EXACT_DECIMAL_TYPE
    )
    value = F.col("value").cast("double")
    value_at_max_gap = F.min(F.struct(-F.col("gap"), "value"))["value"]
    summary = cdf_gaps.groupBy("feature").agg(
        *(F.sum(source).alias(f"n_{source}") for source in _SOURCES),
        *(
            ratio(F.sum(value * F.col(source)), F.sum(source)).alias(f"mean_{source}")
            for source in _SOURCES
        ),
        ratio(F.max("gap").cast("double"), size_product.cast("double")).alias(
            "distance"
        ),
        F.when(size_product > 0, value_at_max_gap).alias("at_value"),
    )
    feature_names = create_small_df(
        features.sparkSession,
        [(name,) for name in columns],
        build_schema(feature=STRING),
    )
    return feature_names.join(summary, "feature", "left").fillna(
        {f"n_{source}": 0 for source in _SOURCES}
    )
