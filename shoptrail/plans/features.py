"""Feature engineering for user-merchant pairs: two demographic features and eight activity counts."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import UNKNOWN
from shoptrail.operators.activity import pair_activity
from shoptrail.operators.joins import attach_features
from shoptrail.operators.ordering import forward_fill
from shoptrail.operators.profiles import deduplicate_profiles
from shoptrail.operators.reshape import union_all
from shoptrail.operators.skew import lookup_join
from shoptrail.schemas import ACTIVITY_COLUMNS, DEMOGRAPHIC_COLUMNS, FEATURE_COLUMNS

FillStrategy = Literal["forward", "constant"]

# Default feature values for users with no profile and pairs with no log rows.
FEATURE_DEFAULTS = dict.fromkeys(DEMOGRAPHIC_COLUMNS, UNKNOWN) | dict.fromkeys(
    ACTIVITY_COLUMNS, 0
)


def union_train_test(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test rows, tagged with a ``source`` column. Test rows have a null label."""
    return union_all(
        train.select(F.lit("train").alias("source"), "*"),
        test.drop("prob").select(F.lit("test").alias("source"), "*"),
    )


def split_by_source(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into train and test sets by ``source``, dropping the label from the test set."""
    train, test = (
        df.filter(F.col("source") == source).drop("source")
        for source in ("train", "test")
    )
    return train, test.drop("label")


def _join_features(
    pairs: DataFrame, demographics: DataFrame, activity: DataFrame
) -> DataFrame:
    pairs_with_demographics = lookup_join(pairs, demographics, ["user_id"], "left")
    return attach_features(pairs_with_demographics, activity).select(
        *pairs.columns, *FEATURE_COLUMNS
    )


def build_constant_filled_features(
    pairs: DataFrame, demographics: DataFrame, activity: DataFrame
) -> DataFrame:
    """Join the ten precomputed features (one row per user and per pair), filling nulls with FEATURE_DEFAULTS."""
    return _join_features(pairs, demographics, activity).fillna(FEATURE_DEFAULTS)


def build_pair_features(
    pairs: DataFrame,
    profiles: DataFrame,
    log: DataFrame,
    fill: FillStrategy = "forward",
) -> DataFrame:
    """Add the ten features to every row of ``pairs``.

    Features are missing when a user has no profile or a pair has no log rows. ``fill='forward'`` forward-fills them
    in ``row_id`` order (within each ``source``, if that column exists) and preserves leading nulls.
    ``fill='constant'`` uses FEATURE_DEFAULTS, so that no pair depends on another.
    """
    if fill not in ("forward", "constant"):
        raise ValueError(f"fill must be 'forward' or 'constant', not {fill!r}")
    demographics = deduplicate_profiles(profiles)
    activity = pair_activity(log, needed=pairs)
    if fill == "constant":
        return build_constant_filled_features(pairs, demographics, activity)
    features = _join_features(pairs, demographics, activity)
    group_cols = ["source"] if "source" in pairs.columns else []
    return forward_fill(
        features, FEATURE_COLUMNS, "row_id", group_cols, positions=pairs
    )
