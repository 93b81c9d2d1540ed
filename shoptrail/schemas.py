"""Schemas and column groups for the input and derived tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


USER_LOG_SCHEMA = build_schema(
    log_seq=LONG,
    user_id=LONG,
    item_id=LONG,
    cat_id=LONG,
    seller_id=LONG,
    brand_id=LONG,
    time_stamp=STRING,
    action_type=INT,
)
USER_INFO_SCHEMA = build_schema(user_id=LONG, age_range=INT, gender=INT)
TRAIN_PAIRS_SCHEMA = build_schema(
    row_id=LONG, user_id=LONG, merchant_id=LONG, label=INT
)
TEST_PAIRS_SCHEMA = build_schema(
    row_id=LONG, user_id=LONG, merchant_id=LONG, prob=DOUBLE
)
LINES_SCHEMA = build_schema(line_no=LONG, line=STRING)

TABLE_SCHEMAS = {
    "user_log": USER_LOG_SCHEMA,
    "user_info": USER_INFO_SCHEMA,
    "train_pairs": TRAIN_PAIRS_SCHEMA,
    "test_pairs": TEST_PAIRS_SCHEMA,
    "user_log_lines": LINES_SCHEMA,
    "user_info_lines": LINES_SCHEMA,
}

# Columns that record file order. They are unique and never null, and CSV exports do not contain them.
POSITION_COLUMNS = ("log_seq", "row_id", "line_no")
LOG_RECORD_SCHEMA = drop_fields(USER_LOG_SCHEMA, *POSITION_COLUMNS)

PAIR_KEY_COLUMNS = ("user_id", "merchant_id")
DEMOGRAPHIC_COLUMNS = ("age_range", "gender")
ACTIVITY_COLUMNS = (
    "total_logs",
    "unique_item_ids",
    "categories",
    "browse_days",
    "one_clicks",
    "shopping_carts",
    "purchase_times",
    "favourite_times",
)
FEATURE_COLUMNS = (*DEMOGRAPHIC_COLUMNS, *ACTIVITY_COLUMNS)
# Class rebalancing computes distances on all ten features. The classifiers exclude favourite_times.
MODEL_FEATURE_COLUMNS = FEATURE_COLUMNS[:-1]

PAIR_ACTIVITY_SCHEMA = build_schema(
    **dict.fromkeys((*PAIR_KEY_COLUMNS, *ACTIVITY_COLUMNS), LONG)
)
TRAIN_FEATURES_SCHEMA = StructType(
    [
        *TRAIN_PAIRS_SCHEMA,
        *build_schema(
            **dict.fromkeys(DEMOGRAPHIC_COLUMNS, INT),
            **dict.fromkeys(ACTIVITY_COLUMNS, LONG)
        ),
    ]
)
TEST_FEATURES_SCHEMA = drop_fields(TRAIN_FEATURES_SCHEMA, "label")
UNDERSAMPLED_SCHEMA = StructType(
    [*build_schema(label=INT, draw=LONG), *TEST_FEATURES_SCHEMA]
)
