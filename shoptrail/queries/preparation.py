"""Queries that ingest, validate and clean the input data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs import ingest, upserts
from shoptrail.operators.reshape import union_all
from shoptrail.plans import leaderboards, quality
from shoptrail.queries.sql_fragments import (
    AGE_BANDS_SQL,
    PARSED_LOG_SQL,
    split_fields_sql,
    parse_integer_sql,
)
from shoptrail.sources.readers import read_table, read_tables
from shoptrail.sources.workspace import new_workspace_path
from shoptrail.streaming.sources import split_by_position

_EXPORTS = ("user_log_lines", "user_info_lines")

INGEST_LOG_SQL = PARSED_LOG_SQL


def ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log lines into a typed table partitioned by day, and quarantine invalid lines."""
    lines_df = read_table(spark, data_dir, "user_log_lines")
    return ingest.ingest_log(
        lines_df,
        new_workspace_path(spark, "log"),
        new_workspace_path(spark, "quarantine"),
    )


UPSERT_PROFILES_SQL = f"""
    SELECT user_id, line_no, age_range, gender, coalesce(age_band, 'unknown') AS age_band
    FROM (SELECT {parse_integer_sql("f[1]")} AS user_id, line_no,
                 coalesce(nullif({parse_integer_sql("f[2]", "INT")}, 0), -1) AS age_range,
                 coalesce(nullif({parse_integer_sql("f[3]", "INT")}, 2), -1) AS gender
          FROM ({split_fields_sql("user_info_lines")}) WHERE len(f) <= 3 AND user_id IS NOT NULL)
    LEFT JOIN ({AGE_BANDS_SQL}) ON list_contains(codes, age_range)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
"""


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the current profiles table by upserting the raw lines in batches."""
    table = upserts.profiles_table(spark, new_workspace_path(spark, "profiles"))
    for batch_id, batch_df in enumerate(
        split_by_position(read_table(spark, data_dir, "user_info_lines"), "line_no")
    ):
        upserts.upsert_profiles(table, batch_id, batch_df)
    return table.read()


ITEM_SCORES_UPSERT_SQL = """
    SELECT time_stamp, item_id, sum(action_type)::BIGINT AS score, count(*) AS n_rows, max(log_seq) AS last_seq
    FROM user_log WHERE time_stamp IS NOT NULL AND item_id IS NOT NULL AND action_type IS NOT NULL GROUP BY ALL
"""


def item_scores_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily item scores table from the log, with one upsert per batch."""
    table = upserts.item_scores_table(spark, new_workspace_path(spark, "item-scores"))
    for batch_id, batch_df in enumerate(
        split_by_position(read_table(spark, data_dir, "user_log"), "log_seq")
    ):
        upserts.upsert_item_scores(table, batch_id, batch_df)
    return table.read()


REJECTED_LINES_SQL = f"""
    SELECT source, line_no,
           CASE WHEN line = first_value(line) OVER (PARTITION BY source ORDER BY line_no) THEN 'header'
                WHEN len(f) <> width THEN 'field_count'
                WHEN width = 7 AND {parse_integer_sql("f[7]", "INT")} IS NULL THEN 'action' END AS reason,
           len(f)::INT AS n_fields, line
    FROM (SELECT 'user_log_lines' AS source, 7 AS width, * FROM ({split_fields_sql("user_log_lines")})
          UNION ALL SELECT 'user_info_lines', 3, * FROM ({split_fields_sql("user_info_lines")}))
    QUALIFY reason IS NOT NULL
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that fail validation, with the rejection reason for each."""
    return quality.rejected_lines(*read_tables(spark, data_dir, *_EXPORTS))


SCAN_CSV_INFERRED_SQL = f"""
    WITH lines AS (
        SELECT *, first_value(line) OVER (PARTITION BY source ORDER BY line_no) AS header
        FROM (SELECT 'user_log_lines' AS source, * FROM user_log_lines
              UNION ALL SELECT 'user_info_lines', * FROM user_info_lines)),
    fields AS (
        SELECT source, line = header AS is_header, unnest(string_split(line, ',')) AS field,
               unnest(string_split(header, ',')) AS column_name,
               generate_subscripts(string_split(header, ','), 1)::INT AS ordinal
        FROM lines WHERE len(string_split(line, ',')) = len(string_split(header, ','))),
    evidence AS (
        SELECT source, ordinal, column_name,
               count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'integer') AS n_integer,
               count(*) FILTER (kind = 'decimal') AS n_decimal, count(*) FILTER (kind = 'other') AS n_other
        FROM (SELECT *, CASE WHEN is_header THEN 'name' WHEN field = '' THEN 'blank'
                             WHEN {parse_integer_sql("field")} IS NOT NULL THEN 'integer'
                             WHEN regexp_full_match(field, '[+-]?[0-9]+([.][0-9]+)?') THEN 'decimal'
                             ELSE 'other' END AS kind FROM fields)
        GROUP BY ALL)
    SELECT source, ordinal, column_name,
           CASE WHEN n_other > 0 OR n_integer + n_decimal = 0 THEN 'string'
                WHEN n_decimal > 0 THEN 'double' ELSE 'bigint' END AS inferred_type,
           n_blank, n_integer, n_decimal, n_other
    FROM evidence
"""


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of both raw exports, returning each column's name, type and value counts by type."""
    inferred_schemas = {
        source: quality.infer_column_types(read_table(spark, data_dir, source))
        for source in _EXPORTS
    }
    return union_all(
        *(
            schema_df.select(F.lit(source).alias("source"), "*")
            for source, schema_df in inferred_schemas.items()
        )
    )


def _audit_sql(table: str, **failed: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{check_name}' AS check_name, {count_sql} AS failed, count(*) AS n_rows FROM {table} t"
        for check_name, count_sql in failed.items()
    )


def _unmatched_sql(table: str, merchant_column: str = "") -> str:
    merchant_condition = (
        f"AND o.{merchant_column} = t.merchant_id" if merchant_column else ""
    )
    return f"count(*) FILTER (NOT EXISTS (FROM {table} o WHERE o.user_id = t.user_id {merchant_condition}))"


_PAIR_SQL = "user_id || ':' || merchant_id"
_PAIR_CHECKS_SQL = {
    "null_id": f"count(*) - count({_PAIR_SQL})",
    "repeated_key": f"count({_PAIR_SQL}) - count(DISTINCT {_PAIR_SQL})",
    "no_profile": _unmatched_sql("user_info"),
    "no_log": _unmatched_sql("user_log", "seller_id"),
}
_LEAP_YEAR_DAYS_SQL = (
    "SELECT strftime(DATE '2000-01-01' + range::INT, '%m%d') FROM range(366)"
)

INPUT_AUDIT_SQL = " UNION ALL ".join(
    [
        _audit_sql(
            "user_log",
            null_id="count(*) FILTER (user_id IS NULL OR item_id IS NULL OR seller_id IS NULL)",
            bad_code="count(*) FILTER (action_type IS NULL OR action_type NOT BETWEEN 0 AND 3)",
            bad_day=f"count(*) FILTER (time_stamp IS NULL OR time_stamp NOT IN ({_LEAP_YEAR_DAYS_SQL}))",
            no_profile=_unmatched_sql("user_info"),
        ),
        _audit_sql(
            "user_info",
            null_id="count(*) FILTER (user_id IS NULL)",
            bad_code="count(*) FILTER (age_range NOT BETWEEN 0 AND 8 OR gender NOT BETWEEN 0 AND 2)",
            repeated_key="count(user_id) - count(DISTINCT user_id)",
        ),
        _audit_sql(
            "train_pairs",
            bad_code="count(*) - count(*) FILTER (label IN (0, 1))",
            **_PAIR_CHECKS_SQL,
        ),
        _audit_sql(
            "test_pairs",
            in_train=f"count(*) - {_unmatched_sql('train_pairs', 'merchant_id')}",
            **_PAIR_CHECKS_SQL,
        ),
    ]
)


def input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check in the four input tables."""
    return quality.audit_inputs(
        *read_tables(
            spark, data_dir, "user_log", "user_info", "train_pairs", "test_pairs"
        )
    )


FIRST_ACTIONS_SQL = """
    SELECT *, count(*) OVER same_item AS n_rows FROM user_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    WINDOW same_item AS (PARTITION BY user_id, item_id)
    QUALIFY log_seq = min(log_seq) OVER same_item
"""


def first_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log by user and item, keeping the first action."""
    return leaderboards.first_actions(read_table(spark, data_dir, "user_log"))


FILL_MISSING_DAYS_SQL = """
    SELECT log_seq, filled AS time_stamp, own IS NULL AND filled IS NOT NULL AS was_filled
    FROM (SELECT log_seq, time_stamp AS own,
                 last_value(time_stamp IGNORE NULLS) OVER (ORDER BY log_seq ROWS UNBOUNDED PRECEDING) AS filled
          FROM user_log)
"""


def fill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the log's null ``time_stamp`` values in ``log_seq`` order."""
    return quality.fill_missing_days(
        read_table(spark, data_dir, "user_log").select("log_seq", "time_stamp")
    )


PAIR_KEY_COLLISIONS_SQL = """
    SELECT *, first_seq > min(first_seq) OVER same_key AS shadowed
    FROM (SELECT user_id, item_id, concat(user_id, item_id) AS legacy_key,
                 concat(user_id, ':', item_id) AS pair_key, min(log_seq) AS first_seq
          FROM user_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY user_id, item_id)
    WINDOW same_key AS (PARTITION BY legacy_key)
    QUALIFY count(*) OVER same_key > 1
"""


def pair_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-item pairs whose keys collide when the IDs are concatenated without a separator."""
    return quality.find_pair_key_collisions(read_table(spark, data_dir, "user_log"))
