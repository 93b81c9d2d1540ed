"""Data quality checks and repairs for inputs that violate the assumptions of other jobs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.codes import (
    ACTIONS,
    AGES,
    FEMALE,
    LABELS,
    MALE,
    UNKNOWN_AGE,
    UNKNOWN_GENDER,
)
from shoptrail.functions.days import is_calendar_day
from shoptrail.functions.numbers import indicator_weight, sum_or_zero
from shoptrail.functions.text import field_kind, pair_key
from shoptrail.operators.activity import pair_actions
from shoptrail.operators.filters import drop_null_rows
from shoptrail.operators.lines import get_first_line, find_rejected_lines
from shoptrail.operators.ordering import forward_fill
from shoptrail.operators.reshape import expand_rows, union_all
from shoptrail.schemas import LOG_RECORD_SCHEMA, PAIR_KEY_COLUMNS, USER_INFO_SCHEMA

FIELD_KINDS = ("blank", "integer", "decimal", "other")


def _row_count_if(condition: Column) -> Column:
    return indicator_weight(condition, F.col("rows"))


def rejected_lines(log_lines: DataFrame, profile_lines: DataFrame) -> DataFrame:
    """Return lines from both exports that fail the header, field-count or action check, with the rejection reason."""
    exports = {
        "user_log_lines": (log_lines, LOG_RECORD_SCHEMA),
        "user_info_lines": (profile_lines, USER_INFO_SCHEMA),
    }
    return union_all(
        *(
            find_rejected_lines(lines, schema, get_first_line(lines)).select(
                F.lit(source).alias("source"), "*"
            )
            for source, (lines, schema) in exports.items()
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the schema of an export with a header, returning each column's name, type and counts per field kind.

    Every record with the same field count as the header is used, so one non-numeric value makes a column 'string'.
    """
    header = get_first_line(lines) or ""
    n_fields = header.count(",") + 1
    line = F.col("line")
    # Most lines contain only short integers and imply the same types, so group them under one placeholder line.
    all_integers = line.rlike(
        rf"\A[0-9]{{1,18}}(?:,[0-9]{{1,18}}){{{n_fields - 1}}}+\z"
    )
    normalized_line = F.when(all_integers, ",".join("0" * n_fields)).otherwise(line)
    line_counts = lines.groupBy(
        (line != header).alias("is_record"), normalized_line.alias("line")
    ).agg(F.count("*").alias("rows"))
    # Keep header lines but exclude them from the counts, so columns are listed even if there are no records.
    fields = (
        line_counts.filter(F.size(F.split(line, ",")) == n_fields)
        .select(
            "is_record", "rows", F.posexplode(F.split(line, ",")).alias("index", "text")
        )
        .select(
            "index",
            "rows",
            F.when(F.col("is_record"), field_kind(F.col("text"))).alias("kind"),
        )
    )
    count_exprs = [
        F.sum(_row_count_if(F.col("kind") == kind)).alias(f"n_{kind}")
        for kind in FIELD_KINDS
    ]
    kind_counts = fields.groupBy("index").agg(*count_exprs)
    inferred_type = (
        F.when(
            (F.col("n_other") > 0) | (F.col("n_integer") + F.col("n_decimal") == 0),
            "string",
        )
        .when(F.col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    return kind_counts.select(
        (F.col("index") + 1).alias("ordinal"),
        F.get(F.split(F.lit(header), ","), F.col("index")).alias("column_name"),
        inferred_type.alias("inferred_type"),
        *(f"n_{kind}" for kind in FIELD_KINDS),
    )


def fill_missing_days(log: DataFrame) -> DataFrame:
    """Forward-fill null ``time_stamp`` values in log order and flag the filled rows with ``was_filled``."""
    filled_log = forward_fill(
        log.withColumn("was_filled", F.col("time_stamp").isNull()),
        ["time_stamp"],
        "log_seq",
    )
    return filled_log.withColumn(
        "was_filled", F.col("was_filled") & F.col("time_stamp").isNotNull()
    )


def find_pair_key_collisions(log: DataFrame) -> DataFrame:
    """Find user-item pairs that collide on the legacy key (both ids concatenated without a separator).

    Deduplicating on that key keeps the earliest pair and drops the others, which are flagged as ``shadowed``.
    """
    user_id = F.col("user_id")
    item_id = F.col("item_id")
    # An n-digit key splits into two ids in fewer than n ways, so the window partitions are tiny.
    key_window = Window.partitionBy("legacy_key")
    return (
        drop_null_rows(log, ["user_id", "item_id"])
        .groupBy("user_id", "item_id")
        .agg(F.min("log_seq").alias("first_seq"))
        .withColumn("legacy_key", pair_key(user_id, item_id, sep=""))
        .withColumns(
            {
                "pairs": F.count("*").over(key_window),
                "earliest": F.min("first_seq").over(key_window),
            }
        )
        .filter(F.col("pairs") > 1)
        .select(
            "user_id",
            "item_id",
            "legacy_key",
            pair_key(user_id, item_id).alias("pair_key"),
            "first_seq",
            (F.col("first_seq") > F.col("earliest")).alias("shadowed"),
        )
    )


def _is_violated(constraint: Column) -> Column:
    """Return true where the constraint evaluates to false or null."""
    return ~constraint.eqNullSafe(True)


def _summarize_check_failures(
    table_name: str, counts: DataFrame, checks: Mapping[str, Column | str]
) -> DataFrame:
    """Sum the failures of each check over ``counts``, whose ``rows`` column sums to the table's row count."""
    totals = counts.agg(
        sum_or_zero("rows").alias("n_rows"),
        *(sum_or_zero(n_failed).alias(name) for name, n_failed in checks.items()),
    )
    report_rows = [
        {
            "table_name": table_name,
            "check_name": c,
            "failed": F.col(c),
            "n_rows": F.col("n_rows"),
        }
        for c in checks
    ]
    return expand_rows(totals, report_rows)


def _audit_log(log: DataFrame, profiled_users: DataFrame) -> DataFrame:
    has_null_id = (
        F.col("user_id").isNull()
        | F.col("item_id").isNull()
        | F.col("seller_id").isNull()
    )
    user_counts = log.groupBy("user_id").agg(
        F.count("*").alias("rows"),
        F.count_if(has_null_id).alias("null_id"),
        F.count_if(_is_violated(F.col("action_type").isin(*ACTIONS))).alias("bad_code"),
        F.count_if(_is_violated(is_calendar_day(F.col("time_stamp")))).alias("bad_day"),
    )
    checks = {name: name for name in ("null_id", "bad_code", "bad_day")}
    checks["no_profile"] = _row_count_if(F.col("has_profile").isNull())
    return _summarize_check_failures(
        "user_log", user_counts.join(profiled_users, "user_id", "left"), checks
    )


def _audit_profiles(profiles: DataFrame) -> DataFrame:
    has_invalid_code = ~F.col("age_range").isin(UNKNOWN_AGE, *AGES) | ~F.col(
        "gender"
    ).isin(FEMALE, MALE, UNKNOWN_GENDER)
    user_counts = profiles.groupBy("user_id").agg(
        F.count("*").alias("rows"), F.count_if(has_invalid_code).alias("bad_code")
    )
    checks = {
        "null_id": _row_count_if(F.col("user_id").isNull()),
        "bad_code": "bad_code",
        "repeated_key": indicator_weight(
            F.col("user_id").isNotNull(), F.col("rows") - 1
        ),
    }
    return _summarize_check_failures("user_info", user_counts, checks)


def _audit_pairs(
    table_name: str,
    pair_counts: DataFrame,
    extra_checks: Mapping[str, Column],
    logged_pairs: DataFrame,
    profiled_users: DataFrame,
) -> DataFrame:
    """Audit a pair table from its per-pair ``rows`` counts, running the common checks plus ``extra_checks``."""
    has_complete_key = F.col("user_id").isNotNull() & F.col("merchant_id").isNotNull()
    pair_checks = {
        "null_id": _row_count_if(~has_complete_key),
        "repeated_key": indicator_weight(has_complete_key, F.col("rows") - 1),
        "no_log": _row_count_if(F.col("has_log").isNull()),
        **extra_checks,
    }
    user_counts = (
        pair_counts.join(logged_pairs, list(PAIR_KEY_COLUMNS), "left")
        .groupBy("user_id")
        .agg(
            F.sum("rows").alias("rows"),
            *(F.sum(n_failed).alias(name) for name, n_failed in pair_checks.items()),
        )
    )
    checks = {name: name for name in pair_checks} | {
        "no_profile": _row_count_if(F.col("has_profile").isNull())
    }
    return _summarize_check_failures(
        table_name, user_counts.join(profiled_users, "user_id", "left"), checks
    )


def audit_inputs(
    log: DataFrame, profiles: DataFrame, train_pairs: DataFrame, test_pairs: DataFrame
) -> DataFrame:
    """Count ``failed`` rows per input and check: null ids, invalid codes or days, duplicate keys and unmatched rows.

    Both sides of every join are first aggregated to one row per key to avoid skew from hot keys.
    """
    profiled_users = (
        profiles.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    )
    logged_pairs = (
        pair_actions(log)
        .select(*PAIR_KEY_COLUMNS)
        .distinct()
        .withColumn("has_log", F.lit(True))
    )
    row_count = F.count("*").alias("rows")
    train_counts = train_pairs.groupBy(*PAIR_KEY_COLUMNS).agg(
        row_count,
        F.count_if(_is_violated(F.col("label").isin(*LABELS))).alias("bad_label"),
    )
    train_keys = train_counts.select(*PAIR_KEY_COLUMNS, F.lit(True).alias("is_trained"))
    test_counts = (
        test_pairs.groupBy(*PAIR_KEY_COLUMNS)
        .agg(row_count)
        .join(train_keys, list(PAIR_KEY_COLUMNS), "left")
    )
    return union_all(
        _audit_log(log, profiled_users),
        _audit_profiles(profiles),
        _audit_pairs(
            "train_pairs",
            train_counts,
            {"bad_code": F.col("bad_label")},
            logged_pairs,
            profiled_users,
        ),
        _audit_pairs(
            "test_pairs",
            test_counts,
            {"in_train": _row_count_if(F.col("is_trained"))},
            logged_pairs,
            profiled_users,
        ),
    )
