"""Validate raw export lines and parse them into typed rows.

Every operator takes a table with a ``line`` column and keeps its other columns, such as ``line_no``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.text import csv_fields, parse_field, parse_int, split_fields
from shoptrail.schemas import DEMOGRAPHIC_COLUMNS, LOG_RECORD_SCHEMA, USER_INFO_SCHEMA

CodeReader = Callable[[Column], Column]

LOG_HEADER = ",".join(LOG_RECORD_SCHEMA.names)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array produced by ``split_fields``, unless it already exists."""
    if "fields" in lines.columns:
        return lines
    # Using a generator evaluates the split once. A plain projection would be inlined into every downstream filter.
    return lines.withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))


def field(schema: StructType, name: str) -> Column:
    """Return the raw value of the named column from ``fields``, or null if the line has too few fields."""
    return F.get("fields", schema.names.index(name))


def get_first_line(lines: DataFrame) -> str | None:
    """Return the line with the lowest ``line_no``. Finding the number first avoids reading all the text."""
    min_line_no = lines.agg(F.min("line_no")).first()[0]
    return (
        None
        if min_line_no is None
        else lines.filter(F.col("line_no") == min_line_no).first()["line"]
    )


def drop_header(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Drop every occurrence of the header, which defaults to the first line."""
    return lines.filter(
        ~F.col("line").eqNullSafe(get_first_line(lines) if header is None else header)
    )


def filter_containing(lines: DataFrame, text: str) -> DataFrame:
    """Keep the lines that contain ``text``. This cheap prefilter avoids parsing lines a later filter would reject."""
    return lines.filter(F.col("line").contains(text))


def filter_field_count(lines: DataFrame, n: int, at_least: bool = False) -> DataFrame:
    """Keep the lines with exactly, or at least, ``n`` fields, and add ``fields``."""
    n_fields = F.size("fields")
    return with_fields(lines).filter(n_fields >= n if at_least else n_fields == n)


def filter_integer_field(df: DataFrame, text: Column) -> DataFrame:
    """Keep the rows in which ``text`` is a 32-bit integer."""
    return df.filter(parse_int(text).isNotNull())


def _parse_typed_columns(
    lines: DataFrame,
    schema: StructType,
    code_cols: tuple[str, ...],
    parse_code: CodeReader,
) -> DataFrame:
    columns = {
        column.name: parse_field(field(schema, column.name), column.dataType)
        for column in schema
    }
    columns |= {name: parse_code(field(schema, name)) for name in code_cols}
    return lines.withColumns(columns).drop("line", "fields")


def parse_log_lines(lines: DataFrame, parse_code: CodeReader = parse_int) -> DataFrame:
    """Parse the lines that have seven fields and end in an integer action into typed log rows.

    Headers are always rejected. Non-integer ids become null, and ``line_no`` is renamed to ``log_seq``.
    """
    complete_lines = filter_field_count(lines, len(LOG_RECORD_SCHEMA))
    valid_lines = filter_integer_field(
        complete_lines, field(LOG_RECORD_SCHEMA, "action_type")
    )
    return _parse_typed_columns(
        valid_lines, LOG_RECORD_SCHEMA, ("action_type",), parse_code
    ).withColumnRenamed("line_no", "log_seq")


def parse_profile_lines(
    lines: DataFrame, parse_code: CodeReader = parse_int
) -> DataFrame:
    """Parse the lines that start with an integer id into typed profiles, regardless of field count."""
    return _parse_typed_columns(
        with_fields(lines), USER_INFO_SCHEMA, DEMOGRAPHIC_COLUMNS, parse_code
    ).filter(F.col("user_id").isNotNull())


def parse_csv(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line as a CSV record with the given schema, honouring double quotes.

    Missing, blank and unparsable fields become null and the rest of the record is kept. Extra fields are ignored.
    """
    records = lines.withColumn("fields", F.explode(F.array(csv_fields(F.col("line")))))
    return _parse_typed_columns(records, schema, (), parse_int)


def find_rejected_lines(
    lines: DataFrame, schema: StructType, header: str | None
) -> DataFrame:
    """Return the lines that fail validation against ``schema``, with the first failed check as ``reason``.

    The checks are 'header', 'field_count' and, for log lines, 'action'.
    """
    n_fields = F.size("fields")
    reason = F.when(F.col("line") == F.lit(header), "header").when(
        n_fields != len(schema), "field_count"
    )
    if "action_type" in schema.names:
        reason = reason.when(parse_int(field(schema, "action_type")).isNull(), "action")
    checked = with_fields(lines).select(
        "line_no", reason.alias("reason"), n_fields.alias("n_fields"), "line"
    )
    return checked.filter(F.col("reason").isNotNull())
