"""Column expressions for parsing comma-separated lines. None of them raises on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from shoptrail.codes import UNKNOWN
from shoptrail.schemas import DOUBLE, INT, LONG, STRING

# Anchor with \z because $ would also match before a trailing line separator.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Matches a comma and the following field. Possessive quantifiers prevent a stack overflow on long lines.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|")*+)'


def split_fields(line: Column) -> Column:
    """Split on every comma, without quote handling or trimming, and drop trailing empty fields.

    ``5,3,`` has two fields, ``4,,1`` has three, and a line of only commas has none.
    """
    content = F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)
    return F.when(content == "", F.array()).otherwise(F.split(content, ","))


def csv_fields(line: Column) -> Column:
    """Split on commas outside double quotes, without trimming.

    Quotes are stripped only if a field both starts and ends with one, in which case doubled quotes inside it are
    unescaped. An unclosed quote is treated as a literal character.
    """

    def unquote(field: Column) -> Column:
        is_quoted = (F.length(field) > 1) & field.startswith('"') & field.endswith('"')
        content = F.substring(field, 2, F.length(field) - 2)
        return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN))
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_int(text: Column, data_type: DataType = INT) -> Column:
    """Parse ASCII digits with an optional sign. Return null for any other input or on overflow.

    This is stricter than a cast, which would accept surrounding whitespace.
    """
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as its declared type. Empty and unparsable fields become null."""
    if data_type == STRING:
        return F.nullif(text, F.lit(""))
    if data_type == DOUBLE:
        return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(DOUBLE))
    return parse_int(text, data_type)


def exact_code(text: Column) -> Column:
    """Parse a single-digit code. Other non-empty text, such as ``02``, ``+2`` or ``F``, becomes UNKNOWN."""
    return F.when(text.isin(*"0123456789"), text.cast(INT)).when(text != "", UNKNOWN)


def field_kind(text: Column) -> Column:
    """Classify a field as 'blank', 'integer' (fits in 64 bits), 'decimal' or 'other'."""
    return (
        F.when(text == "", "blank")
        .when(parse_int(text, LONG).isNotNull(), "integer")
        .when(text.rlike(DECIMAL_PATTERN), "decimal")
        .otherwise("other")
    )


def pair_key(first_id: Column, second_id: Column, sep: str = ":") -> Column:
    """Concatenate two ids into a composite key. With an empty separator, (1, 23) and (12, 3) collide."""
    return F.concat(first_id.cast(STRING), F.lit(sep), second_id.cast(STRING))
