"""Column expressions shared by the corpus operators."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.batches import configure_arrow_batch_size

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct to avoid name collisions with an operator's internal columns."""
    return F.struct(df["*"])


def prepare_udf_text(docs: DataFrame) -> Column:
    """Return ``text`` as valid, non-null UTF-8 for Python UDFs, and configure the session for small Arrow batches."""
    configure_arrow_batch_size(docs.sparkSession)
    return F.make_valid_utf8(text_or_empty()).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select the UDF input columns: ``doc_id`` cast to long, and ``text`` from ``prepare_udf_text``."""
    return docs.select(F.col("doc_id").cast("long"), prepare_udf_text(docs))
