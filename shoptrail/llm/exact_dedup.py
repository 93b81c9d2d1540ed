"""Exact deduplication by sorting texts and comparing adjacent rows byte for byte.

Normalised texts are range-partitioned on sampled bounds, and Spark's external sort makes equal texts adjacent. To stay
small, a bound holds only a text's prefix, a checksum that distributes texts with a common prefix, and an id that
distributes duplicates of one text. The checksum is only used for partitioning: equality always compares the full texts.

A heavily duplicated text therefore spans many ranges. Each range reduces it to one representative row, and a second
sort of those few rows merges the partial groups.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.columns import text_or_empty, row_struct, words
from shoptrail.operators.ranges import sample_range_bounds
from shoptrail.operators.skew import lookup_join
from shoptrail.sources.workspace import materialize

Normalizer = Callable[[Column], Column]

PREFIX_BYTES = 16

# Window partition keys for the first and second sort passes.
_WITHIN_RANGE_KEYS = ("range", "at_border")
_CROSS_RANGE_KEYS = ("checksum",)


def unchanged(text: Column) -> Column:
    """Return the text as is, so only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text and normalise whitespace, so matching ignores case and spacing."""
    return F.array_join(words(F.lower(text)), " ")


def find_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalised ``text_sha256`` for each input row.

    Each duplicate group keeps exactly one row, the one with the ``smallest`` or ``largest`` id. Null and empty texts
    form one group. Repeated rows count as duplicates. A row with a null id is kept only if its group has no other id.
    """
    keep_order = _keep_order(keep)
    content = F.col("content")
    partitioned_df = _partition_by_range(
        docs.select("doc_id", normalize(text_or_empty()).alias("content")), content
    )
    flagged_df = _flag_first_occurrences(
        partitioned_df, content, _WITHIN_RANGE_KEYS, keep_order
    ).withColumns(
        {
            "text_sha256": F.sha2(content.cast("binary"), 256),
            # Retain the text only for rows that enter the second sort.
            "content": F.when(F.col("kept") & F.col("at_border"), content),
            "group_size": F.lit(1),
        }
    )
    local_groups = _aggregate_duplicate_groups(
        flagged_df, _WITHIN_RANGE_KEYS
    ).withColumn("part", F.struct(*_WITHIN_RANGE_KEYS, "run"))
    partial_groups = materialize(
        local_groups.drop("head", "place", "run", *_WITHIN_RANGE_KEYS), "sorted-texts"
    )

    boundary_df = _flag_first_occurrences(
        partial_groups.filter(content.isNotNull()),
        content,
        _CROSS_RANGE_KEYS,
        keep_order,
    )
    merged_groups = _aggregate_duplicate_groups(boundary_df, _CROSS_RANGE_KEYS)
    group_lookup = materialize(
        merged_groups.select(
            "part", F.struct("keep_id", "group_size", "kept").alias("whole")
        ),
        "borders",
    )
    return lookup_join(
        partial_groups.drop("content"), group_lookup, ["part"], "left"
    ).select(
        "doc_id",
        F.coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.group_size", "group_size").alias("group_size"),
        (F.col("kept") & F.coalesce("whole.kept", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged, keep: str = "smallest"
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns. The table is shuffled once."""
    keep_order = _keep_order(keep)
    content = normalize(text_or_empty("row.text"))
    partitioned_df = _partition_by_range(
        docs.select("doc_id", row_struct(docs).alias("row")), content
    )
    range_deduped_df = _flag_first_occurrences(
        partitioned_df, content, _WITHIN_RANGE_KEYS, keep_order
    ).filter("kept")
    boundary_df = _flag_first_occurrences(
        range_deduped_df.filter("at_border"), content, _CROSS_RANGE_KEYS, keep_order
    ).filter("kept")
    return (
        range_deduped_df.filter(~F.col("at_border")).union(boundary_df).select("row.*")
    )


def _keep_order(keep: str) -> Column:
    orders = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}
    if keep not in orders:
        raise ValueError(f"keep must be one of {sorted(orders)}, not {keep!r}")
    return orders[keep]("doc_id")


def _partition_by_range(df: DataFrame, content: Column) -> DataFrame:
    """Partition rows by ``range``, flagging ``at_border`` if their text may have duplicates in another range."""
    prefix = F.substring(content.cast("binary"), 1, PREFIX_BYTES)
    keyed_df = df.withColumns({"head": prefix, "checksum": F.xxhash64(content)})
    range_key = F.struct("head", "checksum", "doc_id")
    bounds = sample_range_bounds(keyed_df, range_key)
    bound_indices = F.array(F.col("range") - 1, F.col("range"))
    at_boundary = F.exists(
        bound_indices,
        lambda i: bounds.last_key(i)["checksum"].eqNullSafe(F.col("checksum")),
    )
    bucketed_df = keyed_df.withColumn("range", bounds.range_of(range_key)).withColumn(
        "at_border", at_boundary
    )
    return bounds.deal(bucketed_df, "range")


def _flag_first_occurrences(
    df: DataFrame, content: Column, partition_cols: Sequence[str], keep_order: Column
) -> DataFrame:
    """Sort by the full text, add the row number as ``place`` and flag each text's first occurrence as ``kept``."""
    window = Window.partitionBy(*partition_cols).orderBy(content, keep_order)
    is_first = ~content.eqNullSafe(F.lag(content).over(window))
    return df.withColumns({"place": F.row_number().over(window), "kept": is_first})


def _aggregate_duplicate_groups(
    flagged_df: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Add the kept row's id and the summed ``group_size`` to every row in each ``run`` of equal texts."""
    group_id = F.max(F.when(F.col("kept"), F.col("place"))).over(
        Window.partitionBy(*partition_cols).orderBy("place")
    )
    group_window = Window.partitionBy(*partition_cols, "run")
    return flagged_df.withColumn("run", group_id).withColumns(
        {
            "keep_id": F.max(F.when(F.col("kept"), F.col("doc_id"))).over(group_window),
            "group_size": F.sum("group_size").over(group_window),
        }
    )
