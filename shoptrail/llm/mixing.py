"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order and can be repeated for up to ``max_epochs`` epochs. A document
copy's virtual finish time is its source's cumulative word count, including that copy, divided by the source's weight.
All copies are range-sorted by finish time and truncated at the budget. Every prefix of the mix therefore preserves the
source proportions, and an exhausted source's share is redistributed to the others.

A long document at the cutoff would leave its source well below target. In the epoch where a source reaches its target,
long documents are therefore moved to the front or back so that the cutoff falls among short ones. Documents are never
split, and none is repeated until its source has completed the current epoch.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.numbers import sum_or_zero
from shoptrail.llm.columns import text_or_empty, row_struct, word_count
from shoptrail.operators.ranges import with_exclusive_prefix_sum
from shoptrail.operators.skew import ROWS_PER_PIECE, lookup_join, salted_join
from shoptrail.sources.workspace import materialize

# A document is considered long if it exceeds this fraction of its source's target.
LONG_DOC_FRACTION = 0.001


@dataclass(frozen=True)
class Mix:
    """A mixing plan. ``queue`` has one ``entry`` per input row, and ``schedule`` has one row per selected copy."""

    queue: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and its selected words and ``copies``."""
        copy_counts = self.schedule.groupBy("entry").agg(F.count("*").alias("copies"))
        with_counts = self.queue.join(copy_counts, "entry", "left").fillna(
            {"copies": 0}
        )
        selected_words = (F.col("copies") * F.col("size")).alias("taken")
        return with_counts.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            selected_words,
            "copies",
            "flow.source",
        )

    def rows(self, docs: DataFrame, position: str | None = None) -> DataFrame:
        """Return the rows of the planned table, once per scheduled copy and in no particular order.

        ``position`` names a column to add or replace with the copy's word offset in the mix, usable as a sort key.
        Rows with the same id, source and text are treated as duplicates, and an arbitrary one is used for all copies.
        """
        rows = docs.select(
            _document_key().alias("document"), row_struct(docs).alias("row")
        ).dropDuplicates(["document"])
        row = (
            F.col("row").withField(position, F.col("position"))
            if position
            else F.col("row")
        )
        return self._scheduled(rows).select(row.alias("row")).select("row.*")

    def _scheduled(self, rows: DataFrame) -> DataFrame:
        """Join the schedule to its rows. Salting shuffles the texts a second time, so use it only for skewed keys."""
        key_counts = self.queue.groupBy("document").count()
        (max_key_count,) = key_counts.agg(F.max("count")).first()
        if (max_key_count or 0) <= ROWS_PER_PIECE:
            return rows.join(self.schedule, "document")
        return salted_join(
            materialize(self.schedule, "schedule"),
            rows,
            ["document"],
            rows_per_piece=ROWS_PER_PIECE,
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> Mix:
    """Plan a mix of whole documents totalling at most ``budget`` words (default: the word count of ``docs``).

    ``docs`` requires a ``source`` column, and ``weights`` requires ``source`` and ``weight``. Null is a valid source.
    Sources without a positive, finite weight and documents without words are excluded. Duplicate rows and rows with a
    null id are queued as separate documents. Ties in finish time are broken by source. The result is deterministic for
    the same rows and seed.
    """
    if max_epochs < 1:
        raise ValueError("max_epochs must be at least 1")
    doc_sizes = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("entry"),
            "doc_id",
            _document_key().alias("document"),
            _source_key().alias("flow"),
            word_count(text_or_empty()).alias("size"),
        ).withColumn("draw", F.xxhash64(F.lit(seed), "document")),
        "document-sizes",
    )
    n_rows, total_words = doc_sizes.agg(F.count("*"), sum_or_zero("size")).first()
    budget = total_words if budget is None else budget

    sources = _compute_source_targets(doc_sizes, weights, budget, max_epochs)
    offsets = with_exclusive_prefix_sum(
        doc_sizes, ["flow", "draw", "document", "entry"], "size", "words_before", n_rows
    )
    queue = _with_final_epoch_order(
        lookup_join(materialize(offsets, "source-queues"), sources, ["flow"]), n_rows
    )

    is_final_epoch = F.col("epoch") == F.floor(F.try_divide("target", "source_size"))
    offset = F.when(is_final_epoch, F.col("closing_words_before")).otherwise(
        F.col("words_before")
    ) - F.col("source_start")
    cumulative_words = F.col("epoch") * F.col("source_size") + offset + F.col("size")
    copies = (
        queue.filter((F.col("size") > 0) & (F.col("weight") > 0))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .select(
            "entry",
            "document",
            "size",
            "source_start",
            (cumulative_words / F.col("weight")).alias("finish"),
        )
    )
    ordered = with_exclusive_prefix_sum(
        copies, ["finish", "source_start"], "size", "position", n_rows * max_epochs
    )
    schedule = ordered.filter(F.col("position") + F.col("size") <= budget)
    return Mix(queue, schedule.select("entry", "document", "position"))


def cycling_weights(docs: DataFrame, period: int = 3) -> DataFrame:
    """Assign weights 1, 2, ... ``period``, 1, 2, ... to the sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct(), "sources")
    keyed = sources.withColumns({"is_null": F.isnull("source"), "one": F.lit(1)})
    ranked = with_exclusive_prefix_sum(keyed, ["is_null", "source"], "one", "rank")
    return ranked.select("source", (F.col("rank") % period + 1).alias("weight"))


def _document_key() -> Column:
    """Build a join key that distinguishes different documents with the same id or a null id."""
    return F.concat_ws(
        ":", "doc_id", F.hex(F.xxhash64(F.isnull("source"), "source", "text"))
    )


def _source_key() -> Column:
    """Build a null-safe join key from ``source``."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _with_final_epoch_order(queue: DataFrame, n_rows: int) -> DataFrame:
    """Add ``closing_words_before``, a document's word offset for the epoch in which its source reaches its target.

    Long documents that lie at least half within the target sort first, longest first. Other long documents sort last,
    shortest first.
    """
    size, target = F.col("size"), F.col("target")
    midpoint = F.col("words_before") - F.col("source_start") + size / 2
    fits_target = F.greatest(midpoint, size) <= F.try_mod(target, F.col("source_size"))
    keyed = queue.withColumn(
        "delay",
        F.when(size <= target * LONG_DOC_FRACTION, 0)
        .when(fits_target, -size)
        .otherwise(size),
    )
    sort_cols = ["source_start", "delay", "words_before", "entry"]
    return materialize(
        with_exclusive_prefix_sum(
            keyed, sort_cols, "size", "closing_words_before", n_rows
        ),
        "closing-queues",
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Compute each source's size, weight, target word count and starting word offset."""
    source_weights = weights.groupBy(_source_key().alias("flow")).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sizes = doc_sizes.groupBy("flow").agg(F.sum("size").alias("source_size"))
    weight = F.col("weight")
    is_valid = (weight > 0) & (weight < math.inf)
    weighted = sizes.join(source_weights, "flow", "left").withColumn(
        "weight", F.when(is_valid, weight).otherwise(0.0)
    )
    sources = materialize(weighted, "source-sizes")

    max_words = F.col("source_size") * max_epochs
    target = F.least(
        max_words, F.col("weight") * _words_per_weight(sources, max_words, budget)
    )
    with_offsets = with_exclusive_prefix_sum(
        sources, ["flow"], "source_size", "source_start"
    )
    return materialize(with_offsets.withColumn("target", target), "source-targets")


def _words_per_weight(sources: DataFrame, max_words: Column, budget: int) -> float:
    """Compute the words allocated per unit weight by water-filling, redistributing exhausted sources' shortfall."""
    allocation = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * allocation
        capped_words, active_weight = sources.agg(
            sum_or_zero(F.when(is_capped, max_words)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not active_weight or (budget - capped_words) / active_weight <= allocation:
            return allocation
        allocation = (budget - capped_words) / active_weight
