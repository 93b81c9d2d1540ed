"""Candidate blocking for near-duplicate detection. A tile is a size-bounded set of documents compared by one task.

Tile assignments are rows of ``tile``, ``doc_id`` and the document's current connected ``component``. Buckets can be
arbitrarily large, so they are only counted and joined, using partial aggregation and salting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.skew import lookup_join
from shoptrail.sources.workspace import materialize

# Target number of documents per block, for anchor blocks and pairwise block comparisons respectively.
FAMILY_BLOCK = 128
PAIRING_BLOCK = 384
# When sizing blocks, a document gains one unit of weight per this many shingles, which bounds memory per tile.
SHINGLES_PER_WEIGHT = 4096

# Floating-point tolerance so that pairs exactly at the threshold are not filtered out.
_SLACK = 1e-9


def neighbourhoods(entries: DataFrame) -> DataFrame:
    """Group documents that share buckets by ``hub``, given rows of ``doc_id``, ``n_shingles`` and ``bucket``.

    A bucket's hub is the member with the largest total size of shared buckets, typically the original text of a group
    of near duplicates. Buckets with the same hub mostly contain the same documents, so they are merged.
    """
    bucket_sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    shared = materialize(bucket_sizes.filter(F.col("size") > 1), "shared-buckets")
    weight = (F.floor(F.col("n_shingles") / SHINGLES_PER_WEIGHT) + 1).alias("weight")
    members = materialize(
        lookup_join(entries.select("doc_id", weight, "bucket"), shared, ["bucket"]),
        "bucket-members",
    )

    centrality = F.sum("size").over(Window.partitionBy("doc_id")).alias("centrality")
    scored = members.select(
        "bucket", F.struct(centrality, F.col("doc_id").alias("hub")).alias("best")
    )
    hubs = materialize(
        scored.groupBy("bucket")
        .agg(F.max("best").alias("best"))
        .select("bucket", "best.*"),
        "hubs",
    )
    merged = (
        lookup_join(members, hubs, ["bucket"])
        .select("hub", "centrality", "doc_id", "weight")
        .distinct()
    )
    return materialize(merged, "neighbourhoods")


def family_seats(neighbours: DataFrame) -> DataFrame:
    """Assign each document to one block of its ``anchor`` (most central hub), replicating anchors to all their blocks."""
    anchor = F.max(F.struct("centrality", "hub"))["hub"].alias("anchor")
    doc_anchors = neighbours.groupBy("doc_id").agg(
        anchor, F.max("weight").alias("weight")
    )
    members = materialize(
        doc_anchors.filter(F.col("anchor") != F.col("doc_id")), "followers"
    )

    n_blocks = F.ceil(F.sum("weight") / FAMILY_BLOCK).alias("n_blocks")
    block_counts = materialize(members.groupBy("anchor").agg(n_blocks), "families")
    member_rows = lookup_join(members, block_counts, ["anchor"]).select(
        "anchor", "doc_id", _block_id(F.col("n_blocks"))
    )
    anchor_rows = block_counts.select(
        "anchor", "anchor", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    assignments = member_rows.union(anchor_rows).toDF("anchor", "doc_id", "block")
    return assignments.select(
        F.xxhash64("anchor", "block").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("component"),
    )


def unsettled(neighbours: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that span multiple connected components.

    Each row includes the neighbourhood's largest component (``major``) and the number of blocks needed for that
    component (``n_major``) and for all the others combined (``n_minor``).
    """
    joined = lookup_join(
        neighbours, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    labelled = materialize(
        joined.withColumn("component", F.coalesce("component", "doc_id")),
        "labelled-neighbours",
    )
    component_weights = labelled.groupBy("hub", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("hub").agg(
        F.max(F.struct("weight", "component"))["component"].alias("major"),
        F.ceil(F.max("weight") / PAIRING_BLOCK).alias("n_major"),
        F.ceil((F.sum("weight") - F.max("weight")) / PAIRING_BLOCK).alias("n_minor"),
    )
    multi_component_hubs = materialize(
        block_counts.filter(F.col("n_minor") > 0), "mixed-neighbourhoods"
    )
    return materialize(
        lookup_join(labelled, multi_component_hubs, ["hub"]), "unsettled"
    )


def assign_tiles(members: DataFrame) -> DataFrame:
    """Assign ``unsettled`` members to tiles so that every cross-component pair in a neighbourhood shares a tile.

    Each minor block is paired with every other block. Major blocks do not need to be compared with each other.
    """
    n_minor, n_major, block, other_block = (
        F.col(name) for name in ("n_minor", "n_major", "block", "other")
    )
    in_major = F.col("component") == F.col("major")
    max_other_block = F.when(in_major, n_minor).otherwise(n_minor + n_major) - 1
    blocked = members.withColumn(
        "block",
        F.when(in_major, n_minor + _block_id(n_major)).otherwise(_block_id(n_minor)),
    )
    assignments = blocked.withColumn(
        "other", F.explode(F.array_remove(F.sequence(F.lit(0), max_other_block), block))
    )
    tile = F.xxhash64(
        "hub", F.least(block, other_block), F.greatest(block, other_block)
    )
    return assignments.select(tile.alias("tile"), "doc_id", "component")


def rarest_shingles(shingles: DataFrame, threshold: float) -> DataFrame:
    """Filter entries (one ``bucket`` per shingle) to those that could be a matching pair's rarest shared shingle.

    Applies the prefix and positional filters for exact similarity joins (Xiao et al., 2008). A pair's overlap is at
    most ``left``, the number of shingles from its rarest shared one onward. This bound must meet the threshold against
    the bucket's smallest set. Texts that share a passage but have too much unique content to match retain no entries
    for that passage.
    """
    counts = shingles.groupBy("bucket").agg(F.count("*").alias("uses"))
    shared = lookup_join(
        shingles,
        materialize(counts.filter(F.col("uses") > 1), "shared-shingles"),
        ["bucket"],
    )
    n_remaining = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("uses"), "bucket")
    )
    min_jaccard = threshold - _SLACK
    size = F.col("n_shingles")
    prefixes = materialize(
        shared.withColumn("left", n_remaining).filter(
            F.col("left") >= min_jaccard * size
        ),
        "prefixes",
    )

    min_sizes = materialize(
        prefixes.groupBy("bucket").agg(F.min(size).alias("smallest")), "smallest-sets"
    )
    can_meet_threshold = F.col("left") * (1 + min_jaccard) >= min_jaccard * (
        size + F.col("smallest")
    )
    return materialize(
        lookup_join(prefixes, min_sizes, ["bucket"]).filter(can_meet_threshold),
        "rarest-shingles",
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_blocks)
