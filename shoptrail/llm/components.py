"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.skew import lookup_join
from shoptrail.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the non-null integer edges ``(a, b)`` with its ``component``, the smallest reachable node.

    Each round merges every node into the lowest-ranked of itself and its neighbours. The first round ranks by id, which
    resolves stars and cliques immediately. Later rounds rank by a new hash, so even a long chain shrinks by a constant
    factor. High-degree nodes are pre-aggregated before each shuffle and salted in joins. Every round is materialised.
    """
    rounds = []
    while not rounds or not edges.isEmpty():
        a, b = F.col("a"), F.col("b")
        sort_key = (
            (lambda node: F.xxhash64(F.lit(len(rounds)), node))
            if rounds
            else (lambda node: node)
        )
        min_endpoint = F.when(sort_key(a) < sort_key(b), a).otherwise(b)
        endpoints = edges.select(
            F.explode(F.array(a, b)).alias("node"), min_endpoint.alias("first")
        )
        parents = endpoints.groupBy("node").agg(
            F.min_by("first", sort_key(F.col("first"))).alias("parent")
        )
        rounds.append(materialize(parents, "parents"))
        contracted_df = _replace_with_parents(
            _replace_with_parents(edges, "a", rounds[-1]), "b", rounds[-1]
        ).filter(a != b)
        edges = materialize(
            contracted_df.select(
                F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
            ).distinct(),
            "edges",
        )

    first_round, *later_rounds = rounds
    if not later_rounds:
        return first_round.withColumnRenamed("parent", "component")
    roots = later_rounds.pop()
    for parents in reversed(later_rounds):
        roots = materialize(_replace_with_parents(parents, "parent", roots), "roots")
    component_ids = roots.groupBy("parent").agg(F.min("node")).toDF("node", "parent")
    labelled_df = materialize(
        _replace_with_parents(
            roots, "parent", materialize(component_ids, "root-names")
        ),
        "roots",
    )
    return materialize(
        _replace_with_parents(first_round, "parent", labelled_df).withColumnRenamed(
            "parent", "component"
        ),
        "components",
    )


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    parent_lookup = parents.select(
        F.col("node").alias(column), F.col("parent").alias("_next")
    )
    return (
        lookup_join(df, parent_lookup, [column], "left")
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )
