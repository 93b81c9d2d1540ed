"""Resampling to correct the class imbalance between repeat buyers (minority) and one-time buyers (majority).

The oversamplers follow SMOTE (Chawla et al., 2002), Borderline-SMOTE (Han, Wang and Mao, 2005) and SVM-SMOTE
(Nguyen, Cooper and Kamei, 2011). They take the output of ``to_labelled_points`` and read it several times, so
pass a materialized table. Every draw is a hash of the seed and the draw number, so the same seed and rows give
the same result regardless of storage layout or task retries.
"""

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.codes import ONE_TIME_BUYER, REPEAT_BUYER
from shoptrail.concurrency import run_concurrently
from shoptrail.functions.numbers import random_fraction, random_index
from shoptrail.ml.linear import fit_svm
from shoptrail.ml.neighbours import nearest_neighbours
from shoptrail.operators.filters import filter_labelled, split_by_label
from shoptrail.operators.joins import attach_columns
from shoptrail.operators.ordering import number_rows
from shoptrail.operators.reshape import union_all

SEED = 17
# A synthetic sample lies on the line through its base sample and one of this many nearest minority neighbours.
SMOTE_NEIGHBOURS = 5
# Number of nearest neighbours, of either class, used to decide whether a repeat buyer is borderline.
BORDER_NEIGHBOURS = 10

_MAX_BROADCAST_POOL = 20_000


def class_sizes(df: DataFrame) -> tuple[int, int]:
    """Return the counts of repeat buyers and one-time buyers."""
    return tuple(
        df.agg(
            *(
                F.count_if(F.col("label") == label)
                for label in (REPEAT_BUYER, ONE_TIME_BUYER)
            )
        ).first()
    )


def _sample_with_replacement(
    numbered: DataFrame, start: int, size: int, n: int, seed: int
) -> DataFrame:
    """Sample ``n`` rows, indexed by ``draw``, with replacement from the ``size`` rows numbered from ``start``."""
    pool = numbered.filter(F.col("number").between(start, start + size - 1))
    row_number = random_index(F.col("draw"), max(size, 1), seed, "row") + (start - 1)
    draws = (
        numbered.sparkSession.range(1, n + 1)
        .toDF("draw")
        .withColumn("number", row_number)
    )
    # Broadcast a small pool, where every row would be a hot key. Draws are evenly distributed over a large one.
    return draws.join(
        F.broadcast(pool) if size <= _MAX_BROADCAST_POOL else pool, "number"
    )


def undersample(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Return all repeat buyers and an equal number of one-time buyers, sampled uniformly with replacement.

    ``draw`` starts at 1 within each label. The result is empty if either label is missing.
    """
    n_minority, n_majority = class_sizes(features)
    minority, majority = split_by_label(
        number_rows(filter_labelled(features), [F.desc("label"), "row_id"], "number")
    )
    sampled = _sample_with_replacement(
        majority, n_minority + 1, n_majority, n_minority, seed
    )
    balanced = union_all(minority.withColumn("draw", F.col("number")), sampled)
    other_cols = [name for name in features.columns if name != "label"]
    return balanced.filter(F.lit(n_majority > 0)).select("label", "draw", *other_cols)


def minority_neighbours(points: DataFrame, k: int = SMOTE_NEIGHBOURS) -> DataFrame:
    """Return each repeat buyer with the ``k`` nearest other repeat buyers as ``neighbours``."""
    minority, _ = split_by_label(points)
    return nearest_neighbours(minority, k, of_label=REPEAT_BUYER)


def class_border(points: DataFrame, m: int = BORDER_NEIGHBOURS) -> DataFrame:
    """Classify repeat buyers by how many of their ``m`` nearest neighbours are one-time buyers.

    ``kind`` is 'noise' if all are, 'border' if at least half are, and 'safe' otherwise.
    """
    neighbour_counts = nearest_neighbours(points, m, of_label=REPEAT_BUYER).select(
        "row_id",
        F.size("neighbours").alias("n_neighbours"),
        F.size(F.array_remove("neighbours.label", REPEAT_BUYER)).alias("n_majority"),
    )
    n_neighbours = F.col("n_neighbours")
    n_majority = F.col("n_majority")
    kind = F.when(n_majority == n_neighbours, "noise").when(
        2 * n_majority >= n_neighbours, "border"
    )
    return neighbour_counts.withColumn("kind", kind.otherwise("safe"))


class NeighbourSearchCache:
    """Thread-safe cache of the neighbour searches on one table, so that each runs once across oversamplers."""

    def __init__(self, points: DataFrame):
        self._points = points
        self._found = {}
        self._locks = {}

    def result(
        self, search: Callable[[DataFrame, int], DataFrame], k: int
    ) -> DataFrame:
        """Return ``search(points, k)``, memoized. Locks are per key, so different searches do not block each other."""
        with self._locks.setdefault((search, k), threading.Lock()):
            if (search, k) not in self._found:
                self._found[search, k] = search(self._points, k)
            return self._found[search, k]


def _n_synthetic_samples(n_minority: int, n_majority: int) -> int:
    """Return the number of minority samples to generate. Interpolation requires at least two real ones."""
    return max(n_majority - n_minority, 0) if n_minority >= 2 else 0


def _original_samples(points: DataFrame) -> DataFrame:
    return points.select(
        F.lit(False).alias("is_synthetic"),
        F.col("row_id").alias("row_no"),
        "label",
        "features",
        F.lit(None).cast("long").alias("base_id"),
        F.lit(None).cast("long").alias("neighbour_id"),
        F.lit(None).cast("double").alias("step"),
    )


def _generate_synthetic_samples(
    minority: DataFrame, eligible: Column, outwards: Column, n: int, seed: int
) -> DataFrame:
    """Generate ``n`` samples, each randomly interpolated between a random eligible base and one of its neighbours.

    ``outwards`` bases extrapolate away from the neighbour instead. If no base is eligible, interpolate from all bases.
    """
    flagged = minority.withColumns(
        {"eligible": eligible, "outwards": eligible & outwards}
    )
    bases = number_rows(flagged, [F.desc("eligible"), "row_id"], "number")
    n_eligible, n_total = bases.agg(F.count_if("eligible"), F.count("*")).first()

    sampled = _sample_with_replacement(bases, 1, n_eligible or n_total, n, seed)
    draw = F.col("draw")
    fraction = random_fraction(draw, seed, "step")
    neighbour = F.element_at(
        "neighbours",
        random_index(draw, F.size("neighbours"), seed, "neighbour").cast("int"),
    )
    step = F.when(F.col("outwards"), 0 - fraction).otherwise(fraction)
    return sampled.withColumns({"neighbour": neighbour, "step": step}).select(
        F.lit(True).alias("is_synthetic"),
        draw.alias("row_no"),
        "label",
        F.zip_with(
            "features", "neighbour.features", lambda a, b: a + F.col("step") * (b - a)
        ).alias("features"),
        F.col("row_id").alias("base_id"),
        F.col("neighbour.row_id").alias("neighbour_id"),
        "step",
    )


def smote(
    points: DataFrame,
    k: int = SMOTE_NEIGHBOURS,
    seed: int = SEED,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Balance the classes by adding synthetic repeat buyers interpolated between neighbouring real ones.

    ``row_no`` is an original sample's row id or a synthetic sample's draw number. Synthetic samples record their
    lineage in ``base_id``, ``neighbour_id`` and ``step``. Oversamplers of the same points can share ``searches``.
    """
    n = _n_synthetic_samples(*class_sizes(points))
    if n == 0:
        return _original_samples(points)
    minority = (searches or NeighbourSearchCache(points)).result(minority_neighbours, k)
    synthetic = _generate_synthetic_samples(
        minority, F.lit(True), F.lit(False), n, seed
    )
    return union_all(_original_samples(points), synthetic)


def _minority_with_kinds(
    points: DataFrame, k: int, m: int, searches: NeighbourSearchCache | None
) -> DataFrame:
    cached_search = (searches or NeighbourSearchCache(points)).result
    jobs = [
        lambda: cached_search(minority_neighbours, k),
        lambda: cached_search(class_border, m).select("row_id", "kind"),
    ]
    return attach_columns(*run_concurrently(points.sparkSession, jobs))


def borderline_smote(
    points: DataFrame,
    k: int = SMOTE_NEIGHBOURS,
    m: int = BORDER_NEIGHBOURS,
    seed: int = SEED,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Apply ``smote`` using only borderline repeat buyers as bases, since these tend to be misclassified."""
    n = _n_synthetic_samples(*class_sizes(points))
    if n == 0:
        return _original_samples(points)
    minority = _minority_with_kinds(points, k, m, searches)
    synthetic = _generate_synthetic_samples(
        minority, F.col("kind") == "border", F.lit(False), n, seed
    )
    return union_all(_original_samples(points), synthetic)


def svm_smote(
    points: DataFrame,
    k: int = SMOTE_NEIGHBOURS,
    m: int = BORDER_NEIGHBOURS,
    seed: int = SEED,
    searches: NeighbourSearchCache | None = None,
) -> DataFrame:
    """Apply ``smote`` using the minority support vectors of a class-balanced linear SVM as bases, excluding noise.

    Borderline bases interpolate towards their neighbour; safe ones extrapolate away from it to expand the class
    region. Original samples include their decision function value as ``margin``.
    """
    sizes = class_sizes(points)
    if 0 in sizes:
        return _original_samples(points).withColumn(
            "margin", F.lit(None).cast("double")
        )

    def fit_margin() -> Column:
        return (
            fit_svm(points, intercept=True)
            .in_single_precision()
            .margin(F.col("features"))
        )

    n = _n_synthetic_samples(*sizes)
    if n == 0:
        return _original_samples(points).withColumn("margin", fit_margin())
    jobs = [fit_margin, lambda: _minority_with_kinds(points, k, m, searches)]
    margin, minority = run_concurrently(points.sparkSession, jobs)
    synthetic = _generate_synthetic_samples(
        minority,
        (margin <= 1) & (F.col("kind") != "noise"),
        F.col("kind") == "safe",
        n,
        seed,
    )
    return union_all(_original_samples(points).withColumn("margin", margin), synthetic)


OVERSAMPLERS = {
    "smote": smote,
    "borderline_smote": borderline_smote,
    "svm_smote": svm_smote,
}
SAMPLERS = ("undersample", *OVERSAMPLERS)
