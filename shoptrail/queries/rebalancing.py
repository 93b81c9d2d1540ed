"""Queries for class-balanced training sets and the nearest neighbours used in oversampling."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.jobs.rebalance import save_oversampled, save_undersampled
from shoptrail.ml import sampling
from shoptrail.ml.vectors import to_labelled_points, unpack_features
from shoptrail.operators.correlation import correlation_matrix
from shoptrail.queries.feature_tables import materialize_train_features
from shoptrail.queries.features import TRAIN_FEATURES_SQL
from shoptrail.queries.sql_fragments import feature_vector_sql
from shoptrail.schemas import FEATURE_COLUMNS
from shoptrail.sources.workspace import new_workspace_path


def undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all repeat buyers and sample an equal number of one-time buyers with replacement."""
    return save_undersampled(
        materialize_train_features(spark, data_dir),
        new_workspace_path(spark, "undersampled"),
    )


def _oversample(
    spark: SparkSession, data_dir: str, oversampler: Callable[..., DataFrame]
) -> DataFrame:
    return save_oversampled(
        materialize_train_features(spark, data_dir),
        oversampler,
        new_workspace_path(spark, "oversampled"),
    )


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with SMOTE, interpolating between neighbouring repeat buyers."""
    return _oversample(spark, data_dir, sampling.smote)


def borderline_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with Borderline-SMOTE, synthesizing repeat buyers from samples at the class boundary."""
    return _oversample(spark, data_dir, sampling.borderline_smote)


def svm_smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training set with SVM-SMOTE, synthesizing repeat buyers near a fitted linear decision boundary."""
    return _oversample(spark, data_dir, sampling.svm_smote)


def correlation_matrix_oversampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute label and feature correlations after ``svm_smote``. IDs are excluded, as synthetic samples have none."""
    return correlation_matrix(
        unpack_features(svm_smote(spark, data_dir)), ["label", *FEATURE_COLUMNS]
    )


def _nearest_neighbours_sql(neighbour_labels: str, k: int) -> str:
    return f"""
        WITH points AS (SELECT row_id, label, {feature_vector_sql(FEATURE_COLUMNS)} AS v FROM ({TRAIN_FEATURES_SQL}))
        SELECT a.row_id, b.row_id AS neighbour_id, b.label, list_distance(a.v, b.v) AS distance,
               (row_number() OVER (PARTITION BY a.row_id ORDER BY distance, b.row_id))::INT AS place
        FROM (FROM points WHERE label = 1) a
        LEFT JOIN (FROM points WHERE label IN ({neighbour_labels})) b ON a.row_id <> b.row_id
        QUALIFY place <= {k}
    """


CLASS_BORDER_SQL = f"""
    SELECT row_id, count(label)::INT AS n_neighbours, (count(*) FILTER (label = 0))::INT AS n_majority,
           CASE WHEN n_majority = n_neighbours THEN 'noise' WHEN 2 * n_majority >= n_neighbours THEN 'border'
                ELSE 'safe' END AS kind
    FROM ({_nearest_neighbours_sql("0, 1", 10)}) GROUP BY row_id
"""


def class_border(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each repeat buyer as ``safe``, ``border`` or ``noise`` to help choose an oversampler."""
    return sampling.class_border(
        to_labelled_points(materialize_train_features(spark, data_dir))
    )


APPROX_MINORITY_NEIGHBOURS_SQL = f"""
    SELECT row_id, place, neighbour_id, distance FROM ({_nearest_neighbours_sql("1", 5)}) WHERE neighbour_id IS NOT NULL
"""


def approx_minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repeat buyer's five nearest minority neighbours by exact search, though approximate would suffice."""
    neighbours_df = sampling.minority_neighbours(
        to_labelled_points(materialize_train_features(spark, data_dir))
    )
    return neighbours_df.select(
        "row_id", F.posexplode("neighbours").alias("index", "point")
    ).select(
        "row_id",
        (F.col("index") + 1).alias("place"),
        F.col("point.row_id").alias("neighbour_id"),
        "point.distance",
    )
