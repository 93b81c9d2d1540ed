"""Test that oversamplers on the same training set share their nearest-neighbour searches."""

from shoptrail.jobs.repeat_buyers import fit_and_apply
from shoptrail.ml import sampling
from shoptrail.ml.classifiers import ModelSpec
from shoptrail.ml.neighbours import nearest_neighbours
from shoptrail.ml.vectors import to_labelled_points
from shoptrail.schemas import FEATURE_COLUMNS
from tests.helpers import collect_sorted_rows


def test_oversamplers_share_two_searches_and_match_standalone_output(
    spark, tmp_path, monkeypatch
):
    feature_exprs = [
        f"pmod(hash(id, {index}), 9) AS {name}"
        for index, name in enumerate(FEATURE_COLUMNS)
    ]
    train_df = spark.range(90, numPartitions=2).selectExpr(
        "id AS row_id", "INT(id % 3 = 0) AS label", *feature_exprs
    )
    k_values = []

    def nearest_neighbours_spy(points, k, of_label):
        k_values.append(k)
        return nearest_neighbours(points, k, of_label)

    monkeypatch.setattr(sampling, "nearest_neighbours", nearest_neighbours_spy)
    model_specs = {
        name: ModelSpec(name, lambda *_: None) for name in sampling.OVERSAMPLERS
    }
    fit_and_apply(train_df, lambda *_: spark.range(1), str(tmp_path), model_specs)
    assert sorted(k_values) == [sampling.SMOTE_NEIGHBOURS, sampling.BORDER_NEIGHBOURS]

    for name, oversampler in sampling.OVERSAMPLERS.items():
        saved_rows = collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/oversampled/{name}/rows")
        )
        assert len(saved_rows) == 120 and saved_rows == collect_sorted_rows(
            oversampler(to_labelled_points(train_df))
        )
