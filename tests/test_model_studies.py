"""Test the sampler comparison, feature ablation and calibration jobs against independently computed values."""

import numpy as np
import pytest

from shoptrail.cli import main
from shoptrail.jobs import model_studies
from shoptrail.ml.sampling import SAMPLERS
from shoptrail.queries.feature_tables import INPUT_TABLES, materialize_train_features
from shoptrail.queries.features import TRAIN_FEATURES_SQL
from shoptrail.queries.sql_fragments import or_constant_sql
from shoptrail.schemas import FEATURE_COLUMNS
from shoptrail.sources.readers import get_table_path
from tests.helpers import area_under_roc, read_csv_records, run_queries, run_sql

N_TEST_PAIRS = 203


@pytest.fixture(scope="module")
def results(spark, learnable_dir):
    query_names = [
        "sampler_comparison_job",
        "feature_ablation_job",
        "score_calibration_job",
    ]
    futures = run_queries(spark, learnable_dir, query_names)
    return lambda name: futures[name].result().to_pandas()


@pytest.fixture(scope="module")
def sides(learnable_dir):
    """Return the training and holdout splits of the labelled pairs."""
    feature_exprs = ", ".join(
        f"{or_constant_sql(name)} AS {name}" for name in FEATURE_COLUMNS
    )
    query = f"SELECT row_id, user_id, label, {feature_exprs} FROM ({TRAIN_FEATURES_SQL}) WHERE label IN (0, 1)"
    pairs = run_sql(learnable_dir, query).to_pandas()
    return pairs[pairs.user_id % 5 != 0], pairs[pairs.user_id % 5 == 0]


@pytest.mark.parametrize("sampler", SAMPLERS)
def test_sampler_balances_only_training_split_and_reports_auc(results, sides, sampler):
    (train, holdout), predictions = sides, results("sampler_comparison_job").query(
        "sampler == @sampler"
    )
    holdout_scores = predictions[predictions.source == "train"]
    assert (
        sorted(holdout_scores.row_id) == sorted(holdout.row_id)
        and (predictions.source == "test").sum() == N_TEST_PAIRS
    )
    assert set(predictions.n_train) == {
        2 * (train.label == (sampler == "undersample")).sum()
    }
    assert list(predictions.auc.unique()) == [
        pytest.approx(area_under_roc(holdout_scores.label, holdout_scores.score))
    ]
    assert (
        predictions.auc.min() > 0.9
        and (predictions.prob == (predictions.score > 0.5)).all()
    )


def test_training_set_is_reused_only_with_same_settings(spark, learnable_dir, tmp_path):
    args = [
        *(get_table_path(learnable_dir, table) for table in INPUT_TABLES),
        str(tmp_path),
    ]

    def resume_and_list_files(**options):
        model_studies.compare_samplers(
            spark, *args, ["undersample"], resume=True, **options
        )
        return sorted((tmp_path / "undersampled/rows").iterdir())

    main(["compare-samplers", *args, "--samplers", "undersample"])
    assert (
        sorted((tmp_path / "undersampled/rows").iterdir())
        == resume_and_list_files()
        != resume_and_list_files(seed=1)
    )
    assert len(read_csv_records(tmp_path / "predictions/undersample")) == N_TEST_PAIRS
    with pytest.raises(ValueError, match="Unknown sampler"):
        model_studies.compare_samplers(spark, *args, ["adasyn"])


def test_ablation_losses_are_consistent_with_weights(results, sides):
    def balanced_log_loss(pairs, model):
        margin = (2 * pairs.label - 1) * (
            pairs[model.feature].to_numpy() @ model.weight
        )
        return np.logaddexp(0, -margin).groupby(pairs.label).mean().mean()

    report = results("feature_ablation_job")
    baseline = report[report.left_out == "none"]
    assert len(report) == 100
    for ablated_feature, model in report.groupby("left_out"):
        assert sorted(model.feature) == sorted(set(FEATURE_COLUMNS) - {ablated_feature})
        train_loss, holdout_loss = (balanced_log_loss(pairs, model) for pairs in sides)
        expected = [
            train_loss,
            holdout_loss,
            holdout_loss - balanced_log_loss(sides[1], baseline),
        ]
        assert np.allclose(
            model[["train_loss", "holdout_loss", "loss_increase"]], expected
        )
        assert train_loss >= baseline.train_loss.max() * 0.999


def test_ablation_compares_selected_features_and_rejects_unknown_features(
    spark, learnable_dir
):
    features_df = materialize_train_features(spark, learnable_dir)
    report = model_studies.run_feature_ablation(
        features_df, ["one_clicks", "purchase_times", "favourite_times"]
    ).toPandas()
    loss_increases = report.groupby("left_out").loss_increase.max()
    assert (
        abs(loss_increases["favourite_times"]) < 1e-3
        and min(loss_increases[["one_clicks", "purchase_times"]]) > 0.2
    )
    with pytest.raises(ValueError, match="Unknown feature"):
        model_studies.run_feature_ablation(features_df, ["one_clicks", "brand"])


def test_calibrated_probabilities_match_isotonic_fit_on_holdout_labels(results):
    calibrated = results("score_calibration_job")
    label_stats = (
        calibrated[calibrated.source == "train"]
        .groupby("score")
        .label.agg(["sum", "count"])
    )
    cum_pos, cum_count = (
        np.r_[0, label_stats[name].cumsum()] for name in ("sum", "count")
    )
    # Isotonic max-min formula: among intervals containing a score, take max over starts of min over ends of the mean label.
    isotonic_fit = [
        max(
            (
                (cum_pos[i + 1 :] - cum_pos[start])
                / (cum_count[i + 1 :] - cum_count[start])
            ).min()
            for start in range(i + 1)
        )
        for i in range(len(label_stats))
    ]
    assert np.allclose(
        calibrated.chance, np.interp(calibrated.score, label_stats.index, isotonic_fit)
    )
    assert (
        calibrated.source == "test"
    ).sum() == N_TEST_PAIRS and calibrated.chance.nunique() > 2


def test_calibrate_writes_probabilities_for_test_pairs(
    results, learnable_dir, tmp_path
):
    (tmp_path / "chances").mkdir()
    (tmp_path / "chances/part-earlier.csv").write_text(
        "user_id,merchant_id,prob\n1,1,0.5\n"
    )
    main(
        [
            "calibrate",
            *(get_table_path(learnable_dir, table) for table in INPUT_TABLES),
            str(tmp_path),
        ]
    )
    written_probs = sorted(
        float(record["prob"]) for record in read_csv_records(tmp_path / "chances")
    )
    assert written_probs == pytest.approx(
        sorted(results("score_calibration_job").query("source == 'test'").chance)
    )
