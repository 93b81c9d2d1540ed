"""Test the prediction jobs with full-size models on synthetic data with a learnable repeat-buyer signal."""

import shutil

import numpy as np
import pytest

from shoptrail.cli import main
from shoptrail.jobs.repeat_buyers import compare_models, predict_repeat_buyers
from shoptrail.ml.classifiers import MODELS, ModelSpec, get_model_specs, linear_svm
from shoptrail.queries.feature_tables import INPUT_TABLES, materialize_train_features
from shoptrail.queries.features import (
    ASSEMBLE_FEATURES_SQL,
    PAIR_FEATURES_CONSTANT_FILL_SQL,
)
from shoptrail.schemas import MODEL_FEATURE_COLUMNS
from shoptrail.sources.readers import get_table_path
from tests import marketplaces
from tests.helpers import (
    area_under_roc,
    read_output_lines,
    rank_correlation,
    read_csv_records,
    collect_sorted_rows,
    run_queries,
    run_sql,
    write_tables,
)

SINGLE_MODEL_QUERIES = [f"repeat_buyers_{name}" for name in MODELS]
WEIGHT_QUERIES = ["logistic_weights", "svm_weights"]
REPORT_QUERIES = [
    "forest_feature_importance",
    *WEIGHT_QUERIES,
    "merchant_target_lists",
    "stream_score_pairs",
]
ALL_QUERIES = [
    "predict_repeat_buyers",
    "holdout_model_scores",
    *SINGLE_MODEL_QUERIES,
    *REPORT_QUERIES,
]
QUICK_MODEL = {"svm": MODELS["svm"]}


@pytest.fixture(scope="module")
def results(spark, learnable_dir):
    futures = run_queries(spark, learnable_dir, ALL_QUERIES)
    return lambda name: futures[name].result().to_pandas()


@pytest.mark.parametrize("model", MODELS)
def test_model_scores_all_test_pairs_and_identifies_repeat_buyers(
    results, learnable_dir, model
):
    predictions = results("predict_repeat_buyers").query("model == @model")
    test_pairs = run_sql(
        learnable_dir, f"FROM ({ASSEMBLE_FEATURES_SQL}) WHERE source = 'test'"
    ).to_pandas()
    assert sorted(predictions.row_id) == sorted(test_pairs.row_id)
    assert (
        predictions.prob == (predictions.score > (0 if model == "svm" else 0.5))
    ).all()
    assert model == "svm" or predictions.score.between(0, 1).all()

    scored_pairs = predictions.merge(test_pairs, on="row_id")
    assert (
        scored_pairs.groupby(scored_pairs.features.map(tuple)).score.nunique().max()
        == 1
    )
    non_null_predictions = predictions.dropna()
    assert (
        area_under_roc(
            non_null_predictions.user_id.map(marketplaces.buys_again),
            non_null_predictions.score,
        )
        > 0.9
    )


@pytest.mark.parametrize("model", MODELS)
def test_single_model_query_uses_named_model_and_correlates_with_reference_ranking(
    results, learnable_dir, model
):
    scores = results(f"repeat_buyers_{model}").sort_values("row_id").score.to_numpy()
    scores_by_model = results("predict_repeat_buyers").pivot(
        index="row_id", columns="model", values="score"
    )
    assert [
        name for name in MODELS if np.allclose(scores_by_model[name], scores, atol=1e-3)
    ] == [model]

    pairs = run_sql(
        learnable_dir, f"FROM ({ASSEMBLE_FEATURES_SQL}) ORDER BY row_id"
    ).to_pandas()
    train = pairs[pairs.label.isin([0, 1])]
    test_features = np.stack(pairs.features[pairs.source == "test"])
    if model in ("logistic", "svm"):
        optimal_weights = (
            results("logistic_weights")
            .set_index("feature")
            .weight[list(MODEL_FEATURE_COLUMNS)]
        )
        assert rank_correlation(scores, test_features @ optimal_weights) >= 0.75
    else:
        centred_aucs = (
            np.array(
                [
                    area_under_roc(train.label, column)
                    for column in np.stack(train.features).T
                ]
            )
            - 0.5
        )
        best_feature = np.abs(centred_aucs).argmax()
        assert (
            rank_correlation(
                scores,
                np.sign(centred_aucs[best_feature]) * test_features[:, best_feature],
            )
            >= 0.4
        )


@pytest.mark.parametrize("model", MODELS)
def test_holdout_scores_include_exact_auc(results, learnable_dir, model):
    scores = results("holdout_model_scores").query("model == @model")
    holdout = run_sql(
        learnable_dir,
        "SELECT row_id, label FROM train_pairs WHERE user_id % 5 = 0 AND label IN (0, 1)",
    )
    assert sorted(zip(scores.row_id, scores.label)) == collect_sorted_rows(holdout)
    assert list(scores.auc.unique()) == [
        pytest.approx(area_under_roc(scores.label, scores.score))
    ]
    assert scores.auc.min() > 0.9


def test_holdout_labels_do_not_leak_into_scores_and_metrics_are_written(
    spark, learnable_dir, tmp_path
):
    features_df = materialize_train_features(spark, learnable_dir)
    flipped_labels_df = features_df.selectExpr(
        "* EXCEPT (label)", "IF(user_id % 5 = 0, 1 - label, label) AS label"
    )
    flipped, baseline = (
        compare_models(df, str(tmp_path), QUICK_MODEL).toPandas()
        for df in (flipped_labels_df, features_df)
    )
    assert list(flipped.sort_values("row_id").score) == pytest.approx(
        list(baseline.sort_values("row_id").score)
    )

    (metrics,) = read_csv_records(tmp_path / "metrics")
    assert float(metrics["precision"]) == pytest.approx(
        baseline.label[baseline.prob == 1].mean()
    )
    assert float(metrics["recall"]) == pytest.approx(
        baseline.prob[baseline.label == 1].mean()
    )


def get_input_paths(data_dir):
    return [get_table_path(str(data_dir), table) for table in INPUT_TABLES]


def test_interrupted_run_resumes_without_inputs(spark, learnable_dir, tmp_path):
    input_paths = get_input_paths(shutil.copytree(learnable_dir, tmp_path / "inputs"))
    predictions = predict_repeat_buyers(
        spark, *input_paths, str(tmp_path), QUICK_MODEL
    ).toPandas()
    (tmp_path / "inputs").rename(tmp_path / "archive")
    output_lines = sorted(read_output_lines(tmp_path / "predictions/svm"))
    sample_files = sorted((tmp_path / "undersampled/rows").iterdir())
    assert (
        len(read_csv_records(tmp_path / "predictions/svm")) == len(predictions)
        and output_lines[-1] == "user_id,merchant_id,prob"
    )
    class_sizes = {
        (row["stage"], row["label"]): int(row["n"])
        for row in read_csv_records(tmp_path / "undersampled/class_sizes")
    }
    assert class_sizes == {
        ("before", "0"): 451,
        ("before", "1"): 151,
        ("after", "0"): 151,
        ("after", "1"): 151,
    }

    main(["predict", *input_paths, str(tmp_path), "--models", "svm", "--resume"])
    assert sorted((tmp_path / "undersampled/rows").iterdir()) == sample_files
    assert sorted(read_output_lines(tmp_path / "predictions/svm")) == output_lines

    (tmp_path / "undersampled/rows/_SUCCESS").unlink()
    main(["predict", *input_paths, str(tmp_path), "--models", "svm", "--resume"])
    assert sorted((tmp_path / "undersampled/rows").iterdir()) != sample_files
    assert sorted(read_output_lines(tmp_path / "predictions/svm")) == output_lines


def test_resume_does_not_return_stale_rows_from_another_run(
    spark, learnable_dir, tmp_path, monkeypatch
):
    def predict_and_count(data_dir, resume):
        return predict_repeat_buyers(
            spark,
            *get_input_paths(data_dir),
            str(tmp_path / "out"),
            QUICK_MODEL,
            resume,
        ).count()

    def write_inputs(n_test_pairs):
        tables = marketplaces.generate_learnable_tables()
        return write_tables(
            tmp_path, tables | {"test_pairs": tables["test_pairs"][:n_test_pairs]}
        )

    def raise_interrupted(*_):
        raise InterruptedError

    assert predict_and_count(learnable_dir, resume=False) == 203
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("shoptrail.jobs.features.save_features", raise_interrupted)
        predict_and_count(write_inputs(50), resume=False)
    assert predict_and_count(tmp_path, resume=True) == 50
    assert predict_and_count(write_inputs(20), resume=True) == 20


def test_resume_reuses_completed_output_of_selected_oversampler(
    spark, learnable_dir, tmp_path
):
    model_specs = {
        "svm": ModelSpec(
            "smote", linear_svm, ("one_clicks", "purchase_times", "favourite_times")
        )
    }
    initial_df = predict_repeat_buyers(
        spark, *get_input_paths(learnable_dir), str(tmp_path), model_specs
    ).drop("score")
    sample_files = sorted((tmp_path / "oversampled/smote/rows").iterdir())
    resumed_df = predict_repeat_buyers(
        spark, *get_input_paths(learnable_dir), str(tmp_path), model_specs, resume=True
    )
    assert sorted((tmp_path / "oversampled/smote/rows").iterdir()) == sample_files
    assert collect_sorted_rows(resumed_df.drop("score")) == collect_sorted_rows(
        initial_df
    )


def test_model_specs_apply_overrides_and_reject_invalid_options():
    model_specs = get_model_specs(
        ["forest", "boosted_trees"], ["favourite_times"], oversampler="smote"
    )
    assert [(spec.sampler, spec.columns) for spec in model_specs.values()] == [
        ("undersample", ("favourite_times",)),
        ("smote", ("favourite_times",)),
    ]
    for invalid_kwargs in (
        {"oversampler": "svmsmote"},
        {"columns": ["favorite_times"]},
        {"columns": []},
        {"names": ["tree"]},
    ):
        with pytest.raises(ValueError, match="choose from"):
            get_model_specs(**invalid_kwargs)
    with pytest.raises(ValueError, match="Unknown sampler"):
        ModelSpec("oversample", linear_svm)


def test_forest_feature_importance_ranks_purchases_and_clicks_highest(results):
    importance = results("forest_feature_importance").sort_values("place")
    assert sorted(importance.feature) == sorted(
        MODEL_FEATURE_COLUMNS
    ) and importance.importance.sum() == pytest.approx(1)
    assert set(importance.feature[:2]) == {"purchase_times", "one_clicks"}


@pytest.mark.parametrize("name", WEIGHT_QUERIES)
def test_reported_objectives_are_consistent_with_weights(results, learnable_dir, name):
    report = results(name).set_index("feature").loc[list(MODEL_FEATURE_COLUMNS)]
    train = run_sql(
        learnable_dir, f"FROM ({ASSEMBLE_FEATURES_SQL}) WHERE label IN (0, 1)"
    ).to_pandas()
    margin = (2 * train.label - 1) * (np.stack(train.features) @ report.weight)
    if name == "logistic_weights":
        expected = np.logaddexp(0, -margin).groupby(train.label).mean().mean()
    else:
        expected = (1 - margin).clip(lower=0).groupby(
            train.label
        ).mean().mean() + 0.005 * (report.weight**2).sum()
    assert list(report.iloc[:, -1]) == pytest.approx([expected] * 9) and expected < 0.3


def test_streaming_scores_and_target_lists_use_same_logistic_model(
    results, learnable_dir
):
    features = run_sql(learnable_dir, PAIR_FEATURES_CONSTANT_FILL_SQL).to_pandas()
    test_pairs = features[features.source == "test"].sort_values("row_id")
    scores = results("stream_score_pairs").sort_values("row_id")
    assert (
        list(scores.row_id) == list(test_pairs.row_id)
        and (scores.prob == (scores.score > 0.5)).all()
    )
    matrix = test_pairs[list(MODEL_FEATURE_COLUMNS)].to_numpy(float)
    logits = np.log(scores.score / (1 - scores.score)).to_numpy()
    assert matrix @ np.linalg.lstsq(matrix, logits)[0] == pytest.approx(
        logits, abs=1e-4
    )

    candidates = scores.dropna().drop_duplicates(["user_id", "merchant_id"])
    target_lists = results("merchant_target_lists").sort_values("place")
    assert set(target_lists.merchant_id) == set(candidates.merchant_id)
    for merchant_id, targets in target_lists.groupby("merchant_id"):
        ranked_candidates = candidates[
            candidates.merchant_id == merchant_id
        ].sort_values(["score", "user_id"], ascending=[False, True])
        assert list(targets.user_id) == list(ranked_candidates.user_id[:10]) and list(
            targets.place
        ) == list(range(1, 11))
        assert set(targets.n_candidates) == {len(ranked_candidates)}


def test_single_class_training_data_yields_empty_results(spark, tmp_path):
    tables = marketplaces.generate_learnable_tables()
    tables["train_pairs"] = [row for row in tables["train_pairs"] if row[-1] != 1]
    query_names = [
        *ALL_QUERIES,
        "sampler_comparison_job",
        "feature_ablation_job",
        "score_calibration_job",
    ]
    futures = run_queries(spark, write_tables(tmp_path, tables), query_names)
    assert {
        name: len(future.result()) for name, future in futures.items()
    } == dict.fromkeys(query_names, 0)
