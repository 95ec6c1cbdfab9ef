"""Test the classifier's metrics (against brute-force references), holdout performance and versioning."""

import math
import os
import subprocess
import sys
from bisect import bisect_left, bisect_right
from pathlib import Path
from statistics import fmean
from threading import Event

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import col, lit, when

from clickmill.ml import classifier, encoding, metrics, tuning
from clickmill.ml.classifier import (
    BoostingParams,
    PurchaseModel,
    TrainingSet,
    InsufficientClassesError,
)
from clickmill.ml.registry import ModelRegistry
from clickmill.plans.training import Training
from clickmill.queries import end_to_end, features_sql, model, model_sql, warehouse_sql
from clickmill.sources.datasets import read_table
from clickmill.stores.features import OnlineStore
from tests.builders import (
    at,
    body,
    event,
    feature,
    make_df,
    make_message,
    make_request,
    write_tables,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    open_tables,
    collect_sorted_rows,
)

SCORED_SCHEMA = "probability double, is_purchased int"


def brute_force_auc(scored):
    negatives = sorted(p for p, label in scored if not label)
    concordant_counts = [
        (bisect_left(negatives, p) + bisect_right(negatives, p)) / 2
        for p, label in scored
        if label
    ]
    return (
        fmean(concordant_counts) / len(negatives)
        if concordant_counts and negatives
        else None
    )


def brute_force_metrics(scored):
    return (
        fmean(-math.log(max(p if label else 1 - p, 1e-15)) for p, label in scored),
        fmean((p > 0.5) != label for p, label in scored),
        math.sqrt(fmean((p - label) ** 2 for p, label in scored)),
        fmean(abs(p - label) for p, label in scored),
        brute_force_auc(scored),
    )


def scores(df):
    scored = collect_sorted_rows(df.select("probability", "is_purchased"))
    assert all(0 < p < 1 for p, _ in scored)
    return scored


def assert_beats_constant_baseline(scored):
    base_rate = fmean(label for _, label in scored)
    assert (
        brute_force_metrics(scored)[0]
        < brute_force_metrics([(base_rate, label) for _, label in scored])[0]
    )
    assert fmean(p for p, _ in scored) == pytest.approx(base_rate, rel=0.01)


def match_scores_to_labels(predictions_df, sample_dir):
    labels = dict(
        open_tables(sample_dir)
        .sql("SELECT feature_seq, is_purchased FROM feature_history")
        .fetchall()
    )
    predictions = collect_sorted_rows(
        predictions_df.select("feature_seq", "probability")
    )
    assert all(0 < p < 1 for _, p in predictions)
    return [(p, labels[seq]) for seq, p in predictions if seq in labels]


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic features where low-priced products are purchased, with every eleventh label flipped."""
    rows = (
        feature(
            seq,
            price=float(seq),
            brand="abc"[seq % 3],
            is_purchased=int((seq < 250) != (seq % 11 == 0)),
        )
        for seq in range(600)
    )
    return make_df(
        spark, "feature_history", [*rows, feature(600, price=math.inf, brand=None)]
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from([0.0, 0.5, 1.0]) | st.floats(0, 1), st.integers(0, 1)
        ),
        min_size=10,
    )
)
def test_metrics_match_brute_force(spark, uncoalesced, scored):
    metrics_df = metrics.compute_classification_metrics(
        make_df(spark, SCORED_SCHEMA, scored)
    )
    assert_same_rows(
        collect_sorted_rows(metrics_df), [(len(scored), *brute_force_metrics(scored))]
    )


def test_metrics_are_null_for_empty_input(spark):
    assert collect_sorted_rows(
        metrics.compute_classification_metrics(make_df(spark, SCORED_SCHEMA, []))
    ) == [(0, None, None, None, None, None)]


def test_best_trial_breaks_ties_by_lowest_trial_id(spark):
    predictions_df = make_df(
        spark,
        f"trial_id int, {SCORED_SCHEMA}",
        [(3, 0.75, 1), (2, 0.25, 0), (1, 0.5, 1)],
    )
    assert collect_sorted_rows(
        metrics.select_best_trial(metrics.compute_trial_rmse(predictions_df))
    ) == [(2, 0.25, 1)]


def test_encoding_is_unchanged_when_mappings_are_too_large_to_broadcast(
    spark, sample_dir, without_broadcasts
):
    encoded_df = model.encoded_training_set(spark, sample_dir)
    assert_matches_sql(encoded_df, open_tables(sample_dir), model_sql.ENCODED_HISTORY)


def test_split_is_grouped_by_session_and_holds_out_about_thirty_percent(
    spark, sample_dir
):
    assignments = collect_sorted_rows(
        model.train_test_split(spark, sample_dir)
        .select("user_session", "side")
        .distinct()
    )
    assert len(dict(assignments)) == len(assignments)
    assert fmean(split == "test" for _, split in assignments) == pytest.approx(
        0.3, abs=2 / math.sqrt(len(assignments))
    )
    subset_df = make_df(
        spark, "user_session string", ((session,) for session, _ in assignments[:50])
    )
    assert (
        collect_sorted_rows(
            subset_df.withColumn("side", encoding.assign_train_test_split())
        )
        == assignments[:50]
    )
    assert (
        collect_sorted_rows(
            subset_df.withColumn("side", encoding.assign_train_test_split(seed=1))
        )
        != assignments[:50]
    )


def test_reloaded_model_matches_original_and_scores_unseen_brands_equally(
    spark, planted, tmp_path
):
    training_set = TrainingSet.of(planted)
    fitted_model = PurchaseModel.fit(
        training_set, BoostingParams(rounds=3, max_depth=2)
    )
    registry = ModelRegistry(spark, str(tmp_path))
    reloaded_model = registry.load(registry.publish(fitted_model))
    scored = scores(reloaded_model.score(planted, "feature_seq"))
    assert scored == scores(fitted_model.score(planted, "feature_seq"))
    assert brute_force_auc(scored) > 0.85
    assert_same_rows(
        [collect_sorted_rows(fitted_model.learning_curve(training_set.rows))[-1]],
        [(3, 601, *brute_force_metrics(scored))],
    )
    unseen_df = make_df(
        spark, "feature_history", [feature(1, brand="new"), feature(2, brand="newer")]
    )
    assert len(set(scores(reloaded_model.score(unseen_df, "feature_seq")))) == 1


@pytest.mark.parametrize(
    "boosting", [BoostingParams(max_depth=4), BoostingParams(rounds=3, max_depth=2)]
)
def test_small_model_expression_scoring_matches_spark_ml(
    planted, boosting, monkeypatch, capsys
):
    fitted_model = PurchaseModel.fit(TrainingSet.of(planted), boosting)
    boundary_df = planted.union(planted.withColumn("price", col("price") + 0.5))
    expression_scored_df = fitted_model.score(boundary_df, "feature_seq")
    expression_scored_df.explain()
    assert "UDF" not in capsys.readouterr().out
    monkeypatch.setattr(classifier, "_MAX_EXPRESSION_NODES", 0)
    vector_scored_df = fitted_model.score(boundary_df, "feature_seq")
    vector_scored_df.explain()
    assert "UDF" in capsys.readouterr().out
    assert_same_rows(
        *(
            collect_sorted_rows(df.select("feature_seq", "price", "probability"))
            for df in (expression_scored_df, vector_scored_df)
        )
    )


def test_tuning_persists_training_data_across_trials_then_unpersists_it(
    planted, monkeypatch
):
    original_fit, fit_inputs = GBTClassifier.fit, []

    def spy_fit(estimator, df):
        fit_inputs.append((df, df.storageLevel.useDisk))
        return original_fit(estimator, df)

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    tuning.search(TrainingSet.of(planted), trials=2)
    assert [(was_cached, df.storageLevel.useDisk) for df, was_cached in fit_inputs] == [
        (True, False)
    ] * 2


def test_failed_run_is_recorded_and_keeps_current_model_version(
    spark, planted, tmp_path, monkeypatch
):
    training = Training(spark, str(tmp_path))
    assert training.is_due(at())
    training.run(
        planted.withColumn("event_timestamp", lit(at(days=74 * 365))),
        trials=2,
        now=at(),
    )
    assert not training.is_due(at(days=6, seconds=-1))
    assert training.is_due(at(days=6))
    with pytest.raises(InsufficientClassesError):
        training.run(planted.filter("is_purchased = 0"))

    def fail_after_partial_save(fitted_model, path):
        fitted_model.mappings.write.parquet(f"{path}/mappings")
        raise OSError("stopped")

    monkeypatch.setattr(PurchaseModel, "save", fail_after_partial_save)
    with pytest.raises(OSError):
        training.run(planted, trials=1)
    assert training.registry.current_version() == 1
    runs = collect_sorted_rows(training.runs.read().select("status", "model_version"))
    assert runs == [("failed", None), ("failed", None), ("success", 1)]
    assert training.trials.read().count() == 3


def test_hyperparameter_samples_are_distinct_and_reproducible():
    samples = tuning.sample_hyperparameters(50, seed=7)
    assert (
        samples == tuning.sample_hyperparameters(50, seed=7) and len(set(samples)) == 50
    )
    assert {params.max_depth for params in samples} == {3, 4}
    assert all(
        1e-4 <= params.learning_rate <= 0.1 and 0.5 <= params.subsample <= 1
        for params in samples
    )


def test_base_classifier_is_a_decision_stump(spark, sample_dir):
    scored = scores(model.train_classifier(spark, sample_dir))
    assert len({p for p, _ in scored}) == 2 and brute_force_auc(scored) >= 0.54


def test_tuning_marks_lowest_rmse_trial_as_best(spark, sample_dir):
    trials = (
        model.tune_classifier(spark, sample_dir)
        .orderBy("train_rmse", "trial_id")
        .collect()
    )
    assert [trial.is_best for trial in trials] == [True, False, False, False]
    assert sorted(trial.trial_id for trial in trials) == [1, 2, 3, 4]
    assert trials[0].train_auc >= 0.6


def test_more_boosting_rounds_improve_training_metrics(spark, sample_dir):
    curve = model.boosting_curve(spark, sample_dir).orderBy("boost_round").collect()
    assert [point.boost_round for point in curve] == list(range(1, 21))
    assert curve[-1].train_logloss < curve[0].train_logloss
    assert curve[-1].train_auc > max(curve[0].train_auc, 0.65)


def test_training_run_records_metrics_of_saved_model(spark, sample_dir):
    counts = collect_sorted_rows(model.training_run(spark, sample_dir))
    scored = [
        (p, int(index < purchases))
        for p, row_count, purchases, *_ in counts
        for index in range(row_count)
    ]
    assert len(counts) <= 16 and brute_force_auc(scored) >= 0.6
    assert_same_rows({row[3:] for row in counts}, [brute_force_metrics(scored)])
    assert_beats_constant_baseline(scored)


def test_model_trained_on_warehouse_beats_constant_baseline(spark, sample_dir):
    result_df = model.warehouse_to_model(spark, sample_dir)
    expected_sql = (
        f"SELECT ingest_seq, is_purchased FROM ({warehouse_sql.WAREHOUSE_FEATURES})"
    )
    assert_matches_sql(
        result_df.drop("probability"), open_tables(sample_dir), expected_sql
    )
    scored = scores(result_df)
    assert len({p for p, _ in scored}) <= 16 and brute_force_auc(scored) >= 0.6
    assert_beats_constant_baseline(scored)


def test_seeded_training_is_reproducible_on_single_core(spark, sample_dir, tmp_path):
    input_dir = str(Path(sample_dir).with_name("sf0.1"))
    output_dir = str(tmp_path / "scores")
    command = [
        sys.executable,
        "-m",
        "clickmill",
        "run-query",
        "--name",
        "model.train_classifier",
    ]
    single_core_env = {
        **os.environ,
        "PYSPARK_SUBMIT_ARGS": "--master local[1] --conf spark.ui.enabled=false pyspark-shell",
    }
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [*command, "--data-dir", input_dir, "--output", output_dir],
        env=single_core_env,
        cwd=repo_root,
        check=True,
    )
    assert_same_rows(
        collect_sorted_rows(spark.read.parquet(output_dir)),
        collect_sorted_rows(model.train_classifier(spark, input_dir)),
    )


def test_holdout_auc_beats_chance_and_metrics_are_reported_per_split(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(model, "work_folder", lambda *_: str(tmp_path))
    scored_df = model.holdout_evaluation(spark, sample_dir)
    scores_by_split = {
        split: scores(scored_df.filter(scored_df.side == split))
        for split in ("train", "test")
    }
    assert brute_force_auc(scores_by_split["test"]) >= 0.6
    report = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "holdout")).drop("batch")
    )
    assert_same_rows(
        report,
        [
            (split, len(scored), *brute_force_metrics(scored))
            for split, scored in scores_by_split.items()
        ],
    )


def test_holdout_model_is_independent_of_test_labels_and_row_order(
    spark, sample_dir, tmp_path
):
    history_df = read_table(spark, sample_dir, "feature_history")
    flipped_label = when(
        encoding.assign_train_test_split() == "test", 1 - history_df.is_purchased
    ).otherwise(history_df.is_purchased)
    history_df.withColumn("is_purchased", flipped_label).repartition(3).write.parquet(
        str(tmp_path / "feature_history.parquet")
    )
    expected, actual = (
        collect_sorted_rows(
            model.holdout_evaluation(spark, input_dir).select(
                "feature_seq", "probability"
            )
        )
        for input_dir in (sample_dir, str(tmp_path))
    )
    assert_same_rows(actual, expected)


def test_week_old_model_handles_unseen_categories(spark, sample_dir):
    scored_df = model.score_new_features(spark, sample_dir)
    assert brute_force_auc(scores(scored_df)) >= 0.6
    assert not scored_df.filter("unknown_values > 0").isEmpty()
    unknown_exprs = (
        f"({name} IN (SELECT {name} FROM rows WHERE is_old) IS NOT TRUE)::INT"
        for name in encoding.CATEGORICAL_FEATURES
    )
    expected_sql = f"""
        WITH rows AS (
            SELECT *, event_timestamp <= max(event_timestamp) OVER () - INTERVAL 7 DAYS AS is_old FROM feature_history)
        SELECT feature_seq, is_purchased, {" + ".join(unknown_exprs)} AS unknown_values FROM rows WHERE NOT is_old"""
    assert_matches_sql(
        scored_df.drop("probability"), open_tables(sample_dir), expected_sql
    )


def test_requests_are_scored_on_latest_user_product_features(spark, sample_dir):
    predictions_df = model.predict_requests(spark, sample_dir)
    expected_sql = f"""SELECT request_id, user_id, product_id, feature_seq
        FROM prediction_requests LEFT JOIN ({features_sql.LATEST_FEATURES}) USING (user_id, product_id)"""
    assert_matches_sql(
        predictions_df.drop("probability"), open_tables(sample_dir), expected_sql
    )
    assert brute_force_auc(match_scores_to_labels(predictions_df, sample_dir)) >= 0.6
    assert (
        predictions_df.filter("feature_seq IS NULL")
        .select("probability")
        .distinct()
        .count()
        == 1
    )


def test_streamed_requests_are_scored_on_features_available_at_request_time(
    spark, sample_dir
):
    predictions_df = model.stream_predict_requests(spark, sample_dir)
    expected_sql = (
        f"SELECT request_id, feature_seq FROM ({features_sql.FEATURES_AS_SERVED})"
    )
    assert_matches_sql(
        predictions_df.drop("probability"), open_tables(sample_dir), expected_sql
    )
    assert brute_force_auc(match_scores_to_labels(predictions_df, sample_dir)) >= 0.6


def test_end_to_end_predictions_use_as_served_features_and_weekly_model_versions(
    spark, sample_dir
):
    predictions_df = end_to_end.raw_to_predictions(spark, sample_dir)
    expected_sql = f"""
        SELECT request_id, user_id, product_id, feature_seq,
            nullif(dense_rank() OVER (ORDER BY date_trunc('week', requested_at + INTERVAL 1 DAY)) - 1, 0)::INT
                AS model_version
        FROM prediction_requests JOIN ({features_sql.FEATURES_AS_SERVED}) USING (request_id)"""
    assert_matches_sql(
        predictions_df.drop("probability"), open_tables(sample_dir), expected_sql
    )
    assert (
        brute_force_auc(
            match_scores_to_labels(
                predictions_df.filter("model_version > 0"), sample_dir
            )
        )
        >= 0.6
    )


def test_live_predictions_do_not_leak_future_messages_or_models(
    spark, tmp_path, monkeypatch
):
    def make_message_at(message_id, seconds, **overrides):
        return make_message(
            message_id, body(user_id=1, **overrides), received_at=at(seconds=seconds)
        )

    history = [
        feature(seq, at(days=-3), product_id=9, is_purchased=seq % 2)
        for seq in range(-40, 0)
    ]
    messages = [
        make_message_at(1, 1, product_id=1),
        make_message_at(2, 9, product_id=1, event_time="2099-01-01 00:00:00"),
    ]
    request_times = [
        at(seconds=3),
        at(seconds=4),
        at(seconds=12),
        at(days=6, microseconds=-1),
        at(days=6),
    ]
    requests = [make_request(i, ts) for i, ts in enumerate(request_times)]
    input_dir = write_tables(
        tmp_path, feature_history=history, raw_messages=messages, live_requests=requests
    )
    original_fit = PurchaseModel.fit
    training_row_counts = []
    monkeypatch.setattr(
        PurchaseModel,
        "fit",
        lambda training_set, *args: training_row_counts.append(training_set.row_count)
        or original_fit(training_set, *args),
    )
    predictions = collect_sorted_rows(
        end_to_end.live_predictions(spark, input_dir).select(
            "request_id", "feature_seq", "model_version"
        )
    )
    assert [row[1:] for row in predictions] == [
        (None, 1),
        (1, 1),
        (2, 1),
        (2, 1),
        (2, 2),
    ]
    assert training_row_counts == [40, 42]


def test_features_are_stored_and_looked_up_during_retraining_but_scored_after_it(
    spark, tmp_path, monkeypatch
):
    history = [
        feature(seq, at(days=-3), product_id=9, is_purchased=seq % 2)
        for seq in range(-40, 0)
    ]
    tables = {
        "feature_history": [*history, feature(1)],
        "prediction_requests": [make_request(1, at(hours=1))],
    }
    input_dir = write_tables(tmp_path, raw_messages=[], **tables)
    original_fit = PurchaseModel.fit
    original_lookup = OnlineStore.look_up_as_served
    lookup_done = Event()
    fit_calls = []

    def look_up_and_signal(*args, **kwargs):
        result_df = original_lookup(*args, **kwargs)
        lookup_done.set()
        return result_df

    def fit_after_lookup(training_set, boosting):
        fit_calls.append((lookup_done.wait(90), training_set.row_count))
        return original_fit(training_set, boosting)

    monkeypatch.setattr(OnlineStore, "look_up_as_served", look_up_and_signal)
    monkeypatch.setattr(PurchaseModel, "fit", fit_after_lookup)
    assert collect_sorted_rows(
        end_to_end.raw_to_predictions(spark, input_dir).select(
            "feature_seq", "model_version"
        )
    ) == [(1, 1)]
    assert fit_calls == [(True, 40)]


@pytest.fixture(scope="module")
def one_label_dir(tmp_path_factory):
    history = [feature(1), feature(2, at(days=8), brand="new", event_weekday=2)]
    input_dir = tmp_path_factory.mktemp("one_label")
    other_tables = {
        "prediction_requests": [make_request(1)],
        "raw_messages": [],
        "shop_events": [event(1)],
    }
    return write_tables(input_dir, feature_history=history, **other_tables)


@pytest.mark.parametrize(
    "query", [model.tune_classifier, model.boosting_curve, model.training_run]
)
def test_single_class_data_produces_no_metrics(spark, one_label_dir, query):
    assert query(spark, one_label_dir).isEmpty()


@pytest.mark.parametrize(
    "query, row_count",
    [
        (model.train_classifier, 2),
        (model.holdout_evaluation, 2),
        (model.warehouse_to_model, 1),
        (model.predict_requests, 1),
        (model.stream_predict_requests, 1),
        (end_to_end.raw_to_predictions, 1),
    ],
)
def test_single_class_data_produces_null_probabilities(
    spark, one_label_dir, query, row_count
):
    assert (
        collect_sorted_rows(query(spark, one_label_dir).select("probability"))
        == [(None,)] * row_count
    )


def test_unknown_values_are_counted_even_without_a_model(spark, one_label_dir):
    assert collect_sorted_rows(model.score_new_features(spark, one_label_dir)) == [
        (2, 0, 2, None)
    ]
