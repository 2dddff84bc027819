"""Tests for model training and evaluation on held-out data."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import lit

from riskloom.models import fitting
from riskloom.models.fitting import (
    MODEL_FEATURES,
    EmptyTrainingSetError,
    fit,
    forest,
    logistic,
    score,
)
from riskloom.models.metrics import evaluate, build_metric_report
from riskloom.plans.experiments.anomalies import anomaly_scores
from riskloom.plans.experiments.explanations import alert_reasons
from riskloom.plans.experiments.holdout import score_new_feeds, train_leak_free
from riskloom.plans.experiments.per_source import train_source_models
from riskloom.plans.experiments.promotion import retrain_and_promote
from riskloom.plans.experiments.selection import (
    backtest,
    compare_classifiers,
    cross_validate,
    forest_importances,
    monthly_backtest,
    tune_forest,
)
from riskloom.plans.features.inputs import featured_history
from riskloom.plans.lakehouse.gold import with_row_features
from riskloom.schemas import MEASUREMENTS, PAYMENTS
from riskloom.session import create_small_df
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.model_store import ModelStore
from riskloom.sql import load_statement
from tests.odd_rows import write_table
from tests.support import (
    create_duckdb,
    create_df,
    pairwise_auc,
    collect_sorted_rows,
    query_duckdb,
)


def make_synthetic_history(num_rows: int) -> list[dict]:
    """Generate three months of payments, including edge cases, with fraud skewed to large amounts."""
    rng = random.Random(5)
    records = []
    for n in range(num_rows):
        is_fraud = rng.random() < 0.1
        ts = datetime(2018, 10, 1) + timedelta(seconds=rng.randrange(92 * 86_400))
        records.append(
            {
                "transaction_id": rng.choice([f"p{n}"] * 20 + ["shared", None]),
                "ts": ts if n % 50 else None,
                "amount": rng.lognormvariate(6 if is_fraud else 3, 1)
                * (1 if n % 40 else -1),
                "transaction_type": rng.choice(["a", "A", "", f"month {ts.month}"]),
                "fraud_label": int(is_fraud) if n % 30 else rng.choice([None, -1]),
                "source_tag": "made up",
            }
        )
    return records


def create_features_df(spark, records):
    return with_row_features(create_df(spark, PAYMENTS, records)).withColumn(
        "tx_velocity", lit(1)
    )


HISTORY = make_synthetic_history(1500)
LABELLED_HISTORY = [
    row for row in HISTORY if row["ts"] and row["fraud_label"] in (0, 1)
]


def sizes(*months):
    labels = [
        row["fraud_label"] for row in LABELLED_HISTORY if row["ts"].month in months
    ]
    return len(labels), sum(labels)


@pytest.fixture(scope="module")
def history_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("history")
    write_table(data_dir, "txn_history", HISTORY)
    return str(data_dir)


def test_unseen_types_are_encoded_as_zeros_and_null_timestamps_are_skipped(spark):
    model = fit(
        create_features_df(spark, LABELLED_HISTORY[:200]), forest(trees=2, depth=2)
    )
    txn_types = ("", "never seen", None)
    new_df = create_features_df(
        spark,
        [
            *(LABELLED_HISTORY[0] | {"transaction_type": t} for t in txn_types),
            LABELLED_HISTORY[0] | {"ts": None},
        ],
    )

    encoded = model.transform(new_df.where("ts IS NOT NULL")).collect()

    one_hot_sums = {
        row.transaction_type: row.features.toArray()[7:].sum() for row in encoded
    }
    assert one_hot_sums == {"": 1, "never seen": 0, None: 0}
    assert score(model, new_df).count() == 3


def test_fit_raises_without_labelled_rows(spark):
    with pytest.raises(EmptyTrainingSetError):
        fit(create_features_df(spark, [LABELLED_HISTORY[0] | {"fraud_label": None}]))


def test_fit_raises_on_high_cardinality_transaction_types(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_TYPES", 20)
    rows = [
        row | {"transaction_type": f"note {n}"}
        for n, row in enumerate(LABELLED_HISTORY[:60])
    ]

    with pytest.raises(fitting.TooManyCategoriesError):
        fit(create_features_df(spark, rows))


def test_logistic_model_trained_without_fraud_predicts_zero_probability(spark):
    non_fraud_df = create_features_df(
        spark, [row for row in LABELLED_HISTORY[:60] if not row["fraud_label"]]
    )

    scored_df = score(fit(non_fraud_df, logistic()), non_fraud_df)

    assert set(collect_sorted_rows(scored_df.select("fraud_probability"))) == {(0.0,)}


def test_forests_differing_only_in_depth_share_one_fit_and_match_separate_fits(
    spark, monkeypatch
):
    df = create_features_df(spark, LABELLED_HISTORY)
    original_fit = RandomForestClassifier.fit
    fit_calls = []
    baseline = fit(df, forest(trees=6, depth=3))

    def spy_fit(estimator, *args):
        fit_calls.append((estimator.getNumTrees(), estimator.getMaxDepth()))
        return original_fit(estimator, *args)

    monkeypatch.setattr(RandomForestClassifier, "fit", spy_fit)

    shallow, _, deep = fitting.fit_models(
        df, [forest(6, 3), forest(2, 3), forest(6, 7)]
    )

    assert sorted(fit_calls) == [(2, 3), (6, 7)]
    node_counts = [
        model.stages[-1].totalNumNodes for model in (baseline, shallow, deep)
    ]
    assert node_counts[0] == node_counts[1] < node_counts[2]
    assert score(shallow, df).collect() == score(baseline, df).collect()


def test_fits_run_sequentially_when_each_uses_all_cores(spark):
    assert fitting.get_fit_parallelism(spark, 1000) > 12
    assert (
        fitting.get_fit_parallelism(
            spark, 10**6 * spark.sparkContext.defaultParallelism
        )
        == 1
    )


def test_fold_aucs_are_null_when_all_fraud_is_in_one_fold(spark):
    records = [
        row | {"fraud_label": int(row["transaction_id"] == "shared")}
        for row in LABELLED_HISTORY[:150]
    ]

    result = cross_validate(
        create_features_df(spark, records), Lakehouse(spark).model, [(2, 2)]
    )

    assert collect_sorted_rows(result) == [(2, 2, 150, [None, None, None], None, True)]


def test_undefined_metric_does_not_block_other_metrics(spark):
    schema = "fraud_label int, fraud_probability double, prediction double"
    single_class_df = create_small_df(spark, [(0, 0.1, 0.0), (0, 0.9, 1.0)], schema)

    report = {
        row.metric: row[1:]
        for row in build_metric_report(evaluate(single_class_df)).collect()
    }

    assert report["weighted_recall"] == (0.5, None)
    assert report["auc"] == (None, "the test rows hold only one class")


def test_tuning_saves_model_with_best_hyperparameters(spark, history_data, tmp_path):
    results = tune_forest(spark, history_data, str(tmp_path)).collect()

    (best,) = [row for row in results if row.is_best]
    assert [row[:3] for row in results] == [
        (t, d, len(LABELLED_HISTORY)) for t in (30, 50) for d in (5, 8)
    ]
    assert all(row.mean_auc == pytest.approx(np.mean(row.fold_aucs)) for row in results)
    assert best.mean_auc == max(row.mean_auc for row in results) > 0.9
    saved_model = Lakehouse(spark, str(tmp_path)).model.load().stages[-1]
    assert (saved_model.getNumTrees, saved_model.getMaxDepth()) == best[:2]


def test_monthly_backtest_trains_on_all_prior_months(spark, history_data):
    november, december = monthly_backtest(spark, history_data).collect()

    assert november[1:5] == (*sizes(10), *sizes(11))
    assert december[1:5] == (*sizes(10, 11), *sizes(12))
    assert all(m.auc > 0.9 and 0 < m.caught <= m.alerts for m in (november, december))


def test_backtest_auc_is_null_when_training_data_has_no_fraud(spark):
    records = [
        row
        for row in LABELLED_HISTORY[:150]
        if row["ts"].month == 12 or not row["fraud_label"]
    ]
    features_df = create_features_df(
        spark, [row for row in records if row["ts"].month != 11]
    )

    (december,) = backtest(features_df).collect()

    assert (december.train_frauds, december.alerts, december.auc) == (0, 0, None)


def test_all_classifiers_are_evaluated_on_the_same_holdout(spark, history_data):
    results = compare_classifiers(spark, history_data).collect()

    assert len({row[:2] for row in results}) == 5
    assert {row[2:5] for row in results} == {(sizes(10, 11)[0], *sizes(12))}
    assert all(row.auc > 0.85 and 0 < row.tp <= row.test_frauds for row in results)


def test_predictive_feature_has_highest_importance(spark, history_data):
    ranking = {
        row.feature: row for row in forest_importances(spark, history_data).collect()
    }

    assert set(ranking) == set(MODEL_FEATURES)
    assert ranking["amount"].place == 1
    assert ranking["card_merchant_dist"].importance == 0
    assert sum(row.importance for row in ranking.values()) == pytest.approx(1)


def test_predictive_feature_is_top_alert_reason(spark, history_data, tmp_path):
    features_df = featured_history(spark, history_data)
    store = ModelStore(spark, str(tmp_path))
    store.save(fit(features_df))

    top_reasons_df = alert_reasons(store, features_df).where("place = 1")

    assert collect_sorted_rows(top_reasons_df.select("feature").distinct()) == [
        ("amount",)
    ]


def test_promotion_serves_best_model_without_temporal_leakage(
    spark, training_data, tmp_path, caplog
):
    caplog.set_level("INFO", "riskloom")

    results = retrain_and_promote(spark, training_data, str(tmp_path)).collect()

    def count_rows_and_frauds(as_of, period_filter):
        conn = create_duckdb(training_data)
        conn.execute(
            f"CREATE TABLE known AS FROM txn_updates WHERE received_at < '{as_of}'"
        )
        conn.execute("CREATE OR REPLACE VIEW txn_updates AS FROM known")
        rows = conn.sql(load_statement("merge_updates")).filter(
            f"fraud_label IN (0, 1) AND {period_filter}"
        )
        return rows.aggregate("count(*), sum(fraud_label)").fetchall()[0]

    for row in results:
        assert (row.train_rows, row.train_frauds) == count_rows_and_frauds(
            row.cutoff, f"ts < '{row.cutoff}'"
        )
        assert (row.test_rows, row.tp + row.fn) == count_rows_and_frauds(
            "9999-01-01", "ts >= '2018-12-01'"
        )
        assert f"{row.auc:.4f}" in caplog.text
    best = max(results, key=lambda row: row.auc)
    assert [row for row in results if row.is_serving] == [best]
    serving, challenger = (
        ModelStore(spark, str(tmp_path / n)) for n in ("model", "challenger")
    )
    is_challenger = serving.load().stages[-1].uid == challenger.load().stages[-1].uid
    assert is_challenger == (best.model == "challenger")


def test_per_source_models_use_source_features_and_preserve_rows(
    spark, training_data, tmp_path
):
    scored_pdf = train_source_models(spark, training_data, str(tmp_path)).toPandas()

    valid_count_sql = f"SELECT count(ts) FROM ({load_statement('labelled_features')})"
    assert [(len(scored_pdf),)] == collect_sorted_rows(
        query_duckdb(training_data, valid_count_sql)
    )
    assert scored_pdf.own_probability.between(0, 1).all()
    metrics = (
        Lakehouse(spark, str(tmp_path))
        .table("source_metrics")
        .read()
        .dropna()
        .collect()
    )
    for row in metrics:
        test_pdf = scored_pdf[
            (scored_pdf.subset == "test") & (scored_pdf.source_tag == row.source_tag)
        ]
        assert row.auc == pytest.approx(
            pairwise_auc(test_pdf[row.model], test_pdf.fraud_label)
        )
    anon_aucs = {
        row.model: row.auc for row in metrics if row.source_tag == "ulb_benchmark"
    }
    assert anon_aucs["own_probability"] > anon_aucs["shared_probability"]


def test_train_and_test_sets_have_disjoint_transaction_ids(
    spark, training_data, tmp_path
):
    scored_pdf = train_leak_free(spark, training_data, str(tmp_path)).toPandas()

    valid_rows_sql = (
        f"FROM ({load_statement('labelled_features')}) WHERE ts IS NOT NULL"
    )
    splits_by_id = scored_pdf.groupby("transaction_id", dropna=False).subset
    test_pdf = scored_pdf[scored_pdf.subset == "test"]
    auc = pairwise_auc(test_pdf.fraud_probability, test_pdf.fraud_label)
    assert len(scored_pdf) == query_duckdb(training_data, valid_rows_sql).num_rows
    assert splits_by_id.nunique().max() == 1
    assert (splits_by_id.first() == "test").mean() == pytest.approx(0.2, abs=0.015)
    assert auc > 0.8
    saved_metrics = dict(
        collect_sorted_rows(
            Lakehouse(spark, str(tmp_path)).metrics.read().drop("problem")
        )
    )
    assert saved_metrics["auc"] == pytest.approx(auc)


def test_every_new_payment_is_scored_once_or_skipped(spark, training_data, tmp_path):
    result_pdf = score_new_feeds(spark, training_data, str(tmp_path)).toPandas()

    lake = Lakehouse(spark, str(tmp_path))
    scored_pdf = result_pdf[~result_pdf.skipped]
    assert (
        len(result_pdf)
        == query_duckdb(training_data, load_statement("clean_silver")).num_rows
    )
    assert (result_pdf.skipped == result_pdf.ts.isna()).all()
    assert (result_pdf.skipped == result_pdf.fraud_probability.isna()).all()
    assert (result_pdf.is_alert == (result_pdf.fraud_probability >= 0.75)).all()
    assert (lake.scores.read().count(), lake.alerts.read().count()) == (
        len(scored_pdf),
        result_pdf.is_alert.sum(),
    )
    assert pairwise_auc(scored_pdf.fraud_probability, scored_pdf.fraud_label) > 0.8


def test_outliers_get_highest_anomaly_scores(spark, spread_out, tmp_path):
    rng = random.Random(6)

    def make_record(label, stddev):
        measurements = {name: rng.gauss(0, stddev) for name in MEASUREMENTS[2:]}
        return {"class_label": label, "v1": 7.0, **measurements}

    missing_value_rows = [{"time_sec": 1.0}, {"time_sec": 1.0, "v5": math.nan}]
    records = (
        [make_record(0, 1) for _ in range(900)]
        + [make_record(1, 3) for _ in range(10)] * 4
        + missing_value_rows
    )
    write_table(tmp_path, "anon_txns", records)

    scored_pdf = anomaly_scores(spark, str(tmp_path)).toPandas()

    higher_score_counts = [
        (scored_pdf.anomaly_score > value).sum() for value in scored_pdf.anomaly_score
    ]
    assert len(scored_pdf) == len(records)
    assert list(scored_pdf.is_anomaly) == [
        count < len(records) / 100 for count in higher_score_counts
    ]
    assert list(scored_pdf.anomaly_score[scored_pdf.time_sec == 1]) == [0, 0]
    assert pairwise_auc(scored_pdf.anomaly_score, scored_pdf.class_label) > 0.99
