"""Tests for the lakehouse pipeline stages, from source feeds to alerts and the dashboard."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.risk import is_alert
from riskloom.models.fitting import MODEL_FEATURES, fit, score
from riskloom.operators.sampling import TEST, TRAIN
from riskloom.plans.dashboard.refresh import dashboard_from_feeds
from riskloom.plans.experiments.explanations import explain_alerts
from riskloom.plans.lakehouse.gold import build_gold
from riskloom.plans.lakehouse.scoring import score_and_alert, write_scores
from riskloom.plans.lakehouse.silver import clean_silver, surrogate_keys
from riskloom.plans.lakehouse.training import sample_gold, train_forest
from riskloom.schemas import GOLD, PAYMENT_KEY, SCORES
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sql import load_statement
from tests.odd_rows import write_table
from tests.support import (
    assert_same_rows,
    pairwise_auc,
    collect_sorted_rows,
    query_duckdb,
    without_generated_ids,
)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return Lakehouse(spark, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def outcome(spark, training_data, lake):
    return score_and_alert(spark, training_data, lake.root).toPandas()


def test_silver_deduplicates_to_max_row_per_payment(spark, spread_out, odd_data):
    silver = clean_silver(spark, odd_data).toArrow()

    expected = query_duckdb(odd_data, load_statement("clean_silver"))
    assert_same_rows(without_generated_ids(silver), without_generated_ids(expected))
    assert silver.group_by(list(PAYMENT_KEY)).aggregate([]).num_rows == silver.num_rows


def test_surrogate_keys_are_unique_and_stable_when_rows_are_added(spark, tmp_path):
    duplicates = [{"time_sec": 1.0, "v1": math.nan}] * 3
    near_duplicates = [{"v1": 5.0}, {"v2": 5.0}, {"v1": math.nan}, {}]

    def generate_ids(records):
        write_table(tmp_path, "anon_txns", records)
        keyed_df = surrogate_keys(spark, str(tmp_path))
        return dict(
            collect_sorted_rows(keyed_df.select("transaction_id", "occurrence"))
        )

    before = generate_ids(duplicates + near_duplicates)
    after = generate_ids([*near_duplicates[::-1], {"amount": 1.0}, *duplicates * 2])

    assert sorted(before.values()) == [1, 1, 1, 1, 1, 2, 3]
    assert before.items() <= after.items()
    assert len(after) == 11


def test_gold_computes_features_and_oversamples_fraud_about_fivefold(
    spark, training_data, tmp_path
):
    gold = build_gold(spark, training_data, str(tmp_path)).toArrow()

    expected = query_duckdb(training_data, load_statement("labelled_features"))
    assert_same_rows(*map(without_generated_ids, (gold.select(GOLD.names), expected)))
    copies = gold.to_pandas().groupby("fraud_label").copies
    fraud_count = copies.count()[1]
    assert (copies.min()[0], copies.max()[0], copies.min()[1]) == (1, 1, 0)
    assert abs(copies.sum()[1] - 5 * fraud_count) < 5 * math.sqrt(5 * fraud_count)
    assert Lakehouse(spark, str(tmp_path)).gold.read().count() == copies.sum().sum()


def test_random_forest_is_evaluated_on_twenty_percent_holdout(
    spark, training_data, tmp_path
):
    report = train_forest(spark, training_data, str(tmp_path)).first()

    lake = Lakehouse(spark, str(tmp_path))
    timestamped_count = lake.gold.read().where("ts IS NOT NULL").count()
    for row_count, fraction in ((report.train_rows, 0.12), (report.test_rows, 0.03)):
        assert abs(row_count - fraction * timestamped_count) < 5 * math.sqrt(
            timestamped_count * fraction * (1 - fraction)
        )
    holdout_df = sample_gold(lake.gold.read()).where(col("subset") == TEST)
    scored_pdf = score(lake.model.load(), holdout_df).toPandas()
    confusion = Counter(zip(scored_pdf.prediction, scored_pdf.fraud_label, strict=True))
    assert report[2:6] == (
        confusion[1, 1],
        confusion[1, 0],
        confusion[0, 1],
        confusion[0, 0],
    )
    assert report.weighted_recall == pytest.approx(
        (report.tp + report.tn) / report.test_rows
    )
    assert report.auc == pytest.approx(
        pairwise_auc(scored_pdf.fraud_probability, scored_pdf.fraud_label)
    )
    assert report.auc > 0.8
    assert lake.metrics.read().where("metric = 'auc'").first().value == report.auc


def test_every_gold_row_with_timestamp_is_scored(lake, outcome):
    assert outcome.copies.sum() == lake.gold.read().where("ts IS NOT NULL").count()
    assert (outcome.fraud_probability.isna() == (outcome.copies == 0)).all()
    assert (
        len(outcome)
        == lake.silver.read().where("fraud_label IN (0, 1) AND ts = ts").count()
    )


def test_scores_rank_fraud_higher_and_determine_alerts(outcome):
    scored_pdf = outcome[outcome.copies > 0]

    assert (scored_pdf.prediction == (scored_pdf.fraud_probability > 0.5)).all()
    assert (outcome.is_alert == (outcome.fraud_probability >= 0.75)).all()
    assert pairwise_auc(scored_pdf.fraud_probability, scored_pdf.fraud_label) > 0.8


def test_alerts_match_scores_meeting_threshold(lake, outcome):
    assert lake.alerts.read().columns == SCORES.names
    assert_same_rows(lake.alerts.read(), lake.scores.read().where(is_alert()))


def test_scoring_reports_scored_skipped_and_alert_counts(lake, outcome):
    null_ts_count = lake.gold.read().where("ts IS NULL").count()

    assert null_ts_count > 0
    assert write_scores(lake) == {
        "scored": outcome.copies.sum(),
        "skipped": null_ts_count,
        "alerts": outcome.copies[outcome.is_alert].sum(),
    }


def test_refitting_on_repartitioned_data_reproduces_saved_model(lake, outcome):
    train_df = sample_gold(lake.gold.read().repartition(5)).where(
        col("subset") == TRAIN
    )

    refit_scores_df = score(fit(train_df), lake.gold.read()).select(*SCORES.names)

    assert_same_rows(refit_scores_df, lake.scores.read())


def test_feature_contributions_sum_to_alert_probability(spark, training_data, outcome):
    explanations_pdf = (
        explain_alerts(spark, training_data).toPandas().sort_values("place")
    )

    alerts = explanations_pdf.groupby(list(PAYMENT_KEY), dropna=False)
    assert len(alerts) == (outcome.is_alert).sum() > 0
    for _, alert_pdf in alerts:
        assert sorted(alert_pdf.feature) == sorted(MODEL_FEATURES)
        assert alert_pdf.contribution.is_monotonic_decreasing
        reconstructed_probability = (
            alert_pdf.base_probability.iloc[0] + alert_pdf.contribution.sum()
        )
        assert reconstructed_probability == pytest.approx(
            alert_pdf.fraud_probability.iloc[0]
        )


def test_dashboard_counts_each_payment_once(spark, training_data, lake, outcome):
    banner = dashboard_from_feeds(spark, training_data, lake.root).first()

    scored_count = (outcome.copies > 0).sum()
    alert_count = outcome.is_alert.sum()
    assert (
        banner.total_volume
        == f"${lake.silver.read().agg(F.sum('amount')).first()[0]:,.2f}"
    )
    assert (banner.scored_rows, banner.alert_rows) == (
        f"{scored_count:,}",
        f"{alert_count:,}",
    )
    assert banner.alert_rate == f"{100 * alert_count / scored_count:.4f}%"
    assert (
        lake.table("dashboard/score_histogram").read().agg(F.sum("n_rows")).first()[0]
        == scored_count
    )
    assert lake.table("dashboard/top_alerts").read().count() == min(alert_count, 100)
