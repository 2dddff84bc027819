"""Unsupervised anomaly detection on payments, to catch previously unseen fraud patterns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from riskloom.jobs import job
from riskloom.operators.ordered import scan_groups
from riskloom.schemas import MEASUREMENTS
from riskloom.scratch import materialize
from riskloom.sources.inputs import read_input

ANOMALY_PERCENT = 1
_SKETCH_ACCURACY = 1000


def with_anomaly_score(
    df: DataFrame, feature_cols: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Add ``anomaly_score``, the row's standardised Euclidean distance from the mean.

    Missing values are treated as the column mean. Correlations are deliberately ignored: the
    features are decorrelated upstream, so any remaining correlation comes from the outliers
    themselves, and correcting for it would mask them.
    """
    value_exprs = [f"nanvl({name}, NULL)" for name in feature_cols]
    stat_exprs = [f"array(avg({value}), stddev_pop({value}))" for value in value_exprs]
    stats = df.selectExpr(*stat_exprs).first()
    squared_z_scores = [
        f"coalesce(pow(({value} - {mean!r}d) / {stddev!r}d, 2), 0d)"
        for value, (mean, stddev) in zip(value_exprs, stats, strict=True)
        if stddev
    ]
    return df.withColumn(
        "anomaly_score", expr(f"sqrt({' + '.join(squared_z_scores) or '0d'})")
    )


def flag_anomalies(scored_df: DataFrame, percent: int = ANOMALY_PERCENT) -> DataFrame:
    """Add ``is_anomaly``, true when fewer than ``percent`` percent of rows have a higher score.

    An approximate percentile gives a safe lower bound on the threshold, so only scores at or above
    that bound are sorted to find the exact threshold.
    """
    lower_quantile = max(1 - percent / 100 - 2 / _SKETCH_ACCURACY, 0.0)
    row_count, lower_bound = scored_df.agg(
        count("*"), percentile_approx("anomaly_score", lower_quantile, _SKETCH_ACCURACY)
    ).first()
    top_scores_df = (
        scored_df.filter(col("anomaly_score") >= lower_bound)
        .groupBy("anomaly_score")
        .count()
    )
    (threshold,) = (
        scan_groups(
            top_scores_df, [], ["anomaly_score"], descending=True, sums=["count"]
        )
        .filter(expr("(count_so_far - count) * 100") < row_count * percent)
        .agg(F.min("anomaly_score"))
        .first()
    )
    return scored_df.withColumn("is_anomaly", col("anomaly_score") >= threshold)


@job
def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for the anonymised payments and flag the top 1%."""
    scored_df = with_anomaly_score(read_input(spark, data_dir, "anon_txns"))
    return flag_anomalies(materialize(scored_df.drop(*MEASUREMENTS)))
