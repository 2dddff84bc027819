"""Probability calibration: reliability curves and isotonic regression."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from riskloom.functions.risk import is_fraud, probability_bin
from riskloom.jobs import job
from riskloom.operators.isotonic import fit_isotonic_rates
from riskloom.plans.monitoring.outcomes import read_outcomes


def compute_reliability_curve(outcomes: DataFrame) -> DataFrame:
    """Compute predicted and observed fraud rate and Brier score per version and probability bin."""
    error = col("fraud_probability") - col("fraud_label")
    return outcomes.groupBy("model_version", probability_bin().alias("bin_no")).agg(
        count("*").alias("payments"),
        count_if(is_fraud()).alias("frauds"),
        avg("fraud_probability").alias("mean_probability"),
        avg("fraud_label").alias("fraud_rate"),
        avg(error * error).alias("brier"),
    )


def fit_calibration_map(outcomes: DataFrame) -> DataFrame:
    """Fit an isotonic (non-decreasing) mapping from score to fraud rate for each model version."""
    score_counts_df = outcomes.groupBy("model_version", "fraud_probability").agg(
        count("*").alias("payments"), count_if(is_fraud()).alias("frauds")
    )
    fitted_df = fit_isotonic_rates(
        score_counts_df, ["model_version"], "fraud_probability", "frauds", "payments"
    )
    return fitted_df.withColumnRenamed("fitted_rate", "calibrated")


@job
def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed fraud rates."""
    return compute_reliability_curve(
        read_outcomes(spark, data_dir, "fraud_probability")
    )


@job
def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate scores to observed fraud rates, correcting the bias from oversampling fraud."""
    return fit_calibration_map(read_outcomes(spark, data_dir, "fraud_probability"))
