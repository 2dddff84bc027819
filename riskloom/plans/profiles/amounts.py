"""Payment amount distributions for tuning the outlier threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    posexplode,
)

from riskloom.functions.risk import OUTLIER_AMOUNT, is_fraud
from riskloom.jobs import job
from riskloom.operators.joins import union_all
from riskloom.operators.ordered import scan_groups
from riskloom.plans.lakehouse.silver import read_feeds
from riskloom.sources.inputs import read_input

QUANTILES_PER_MILLE = (10, 250, 500, 750, 900, 990, 999)
# The sketch's rank error is at most the number of amounts divided by this value.
QUANTILE_ACCURACY = 5_000


def compare_outlier_thresholds(
    payments: DataFrame, fixed_threshold: float = OUTLIER_AMOUNT
) -> DataFrame:
    """Compute the exact median, p99 and counts above each threshold, per source and type."""
    segment_keys = ["source_tag", "transaction_type"]
    amount_counts = payments.groupBy(*segment_keys, "amount").agg(
        count("*").alias("rows"), count_if(is_fraud()).alias("fraud_rows")
    )
    # An amount exceeds p99 if strictly smaller amounts make up at least 99% of the rows.
    above_p99 = "(rows_so_far - rows) * 100 >= rows_total * 99"
    above_fixed = f"amount > {fixed_threshold}d"
    aggregations = {
        "payments": "sum(rows)",
        "median_amount": "min(amount) FILTER (WHERE rows_so_far * 2 >= rows_total)",
        "p99_amount": "min(amount) FILTER (WHERE rows_so_far * 100 >= rows_total * 99)",
        "over_p99": f"sum(if({above_p99}, rows, 0))",
        "over_fixed": f"sum(if({above_fixed}, rows, 0))",
        "frauds": "sum(fraud_rows)",
        "frauds_over_p99": f"sum(if({above_p99}, fraud_rows, 0))",
        "frauds_over_fixed": f"sum(if({above_fixed}, fraud_rows, 0))",
    }
    return (
        scan_groups(amount_counts, segment_keys, ["amount"], sums=["rows"])
        .groupBy(*segment_keys)
        .agg(*(F.expr(expr).alias(name) for name, expr in aggregations.items()))
    )


def estimate_quantiles(
    payments: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate amount quantiles per source and overall (tagged ``all``) in a single pass."""
    probabilities = [per_mille / 1000 for per_mille in QUANTILES_PER_MILLE]
    quantiles = (
        payments.dropna(subset=["amount"])
        .rollup("source_tag")
        .agg(
            count("*").alias("n_amounts"),
            percentile_approx("amount", probabilities, accuracy).alias("estimates"),
        )
    )
    return quantiles.select(
        "*", posexplode("estimates").alias("place", "estimate")
    ).select(
        coalesce("source_tag", lit("all")).alias("source_tag"),
        get(lit(list(QUANTILES_PER_MILLE)), "place").alias("per_mille"),
        "n_amounts",
        "estimate",
    )


@job
def type_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive an outlier threshold per source and type, and compare it with the fixed threshold."""
    return compare_outlier_thresholds(read_input(spark, data_dir, "txn_history"))


@job
def amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles for each feed and across all feeds."""
    amounts = union_all(
        df.select(lit(feed.source_tag), feed.amount_column).toDF("source_tag", "amount")
        for feed, df in read_feeds(spark, data_dir).items()
    )
    return estimate_quantiles(amounts)
