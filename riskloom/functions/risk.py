"""Business rules that define fraud, outliers and alerts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    least,
    lit,
    try_divide,
    when,
)

OUTLIER_AMOUNT = 50_000.0
DECISION_THRESHOLD = 0.5
ALERT_THRESHOLD = 0.75
PROBABILITY_BINS = 10


def is_fraud() -> Column:
    return col("fraud_label") == 1


def is_legit() -> Column:
    return col("fraud_label") == 0


def is_labelled() -> Column:
    """Check whether the payment is labelled as either fraudulent or legitimate."""
    return col("fraud_label").isin(0, 1)


def outlier_flag(threshold: float = OUTLIER_AMOUNT) -> Column:
    """Return 1 if the amount exceeds the threshold, otherwise 0."""
    return when(col("amount") > threshold, 1).otherwise(0)


def is_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Check whether the model predicts fraud with a probability high enough for analyst review."""
    return (col("prediction") == 1) & (col("fraud_probability") >= threshold)


def is_chargeback() -> Column:
    """Check whether an update reports that the payer disputed the payment as fraud."""
    return col("change_kind") == "chargeback"


def probability_bin() -> Column:
    """Assign the fraud probability to one of ten equal-width bins, numbered 0 to 9."""
    bin_index = floor(col("fraud_probability") * PROBABILITY_BINS)
    return least(bin_index, lit(PROBABILITY_BINS - 1)).cast("int")


def label_counts() -> list[Column]:
    """Return aggregates for the payment count, labelled count, fraud count and fraud rate."""
    labelled_count = count_if(is_labelled())
    fraud_count = count_if(is_fraud())
    return [
        count("*").alias("payments"),
        labelled_count.alias("labelled"),
        fraud_count.alias("frauds"),
        try_divide(fraud_count, labelled_count).alias("fraud_rate"),
    ]
