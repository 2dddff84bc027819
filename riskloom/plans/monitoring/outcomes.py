"""Join logged model scores to ground-truth payment labels."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.risk import is_labelled
from riskloom.operators.joins import null_safe_join
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input

SCORE_KEY = ("model_version", *PAYMENT_KEY)


def deduplicate_scores(score_log: DataFrame, *columns: str) -> DataFrame:
    """Return distinct scores, selecting only the score key and the given columns.

    A model version produces one score per payment, so rows that share a key are duplicates and
    the remaining columns need not be read or shuffled.
    """
    return score_log.select(*SCORE_KEY, *columns).distinct()


def with_outcomes(scores: DataFrame, payments: DataFrame) -> DataFrame:
    """Join scores to labelled payments, adding ``fraud_label`` and the other payment columns.

    On a column name conflict, the column from ``scores`` is kept.
    """
    non_key_columns = set(scores.columns) - set(PAYMENT_KEY)
    return null_safe_join(
        scores, payments.filter(is_labelled()).drop(*non_key_columns), PAYMENT_KEY
    )


def read_outcomes(spark: SparkSession, data_dir: str, *score_columns: str) -> DataFrame:
    """Read and deduplicate the score log, then join it to the labelled transaction history."""
    scores = deduplicate_scores(
        read_input(spark, data_dir, "score_log"), *score_columns
    )
    return with_outcomes(scores, read_input(spark, data_dir, "txn_history"))
