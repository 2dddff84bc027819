"""Model feature inspection: transaction type encoding and per-class statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, stddev_pop, when

from riskloom.functions.clock import before
from riskloom.functions.risk import is_fraud, is_legit
from riskloom.jobs import job
from riskloom.models.fitting import NUMERIC_FEATURES, has_complete_features, usable
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordered import number_rows
from riskloom.plans.lakehouse.gold import with_features
from riskloom.plans.lakehouse.silver import read_and_clean_feeds
from riskloom.schemas import PAYMENT_KEY
from riskloom.scratch import materialize
from riskloom.session import create_small_df
from riskloom.sources.inputs import read_input

# Payments on or after this date are held out from training.
HOLDOUT_START = date(2018, 12, 1)


def featured_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payment history and add features."""
    return with_features(read_input(spark, data_dir, "txn_history"))


def featured_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add features to the cleaned feeds, materialized first because velocity rereads its input."""
    return with_features(materialize(read_and_clean_feeds(spark, data_dir)))


def index_transaction_types(payments_df: DataFrame) -> DataFrame:
    """Index types from 0 by descending frequency, with a final null-type row for unseen types."""
    counts_df = (
        payments_df.filter("transaction_type IS NOT NULL")
        .groupBy("transaction_type")
        .agg(count("*").alias("payments"))
    )
    unseen_df = create_small_df(payments_df.sparkSession, [(None, 0)], counts_df.schema)
    ranked_df = number_rows(
        counts_df.union(unseen_df), [], [desc("payments"), "transaction_type"]
    )
    return ranked_df.selectExpr(
        "transaction_type", "int(row_no - 1) AS type_index", "payments"
    )


def build_feature_vectors(
    features_df: DataFrame, type_index_df: DataFrame
) -> DataFrame:
    """Return each payment's numeric features and one-hot type, marking incomplete rows skipped."""
    known_types_df = type_index_df.filter("transaction_type IS NOT NULL").select(
        "transaction_type", "type_index"
    )
    num_types = known_types_df.count()
    one_hot_expr = f"""if(type_index IS NULL, array_repeat(0, {num_types}), concat(
        array_repeat(0, type_index), array(1), array_repeat(0, {num_types} - 1 - type_index)))"""
    return features_df.join(
        broadcast_if_small(known_types_df, num_types), "transaction_type", "left"
    ).select(
        *PAYMENT_KEY,
        *NUMERIC_FEATURES,
        expr(one_hot_expr).alias("type_vector"),
        (~has_complete_features()).alias("skipped"),
    )


def unpivot_features(features_df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the numeric features into ``feature`` and ``value`` columns, keeping ``id_cols``."""
    numeric_df = features_df.select(
        *id_cols, *(col(name).cast("double") for name in NUMERIC_FEATURES)
    )
    return numeric_df.unpivot(list(id_cols), None, "feature", "value")


def compute_class_statistics(features_df: DataFrame) -> DataFrame:
    """Compute the range, class means and standard deviation per source and numeric feature."""
    value = col("value")
    return (
        unpivot_features(usable(features_df), "source_tag", "fraud_label")
        .groupBy("source_tag", "feature")
        .agg(
            count("*").alias("payments"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(when(is_legit(), value)).alias("mean_legit"),
            avg(when(is_fraud(), value)).alias("mean_fraud"),
            stddev_pop(value).alias("std_dev"),
        )
    )


@job
def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index transaction types by frequency, matching the model's encoding."""
    return index_transaction_types(read_input(spark, data_dir, "txn_history"))


@job
def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a feature vector for every payment, using an encoding fitted on pre-holdout data."""
    history_df = read_input(spark, data_dir, "txn_history")
    return build_feature_vectors(
        with_features(history_df),
        index_transaction_types(history_df.filter(before(HOLDOUT_START))),
    )


@job
def feature_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric feature between fraudulent and legitimate payments, per source."""
    return compute_class_statistics(featured_history(spark, data_dir))
