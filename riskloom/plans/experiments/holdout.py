"""Model training and scoring with held-out payments to prevent data leakage."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskloom.functions.risk import is_alert
from riskloom.jobs import job
from riskloom.models.fitting import fit, has_complete_features, score, usable
from riskloom.operators.joins import union_all
from riskloom.operators.sampling import TEST, TRAIN, poisson_copies, repeat_rows, subset
from riskloom.plans.experiments.selection import materialize_labelled_examples
from riskloom.plans.features.inputs import featured_feeds, featured_history
from riskloom.plans.lakehouse.scoring import PAYMENT_DETAIL_COLUMNS, publish_scores
from riskloom.plans.lakehouse.training import publish_model
from riskloom.schemas import COORDINATES, PAYMENT_KEY
from riskloom.scratch import materialize
from riskloom.session import concurrently
from riskloom.sources.lakehouse import Lakehouse

_SCORE_COLUMNS = ("fraud_probability", "prediction")


def fit_oversampled(examples: DataFrame) -> PipelineModel:
    """Fit the random forest with Poisson oversampling of the fraud rows."""
    return fit(repeat_rows(examples, poisson_copies()))


def assign_split() -> Column:
    """Return a column that assigns 20% of transaction IDs to ``TEST`` and the rest to ``TRAIN``."""
    return subset(["transaction_id"], sample_share=1.0)


def split_then_train(lake: Lakehouse, features_df: DataFrame) -> DataFrame:
    """Hold out 20% of transaction IDs before oversampling and training.

    Saves the model and its holdout metrics, and returns every usable payment with its score.
    """
    split_df = usable(features_df).withColumn("subset", assign_split())
    examples = materialize(split_df.drop(*COORDINATES))
    model = fit_oversampled(examples.filter(col("subset") == TRAIN))
    publish_model(lake, model, examples.filter(col("subset") == TEST))
    return score(model, examples).select(
        *PAYMENT_KEY, "amount", "source_tag", "fraud_label", "subset", *_SCORE_COLUMNS
    )


def score_and_publish(lake: Lakehouse, features_df: DataFrame) -> DataFrame:
    """Score with the saved model, write scores and alerts, and return scored and skipped rows."""
    scored_df = materialize(
        score(lake.model.load(), features_df).select(
            *PAYMENT_DETAIL_COLUMNS, *_SCORE_COLUMNS
        )
    )
    skipped_df = features_df.filter(~has_complete_features()).select(
        *PAYMENT_DETAIL_COLUMNS
    )
    publish_scores(lake, features_df, scored_df)
    return union_all([scored_df, skipped_df]).select(
        *PAYMENT_DETAIL_COLUMNS,
        col("prediction").isNull().alias("skipped"),
        *_SCORE_COLUMNS,
        coalesce(is_alert(), lit(False)).alias("is_alert"),
    )


def train_and_save_history_model(lake: Lakehouse, data_dir: str) -> None:
    """Train the random forest on all labelled historical payments and save it."""
    lake.model.save(
        fit_oversampled(
            materialize_labelled_examples(featured_history(lake.spark, data_dir))
        )
    )


@job
def train_leak_free(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on all labelled payments in the feeds, splitting before oversampling."""
    return split_then_train(
        Lakehouse(spark, output_dir), featured_feeds(spark, data_dir)
    )


@job
def score_new_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on the payment history and score every new payment once, labelled or not."""
    lake = Lakehouse(spark, output_dir)
    _, features_df = concurrently(
        spark,
        [
            lambda: train_and_save_history_model(lake, data_dir),
            lambda: featured_feeds(spark, data_dir),
        ],
    )
    return score_and_publish(lake, features_df)
