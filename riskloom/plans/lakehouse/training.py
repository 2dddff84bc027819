"""Training of the random forest fraud model on a sample of Gold."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from riskloom.functions.risk import is_fraud, is_legit
from riskloom.jobs import job
from riskloom.models.fitting import MODEL_FEATURES, fit, forest, score, usable
from riskloom.models.metrics import (
    CONFUSION_COUNTS,
    WEIGHTED_METRICS,
    evaluate,
    build_metric_report,
)
from riskloom.operators.duplicates import number_duplicates
from riskloom.operators.joins import union_all
from riskloom.operators.sampling import TEST, TRAIN, UNUSED, subset
from riskloom.plans.lakehouse.gold import build_gold_lakehouse
from riskloom.plans.lakehouse.settings import DEFAULTS, Settings
from riskloom.schemas import PAYMENT_KEY
from riskloom.scratch import materialize
from riskloom.session import concurrently, create_small_df
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.versions import VersionProperties


def sample_gold(gold_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sample Gold and assign a train/test ``subset``. Each fraud copy is sampled independently.

    Copies of one fraud can therefore leak across the split, which inflates the holdout metrics;
    see ``train_leak_free`` for metrics without this leakage.
    """
    features_df = usable(gold_df).select(*PAYMENT_KEY, "fraud_label", *MODEL_FEATURES)
    numbered_df = union_all(
        [
            features_df.filter(is_legit()),
            number_duplicates(features_df.filter(is_fraud())),
        ]
    )
    split_col = subset(
        [*PAYMENT_KEY, "occurrence"],
        settings.sample_share,
        settings.test_share,
        settings.seed,
    )
    return (
        numbered_df.withColumn("subset", split_col)
        .filter(col("subset") != UNUSED)
        .drop("occurrence")
    )


def publish_model(
    lake: Lakehouse,
    model: PipelineModel,
    holdout_df: DataFrame,
    marks: VersionProperties | None = None,
) -> DataFrame:
    """Save a model and its holdout metrics report, and return the single-row evaluation."""

    def evaluate_and_write_metrics() -> DataFrame:
        evaluation_df = evaluate(score(model, holdout_df))
        evaluation_df = create_small_df(
            lake.spark, [evaluation_df.first()], evaluation_df.schema
        )
        lake.metrics.replace(build_metric_report(evaluation_df), marks)
        return evaluation_df

    return concurrently(
        lake.spark, [evaluate_and_write_metrics, lambda: lake.model.save(model, marks)]
    )[0]


def write_model(
    lake: Lakehouse,
    settings: Settings = DEFAULTS,
    marks: VersionProperties | None = None,
) -> DataFrame:
    """Train on the stored Gold table, replace the saved model, and return the evaluation."""
    sample_df = materialize(sample_gold(lake.gold.read(), settings))
    train_df, holdout_df = (
        sample_df.filter(col("subset") == split) for split in (TRAIN, TEST)
    )
    model = fit(train_df, forest(settings.trees, settings.depth, settings.seed))
    evaluation_df = publish_model(lake, model, holdout_df, marks)
    return evaluation_df.select(
        train_df.agg(count("*")).scalar().alias("train_rows"),
        (col("frauds") + col("legit")).alias("test_rows"),
        *CONFUSION_COUNTS,
        *WEIGHTED_METRICS,
        "auc",
    )


@job
def train_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build Gold, train and save a random forest on a sample of it, and return holdout metrics."""
    return write_model(build_gold_lakehouse(spark, data_dir, output_dir))
