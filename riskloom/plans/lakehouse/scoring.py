"""Batch scoring with the saved model, written to the scores table and the alert queue."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from riskloom.functions.risk import ALERT_THRESHOLD, is_alert, is_fraud
from riskloom.jobs import job
from riskloom.models.fitting import score
from riskloom.operators.joins import union_all
from riskloom.plans.lakehouse.gold import build_gold_lakehouse
from riskloom.plans.lakehouse.settings import DEFAULTS, Settings
from riskloom.plans.lakehouse.training import write_model
from riskloom.schemas import PAYMENT_KEY, SCORES
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.versions import VersionProperties

log = logging.getLogger(__name__)

PAYMENT_DETAIL_COLUMNS = (
    *PAYMENT_KEY,
    "amount",
    "transaction_type",
    "source_tag",
    "fraud_label",
)

# Property of the scores table that records which model version produced it.
MODEL_VERSION_PROPERTY = "model_version"


def publish_scores(
    lake: Lakehouse,
    input_df: DataFrame,
    scored_df: DataFrame,
    marks: VersionProperties | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> dict[str, int]:
    """Overwrite the scores and alerts tables, and return the scored, skipped and alert row counts.

    Alerts are derived from the written scores, so the model runs only once, and both tables are
    updated in one step. Rows of ``input_df`` without a score count as skipped. Computing the
    counts does not read any columns.
    """
    lineage = {MODEL_VERSION_PROPERTY: lake.model.require_latest().number}
    lake.scores.replace_along_with(
        scored_df.select(*SCORES.names),
        lake.alerts,
        lambda written_df: written_df.filter(is_alert(threshold)),
        lineage | (marks or {}),
    )

    datasets = {
        "offered": input_df,
        "scored": lake.scores.read(),
        "alerts": lake.alerts.read(),
    }
    tagged_df = union_all(
        df.select(lit(name).alias("part")) for name, df in datasets.items()
    )
    counts_df = tagged_df.agg(
        *(count_if(col("part") == name).alias(name) for name in datasets)
    )
    report = (
        counts_df.selectExpr("scored", "offered - scored AS skipped", "alerts")
        .first()
        .asDict()
    )
    log.info(
        "Scored %(scored)d rows, skipped %(skipped)d, raised %(alerts)d alerts.", report
    )
    return report


def write_scores(
    lake: Lakehouse,
    settings: Settings = DEFAULTS,
    marks: VersionProperties | None = None,
) -> dict[str, int]:
    """Score the stored Gold table with the saved model."""
    gold_df = lake.gold.read()
    scored_df = score(lake.model.load(), gold_df)
    return publish_scores(lake, gold_df, scored_df, marks, settings.alert_threshold)


def build_scored_lakehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Lakehouse:
    """Build Gold from the three feed tables, train the model, and write scores and alerts."""
    lake = build_gold_lakehouse(spark, data_dir, output_dir)
    write_model(lake)
    write_scores(lake)
    return lake


def read_stored_outcomes(lake: Lakehouse) -> DataFrame:
    """Return the stored copy count, score and alert flag for each scorable payment.

    The scores table contains every legitimate payment, so only fraud rows are needed from Silver.
    A single aggregation combines the three tables, shuffling the legitimate majority only once.
    """
    group_cols = [name for name in PAYMENT_DETAIL_COLUMNS if name != "fraud_label"]
    fraud_df = (
        lake.silver.read()
        .filter(is_fraud() & col("ts").isNotNull())
        .select(*PAYMENT_DETAIL_COLUMNS)
    )
    alerts_df = lake.alerts.read().select(*group_cols, lit(True).alias("is_alert"))
    return (
        union_all([lake.scores.read(), fraud_df, alerts_df])
        .groupBy(*group_cols)
        .agg(
            F.max("fraud_label").alias("fraud_label"),
            count("prediction").alias("copies"),
            *(
                F.max(name).alias(name)
                for name in ("fraud_probability", "prediction", "is_alert")
            ),
        )
        .fillna({"fraud_label": 0, "is_alert": False})
    )


@job
def score_and_alert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from feeds to alerts, and return each scorable payment's stored outcome."""
    return read_stored_outcomes(build_scored_lakehouse(spark, data_dir, output_dir))
