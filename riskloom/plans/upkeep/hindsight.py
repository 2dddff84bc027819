"""Point-in-time payment snapshots for training without look-ahead bias."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct, when

from riskloom.functions.clock import before
from riskloom.jobs import job
from riskloom.operators.joins import null_safe_join
from riskloom.plans.features.inputs import HOLDOUT_START
from riskloom.plans.upkeep.updates import (
    UPDATE_ORDER,
    payments_to_entries,
    updates_to_entries,
)
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input


def compare_point_in_time_labels(
    payments: DataFrame, updates: DataFrame, as_of_date: date
) -> DataFrame:
    """Return payments active at the start of ``as_of_date``, with their as-of and current labels.

    Late-arriving payments are included only if received before that date. Payments voided since
    then have a null current label.
    """
    state = struct(*UPDATE_ORDER, "is_void", "fraud_label", "amount", "source_tag")
    initial_states = payments_to_entries(payments.filter(before(as_of_date))).select(
        *PAYMENT_KEY, state.alias("booked")
    )
    updated_states = (
        updates_to_entries(updates.filter(before(as_of_date)))
        .groupBy(*PAYMENT_KEY)
        .agg(
            F.max(when(before(as_of_date, "received_at"), state)).alias("known"),
            F.max(state).alias("latest"),
        )
    )
    return (
        null_safe_join(initial_states, updated_states, PAYMENT_KEY, "full")
        .withColumns({name: coalesce(name, "booked") for name in ("known", "latest")})
        .filter("NOT known.is_void")
        .selectExpr(
            *PAYMENT_KEY,
            "known.source_tag",
            "known.amount",
            "known.fraud_label AS label_then",
            "if(latest.is_void, NULL, latest.fraud_label) AS label_now",
            "latest.is_void AS voided_since",
        )
    )


@job
def labels_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training labels as of the start of the holdout month with the current labels."""
    history = read_input(spark, data_dir, "txn_history")
    return compare_point_in_time_labels(
        history, read_input(spark, data_dir, "txn_updates"), HOLDOUT_START
    )
