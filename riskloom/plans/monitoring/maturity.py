"""Label maturity: how long chargebacks take to arrive, and so when fraud labels are reliable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, map_from_arrays

from riskloom.functions.risk import is_chargeback
from riskloom.jobs import job
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input

MATURITY_DAYS = (1, 7, 14, 30, 60, 90)


def compute_chargeback_maturity(
    updates: DataFrame, maturity_days: Sequence[int] = MATURITY_DAYS
) -> DataFrame:
    """Compute the share of chargebacks received within each maturity period, per source.

    Only each payment's first chargeback is counted. Payments with a null timestamp are excluded.
    """
    first_chargebacks = (
        updates.filter(is_chargeback() & col("ts").isNotNull())
        .groupBy("source_tag", *PAYMENT_KEY)
        .agg(F.min("received_at").alias("received_at"))
    )
    received_counts = [
        expr(f"count_if(received_at - ts <= INTERVAL {days} DAYS)")
        for days in maturity_days
    ]
    per_source = first_chargebacks.groupBy("source_tag").agg(
        count("*").alias("chargebacks"),
        map_from_arrays(lit(list(maturity_days)), array(*received_counts)).alias(
            "known_after"
        ),
    )
    return per_source.select(
        "source_tag", explode("known_after").alias("days", "known"), "chargebacks"
    ).withColumn("known_share", col("known") / col("chargebacks"))


@job
def label_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of chargebacks received 1 to 90 days after the payment."""
    return compute_chargeback_maturity(read_input(spark, data_dir, "txn_updates"))
