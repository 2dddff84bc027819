"""Training set sampling, train/test splitting and class rebalancing."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.risk import is_labelled
from riskloom.jobs import job
from riskloom.operators.sampling import (
    count_classes,
    class_weight,
    balancing_copies,
    repeat_rows,
    subset,
)
from riskloom.schemas import PAYMENT_KEY
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse
from riskloom.sources.tables import Table

log = logging.getLogger(__name__)


def write_balanced(payments_df: DataFrame, table: Table) -> DataFrame:
    """Write the labelled payments with the minority class oversampled to parity.

    Returns each payment's ``copies`` and a ``class_weight`` that can replace oversampling.
    """
    labelled_df = payments_df.filter(is_labelled())
    class_counts = count_classes(labelled_df)
    copies = balancing_copies(*class_counts)
    table.replace(repeat_rows(labelled_df, copies))
    log.info(
        "The balanced table has %d honest rows to %d fraud rows.",
        *count_classes(table.read()),
    )
    return labelled_df.select(
        *PAYMENT_KEY,
        "fraud_label",
        copies.cast("long").alias("copies"),
        class_weight(*class_counts).alias("class_weight"),
    )


@job
def sample_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the history and split it into train and test sets with disjoint transaction IDs."""
    subset_col = subset(["transaction_id"]).alias("subset")
    history_df = read_input(spark, data_dir, "txn_history")
    return history_df.select(*PAYMENT_KEY, "fraud_label", "source_tag", subset_col)


@job
def rebalance_to_parity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Oversample the history's minority class until the classes are approximately balanced."""
    table = Lakehouse(spark, output_dir).table("balanced")
    return write_balanced(read_input(spark, data_dir, "txn_history"), table)
