"""Reconcile mobile-money balance changes against transaction amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nanvl, try_divide, when

from riskloom.functions.numbers import to_int_hundredths
from riskloom.jobs import job
from riskloom.sources.inputs import read_input

# The only transaction type that credits the originating account. All others debit it.
DEPOSIT = "CASH_IN"


def reconcile_balances(wallet_txns: DataFrame) -> DataFrame:
    """Aggregate payments, fraud and discrepancies in cents by type and reconciliation status.

    The status is ``adds_up`` if the balance change matches the amount, ``emptied`` if the payment
    exceeded the balance and left it at zero, ``unknown`` if a value is missing, and ``mismatch``
    otherwise.
    """
    amount, old_balance, new_balance = (
        to_int_hundredths(nanvl(name, lit(None)))
        for name in ("amount", "old_balance", "new_balance")
    )
    signed_amount = when(col("txn_type") == DEPOSIT, amount).otherwise(-amount)
    discrepancy = col("gap")
    status = (
        when(discrepancy.isNull(), "unknown")
        .when(discrepancy == 0, "adds_up")
        .when((col("new_balance") == 0) & (discrepancy > 0), "emptied")
        .otherwise("mismatch")
    )
    labelled_count = count_if(col("is_fraud").isin(0, 1))
    fraud_count = count_if(col("is_fraud") == 1)
    return (
        wallet_txns.withColumn("gap", new_balance - old_balance - signed_amount)
        .groupBy("txn_type", status.alias("finding"))
        .agg(
            count("*").alias("payments"),
            fraud_count.alias("frauds"),
            try_divide(fraud_count, labelled_count).alias("fraud_rate"),
            F.sum(F.abs(discrepancy)).alias("gap_cents"),
        )
    )


@job
def balance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile mobile-money balances and report the fraud rate by reconciliation status."""
    return reconcile_balances(read_input(spark, data_dir, "wallet_txns"))
