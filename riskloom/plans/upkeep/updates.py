"""Merging of chargebacks, corrections, late-arriving payments and voids into stored payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from riskloom.jobs import job
from riskloom.operators.duplicates import deduplicate_by_max
from riskloom.operators.joins import null_safe_join, union_all
from riskloom.operators.ordered import scan_groups
from riskloom.schemas import PAYMENT_KEY, PAYMENTS
from riskloom.sources.changes import ChangeTable
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse

VOID = "void"
UPDATE_ORDER = ("received_at", "update_id")

# A payment plus the metadata of its latest update. Voids are kept as tombstones, so an older
# update that arrives out of order cannot restore the payment.
ENTRY_SCHEMA = (
    StructType(list(PAYMENTS.fields))
    .add("received_at", "timestamp_ntz")
    .add("update_id", "long")
    .add("is_void", "boolean")
)


def payments_to_entries(payments: DataFrame) -> DataFrame:
    """Convert payments to ledger entries that any update overrides."""
    return payments.withColumn("is_void", lit(False)).to(ENTRY_SCHEMA)


def updates_to_entries(updates: DataFrame) -> DataFrame:
    """Convert updates to ledger entries."""
    return updates.withColumn("is_void", col("change_kind") == VOID).to(ENTRY_SCHEMA)


def deciding_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each payment."""
    return deduplicate_by_max(entries, PAYMENT_KEY, UPDATE_ORDER)


def merge_payment_updates(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge updates into payments and return the current state without persisting it."""
    latest_updates = deciding_entries(updates_to_entries(updates))
    unchanged = null_safe_join(
        payments, latest_updates.select(*PAYMENT_KEY), PAYMENT_KEY, "left_anti"
    )
    return unchanged.unionByName(
        latest_updates.filter("NOT is_void").select(*PAYMENTS.names)
    )


class PaymentLedger:
    """A payments table whose updates are idempotent and independent of order and batching."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ChangeTable(spark, path, ENTRY_SCHEMA, deciding_entries)

    def start_from(self, payments: DataFrame) -> None:
        """Initialise the table from existing payments. No-op if it is already in use."""
        self.table.start_from(lambda: payments_to_entries(payments))

    def apply(self, updates: DataFrame) -> None:
        """Upsert and void payments in a single append, without reading existing data."""
        self.table.append(updates_to_entries(updates))

    def payments(self) -> DataFrame:
        """Return the current non-void payments, each with its ``last_update_id``."""
        active_entries = self.table.read().filter("NOT is_void")
        return active_entries.select(
            *PAYMENTS.names, col("update_id").alias("last_update_id")
        )


def build_label_history(payments: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the label and void status of each updated payment."""
    state_columns = ("fraud_label", "is_void")
    update_entries = updates_to_entries(updates).withColumn(
        "fraud_label", when(~col("is_void"), col("fraud_label"))
    )
    updated_keys = updates.select(*PAYMENT_KEY).distinct()
    initial_entries = null_safe_join(
        payments_to_entries(payments), updated_keys, PAYMENT_KEY, "left_semi"
    )
    columns = [*PAYMENT_KEY, *UPDATE_ORDER, *state_columns]
    states = union_all(
        [initial_entries.select(columns), update_entries.select(columns).distinct()]
    )

    transitions = (
        scan_groups(states, PAYMENT_KEY, UPDATE_ORDER, previous=state_columns)
        .filter(~col("previous").eqNullSafe(struct(*state_columns)))
        .select(*columns, lit(1).alias("states"))
    )
    periods = scan_groups(
        transitions,
        PAYMENT_KEY,
        UPDATE_ORDER,
        sums=["states"],
        following=["received_at"],
    )
    return periods.selectExpr(
        *PAYMENT_KEY,
        "int(states_so_far) AS state_no",
        *state_columns,
        "received_at AS valid_from",
        "following.received_at AS valid_to",
    )


@job
def merge_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the payment history, apply its updates, and return the current payments."""
    ledger = PaymentLedger(spark, f"{Lakehouse(spark, output_dir).root}/books")
    ledger.start_from(read_input(spark, data_dir, "txn_history"))
    ledger.apply(read_input(spark, data_dir, "txn_updates"))
    return ledger.payments()


@job
def label_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label history of updated payments for point-in-time correct training."""
    history = read_input(spark, data_dir, "txn_history")
    return build_label_history(history, read_input(spark, data_dir, "txn_updates"))
