"""Incremental velocity updates for late-arriving, relocated and voided payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from riskloom.jobs import job
from riskloom.operators.duplicates import deduplicate_by_max
from riskloom.operators.joins import null_safe_join, union_all
from riskloom.operators.velocity import (
    VELOCITY_HORIZON,
    recompute_velocity,
    with_velocity,
)
from riskloom.plans.upkeep.updates import (
    ENTRY_SCHEMA,
    UPDATE_ORDER,
    payments_to_entries,
    deciding_entries,
    updates_to_entries,
)
from riskloom.schemas import PAYMENT_KEY
from riskloom.scratch import materialize
from riskloom.sources.changes import REVISION, ChangeTable, last_revisions
from riskloom.sources.inputs import read_input
from riskloom.sources.lakehouse import Lakehouse

_LOCATION_COLUMNS = (*PAYMENT_KEY, "lat", "lon")
_STORE_SCHEMA = (
    StructType(
        [ENTRY_SCHEMA[name] for name in (*_LOCATION_COLUMNS, *UPDATE_ORDER, "is_void")]
    )
    .add("tx_velocity", "long")
    .add(REVISION, "integer")
)
_VELOCITY_CHANGED = "old_velocity IS DISTINCT FROM tx_velocity"


class VelocityStore:
    """A table of payment locations, timestamps and velocities that always matches a full rebuild."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = ChangeTable(spark, path, _STORE_SCHEMA, last_revisions)

    def start_from(self, payments: DataFrame) -> None:
        """Initialise the table from existing payments. No-op if it is already in use."""
        self.table.start_from(lambda: with_velocity(payments_to_entries(payments)))

    def apply(self, updates: DataFrame) -> DataFrame:
        """Apply updates and return the payments whose velocity was added, changed or removed.

        Velocities are recomputed only for the grid cells and hours that a payment entered or
        left. Updates that change only a label or an amount trigger no recomputation.
        """
        stored = self.table.read(self.table.days_near(updates, VELOCITY_HORIZON))
        updated_keys = updates.select(*PAYMENT_KEY).distinct()
        before = materialize(
            null_safe_join(stored, updated_keys, PAYMENT_KEY, "left_semi")
        )
        versions = union_all(
            [before, updates_to_entries(updates).to(_STORE_SCHEMA)]
        ).drop("tx_velocity")
        old_velocities = before.select(*PAYMENT_KEY, "tx_velocity")
        after = materialize(
            null_safe_join(
                deciding_entries(versions), old_velocities, PAYMENT_KEY, "left"
            )
        )

        entries = union_all(
            [null_safe_join(stored, updated_keys, PAYMENT_KEY, "left_anti"), after]
        )
        active_entries = entries.filter("NOT is_void").withColumnRenamed(
            "tx_velocity", "old_velocity"
        )
        recomputed = recompute_velocity(
            active_entries, _diff_locations(before, after)
        ).filter(_VELOCITY_CHANGED)
        updated_entries = after.withColumns(
            {
                "old_velocity": col("tx_velocity"),
                "tx_velocity": when(~col("is_void"), col("tx_velocity")),
            }
        )
        # If a payment was both updated and recomputed, the recomputed row takes precedence.
        candidates = union_all(
            [updated_entries, recomputed.withColumn("restated", lit(True))]
        )
        revised = materialize(deduplicate_by_max(candidates, PAYMENT_KEY, ["restated"]))
        self.table.append(revised.withColumn(REVISION, lit(self.table.load_count())))

        return revised.filter(_VELOCITY_CHANGED).selectExpr(
            *PAYMENT_KEY,
            """CASE WHEN old_velocity IS NULL THEN 'added'
                    WHEN tx_velocity IS NULL THEN 'removed' ELSE 'changed' END AS effect""",
            "old_velocity",
            "tx_velocity AS new_velocity",
        )

    def velocities(self) -> DataFrame:
        """Return the velocity of each non-void payment."""
        return (
            self.table.read().filter("NOT is_void").select(*PAYMENT_KEY, "tx_velocity")
        )


@job
def refresh_velocity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store velocities for the payment history, apply updates, and return the velocity changes."""
    store = VelocityStore(spark, f"{Lakehouse(spark, output_dir).root}/velocities")
    store.start_from(read_input(spark, data_dir, "txn_history"))
    return store.apply(read_input(spark, data_dir, "txn_updates"))


def _get_active_locations(entries: DataFrame) -> DataFrame:
    return entries.filter("NOT is_void").select(*_LOCATION_COLUMNS)


def _diff_locations(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the symmetric difference of the active payment locations in the two snapshots."""
    locations = union_all([_get_active_locations(before), _get_active_locations(after)])
    return locations.groupBy(*_LOCATION_COLUMNS).count().filter("count = 1")
