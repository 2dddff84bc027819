"""Append-only change tables that Spark merges on read."""

import uuid
from collections.abc import Callable, Collection, Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr, lit
from pyspark.sql.types import StructType

from riskloom.operators.duplicates import deduplicate_by_max
from riskloom.operators.joins import null_safe_join
from riskloom.schemas import PAYMENT_KEY
from riskloom.session import to_struct_type, setting
from riskloom.sources.storage import Location
from riskloom.sources.versions import VersionedFolder

# Ordering column for last-write-wins tables: the number of loads preceding the row's load.
REVISION = "revision"

_BASE = "base"

Days = Collection[date | None]


class ChangeTable:
    """A merge-on-read Parquet table partitioned as ``load=NAME/day=DATE``.

    Each load writes only its own rows. ``merge_fn`` merges all rows with the same ``keys`` into
    one. Those rows must have the same ``time_column`` value; without a time column, the table is
    not partitioned by day. :meth:`fold` compacts the table to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
        keys: Sequence[str] = PAYMENT_KEY,
        time_column: str | None = "ts",
    ):
        self.spark = spark
        self.schema = to_struct_type(schema)
        self.resolve = merge_fn
        self.keys = keys
        self.time_column = time_column
        self.storage = VersionedFolder(spark, path)
        if self.storage.latest() is None:
            self.storage.replace(Location.make_folder)

    def has(self, load_name: str) -> bool:
        return _get_load_location(self.storage.current(), load_name).exists()

    def load_count(self) -> int:
        return len(self.storage.current().glob("load=*"))

    def append(self, df: DataFrame, load_name: str | None = None) -> None:
        """Append rows atomically. Does nothing if a load with this name already exists."""
        folder = _get_load_location(
            self.storage.current(), load_name or uuid.uuid4().hex
        )
        if not folder.exists():
            folder.create_folder(lambda staging_dir: self._write(df, staging_dir))

    def start_from(self, build_base: Callable[[], DataFrame]) -> None:
        """Write the base load, which must have unique keys. Does nothing if any load exists."""
        if not self.load_count():
            self.append(build_base(), _BASE)

    def entries(self, days: Days | None = None) -> DataFrame:
        """Return the unmerged rows with their ``load``, optionally filtered to ``days``."""
        read_schema = (
            StructType(list(self.schema)).add("load", "string").add("day", "date")
        )
        df = self.spark.read.schema(read_schema).parquet(self.storage.current().path)
        if days is None:
            return df
        day = col("day")
        return df.filter(
            day.isin([*filter(None, days)]) | day.isNull() & lit(None in days)
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Return the merged rows, optionally filtered to ``days``. Only changed keys are merged."""
        df = self.entries(days)
        is_base = col("load") == _BASE
        base, changes = (
            df.filter(cond).select(self.schema.names) for cond in (is_base, ~is_base)
        )
        if not self.has(_BASE):
            return self.resolve(changes)
        changed_keys = changes.select(*self.keys).distinct()
        to_merge = null_safe_join(base, changed_keys, self.keys, "left_semi").union(
            changes
        )
        unchanged = null_safe_join(base, changed_keys, self.keys, "left_anti")
        return unchanged.unionByName(self.resolve(to_merge))

    def days_near(self, df: DataFrame, seconds: int) -> Days:
        """Return the dates within ``seconds`` (at most one day) of any timestamp in ``df``."""
        ts = col(self.time_column)
        margin = expr(f"INTERVAL {seconds} SECONDS")
        days = explode(array(ts - margin, ts, ts + margin).cast("array<date>"))
        return {day for (day,) in df.select(days).distinct().collect()}

    def fold(self) -> None:
        """Compact all loads into the base load, keeping their names as empty folders."""
        merged = self.read()
        loads = self.storage.current().glob("load=*")

        def write_compacted(folder: Location) -> None:
            self._write(merged, _get_load_location(folder, _BASE))
            for load in loads:
                (folder / load.name).make_folder()

        self.storage.replace(write_compacted)

    def _write(self, df: DataFrame, folder: Location) -> None:
        df = df.to(self.schema)
        if self.time_column is None:
            df.hint("rebalance").write.parquet(folder.path)
            return
        # Rebalancing writes one file per small day partition and splits large ones across tasks.
        # Opening a file costs the same at any size, so spread small partitions over all cores.
        with_day = df.withColumn("day", col(self.time_column).cast("date"))
        with setting(
            self.spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        ):
            with_day.hint("rebalance", "day").write.partitionBy("day").parquet(
                folder.path
            )


def last_revisions(payments: DataFrame) -> DataFrame:
    """Return the latest revision of each payment."""
    return deduplicate_by_max(payments, PAYMENT_KEY, [REVISION])


def _get_load_location(table_dir: Location, load_name: str) -> Location:
    return table_dir / f"load={quote(load_name, safe='')}"
