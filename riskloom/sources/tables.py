"""Versioned Parquet tables with atomic writes."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.sources.storage import Location
from riskloom.sources.versions import VersionProperties, Version, Versioned


class SchemaMismatchError(ValueError):
    """Raised when incoming data does not match the table's schema."""


@dataclass(frozen=True)
class StagedRows:
    """Rows already written as Parquet, with the target table's file system and partitioning."""

    folder: Location
    schema: StructType


Rows = DataFrame | StagedRows


class Table(Versioned):
    """A versioned table that supports full overwrites and appends."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.require_latest())

    def replace(
        self,
        rows: Rows,
        marks: VersionProperties | None = None,
        *,
        replace_schema: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``. Schema changes require ``replace_schema``."""
        self._publish(self._draft(self.latest(), rows, marks, replace_schema))

    def replace_along_with(
        self,
        df: DataFrame,
        sibling: "Table",
        transform: Callable[[DataFrame], DataFrame],
        marks: VersionProperties | None = None,
    ) -> None:
        """Overwrite this table, and ``sibling`` with ``transform`` applied to the written rows.

        Both writes become visible atomically when this table's version is committed.
        """
        primary = self._draft(self.latest(), df, marks)
        derived = sibling._draft(
            sibling.latest(), transform(self._scan(primary)), marks
        )
        sibling._publish(
            replace(derived, awaits=(self.location.name, primary.number, primary.token))
        )
        self._publish(primary)

    def append(self, rows: Rows, marks: VersionProperties | None = None) -> None:
        """Append ``rows``, creating the table if it does not exist."""
        previous = self.latest()
        staged = self._draft(previous, rows, marks)
        folders, props = (previous.folders, previous.marks) if previous else ({}, {})
        self._publish(
            replace(
                staged, folders=folders | staged.folders, marks=props | staged.marks
            )
        )

    def verify_files(self) -> None:
        """Raise if data files were removed, added or resized after they were committed."""
        if self.latest() is None and self.location.glob("*"):
            raise OSError(
                f"{self.location.path} holds files, but no version names them."
            )
        for folder, expected_size in self.require_latest().folders.items():
            location = self.location / folder
            if not location.exists() or location.size() != expected_size:
                raise OSError(
                    f"The files in {location.path} are not those that were published."
                )

    def _draft(
        self,
        previous: Version | None,
        rows: Rows,
        marks: VersionProperties | None,
        replace_schema: bool = False,
    ) -> Version:
        """Stage ``rows`` in a new folder and return the uncommitted version after ``previous``."""
        if previous and not replace_schema:
            self._check_schema(previous, rows)
        folder = self._new_folder()
        if isinstance(rows, StagedRows):
            rows.folder.make_folder()
            rows.folder.move_to(folder)
        else:
            rows.write.partitionBy(*self.partition_by).parquet(folder.path)
        layout = {"schema": rows.schema.jsonValue(), "partition_by": self.partition_by}
        sizes = {folder.name: folder.size()}
        return Version(self._number_after(previous), sizes, layout, marks or {})

    def _scan(self, version: Version) -> DataFrame:
        schema = StructType.fromJson(version.layout["schema"])
        reader = self.spark.read.schema(schema)
        reader = reader.options(ignoreCorruptFiles=False, ignoreMissingFiles=False)
        if version.layout["partition_by"]:
            reader = reader.option("basePath", self.location.path)
        paths = [(self.location / folder).path for folder in sorted(version.folders)]
        return reader.parquet(*paths).to(schema.toNullable())

    def _check_schema(self, version: Version, rows: Rows) -> None:
        expected = StructType.fromJson(version.layout["schema"]).simpleString()
        actual = rows.schema.simpleString()
        if expected != actual:
            raise SchemaMismatchError(
                f"{self.location.path} holds {expected}, not {actual}."
            )
