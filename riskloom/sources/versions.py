"""Atomic, versioned commits for Spark output.

Spark's overwrite mode deletes a folder before rewriting it, so an interrupted job leaves nothing
to read. Here each write goes to a new folder and becomes visible only once a small, numbered
manifest references it. Older folders are retained. Assumes a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from riskloom.sources.storage import Location

VersionProperties = dict[str, str | float]

# Version property holding the fingerprint of the inputs that the version was built from.
BUILT_FROM = "built_from"


@dataclass(frozen=True)
class Version:
    """Metadata for one snapshot.

    ``folders`` maps its data folders to their sizes, ``layout`` describes how to read them, and
    ``marks`` holds properties committed with the data. If ``awaits`` references a sibling's version
    (by name, number and token), this version becomes visible only once that one is committed.
    """

    number: int
    folders: dict[str, int]
    layout: dict = field(default_factory=dict)
    marks: VersionProperties = field(default_factory=dict)
    token: str = field(default_factory=lambda: uuid.uuid4().hex)
    awaits: tuple[str, int, str] | None = None


class Versioned:
    """A folder whose contents are defined by its latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)

    def latest(self) -> Version | None:
        """Return the latest version, or None if nothing has been committed."""
        manifest = self.location.last("_versions/*.json")
        version = _read_version(manifest) if manifest else None
        while version and not self._counts(version):
            version = self._numbered(version.number - 1)
        return version

    def require_latest(self) -> Version:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(
                f"Nothing has been published at {self.location.path}."
            )
        return version

    def mark(self, name: str) -> str | float | None:
        """Return a property of the latest version, or None if it is not set."""
        version = self.latest()
        return version.marks.get(name) if version else None

    def leftovers(self, keep_versions: int = 2) -> list[Location]:
        """List folders that no recent version references, from superseded or interrupted writes.

        They are not deleted here, since only their owner knows whether readers still use them.
        """
        recent = map(
            _read_version, self.location.glob("_versions/*.json")[-keep_versions:]
        )
        referenced = {
            name for v in filter(None, [*recent, self.latest()]) for name in v.folders
        }
        return [
            folder
            for folder in self.location.glob("write=*")
            if folder.name not in referenced
        ]

    def _entry(self, number: int) -> Location:
        return self.location / f"_versions/{number:012d}.json"

    def _numbered(self, number: int) -> Version | None:
        manifest = self._entry(number)
        return _read_version(manifest) if manifest.exists() else None

    def _counts(self, version: Version) -> bool:
        if version.awaits is None:
            return True
        name, number, token = version.awaits
        dependency = Versioned(
            self.spark, (self.location.parent / name).path
        )._numbered(number)
        return dependency is not None and dependency.token == token

    def _new_folder(self) -> Location:
        return self.location / f"write={uuid.uuid4().hex}"

    def _number_after(self, previous: Version | None) -> int:
        """Return the next version number, skipping versions whose dependency never committed."""
        number = previous.number + 1 if previous else 0
        while (existing := self._numbered(number)) and not self._counts(existing):
            number += 1
        return number

    def _publish(self, version: Version) -> None:
        """Write the manifest, failing if another writer has already used this version number."""
        self._entry(version.number).create_text(json.dumps(asdict(version)))


class VersionedFolder(Versioned):
    """A folder of arbitrary files that is replaced atomically."""

    def replace(
        self,
        write_fn: Callable[[Location], object],
        marks: VersionProperties | None = None,
    ) -> None:
        """Populate a new folder with ``write_fn`` and commit it as the latest version."""
        number = self._number_after(self.latest())
        folder = self._new_folder()
        write_fn(folder)
        self._publish(Version(number, {folder.name: folder.size()}, marks=marks or {}))

    def current(self) -> Location:
        """Return the data folder of the latest version."""
        (folder,) = self.require_latest().folders
        return self.location / folder

    def built_from(
        self, fingerprint: str, write_fn: Callable[[Location], object]
    ) -> Location:
        """Return the folder for this input fingerprint, rebuilding it only if missing or stale."""
        if self.mark(BUILT_FROM) != fingerprint:
            self.replace(write_fn, {BUILT_FROM: fingerprint})
        return self.current()


def find_versioned_folders(spark: SparkSession, root: str) -> list[Versioned]:
    """Find all tables, models and other versioned folders one or two levels below ``root``."""
    root_dir = Location(spark, root)
    manifest_dirs = root_dir.glob("*/_versions") + root_dir.glob("*/*/_versions")
    return [
        Versioned(spark, manifest_dir.parent.path) for manifest_dir in manifest_dirs
    ]


def _read_version(entry: Location) -> Version:
    try:
        return Version(**json.loads(entry.read_text()))
    except (ValueError, TypeError) as error:
        raise OSError(f"{entry.path} is no version file: {error}") from error
