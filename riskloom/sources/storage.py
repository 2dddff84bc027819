"""Path utilities for the session's configured Hadoop file system."""

import uuid
from collections.abc import Callable
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        return Location(self.spark, self.path.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every machine."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def depth(self) -> int:
        """Return the number of path components from the file system root."""
        return self.file_system.makeQualified(self.hadoop_path).depth()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this folder that match ``pattern``, sorted by name."""
        return [self._located(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> "Location | None":
        """Return the last :meth:`glob` match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return self._located(matches[len(matches) - 1]) if matches else None

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self) -> str:
        """Return the first line without a byte order mark, reading only the start of the file."""
        stream = self.file_system.open(self.hadoop_path)
        buffer = b""
        try:
            while b"\n" not in buffer and (chunk := stream.readNBytes(4096)):
                buffer += chunk
        finally:
            stream.close()
        return (
            buffer.partition(b"\n")[0]
            .removesuffix(b"\r")
            .decode("utf-8-sig", "replace")
        )

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_file = self.parent / f".draft-{uuid.uuid4().hex}"
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def create_folder(self, write_fn: Callable[["Location"], object]) -> None:
        """Populate a staging folder with ``write_fn``, then move it into place once complete."""
        staging_dir = self.parent / f"_drafts/{uuid.uuid4().hex}"
        write_fn(staging_dir)
        staging_dir.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this location to ``target``, raising if the target already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.make_folder()
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def _matches(self, pattern: str):
        return self.file_system.globStatus((self / pattern).hadoop_path) or []

    def _located(self, status: JavaObject) -> "Location":
        return Location(self.spark, status.getPath().toString())


def fingerprint_files(files: DataFrame) -> str:
    """Hash the paths, sizes and mtimes in a ``binaryFile`` listing without opening any files."""
    digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
    return files.agg(digest).first()[0] or "none"
