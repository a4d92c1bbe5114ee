"""Path utilities for any file system that Spark can access."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Directory in a streaming destination that identifies the checkpoint of the job writing to it.
OWNER_FOLDER = "_owner"


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def sibling(self, name: str) -> Location:
        return Location(self.spark, self.path.removesuffix(self.name) + name)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def is_local(self) -> bool:
        return self._file_system.getUri().getScheme() == "file"

    def fixed_depth(self) -> int:
        """Count the components of the absolute path, stopping before the first one that contains a glob."""
        absolute_path = (
            self._file_system.makeQualified(self._hadoop_path).toUri().getPath()
        )
        return re.split(r"[*?\[{]", absolute_path.rstrip("/") + "/")[0].count("/") - 1

    def resolved(self) -> Location:
        """Return this location with mount points and symlinks resolved. The path must exist."""
        return Location(
            self.spark, self._file_system.resolvePath(self._hadoop_path).toString()
        )

    def resolved_uri(self) -> str:
        """Return the ``resolved`` path as a percent-encoded URI for non-Hadoop clients."""
        return self.resolved()._hadoop_path.toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return sorted(path.rpartition("/")[2] for path in self._paths(statuses))

    def numbers(self, prefix: str) -> list[int]:
        """Return the sorted numeric suffixes of the entries named ``<prefix><number>``."""
        suffixes = (
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        )
        return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())

    def _paths(self, statuses) -> list[str]:
        return _java_array_to_strings(
            self.spark, self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        )

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"could not make {self}")

    def read_bytes(self, max_bytes: int = 2**31 - 1) -> bytes:
        """Read up to ``max_bytes`` bytes from the start of this file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def write_bytes(self, data: bytes) -> None:
        """Create or overwrite this file with ``data``. Intended for the library's own small metadata files."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(data)
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Return the JSON object in this file, or an empty dict if the file does not exist."""
        return json.loads(self.read_bytes()) if self.exists() else {}

    def write_json(self, value: dict) -> None:
        self.write_bytes(json.dumps(value).encode())

    def matching(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path)
        depth = pattern.count("/") + 1
        matches = [] if statuses is None else self._paths(statuses)
        return ["/".join([self.path, *path.split("/")[-depth:]]) for path in matches]

    def touch(self, epoch_seconds: float) -> None:
        """Set the modification time of a file that this run has written."""
        self._file_system.setTimes(self._hadoop_path, round(epoch_seconds * 1000), -1)

    def rename(self, target: Location) -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")

    @contextmanager
    def staging(self, beside: bool = False) -> Iterator[Location]:
        """Yield a new hidden staging path in or ``beside`` this directory, and delete any leftovers on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        staging = self.sibling(name) if beside else self / name
        try:
            yield staging
        finally:
            self._file_system.delete(staging._hadoop_path, True)

    def become_one_of(self, targets: Iterable[Location]) -> bool:
        """Rename this staging directory to the first available target. Return False if all already exist."""
        for target in targets:
            if target.exists():
                continue
            self.rename(target)
            # If a concurrent writer has just created the target, the rename nests this directory inside it.
            if not (target / self.name).exists():
                return True
            (target / self.name).rename(self)
        return False

    def write_once(self, write_fn: Callable[[str], None]) -> bool:
        """Atomically create this directory from the output of ``write_fn(path)``.

        Files are written to a hidden staging directory that is then renamed, so readers never see
        partial output. Return False, with nothing changed, if the directory already exists.
        """
        if self.exists():
            return False
        with self.staging(beside=True) as staging:
            write_fn(staging.path)
            return staging.become_one_of([self])


class Marker:
    """An empty marker directory that exists until its creator removes it."""

    def __init__(self, parent: Location, name: str):
        self._location = parent / name
        self._location.make_folder()

    def remove(self) -> None:
        self._location._file_system.delete(self._location._hadoop_path, False)


def input_files(df: DataFrame) -> list[str]:
    """List the input files of ``df`` without opening them. File sink output is listed from its manifest."""
    return _java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to strings, joining it in the JVM to avoid a Py4J round trip per element."""
    joined = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(java_array).mkString("\n")
    )
    return [item for item in joined.split("\n") if item]
