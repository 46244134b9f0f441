"""Path utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", text)


@dataclass(frozen=True)
class Location:
    """A file or directory path, used for listings and small JSON documents. Table data always goes through Spark."""

    spark: SparkSession
    path: str
    parent: "Location | None" = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @cached_property
    def hadoop_path(self) -> Any:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> Any:
        if self.parent:
            return self.parent.file_system
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path without the URI scheme or host."""
        return self.file_system.makeQualified(self.hadoop_path).toUri().getPath()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self.file_system.globStatus((self / pattern).hadoop_path)
        if statuses is None:
            return []
        # Join the paths in the JVM to fetch them in one Py4J call instead of one per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in listing.split("\0") if path
        )

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self.file_system.getFileStatus(self.hadoop_path).getModificationTime()

    def set_modified_at(self, epoch_millis: int) -> None:
        self.file_system.setTimes(self.hadoop_path, epoch_millis, -1)

    def touch(self) -> None:
        """Overwrite this path with an empty file, since object stores can't update a modification time in place."""
        self.file_system.create(self.hadoop_path, True).close()

    def read_json(self) -> Any:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, document: Any) -> None:
        """Atomically create a JSON file by writing a temporary file and renaming it."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(
            self.spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}", self.parent
        )
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def latest_document(self) -> Any:
        """Return the highest-numbered JSON document in this directory, or None if there are none."""
        names = self.names("[0-9]*.json")
        return (self / names[-1]).read_json() if names else None

    def add_document(self, document: Any, version: int | None = None) -> None:
        """Write the next numbered JSON document, keeping earlier ones. Pass ``version`` to skip the listing."""
        if version is None:
            names = self.names("[0-9]*.json")
            version = int(names[-1].removesuffix(".json")) + 1 if names else 0
        (self / f"{version:08d}.json").create_json(document)

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)
