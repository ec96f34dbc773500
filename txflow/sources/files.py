"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from txflow.session import is_local


def unique_name() -> str:
    """Generate a unique name, prefixed with a letter so it is never parsed as a number."""
    return f"r{uuid.uuid4().hex}"


class Location:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self.file_system = self.hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def require_shared(self) -> None:
        """Reject local paths on a cluster, unless an explicit ``file:`` scheme marks a shared mount."""
        is_implicitly_local = (
            self.file_system.getScheme() == "file" and not self.path.startswith("file:")
        )
        if is_implicitly_local and not is_local(self.spark):
            raise ValueError(f"executors can't reach the local folder {self.path}")

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden entries as Spark does."""
        return sorted(self._visible_names())

    def has_entries(self) -> bool:
        """Return whether the directory has a visible entry, stopping at the first one found."""
        return any(self._visible_names())

    def _visible_names(self) -> Iterator[str]:
        listing = (
            self.file_system.listStatusIterator(self.hadoop_path)
            if self.exists()
            else None
        )
        while listing and listing.hasNext():
            name = listing.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def relative(self, uris: list[str]) -> list[str]:
        """Convert file URIs reported by Spark to sorted paths relative to this directory."""
        root = self.file_system.makeQualified(self.hadoop_path).toUri().getPath()
        return sorted(
            unquote(urlsplit(uri).path).removeprefix(f"{root}/") for uri in uris
        )

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def drafted(self) -> Iterator[Location]:
        """Yield a hidden staging location in the same directory and rename it to this path on success."""
        parent = self.hadoop_path.getParent().toString() or "."
        staging = Location(self.spark, f"{parent}/_draft-{unique_name()}")
        yield staging
        staging.move_to(self)

    def read_json(self) -> Any:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Write ``content`` as JSON atomically via a staging file. Fail if this file already exists."""
        with self.drafted() as staging:
            stream = self.file_system.create(staging.hadoop_path, False)
            try:
                stream.write(bytearray(json.dumps(content).encode()))
            finally:
                stream.close()
