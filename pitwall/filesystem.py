"""Path utilities for any Hadoop-compatible file system that Spark is configured to use."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or folder path. Pass `str(location)` to Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def beside(self, folder_name: str) -> "Location":
        """Return the path with the same base name inside the sibling folder `folder_name`."""
        parent = self._files.makeQualified(self._path).getParent().toString()
        return Location(self.spark, parent) / folder_name / self._path.getName()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, target: "Location") -> None:
        """Rename this path to `target`, raising `FileExistsError` if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def copy_to(self, target: "Location") -> None:
        """Copy a small file or folder, byte for byte, to a path that does not exist yet."""
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            False,
            self._files.getConf(),
        )

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Atomically create a small JSON file."""
        with self.draft() as temp_path:
            stream = self._files.create(temp_path._path, False)
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a hidden temporary sibling path, and rename it to this path only if the block succeeds."""
        temp_path = ManagedPath(self.spark, self._path.getParent().toString(), "_draft")
        try:
            yield temp_path
            temp_path.move_to(self)
        finally:
            temp_path.remove()


class ManagedPath(Location):
    """A new, uniquely named path under `parent`. Only managed paths support deletion."""

    def __init__(self, spark: SparkSession, parent: object, prefix: str):
        super().__init__(
            spark, f"{str(parent).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)


class NumberedEntries:
    """Files or folders numbered consecutively from 0, counted by exponential search to avoid a directory listing."""

    def __init__(self, folder: Location, prefix: str):
        self._folder, self._label = folder, prefix

    def name(self, number: int) -> str:
        return f"{self._label}-{number:012d}"

    def __getitem__(self, number: int) -> Location:
        return self._folder / self.name(number)

    def __len__(self) -> int:
        bound = 1
        while self[bound - 1].exists():
            bound *= 2
        return bisect_left(
            range(bound - 1),
            True,
            bound // 2,
            key=lambda number: not self[number].exists(),
        )

    def next(self) -> Location:
        return self[len(self)]

    def last(self) -> Location | None:
        count = len(self)
        return self[count - 1] if count else None
