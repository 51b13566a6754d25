"""Small-file operations through the Hadoop FileSystem API, so any path can be on HDFS or an object store."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

# Maximum number of concurrent file status requests.
CONCURRENT_REQUESTS = 16


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder on any file system available to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        # Looking up the fully qualified class name takes one JVM call; dotted access makes a slow call per segment.
        self._locate = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._locate(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def has(self, name: str) -> bool:
        return self._files.exists(self._location.suffix(f"/{name}"))

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return (
            self._files.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def file_count(self) -> int:
        """Count files recursively, including hidden files. On HDFS this takes a single request."""
        return self._files.getContentSummary(self._location).getFileCount()

    def modified_millis(self, paths: Sequence[str]) -> list[int]:
        """Return the modification times, in epoch milliseconds, of the given full ``paths`` under the folder."""
        mtimes = [0] * len(paths)

        def fetch_mtimes(start: int) -> None:
            for i in range(start, len(paths), CONCURRENT_REQUESTS):
                mtimes[i] = self._files.getFileStatus(
                    self._locate(paths[i])
                ).getModificationTime()

        with ThreadPoolExecutor(CONCURRENT_REQUESTS) as pool:
            list(pool.map(fetch_mtimes, range(min(len(paths), CONCURRENT_REQUESTS))))
        return mtimes

    def qualified(self) -> tuple[str, str]:
        """Return the fully qualified path, both unescaped and as a percent-encoded URI."""
        qualified_path = self._files.makeQualified(self._location)
        return qualified_path.toString(), qualified_path.toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        statuses = self._files.listStatus(self._location) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def find(self, name_pattern: str) -> Iterator[Folder]:
        """Yield entries whose names match a glob pattern, breadth-first. Other entries are never fetched from the JVM."""
        parent_glob = escape_glob(self.qualified()[0])
        while (
            matches := self._matches(f"{parent_glob}/{name_pattern}")
        ) or self._matches(f"{parent_glob}/*"):
            yield from (
                Folder(self.spark, status.getPath().toString()) for status in matches
            )
            parent_glob += "/*"

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._locate(pattern)) or []

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise ``OSError`` if ``new_name`` already exists or the rename fails."""
        source, target = (
            self._location.suffix(f"/{entry}") for entry in (name, new_name)
        )
        if self.has(new_name) or not self._files.rename(source, target):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}.")

    def write_json(self, name: str, value: object) -> None:
        stream = self._files.create(self._location.suffix(f"/{name}"), True)
        try:
            stream.write(json.dumps(value, default=str).encode() + b"\n")
        finally:
            stream.close()

    def read_json(self, name: str) -> object | None:
        """Parse a small JSON file. Return None if it is missing or was truncated by an interrupted write."""
        if not self.has(name):
            return None
        stream = self._files.open(self._location.suffix(f"/{name}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()


class StagingFolder(Folder):
    """A uniquely named temporary folder created by this run. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark, f"{parent.path}/{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)
