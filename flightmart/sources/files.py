"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark's readers ignore names that start with an underscore, so this prefix hides in-progress writes.
DRAFT_PREFIX = "_draft"

STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # Limit the input size of each micro-batch when processing a backlog.
    "maxBytesPerTrigger": str(64 * 1024**3),
    # By default, Spark silently skips files modified more than a week before the newest file.
    "maxFileAge": "36500d",
}


def parent_of(path: str) -> str:
    return path.rpartition("/")[0]


def literal_path(path: str) -> str:
    """Escape ``path`` so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


class Folder:
    """A folder on any file system accessible to Spark.

    An instance can delete only the paths it generated with ``new_child`` and their contents.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._as_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own: set[str] = set()
        self.path: str = self._fs.makeQualified(self._as_path(path)).toString()

    def resolve(self, path: str) -> str:
        """Return ``path`` unchanged if it has a URI scheme; otherwise resolve it relative to this folder."""
        return path if urlsplit(path).scheme else f"{self.path}/{path}"

    def new_child(self, prefix: str) -> str:
        """Generate a unique child path owned by this instance."""
        child = f"{self.path}/{prefix}-{uuid4().hex}"
        self._own.add(child)
        return child

    def new_temporary_child(self, prefix: str) -> str:
        """Create a unique child folder that is deleted when the Spark application exits."""
        child = self.new_child(prefix)
        self._fs.mkdirs(self._as_path(child))
        self._fs.deleteOnExit(self._as_path(child))
        return child

    def remove_if_own(self, child: str) -> None:
        """Delete ``child`` if it or its parent was generated by ``new_child``; otherwise do nothing."""
        if child in self._own or parent_of(child) in self._own:
            self._fs.delete(self._as_path(child), True)
            self._own.discard(child)

    def rename_own(self, child: str, name: str) -> None:
        """Move a ``new_child`` path to its final name with a single rename; raise if the target exists."""
        self._own.remove(child)
        if self.exists(name) or not self._fs.rename(
            self._as_path(child), self._as_path(f"{self.path}/{name}")
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create_once(self, name: str, write: Callable[[str], object]) -> str:
        """Return the path of child ``name``. If missing, ``write`` to a temporary path and rename it into place."""
        if not self.exists(name):
            temp_path = self.new_child(DRAFT_PREFIX)
            try:
                write(temp_path)
                self.rename_own(temp_path, name)
            finally:
                self.remove_if_own(temp_path)
        return f"{self.path}/{name}"

    def create(self) -> None:
        self._fs.mkdirs(self._as_path(self.path))

    def is_file(self) -> bool:
        return self._fs.isFile(self._as_path(self.path))

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._as_path(f"{self.path}/{name}"))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths that match ``pattern``, in ascending order."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def glob_at_any_depth(self, pattern: str) -> list[str]:
        """Recursively list the full paths of files and folders whose base name matches ``pattern``."""
        paths, depth_prefix = [], ""
        while self._matches(f"{depth_prefix}*"):
            paths += self.glob(depth_prefix + pattern)
            depth_prefix += "*/"
        return paths

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches ``pattern``, if any."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._as_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically; raise if it already exists."""
        temp_path = self.new_child(".draft")
        stream = self._fs.create(self._as_path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename_own(temp_path, name)

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._as_path(f"{literal_path(self.path)}/{pattern}"))
            or []
        )
