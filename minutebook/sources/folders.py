"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession

# Unlike HDFS, most file systems don't check for an existing target atomically with the rename.
_create_lock = threading.Lock()


class Folder:
    """A path on any Hadoop-compatible file system. Writes are staged in ``_staging``, which Spark's readers skip."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """List the names of the entries in this folder."""
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def create(self) -> None:
        """Create the folder if it doesn't exist."""
        self._files.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        """Read the small file ``name`` into a string."""
        with closing(self._files.open((self / name)._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create the small file ``name``. Return ``False`` if it already exists."""
        staging_file = self / _new_staging_path()
        target = self / name
        with closing(self._files.create(staging_file._path, False)) as stream:
            stream.write(text.encode())
        with _create_lock:
            return staging_file._rename(target)

    def write_once(
        self, key: str, write_fn: Callable[[str], None], target: Folder
    ) -> None:
        """Call ``write_fn`` with a staging path and move its output into ``target``, idempotently per ``key``.

        A marker file records the first fully written staging path. After a failure at any step, a retry
        moves the remaining staged files, so this is safe even where directory renames aren't atomic.
        """
        marker_path = f"_staging/{key}.receipt"
        if not (self / marker_path).exists():
            staging_path = _new_staging_path()
            write_fn(f"{self.path}/{staging_path}")
            self.create_text(marker_path, staging_path)
        (self / self.read_text(marker_path)).move_into(target)

    def move_into(self, target: Folder) -> None:
        """Recursively move this path, if it exists, to ``target`` without overwriting existing files."""
        if (
            self.exists()
            and not self._rename(target)
            and self._files.isDirectory(self._path)
        ):
            for name in self.names():
                (self / name).move_into(target / name)

    def _rename(self, target: Folder) -> bool:
        self._files.mkdirs(target._path.getParent())
        if not target.exists() and self._files.rename(self._path, target._path):
            return True
        if not target.exists():
            raise OSError(f"could not rename {self.path} to {target.path}")
        return False


class ScratchFolder(Folder):
    """A randomly named temporary folder under ``parent``, deleted by :meth:`discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/minutebook-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def _new_staging_path() -> str:
    return f"_staging/_{uuid.uuid4().hex}"
