"""Small-file operations on the cluster's shared file system (HDFS, an object store or a mounted disk)."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def last_number(exists: Callable[[int], bool]) -> int:
    """Return the last file number in a gapless sequence from 1, or 0. Exponential search avoids a directory listing."""
    last, step = 0, 1
    while step:
        if exists(last + step):
            last, step = last + step, step * 2
        else:
            step //= 2
    return last


class SharedPath:
    """A path resolved through the session's Hadoop configuration, the same way Spark resolves it."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def without_scheme(self) -> str:
        """Return the path component of the URI."""
        return self._path.toUri().getPath()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file."""
        return self._system.isFile(self._path)

    def require(self, description: str) -> None:
        """Raise FileNotFoundError, with `description` in the message, if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found at {self}")

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        self.require("file")
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a new file atomically by renaming a temporary file. Raises FileExistsError if it already exists."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename without overwriting. Raises FileExistsError if the target already exists."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self} to {target}")

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        folder = OwnFolder(self._spark, f"{self}/{prefix}-{uuid.uuid4().hex}")
        folder.make_folder()
        return folder


class OwnFolder(SharedPath):
    """A directory created by this run. The library never deletes any other kind of path."""

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
