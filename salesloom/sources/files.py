"""Hadoop FileSystem helpers for directories and small files on HDFS, object stores or disk."""

import uuid

from pyspark.sql import SparkSession


class FilePath:
    """A file or directory, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, encoded as in `DataFrame.inputFiles`."""
        return self._system.makeQualified(self._path).toUri().toString()

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the scheme, without URL encoding."""
        return self._system.makeQualified(self._path).toString()

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time, used to detect that a file was replaced."""
        status = self._system.getFileStatus(self._path)
        return status.getLen(), status.getModificationTime()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def holds_only(self, pattern: str) -> bool:
        """Return whether every entry in the directory matches the glob pattern."""
        glob_filter = getattr(self._spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        matches = self._system.listStatus(self._path, glob_filter)
        return len(matches) == len(self._system.listStatus(self._path))

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_atomically(self, text: str) -> None:
        """Create the file atomically by renaming a temporary file. Fails if it already exists."""
        parent_dir = self._path.getParent().toString()
        temp_file = FilePath(self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def move_to(self, target: "FilePath") -> None:
        """Move the file or directory to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Recursively delete a scratch path created by this application."""
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark a scratch path created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path)
