"""Lightweight metadata operations on any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Handles metadata only; Spark reads and writes the table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(location)
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location: str = self._fs.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether this location exists and is a directory."""
        return self._fs.isDirectory(self._path())

    def names(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether an entry called ``name`` exists."""
        return self._fs.exists(self._path(name))

    def make(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._path())

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if ``new_name`` already exists. Both names are relative to this directory."""
        if self.has(new_name):
            raise FileExistsError(f"{self.location}/{new_name}")
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"could not rename {name} to {new_name} in {self.location}")

    def _path(self, name: str = ""):
        return self._path_class(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A randomly named directory under ``parent`` that is deleted when its ``with`` block exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid.uuid4().hex}")

    def remove_at_exit(self) -> None:
        """Schedule deletion at application exit, for directories used without a ``with`` block."""
        self._fs.deleteOnExit(self._path())

    def __enter__(self) -> "TemporaryFolder":
        self.make()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._fs.delete(self._path(), True)
