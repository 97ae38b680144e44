"""Directory and small-file operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A path on the cluster's storage, with an interface similar to ``pathlib.Path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme, for readers other than Spark."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def entries_backwards(self, suffix: str = "") -> Iterator[str]:
        """Yield each ``subfolder/name`` ending in ``suffix``, in descending order.

        Subfolders are listed lazily, so finding the latest entries of a long log doesn't require a full listing.
        """
        for subfolder in reversed(self.names()):
            names = reversed((self / subfolder).names())
            yield from (
                f"{subfolder}/{name}" for name in names if name.endswith(suffix)
            )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a new file. The file system rejects an existing path, so only one concurrent writer succeeds."""
        try:
            stream = self._files.create(self._path, False)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(str(self)) from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename this file or folder. Fails if the target exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class TemporaryFolder(Location):
    """A folder created by this process and deleted when Spark exits, or earlier by calling ``remove``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
