"""Task-level file I/O on storage shared by all executors, for formats that Spark has no writer for."""

import re
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from stallbook.storage.files import Location


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified URI. Raises ``FileExistsError`` if it is not empty."""
    location = Location(spark, folder)
    if location.names():
        raise FileExistsError(folder)
    location.make_folder()
    return location.uri


def write_file_atomically(uri: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so that a failed task never leaves a partial file at ``uri``."""
    filesystem, path = _resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        file.write(content)
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to Arrow's ``s3``."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
