"""Helpers for small files and folders on any file system that Spark can write to."""

import re
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A path on shared cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def require_absent(self) -> None:
        """Raise `FileExistsError` if this path already exists."""
        if self.exists():
            raise FileExistsError(f"{self._location} already exists")

    def child_names(self) -> Iterator[str]:
        """Yield the non-hidden entry names in this folder, if it exists, in descending order."""
        # Glob results are sorted, so the last name is found without fetching all the others.
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", self._location)
        pattern = SharedPath(self._spark, f"{escaped_path}/*")._path
        for child in reversed(self._file_system.globStatus(pattern) or []):
            if not (name := child.getPath().getName()).startswith(("_", ".")):
                yield name

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def read_last_child(self) -> str | None:
        """Read the file whose name sorts last in this folder, or return None if there is none."""
        name = next(self.child_names(), None)
        return (
            SharedPath(self._spark, f"{self._location}/{name}").read_text()
            if name
            else None
        )

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write."""
        self.require_absent()
        folder = self._location.rpartition("/")[0]
        temp_path = SharedPath(self._spark, f"{folder}/_{uuid4().hex}")._path
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(f"another writer created {self._location} first")

    def starts_with(self, prefix: bytes) -> bool:
        """Return whether this file starts with `prefix`, decompressing based on its extension."""
        codec_factory = (
            self._spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        )
        codec = codec_factory(self._file_system.getConf()).getCodec(self._path)
        stream = self._file_system.open(self._path)
        try:
            stream = codec.createInputStream(stream) if codec else stream
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def parquet_row_count(self) -> int:
        """Return the row count from this Parquet file's footer."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(self._file_system.getConf(), self._path)
        try:
            return reader.getRecordCount()
        finally:
            reader.close()

    def move_to(self, destination: str) -> None:
        """Move this file or folder to `destination`, which must not already exist."""
        target = SharedPath(self._spark, destination)
        target.require_absent()
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self._location} to {destination}")

    def make_folder(self) -> "OwnFolder":
        """Create a new folder at this path."""
        self.require_absent()
        self._file_system.mkdirs(self._path)
        return OwnFolder(self._location, self._file_system, self._path)

    def make_temporary_folder(self) -> "OwnFolder":
        """Create a new folder at this path and mark it for deletion on application exit."""
        folder = self.make_folder()
        self._file_system.deleteOnExit(self._path)
        return folder


class OwnFolder:
    """A folder created by this application. The library never deletes anything else."""

    def __init__(self, location: str, file_system, path):
        self.location = location
        self._file_system = file_system
        self._path = path

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._path)
        self._file_system.delete(self._path, True)
