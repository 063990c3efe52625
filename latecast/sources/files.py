"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

WRITE_BYTES = 1 << 20


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_file(self) -> bool:
        return self._system.isFile(self._handle)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if there is no such directory."""
        if not self._system.isDirectory(self._handle):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._handle).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_parquet(self, table: pa.Table) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, row_group_size=50_000)
        self.write_bytes(buffer.getvalue().to_pybytes())

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically by renaming a temporary file. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = self._handle.suffix(".draft")
        stream = self._system.create(temp_path, True)
        try:
            for offset in range(0, len(content), WRITE_BYTES):
                stream.write(bytearray(content[offset : offset + WRITE_BYTES]))
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._handle):
            raise OSError(f"could not create {self.path}")

    def unique_child(self, prefix: str) -> "Location":
        """Return a unique path in this directory, named with `prefix` and a UUID."""
        return self / f"{prefix}-{uuid.uuid4().hex}"


class OwnFolder(Location):
    """A newly created, uniquely named temporary directory, deleted by `discard` or on application exit."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent.unique_child(prefix).path)
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)

    def discard(self) -> None:
        self._system.delete(self._handle, True)
        self._system.cancelDeleteOnExit(self._handle)
