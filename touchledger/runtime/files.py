"""File operations on any file system that Spark can access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop-compatible file system: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified URI, as required by readers other than Spark."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def make_marker(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def copy_to(self, target: str) -> None:
        """Copy this file to `target` via a temporary file, so an existing target is never partially overwritten."""
        temp_file = SharedPath(self._spark, f"{target}.{uuid.uuid4().hex}.partial")
        input_stream = self._system.open(self._path)
        output_stream = temp_file._system.create(temp_file._path, False)
        self._spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
            input_stream, output_stream, self._settings, True
        )
        temp_file.rename_to(target)

    def rename_to(self, target: str) -> None:
        """Rename this file or folder within its file system, overwriting any existing file at `target`."""
        destination = self._hadoop.Path(target)
        if self._system.isDirectory(destination):
            raise IsADirectoryError(target)
        # A plain rename overwrites an existing file on local disk, but fails on HDFS and object stores.
        if not self._system.rename(self._path, destination):
            options = self._spark.sparkContext._gateway.new_array(
                self._hadoop.Options.Rename, 1
            )
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                self._system.getUri(), self._settings
            )
            file_context.rename(self._path, destination, options)


class ManagedFolder(SharedPath):
    """A folder created and owned by this application. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)

    @classmethod
    def under(cls, spark: SparkSession, parent: str, prefix: str) -> ManagedFolder:
        return cls(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
