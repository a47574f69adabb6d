"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import os
import uuid

from pyspark.sql import SparkSession

# Writer options that skip the _SUCCESS marker, for output that is only read after the write returns.
WITHOUT_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class HadoopPath:
    """A file or directory on any file system that the cluster is configured for."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(jvm_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand the path as a glob and return all matching paths."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def last_match(self) -> str | None:
        """Expand the path as a glob and return the lexicographically last match, if any."""
        statuses = self._system.globStatus(self._path)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> bool:
        """Create the file atomically. Return False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._path.toUri().getScheme() != "file":
                return not self.exists() and self._system.rename(temp_path, self._path)
            # HDFS rename fails if the target exists. POSIX rename overwrites, but a hard link fails.
            os.link(temp_path.toUri().getPath(), self._path.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_path, False)


class TempFolder(HadoopPath):
    """A uniquely named temporary directory, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/jobsieve-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
