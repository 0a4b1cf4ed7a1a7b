"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_FILE_NAMES_PER_CALL = 10_000


def iter_input_file_chunks(df: DataFrame) -> Iterator[list[str]]:
    """Yield input file URIs in chunks, avoiding the per-file JVM call of ``DataFrame.inputFiles``."""
    to_scala_seq = getattr(df.sparkSession._jvm, "scala.Predef").genericWrapArray
    uris = to_scala_seq(df._jdf.inputFiles())
    for start in range(0, uris.length(), _FILE_NAMES_PER_CALL):
        yield uris.slice(start, start + _FILE_NAMES_PER_CALL).mkString("\n").split("\n")


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the size in bytes above which the session reads a file in multiple splits."""
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.files.maxPartitionBytes")
    )


def get_modification_time_ms(spark: SparkSession, uri: str) -> int:
    """Return the modification time in epoch milliseconds for a ``DataFrame.inputFiles`` URI."""
    java_uri = getattr(spark._jvm, "java.net.URI")(uri)
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(java_uri)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(path).getModificationTime()


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of :meth:`names`, if any, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically, raising ``FileExistsError`` if it already exists.

        HDFS enforces this in the rename itself. Where a rename overwrites, as on local disk or an
        object store, concurrent writers can race on the existence check and both succeed.
        """
        temp_path = self._child(f"draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._child(name)
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            self._fs.delete(temp_path, False)
            raise FileExistsError(target.toString())

    def move_child(self, name: str, new_name: str) -> None:
        """Move an entry to another path under this directory without overwriting an existing one."""
        target = self._child(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(target.toString())

    def child_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._new_child(prefix)
        self._fs.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        child = self._new_child(prefix)
        try:
            yield child.toString()
        finally:
            self._fs.delete(child, True)

    def _new_child(self, prefix: str):
        child = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        return child

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []
