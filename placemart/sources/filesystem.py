"""Hadoop FileSystem operations that the DataFrame reader and writer APIs do not provide."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# HDFS rejects a rename onto an existing file, but the local file system does not, so serialize renames across threads.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI of the path, which must exist."""
        if not self._system.exists(self._path):
            raise FileNotFoundError(f"{self._path} does not exist")
        return self._system.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path)

    def byte_size(self) -> int:
        """Return the total size in bytes of the path, which may be a directory or a single file."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._place(temp_path, name)

    @contextmanager
    def draft_folder(self) -> Iterator[str]:
        """Yield a unique name for a hidden temporary subdirectory, and delete it recursively on exit."""
        name = f"_draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._child(name), True)

    def adopt(self, temp_path: str, name: str) -> None:
        """Rename the completed file at ``temp_path``, relative to this directory, to ``name`` without overwriting."""
        self._place(self._child(temp_path), name)

    def _place(self, temp_path, name: str) -> None:
        with _RENAME_LOCK:
            renamed = not self.has(name) and self._system.rename(
                temp_path, self._child(name)
            )
        if not renamed:
            error_class = FileExistsError if self.has(name) else OSError
            raise error_class(f"cannot create {name} in {self._path}")

    def _child(self, name: str):
        """Return a child path. The ``./`` prefix stops a colon in the name from being parsed as a scheme delimiter."""
        return self._new_path(self._path, f"./{name}")


class StagingFolder(Folder):
    """A new hidden staging directory under ``parent``. Only its creator writes to it, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/_draft-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()

    def discard(self, name: str) -> None:
        """Delete a subdirectory if it exists."""
        self._system.delete(self._child(name), True)

    def close(self) -> None:
        """Recursively delete the staging directory."""
        self._system.delete(self._path, True)


def list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan. The list stays in the JVM, which already has the file index."""
    spark = scan_df.sparkSession
    uris = getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, encoder).toDF(), spark
    ).toDF("uri")
