"""File system operations that Spark's readers and writers don't provide."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute URI, percent-encoded to match a scan's ``_metadata.file_path``."""
        return self._new_path(self.qualified()).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def create(self, child: str) -> None:
        self._fs.mkdirs(self._child(child))

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM: streaming tables have thousands of entries and Py4J calls are slow.
        to_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        to_scala_seq = getattr(self._jvm, "scala.Predef").genericWrapArray
        listing = to_scala_seq(to_paths(self._fs.listStatus(self._path))).mkString("\n")
        return [path.rpartition("/")[2] for path in listing.splitlines()]

    def rename(self, child: str, new_name: str) -> None:
        if not self._fs.rename(self._child(child), self._child(new_name)):
            raise OSError(
                f"could not rename {child} to {new_name} in {self.qualified()}"
            )

    def remove(self, child: str) -> None:
        self._fs.delete(self._child(child), True)

    def _child(self, name: str):
        return self._new_path(self._path, name)
