"""Intermediate tables of jobs with many steps, in the folder that ``spark.checkpoint.dir`` names.

A stored table cuts lineage and survives the loss of any executor. It also gives each side of a
later join its own shuffle, which adaptive execution needs in order to split a hot key.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from farehouse.operators.scratch import new_scratch_path
from farehouse.sources.folders import Folder, escape_glob

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new scratch directory, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._numbers = count()

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to the workspace, clean up its shuffle files and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        with _shuffle_cleanup_enabled(self._spark):
            df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        parent, _, name = self._folder.rpartition("/")
        Folder(self._spark, parent).remove(name)


def materialize_result(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a result that must outlive the workspace it was computed from."""
    return Workspace(df.sparkSession, purpose).store(df)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
