"""Temporary overrides of Spark session configuration."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def temporary_session_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a session config within a ``with`` block and restore its previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
