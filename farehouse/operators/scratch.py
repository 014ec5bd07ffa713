"""Shared scratch storage for intermediate results that must survive executor loss."""

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.functions.literals import ddl

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_local_default: str | None = None


def set_local_scratch_folder(path: str) -> None:
    """Name the scratch folder for sessions in local mode that have no checkpoint folder."""
    global _local_default
    _local_default = path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new location inside the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    base_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base_dir and sc.master.partition("[")[0] == "local":
        base_dir = _local_default
    if not base_dir:
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return f"{base_dir.rstrip('/')}/farehouse/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to avoid recomputing it on reuse."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], column_types: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a job on Python workers."""
    schema = StructType.fromDDL(ddl(column_types))
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
