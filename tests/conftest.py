import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from farehouse.sources.exports import EXPORT_SCHEMAS
from farehouse.sources.folders import Folder
from farehouse.sources.lakehouse import Lakehouse
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a DST time zone. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(data_root, tmp_path_factory) -> str:
    """Return a directory containing the smallest exports with edge-case rows appended."""
    edge_case_rows = {
        "bronze_trips": builders.make_edge_case_trips(),
        "staged_trips": builders.make_edge_case_staged_trips(),
        "staged_records": builders.make_edge_case_records(),
    }
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, columns in EXPORT_SCHEMAS.items():
        extra = builders.make_arrow_table(edge_case_rows.get(name, []), columns)
        base = pq.read_table(data_root / "sf0.001" / f"{name}.parquet").cast(
            extra.schema
        )
        pq.write_table(pa.concat_tables([base, extra]), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def stop_before(monkeypatch):
    """``stop_before(spec)`` makes the next write to that table fail just before it commits."""
    original_rename = Folder.rename
    tables_to_fail = set()

    def rename_or_fail(folder, child, new_name):
        table = ".".join(folder.qualified().split("/")[-2:])
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise OSError("simulated stop")
        original_rename(folder, child, new_name)

    monkeypatch.setattr(Folder, "rename", rename_or_fail)
    return lambda spec: tables_to_fail.add(str(spec))
