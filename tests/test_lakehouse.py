import shutil
from pathlib import Path

import pytest

from farehouse.operators.scratch import new_scratch_path, create_small_df
from farehouse.sources.catalog import publish_views
from farehouse.sources.lakehouse import LAYERS, Lakehouse, MissingTableError, TableSpec
from farehouse.streaming.sinks import (
    StreamConflictError,
    StreamRunner,
    SinkTarget,
    await_all,
)
from tests.compare import assert_same_rows

NUMBERS = TableSpec("silver", "numbers", {"id": "bigint"})
COPY = TableSpec("gold", "copy", {"id": "bigint"})
PRICES = TableSpec("gold", "prices", {"item": "string", "price": "double"}, key="item")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_create_layers_is_idempotent(spark, lake):
    lake.create_layers()
    lake[NUMBERS].replace(spark.range(2))
    lake.create_layers()
    assert {path.name for path in Path(lake.root).iterdir()} == set(LAYERS)
    assert ids(lake[NUMBERS].read()) == [0, 1]


def test_missing_table_error_includes_table_name(lake):
    with pytest.raises(MissingTableError, match="silver.numbers"):
        lake[NUMBERS].read()
    assert lake[NUMBERS].read_or_empty().dtypes == [("id", "bigint")]


def test_write_conforms_to_declared_schema(spark, lake):
    lake[NUMBERS].replace(spark.sql("SELECT 'x' AS other, 1 AS id"))
    assert_same_rows(lake[NUMBERS].read(), [(1,)])


def test_append_is_idempotent_per_label_until_replace(spark, lake):
    table = lake[NUMBERS]
    table.append(spark.range(0, 1), "first")
    table.append(spark.range(1, 2), "second")
    table.append(spark.range(0, 1), "first")
    snapshot_df = table.read()
    table.replace(spark.range(5, 6))
    table.append(spark.range(0, 1), "first")
    assert ids(snapshot_df) == [0, 1]
    assert ids(table.read()) == [0, 5]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "00000001-append-first",
        "00000002-append-second",
    ]


def test_failed_write_leaves_table_unchanged(spark, lake, stop_before):
    table = lake[NUMBERS]
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="simulated failure"):
        failing_expr = "if(id = 7, raise_error('simulated failure'), id) AS id"
        table.replace(spark.range(8).selectExpr(failing_expr))
    stop_before(NUMBERS)
    with pytest.raises(OSError, match="simulated stop"):
        table.append(spark.range(2, 3), "more")
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(2, 3), "more")
    assert ids(table.read()) == [0, 1, 2]


def test_partially_renamed_write_is_ignored(spark, lake, stop_before):
    table = lake[NUMBERS]
    table.replace(spark.range(1))
    stop_before(NUMBERS)
    with pytest.raises(OSError, match="simulated stop"):
        table.append(spark.range(1, 3, numPartitions=2), "more")
    # Object store renames are not atomic, so some files would already have been copied.
    temp_dir, final_dir = (
        Path(table.location, f"{prefix}00000002-append-more") for prefix in ("_", "")
    )
    final_dir.mkdir()
    shutil.copy(next(temp_dir.glob("part-*")), final_dir)
    assert ids(table.read()) == [0]
    table.append(spark.range(1, 3), "more")
    assert ids(table.read()) == [0, 1, 2]
    assert table.superseded_folders() == [str(final_dir), str(temp_dir)]


def test_append_rejects_path_traversal_in_label(spark, lake):
    with pytest.raises(ValueError, match="label"):
        lake[NUMBERS].append(spark.range(1), "../elsewhere")


def test_keyed_table_and_view_return_latest_row_per_key(spark, lake):
    table = lake[PRICES]
    table.replace(
        create_small_df(spark, [("a", 1.0), ("b", 2.0), (None, 3.0)], PRICES.columns)
    )
    table.append(
        create_small_df(spark, [("b", None), (None, 4.0)], PRICES.columns), "change"
    )
    expected = [("a", 1.0), ("b", None), (None, 4.0)]
    assert_same_rows(table.read(), expected)
    assert publish_views(lake, [NUMBERS, PRICES], "keyed_") == ["keyed_gold.prices"]
    assert_same_rows(spark.table("keyed_gold.prices"), expected)


def test_view_changes_only_when_published(spark, lake):
    lake[NUMBERS].replace(spark.range(1))
    publish_views(lake, [NUMBERS], "plain_")
    lake[NUMBERS].append(spark.range(1, 2), "more")
    assert ids(spark.sql("SELECT * FROM plain_silver.numbers")) == [0]
    publish_views(lake, [NUMBERS], "plain_")
    assert ids(spark.sql("SELECT * FROM plain_silver.numbers")) == [0, 1]


def test_stream_skips_superseded_and_uncommitted_writes(spark, lake, stop_before):
    table = lake[NUMBERS]
    table.append(spark.range(90, 91), "superseded")
    table.replace(spark.range(0, 1))
    await_all(StreamRunner(lake).append("copy", table.stream(), SinkTarget(COPY)))
    stop_before(NUMBERS)
    with pytest.raises(OSError, match="simulated stop"):
        table.append(spark.range(91, 92), "unfinished")
    table.append(spark.range(1, 2), "more")
    await_all(StreamRunner(lake).append("copy", table.stream(), SinkTarget(COPY)))
    assert ids(lake[COPY].read()) == [0, 1]


def test_stream_rejects_replaced_source_table(spark, lake):
    lake[NUMBERS].replace(spark.range(1))
    StreamRunner(lake).follow(NUMBERS)
    lake[NUMBERS].append(spark.range(1), "more")
    assert StreamRunner(lake).follow(NUMBERS).isStreaming
    lake[NUMBERS].replace(spark.range(1))
    with pytest.raises(StreamConflictError, match="silver.numbers"):
        StreamRunner(lake).follow(NUMBERS)


def test_stream_without_checkpoint_rejects_previously_written_sink(spark, lake):
    lake[NUMBERS].replace(spark.range(1))
    lake[COPY].append(spark.range(1), "copy_0")
    with pytest.raises(StreamConflictError, match="no checkpoint"):
        StreamRunner(lake).append("copy", lake[NUMBERS].stream(), SinkTarget(COPY))


def test_root_path_allows_glob_characters(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path / "lake [a] {b}"))
    lake[NUMBERS].replace(spark.range(2))
    [view] = publish_views(lake, [NUMBERS], "glob_")
    assert ids(lake[NUMBERS].read()) == ids(spark.table(view)) == [0, 1]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "work")
    second_path = new_scratch_path(spark, "work")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first_path != second_path and first_path.startswith(checkpoint_dir)
