"""The stage: a landing zone for source files awaiting ingestion."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from farehouse.functions.casts import TIME_UNITS
from farehouse.functions.literals import ddl, text_literal
from farehouse.functions.text import regexp_full_match
from farehouse.operators.grouping import aggregate
from farehouse.operators.joins import broadcast_if_small
from farehouse.schemas import SOURCE_SCHEMA
from farehouse.sources.folders import Folder, escape_glob
from farehouse.sources.inspection import HIDDEN, inspect_files
from farehouse.sources.listing import list_tree, named_partitions

log = logging.getLogger(__name__)

ANY_PATH = "(?s).*"
# Matches empty and hidden files, which Spark's batch and streaming readers skip.
IS_IGNORED_FILE = f"(size_bytes = 0 OR file_path RLIKE {text_literal(HIDDEN.pattern)})"

_MAX_FILES_IN_WARNING = 20


class Stage(Protocol):
    """Interface for listing, inspecting and reading staged files during a load."""

    def files(self, pattern: str = ANY_PATH) -> DataFrame:
        """List matching files: ``file_path``, ``size_bytes``, ``content_hash``, ``last_modified``."""

    def inspect(self, files: DataFrame) -> DataFrame:
        """Fill in missing hashes; add ``row_count``, and a ``problem`` if a file cannot be read."""

    def read(self, inspected_files: DataFrame) -> list[DataFrame]:
        """Read valid files into one DataFrame per schema, with ``file_path`` and ``file_row``."""


def filter_by_path(df: DataFrame, pattern: str) -> DataFrame:
    """Return the rows whose ``file_path`` fully matches a regular expression."""
    return df.filter(regexp_full_match("file_path", pattern))


class FolderStage:
    """A stage of Parquet files at any depth under a root folder, with paths relative to the root.

    Files are listed, hashed and inspected on the executors. Each file's schema comes from its
    footer, and only the source fields are read. ``verify`` also decodes those fields before the
    load, to detect corrupt data in files with a valid footer. ``time_units`` maps path patterns to
    the unit of timestamps stored as plain integers: 's', 'ms', 'us' or 'ns'. Set
    ``has_row_numbers`` if the files already contain a ``file_row`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        verify: bool = True,
        time_units: Mapping[str, str] | None = None,
        has_row_numbers: bool = False,
    ):
        folder = Folder(spark, root)
        self.spark = spark
        self.root = folder.qualified().rstrip("/")
        self.verify = verify
        self.time_units = time_units or {}
        self.numbered = has_row_numbers
        self._fields = SOURCE_SCHEMA | (
            {"file_row": "bigint"} if has_row_numbers else {}
        )
        self._uri = folder.uri().rstrip("/")
        if not set(self.time_units.values()) <= TIME_UNITS.keys():
            raise ValueError(f"a time unit is one of {', '.join(TIME_UNITS)}")

    def files(self, pattern: str = ANY_PATH) -> DataFrame:
        """List matching files with UTC modification times. Hashes are null, as no file is opened.

        If the pattern specifies a partition such as ``puYear=2019``, other years are pruned.
        """
        if not Folder(self.spark, self.root).exists():
            raise FileNotFoundError(f"there is no stage at {self.root}")
        listing = list_tree(self.spark, self.root, named_partitions(pattern))
        return filter_by_path(listing, pattern).withColumn(
            "content_hash", lit(None).cast("string")
        )

    def inspect(self, files: DataFrame) -> DataFrame:
        unit_expr = "string(NULL)"
        for pattern, unit in reversed(list(self.time_units.items())):
            unit_expr = (
                f"if({regexp_full_match('file_path', pattern)}, '{unit}', {unit_expr})"
            )
        return inspect_files(
            files, self.root, self._fields, expr(unit_expr), self.verify
        )

    def read(self, inspected_files: DataFrame) -> list[DataFrame]:
        """Read valid files, scanning whole folders where possible and individual paths otherwise."""
        invalid_files = inspected_files.filter("problem IS NOT NULL").select(
            "file_path", "problem"
        )
        for path, error in invalid_files.orderBy("file_path").take(
            _MAX_FILES_IN_WARNING
        ):
            log.warning("skipping %s: %s", path, error)
        folder_expr = "left(file_path, length(file_path) - length(split_part(file_path, '/', -1)))"
        valid_files = inspected_files.filter("problem IS NULL").selectExpr(
            "*", f"{folder_expr} AS folder"
        )
        can_scan_folder = "count(*) OVER (PARTITION BY layout, folder) = folder_entries"
        scans = self._scans(valid_files, f"if({can_scan_folder}, folder, file_path)")
        # If a folder changed since listing, use file paths to avoid loading rows that aren't logged.
        if any(
            _get_scan_size_bytes(scan) != listed_bytes for scan, listed_bytes in scans
        ):
            scans = self._scans(valid_files, "file_path")
        return [self._with_lineage(scan) for scan, _ in scans]

    def arrivals(
        self, pattern: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Stream the ``file_path`` of each matching file as it arrives, without opening it."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = self.spark.readStream.format("binaryFile").schema(schema)
        files = self._watch(reader, pattern, max_files_per_trigger)
        return files.selectExpr(f"{self._file_path} AS file_path")

    def _scans(self, files: DataFrame, path_expr: str) -> list[tuple[DataFrame, int]]:
        """Return one scan per schema, paired with the total listed size of its files in bytes."""
        paths_by_schema = aggregate(
            files.withColumn("place", expr(path_expr)),
            ["layout"],
            "sort_array(collect_set(place))",
            "sum(size_bytes)",
        )

        def scan_paths(schema_json: str, paths: list[str]) -> DataFrame:
            schema = StructType.fromJson(json.loads(schema_json))
            if any(field.metadata.get("time_unit") == "ns" for field in schema):
                # Spark rejects nanosecond columns without this setting, read at scan execution time.
                self.spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
            full_paths = (escape_glob(f"{self.root}/{path}") for path in paths)
            return self.spark.read.schema(schema).parquet(*full_paths)

        return [
            (scan_paths(schema_json, paths), size)
            for schema_json, paths, size in paths_by_schema.collect()
        ]

    def _watch(
        self, reader: DataStreamReader, pattern: str, max_files_per_trigger: int | None
    ) -> DataFrame:
        """Stream matching files, pruned to the pattern's first partition at its existing depths."""
        source_glob = escape_glob(self.root)
        for key, value in list(named_partitions(pattern).items())[:1]:
            prefix_expr = f"substring_index(file_path, '{key}={value}/', 1)"
            depths = (
                self.files(pattern)
                .selectExpr(f"regexp_count({prefix_expr}, '/')")
                .distinct()
            )
            globs = [f"{'*/' * depth}*{key}={value}" for (depth,) in depths.collect()]
            source_glob += f"/{{{','.join(globs)}}}" if globs else ""
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        # By default Spark ignores a file that is over a week older than the newest it has seen.
        files = reader.options(recursiveFileLookup=True, maxFileAge="36500d").load(
            source_glob
        )
        return files.filter(regexp_full_match(self._file_path, pattern))

    def _with_lineage(self, df: DataFrame) -> DataFrame:
        row_index = "file_row" if self.numbered else "_metadata.row_index"
        return df.withColumns(
            {"file_path": expr(self._file_path), "file_row": expr(row_index)}
        )

    @property
    def _file_path(self) -> str:
        """SQL expression for the scanned file's path, relative to the stage root."""
        relative_path = f"substring(_metadata.file_path, {len(self._uri) + 2})"
        decoded_path = f"url_decode(replace({relative_path}, '+', '%2B'))"
        return (
            f"if(contains(_metadata.file_path, '%'), {decoded_path}, {relative_path})"
        )


@dataclass(frozen=True)
class TableStage:
    """A stage backed by a single exported table with ``file_path`` and ``file_row`` columns.

    Without a ``directory`` listing, files are inferred from the rows and assumed to be immutable.
    """

    rows: DataFrame
    directory: DataFrame | None = None

    def files(self, pattern: str = ANY_PATH) -> DataFrame:
        if self.directory is not None:
            return filter_by_path(self.directory, pattern)
        return filter_by_path(
            self.rows.select("file_path").distinct(), pattern
        ).selectExpr(
            "file_path",
            "bigint(NULL) AS size_bytes",
            "'' AS content_hash",
            "cast(NULL AS timestamp_ntz) AS last_modified",
        )

    def inspect(self, files: DataFrame) -> DataFrame:
        counts = aggregate(self.rows, ["file_path"], "count(*) AS row_count")
        return files.join(counts, "file_path", "left").selectExpr(
            "*", "string(NULL) AS problem"
        )

    def read(self, inspected_files: DataFrame) -> list[DataFrame]:
        """Semi-join rows to the file list; if it can't be broadcast, Spark splits skewed partitions."""
        paths = broadcast_if_small(inspected_files.select("file_path"))
        return [self.rows.join(paths, "file_path", "left_semi")]


def _get_scan_size_bytes(scan: DataFrame) -> int:
    """Return the total size of a scan's input files, which Spark lists only once."""
    return int(str(scan._jdf.queryExecution().analyzed().stats().sizeInBytes()))
