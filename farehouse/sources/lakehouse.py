"""Parquet tables in bronze, silver and gold layers, with atomic writes.

Spark's built-in overwrite truncates a table before rewriting it, and its append duplicates rows
when a job is rerun. To avoid both, each write goes to a hidden folder that is renamed on commit::

    silver/trips/00000001-replace-full/       superseded
    silver/trips/00000002-replace-full/       active base write
    silver/trips/00000003-append-week_02/     superseded by its revision
    silver/trips/00000003.1-append-week_02/   active append on top of the base write
    silver/trips/_00000004-append-week_03/    uncommitted, so never read

A write is committed only once its hidden folder no longer exists. This also works on object
stores, where a rename copies files one at a time. Each table supports one writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farehouse.functions.literals import ddl, identifier
from farehouse.operators.scratch import new_scratch_path, create_small_df
from farehouse.sources.folders import Folder, escape_glob

LAYERS = ("bronze", "silver", "gold")

_WRITE_FOLDER_PATTERN = re.compile(
    r"_?(\d{8})(?:\.(\d+))?-(replace|compact|append)-(\w+)", re.ASCII
)


class MissingTableError(LookupError):
    """Raised when a job requires a table that has not been written yet."""


@dataclass(frozen=True)
class TableSpec:
    """A table's layer, name and declared schema.

    If ``key`` is set, appends act as upserts: a new row replaces an earlier row with the same key.
    Files are partitioned by the ``partition`` column. The catalog view excludes that column and
    the ``unlisted`` columns, which are not present in every write.
    """

    layer: str
    name: str
    columns: dict[str, str]
    key: str | None = None
    partition: str | None = None
    unlisted: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def newest_row(self) -> str:
        """SQL aggregate selecting the latest row per key; write folders sort chronologically."""
        return f"max_by(struct({', '.join(self.columns)}), _metadata.file_path)"


@dataclass(frozen=True, order=True)
class Write:
    """A single table write. The label identifies its source: a load, batch or upstream write."""

    number: int
    revision: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        revision_suffix = f".{self.revision}" if self.revision else ""
        return f"{self.number:08d}{revision_suffix}-{self.kind}-{self.label}"


class Stamp(NamedTuple):
    """A table version. Its string form labels a downstream write that is current to that version."""

    number: int
    revision: int

    @classmethod
    def of(cls, writes: Sequence[Write]) -> "Stamp":
        return cls(writes[-1].number, max(write.revision for write in writes))

    @classmethod
    def parse(cls, label: str) -> "Stamp | None":
        match = re.fullmatch(r"through_(\d+)(?:_r(\d+))?", label)
        return match and cls(int(match[1]), int(match[2] or 0))

    def __str__(self) -> str:
        return f"through_{self.number}" + (
            f"_r{self.revision}" if self.revision else ""
        )


class Table:
    """Reader and writer for one table. Table state is derived entirely from folder names."""

    def __init__(self, lake: "Lakehouse", spec: TableSpec):
        self.spark = lake.spark
        self.spec = spec
        self.location = f"{lake.root}/{spec.layer}/{spec.name}"
        self._lake = lake
        self._folder = Folder(lake.spark, self.location)

    def writes(self) -> list[Write]:
        """Return the active writes, oldest first, or an empty list if the table doesn't exist."""
        folders = self._folders()
        committed = sorted(
            write for write in folders.values() if f"_{write.folder}" not in folders
        )
        latest = list({write.number: write for write in committed}.values())
        base_indices = [
            index for index, write in enumerate(latest) if write.kind != "append"
        ]
        return latest[max(base_indices, default=0) :]

    def stamp(self) -> str:
        """Return the current table version as a label for downstream writes."""
        return str(Stamp.of(self.required_writes()))

    def last_label(self) -> str | None:
        writes = self.writes()
        return writes[-1].label if writes else None

    def superseded_folders(self) -> list[str]:
        """Return the folders of superseded and abandoned writes, in a safe deletion order."""
        active_writes = self.writes()
        revisions = {write.number: write.revision for write in active_writes}
        return [
            f"{self.location}/{name}"
            for name, write in sorted(self._folders().items())
            if write.number <= max(revisions, default=0)
            and write.revision < revisions.get(write.number, write.revision + 1)
        ]

    def remove_own_superseded(self) -> None:
        """Delete only the superseded folders written by this run."""
        for folder in self.superseded_folders():
            if folder in self._lake.written:
                self._folder.remove(folder.rpartition("/")[2])

    def read(self, writes: Sequence[Write] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given writes. Later writes don't affect it."""
        if writes is None:
            writes = self.required_writes()
        if not writes:
            return create_small_df(self.spark, [], self.spec.columns)
        df = self.scan([write.folder for write in writes])
        if self.spec.key is None or len(writes) == 1:
            return df
        latest_row = expr(f"{self.spec.newest_row} AS newest")
        return df.groupBy(self.spec.key).agg(latest_row).select("newest.*")

    def read_or_empty(self) -> DataFrame:
        return self.read(self.writes())

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read all rows under the given table subfolders."""
        option = (
            "ignoreInvalidPartitionPaths"
            if self.spec.partition
            else "recursiveFileLookup"
        )
        reader = self.spark.read.schema(ddl(self.spec.columns)).option(option, True)
        return reader.parquet(
            *(escape_glob(f"{self.location}/{folder}") for folder in folders)
        )

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream the table's rows and later appends. Overwrites and revisions are not picked up."""
        base_write = self.required_writes()[0]
        reader = self.spark.readStream.schema(ddl(self.spec.columns))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        append_glob = "[0-9]???????-append-*"
        df = reader.parquet(
            f"{escape_glob(self.location)}/{{{base_write.folder},{append_glob}}}"
        )
        return df.filter(
            f"split_part(_metadata.file_path, '/', -2) >= '{base_write.folder}'"
        )

    def replace(self, df: DataFrame, label: str = "full") -> Write:
        """Create or overwrite the table with the given rows."""
        return self._write(df, self.next_write("replace", label))

    def append(self, df: DataFrame, label: str) -> Write:
        """Append rows idempotently, skipping them if an active write already has this label."""
        existing_write = next(
            (write for write in self.writes() if write.label == label), None
        )
        if existing_write:
            self.publish(self._lake.catalog_prefix)
        return existing_write or self._write(df, self.next_write("append", label))

    def revise(self, write: Write, df: DataFrame, label: str) -> Write:
        """Replace the rows of a single write, leaving the other writes unchanged."""
        return self._write(df, self.next_revision(write, label))

    def next_write(self, kind: str, label: str) -> Write:
        number = 1 + max(
            (existing.number for existing in self._folders().values()), default=0
        )
        return Write(number, 0, kind, label)

    def next_revision(self, write: Write, label: str) -> Write:
        revision = 1 + max(existing.revision for existing in self._folders().values())
        return Write(
            write.number, revision, write.kind.replace("compact", "replace"), label
        )

    def prepare(
        self,
        df: DataFrame,
        write: Write,
        partition_by: str | None = None,
        max_records_per_file: int = 0,
    ) -> str:
        """Write rows to a hidden folder and return its name; ``commit`` makes them visible.

        ``partition_by`` names an additional column to partition the output by.
        ``max_records_per_file`` limits the number of rows in each file.
        """
        if not _WRITE_FOLDER_PATTERN.fullmatch(write.folder):
            raise ValueError(
                f"a label takes letters, digits and underscores only: {write.label!r}"
            )
        cast_exprs = [
            f"cast({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.spec.columns.items()
        ]
        writer = df.selectExpr(*cast_exprs, *filter(None, [partition_by])).write
        writer.option("maxRecordsPerFile", max_records_per_file).parquet(
            f"{self.location}/_{write.folder}",
            partitionBy=partition_by or self.spec.partition,
        )
        return f"_{write.folder}"

    def commit(self, write: Write) -> Write:
        """Commit a prepared write, making it visible to readers."""
        self._folder.rename(f"_{write.folder}", write.folder)
        self._lake.written.add(f"{self.location}/{write.folder}")
        self.publish(self._lake.catalog_prefix)
        return write

    def publish(self, prefix: str | None) -> str | None:
        """Publish the current snapshot as a catalog view; return its name, or None if skipped."""
        folders = (
            ",".join(write.folder for write in self.writes())
            if prefix is not None
            else ""
        )
        if not folders:
            return None
        path_glob = identifier(f"{escape_glob(self._folder.qualified())}/{{{folders}}}")
        relation = f"parquet.{path_glob} WITH ('recursiveFileLookup' = 'true')"
        if self.spec.key is not None:
            dedup_sql = f"SELECT {self.spec.newest_row} AS newest FROM {relation} GROUP BY {self.spec.key}"
            relation = f"(SELECT newest.* FROM ({dedup_sql}))"
        hidden_columns = {self.spec.partition, *self.spec.unlisted}
        select_list = ", ".join(
            name for name in self.spec.columns if name not in hidden_columns
        )
        database = identifier(prefix + self.spec.layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        view = f"{database}.{self.spec.name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {relation}"
        )
        return f"{prefix}{self.spec}"

    def required_writes(self) -> list[Write]:
        writes = self.writes()
        if not writes:
            raise MissingTableError(
                f"{self.spec} has not been written to {self.location}"
            )
        return writes

    def _write(self, df: DataFrame, write: Write) -> Write:
        self.prepare(df, write)
        return self.commit(write)

    def _folders(self) -> dict[str, Write]:
        """Return all writes, including uncommitted ones, keyed by folder name."""
        matches = filter(
            None, map(_WRITE_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return {m[0]: Write(int(m[1]), int(m[2] or 0), m[3], m[4]) for m in matches}


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver and gold layers under one root folder; ``lake[spec]`` returns a table.

    If ``catalog_prefix`` is set, even to an empty string, every write also refreshes the table's
    view in the session catalog, such as ``gold.hourly_trip_metrics``.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = None
    written: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def scratch(
        cls, spark: SparkSession, catalog_prefix: str | None = None
    ) -> "Lakehouse":
        """Create an empty lakehouse in the session's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "lakehouse"), catalog_prefix)

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def create_layers(self) -> None:
        root = Folder(self.spark, self.root)
        for layer in LAYERS:
            root.create(layer)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, kept alongside the tables it tracks."""
        return f"{self.root}/streams/{name}"
