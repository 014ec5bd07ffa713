"""Exactly-once streaming sinks for lakehouse tables."""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.operators.scratch import cached
from farehouse.sources.folders import Folder
from farehouse.sources.lakehouse import Lakehouse, TableSpec


class StreamConflictError(RuntimeError):
    """Raised when a stream cannot continue without losing or duplicating rows."""


@dataclass(frozen=True)
class SinkTarget:
    """A table to append to and the transform applied to each micro-batch (identity by default)."""

    spec: TableSpec
    rows_of: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries into a lakehouse. Each resumes from the checkpoint for its name.

    If ``every`` is a trigger interval, such as '1 minute', queries run until stopped. Otherwise
    they process the available data and terminate. ``state_partitions`` defaults to one per core,
    with a minimum of eight, and is fixed when a query first starts.
    """

    lake: Lakehouse
    every: str | None = None
    state_partitions: int | None = None

    def follow(self, spec: TableSpec, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing rows and subsequent appends as a stream.

        Streams cannot retract rows. Raises ``StreamConflictError`` if the table was rewritten, or
        replaced since it was first streamed, because its rows would be miscounted.
        """
        table = self.lake[spec]
        stream_df = table.stream(files_per_batch)
        first_write_dir = table.writes()[0].folder
        if any(write.revision or write.kind == "compact" for write in table.writes()):
            raise StreamConflictError(
                f"{spec} was rewritten, which streams cannot follow"
            )
        marker_dir = Folder(self.lake.spark, self.lake.stream_checkpoint(str(spec)))
        if marker_dir.names() not in ([], [first_write_dir]):
            raise StreamConflictError(
                f"{spec} was replaced after streams began to follow it"
            )
        marker_dir.create(first_write_dir)
        return stream_df

    def append(
        self,
        name: str,
        stream_df: DataFrame,
        *targets: SinkTarget,
        rereads: Callable[[], bool] = lambda: False,
        then: Callable[[Lakehouse], object] = lambda lake: None,
    ) -> StreamingQuery:
        """Append each micro-batch to the targets, labelled by batch ID so replays are idempotent.

        Raises ``StreamConflictError`` if the stream has written before but has no checkpoint: batch
        IDs would restart, and the targets would mistake new batches for replays. ``rereads`` is
        called before each batch and returns whether it will be read more than once; only then is
        it cached. Targets are written in order, followed by ``then``, which must be idempotent.
        """
        sinks = [(self.lake[target.spec], target.rows_of) for target in targets]
        if not Folder(self.lake.spark, self.lake.stream_checkpoint(name)).names():
            for table, _ in sinks:
                if any(
                    write.label.rpartition("_")[0] == name for write in table.writes()
                ):
                    raise StreamConflictError(
                        f"{name} has fed {table.spec} but has no checkpoint"
                    )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df) if rereads() else nullcontext():
                for table, transform in sinks:
                    table.append(transform(batch_df), f"{name}_{batch_id}")
            then(self.lake)

        return self.start(name, stream_df, "append", write_batch)

    def keep_current(
        self,
        name: str,
        aggregated_df: DataFrame,
        write_snapshot: Callable[[DataFrame], object],
    ) -> StreamingQuery:
        """Pass the complete aggregate to ``write_snapshot`` after each batch to overwrite a table.

        Spark merges each batch into its checkpointed state once, so a replay writes the same rows.
        """
        # Each state partition writes a file per batch, so the session's shuffle partition count
        # is far too high for a few thousand groups. A query copies the session config at startup.
        spark = aggregated_df.sparkSession
        conf_key = "spark.sql.shuffle.partitions"
        original_partitions = spark.conf.get(conf_key)
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(conf_key, self.state_partitions or max(cores, 8))
        try:
            return self.start(
                name, aggregated_df, "complete", lambda df, _: write_snapshot(df)
            )
        finally:
            spark.conf.set(conf_key, original_partitions)

    def start(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        process_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Start a ``foreachBatch`` query. ``process_batch`` must be idempotent."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", self.lake.stream_checkpoint(name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = list(queries)
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()
