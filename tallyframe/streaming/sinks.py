"""Streaming sinks that write to store tables with exactly-once semantics.

Plain appends use Spark's file sink. Writes that need batch-only operations use ``foreachBatch``, with the batch ID as
the table version. Spark replays the last micro-batch after a restart, and committed versions are skipped, so a replay
neither loses nor duplicates rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tallyframe.operators.versions import get_max_row_per_key
from tallyframe.runtime import create_local_df
from tallyframe.sources.filesystem import FileSystem
from tallyframe.sources.store import Store
from tallyframe.streaming.settings import state_settings

Transform = Callable[[DataFrame], DataFrame]

_BATCH_ID_COLUMN = "_batch"


@dataclass(frozen=True)
class StoreSink:
    """Runs streaming queries that write their output and checkpoints to a store.

    By default, a query processes all available data and stops; the next run resumes from the checkpoint. Set
    ``interval`` (e.g. "1 minute") to keep it running with a processing-time trigger instead.
    """

    store: Store
    interval: str | None = None
    compact_every: int = 20

    def append(self, stream: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
        """Append every row of the stream to a table, and return the table."""
        output_dir = self.store.stream_folder(name)
        self._run(
            stream.writeStream.format("parquet").options(
                path=output_dir, maxRecordsPerFile=rows_per_file
            ),
            [name],
        )
        return stream.sparkSession.read.schema(stream.schema).parquet(output_dir)

    def route(
        self, stream: DataFrame, routes: Mapping[str, Transform], prepare: Transform
    ) -> list[DataFrame]:
        """Append the output of each route's transform to its table, and return the tables.

        ``prepare`` is an expensive per-batch transform shared by all routes. Its result is cached during the writes.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            pending_tables = [
                name for name in routes if not self.store.has_version(name, batch_id)
            ]
            if not pending_tables:
                _update_state_only(batch_df)
                return
            prepared_df = prepare(batch_df).persist()
            try:
                for name in pending_tables:
                    self.store.append(name, routes[name](prepared_df), batch_id)
            finally:
                prepared_df.unpersist()

        self._run(stream.writeStream.foreachBatch(write_batch), list(routes))
        if all(map(self.store.has_table, routes)):
            return [self.store.read(name) for name in routes]
        return [
            transform(prepare(_create_empty_df(stream)))
            for transform in routes.values()
        ]

    def upsert(
        self, aggregated: DataFrame, name: str, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into a table, and return the latest row for each key.

        Each micro-batch appends only the changed keys, so its cost does not grow with the table. Every
        ``compact_every`` batches, the changes are compacted into a new snapshot.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            changes = batch_df.withColumn(_BATCH_ID_COLUMN, lit(batch_id).cast("long"))
            if self.store.has_version(name, batch_id):
                _update_state_only(batch_df)
            elif batch_id and batch_id % self.compact_every == 0:
                history = changes.unionByName(self.store.read(name))
                self.store.replace(
                    name,
                    get_max_row_per_key(history, keys, [_BATCH_ID_COLUMN]),
                    batch_id,
                )
            else:
                self.store.append(name, changes, batch_id)

        self._run(
            aggregated.writeStream.outputMode("update").foreachBatch(write_batch),
            [name],
        )
        return (
            self.read_upserted(name, keys)
            if self.store.has_table(name)
            else _create_empty_df(aggregated)
        )

    def read_upserted(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Return the latest row for each key of a table written by :meth:`upsert`."""
        return get_max_row_per_key(
            self.store.read(name), keys, [_BATCH_ID_COLUMN]
        ).drop(_BATCH_ID_COLUMN)

    def _checkpoint(self, tables: Sequence[str]) -> str:
        """Return the checkpoint location of the query that writes these tables.

        Raises if a table exists without its checkpoint: batch IDs would restart, and new batches would be skipped as
        already committed.
        """
        path = f"{self.store.root}/_checkpoints/{'-'.join(tables)}"
        if not FileSystem(self.store.spark, path).exists(path) and any(
            map(self.store.has_table, tables)
        ):
            raise FileExistsError(
                f"There are rows in {tables} but no checkpoint in {path}. Use a new store."
            )
        return path

    def _run(self, writer: DataStreamWriter, tables: Sequence[str]) -> None:
        checkpoint = self._checkpoint(tables)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with state_settings(self.store.spark):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _create_empty_df(stream: DataFrame) -> DataFrame:
    return create_local_df(stream.sparkSession, [], stream.schema)


def _update_state_only(batch_df: DataFrame) -> None:
    """Send an already written batch to the noop sink, since Spark commits state only if the batch is consumed."""
    batch_df.write.format("noop").mode("append").save()
