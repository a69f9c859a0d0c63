"""Exactly-once writes of streaming micro-batches to a table store."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barcube.sources.store import BatchId, Snapshot, TableStore, Transaction

log = logging.getLogger(__name__)


def interleaved(*streams: DataFrame) -> DataFrame:
    """Union streams by column name for a multi-input job, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job whose `step` writes one micro-batch. Batches commit atomically and are skipped on replay.

    Batches must be in arrival order; rows within a batch may be in any order. `prepare`
    transforms the stream before `foreachBatch`, and may use Spark's stateful operators.
    """

    name: str
    step: Callable[[Transaction, DataFrame], Any]
    prepare: Callable[[DataFrame], DataFrame] | None = None
    follow_ups: tuple[Callable[[Snapshot], Any], ...] = field(default=(), kw_only=True)

    def followed_by(self, hook: Callable[[Snapshot], Any]) -> Self:
        """Return a copy of the job that runs `hook` on the tables after each batch, e.g. to sync a database.

        A batch is complete only once its hooks finish. If the job stops between the commit and that point,
        a restart skips the batch but reruns the hooks, so they must be idempotent.
        """
        return replace(self, follow_ups=(*self.follow_ups, hook))

    def start(
        self, stream_df: DataFrame, store: TableStore, interval: str = "5 seconds"
    ) -> StreamingQuery:
        """Start the streaming query from its last checkpoint, triggering every `interval`."""
        return self._writer(stream_df, store).trigger(processingTime=interval).start()

    def catch_up(self, stream_df: DataFrame, store: TableStore) -> None:
        """Process all data available since the last checkpoint, then stop."""
        self._writer(stream_df, store).trigger(
            availableNow=True
        ).start().awaitTermination()

    def has_fed(self, store: TableStore) -> bool:
        return store.snapshot().has_applied(BatchId(self.name))

    def prepared(self, df: DataFrame) -> DataFrame:
        return self.prepare(df) if self.prepare else df

    def commit_batch(
        self, store: TableStore, batch_df: DataFrame, batch_number: int
    ) -> None:
        batch_id = BatchId(self.name, batch_number)
        if self.prepare and store.snapshot().has_applied(batch_id):
            # Spark only updates its state store when a batch is evaluated, so evaluate replayed batches too.
            batch_df.write.format("noop").mode("append").save()
        result = store.apply(lambda tx: self.step(tx, batch_df), batch_id)
        log.info("%s, batch %d: %s", self.name, batch_number, result)

    def follow_up(self, store: TableStore) -> None:
        for hook in self.follow_ups:
            result = hook(store.snapshot())
            log.info("%s, follow-up: %s", self.name, result)

    def _writer(self, stream_df: DataFrame, store: TableStore) -> DataStreamWriter:
        # Store the checkpoint with the tables so they share a lifecycle.
        checkpoint_path = (
            f"{store.folder}/_streams/{self.name}-{store.snapshot().generation}"
        )
        writer = self.prepared(stream_df).writeStream.option(
            "checkpointLocation", checkpoint_path
        )
        return writer.foreachBatch(partial(self._take_batch, store))

    def _take_batch(
        self, store: TableStore, batch_df: DataFrame, batch_number: int
    ) -> None:
        self.commit_batch(store, batch_df, batch_number)
        self.follow_up(store)
