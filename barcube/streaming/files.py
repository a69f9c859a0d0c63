"""Streaming ingestion of files from a directory, in path order.

Spark's file source fills a rate-limited batch by modification time, so setting a limit would change the order.
Here the source is used only for file discovery, with no limit. A job processes each micro-batch in path order,
a bounded number of files per commit, and checkpoints the batch number and the last processed path.

The file source reports each path once, so it suits files that arrive atomically. Files written in place are polled
instead, and their progress is tracked as per-file byte offsets committed with the tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcube.settings import FileIngestPolicy
from barcube.sources.lines import LISTING_COLUMNS, is_table, list_files
from barcube.sources.new_lines import (
    has_metadata_changes,
    find_changed_files,
    with_listing_time,
)
from barcube.sources.scratch import materialize_with_metrics, scratch_scope
from barcube.sources.store import TableStore, Transaction
from barcube.streaming.job import StreamJob

log = logging.getLogger(__name__)

FILES_PER_COMMIT = 1000
_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a streaming equivalent of `list_files` for text files that arrive atomically in `folder`.

    Files are included regardless of modification time, overriding Spark's default one-week `maxFileAge`.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILES)
        .option("maxFileAge", "36500d")
    )
    return reader.load(folder).selectExpr(*LISTING_COLUMNS)


def poll_files(spark: SparkSession, location: str) -> DataFrame:
    """Return a stream that makes a `PollingJob` poll a text file, directory or glob once per trigger.

    The location need not exist yet.
    """
    if is_table(location):
        raise ValueError(
            f"{location} is a table of lines; only text files can be polled"
        )
    trigger_df = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return trigger_df.select(F.lit(location).alias("location"))


@dataclass(frozen=True)
class FileJob(StreamJob):
    """A job for a `watch_files` stream. `files_per_commit` may change between runs without affecting results.

    Files discovered in the same batch are processed in path order. Files discovered later follow, regardless of name.
    """

    files_per_commit: int = FILES_PER_COMMIT

    def __post_init__(self) -> None:
        if self.files_per_commit < 1:
            raise ValueError("a commit takes at least one file")

    def commit_batch(
        self, store: TableStore, batch_df: DataFrame, batch_number: int
    ) -> None:
        last_batch_number, last_path = store.snapshot().notes.get(
            self._position, (-1, "")
        )
        if batch_number < last_batch_number:
            return
        last_path = last_path if batch_number == last_batch_number else ""
        with scratch_scope(store.spark):
            pending_df, metrics = materialize_with_metrics(
                batch_df.filter(batch_df["path"] > last_path), files="count(*)"
            )
            for _ in range(0, metrics["files"], self.files_per_commit):
                last_path = store.apply(
                    partial(
                        self._take_next,
                        pending_df.filter(pending_df["path"] > last_path),
                        batch_number,
                    )
                )

    @property
    def _position(self) -> str:
        return f"{self.name}_position"

    def _take_next(
        self, pending_df: DataFrame, batch_number: int, transaction: Transaction
    ) -> str:
        files_df, metrics = materialize_with_metrics(
            pending_df.orderBy("path").limit(self.files_per_commit), last="max(path)"
        )
        log.info(
            "%s, up to %s: %s",
            self.name,
            metrics["last"],
            self.step(transaction, files_df),
        )
        transaction.notes[self._position] = [batch_number, metrics["last"]]
        return metrics["last"]


@dataclass(frozen=True)
class PollingJob(FileJob):
    """A job for a `poll_files` stream, whose step calls `ingest_new_lines` with the same `rules`.

    Each poll processes the output of `find_changed_files` in `turn` order, and commits nothing if it is empty.
    An interrupted poll needs no replay, as the next one picks up the rest. Files are identified by path, so a renamed
    file counts as new: rotate files to a name outside the location once their last lines have been ingested.

    Files that fit in one commit need no ordering. If their metadata has changed, the step receives them all unopened.
    """

    rules: FileIngestPolicy = FileIngestPolicy()

    def commit_batch(
        self, store: TableStore, batch_df: DataFrame, batch_number: int
    ) -> None:
        try:
            listing_df = with_listing_time(
                list_files(store.spark, batch_df.first().location)
            )
        except FileNotFoundError as exc:
            log.info("%s, poll %d: %s", self.name, batch_number, exc)
            return
        with scratch_scope(store.spark):
            listing_df, metrics = materialize_with_metrics(listing_df, files="count(*)")
            if metrics["files"] <= self.files_per_commit and has_metadata_changes(
                store.snapshot(), listing_df
            ):
                store.apply(partial(self._take, listing_df, batch_number))
                return
            changed_df = find_changed_files(store.snapshot(), listing_df, self.rules)
            pending_df, metrics = materialize_with_metrics(changed_df, files="count(*)")
            last_turn = 0
            for _ in range(0, metrics["files"], self.files_per_commit):
                last_turn = store.apply(
                    partial(
                        self._take_turns,
                        pending_df.filter(f"turn > {last_turn}"),
                        batch_number,
                    )
                )

    def _take_turns(
        self, pending_df: DataFrame, batch_number: int, transaction: Transaction
    ) -> int:
        files_df, metrics = materialize_with_metrics(
            pending_df.orderBy("turn").limit(self.files_per_commit), last="max(turn)"
        )
        self._take(files_df.drop("turn"), batch_number, transaction)
        return metrics["last"]

    def _take(
        self, files_df: DataFrame, batch_number: int, transaction: Transaction
    ) -> None:
        result = self.step(transaction, files_df)
        log.info("%s, poll %d: %s", self.name, batch_number, result)
