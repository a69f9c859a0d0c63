"""Incremental, exactly-once ingestion of lines from files that are appended to or replaced.

The `LOADED_FILES` manifest records each path's ingested byte count, line count and content digest. A file that
still starts with those bytes is treated as appended to: it keeps its ID, and only the new range is read as lines.
Otherwise it is a new file with a new ID. Manifest entries are committed in the same transaction as the output.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from barcube import schemas
from barcube.functions.columns import derive, summarize
from barcube.functions.text import literal
from barcube.operators.joins import with_join_hint
from barcube.operators.numbering import number_rows
from barcube.session import run_concurrently
from barcube.settings import FileIngestPolicy
from barcube.sources import byte_ranges
from barcube.sources.lines import is_table
from barcube.sources.scratch import materialize, materialize_with_metrics
from barcube.sources.store import Snapshot, Transaction

log = logging.getLogger(__name__)

LOADED_FILES = "loaded_files"

# A text file has a single part. A table of lines has one part per source file and no byte offsets.
_MANIFEST_FIELDS = {
    "file_id": "bigint",
    "path": "string",
    "part": "bigint",
    "length": "bigint",
    "modified": "bigint",
    "line_count": "bigint",
    "digest": "bigint",
    "taken_bytes": "bigint",
    "is_ended": "boolean",
    "taken_in": "bigint",
}
_METADATA_UNCHANGED = "was.length <=> length AND was.modified <=> modified"
_HAS_NEW_DATA = "(taken_bytes > offset)"
_NEEDS_MANIFEST_ENTRY = (
    f"start = 0 AND ({_HAS_NEW_DATA} OR NOT ({_METADATA_UNCHANGED}))"
)
_LINE_DIGEST = r"xxhash64(line_no, trim(TRAILING '\r' FROM coalesce(line, '')))"
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 1 << 20


class IngestResult(NamedTuple):
    result: Any = None
    """The result of processing the new lines, or None if there were none."""
    lines_waiting: int = 0
    """Number of trailing lines deferred to a later run because they may be partially written."""


def ingest_new_lines(
    transaction: Transaction,
    files: DataFrame,
    process_lines: Callable[[DataFrame], Any],
    rules: FileIngestPolicy = FileIngestPolicy(),
) -> IngestResult:
    """Call `process_lines` on the lines of `files` not yet ingested, along with each file's header."""
    files, metrics = materialize_with_metrics(
        with_listing_time(files),
        path="min(path)",
        length="sum(length)",
        modified="max(modified)",
        count="count(*)",
    )
    if not (count := metrics.pop("count")):
        return IngestResult()
    if is_table(metrics["path"]):
        lines, entries, deferred_count = _find_new_lines_in_table(
            transaction, rules, **metrics
        )
    else:
        lines, entries, deferred_count = _find_new_lines_in_files(
            transaction,
            files,
            rules,
            _estimate_task_count(files, count, metrics["length"]),
        )

    def append_manifest_entries() -> None:
        if entries is not None:
            versioned = derive(entries, taken_in=str(transaction.version + 1))
            transaction.append(
                LOADED_FILES,
                versioned.select(
                    [
                        versioned[name].cast(dtype)
                        for name, dtype in _MANIFEST_FIELDS.items()
                    ]
                ),
            )

    result, _ = run_concurrently(
        transaction.store.spark,
        lambda: None if lines is None else process_lines(lines),
        append_manifest_entries,
    )
    return IngestResult(result, deferred_count)


def find_changed_files(
    snapshot: Snapshot, files: DataFrame, rules: FileIngestPolicy = FileIngestPolicy()
) -> DataFrame:
    """Return the text files that `ingest_new_lines` needs to process, with their processing order in `turn`.

    Appended files come first, in their original ingestion order, followed by new and replaced files in path order.
    Ingesting in batches ordered by `turn` produces the same line order as ingesting all files at once.
    """
    files, metrics = materialize_with_metrics(
        with_listing_time(files), length="coalesce(sum(length), 0)", count="count(*)"
    )
    blocks, _ = _scan_file_blocks(
        snapshot, files, rules, _estimate_task_count(files, **metrics)
    )
    return blocks.filter(_NEEDS_MANIFEST_ENTRY).selectExpr(
        *files.columns, "file_id AS turn"
    )


def has_metadata_changes(snapshot: Snapshot, files: DataFrame) -> bool:
    """Return whether the listing alone shows changed files: a new path, length or modification time."""
    return (
        not _join_latest_manifest_entries(snapshot, files)
        .filter(f"NOT ({_METADATA_UNCHANGED})")
        .isEmpty()
    )


def with_listing_time(files: DataFrame) -> DataFrame:
    """Add `listed_at` if missing. A length is final only if the file was stable at listing time, not read time."""
    return (
        files
        if "listed_at" in files.columns
        else derive(files, listed_at=f"{int(time.time() * 1000)}L")
    )


class _PendingLines(NamedTuple):
    lines: DataFrame | None = None
    entries: DataFrame | None = None
    waiting: int = 0


def _estimate_task_count(files: DataFrame, count: int, length: int) -> int:
    cost_bytes = length + count * _OPEN_COST_BYTES
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return max(
        cost_bytes // _TASK_BYTES,
        min(cost_bytes // byte_ranges.BLOCK_BYTES + 1, parallelism),
    )


def _get_latest_manifest_entries(snapshot: Snapshot) -> DataFrame:
    """Return the latest manifest entry for each `path` and `part` as the struct column `was`."""
    empty_manifest = snapshot.store.spark.read.schema(
        ", ".join(map(" ".join, _MANIFEST_FIELDS.items()))
    ).parquet()
    latest_entry_expr = f"max_by(struct({', '.join(_MANIFEST_FIELDS)}), taken_in)"
    return summarize(
        snapshot.with_stored(LOADED_FILES, empty_manifest),
        ["path", "part"],
        was=latest_entry_expr,
    )


def _join_latest_manifest_entries(snapshot: Snapshot, files: DataFrame) -> DataFrame:
    return derive(files.filter("length > 0"), part="0L").join(
        _get_latest_manifest_entries(snapshot), ["path", "part"], "left"
    )


def _scan_file_blocks(
    snapshot: Snapshot, files: DataFrame, rules: FileIngestPolicy, num_tasks: int
) -> tuple[DataFrame, int]:
    """Scan the files that may have changed and return their blocks, with byte ranges, and the file count."""
    files = _join_latest_manifest_entries(snapshot, files)
    if rules.trust_stamps:
        files = files.filter(
            f"NOT ({_METADATA_UNCHANGED} AND was.taken_bytes <=> length)"
        )
    missing_offset_error = "raise_error(path || ' was loaded before byte offsets were kept; empty the store and reload')"
    files, count = number_rows(
        derive(
            files,
            known_bytes=f"IF(was IS NULL, 0, coalesce(was.taken_bytes, {missing_offset_error}))",
        ),
        ["path"],
        "file_id",
        after=snapshot.notes.get("files_taken", 0),
    )
    return (
        _with_byte_ranges(
            byte_ranges.survey_blocks(files, num_tasks).join(files, "file_id"), rules
        ),
        count,
    )


def _find_new_lines_in_files(
    transaction: Transaction, files: DataFrame, rules: FileIngestPolicy, num_tasks: int
) -> _PendingLines:
    blocks, count = _scan_file_blocks(transaction, files, rules, num_tasks)
    if not count:
        return _PendingLines()

    blocks, metrics = materialize_with_metrics(
        blocks,
        grown=f"count_if({_HAS_NEW_DATA})",
        noted=f"count_if({_NEEDS_MANIFEST_ENTRY})",
        waiting="count_if(start = 0 AND taken_bytes < length)",
        abandoned="count_if(start = 0 AND NOT goes_on AND was.taken_bytes < was.length)",
    )
    if metrics["abandoned"]:
        log.warning(
            "%d files were replaced before their last line was finished",
            metrics["abandoned"],
        )
    if not metrics["noted"]:
        return _PendingLines(waiting=metrics["waiting"])

    lines = None
    entries = derive(
        blocks.filter(_NEEDS_MANIFEST_ENTRY),
        line_count="bigint(NULL)",
        is_ended="boolean(NULL)",
    )
    if metrics["grown"]:
        lines, last_lines = _read_new_lines(blocks, num_tasks)
        entries = blocks.filter(_NEEDS_MANIFEST_ENTRY).join(
            last_lines, "file_id", "left"
        )
    transaction.notes["files_taken"] = transaction.notes.get("files_taken", 0) + count
    entries = derive(
        entries,
        line_count="coalesce(line_count, lines_taken)",
        is_ended="coalesce(is_ended, lines_taken = 0 OR was.is_ended)",
        digest=f"IF({_HAS_NEW_DATA} OR NOT goes_on, file_digest, was.digest)",
    )
    return _PendingLines(lines, entries, metrics["waiting"])


def _with_byte_ranges(blocks: DataFrame, rules: FileIngestPolicy) -> DataFrame:
    """Add the byte range (`since` to `until`) of the new lines ending in each block, and each file's `taken_bytes`.

    A file with an unchanged prefix (`goes_on`) resumes at `offset`. A compressed file has one range, in its last block.
    """
    file_window = "OVER (PARTITION BY path)"
    block_size = byte_ranges.BLOCK_BYTES
    preceding_window = "OVER (PARTITION BY path ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_stable = (
        f"modified <= listed_at - {int(rules.settle_seconds * 1000)}"
        if rules.settle_seconds
        else "true"
    )
    is_uncompressed = (
        f"substring_index(path, '.', -1) NOT IN {tuple(byte_ranges.CODECS)}"
    )
    reads_to_eof = f"({is_stable} AND start + {block_size} >= length)"
    blocks = derive(
        blocks,
        until=f"CASE WHEN {reads_to_eof} THEN length WHEN {is_uncompressed} THEN last_end END",
        whole_digest="digest",
        digest=f"IF({reads_to_eof}, digest, finished_digest)",
        goes_on=f"known_bytes <= length AND was.digest <=> bit_xor(known_digest) {file_window}",
    )
    blocks = derive(
        blocks,
        offset="IF(goes_on, known_bytes, 0)",
        lines_taken="IF(goes_on, was.line_count, 0)",
    )
    blocks = derive(
        blocks,
        file_id="IF(goes_on, was.file_id, file_id)",
        since=f"greatest(offset, max(until) {preceding_window})",
        taken_bytes=f"greatest(offset, max(until) {file_window})",
    )
    ingested_digest = f"CASE WHEN start + {block_size} < taken_bytes THEN whole_digest WHEN start < taken_bytes THEN digest END"
    resume_line_no = "lines_taken + int(lines_taken = 0 OR was.is_ended)"
    return derive(
        blocks,
        first_line=f"IF(since = offset, {resume_line_no}, 1 + sum(line_ends) {preceding_window})",
        with_header="since = offset AND offset > 0",
        file_digest=f"coalesce(bit_xor({ingested_digest}) {file_window}, 0)",
    )


def _read_new_lines(blocks: DataFrame, num_tasks: int) -> tuple[DataFrame, DataFrame]:
    """Return the new lines, excluding continuations of ingested lines, and each file's last-line metadata."""
    ranges = blocks.filter("until > since")
    ranges_to_read = ranges.select(
        "file_id",
        "uri",
        "start",
        "since",
        "until",
        "digest",
        "first_line",
        "with_header",
    )
    lines = materialize(byte_ranges.read_ranges(ranges_to_read, num_tasks))
    last_lines = summarize(
        lines,
        ["file_id"],
        line_count="max(line_no)",
        is_ended="max_by(is_ended, line_no)",
    )

    resumed_lines = ranges.filter("first_line = lines_taken").selectExpr(
        "file_id", "first_line AS line_no"
    )
    if not resumed_lines.isEmpty():
        line_key = ["file_id", "line_no"]
        # A header ingested without its line terminator is read twice: in full, and as the shorter continuation.
        continuations = summarize(
            lines.join(resumed_lines, line_key),
            line_key,
            rest="min(length(btrim(line, '\r')))",
        )
        if truncated_count := continuations.filter("rest > 0").count():
            log.warning(
                "%d lines went on after they had been taken as finished; raise settle_seconds",
                truncated_count,
            )
        headers = summarize(
            lines.filter("line_no = 1"), line_key, line="max_by(line, length(line))"
        )
        lines = (
            lines.join(resumed_lines, line_key, "anti")
            .filter("line_no > 1")
            .unionByName(headers, allowMissingColumns=True)
        )
    return lines.drop("is_ended"), last_lines


def _find_new_lines_in_table(
    transaction: Transaction,
    rules: FileIngestPolicy,
    path: str,
    length: int,
    modified: int,
) -> _PendingLines:
    """Find new lines in a table using a digest of each source file's rows. Rows are always complete lines."""
    lines = transaction.store.spark.read.schema(schemas.LINES).parquet(path)
    metadata_exprs = {"length": f"{length}L", "modified": f"{modified}L"}
    manifest_exprs = {
        "path": literal(path),
        "part": "file_id",
        "taken_bytes": "bigint(NULL)",
        "is_ended": "true",
        **metadata_exprs,
    }
    content_aggregates = {
        "line_count": "max(line_no)",
        "digest": f"bit_xor({_LINE_DIGEST})",
    }
    if not transaction.partitions(LOADED_FILES):
        return _PendingLines(
            lines,
            derive(
                summarize(lines, ["file_id"], **content_aggregates), **manifest_exprs
            ),
        )

    previous_entries = _get_latest_manifest_entries(transaction).filter(
        f"path = {literal(path)}"
    )
    previous_entries = with_join_hint(
        previous_entries.selectExpr("part AS file_id", "was")
    )
    if (
        rules.trust_stamps
        and not derive(previous_entries, **metadata_exprs)
        .filter(_METADATA_UNCHANGED)
        .isEmpty()
    ):
        return _PendingLines()
    prefix_digest = f"bit_xor(IF(line_no <= was.line_count, {_LINE_DIGEST}, 0))"
    file_summaries = summarize(
        lines.join(previous_entries, "file_id", "left"),
        ["file_id", "was"],
        **content_aggregates,
        lines_taken=f"IF({prefix_digest} = was.digest, was.line_count, 0)",
    )
    changed_files = derive(file_summaries, **manifest_exprs).filter(
        f"line_count > lines_taken OR NOT ({_METADATA_UNCHANGED})"
    )
    entries, metrics = materialize_with_metrics(
        changed_files, grown="count_if(line_count > lines_taken)"
    )
    pending_files = with_join_hint(
        entries.filter("line_count > lines_taken").select("file_id", "lines_taken")
    )
    new_lines = (
        lines.join(pending_files, "file_id")
        .filter("line_no = 1 OR line_no > lines_taken")
        .drop("lines_taken")
    )
    return _PendingLines(new_lines if metrics["grown"] else None, entries)
