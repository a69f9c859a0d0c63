"""Read text files by byte offset: scan block metadata and read the lines in selected ranges.

Spark's text reader can neither start at an offset nor report a line's position, so tasks open the files directly.
"""

from __future__ import annotations

import hashlib
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from barcube.sources.task_files import resolve_arrow_path

# Pickle this module by value, so executors need PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Stored digests depend on this size.
BLOCK_BYTES = 8 << 20
# Compression codec by file extension. Compressed files grow by whole compressed members.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}

_BLOCK_SCAN_COLUMNS = (
    "file_id",
    "start",
    "line_ends",
    "last_end",
    "digest",
    "finished_digest",
    "known_digest",
)


class FileChanged(OSError):
    """A file was rewritten while it was being read. Nothing has been committed, so the load is safe to retry."""


def survey_blocks(files: DataFrame, tasks: int) -> DataFrame:
    """Scan each file (`file_id`, `uri`, `length`, `known_bytes`) and return one metadata-only row per block.

    Each row has the block's `start`, its newline count (`line_ends`), the offset after its last newline
    (`last_end`), and digests of the whole block, the bytes before `last_end` and the bytes before
    `known_bytes`. The digest of a file prefix is the XOR of its block digests.
    """
    blocks = files.selectExpr(
        "file_id",
        "uri",
        "length",
        "known_bytes",
        f"explode(sequence(0, length - 1, {BLOCK_BYTES})) AS start",
    )
    schema = ", ".join(f"{name} long" for name in _BLOCK_SCAN_COLUMNS)
    return blocks.repartition(tasks, "file_id", "start").mapInArrow(
        _scan_batches, schema
    )


def read_ranges(ranges: DataFrame, tasks: int) -> DataFrame:
    """Read the lines between offsets `since` and `until` of each `uri`, with `file_id`, `line_no` and `is_ended`.

    Lines are numbered from `first_line`. A range ends in the block at `start`, whose bytes up to `until` must
    still match the scanned `digest`. A range marked `with_header` also returns its file's first line.
    """
    lines = ranges.repartition(tasks, "file_id", "start").mapInArrow(
        _read_line_batches, "file_id long, line_no long, line binary, is_ended boolean"
    )
    return lines.withColumn("line", lines["line"].cast("string"))


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.int64()) for name in _BLOCK_SCAN_COLUMNS])
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            list(map(_scan_block, batch.to_pylist())), schema
        )


def _scan_block(block: dict) -> dict:
    start = block["start"]
    with _open_file(block["uri"]) as file:
        data = _read_byte_range(
            file, block["uri"], start, min(start + BLOCK_BYTES, block["length"])
        )
    terminated_size = data.rfind(b"\n") + 1
    known_size = min(max(block["known_bytes"] - start, 0), len(data))
    digests = _compute_digests(start, data, terminated_size, known_size)
    return block | {
        "line_ends": data.count(b"\n"),
        "last_end": start + terminated_size if terminated_size else None,
        "digest": digests[len(data)],
        "finished_digest": digests[terminated_size],
        "known_digest": digests[known_size],
    }


def _read_line_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        uri, block_start, range_start, range_end = (
            byte_range[name] for name in ("uri", "start", "since", "until")
        )
        codec = CODECS.get(uri.rpartition(".")[2])
        with _open_file(uri) as file:
            block = _read_byte_range(file, uri, block_start, range_end)
            if _compute_digests(block_start, block)[len(block)] != byte_range["digest"]:
                raise FileChanged(uri)
            if byte_range["with_header"]:
                yield _build_line_batch(
                    byte_range["file_id"],
                    1,
                    [_open_range_stream(file, 0, range_end, codec).readline()],
                )
            is_in_block = range_start >= block_start and not codec
            stream = (
                io.BytesIO(block[range_start - block_start :])
                if is_in_block
                else _open_range_stream(file, range_start, range_end, codec)
            )
            line_no = byte_range["first_line"]
            while lines := stream.readlines(BLOCK_BYTES):
                yield _build_line_batch(byte_range["file_id"], line_no, lines)
                line_no += len(lines)


def _build_line_batch(file_id: int, first: int, lines: list[bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "file_id": pa.repeat(file_id, len(lines)),
            "line_no": range(first, first + len(lines)),
            "line": [line.removesuffix(b"\n") for line in lines],
            "is_ended": [True] * (len(lines) - 1) + [lines[-1].endswith(b"\n")],
        }
    )


def _open_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(uri)
    return fs.open_input_file(path)


def _read_byte_range(file: pa.NativeFile, uri: str, start: int, end: int) -> bytes:
    data = file.read_at(end - start, start)
    if len(data) < end - start:
        raise FileChanged(uri)
    return data


def _open_range_stream(
    file: pa.NativeFile, start: int, end: int, codec: str | None
) -> io.BufferedReader:
    raw = file.get_stream(start, end - start)
    return io.BufferedReader(
        pa.CompressedInputStream(raw, codec) if codec else raw, 1 << 20
    )


def _compute_digests(start: int, data: bytes, *prefix_sizes: int) -> dict[int, int]:
    """Compute digests of a block and its prefixes in one pass, keyed by size. The empty prefix has digest 0."""
    hasher = hashlib.sha256(start.to_bytes(8))
    offset = 0
    digests = {0: 0}
    for size in sorted({*prefix_sizes, len(data)} - {0}):
        hasher.update(memoryview(data)[offset:size])
        offset, digests[size] = size, int.from_bytes(hasher.digest()[:8], signed=True)
    return digests
