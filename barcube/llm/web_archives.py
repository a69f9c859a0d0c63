"""Read and write web archives packaged as ZIP files in the WACZ layout.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes of their records.
`index_packages` builds a DataFrame of byte ranges from the ZIP directories and indexes. It can be filtered
like any other DataFrame, and `read_records` then fetches only the remaining ranges. Packages are never
extracted, and many tasks can read a large package in parallel.

Executors open files with PyArrow, so packages must be on a PyArrow-supported file system they can access.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from posixpath import basename

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barcube.functions.columns import derive, summarize
from barcube.llm import warc
from barcube.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    read_data_offset,
    iter_member_chunks,
    read_directory,
    read_range,
)
from barcube.operators.joins import lookup, bloom_filter_join
from barcube.sources.files import FileSystem
from barcube.sources.scratch import materialize, materialize_with_metrics
from barcube.sources.task_files import resolve_arrow_path

_PACKAGE_SCHEMA = "package string, records long"
_INDEX_SCHEMA = "package string, member string, url string, offset long, length long"
_RECORD_SCHEMA = """package string, offset long, record_id string, record_type string, url string, refers_to string,
              http_status int, headers map<string, string>, payload binary"""
_WARC_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
_PAGES_MEMBER = "pages/pages.jsonl"
_MANIFEST = "manifest"
_BATCH_BYTES = 2 << 20
_RANGE_BYTES = 2 << 20
_TASK_BYTES = 32 << 20
_MAX_PACKAGE_RECORDS = 100_000


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    package_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to packages in a new `folder`.

    Payloads of at least `min_revisit_bytes` are deduplicated across packages: the page with the lowest id is
    written as the response and the others as revisits. Returns each `package` with its `records` count.

    Each task attempt writes its own files, and a manifest committed by Spark lists those from successful
    attempts, so executor loss neither drops nor duplicates records. Null html becomes an empty payload and a
    null URL becomes `about:blank`. Duplicate rows produce duplicate records, and a page with a null id is always
    a response. Pages are never split across records, other columns are ignored, and empty input writes no packages.
    """
    spark = pages.sparkSession
    folder_uri = FileSystem(spark, folder).uri(folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS binary) AS payload"
    )
    pages = derive(pages, digest="unhex(sha2(payload, 256))")
    candidates = pages.where(f"length(payload) >= {min_revisit_bytes}")
    revisits = materialize(
        _find_revisits(
            candidates.selectExpr("page_id", "url", "digest", "length(payload) AS size")
        )
    )
    responses = bloom_filter_join(
        pages,
        F.struct("page_id", "digest"),
        revisits.selectExpr("struct(page_id, digest) page"),
        "anti",
    )
    pages = derive(responses, size="length(payload)").unionByName(
        revisits, allowMissingColumns=True
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for first in rows:
            package = f"{folder_uri}/{uuid.uuid4().hex}.wacz"
            yield {
                "package": package,
                "records": _write_package(
                    package, chain([first], rows), date, package_bytes
                ),
            }

    _map_rows(pages, write_partition, _PACKAGE_SCHEMA).write.parquet(
        f"{folder}/{_MANIFEST}"
    )
    return find_packages(spark, folder)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the packages in a folder's manifest, or all `.wacz` and `.zip` files if there is no manifest."""
    if FileSystem(spark, folder).exists(f"{folder}/{_MANIFEST}"):
        manifest = spark.read.schema(_PACKAGE_SCHEMA).parquet(f"{folder}/{_MANIFEST}")
        folder_prefix = F.lit(f"{FileSystem(spark, folder).uri(folder)}/")
        return manifest.withColumn(
            "package", F.concat(folder_prefix, F.substring_index("package", "/", -1))
        )
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return reader.load(folder).selectExpr("_metadata.file_path AS package")


def index_packages(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record: `package`, `member`, `url`, and its `offset` and `length` in the package.

    Null paths are skipped and duplicates are indexed once. Raises `CorruptArchiveError` if a package is corrupt,
    has no index, or applies ZIP compression to its WARC files, which prevents range reads.
    """
    package_paths = packages.select("package").where("package IS NOT NULL")
    num_tasks = packages.sparkSession.sparkContext.defaultParallelism

    def index_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_package(row["package"]) as file:
                yield from (row | entry for entry in _locate_records(file))

    return _map_rows(
        package_paths.repartition(num_tasks, "package").distinct(),
        index_partition,
        _INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the records at the byte ranges in `index`, including `headers` (keyed by lowercase name) and `payload`.

    Nearby ranges are coalesced into a single read. Revisit records have an empty payload; see `resolve_revisits`.
    """
    ranges, metrics = materialize_with_metrics(
        index.select("package", "offset", "length"), total="sum(length)"
    )
    num_tasks = max(
        (metrics["total"] or 0) // _TASK_BYTES,
        index.sparkSession.sparkContext.defaultParallelism,
    )
    ranges = derive(ranges, stretch=f"offset DIV {_RANGE_BYTES}").repartition(
        num_tasks, "package", "stretch"
    )

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for package, package_ranges in groupby(rows, itemgetter("package")):
            with _open_package(package) as file:
                for _, bucket_ranges in groupby(package_ranges, itemgetter("stretch")):
                    yield from _read_coalesced_ranges(file, list(bucket_ranges))

    return _map_rows(
        ranges.sortWithinPartitions("package", "offset"), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add `original`, a struct of `columns` from the response that contains each record's payload.

    It is null for a revisit whose response is missing from `records`. The input is scanned multiple times,
    so reduce payloads to the values you need and materialize it first.
    """
    original = F.struct(*columns)
    is_revisit = F.expr("record_type <=> 'revisit'")
    non_revisits = records.where(~is_revisit).withColumn("original", original)
    responses = non_revisits.selectExpr(
        "record_id AS refers_to", "original"
    ).dropDuplicates(["refers_to"])
    return non_revisits.unionByName(
        lookup(records.where(is_revisit).drop("original"), responses, ["refers_to"])
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find duplicate pages by digest, with the lowest matching page id in `revisits`. Payloads are not needed."""
    pages = materialize(pages)
    duplicates = summarize(
        pages, ["digest"], revisits="min(page_id)", last="max(page_id)"
    ).where("revisits < last")
    return lookup(pages, duplicates.drop("last"), ["digest"], "inner").where(
        "revisits < page_id"
    )


def _write_package(
    package: str, pages: Iterator[dict], date: str, package_bytes: int
) -> int:
    """Write pages until the iterator is exhausted or the package is full, and return the number written."""
    fs, path = resolve_arrow_path(package)
    fs.create_dir(path.rpartition("/")[0])
    index = []
    page_list = [{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}]
    checksum, warc_size = hashlib.sha256(), 0
    with fs.open_output_stream(path, None, _BATCH_BYTES) as stream, zipfile.ZipFile(
        stream, "w"
    ) as archive:
        with archive.open(_WARC_MEMBER, "w", force_zip64=True) as member:
            for page in pages:
                uri, digest = warc.target_uri(page["url"]), page["digest"].hex()
                content = (
                    page["payload"]
                    if page["revisits"] is None
                    else warc.Revisit(page["revisits"], page["size"])
                )
                record = warc.build_record(page["page_id"], uri, content, digest, date)
                mime = "text/html" if page["revisits"] is None else "warc/revisit"
                location = {
                    "filename": basename(_WARC_MEMBER),
                    "offset": warc_size,
                    "length": len(record),
                }
                index.append(
                    warc.index_line(
                        uri,
                        date,
                        mime=mime,
                        status=200,
                        digest=f"sha256:{digest}",
                        **location,
                    )
                )
                page_list.append({"url": uri, "ts": date})
                checksum.update(record)
                warc_size += member.write(record)
                if warc_size >= package_bytes or len(index) >= _MAX_PACKAGE_RECORDS:
                    break
        resources = [
            _build_resource_entry(_WARC_MEMBER, checksum.hexdigest(), warc_size)
        ]
        lines_by_member = {
            _INDEX_MEMBER: sorted(index),
            _PAGES_MEMBER: [f"{json.dumps(page)}\n" for page in page_list],
        }
        for name, lines in lines_by_member.items():
            content = "".join(lines).encode()
            archive.writestr(name, content, zipfile.ZIP_DEFLATED, compresslevel=1)
            resources.append(
                _build_resource_entry(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(descriptor))
    return len(index)


def _build_resource_entry(path: str, digest: str, size: int) -> dict:
    return {
        "name": basename(path),
        "path": path,
        "hash": f"sha256:{digest}",
        "bytes": size,
    }


def _locate_records(file: pa.NativeFile) -> Iterator[dict]:
    members = read_directory(file)
    warc_files = {
        basename(member.name): member
        for member in members
        if member.name.endswith((".warc", ".warc.gz"))
    }
    indexes = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if warc_files and not indexes:
        raise CorruptArchiveError("it has no CDXJ index")
    if compressed := [
        member.name for member in warc_files.values() if member.method != STORED
    ]:
        raise CorruptArchiveError(
            f"{compressed[0]} is compressed, so its records can't be read by range"
        )
    data_offsets = {
        name: read_data_offset(file, member) for name, member in warc_files.items()
    }
    for index in indexes:
        for entry in warc.index_entries(
            iter_member_chunks(file, index), gzipped=index.name.endswith(".gz")
        ):
            name, offset, length = (
                basename(entry["filename"]),
                int(entry["offset"]),
                int(entry["length"]),
            )
            if (
                name not in warc_files
                or not 0 <= offset < offset + length <= warc_files[name].stored_bytes
            ):
                raise CorruptArchiveError(f"{index.name} points outside {name}")
            url, member = entry.get("url"), warc_files[name].name
            yield {
                "member": member,
                "url": url,
                "offset": data_offsets[name] + offset,
                "length": length,
            }


def _read_coalesced_ranges(file: pa.NativeFile, ranges: list[dict]) -> Iterator[dict]:
    start = ranges[0]["offset"]
    data = read_range(
        file, start, max(row["offset"] + row["length"] for row in ranges) - start
    )
    for row in ranges:
        relative_offset = row["offset"] - start
        headers, status, payload = warc.parse_record(
            data[relative_offset : relative_offset + row["length"]]
        )
        yield row | {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"),
            "http_status": status,
            "headers": list(headers.items()),
            "payload": payload,
        }


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    """Open a package for range reads, re-raising parse errors as `CorruptArchiveError` with the package path."""
    fs, path = resolve_arrow_path(package)
    with fs.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise CorruptArchiveError(f"{package}: {error}") from error


def _map_rows(
    rows: DataFrame, convert: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through the `convert` generator, emitting Arrow batches of bounded size."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        )
        buffered_rows, buffered_bytes = [], 0
        for row in convert(chain.from_iterable(chunk.to_pylist() for chunk in chunks)):
            buffered_rows.append(row)
            buffered_bytes += 512 + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return rows.mapInArrow(process_partition, schema)
