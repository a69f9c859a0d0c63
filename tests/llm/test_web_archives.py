"""Tests for web archives. Pages and URLs are synthetic, and some archives are intentionally corrupted."""

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from barcube.llm import warc, web_archives
from barcube.llm.web_archives import (
    find_packages,
    index_packages,
    read_records,
    resolve_revisits,
    write_packages,
)
from barcube.llm.zip_directory import (
    CorruptArchiveError,
    iter_member_chunks,
    read_directory,
)
from tests.comparing import in_order, rows_of, count_shuffled_rows
from tests.llm.corpus import SCHEMAS, make_df, generate_prose, with_conflicting_columns


def make_zip(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, (content, compression) in members.items():
            archive.writestr(name, content, compression)
    return buffer.getvalue()


def read_zip_members(data):
    file = pa.BufferReader(data)
    return {
        member.name: b"".join(iter_member_chunks(file, member))
        for member in read_directory(file)
    }


@pytest.fixture(params=["zip", "zip64"])
def either_directory(request, monkeypatch):
    """Run with both ZIP and ZIP64 central directories, forcing ZIP64 by lowering `zipfile`'s size limit."""
    if request.param == "zip64":
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    return request.param


def test_reads_members_from_zip_and_zip64_archives(either_directory):
    members = {
        "a.txt": (b"x", 0),
        "ü/b.txt": (b"PK\x05\x06" * 500, 8),
        "empty": (b"", 0),
        "c": (b"y" * 3_000_000, 0),
    }
    data = make_zip(members, comment=b"PK\x05\x06 looks like the end of the directory")
    assert (b"PK\x06\x06" in data) == (either_directory == "zip64")
    assert read_zip_members(data) == {
        name: content for name, (content, _) in members.items()
    }
    assert read_zip_members(make_zip({})) == {}


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: b"",
        lambda data: data[:-5],
        lambda data: data[9:],
        lambda data: data.replace(b"text", b"test"),
    ],
    ids=["empty", "cut off", "shifted", "changed"],
)
def test_corrupt_archive_raises_error(damage):
    with pytest.raises(CorruptArchiveError):
        read_zip_members(damage(make_zip({"a": (b"some text", 0)})))


def test_pages_round_trip_across_multiple_packages(spark, tmp_path):
    duplicate_html = "é" * 50
    edge_case_html = "\r\n\r\nWARC/1.1\r\n\x00🙂"
    long_html = generate_prose(600_000, "long")
    pages = [
        *(
            (page_id, f"https://www.site{page_id}.example/a b", duplicate_html)
            for page_id in range(10, 40)
        ),
        *[
            (1, None, None),
            (2, "x\r\nWARC-Type: forged", edge_case_html),
            (3, "", "x" * 99),
            (4, "", "x" * 99),
        ],
        *[
            (5, "http://long.example/é", long_html),
            (5, "http://long.example/é", long_html),
            (None, None, duplicate_html),
        ],
    ]
    output_dir = tmp_path / "with space"
    pages_df = with_conflicting_columns(
        make_df(spark, pages, SCHEMAS["pages"]), "digest", "payload", "original"
    )
    write_packages(pages_df, str(output_dir), package_bytes=1500)
    package_paths = list(output_dir.glob("*.wacz"))
    assert len(package_paths) > 8
    for path in package_paths:
        with zipfile.ZipFile(path) as archive:
            assert gzip.decompress(archive.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(archive.read(resource['path'])).hexdigest()}"
                )
    (output_dir / "of-a-lost-executor.wacz").write_bytes(package_paths[0].read_bytes())

    records_df = read_records(index_packages(find_packages(spark, str(output_dir))))
    records_df = records_df.selectExpr(
        "*", "bigint(try_element_at(headers, 'warc-page-id')) AS page"
    )
    resolved_df = resolve_revisits(records_df, "page", "payload")
    assert rows_of(
        resolved_df, "page", "record_type", "original.page", "string(original.payload)"
    ) == in_order(
        (
            (page_id, "revisit", 10, html)
            if (page_id or 0) > 10
            else (page_id, "response", page_id, html or "")
        )
        for page_id, _, html in pages
    )


def test_responses_are_not_shuffled_when_broadcast_is_disabled(
    spark, tmp_path, forbid_broadcasts, monkeypatch
):
    forbid_broadcasts()
    original_map_rows = web_archives._map_rows
    captured_dfs = []
    monkeypatch.setattr(
        web_archives,
        "_map_rows",
        lambda df, *args: captured_dfs.append(df) or original_map_rows(df, *args),
    )
    pages_df = make_df(
        spark,
        (
            (page_id, None, generate_prose(40, max(page_id, 20)))
            for page_id in range(500)
        ),
        SCHEMAS["pages"],
    )
    assert rows_of(write_packages(pages_df, str(tmp_path / "out")), "sum(records)") == [
        (500,)
    ]
    assert 20 <= count_shuffled_rows(captured_dfs[0], "payload") < 25


def make_third_party_archive(compression):
    """Build a package with plain and gzipped WARC files, a gzipped index, and invalid bytes to catch over-reads."""
    plain_record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n u:1\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    gzipped_record = warc.build_record(
        None, "u:2", b"there", "0", "2024-01-01T00:00:00Z"
    )
    entries = [
        ("u:1", "a.warc", 7, len(plain_record)),
        ("u:2", "b.warc.gz", 0, len(gzipped_record)),
        ("u:bad", "a.warc", 0, 7),
    ]
    lines = [
        warc.index_line(url, "2024", filename=name, offset=str(offset), length=size)
        for url, name, offset, size in entries
    ]
    index = b"".join(gzip.compress(line.encode()) for line in ["!meta 0 {}\n", *lines])
    members = {
        "archive/a.warc": (b"garbage" + plain_record, compression),
        "archive/b.warc.gz": (gzipped_record, 0),
    }
    return make_zip(members | {"indexes/index.cdx.gz": (index, 0)})


def test_reads_only_selected_byte_ranges_from_third_party_package(
    spark, tmp_path, either_directory
):
    (tmp_path / "crawl 1.wacz").write_bytes(
        make_third_party_archive(zipfile.ZIP_STORED)
    )
    records_df = read_records(
        index_packages(find_packages(spark, str(tmp_path))).filter("url != 'u:bad'")
    )
    actual = rows_of(records_df, "url", "record_type", "http_status", "payload")
    assert actual == [
        ("u:1", "resource", None, b"hi"),
        ("u:2", "response", 200, b"there"),
    ]


def test_error_identifies_package_that_does_not_support_range_reads(spark, tmp_path):
    (tmp_path / "deflated.zip").write_bytes(
        make_third_party_archive(zipfile.ZIP_DEFLATED)
    )
    with pytest.raises(
        PythonException, match="deflated.zip: archive/a.warc is compressed"
    ):
        index_packages(find_packages(spark, str(tmp_path))).collect()
