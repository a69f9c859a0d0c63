"""Incremental ingestion of files that change between runs: no line is lost, duplicated or read partially written."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from barcube import schemas
from barcube.settings import FileIngestPolicy
from barcube.sources import byte_ranges
from barcube.sources.lines import list_files
from barcube.sources.new_lines import ingest_new_lines
from barcube.warehouse import Warehouse
from tests.building import make_arrow_table, bar, to_csv_text, make_line_rows
from tests.comparing import rows_of

COMPLETE = FileIngestPolicy(settle_seconds=0)
TRUSTED = FileIngestPolicy(trust_stamps=True)


@pytest.fixture
def take(spark, store):
    def ingest(location, process_lines, policy=FileIngestPolicy()):
        files = list_files(spark, str(location))
        return store.apply(
            lambda transaction: ingest_new_lines(
                transaction, files, process_lines, policy
            )
        ).result

    return ingest


@pytest.fixture
def claim(take):
    """Return a function that ingests the new lines at a location and returns them without headers."""
    return lambda location, *args: [
        line for line in take(location, rows_of, *args) or [] if line[1] > 1
    ]


def overwrite_preserving_metadata(path, text):
    original_stat = path.stat()
    path.write_text(text)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert path.stat().st_size == original_stat.st_size


def test_defers_partial_line_and_reloads_file_replaced_with_same_size_and_mtime(
    spark, tmp_path
):
    path = tmp_path / "bars.csv"
    warehouse = Warehouse(spark)

    def make_csv(first_minute):
        text = to_csv_text(
            [bar("A", first_minute + minute, volume=1200) for minute in range(64)]
        )
        return text.replace(",trade_count", "").replace(",\n", "\n")

    def load():
        report = warehouse.load_files(str(path))
        return (
            report.rows_read,
            report.lines_waiting,
            report.windows_closed,
            report.breaches["timestamp_asc"],
        )

    path.write_text(make_csv(0).removesuffix("00\n"))
    assert load() == (63, 1, 0, 0)
    path.write_text(make_csv(0))
    assert load() == (1, 0, 0, 0)
    overwrite_preserving_metadata(path, make_csv(5))
    assert load() == (64, 0, 13, 1)
    assert rows_of(warehouse.cuboid("apex"), "row_count", "volume_sum") == [
        (390, 390 * 1200)
    ]


def test_lines_are_ingested_exactly_once_across_appends_and_rewrites(
    claim, tmp_path, caplog
):
    path = tmp_path / "a+b é%41.csv"
    steps = [
        ("", FileIngestPolicy(), []),
        ("head\r\none", COMPLETE, [(2, "one")]),
        ("head\r\none\r\ntw", FileIngestPolicy(), []),
        ("head\r\none\r\ntwo\nthr", COMPLETE, [(3, "two"), (4, "thr")]),
        ("head\r\none\r\ntwo\nthree\nfour\n", FileIngestPolicy(), [(5, "four")]),
        ("head\r\nfive\n", FileIngestPolicy(), [(2, "five")]),
    ]
    file_ids = []
    for content, policy, expected in steps:
        path.write_bytes(content.encode())
        lines = claim(path, policy)
        assert [line[1:] for line in lines] == expected
        file_ids += [line[0] for line in lines]
    assert len(set(file_ids[:-1])) == 1 and file_ids[-1] > file_ids[0]
    assert caplog.text.count("1 lines went on after they had been taken") == 1


def test_trusting_file_metadata_is_opt_in_and_last_line_is_ingested_after_settle_time(
    claim, tmp_path
):
    path = tmp_path / "bars.csv"
    path.write_text("head\none\ntwo")
    os.utime(path, (0, path.stat().st_mtime - 120))
    assert claim(path, FileIngestPolicy(settle_seconds=3600)) == [(1, 2, "one")]
    assert claim(path, TRUSTED) == [(1, 3, "two")]
    overwrite_preserving_metadata(path, "head\nsix\nten")
    assert claim(path, TRUSTED) == []
    assert [line[1:] for line in claim(path)] == [(2, "six"), (3, "ten")]


def test_multi_block_files_resume_from_any_offset_and_copy_only_new_lines(
    spark, take, tmp_path, monkeypatch
):
    monkeypatch.setattr(byte_ranges, "BLOCK_BYTES", 16)
    rng = random.Random(0)
    folder = tmp_path / "bars"
    ingested = []
    folder.mkdir()
    files = [
        ["head" * 5, *("é" * rng.choice([0, 1, 3, 7, 30]) for _ in range(20))]
        for _ in range(60)
    ]
    contents = ["".join(f"{line}\n" for line in lines).encode() for lines in files]
    end_offsets = [
        [*sorted(rng.choices(range(1, len(content)), k=2)), len(content)]
        for content in contents
    ]

    def check_and_record(lines_df):
        rows = rows_of(lines_df)
        assert len(rows) == spark.read.parquet(*lines_df.inputFiles()).count()
        assert [row for row in rows if row[1] == 1] == [
            (n, 1, "head" * 5) for n in sorted({row[0] for row in rows})
        ]
        ingested.extend(row for row in rows if row[1] > 1)

    for run in (0, 1, 2, 2):
        for file_no, content in enumerate(contents):
            (folder / f"{file_no:02d}.csv").write_bytes(
                content[: end_offsets[file_no][run]]
            )
        take(folder, check_and_record)
    expected = [
        (file_no, line_no, line)
        for file_no, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines[1:], 2)
    ]
    assert sorted(ingested) == expected


@pytest.mark.parametrize(("ending", "codec"), byte_ranges.CODECS.items())
def test_compressed_file_is_ingested_after_settle_time_and_supports_appended_members(
    take, tmp_path, ending, codec
):
    path = tmp_path / f"bars.csv.{ending}"

    def append_member(data):
        with pa.CompressedOutputStream(path.open("ab"), codec) as member:
            member.write(data)

    append_member(b"head\none\n")
    assert take(path, rows_of) is None
    assert take(path, rows_of, COMPLETE) == [(1, 1, "head"), (1, 2, "one")]
    append_member(b"two")
    assert take(path, rows_of, COMPLETE) == [(1, 1, "head"), (1, 3, "two")]


def test_file_rewritten_during_read_aborts_load(claim, store, tmp_path, monkeypatch):
    path = tmp_path / "bars.csv"
    read_ranges = byte_ranges.read_ranges
    path.write_text("head\none\n")
    monkeypatch.setattr(
        byte_ranges,
        "read_ranges",
        lambda *args: path.write_text("head\ntwo\n") and read_ranges(*args),
    )
    with pytest.raises(PythonException, match="FileChanged"):
        claim(path)
    assert store.snapshot().version == 0 and claim(path) == [(1, 2, "two")]


def test_lines_table_is_ingested_incrementally_per_file(claim, tmp_path):
    path = tmp_path / "lines.parquet"
    pq.write_table(
        make_arrow_table(
            make_line_rows(["h", "a"], ["h", "b"], ["h", "c"]), schemas.LINES
        ),
        path,
    )
    assert len(claim(path)) == 3
    pq.write_table(
        make_arrow_table(
            make_line_rows(["h", "a", "a"], ["h", "x"], ["h", "c"], ["h", "d"]),
            schemas.LINES,
        ),
        path,
    )
    assert claim(path) == [(100, 3, "a"), (200, 2, "x"), (400, 2, "d")]
    assert claim(path) == claim(path, TRUSTED) == []
