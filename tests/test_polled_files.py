"""Polling files that are modified in place: each line is ingested exactly once, complete and in deterministic order."""

import os
import time
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from barcube import cli
from barcube.settings import FileIngestPolicy
from barcube.sources import new_lines
from barcube.sources.lines import list_files
from barcube.streaming.files import PollingJob, poll_files
from tests.building import bar, to_csv_text
from tests.comparing import rows_of


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "csv").mkdir()
    return tmp_path / "csv"


def note_lines(transaction, files):
    ingested = new_lines.ingest_new_lines(transaction, files, rows_of).result or []
    transaction.notes.setdefault("lines", []).extend(
        line for _, line_no, line in ingested if line_no > 1
    )


@pytest.mark.parametrize("files_per_commit", [1, 9])
def test_appended_files_precede_new_and_replaced_files_across_restarts(
    spark, store, folder, files_per_commit
):
    def fail_on_last_file(transaction, files):
        note_lines(transaction, files)
        if "b again" in transaction.notes["lines"]:
            raise ConnectionError

    job = PollingJob("noting", note_lines, files_per_commit=files_per_commit)
    polls = poll_files(spark, str(folder))
    for name, text in {"b": "head\nb1\n", "c": "head\nc1\nc"}.items():
        (folder / name).write_text(text)
    replace(job, files_per_commit=2).catch_up(polls, store)
    for name, text in {
        "a": "head\na1\n",
        "b": "head\nb again\n",
        "c": "head\nc1\nc2\n",
    }.items():
        (folder / name).write_text(text)
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        replace(job, step=fail_on_last_file).catch_up(polls, store)
    job.catch_up(polls, store)
    assert store.snapshot().notes["lines"] == ["b1", "c1", "c2", "a1", "b again"]


@pytest.mark.parametrize("trust_stamps", [False, True])
def test_empty_polls_do_not_commit(spark, store, folder, trust_stamps):
    job = PollingJob(
        "noting", note_lines, rules=FileIngestPolicy(trust_stamps=trust_stamps)
    )
    polls = poll_files(spark, str(folder / "a"))
    job.catch_up(polls, store)
    assert store.last_version() == 0
    (folder / "a").write_text("head\na1\n")
    for _ in range(2):
        job.catch_up(polls, store)
    assert (store.last_version(), store.snapshot().notes["lines"]) == (1, ["a1"])


def test_unterminated_line_is_deferred_until_a_poll_finds_the_file_stable(
    spark, store, folder, monkeypatch
):
    (folder / "a").write_text("head\na1\na2")
    changed_files = new_lines.find_changed_files(
        store.snapshot(), list_files(spark, str(folder))
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            new_lines, "time", SimpleNamespace(time=lambda: time.time() + 3600)
        )
        store.apply(
            lambda transaction: note_lines(transaction, changed_files.drop("turn"))
        )
    assert store.snapshot().notes["lines"] == ["a1"]

    os.utime(folder / "a", (0, time.time() - 3600))
    PollingJob("noting", note_lines).catch_up(poll_files(spark, str(folder)), store)
    assert store.snapshot().notes["lines"] == ["a1", "a2"]


def test_stream_command_closes_window_after_partial_line_is_completed(
    spark, store, folder, monkeypatch
):
    monkeypatch.setattr(cli, "start_session", lambda: spark)
    text = to_csv_text(bar("A", minute, volume=1200) for minute in range(65))
    for content in (text.removesuffix("00,\n"), text):
        (folder / "today.csv").write_text(content)
        cli.main(["stream", store.folder, "--follow", str(folder), "--once"])
    assert (
        rows_of(store.read("cuboids"), "row_count", "volume_sum") == [(30, 36_000)] * 8
    )
    assert store.read("rejected_lines").isEmpty()


def test_poll_files_rejects_parquet_input(spark):
    with pytest.raises(ValueError, match="only text files"):
        poll_files(spark, "bar_lines.parquet")


def test_running_stream_ingests_appended_lines(spark, store, folder):
    query = PollingJob("noting", note_lines).start(
        poll_files(spark, str(folder)), store, interval="1 second"
    )
    try:
        for chunk, expected in [("head\na1\na", ["a1"]), ("2\n", ["a1", "a2"])]:
            with (folder / "a").open("a") as file:
                file.write(chunk)
            deadline = time.monotonic() + 120
            while store.snapshot().notes.get("lines") != expected:
                assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()


def test_files_that_fit_one_commit_are_scanned_once_per_poll(
    spark, store, folder, monkeypatch
):
    calls = []
    survey_blocks = new_lines.byte_ranges.survey_blocks
    monkeypatch.setattr(
        new_lines.byte_ranges,
        "survey_blocks",
        lambda *args: calls.append(1) or survey_blocks(*args),
    )
    for text in ("head\na1\n", "head\na1\na2\n"):
        (folder / "a").write_text(text)
        PollingJob("noting", note_lines).catch_up(poll_files(spark, str(folder)), store)
    assert (len(calls), store.snapshot().notes["lines"]) == (2, ["a1", "a2"])


def test_poll_detects_replaced_file_with_same_size_and_mtime(spark, store, folder):
    for text in ("head\na1\n", "head\nb1\n"):
        (folder / "a").write_text(text)
        os.utime(folder / "a", (0, 1_000_000))
        PollingJob("noting", note_lines).catch_up(poll_files(spark, str(folder)), store)
    assert store.snapshot().notes["lines"] == ["a1", "b1"]
