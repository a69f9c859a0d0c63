"""New files are processed in path order, regardless of modification time or files per commit."""

import os
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from barcube.streaming.files import FileJob, watch_files
from tests.comparing import rows_of

SECONDS_PER_YEAR = 365 * 24 * 3600


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes files to the watched folder, each dated a year before the previous one."""
    folder = tmp_path / "csv"
    folder.mkdir()

    def write_file(name, text="x"):
        (folder / name).write_text(text)
        os.utime(
            folder / name, (0, (50 - len(list(folder.iterdir()))) * SECONDS_PER_YEAR)
        )
        return str(folder)

    return write_file


def test_job_interrupted_between_commits_resumes_after_last_committed_path(
    spark, store, drop
):
    def record_batch(transaction, files_df):
        names = "".join(path[-1] for (path,) in rows_of(files_df, "path"))
        transaction.notes["lots"] = [*transaction.notes.get("lots", []), names]
        if names == "cd":
            raise ConnectionError

    job = FileJob("noting", record_batch, files_per_commit=2)
    folder = [drop(name) for name in "abcdefg"][0]
    with pytest.raises(StreamingQueryException):
        job.catch_up(watch_files(spark, folder), store)
    drop("0")
    for _ in range(2):
        replace(job, files_per_commit=3).catch_up(watch_files(spark, folder), store)
    assert store.snapshot().notes["lots"] == ["ab", "cde", "fg", "0"]
