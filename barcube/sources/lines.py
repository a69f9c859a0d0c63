"""Read input text files as rows of `file_id`, `line_no` and `line`.

A location is a file, a directory or a glob of text files. A location ending in `.parquet` is
treated as a table that already has this schema.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barcube import schemas
from barcube.functions.columns import derive, summarize
from barcube.functions.text import literal
from barcube.operators.joins import with_join_hint
from barcube.sources.scratch import materialize

LISTING_COLUMNS = (
    "path",
    "_metadata.file_path AS uri",
    "length",
    "unix_millis(modificationTime) AS modified",
)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the `path`, `uri`, `length` and `modified` time of each file at `location`. A table yields one row."""
    try:
        files = spark.read.format("binaryFile").load(location)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no input at {location}") from None
    if not files.inputFiles():
        raise FileNotFoundError(f"no input at {location}")
    files = files.selectExpr(*LISTING_COLUMNS)
    if not is_table(location):
        return files
    return summarize(
        files,
        [],
        path=literal(location.rstrip("/")),
        length="sum(length)",
        modified="max(modified)",
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read all lines at `location`. Text files are assigned IDs in path order, starting at 1."""
    files = list_files(spark, location)
    if is_table(location):
        return spark.read.schema(schemas.LINES).parquet(location)
    paths = files.select("path").toArrow().sort_by("path")
    return _read_text(
        spark,
        paths.append_column("file_id", pa.array(range(1, len(paths) + 1), pa.int64())),
    )


def is_table(location: str) -> bool:
    """Return whether `location` is a Parquet table or one of its files."""
    return re.search(r"\.parquet(/[^/]*)?\Z", location) is not None


def _read_text(spark: SparkSession, files: pa.Table) -> DataFrame:
    """Read text files in parallel splits and derive line numbers from the row count of each split."""
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in files["path"].to_pylist()
    ]
    # Split boundaries can change between jobs, so the generated row IDs must be materialized.
    indexed_lines = materialize(
        spark.read.text(paths, lineSep="\n").selectExpr(
            "_metadata.file_path AS url",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS mark",
            "value AS line",
        )
    )
    splits = derive(
        summarize(
            indexed_lines, ["url", "split"], first_mark="min(mark)", size="count(*)"
        ),
        path="url_decode(replace(url, '+', '%2B'))",
        shift="1 + sum(size) OVER (PARTITION BY url ORDER BY split) - size - first_mark",
    )
    split_offsets = splits.join(spark.createDataFrame(files), "path", "left").select(
        "url", "split", "file_id", "shift"
    )
    return indexed_lines.join(
        with_join_hint(split_offsets), ["url", "split"]
    ).selectExpr("file_id", "mark + shift AS line_no", "line")
