"""File and directory operations on any file system accessible to Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_GROUP_SETTING = "spark.barcube.rowsPerLookupGroup"
_ROWS_PER_GROUP = 32_768


def write_parquet(
    df: DataFrame,
    path: str,
    partition_columns: str | Sequence[str] = (),
    lookup_columns: Sequence[str] = (),
) -> None:
    """Write `df` as Parquet, partitioned by `partition_columns`. `path` must not already exist.

    Adjacent prices, timestamps and keys are close in value, so delta encoding halves their size and is
    faster than dictionary encoding, which is enabled only for strings. Row groups are kept small so that
    a file can be split across tasks regardless of how well it compresses.

    Data sorted by `lookup_columns` is written with even smaller row groups and pages, plus a Bloom filter
    on each lookup column, so that readers can skip most of it. Values then use plain encoding, which lets
    Zstandard deduplicate the sequences of bars repeated across overlapping windows.
    """
    options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
        "parquet.block.row.count.limit": "250000",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    for name, dtype in df.dtypes:
        if dtype == "string":
            options[f"parquet.enable.dictionary#{name}"] = "true"
    if lookup_columns:
        rows_per_group = int(
            df.sparkSession.conf.get(ROWS_PER_GROUP_SETTING, str(_ROWS_PER_GROUP))
        )
        options |= {
            "parquet.block.row.count.limit": rows_per_group,
            "parquet.page.row.count.limit": rows_per_group // 4 + 1,
        }
        options |= {"parquet.writer.version": "v1", "compression": "zstd"}
        for name in lookup_columns:
            options[f"parquet.bloom.filter.enabled#{name}"] = "true"
            options[f"parquet.bloom.filter.expected.ndv#{name}"] = (
                rows_per_group // 4 + 1
            )
    df.write.options(**options).parquet(path, partitionBy=partition_columns or None)


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, including the scheme, so it resolves identically on every node."""
        return self._hadoop.makeQualified(self._path(path)).toUri().toASCIIString()

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        entries = self._hadoop.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def is_folder(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isDirectory()

    def usage(self, path: str) -> tuple[int, int]:
        """Return the number of files at or under `path` and their total size in bytes."""
        summary = self._hadoop.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def modified(self, path: str) -> float:
        """Return the latest file mtime at or under `path`, in epoch seconds. Directories may have no mtime."""
        files = self._hadoop.listFiles(self._path(path), True)
        mtimes = []
        while files.hasNext():
            mtimes.append(files.next().getModificationTime())
        return (
            max(
                mtimes
                or [self._hadoop.getFileStatus(self._path(path)).getModificationTime()]
            )
            / 1000
        )

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write `text` to a new file, failing if it already exists."""
        stream = self._hadoop.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, directory: str) -> None:
        self._hadoop.mkdirs(self._path(directory))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        if not self._hadoop.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def remove(self, path: str) -> None:
        self._hadoop.delete(self._path(path), True)
