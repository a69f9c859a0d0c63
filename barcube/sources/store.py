"""Parquet tables under one root directory with atomic multi-table commits.

Spark writes every change to a new directory, `<table>/load=<id>`. A versioned JSON manifest in
`_commits` then lists the directories that make up each table. Readers use the latest manifest, so
they never see a partial write, and a job that fails before committing has no effect.
Data files are immutable. Each process deletes its own files once they have been unreferenced for a
grace period. A store supports only one writing job at a time.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import replace
from itertools import accumulate
from typing import Any, NamedTuple, TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from barcube.functions.columns import derive, aliased_columns
from barcube.sources.cleanup import CleanupResult, WriteTracker
from barcube.sources.files import FileSystem, write_parquet
from barcube.sources.scratch import new_scratch_path, scratch_scope

T = TypeVar("T")
Partition = str | Sequence[str]
Combine = Callable[[DataFrame], DataFrame]

GRACE_PERIOD_SETTING = "spark.barcube.graceSeconds"
_GRACE_SECONDS = 3600
_FOLDERS_TO_UNITE = 24


class BatchId(NamedTuple):
    """Idempotency key for an input batch. Batch numbers must increase within each source."""

    source: str
    number: int = 0


class WriteRoute(NamedTuple):
    """Routes `columns` of rows matching `condition` to `table`. At most one route may set `partition`."""

    table: str
    condition: str
    columns: Sequence[str]
    partition: str | None = None


class UnusedStorage(NamedTuple):
    path: str
    files: int
    bytes: int


class Snapshot:
    """A view of the tables as of one commit. `notes` holds small metadata values committed with them."""

    def __init__(self, store: TableStore, version: int, manifest: dict) -> None:
        self.store = store
        self.version = version
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._deliveries: dict[str, int] = manifest.get("deliveries", {})
        self._clustering: dict[str, list[str]] = manifest.get("clustering", {})

    @property
    def generation(self) -> int:
        """The number of times the store has been reset."""
        return self.notes.get("generation", 0)

    @property
    def state_name(self) -> str:
        """The snapshot ID for `TableStore.find_state`. It is store-specific, as data directory names are unique."""
        return f"{self.version}-{hashlib.sha256(json.dumps(self._tables, sort_keys=True).encode()).hexdigest()}"

    def without(self, other: Snapshot) -> Snapshot:
        """Return a snapshot of the directories absent from `other`. Shared ones are immutable, so cannot differ."""
        tables = {}
        for table, entry in self._tables.items():
            shared = set(other._tables.get(table, {}).get("parts", []))
            tables[table] = entry | {
                "parts": [part for part in entry["parts"] if part not in shared]
            }
        return Snapshot(self.store, self.version, {"tables": tables})

    def has_applied(self, batch_id: BatchId) -> bool:
        last_applied = self._deliveries.get(batch_id.source)
        return last_applied is not None and last_applied >= batch_id.number

    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        return [
            f"{self.store.folder}/{table}/{part}"
            for part in self._tables[table]["parts"]
        ]

    def partitions(self, table: str) -> set[str]:
        """Return the table's partition values as strings, with nested levels joined by slashes."""
        return set(map(_partition_value, self._tables.get(table, {}).get("parts", [])))

    def paths_in_use(self) -> set[str]:
        """Return the paths of the manifest, all referenced data directories and their parents."""
        paths = {self.store.commit_file(self.version)}
        for table, entry in self._tables.items():
            for part in entry["parts"]:
                paths.update(
                    accumulate(
                        [f"{self.store.folder}/{table}", *part.split("/")],
                        "{}/{}".format,
                    )
                )
        return paths

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally pruned to `partitions` (full or top-level values) before any file listing."""
        if table not in self._tables:
            raise LookupError(f"{self.store.folder} has no table {table}")
        parts = self._tables[table]["parts"]
        if partitions is not None:
            values = {part: _partition_value(part) for part in parts}
            parts = [
                part
                for part, value in values.items()
                if value in partitions or value.split("/")[0] in partitions
            ]
        return self._read_parts(table, parts)

    def read_if_present(self, table: str) -> DataFrame | None:
        return self.read(table) if table in self._tables else None

    def with_stored(
        self, table: str, df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Union `df` with the stored rows returned by `read`, if the table exists."""
        if table not in self._tables:
            return df
        return df.unionByName(self.read(table, partitions), allowMissingColumns=True)

    def _read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        root = f"{self.store.folder}/{table}"
        schema = StructType.fromJson(self._tables[table]["schema"])
        reader = self.store.spark.read.schema(schema)
        if parts:
            reader = reader.option("basePath", root)
        return reader.parquet(*(f"{root}/{part}" for part in parts)).selectExpr(
            *schema.names
        )


class Transaction(Snapshot):
    """Pending changes, visible only to this transaction until `commit`. Writes return their row count.

    Multiple threads may write concurrently, provided each writes to a different table.
    """

    def __init__(self, store: TableStore, version: int, manifest: dict) -> None:
        super().__init__(store, version, manifest)
        self._combiners: dict[str, Combine] = {}
        self._paths: list[str] = []

    def cluster(self, table: str, *columns: str) -> None:
        """Set the table's clustering columns. Later writes are sorted by them and optimized for lookups."""
        self._clustering[table] = list(columns)

    def append(
        self,
        table: str,
        df: DataFrame,
        partition: Partition = (),
        combiner: Combine | None = None,
    ) -> int:
        """Append rows to a table, partitioned by `partition`.

        For partial aggregates, `combiner` is the function `compact` uses to merge them.
        """
        if combiner:
            self._combiners[table] = combiner
        parts, row_count = self._write(table, df, partition)
        self._register(table, df.schema, parts)
        return row_count

    def replace(self, table: str, df: DataFrame, partition: Partition = ()) -> int:
        """Overwrite the table with `df`, which may be derived from the same table."""
        parts, row_count = self._write(table, df, partition)
        self._tables[table] = {"schema": df.schema.jsonValue(), "parts": parts}
        return row_count

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition: Partition,
        sort: Sequence[str] = (),
        also_drop: Collection[str] = (),
    ) -> int:
        """Overwrite the partitions in `df`, sorting each file by `sort`, and drop the partitions in `also_drop`."""
        parts, row_count = self._write(table, df, partition, sort)
        self.drop_partitions(table, {*map(_partition_value, parts), *also_drop})
        self._register(table, df.schema, parts)
        return row_count

    def drop_partitions(self, table: str, partitions: Collection[str]) -> None:
        if entry := self._tables.get(table):
            entry["parts"] = [
                part
                for part in entry["parts"]
                if _partition_value(part) not in partitions
            ]

    def route(self, df: DataFrame, *routes: WriteRoute) -> dict[str, int]:
        """Append each row to the table of every matching route, in a single pass."""
        match_sql = ", ".join(
            f"IF({route.condition}, {i}, NULL)" for i, route in enumerate(routes)
        )
        routed_df = derive(df, route=f"explode(array({match_sql}))").filter(
            "route IS NOT NULL"
        )
        routes_by_column = defaultdict(list)
        for i, route in enumerate(routes):
            for name in route.columns:
                routes_by_column[name].append(str(i))
        masked_exprs = [
            f"IF(route IN ({', '.join(ids)}), {name}, NULL) AS {name}"
            for name, ids in routes_by_column.items()
        ]

        observation = Observation()
        count_exprs = aliased_columns(
            **{route.table: f"count_if(route = {i})" for i, route in enumerate(routes)}
        )
        staging_path = self._own(f"_staging/{uuid.uuid4().hex}")
        partition_cols = [route.partition for route in routes if route.partition]
        write_parquet(
            routed_df.selectExpr(*masked_exprs, "route").observe(
                observation, *count_exprs
            ),
            staging_path,
            ["route", *partition_cols],
        )
        for i, route in enumerate(routes):
            route_path = f"{staging_path}/route={i}"
            parts = []
            if partition_cols and not route.partition:
                route_path += f"/{partition_cols[0]}=__HIVE_DEFAULT_PARTITION__"
            if self.store.files.exists(route_path):
                load_dir = _new_part_name()
                self.store.files.move(
                    route_path, self._own(f"{route.table}/{load_dir}")
                )
                parts = self._parts_of(
                    route.table, load_dir, partition_cols if route.partition else []
                )
            self._register(
                route.table,
                StructType([df.schema[name] for name in route.columns]),
                parts,
            )
        self.store.files.remove(staging_path)
        return observation.get

    def empty(self, table: str) -> None:
        """Truncate the table if it exists."""
        if table in self._tables:
            self._tables[table]["parts"] = []

    def start_over(self, keep: Collection[str] = ()) -> None:
        """Truncate all tables except `keep`, and reset `notes`, applied batch IDs and stream checkpoints."""
        for table in self._tables.keys() - set(keep):
            self.empty(table)
        self._deliveries.clear()
        self.notes = {"generation": self.generation + 1}

    def keep_constant(self, **settings: Any) -> None:
        """Record settings that the stored data depends on, raising if they differ from earlier values."""
        for name, value in settings.items():
            if self.notes.setdefault(name, value) != value:
                raise ValueError(
                    f"{self.store.folder} was built with {name} = {self.notes[name]}"
                )

    def compact(self) -> None:
        """Compact many small appends to a table or partition into a single directory.

        Compaction is tiered: only directories with the same rewrite count are merged, so a stream
        that runs for years rewrites each row a few times and lists a few dozen directories.
        """
        for table, entry in self._tables.items():
            tiers = defaultdict(list)
            for part in entry["parts"]:
                load_dir, _, partition = part.partition("/")
                tiers[partition, int(load_dir.rpartition("-")[2])].append(part)
            for (partition, rewrites), parts in tiers.items():
                if len(parts) >= _FOLDERS_TO_UNITE:
                    df = self._read_parts(table, parts)
                    df = (
                        self._combiners[table](df)
                        if table in self._combiners
                        else df.hint("rebalance")
                    )
                    partition_cols = [
                        level.partition("=")[0]
                        for level in partition.split("/")
                        if level
                    ]
                    compacted_parts, _ = self._write(
                        table, df, partition_cols, rewrites=rewrites + 1
                    )
                    entry["parts"] = [
                        part for part in entry["parts"] if part not in parts
                    ] + compacted_parts

    def commit(self, batch_id: BatchId | None = None) -> None:
        """Publish all changes. Raises `FileExistsError` if another job has committed concurrently."""
        if batch_id is not None:
            self._deliveries[batch_id.source] = batch_id.number
        manifest = {
            "tables": self._tables,
            "notes": self.notes,
            "deliveries": self._deliveries,
        }
        manifest["clustering"] = self._clustering
        staging_path = self._own(f"_staging/{uuid.uuid4().hex}.json")
        self.store.files.write_text(staging_path, json.dumps(manifest))
        commit_path = self.store.commit_file(self.version + 1)
        if self.store.last_version() != self.version:
            raise FileExistsError(commit_path)
        self.store.files.move(staging_path, commit_path)
        self.version += 1
        self.store.own_writes.add(commit_path, self.version)
        self.store.own_writes.settle(self.version, self.paths_in_use())

    def abandon(self) -> None:
        """Abort the transaction and mark its files for cleanup."""
        self.store.own_writes.give_up(self._paths)

    def _own(self, relative_path: str) -> str:
        """Track a path written by this transaction for later cleanup, and return the full path."""
        self._paths.append(path := f"{self.store.folder}/{relative_path}")
        self.store.own_writes.add(path, self.version + 1)
        return path

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition: Partition,
        sort: Sequence[str] = (),
        rewrites: int = 0,
    ) -> tuple[list[str], int]:
        """Write `df` to a new load directory and return its non-empty parts and the row count."""
        load_dir = _new_part_name(rewrites)
        partition_cols = [partition] if isinstance(partition, str) else list(partition)
        observation = Observation()
        df = df.observe(observation, *aliased_columns(row_count="count(*)"))
        clustering_cols = self._clustering.get(table, [])
        if sort or clustering_cols:
            df = df.sortWithinPartitions(*partition_cols, *clustering_cols, *sort)
        write_parquet(
            df, self._own(f"{table}/{load_dir}"), partition_cols, clustering_cols
        )
        row_count = observation.get["row_count"]
        return (
            self._parts_of(table, load_dir, partition_cols) if row_count else []
        ), row_count

    def _parts_of(
        self, table: str, load_dir: str, partition_cols: Sequence[str]
    ) -> list[str]:
        """List and track the leaf partition directories of a newly written load directory."""
        parts = [load_dir]
        for column in partition_cols:
            parts = [
                f"{part}/{name}"
                for part in parts
                for name in self.store.files.names_in(
                    f"{self.store.folder}/{table}/{part}"
                )
                if name.startswith(f"{column}=")
            ]
        for part in parts:
            self._own(f"{table}/{part}")
        return parts

    def _register(self, table: str, schema: StructType, parts: list[str]) -> None:
        """Add directories to a table, merging schemas because existing data may have different columns."""
        existing_parts = self._tables.get(table, {}).get("parts", [])
        if existing_parts:
            existing_schema = StructType.fromJson(self._tables[table]["schema"])
            schema = StructType(
                [
                    *existing_schema,
                    *(f for f in schema if f.name not in existing_schema.names),
                ]
            )
        self._tables[table] = {
            "schema": schema.jsonValue(),
            "parts": existing_parts + parts,
        }


class TableStore:
    """A transactional table store rooted at `folder`, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.files = FileSystem(spark, self.folder)
        self.own_writes = WriteTracker.of(self.folder)

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> TableStore:
        """Open the store at `folder`, defaulting to a new store in the shared scratch directory."""
        return cls(spark, folder or new_scratch_path(spark, "tables"))

    @classmethod
    def for_results(
        cls, spark: SparkSession, folder: str | None, job_name: str
    ) -> TableStore:
        """Return an empty store for a full-refresh job, truncating its previous results in `folder`.

        Raises if the store was populated in any other way, to prevent accidental data loss.
        """
        store = cls.at(spark, folder)
        if folder is not None:
            marker = f"{store.folder}/_results_of_{job_name}"
            version = store.last_version()
            if not store.files.exists(marker):
                if version:
                    raise FileExistsError(
                        f"{folder} holds tables that aren't the results of {job_name}"
                    )
                store.files.write_text(marker, "")
            if version:
                store.apply(Transaction.start_over)
        return store

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the latest snapshot, or that of an earlier `version` whose files still exist."""
        return Snapshot(self, *self._commit(version))

    def find_state(self, state_name: str) -> Snapshot | None:
        """Look up a snapshot by `state_name`. Returns None if it is from another store or its commit was deleted."""
        version = int(state_name.partition("-")[0])
        if not self.files.exists(self.commit_file(version)):
            return None
        snapshot = self.snapshot(version)
        return snapshot if snapshot.state_name == state_name else None

    def read(self, table: str) -> DataFrame:
        """Read the latest version of a table. Later commits don't affect the returned DataFrame."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        return Transaction(self, *self._commit())

    def apply(
        self, operation: Callable[[Transaction], T], batch_id: BatchId | None = None
    ) -> T | None:
        """Run `operation` in a transaction and commit. Skips it and returns None if `batch_id` was already applied.

        Afterwards, deletes the scratch tables created by `operation`, this process's uncommitted
        writes, and any of its writes that have been superseded for `spark.barcube.graceSeconds`.
        """
        transaction = self.begin()
        if batch_id is not None and transaction.has_applied(batch_id):
            return None
        try:
            with scratch_scope(self.spark):
                result = operation(transaction)
                transaction.compact()
        except BaseException:
            transaction.abandon()
            raise
        transaction.commit(batch_id)
        self.own_writes.remove_unused(self.files, self._grace_seconds())
        return result

    def vacuum(self, grace_seconds: float | None = None) -> CleanupResult:
        """Delete this process's superseded and uncommitted writes, and report those left by other runs.

        Readers opened within the grace period are unaffected.
        """
        snapshot = self.snapshot()
        self.own_writes.settle(snapshot.version, snapshot.paths_in_use())
        grace_seconds = (
            self._grace_seconds() if grace_seconds is None else grace_seconds
        )
        result = self.own_writes.remove_unused(self.files, grace_seconds)
        return replace(
            result,
            left_over=tuple(
                path for path in self.unused_paths() if path not in self.own_writes
            ),
        )

    def unused_paths(self, version: int | None = None) -> list[str]:
        """List superseded and orphaned paths from all runs. They are safe to delete while no job uses the store."""
        referenced_paths = self.snapshot(version).paths_in_use()

        def find_unreferenced(folder: str) -> Iterator[str]:
            for name in self.files.names_in(folder):
                path = f"{folder}/{name}"
                if "=" in name and path in referenced_paths:
                    yield from find_unreferenced(path)
                elif path not in referenced_paths and (
                    "=" in name or folder.endswith(("/_staging", "/_commits"))
                ):
                    yield path

        names = (
            self.files.names_in(self.folder) if self.files.exists(self.folder) else []
        )
        folders = filter(
            self.files.is_folder, (f"{self.folder}/{name}" for name in names)
        )
        managed_patterns = ("/load=id", "/_staging/", "/_commits/")
        candidates = (path for folder in folders for path in find_unreferenced(folder))
        return [
            path
            for path in candidates
            if any(
                pattern in path.removeprefix(self.folder)
                for pattern in managed_patterns
            )
        ]

    def reclaimable(self, grace_seconds: float | None = None) -> list[UnusedStorage]:
        """List the `unused_paths` that are safe to delete while readers and writers are active, with their sizes.

        Relies only on the commit log, so any process can call it. Excludes paths referenced by a commit that was
        current within the grace period, and paths written since the last commit, which may still be committed.
        """
        if not (latest_version := self.last_version()):
            return []
        retention_cutoff = time.time() - (
            self._grace_seconds() if grace_seconds is None else grace_seconds
        )
        committed_at = superseded_at = self.files.modified(
            self.commit_file(latest_version)
        )
        retained_paths = set()
        for version in range(latest_version - 1, 0, -1):
            if superseded_at <= retention_cutoff:
                break
            if self.files.exists(commit_path := self.commit_file(version)):
                retained_paths |= self.snapshot(version).paths_in_use()
                superseded_at = self.files.modified(commit_path)
        unused = (
            path
            for path in self.unused_paths(version=latest_version)
            if path not in retained_paths
        )
        return [
            UnusedStorage(path, *self.files.usage(path))
            for path in unused
            if self.files.modified(path) < committed_at
        ]

    def rows_on_disk(self, table: str) -> DataFrame:
        """Read every file under a table's directory, including unreferenced ones. Partition columns are null."""
        reader = self.spark.read.schema(self.read(table).schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(f"{self.folder}/{table}")

    def commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010d}.json"

    def last_version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        commits_dir = f"{self.folder}/_commits"
        names = (
            self.files.names_in(commits_dir) if self.files.exists(commits_dir) else []
        )
        return max(
            (
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ),
            default=0,
        )

    def _commit(self, version: int | None = None) -> tuple[int, dict]:
        version = self.last_version() if version is None else version
        return version, (
            json.loads(self.files.read_text(self.commit_file(version)))
            if version
            else {}
        )

    def _grace_seconds(self) -> float:
        return float(self.spark.conf.get(GRACE_PERIOD_SETTING, str(_GRACE_SECONDS)))


def _new_part_name(rewrites: int = 0) -> str:
    return f"load=id{uuid.uuid4().hex}-{rewrites}"


def _partition_value(part: str) -> str:
    return "/".join(level.partition("=")[2] for level in part.split("/")[1:])
