"""Replicate the star schema and its cuboids to a relational database for dashboards and other SQL clients."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from barcube.functions.columns import derive
from barcube.operators import lattice
from barcube.operators.facts import LINEAGE_COLUMNS
from barcube.sources.database import Database
from barcube.sources.database_sync import (
    ChangeCounts,
    ReplicaDivergedError,
    KeyedTable,
    read_sync_state,
    patch_tables,
    read_synced_table,
    sync_tables,
)
from barcube.sources.scratch import materialize
from barcube.sources.store import Snapshot
from barcube.warehouse.cuboids import read_lattice
from barcube.warehouse.tables import (
    CUBOIDS,
    DIM_STOCK,
    DIM_TIME,
    DIM_WINDOW,
    FACTS,
    get_star_schema_tables,
)

log = logging.getLogger(__name__)

_PRIMARY_KEYS = {
    DIM_STOCK: "stock_key",
    DIM_TIME: "time_key",
    DIM_WINDOW: "window_id",
    FACTS: "bar_key",
}
# Each table's volume and SMA columns, summed for reconciliation.
_RECONCILIATION_COLUMNS = {FACTS: ("volume", "sma_20")} | dict.fromkeys(
    lattice.CUBOIDS, ("volume_sum", "sma_sum")
)


def sync_replica(snapshot: Snapshot, database: Database) -> dict[str, ChangeCounts]:
    """Sync the database to a warehouse snapshot. Each cuboid is written to a table of the same name.

    Database collations may ignore case and trailing spaces, so a cuboid's primary key is `group_key`, a
    hash of the group.
    """
    return sync_tables(
        _build_keyed_tables(snapshot, _list_replicated_tables(snapshot)),
        database,
        snapshot.state_name,
    )


def advance_replica(snapshot: Snapshot, database: Database) -> dict[str, ChangeCounts]:
    """Sync the replica incrementally, reading only directories added or superseded since the last sync.

    Falls back to a full comparison if the database is new or belongs to another warehouse, if the superseded
    directories have expired, or if the changes conflict with the replica's rows. Other manual edits persist
    until the next `sync_replica`.
    """
    table_names = _list_replicated_tables(snapshot)
    sync_state = read_sync_state(snapshot.store.spark, database)
    unchanged = dict.fromkeys(table_names, ChangeCounts())
    if sync_state == snapshot.state_name:
        return unchanged
    last_synced = snapshot.store.find_state(sync_state) if sync_state else None
    if last_synced is None or _list_replicated_tables(last_synced) != table_names:
        return sync_replica(snapshot, database)

    removed = last_synced.without(snapshot)
    added = snapshot.without(last_synced)
    superseded_paths = (
        path
        for table in {*_PRIMARY_KEYS, CUBOIDS} & {*removed.table_names()}
        for path in removed.folders(table)
    )
    if not all(map(snapshot.store.files.exists, superseded_paths)):
        log.info(
            "the files of commit %d are gone, so all rows are compared",
            last_synced.version,
        )
        return sync_replica(snapshot, database)
    # Record the commit even if no replicated table changed, since the last synced commit will eventually expire.
    changed_tables = [
        name
        for name in table_names
        if _cuboid_has_rows(removed, name) or _cuboid_has_rows(added, name)
    ] or table_names[:1]
    try:
        return unchanged | patch_tables(
            _build_keyed_tables(removed, changed_tables),
            _build_keyed_tables(added, changed_tables),
            database,
            snapshot.state_name,
        )
    except ReplicaDivergedError as error:
        log.warning("%s, so all rows are compared", error)
        return sync_replica(snapshot, database)


def read_replica_lattice(snapshot: Snapshot, database: Database) -> DataFrame:
    """Read all eight cuboids from the database. The snapshot is used only for their schema."""
    tables = _build_keyed_tables(snapshot, list(lattice.CUBOIDS))
    cuboids = (
        derive(read_synced_table(table, database), cuboid=repr(table.name))
        for table in tables
    )
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), cuboids)
    return union_df.select(read_lattice(snapshot).columns)


def build_sync_report(
    spark: SparkSession, database: Database, changes: Mapping[str, ChangeCounts]
) -> DataFrame:
    """Report each table's sync change counts with its current row count and sums in the database."""
    reports = []
    with database.connect(spark) as connection:
        for table, change_counts in changes.items():
            sum_columns = dict(
                zip(
                    ("volume_total", "sma_total"),
                    _RECONCILIATION_COLUMNS.get(table, ()),
                )
            )
            sum_exprs = (
                f", COALESCE(SUM({connection.quoted(column)}), 0) AS {name}"
                for name, column in sum_columns.items()
            )
            totals = connection.query(
                f"SELECT COUNT(*) AS row_total{''.join(sum_exprs)} FROM {table}"
            )
            reports.append(
                totals.selectExpr(
                    f"'{table}' AS table_name",
                    *(
                        f"{count}L AS rows_{change}"
                        for change, count in change_counts._asdict().items()
                    ),
                    "bigint(row_total) AS row_count",
                    f"bigint({'volume_total' if sum_columns else 'NULL'}) AS volume_sum",
                    f"CAST({'sma_total' if sum_columns else 'NULL'} AS DECIMAL(38,4)) AS sma_sum",
                )
            )
    return materialize(reduce(DataFrame.union, reports).coalesce(database.connections))


def _list_replicated_tables(snapshot: Snapshot) -> list[str]:
    return [
        *_PRIMARY_KEYS,
        *(lattice.CUBOIDS if CUBOIDS in snapshot.table_names() else ()),
    ]


def _cuboid_has_rows(snapshot: Snapshot, name: str) -> bool:
    if name in _PRIMARY_KEYS:
        return bool(snapshot.partitions(name))
    return any(
        partition.split("/")[0] == name for partition in snapshot.partitions(CUBOIDS)
    )


def _build_keyed_tables(
    snapshot: Snapshot, table_names: Sequence[str]
) -> list[KeyedTable]:
    tables = get_star_schema_tables(snapshot)
    # Successive loads may come from a feed or from files, so include the lineage columns of both.
    missing_columns = {
        name: "bigint(NULL)"
        for name in LINEAGE_COLUMNS
        if name not in tables[FACTS].columns
    }
    tables[FACTS] = derive(tables[FACTS], **missing_columns).select(
        *tables[FACTS].drop(*LINEAGE_COLUMNS).columns, *LINEAGE_COLUMNS
    )
    return [
        (
            KeyedTable(name, tables[name], _PRIMARY_KEYS[name])
            if name in _PRIMARY_KEYS
            else _build_cuboid_table(snapshot, name)
        )
        for name in table_names
    ]


def _build_cuboid_table(snapshot: Snapshot, name: str) -> KeyedTable:
    cuboid_df = lattice.select_cuboid(
        snapshot.read(CUBOIDS, {name}).drop("bucket"), name
    )
    key_expr = (
        f"xxhash64({', '.join([repr(name), *lattice.CUBOIDS[name]])}) AS group_key"
    )
    return KeyedTable(name, cuboid_df.selectExpr(key_expr, "*"), "group_key")
