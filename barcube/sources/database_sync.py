"""Incrementally sync keyed database tables by writing only the changed rows.

Every database row stores a hash of its values and a key-range bucket. The database sums the hashes into a
checksum per bucket, and only the keys and hashes of buckets with mismatched checksums are fetched and compared.
Executors write the changed rows to staging tables in parallel, and one transaction applies them all.

The writes depend only on the source and target states, so a sync is idempotent: it can be retried after an
interruption, deliveries may be skipped, manually deleted rows are restored, and an up-to-date database gets
no writes. Only one sync may write to a database at a time.

The comparison reads all rows on the Spark side. A caller that knows which rows were added and removed since a
named state can use `patch_tables` instead and read only those. The state name is committed with the rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, TimestampNTZType

from barcube.functions.columns import derive, summarize
from barcube.sources.database import MAX_DIGITS, JdbcConnection, Database
from barcube.sources.scratch import materialize, scratch_scope

_KEYS_PER_RANGE = 4096
_NUM_BUCKETS = 1 << 14
_BUCKETS_PER_QUERY = 500
_STATE_TABLE = "barcube_sync_state"
# The SQLSTATE class for constraint violations.
_SQLSTATE_CONSTRAINT_VIOLATION = "23"


class ReplicaDivergedError(RuntimeError):
    """The database doesn't match the state the changes were computed against. No changes were applied."""


class ChangeCounts(NamedTuple):
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


@dataclass(frozen=True)
class KeyedTable:
    """The source rows for the database table `name`. `key` is a unique, non-null bigint column."""

    name: str
    rows: DataFrame
    key: str

    @property
    def staging(self) -> str:
        return f"barcube_staged_{self.name}"

    @property
    def timestamps(self) -> list[str]:
        return [
            field.name
            for field in self.rows.schema
            if isinstance(field.dataType, TimestampNTZType)
        ]

    def portable(self) -> DataFrame:
        """Return the rows with `row_hash` and `bucket` added and decimal precision capped at what databases support."""
        decimal_casts = {
            field.name: f"CAST({field.name} AS DECIMAL({MAX_DIGITS},{field.dataType.scale}))"
            for field in self.rows.schema
            if isinstance(field.dataType, DecimalType)
            and field.dataType.precision > MAX_DIGITS
        }
        hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in self.rows.columns)
        bucket = f"int(pmod({self.key} DIV {_KEYS_PER_RANGE}, {_NUM_BUCKETS}))"
        return derive(
            self.rows,
            **decimal_casts,
            row_hash=f"xxhash64({hash_inputs})",
            bucket=bucket,
        )


def sync_tables(
    tables: Sequence[KeyedTable], database: Database, state: str | None = None
) -> dict[str, ChangeCounts]:
    """Atomically sync the tables to the database and return the change counts per table.

    If given, `state` (up to 100 characters) is recorded as the sync state in the same transaction.
    """
    spark = tables[0].rows.sparkSession
    with database.connect(spark) as connection, scratch_scope(spark):
        for table in tables:
            _create_table_if_not_exists(table, connection)
        return _write(tables, _diff_tables(tables, connection), connection, state)


def patch_tables(
    removed: Sequence[KeyedTable],
    added: Sequence[KeyedTable],
    database: Database,
    state: str,
) -> dict[str, ChangeCounts]:
    """Advance the database to `state` by applying the rows `removed` and `added` since its current sync state.

    Both must list the same tables, and a row present in both isn't written. No other rows are read on either side, so
    drift in them goes undetected. Raises `ReplicaDivergedError` if a row to change is missing or a new row already exists.
    """
    spark = added[0].rows.sparkSession
    with database.connect(spark) as connection, scratch_scope(spark):
        if missing := [
            table.name for table in added if not connection.has_primary_key(table.name)
        ]:
            raise ReplicaDivergedError(f"the database lacks {', '.join(missing)}")
        stored, source = (
            _union_all(
                _select_with_table_and_key(t, t.portable(), ["row_hash"]) for t in side
            )
            for side in (removed, added)
        )
        return _write(added, _diff_rows(source, stored), connection, state)


def read_sync_state(spark: SparkSession, database: Database) -> str | None:
    """Return the last state recorded by a sync or patch."""
    with database.connect(spark) as connection:
        return _query_sync_state(connection)


def read_synced_table(table: KeyedTable, database: Database) -> DataFrame:
    """Read a table back from the database using a partitioned JDBC read, cast to the source schema."""
    spark = table.rows.sparkSession
    with database.connect(spark) as connection:
        select_exprs = {
            name: connection.quoted(name) for name in [*table.rows.columns, "bucket"]
        }
    select_exprs |= {
        name: f"CAST({select_exprs[name]} AS CHAR(30)) AS {select_exprs[name]}"
        for name in table.timestamps
    }
    query = f"(SELECT {', '.join(select_exprs.values())} FROM {table.name}) held"
    properties = {**database.credentials(), "fetchsize": "10000"}
    stored = spark.read.jdbc(
        database.url,
        query,
        "bucket",
        0,
        _NUM_BUCKETS,
        database.connections,
        properties=properties,
    )
    return stored.select(
        [stored[field.name].cast(field.dataType) for field in table.rows.schema]
    )


def _write(
    tables: Sequence[KeyedTable],
    differences: DataFrame,
    connection: JdbcConnection,
    state: str | None,
) -> dict[str, ChangeCounts]:
    count_exprs = {
        change: f"count_if(change = '{change}')" for change in ChangeCounts._fields
    }
    expected = {
        name: ChangeCounts(*counts)
        for name, *counts in summarize(
            differences, ["table_name"], **count_exprs
        ).collect()
    }

    changed = [table for table in tables if table.name in expected]
    for table in changed:
        _stage_changes(table, differences, expected[table.name], connection)
    if state and not connection.has_primary_key(_STATE_TABLE):
        connection.execute(
            f"CREATE TABLE {_STATE_TABLE} (state_name VARCHAR(100) NOT NULL PRIMARY KEY)"
        )
    is_new_state = state and state != _query_sync_state(connection)
    with connection.transaction():
        for table in changed:
            if _apply(table, connection, expected[table.name]) != expected[table.name]:
                raise ReplicaDivergedError(f"someone else has changed {table.name}")
        if is_new_state:
            escaped = state.replace("'", "''")
            connection.execute(f"DELETE FROM {_STATE_TABLE}")
            connection.execute(f"INSERT INTO {_STATE_TABLE} VALUES ('{escaped}')")
    for table in changed:
        connection.execute(f"DROP TABLE {table.staging}")
    return {table.name: expected.get(table.name, ChangeCounts()) for table in tables}


def _query_sync_state(connection: JdbcConnection) -> str | None:
    has_state_table = connection.has_primary_key(_STATE_TABLE)
    return (
        connection.value(f"SELECT state_name FROM {_STATE_TABLE}")
        if has_state_table
        else None
    )


def _create_table_if_not_exists(table: KeyedTable, connection: JdbcConnection) -> None:
    """Create the table through Spark, which maps types per SQL dialect and declares non-nullable columns NOT NULL."""
    if not connection.has_primary_key(table.name):
        database = connection.database
        empty_df = derive(table.portable(), **{table.key: "0L"}).limit(0)
        empty_df.write.jdbc(database.url, table.name, "ignore", database.credentials())
        with connection.transaction():
            connection.execute(
                f"ALTER TABLE {table.name} ADD PRIMARY KEY ({connection.quoted(table.key)})"
            )
            index_columns = connection.quoted("bucket", "row_hash")
            connection.execute(
                f"CREATE INDEX {table.name}_buckets ON {table.name} ({index_columns})"
            )


def _diff_tables(tables: Sequence[KeyedTable], connection: JdbcConnection) -> DataFrame:
    """Return the `table_name`, `row_key` and `change` type of each row to insert, update or delete."""
    columns = ["row_hash", "bucket"]
    source = materialize(
        _union_all(
            _select_with_table_and_key(table, table.portable(), columns)
            for table in tables
        )
    )
    checksum_template = f"SUM(CAST({{}} AS DECIMAL({MAX_DIGITS},0)))"
    bucket_keys = ["table_name", "bucket"]
    checksums = summarize(
        source, bucket_keys, size="count(*)", total=checksum_template.format("row_hash")
    )

    bucket = connection.quoted("bucket")
    stored_checksum_sql = checksum_template.format(connection.quoted("row_hash"))
    select_list = (
        f"{bucket}, COUNT(*) AS stored_size, {stored_checksum_sql} AS stored_total"
    )
    queries = (
        f"SELECT {n} AS table_no, {select_list} FROM {t.name} GROUP BY {bucket}"
        for n, t in enumerate(tables)
    )
    table_name_sql = (
        f"array({', '.join(repr(table.name) for table in tables)})[int(table_no)]"
    )
    stored_checksums = derive(
        connection.query(" UNION ALL ".join(queries)), table_name=table_name_sql
    )
    stale = checksums.join(stored_checksums, bucket_keys, "full").filter(
        "NOT (size <=> stored_size AND total <=> stored_total)"
    )
    stale = materialize(
        stale.selectExpr(*bucket_keys, "stored_size IS NOT NULL AS is_stored")
    )

    to_fetch = defaultdict(list)
    for row in stale.filter("is_stored").collect():
        to_fetch[row.table_name].append(row.bucket)
    fetched = (
        _fetch(table, to_fetch[table.name], connection)
        for table in tables
        if table.name in to_fetch
    )
    stored = _union_all([source.drop("bucket").limit(0), *fetched]).coalesce(
        connection.database.connections
    )
    return _diff_rows(source.join(stale, bucket_keys, "semi"), stored)


def _diff_rows(source: DataFrame, stored: DataFrame) -> DataFrame:
    joined = source.join(
        stored.withColumnRenamed("row_hash", "stored_hash"),
        ["table_name", "row_key"],
        "full",
    )
    change_type = "CASE WHEN stored_hash IS NULL THEN 'inserted' WHEN row_hash IS NULL THEN 'deleted' ELSE 'updated' END"
    changed = joined.filter("NOT row_hash <=> stored_hash")
    return materialize(
        changed.selectExpr("table_name", "row_key", f"{change_type} AS change")
    )


def _fetch(
    table: KeyedTable, buckets: Sequence[int], connection: JdbcConnection
) -> DataFrame:
    database = connection.database
    bucket = connection.quoted("bucket")
    predicates = [
        f"{bucket} IN ({', '.join(map(str, batch))})"
        for batch in batched(sorted(buckets), _BUCKETS_PER_QUERY)
    ]
    properties = {**database.credentials(), "fetchsize": "10000"}
    stored = connection.spark.read.jdbc(
        database.url, table.name, predicates=predicates, properties=properties
    )
    return _select_with_table_and_key(table, stored, ["row_hash"])


def _stage_changes(
    table: KeyedTable,
    differences: DataFrame,
    expected: ChangeCounts,
    connection: JdbcConnection,
) -> None:
    changes = differences.filter(f"table_name = '{table.name}'").selectExpr(
        f"row_key AS {table.key}", "change"
    )
    rows = (
        table.portable()
        .join(changes, table.key)
        .unionByName(changes.filter("change = 'deleted'"), allowMissingColumns=True)
    )
    staging_df = derive(
        rows, **{name: f"coalesce(string({name}), '')" for name in table.timestamps}
    )
    connection.stage(
        staging_df, table.staging, sum(expected), ["change", *table.timestamps]
    )
    connection.execute(
        f"CREATE UNIQUE INDEX {table.staging}_key ON {table.staging} ({connection.quoted(table.key)})"
    )


def _apply(
    table: KeyedTable, connection: JdbcConnection, expected: ChangeCounts
) -> ChangeCounts:
    """Apply the staged changes with separate INSERT, UPDATE and DELETE statements, since upsert syntax isn't portable."""
    name = table.name
    key = connection.quoted(table.key)
    change = connection.quoted("change")
    values = {
        column: f"staged.{connection.quoted(column)}"
        for column in [*table.rows.columns, "row_hash", "bucket"]
    }
    for column in table.timestamps:
        values[column] = connection.as_timestamp(
            f"NULLIF({values[column]}, '')", name, column
        )
    from_staging = f"FROM {table.staging} staged WHERE"
    assignments = ", ".join(
        f"{connection.quoted(column)} = (SELECT {value} {from_staging} staged.{key} = {name}.{key})"
        for column, value in values.items()
        if column != table.key
    )
    insert_query = (
        f"SELECT {', '.join(values.values())} {from_staging} {change} = 'inserted'"
    )
    statements = (
        f"INSERT INTO {name} ({connection.quoted(*values)}) {insert_query}",
        f"UPDATE {name} SET {assignments} WHERE {key} IN (SELECT {key} {from_staging} {change} = 'updated')",
        f"DELETE FROM {name} WHERE {key} IN (SELECT {key} {from_staging} {change} = 'deleted')",
    )
    try:
        return ChangeCounts(
            *(
                count and connection.execute(sql)
                for count, sql in zip(expected, statements)
            )
        )
    except Py4JJavaError as error:
        if (error.java_exception.getSQLState() or "").startswith(
            _SQLSTATE_CONSTRAINT_VIOLATION
        ):
            raise ReplicaDivergedError(
                f"{name} refuses rows that it was thought to lack"
            ) from error
        raise


def _select_with_table_and_key(
    table: KeyedTable, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return rows.selectExpr(
        f"'{table.name}' AS table_name", f"{table.key} AS row_key", *columns
    )


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
