"""Incremental replication of warehouse commits to a database, tested against embedded Derby."""

import pytest

from barcube.sources import database_sync
from barcube.sources.database import JdbcConnection, Database
from barcube.sources.database_sync import ChangeCounts, read_sync_state
from barcube.sources.store import GRACE_PERIOD_SETTING, TableStore
from barcube.warehouse import replica
from barcube.warehouse.tables import DIM_STOCK, DIM_TIME, DIM_WINDOW, FACTS
from tests.comparing import rows_of


def facts(spark, start, end, volume_expr="id"):
    """Build a fact DataFrame with ten rows per trade date."""
    return spark.range(start, end, 1, 1).selectExpr(
        "id AS bar_key", f"{volume_expr} AS volume", "id DIV 10 AS trade_date"
    )


@pytest.fixture
def database(spark, store):
    """Return a replica seeded with a minimal star schema and three days of facts."""

    def seed_tables(transaction):
        transaction.append(FACTS, facts(spark, 0, 30), "trade_date")
        for table, key in {
            DIM_STOCK: "stock_key",
            DIM_TIME: "time_key",
            DIM_WINDOW: "window_id",
        }.items():
            transaction.append(table, spark.sql(f"SELECT 1L AS {key}"))

    store.apply(seed_tables)
    database = Database.of_session(spark)
    assert advance(store, database) == ChangeCounts(inserted=30)
    return database


def advance(store, database):
    return replica.advance_replica(store.snapshot(), database)[FACTS]


def assert_replica_in_sync(spark, store, database):
    replica_df = spark.read.jdbc(database.url, FACTS)
    source_df = store.read(FACTS)
    assert rows_of(replica_df, "bar_key", "volume") == rows_of(
        source_df, "bar_key", "volume"
    )
    assert read_sync_state(spark, database) == store.snapshot().state_name


def test_sync_reads_only_changed_partitions_across_commits_and_failure(
    spark, store, database, monkeypatch
):
    def fail_after_apply(*args, apply=database_sync._apply):
        apply(*args)
        raise ConnectionError

    def spy_patch_tables(removed, added, *args):
        read_counts.append(
            [(table.name, table.rows.count()) for table in [*removed, *added]]
        )
        return database_sync.patch_tables(removed, added, *args)

    initial_state = store.snapshot().state_name
    read_counts = []
    monkeypatch.setattr(
        replica, "sync_replica", lambda *_: pytest.fail("all rows were compared")
    )
    store.apply(lambda tx: tx.append(FACTS, facts(spark, 30, 33), "trade_date"))
    store.apply(
        lambda tx: tx.replace_partitions(
            FACTS, facts(spark, 12, 20, "IF(id = 15, 0, id)"), "trade_date"
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(database_sync, "_apply", fail_after_apply)
        advance(store, database)
    assert read_sync_state(spark, database) == initial_state

    monkeypatch.setattr(replica, "patch_tables", spy_patch_tables)
    assert advance(store, database) == ChangeCounts(inserted=3, updated=1, deleted=2)
    assert read_counts == [[(FACTS, 10), (FACTS, 11)]]
    store.apply(lambda tx: tx.notes.update(unrelated=1))
    assert advance(store, database) == ChangeCounts()
    assert_replica_in_sync(spark, store, database)

    monkeypatch.setattr(
        JdbcConnection, "execute", lambda *_: pytest.fail("a replay has written")
    )
    assert advance(store, database) == ChangeCounts()


def test_falls_back_to_full_sync_after_conflicting_edits_or_vacuum(
    spark, store, database, set_conf
):
    with database.connect(spark) as connection:
        connection.execute(f'UPDATE {FACTS} SET "bar_key" = 30 WHERE "bar_key" = 0')
        store.apply(lambda tx: tx.append(FACTS, facts(spark, 30, 31), "trade_date"))
        assert advance(store, database) == ChangeCounts(inserted=1, updated=1)

        connection.execute(f'DELETE FROM {FACTS} WHERE "bar_key" IN (5, 30)')
        store.apply(lambda tx: tx.drop_partitions(FACTS, {"3"}))
        assert advance(store, database) == ChangeCounts(inserted=1)

    set_conf(GRACE_PERIOD_SETTING, 0)
    store.apply(lambda tx: tx.drop_partitions(FACTS, {"0"}))
    assert advance(store, database) == ChangeCounts(deleted=10)
    assert_replica_in_sync(spark, store, database)


def test_find_state_does_not_match_same_version_in_another_store(
    spark, store, tmp_path
):
    other_store = TableStore(spark, str(tmp_path / "other"))
    for table_store in (store, other_store):
        table_store.apply(lambda tx: tx.append(FACTS, facts(spark, 0, 1)))
    state_name = store.snapshot().state_name
    assert (
        store.find_state(state_name).version == 1
        and other_store.find_state(state_name) is None
    )
