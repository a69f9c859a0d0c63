from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from barcube.sources import scratch
from barcube.sources.store import BatchId, WriteRoute, TableStore
from tests.building import make_df
from tests.comparing import rows_of

MONDAY, TUESDAY, WEDNESDAY = (date(2025, 1, day) for day in (6, 7, 8))


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, "day date, value bigint")


def test_writes_are_not_visible_before_commit(store, rows):
    transaction = store.begin()
    assert transaction.append("a", rows((MONDAY, 1))) == 1
    transaction.append("b", transaction.read("a"))
    assert store.snapshot().table_names() == []
    transaction.commit()
    assert rows_of(store.read("b")) == [(MONDAY, 1)]


def test_failed_transaction_leaves_tables_unchanged(store, rows):
    store.apply(lambda tx: tx.append("a", rows((MONDAY, 1))))

    def fail_after_write(transaction):
        transaction.replace("a", rows((MONDAY, 2)))
        raise ConnectionError

    with pytest.raises(ConnectionError):
        store.apply(fail_after_write, BatchId("second"))
    assert rows_of(store.read("a")) == [(MONDAY, 1)]
    assert not store.snapshot().has_applied(BatchId("second"))
    assert len(store.unused_paths()) == 1


def test_write_task_retry_does_not_lose_or_duplicate_rows(spark, store):
    def fail_on_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise ConnectionError
            yield batch

    flaky_df = spark.range(0, 50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    assert store.apply(lambda tx: tx.append("a", flaky_df)) == 50_000
    assert rows_of(store.read("a"), "count(*)", "count(DISTINCT id)") == [
        (50_000, 50_000)
    ]


def test_batch_replay_is_idempotent(store, rows):
    for batch_number in (0, 0, 1, 0, 1):
        store.apply(
            lambda tx: tx.append("a", rows((MONDAY, batch_number))),
            BatchId("feed", batch_number),
        )
    assert rows_of(store.read("a")) == [(MONDAY, 0), (MONDAY, 1)]


def test_reads_use_snapshot_isolation(store, rows):
    store.apply(lambda tx: tx.append("a", rows((MONDAY, 1))))
    snapshot_df = store.read("a")
    store.apply(
        lambda tx: tx.replace("a", tx.read("a").selectExpr("day", "value + 1 AS value"))
    )
    assert (rows_of(snapshot_df), rows_of(store.read("a"))) == (
        [(MONDAY, 1)],
        [(MONDAY, 2)],
    )


def test_second_concurrent_commit_fails(store):
    slow_tx, fast_tx = store.begin(), store.begin()
    fast_tx.commit()
    with pytest.raises(FileExistsError):
        slow_tx.commit()


def test_snapshot_resolves_latest_commit(spark, store):
    for version in range(1, 20):
        store.begin().commit()
        assert TableStore(spark, store.folder).snapshot().version == version


def test_replaces_only_specified_partitions(store, rows):
    store.apply(
        lambda tx: tx.append(
            "a", rows((MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)), "day"
        )
    )
    monday_folder = store.snapshot().folders("a")[0]
    store.apply(
        lambda tx: tx.replace_partitions(
            "a", rows((TUESDAY, 9)), "day", also_drop=[str(WEDNESDAY)]
        )
    )
    assert rows_of(store.snapshot().read("a", partitions=[str(TUESDAY)])) == [
        (TUESDAY, 9)
    ]
    assert rows_of(store.read("a")) == [(MONDAY, 1), (TUESDAY, 9)]
    assert monday_folder in store.snapshot().folders("a")


def test_row_is_written_to_every_matching_route(store, rows):
    routes = [
        WriteRoute("odd", "value % 2 = 1", ["value"]),
        WriteRoute("big", "value > 1", ["day"]),
        WriteRoute("no", "false", ["day"]),
    ]
    counts = store.apply(
        lambda tx: tx.route(rows((MONDAY, 1), (TUESDAY, 3), (WEDNESDAY, None)), *routes)
    )
    assert counts == {"odd": 2, "big": 1, "no": 0}
    assert [rows_of(store.read(route.table)) for route in routes] == [
        [(1,), (3,)],
        [(TUESDAY,)],
        [],
    ]


def test_small_appends_are_compacted_without_losing_rows(store, rows, monkeypatch):
    monkeypatch.setattr("barcube.sources.store._FOLDERS_TO_UNITE", 3)

    def append_to_tables(transaction):
        transaction.append("flat", rows((MONDAY, transaction.version)))
        transaction.append(
            "dated", rows((MONDAY, transaction.version), (TUESDAY, 0)), "day"
        )
        transaction.append("empty", rows())

    for _ in range(10):
        store.apply(append_to_tables)
    assert [
        len(store.snapshot().folders(table)) for table in ("flat", "dated", "empty")
    ] == [2, 4, 0]
    assert rows_of(store.read("flat")) == [(MONDAY, n) for n in range(10)]
    assert (
        rows_of(store.read("dated"))
        == [(MONDAY, n) for n in range(10)] + [(TUESDAY, 0)] * 10
    )


def test_append_supports_schema_evolution(store, rows):
    store.apply(lambda tx: tx.append("a", rows((MONDAY, 1)).drop("value")))
    store.apply(lambda tx: tx.append("a", rows((TUESDAY, 2))))
    assert rows_of(store.read("a")) == [(MONDAY, None), (TUESDAY, 2)]


def test_scratch_scope_removes_only_its_own_tables(spark, rows):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file:")).parent

    outer_dir = get_table_dir(scratch.materialize(rows((MONDAY, 1))))
    with scratch.scratch_scope(spark):
        inner_dir = get_table_dir(scratch.materialize(rows((MONDAY, 1))))
    assert (outer_dir.exists(), inner_dir.exists()) == (True, False)
