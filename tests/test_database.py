"""Tests for publishing and syncing over JDBC, using an embedded Derby database."""

from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError

from barcube import schemas
from barcube.operators.lattice import (
    build_fact_lattice,
    aggregate_fact_totals,
    build_windowed_bars,
)
from barcube.sources import database_sync
from barcube.sources.database import (
    JdbcConnection,
    Database,
    publish_cuboids,
    read_cuboids,
)
from barcube.sources.database_sync import ChangeCounts, KeyedTable, sync_tables
from barcube.sources.scratch import materialize
from tests.building import assign_seq, make_df, generate_random_walk, stock
from tests.comparing import rows_of


@pytest.fixture
def lattice(spark):
    # The windows end at 02:34, which falls in New York's daylight saving time gap on this date.
    start = datetime(2025, 3, 9, 1, 30)
    bars = assign_seq(
        row for ticker in "ABC" for row in generate_random_walk(ticker, 65, start=start)
    )
    stocks = [
        stock(1, "A", "Ø'\"商会 " * 400, sector=""),
        stock(2, "B", "b"),
        stock(3, "C", "B "),
    ]
    totals_df = aggregate_fact_totals(build_windowed_bars(make_df(spark, bars)))
    return materialize(
        build_fact_lattice(totals_df, make_df(spark, stocks, schemas.STOCKS))
    )


@pytest.fixture
def jvm_in_new_york(spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone("America/New_York"))
    yield
    timezone_cls.setDefault(original_timezone)


@pytest.mark.usefixtures("jvm_in_new_york")
def test_publish_round_trips_rows_and_is_idempotent(spark, lattice):
    database = Database.of_session(spark)
    for _ in range(2):
        assert publish_cuboids(lattice, database) == lattice.count()
    published_df = read_cuboids(spark, database)
    assert (published_df.dtypes, rows_of(published_df)) == (
        lattice.dtypes,
        rows_of(lattice),
    )


def test_failed_publish_preserves_existing_rows(spark, lattice):
    database = Database.of_session(spark)
    publish_cuboids(lattice, database)
    spark.range(1).write.jdbc(database.url, "cuboid_sector_industry", "overwrite")
    with pytest.raises(Py4JJavaError):
        publish_cuboids(lattice.limit(0), database)
    assert spark.read.jdbc(database.url, "cuboid_company").count() == 3


def numbered(spark, start, end, **columns):
    return spark.range(start, end).selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in columns.items())
    )


@pytest.mark.usefixtures("jvm_in_new_york")
def test_sync_detects_all_change_types_and_preserves_values(spark):
    database = Database.of_session(spark)
    schema = "id long, a string, b string, sum decimal(38,4), ts timestamp_ntz"
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 123456)
    large_decimal = Decimal("123456789012345678901234.5678")
    initial_rows = [(key, "b", None, large_decimal, dst_gap_ts) for key in range(-1, 8)]
    string_pairs = [
        ("b", None),
        ("B", None),
        ("b ", None),
        (None, "b"),
        ("b", ""),
        ("Ø'\"商会 " * 4000, None),
    ]
    updated_rows = [
        (key, *pair, large_decimal, dst_gap_ts) for key, pair in enumerate(string_pairs)
    ]
    updated_rows += [
        (6, "b", None, large_decimal + Decimal("0.0001"), dst_gap_ts),
        (7, "b", None, large_decimal, None),
        (2**62, *[None] * 4),
    ]
    for rows, changes in [
        (initial_rows, ChangeCounts(inserted=9)),
        (updated_rows, ChangeCounts(inserted=1, updated=7, deleted=1)),
    ]:
        assert sync_tables(
            [KeyedTable("t", spark.createDataFrame(rows, schema), "id")], database
        ) == {"t": changes}

    timezone_cls = spark._jvm.java.util.TimeZone
    timezone_cls.setDefault(timezone_cls.getTimeZone("UTC"))
    stored_df = spark.read.jdbc(
        database.url, "t", properties={"preferTimestampNTZ": "true"}
    )
    assert rows_of(stored_df, "id", "a", "b", "sum", "ts") == updated_rows


def test_sync_fetches_only_stale_buckets_writes_only_changes_and_replay_is_noop(
    spark, monkeypatch
):
    database = Database.of_session(spark)
    original_fetch = database_sync._fetch
    fetched_buckets = []
    sync_tables(
        [KeyedTable("t", numbered(spark, 0, 20_000, value="id"), "id")], database
    )
    with database.connect(spark) as connection:
        assert connection.has_primary_key("t")
        connection.execute('DELETE FROM t WHERE "id" = 7')
        connection.execute("CREATE TABLE written (id BIGINT)")
        for event, row_version in [
            ("INSERT", "NEW"),
            ("UPDATE", "NEW"),
            ("DELETE", "OLD"),
        ]:
            trigger_clause = f'REFERENCING {row_version} AS r FOR EACH ROW INSERT INTO written VALUES (r."id")'
            connection.execute(
                f"CREATE TRIGGER on_{event} AFTER {event} ON t {trigger_clause}"
            )

    monkeypatch.setattr(
        database_sync,
        "_fetch",
        lambda *args: fetched_buckets.extend(args[1]) or original_fetch(*args),
    )
    updated_table = KeyedTable(
        "t", numbered(spark, 0, 20_001, value="IF(id = 9, 0, id)"), "id"
    )
    assert sync_tables([updated_table], database) == {
        "t": ChangeCounts(inserted=2, updated=1)
    }
    assert rows_of(spark.read.jdbc(database.url, "written")) == [(7,), (9,), (20_000,)]
    for method in ("execute", "stage"):
        monkeypatch.setattr(
            JdbcConnection, method, lambda *_: pytest.fail("a replay has written")
        )
    assert sync_tables([updated_table], database) == {"t": ChangeCounts()} and sorted(
        fetched_buckets
    ) == [0, 4]


def test_failed_sync_rolls_back_all_tables_and_can_be_retried(spark, monkeypatch):
    database = Database.of_session(spark)
    original_apply = database_sync._apply

    def sync(start):
        return sync_tables(
            [
                KeyedTable(name, numbered(spark, start, start + 2), "id")
                for name in "ab"
            ],
            database,
        )

    def fail_on_second_table(table, *args):
        if table.name == "b":
            raise ConnectionError
        return original_apply(table, *args)

    sync(0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(database_sync, "_apply", fail_on_second_table)
        sync(1)
    assert rows_of(spark.read.jdbc(database.url, "a"), "id") == [(0,), (1,)]
    assert sync(1) == dict.fromkeys("ab", ChangeCounts(inserted=1, deleted=1))


def test_password_is_read_from_environment(monkeypatch):
    # The URL, user and password are dummy test values.
    database = Database(
        "jdbc:example://nowhere/stocks",
        user="reader",
        password_variable="SOME_PASSWORD",
    )
    assert database.credentials() == {"user": "reader"}
    monkeypatch.setenv("SOME_PASSWORD", "not-a-secret")
    assert database.credentials() == {"user": "reader", "password": "not-a-secret"}
