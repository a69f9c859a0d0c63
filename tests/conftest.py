import os
from pathlib import Path

import pytest

from barcube import schemas
from barcube.operators.series import ROWS_PER_TASK_SETTING
from barcube.session import start_session
from barcube.sources.scratch import scratch_scope
from barcube.sources.store import TableStore
from tests.building import assign_seq, make_df, write_dataset

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def session():
    spark = start_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, so startup time matters more than throughput.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.buffer.pageSize": "1m",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()


@pytest.fixture
def spark(session):
    """Yield the session in a time zone with daylight saving time. Results must not depend on the time zone."""
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    with scratch_scope(session):
        yield session


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark config values for one test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole", "split"])
def either_way(request, set_conf):
    """Run a test twice: with unsplit series, and with series over 50 rows split into blocks."""
    if request.param == "split":
        set_conf(ROWS_PER_TASK_SETTING, 50)


@pytest.fixture
def forbid_broadcasts(set_conf, monkeypatch):
    """Return a function that disables broadcast joins to simulate inputs too large to broadcast."""

    def disable_broadcasts():
        set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr("barcube.operators.joins.MAX_BROADCAST_BYTES", -1)

    return disable_broadcasts


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a predefined job on the given tables. Bars are assigned `seq` in list order."""
    return lambda job, bars=(), **tables: job(
        spark, write_dataset(tmp_path, bars=assign_seq(bars), **tables)
    )


@pytest.fixture
def step(spark, store):
    """Return a function that applies one batch to the store."""
    return lambda job, rows, schema=schemas.BARS: store.apply(
        lambda tx: job.step(tx, make_df(spark, rows, schema))
    )


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
