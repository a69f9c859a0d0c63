import json
from datetime import date, time

import pyarrow.parquet as pq
import pytest

from barcube import cli, schemas
from barcube.settings import LoadSettings, TradingHours, WindowGeometry
from barcube.sources.database import Database
from tests.building import assign_seq, make_arrow_table, bar, to_csv_text

SETTINGS_TOML = """
keep_latest = 0
run_date = 2025-02-03

[window]
size = 2
slide = 2
warmup = 0
min_bars = 2

[hours]
opens = 08:00:00
"""


@pytest.fixture
def run(spark, capsys, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_settings_are_read_from_toml():
    assert LoadSettings.from_toml(SETTINGS_TOML) == LoadSettings(
        window=WindowGeometry(2, 2, 0, 2),
        hours=TradingHours(time(8)),
        keep_latest=0,
        run_date=date(2025, 2, 3),
    )
    with pytest.raises(TypeError, match="keep_last"):
        LoadSettings.from_toml("keep_last = 3")


def test_load_stream_and_query_warehouse_end_to_end(spark, run, tmp_path):
    bars = assign_seq(bar("A", minute, volume=10 + minute) for minute in range(4))
    (tmp_path / "settings.toml").write_text(SETTINGS_TOML)
    (tmp_path / "bars.csv").write_text(to_csv_text(bars[:3]))
    (tmp_path / "feed").mkdir()
    pq.write_table(
        make_arrow_table(bars[3:], schemas.BARS), tmp_path / "feed/1.parquet"
    )
    warehouse_args = [tmp_path / "warehouse", "--settings", tmp_path / "settings.toml"]

    assert (
        json.loads(run("load", *warehouse_args, "--bars", tmp_path / "bars.csv"))[
            "facts_stored"
        ]
        == 2
    )
    assert (
        json.loads(
            run("stream", *warehouse_args, "--feed", tmp_path / "feed", "--once")
        )["facts_stored"]
        == 4
    )
    assert "|46.0000" in run(
        "slice", *warehouse_args, "--cuboid", "company", "--metric", "volume_sum"
    )
    previous_window_sql = """SELECT sum(volume) FROM fact_stock_bar JOIN dim_window USING (window_key)
                WHERE window_id = :n - 1"""
    assert "|21 " in run(
        "sql", *warehouse_args, previous_window_sql, "--parameters", '{"n": 2}'
    )
    assert "|UNKNOWN" in run("sql", *warehouse_args, "SELECT sector FROM cuboid_sector")
    run(
        "facts",
        *warehouse_args,
        "--ticker",
        "a",
        "--window-nos",
        2,
        "--result",
        tmp_path / "facts"
    )
    assert pq.read_table(tmp_path / "facts")["volume"].to_pylist() == [12, 13]
    assert (
        json.loads(run("unused", *warehouse_args))
        == []
        != json.loads(run("unused", *warehouse_args, "--grace-seconds", 0))
    )
    assert json.loads(run("prune", *warehouse_args, "--keep", 3)) == {
        "facts_removed": 1
    }
    run("series", *warehouse_args, "--result", tmp_path / "series")
    assert pq.read_table(tmp_path / "series")["metric_value"].to_pylist() == [
        11,
        12,
        13,
    ]
    run(
        "sync",
        *warehouse_args,
        "--url",
        Database.of_session(spark).url,
        "--result",
        tmp_path / "synced"
    )
    volume_by_table = {
        row["table_name"]: row["volume_sum"]
        for row in pq.read_table(tmp_path / "synced").to_pylist()
    }
    assert (
        len(volume_by_table),
        volume_by_table["fact_stock_bar"],
        volume_by_table["apex"],
    ) == (12, 36, 46)


def test_runs_predefined_job_by_name(run, data_root):
    assert "windows_closed" in run("run", "loads.load_summary", data_root / "sf0.001")
