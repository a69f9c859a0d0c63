"""The command line: load, maintain, publish and query a warehouse, or run a ready-made job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barcube import schemas
from barcube.operators.dashboard import (
    DEFAULT_CUBOID,
    DEFAULT_METRIC,
    build_single_request,
)
from barcube.operators.lattice import CUBOIDS, DIMENSIONS, METRICS
from barcube.operators.window_queries import read_catalog
from barcube.session import start_session
from barcube.settings import LoadSettings
from barcube.sources.database import Database, publish_cuboids
from barcube.sources.scratch import scratch_scope
from barcube.streaming.files import FILES_PER_COMMIT, poll_files, watch_files
from barcube.streaming.warehouse import (
    file_load,
    growing_file_load,
    synced_to,
    warehouse_load,
)
from barcube.warehouse import Warehouse
from barcube.warehouse.replica import build_sync_report


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barcube").setLevel(logging.INFO)
    spark = start_session()
    with scratch_scope(spark):
        result = arguments.command(spark, arguments)
        if not isinstance(result, DataFrame):
            print(json.dumps(result))
        elif arguments.result:
            result.write.parquet(arguments.result)
        else:
            result.show(arguments.rows, truncate=False)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Load bar CSV files, master CSV files and preset stocks."""
    warehouse = _open_warehouse(spark, arguments)
    return asdict(
        warehouse.load_files(arguments.bars, arguments.master, arguments.presets)
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Keep loading the CSV files, or the Parquet files of typed bars, that arrive in a folder."""
    warehouse = _open_warehouse(spark, arguments)
    if arguments.master or arguments.presets:
        warehouse.load_stocks(arguments.master, arguments.presets)
    if arguments.bars:
        job = file_load(warehouse.settings, arguments.files_per_commit)
        feed = watch_files(spark, arguments.bars)
    elif arguments.follow:
        job = growing_file_load(warehouse.settings, arguments.files_per_commit)
        feed = poll_files(spark, arguments.follow)
    else:
        job = warehouse_load(warehouse.settings)
        feed = spark.readStream.schema(schemas.BARS).parquet(arguments.feed)
    if arguments.url:
        job = synced_to(job, _build_database(arguments))
    if arguments.once:
        job.catch_up(feed, warehouse.store)
    else:
        job.start(feed, warehouse.store, arguments.interval).awaitTermination()
    return warehouse.store.snapshot().notes


def _empty(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Empty facts, windows and cuboids for a reload, keeping the dimensions."""
    _open_warehouse(spark, arguments).empty_facts()
    return {"emptied": arguments.warehouse}


def _prune(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Leave only the newest facts."""
    return {
        "facts_removed": _open_warehouse(spark, arguments).prune_facts(arguments.keep)
    }


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Put a Parquet table of late bars in their places, and correct what they shift."""
    late = spark.read.schema(schemas.BARS).parquet(arguments.late)
    return asdict(_open_warehouse(spark, arguments).backfill(late))


def _restate(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Move the cuboids' totals to their stocks' current groups, without a reload."""
    return {"tickers_moved": _open_warehouse(spark, arguments).restate()}


def _link(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Note in the time dimension which windows cover each minute."""
    return {"minutes_linked": _open_warehouse(spark, arguments).link_minutes()}


def _check(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """List repeated fact keys and facts without a dimension row."""
    return _open_warehouse(spark, arguments).key_findings()


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> list[dict]:
    """List what earlier runs left behind and may be deleted at any time, with its size."""
    return [
        unused._asdict()
        for unused in _open_warehouse(spark, arguments).store.reclaimable(
            arguments.grace_seconds
        )
    ]


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> dict:
    """Copy the cuboids to a relational database."""
    return {
        "rows_published": publish_cuboids(
            _open_warehouse(spark, arguments).lattice(), _build_database(arguments)
        )
    }


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Bring a database's copy of the star and the cuboids up to date, writing only what differs."""
    database = _build_database(arguments)
    return build_sync_report(
        spark,
        database,
        _open_warehouse(spark, arguments).sync(database, arguments.changes_only),
    )


def _facts(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """The stored facts of a company, a ticker or some windows."""
    criteria = {
        name: getattr(arguments, name)
        for name in ("company", "ticker", "window_ids", "window_nos")
    }
    return _open_warehouse(spark, arguments).find_facts(**criteria).orderBy("bar_key")


def _series(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """A metric per minute over the stored facts."""
    return (
        _open_warehouse(spark, arguments)
        .series(_build_request(spark, arguments))
        .orderBy("tick_no")
    )


def _options(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """The values that each filter can take, given the others."""
    options = _open_warehouse(spark, arguments).filter_options(
        _build_request(spark, arguments)
    )
    return options.orderBy("dimension", "option_no")


def _slice(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """The all-time totals of a cuboid's matching groups."""
    return (
        _open_warehouse(spark, arguments)
        .slices(_build_request(spark, arguments))
        .orderBy(*DIMENSIONS)
    )


def _catalog(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a TOML catalog of queries for a Parquet table of window requests."""
    catalog = read_catalog(Path(arguments.catalog).read_text())
    requests = spark.read.schema(schemas.WINDOW_REQUESTS).parquet(arguments.requests)
    return _open_warehouse(spark, arguments).run_catalog(catalog, requests)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a Spark SQL query over the warehouse's tables and cuboids."""
    _open_warehouse(spark, arguments).create_views()
    return spark.sql(arguments.query, args=arguments.parameters)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Run a job from barcube.plans, such as market.daily_risk, on a folder of input tables."""
    module, _, name = arguments.job.rpartition(".")
    job = getattr(importlib.import_module(f"barcube.plans.{module}"), name)
    options = {
        name: value
        for name in ("out", "location")
        if (value := getattr(arguments, name))
    }
    if unknown := options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} takes no --{unknown.pop()}")
    return job(spark, arguments.data_dir, **options)


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    text = Path(arguments.settings).read_text() if arguments.settings else ""
    return Warehouse(spark, arguments.warehouse, LoadSettings.from_toml(text))


def _build_database(arguments: argparse.Namespace) -> Database:
    return Database(arguments.url, arguments.user, arguments.password_variable)


def _build_request(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    selection = {name: getattr(arguments, name) for name in DIMENSIONS}
    return build_single_request(spark, arguments.cuboid, arguments.metric, **selection)


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("warehouse", help="the warehouse's folder")
    warehouse.add_argument("--settings", help="a TOML file of load settings")

    stocks = argparse.ArgumentParser(add_help=False)
    stocks.add_argument("--master", help="a CSV file, folder or glob")
    stocks.add_argument("--presets", help="an XML file with <stock> elements")

    rows = argparse.ArgumentParser(add_help=False)
    rows.add_argument("--result", help="a new folder to write all rows to, as Parquet")
    rows.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )

    request = argparse.ArgumentParser(add_help=False)
    request.add_argument("--cuboid", choices=CUBOIDS, default=DEFAULT_CUBOID)
    request.add_argument("--metric", choices=METRICS, default=DEFAULT_METRIC)
    for name in DIMENSIONS:
        request.add_argument(f"--{name.replace('_', '-')}")

    parser = argparse.ArgumentParser(prog="barcube", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        added = commands.add_parser(name, parents=parents, help=text, description=text)
        added.set_defaults(command=command)
        return added

    load = add(_load, warehouse, stocks)
    load.add_argument("--bars", required=True, help="a CSV file, folder or glob")

    stream = add(_stream, warehouse, stocks)
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--bars", help="a folder of CSV files that arrive whole")
    source.add_argument(
        "--follow", help="a file, folder or glob of CSV files that are written in place"
    )
    source.add_argument("--feed", help="a folder of Parquet files")
    stream.add_argument("--interval", default="5 seconds")
    stream.add_argument("--files-per-commit", type=int, default=FILES_PER_COMMIT)
    stream.add_argument("--once", action="store_true", help="stop after catching up")

    add(_backfill, warehouse).add_argument("--late", required=True)
    add(_restate, warehouse)
    add(_link, warehouse)
    add(_empty, warehouse)
    add(_prune, warehouse).add_argument("--keep", type=int, required=True)
    add(_check, warehouse, rows)
    add(_unused, warehouse).add_argument(
        "--grace-seconds", type=float, help="how long readers may take"
    )

    sync = add(_sync, warehouse, rows)
    sync.add_argument(
        "--changes-only",
        action="store_true",
        help="read only what has changed since the last sync",
    )
    for target in (stream, add(_publish, warehouse, rows), sync):
        target.add_argument(
            "--url",
            required=target is not stream,
            help="the JDBC URL of a database to write to",
        )
        target.add_argument("--user")
        target.add_argument("--password-variable", default=Database.password_variable)

    facts = add(_facts, warehouse, rows)
    facts.add_argument("--company")
    facts.add_argument("--ticker")
    facts.add_argument(
        "--window-ids", type=int, nargs="+", help="counted across all tickers"
    )
    facts.add_argument(
        "--window-nos", type=int, nargs="+", help="counted within the ticker"
    )

    for query in (_series, _options, _slice):
        add(query, warehouse, request, rows)
    catalog = add(_catalog, warehouse, rows)
    catalog.add_argument("--catalog", required=True)
    catalog.add_argument("--requests", required=True)

    sql = add(_sql, warehouse, rows)
    sql.add_argument("query")
    sql.add_argument(
        "--parameters",
        type=json.loads,
        help="a JSON object with values for :name markers",
    )

    run = add(_run, rows)
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="the folder for the tables that the job stores")
    run.add_argument(
        "--location", help="CSV files for the job to read in place of a table of lines"
    )
    return parser
