"""Jobs that serve dashboard requests and run the analyst query catalog."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from barcube.operators import dashboard
from barcube.operators.bars import get_distinct_tickers
from barcube.operators.facts import get_retained_assignments
from barcube.operators.lattice import (
    build_fact_lattice,
    aggregate_fact_totals,
    build_windowed_bars,
)
from barcube.operators.window_queries import CatalogQuery, read_catalog
from barcube.plans.loads import (
    WITH_RETENTION,
    WITHOUT_RETENTION,
    create_loaded_warehouse,
)
from barcube.settings import WindowGeometry
from barcube.sources.dataset import read_table, read_tables
from barcube.sources.scratch import materialize

_WINDOW_ASSIGNMENT_COLUMNS = (
    "ticker",
    "ts",
    "volume",
    "sma_20_ticks",
    "first_window",
    "last_window",
)
_ALL_FACTS_SETTINGS = replace(WITHOUT_RETENTION, maintain_cuboids=False)


def dashboard_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's per-minute series over the full fact history."""
    bars, stocks, requests = read_tables(
        spark, data_dir, "bars", "stored_stocks", "dashboard_requests"
    )
    totals = dashboard.aggregate_request_totals(
        build_windowed_bars(bars), get_distinct_tickers(bars), stocks, requests
    )
    return dashboard.build_metric_series(totals)


def dashboard_series_retained(
    spark: SparkSession, data_dir: str, keep: int = 30
) -> DataFrame:
    """Return each request's series as if the warehouse retained only the latest `keep` facts."""
    bars, stocks, requests = read_tables(
        spark, data_dir, "bars", "stored_stocks", "dashboard_requests"
    )
    retained = materialize(
        get_retained_assignments(
            build_windowed_bars(bars), WindowGeometry(), keep
        ).select(*_WINDOW_ASSIGNMENT_COLUMNS)
    )
    totals = dashboard.aggregate_request_totals(
        retained, retained.select("ticker").distinct(), stocks, requests
    )
    return dashboard.build_metric_series(totals)


def dashboard_series_from_star(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load a warehouse with retention enabled and compute each request's series from its star schema."""
    warehouse = create_loaded_warehouse(
        spark, data_dir, out, replace(WITH_RETENTION, maintain_cuboids=False)
    )
    return warehouse.series(read_table(spark, data_dir, "dashboard_requests"))


def dashboard_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available values for each of a request's filters, given its other filters."""
    return dashboard.filter_options(
        *read_tables(spark, data_dir, "stored_stocks", "dashboard_requests")
    )


def cuboid_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time totals of the groups that match each request."""
    bars, stocks, requests = read_tables(
        spark, data_dir, "bars", "stored_stocks", "dashboard_requests"
    )
    return dashboard.slice_lattice(
        build_fact_lattice(aggregate_fact_totals(build_windowed_bars(bars)), stocks),
        requests,
    )


def drill_through_facts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load a warehouse and return the facts for the requested companies and windows, each with its request count."""
    warehouse = create_loaded_warehouse(spark, data_dir, out, _ALL_FACTS_SETTINGS)
    requests = read_tables(
        spark, data_dir, "dashboard_requests", "window_id_requests", "window_requests"
    )
    return warehouse.drill_through(*requests).select(
        *(
            "lookup",
            "bar_key",
            "request_count",
            "ticker",
            "company_name",
            "stock_key",
            "window_key",
            "time_key",
        ),
        *("seq", "close_price", "volume", "sma_20"),
    )


def run_standard_catalog(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    catalog: Sequence[CatalogQuery] | None = None,
) -> DataFrame:
    """Load a warehouse and run `catalog` (the built-in catalog by default) for every window request."""
    warehouse = create_loaded_warehouse(spark, data_dir, out, _ALL_FACTS_SETTINGS)
    requests = read_table(spark, data_dir, "window_requests")
    return warehouse.run_catalog(catalog or load_standard_catalog(), requests)


def run_query_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the queries in `query_catalog` over all facts, for requests by window number and by id."""
    return run_stored_catalog(spark, data_dir, out, keep=0)


def run_stored_catalog(
    spark: SparkSession, data_dir: str, out: str | None = None, keep: int = 30
) -> DataFrame:
    """Run `query_catalog` on a warehouse that retains `keep` facts, flagging results affected by retention."""
    warehouse = create_loaded_warehouse(
        spark, data_dir, out, replace(_ALL_FACTS_SETTINGS, keep_latest=keep)
    )
    inputs = read_tables(
        spark, data_dir, "query_catalog", "window_requests", "window_id_requests"
    )
    return warehouse.run_stored_catalog(*inputs)


def load_standard_catalog() -> list[CatalogQuery]:
    """Load the built-in query catalog, which can serve as a starting point for custom catalogs."""
    return read_catalog(
        resources.files(__package__).joinpath("window_catalog.toml").read_text()
    )
