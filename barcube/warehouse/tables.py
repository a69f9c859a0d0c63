"""Warehouse table names and the public view of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.operators.coverage import COVERAGE_COLUMNS
from barcube.sources.store import Snapshot

DIM_STOCK = "dim_stock"
DIM_TIME = "dim_time"
DIM_WINDOW = "dim_window"
FACTS = "fact_stock_bar"
CUBOIDS = "cuboids"

# Incremental load state: each ticker's lookback bars and the timestamp of its last-arriving bar.
LOOKBACK_STATE = "ticker_tails"
LAST_ARRIVALS = "last_arrivals"

# Backfill state: every loaded bar with its bar number, and each ticker's contribution to the cuboids.
LOADED_BARS = "loaded_bars"
TICKER_TOTALS = "ticker_totals"

INCOMPLETE_BARS = "incomplete_bars"
RULE_VIOLATIONS = "rule_breaches"

# Columns used only for storage layout and loading, or added on demand.
_INTERNAL_COLUMNS = {
    DIM_STOCK: (),
    DIM_TIME: COVERAGE_COLUMNS,
    DIM_WINDOW: ("window_key", "load_no"),
    FACTS: ("trade_date",),
}


def get_star_schema_tables(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return the fact table and the three dimensions by name, with only the columns declared in the schema."""
    return {
        table: snapshot.read(table).drop("bucket", *columns)
        for table, columns in _INTERNAL_COLUMNS.items()
    }
