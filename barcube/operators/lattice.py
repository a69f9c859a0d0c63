"""The cube lattice: eight cuboids over company, sector and industry.

Rows are pre-aggregated per ticker before being joined to the stock dimension and cubed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from barcube.functions.columns import derive, aliased_columns, summarize
from barcube.functions.exact import TICKS_PER_UNIT, dollar_volume, rounded_quotient
from barcube.operators import count_windows
from barcube.operators.bars import build_ticker_series, filter_usable_bars
from barcube.operators.count_windows import WINDOW_COUNT_PER_BAR
from barcube.operators.indicators import sma
from barcube.operators.stocks import with_attributes
from barcube.settings import IndicatorPeriods, WindowGeometry

DIMENSIONS = ("company_name", "sector", "industry")
CUBOIDS = {
    "apex": (),
    "company": ("company_name",),
    "sector": ("sector",),
    "industry": ("industry",),
    "company_sector": ("company_name", "sector"),
    "company_industry": ("company_name", "industry"),
    "sector_industry": ("sector", "industry"),
    "company_sector_industry": ("company_name", "sector", "industry"),
}
METRICS = ("volume_sum", "volume_avg", "sma_sum", "sma_avg")

# Aggregate expressions for rolling up fact totals and unwindowed bar totals.
FACT_TOTAL_AGGREGATES = {
    "row_count": "sum(row_count)",
    "volume_sum": "sum(volume_sum)",
    "sma_sum": "sum(sma_sum)",
    "tick_timestamp": "max(tick_timestamp)",
}
TRADED_TOTAL_AGGREGATES = {
    "bar_count": "sum(bar_count)",
    "ticker_count": "count(*)",
    "volume_sum": "sum(volume_sum)",
    "dollar_volume_sum": "sum(dollar_volume_sum)",
}


def build_windowed_bars(
    bars: DataFrame,
    geometry: WindowGeometry = WindowGeometry(),
    sma_periods: int = IndicatorPeriods().sma,
    cut: date | datetime | None = None,
) -> DataFrame:
    """Return the bars in closed windows, with `sma_20` and the range of windows each belongs to.

    If `cut` is given, windows closing at or after that cutoff get separate rows, flagged `is_new`.
    """
    series = build_ticker_series(
        bars, lookback=sma_periods - 1, lookahead=geometry.size if cut else 0
    )
    series = series.compute(sma(series, "sma_20", sma_periods))
    if cut is None:
        return count_windows.assign_windows(series.rows(), geometry)
    return count_windows.assign_windows_by_cutoff(series, geometry, cut)


def aggregate_fact_totals(
    windowed_bars: DataFrame, keys: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Aggregate windowed bars into fact totals, counting each bar once per window that contains it."""
    return summarize(
        windowed_bars,
        keys,
        row_count=f"sum{WINDOW_COUNT_PER_BAR}",
        volume_sum=f"sum(volume * {WINDOW_COUNT_PER_BAR})",
        sma_sum=f"sum(sma_20 * {WINDOW_COUNT_PER_BAR})",
        tick_timestamp="max(ts)",
    )


def build_fact_lattice(ticker_totals: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build all eight cuboids from per-ticker `aggregate_fact_totals` output, using current stock attributes."""
    return cube_totals(with_attributes(ticker_totals, stocks, *DIMENSIONS))


def cube_totals(totals: DataFrame) -> DataFrame:
    """Build all eight cuboids from `aggregate_fact_totals` output that already has the `DIMENSIONS` columns."""
    return _with_means(_cube(totals, FACT_TOTAL_AGGREGATES))


def merge_lattices(lattice_rows: DataFrame) -> DataFrame:
    """Merge lattice rows by cuboid and group, recomputing means from the combined sums and counts."""
    return _with_means(
        summarize(lattice_rows, ["cuboid", *DIMENSIONS], **FACT_TOTAL_AGGREGATES)
    )


def compute_lattice_deltas(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the current lattice with the change in each group's totals since the previous lattice."""
    group_key = f"struct(cuboid, {', '.join(DIMENSIONS)}) AS group"
    previous_totals = previous_df.selectExpr(
        group_key, "struct(row_count, volume_sum, sma_sum) AS was"
    )
    return (
        current_df.selectExpr("*", group_key)
        .join(previous_totals, "group", "left")
        .selectExpr(
            *current_df.columns,
            "row_count - coalesce(was.row_count, 0) AS row_count_change",
            "volume_sum - coalesce(was.volume_sum, 0) AS volume_change",
            "CAST(sma_sum - coalesce(was.sma_sum, 0) AS DECIMAL(38,4)) AS sma_change",
        )
    )


def aggregate_traded_totals(bars: DataFrame, *keys: str) -> DataFrame:
    """Aggregate usable bars by ticker and any additional `keys`, counting each bar once."""
    return summarize(
        filter_usable_bars(bars),
        ["ticker", *keys],
        bar_count="count(*)",
        volume_sum="sum(volume)",
        dollar_volume_sum=f"sum({dollar_volume()})",
    )


def build_traded_lattice(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Build all eight cuboids from unwindowed bars, giving actual traded volume and distinct ticker counts."""
    return _cube(
        with_attributes(aggregate_traded_totals(bars), stocks, *DIMENSIONS),
        TRADED_TOTAL_AGGREGATES,
    )


def select_cuboid(lattice: DataFrame, cuboid: str) -> DataFrame:
    """Select a single cuboid and drop the dimensions it does not group by."""
    unused_dims = set(DIMENSIONS) - set(CUBOIDS[cuboid])
    return lattice.filter(f"cuboid = '{cuboid}'").drop("cuboid", *unused_dims)


def _cube(df: DataFrame, aggregates: dict[str, str]) -> DataFrame:
    def grouping_id(group_cols: Sequence[str]) -> int:
        return int(
            "".join("0" if name in group_cols else "1" for name in DIMENSIONS), 2
        )

    when_clauses = " ".join(
        f"WHEN {grouping_id(dims)} THEN '{name}'" for name, dims in CUBOIDS.items()
    )
    cube_df = df.cube(*DIMENSIONS).agg(
        *aliased_columns(cuboid=f"CASE grouping_id() {when_clauses} END", **aggregates)
    )
    return cube_df.selectExpr("cuboid", *DIMENSIONS, *aggregates)


def _with_means(totals: DataFrame) -> DataFrame:
    def mean_sql(sum_col: str) -> str:
        scaled = f"CAST(CAST({sum_col} AS DECIMAL(32,4)) * {TICKS_PER_UNIT} AS DECIMAL(36,0))"
        return (
            f"CAST({rounded_quotient(scaled, 'row_count')} * 0.0001 AS DECIMAL(18,4))"
        )

    metrics_df = derive(
        totals, volume_avg=mean_sql("volume_sum"), sma_avg=mean_sql("sma_sum")
    )
    return metrics_df.selectExpr(
        "cuboid", *DIMENSIONS, "row_count", *METRICS, "tick_timestamp"
    )
