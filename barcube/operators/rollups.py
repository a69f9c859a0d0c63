"""Rollups along the time, stock and window hierarchies, and other star schema aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from barcube.functions import clock
from barcube.functions.columns import (
    derive,
    aliased_columns,
    explode_structs,
    struct_of,
    summarize,
)
from barcube.functions.exact import dollar_volume
from barcube.functions.text import normalize_symbol
from barcube.operators.bars import build_ticker_series, with_clean_tickers
from barcube.operators.count_windows import (
    WINDOW_COUNT_PER_BAR,
    assign_windows,
    summarize_windows,
)
from barcube.operators.indicators import build_indicator_series
from barcube.operators.lattice import TRADED_TOTAL_AGGREGATES, aggregate_traded_totals
from barcube.operators.stocks import with_attributes
from barcube.settings import LoadSettings, TradingHours, WindowGeometry

STOCK_LEVELS = ("exchange", "sector", "industry", "ticker")

_PER_TICKER_AGGREGATES = {
    name: sql for name, sql in TRADED_TOTAL_AGGREGATES.items() if name != "ticker_count"
}


class Aggregation(NamedTuple):
    """A 'sum', 'count', 'avg', 'min' or 'max' of a fact column, aliased as `<column>_<function>`."""

    column: str
    function: str


DECLARED_AGGREGATIONS = (
    Aggregation("dollar_volume", "sum"),
    Aggregation("dollar_volume", "count"),
    Aggregation("sma_20", "sum"),
)


def roll_up_time(bars: DataFrame, hours: TradingHours = TradingHours()) -> DataFrame:
    """Roll up trading totals by minute, hour, session, day, ISO week, month, quarter and year.

    Distinct ticker counts are non-additive, so levels above the minute are pre-aggregated per ticker.
    """
    ticker_minute_totals = derive(
        aggregate_traded_totals(bars, f"{clock.minute_number('ts')} AS minute_no"),
        ts=clock.minute_start("minute_no"),
    )
    by_minute = summarize(
        ticker_minute_totals, ["ts"], **TRADED_TOTAL_AGGREGATES
    ).selectExpr(
        "'minute' AS time_level",
        "left(string(ts), 16) AS period_label",
        *TRADED_TOTAL_AGGREGATES,
    )

    session_sql = f"{clock.trading_session('ts', hours)} AS session"
    intraday_totals = summarize(
        ticker_minute_totals,
        ["ticker", f"{clock.trade_date('ts')} AS day", "hour(ts) AS hour", session_sql],
        **_PER_TICKER_AGGREGATES,
    )
    label_exprs = {
        "hour": "concat(day, ' ', lpad(hour, 2, '0'))",
        "session": "concat(day, ' ', session)",
        "day": "string(day)",
        "week": "concat(extract(YEAROFWEEK FROM day), '-W', lpad(weekofyear(day), 2, '0'))",
        "month": "left(string(day), 7)",
        "quarter": "concat(year(day), '-Q', quarter(day))",
        "year": "string(year(day))",
    }
    levels = [
        struct_of(time_level=f"'{level}'", period_label=sql)
        for level, sql in label_exprs.items()
    ]
    period_keys = ["time_level", "period_label"]
    per_ticker = summarize(
        intraday_totals.selectExpr("*", explode_structs(levels)),
        [*period_keys, "ticker"],
        **_PER_TICKER_AGGREGATES,
    )
    return by_minute.union(
        summarize(per_ticker, period_keys, **TRADED_TOTAL_AGGREGATES)
    )


def roll_up_stocks(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Roll up trading totals by ticker, industry, sector and exchange, with a grand total."""
    ticker_totals = with_attributes(
        aggregate_traded_totals(bars), stocks, "exchange", "sector", "industry"
    )
    level_cases = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in reversed(STOCK_LEVELS)
    )
    rolled_up = ticker_totals.rollup(*STOCK_LEVELS).agg(
        *aliased_columns(
            stock_level=f"CASE {level_cases} ELSE 'all' END", **TRADED_TOTAL_AGGREGATES
        )
    )
    return rolled_up.selectExpr("stock_level", *STOCK_LEVELS, *TRADED_TOTAL_AGGREGATES)


def roll_up_windows(
    bars: DataFrame, geometry: WindowGeometry = WindowGeometry()
) -> DataFrame:
    """Roll up facts by window and window start date, with a grand total."""
    measures = {
        "volume_sum": ("sum", "volume"),
        "dollar_volume_sum": ("sum", dollar_volume()),
    }
    windows = build_ticker_series(bars).per_series(
        lambda numbered_bars: summarize_windows(
            assign_windows(numbered_bars, geometry), **measures
        )
    )
    keys = ["trade_date", "ticker", "window_no"]
    level_cases = "CASE WHEN grouping(ticker) = 0 THEN 'window' WHEN grouping(trade_date) = 0 THEN 'day'"
    aggregates = {
        "window_count": "count(*)",
        "row_count": "sum(bar_count)",
        "volume_sum": "sum(volume_sum)",
        "dollar_volume_sum": "sum(dollar_volume_sum)",
    }
    dated_windows = derive(windows, trade_date=clock.trade_date("window_start_ts"))
    rolled_up = dated_windows.groupingSets([keys, ["trade_date"], []], *keys).agg(
        *aliased_columns(window_level=f"{level_cases} ELSE 'all' END", **aggregates)
    )
    return rolled_up.selectExpr("window_level", *keys, *aggregates)


def aggregate_facts(
    bars: DataFrame,
    stocks: DataFrame,
    aggregations: Sequence[Aggregation] = DECLARED_AGGREGATIONS,
    attributes: Sequence[str] = ("sector",),
    settings: LoadSettings = LoadSettings(),
) -> DataFrame:
    """Compute `aggregations` over the facts, grouped by stock `attributes`, trade date and trading session.

    Duplicate aggregations produce a single output column.
    """
    partial_aggregates, final_aggregates = {}, {}
    for column, function in aggregations:
        partial_exprs = {
            "sum": f"sum({column} * {WINDOW_COUNT_PER_BAR})",
            "count": f"sum(IF({column} IS NULL, 0, {WINDOW_COUNT_PER_BAR}))",
            "min": f"min({column})",
            "max": f"max({column})",
        }
        final_exprs = {
            "sum": f"sum({column}_sum)",
            "count": f"sum({column}_count)",
            "avg": f"try_divide(double(sum({column}_sum)), sum({column}_count))",
            "min": f"min({column}_min)",
            "max": f"max({column}_max)",
        }
        if function not in final_exprs:
            raise ValueError(
                f"unknown aggregation {function!r}; use one of {list(final_exprs)}"
            )
        for partial_function in ("sum", "count") if function == "avg" else (function,):
            partial_aggregates[f"{column}_{partial_function}"] = partial_exprs[
                partial_function
            ]
        final_aggregates[f"{column}_{function}"] = final_exprs[function]

    windowed_bars = derive(
        assign_windows(
            build_indicator_series(bars, settings.indicators).rows(), settings.window
        ),
        trade_date=clock.trade_date("ts"),
        trading_session=clock.trading_session("ts", settings.hours),
    )
    keys = ["trade_date", "trading_session"]
    per_ticker = with_attributes(
        summarize(windowed_bars, ["ticker", *keys], **partial_aggregates),
        stocks,
        *attributes,
    )
    return summarize(per_ticker, [*attributes, *keys], **final_aggregates)


def aggregate_index_totals(bars: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate daily trading totals per stock index, using each ticker's latest index membership."""
    latest_memberships = summarize(
        with_clean_tickers(master),
        ["ticker"],
        entries="max_by(index_membership, row_id)",
    )
    index_names_sql = f"array_distinct(transform(split(entries, '[,|]'), entry -> {normalize_symbol('entry')}))"
    constituents = latest_memberships.selectExpr(
        "ticker", f"explode({index_names_sql}) AS index_name"
    )
    daily_totals = aggregate_traded_totals(
        bars, f"{clock.trade_date('ts')} AS trade_date"
    )
    constituent_totals = daily_totals.join(
        constituents.filter("index_name IS NOT NULL"), "ticker"
    )
    keys = ["index_name", "trade_date"]
    return summarize(
        constituent_totals, keys, ticker_count="count(*)", **_PER_TICKER_AGGREGATES
    )
