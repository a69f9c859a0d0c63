"""Backfill late-arriving bars into a loaded warehouse.

A late bar shifts all later bars of its ticker by one position, changing their windows and indicators.
Measures are recomputed for the affected tickers, and their facts are replaced from the first shifted window on.
Only those tickers' buckets are read, and only the date partitions containing shifted bars are rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive, summarize
from barcube.operators import count_windows
from barcube.operators.bars import filter_usable_bars
from barcube.operators.count_windows import IS_IN_A_WINDOW, WINDOW_COUNT_PER_BAR
from barcube.operators.facts import build_facts, get_lineage_columns
from barcube.operators.indicators import STATE_COLUMNS, build_indicator_series
from barcube.operators.joins import (
    with_join_hint,
    bitmap_filter_join,
    prefilter_by_keys,
)
from barcube.operators.lattice import DIMENSIONS, aggregate_fact_totals
from barcube.operators.stocks import with_attributes
from barcube.schemas import BAR_VALUES, MEASURES
from barcube.session import run_concurrently
from barcube.settings import LoadSettings, WindowGeometry
from barcube.sources.buckets import TableBuckets
from barcube.sources.scratch import materialize, materialize_with_metrics
from barcube.sources.store import Transaction
from barcube.warehouse import dimensions, load
from barcube.warehouse.bar_tables import dated, get_date_partitions
from barcube.warehouse.cuboids import replace_ticker_totals
from barcube.warehouse.tables import (
    DIM_STOCK,
    DIM_WINDOW,
    FACTS,
    LOADED_BARS,
    LOOKBACK_STATE,
)

_TICKER_DATE_KEY = ["ticker", "trade_date"]


@dataclass(frozen=True)
class BackfillReport:
    bars_inserted: int = 0
    minutes_added: int = 0
    stubs_added: int = 0
    windows_added: int = 0
    facts_withdrawn: int = 0
    facts_written: int = 0


def stage_backfill(
    transaction: Transaction, late: DataFrame, settings: LoadSettings
) -> BackfillReport:
    """Stage all changes caused by the `late` bars, ignoring incomplete and already loaded bars.

    Rebuilt windows keep their keys, and newly closed windows get the next available keys. All totals
    of an affected ticker are reassigned to its stock's current attributes.
    """
    if not settings.allow_backfill:
        raise ValueError(
            "late bars can only be backfilled with the setting allow_backfill"
        )
    if LOADED_BARS not in transaction.table_names():
        raise LookupError("nothing has been loaded that bars could be late for")
    load.require_compatible_settings(transaction, settings)
    spark = transaction.store.spark
    notes = transaction.notes
    late = dated(filter_usable_bars(late)).select(
        "seq", "ticker", "ts", *BAR_VALUES, "trade_date"
    )
    loaded_bars = load.get_backfill_buckets(transaction, LOADED_BARS, late).with_stored(
        late.limit(0)
    )
    late, bar_metrics = materialize_with_metrics(
        late.join(loaded_bars.hint("merge"), "seq", "anti"), bars="count(*)"
    )
    if not bar_metrics["bars"]:
        return BackfillReport()

    tickers = with_join_hint(late.select("ticker").distinct())
    history = prefilter_by_keys(
        load.get_backfill_buckets(transaction, LOADED_BARS, tickers).read(),
        tickers,
        "ticker",
    )
    history = history.join(tickers, "ticker", "semi").withColumnRenamed(
        "bar_no", "was_no"
    )
    enriched_bars = _recompute_measures(
        history.unionByName(late, allowMissingColumns=True), settings
    )
    affected_bars, fact_metrics = materialize_with_metrics(
        _assign_affected_windows(enriched_bars, settings.window),
        facts=f"sum(greatest({WINDOW_COUNT_PER_BAR}, 0))",
    )
    windowed_bars = affected_bars.filter(IS_IN_A_WINDOW)
    ticker_dates = with_join_hint(affected_bars.select(_TICKER_DATE_KEY).distinct())
    stocks = dimensions.stored_stocks(transaction)
    first_closes = load.get_first_window_closes(
        windowed_bars, count_windows.CLOSING_ORDER
    )
    (windows, windows_added), minutes_added, stubs_added, *_ = run_concurrently(
        spark,
        lambda: _rebuild_windows(
            transaction, windowed_bars, settings.window, ticker_dates
        ),
        lambda: dimensions.add_minutes(transaction, late, settings.hours),
        lambda: dimensions.add_stub_stocks(
            transaction, first_closes, settings.run_date
        ),
        lambda: _renumber_bars(transaction, enriched_bars, ticker_dates),
        lambda: _replace_lookback_state(transaction, enriched_bars, tickers, settings),
        lambda: settings.maintain_cuboids
        and _recompute_cuboids(transaction, enriched_bars, tickers, stocks),
    )

    facts = build_facts(
        windowed_bars,
        windows,
        transaction.read(DIM_STOCK),
        settings.window,
        settings.stamp(),
    )
    buckets = load.get_backfill_buckets(
        transaction, FACTS, transaction.read(DIM_STOCK).join(ticker_dates, "ticker")
    )
    stored = buckets.read()
    net_facts_added = (
        buckets.replace(
            facts,
            bitmap_filter_join(stored, windows, "window_key", "anti"),
            gathered=True,
        )
        - stored.count()
    )
    if settings.check_keys:
        load.validate_fact_keys(
            transaction, transaction.read(FACTS, get_date_partitions(ticker_dates))
        )
    notes["loads"] += 1
    notes["windows_closed"] += windows_added
    notes["facts_stored"] += net_facts_added
    return BackfillReport(
        bar_metrics["bars"],
        minutes_added,
        stubs_added,
        windows_added,
        fact_metrics["facts"] - net_facts_added,
        fact_metrics["facts"],
    )


def _recompute_measures(bars: DataFrame, settings: LoadSettings) -> DataFrame:
    order = ("ts", *get_lineage_columns(bars))
    series = build_indicator_series(
        bars, settings.indicators, order, lookback=settings.window.size
    )
    derived_columns = (
        "bar_no",
        "bar_total",
        "first_window",
        "last_window",
        "window_start_ts",
        *MEASURES,
        *STATE_COLUMNS,
    )
    return materialize(
        count_windows.with_window_bounds(series, settings.window).select(
            *bars.columns, *derived_columns
        )
    )


def _assign_affected_windows(
    enriched_bars: DataFrame, geometry: WindowGeometry
) -> DataFrame:
    """Return shifted bars and bars sharing a window with them, assigned only to the changed windows."""
    shift_starts = summarize(
        enriched_bars.filter("NOT was_no <=> bar_no"),
        ["ticker"],
        shifted_from="min(bar_no)",
    )
    affected_bars = enriched_bars.join(with_join_hint(shift_starts), "ticker").filter(
        f"bar_no > shifted_from - {geometry.size}"
    )
    return derive(
        affected_bars,
        first_window=f"greatest(first_window, {count_windows.next_window_no_sql('shifted_from', geometry)})",
        window_start_ts="IF(bar_no >= shifted_from, window_start_ts, NULL)",
    )


def _rebuild_windows(
    transaction: Transaction,
    windowed_bars: DataFrame,
    geometry: WindowGeometry,
    ticker_dates: DataFrame,
) -> tuple[DataFrame, int]:
    """Upsert the changed windows, which start on `ticker_dates`. Return their rows and the number inserted."""
    buckets = load.get_backfill_buckets(transaction, DIM_WINDOW, ticker_dates)
    stored = buckets.read().hint("merge")
    join_keys = ["ticker", "window_no"]
    notes = transaction.notes
    closing_bars = derive(
        windowed_bars.filter("window_start_ts IS NOT NULL"), window_no="first_window"
    )
    new_windows, windows_added = count_windows.build_window_dimension(
        closing_bars.join(stored, join_keys, "anti"), geometry, notes["windows_closed"]
    )
    updated_windows = count_windows.build_window_rows(
        closing_bars.join(stored.select(*join_keys, "window_id"), join_keys), geometry
    )
    windows = materialize(
        derive(
            new_windows.union(updated_windows),
            window_key="window_id",
            load_no=str(notes["loads"] + 1),
        )
    )
    buckets.replace(
        windows, bitmap_filter_join(buckets.read(), windows, "window_id", "anti")
    )
    return windows, windows_added


def _renumber_bars(
    transaction: Transaction, enriched_bars: DataFrame, ticker_dates: DataFrame
) -> None:
    """Rewrite the loaded bars on `ticker_dates` with their new bar numbers.

    Every date from a ticker's first affected date on is included, so the joins need only one row per ticker.
    """
    buckets = load.get_backfill_buckets(transaction, LOADED_BARS, ticker_dates)
    start_dates = with_join_hint(
        summarize(ticker_dates, ["ticker AS shifted"], since="min(trade_date)")
    )
    is_shifted = F.expr("ticker = shifted AND trade_date >= since")
    renumbered_bars = load.select_loaded_bars(
        enriched_bars.join(start_dates, is_shifted, "semi")
    )
    buckets.replace(
        renumbered_bars, buckets.read().join(start_dates, is_shifted, "anti")
    )


def _replace_lookback_state(
    transaction: Transaction,
    enriched_bars: DataFrame,
    tickers: DataFrame,
    settings: LoadSettings,
) -> None:
    buckets = TableBuckets(transaction, LOOKBACK_STATE, tickers)
    unaffected_state = buckets.read().join(tickers, "ticker", "anti")
    buckets.replace(
        load.get_lookback_bars(enriched_bars, settings).unionByName(
            unaffected_state, allowMissingColumns=True
        )
    )


def _recompute_cuboids(
    transaction: Transaction,
    enriched_bars: DataFrame,
    tickers: DataFrame,
    stocks: DataFrame,
) -> None:
    ticker_totals = with_attributes(
        aggregate_fact_totals(enriched_bars.filter(IS_IN_A_WINDOW)), stocks, *DIMENSIONS
    )
    replace_ticker_totals(transaction, tickers, ticker_totals)
