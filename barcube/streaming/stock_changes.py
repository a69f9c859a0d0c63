"""Streaming jobs that keep the cuboids and dashboard series consistent with a changing stock dimension.

The series is stored as additive totals, alongside per-ticker minute totals clustered by ticker. When a
master row moves a ticker out of or into a request's selection, that ticker's totals are appended to the
request as negative or positive deltas. Bars are never re-read, other tickers' totals are skipped, and
the deltas are committed atomically with the stock dimension.
"""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from barcube.functions.clock import trade_date
from barcube.functions.columns import derive, summarize
from barcube.operators import count_windows, dashboard
from barcube.operators.joins import prefilter_by_keys
from barcube.operators.lattice import DIMENSIONS
from barcube.operators.stocks import latest_master, refresh_stocks, with_attributes
from barcube.schemas import BAR_VALUES
from barcube.session import run_concurrently
from barcube.settings import LoadSettings
from barcube.sources.scratch import materialize, materialize_with_metrics
from barcube.sources.store import Snapshot, Transaction
from barcube.streaming.job import StreamJob
from barcube.streaming.warehouse import add_series_totals, place_batch, warehouse_load
from barcube.warehouse.bar_tables import repartition_by_date
from barcube.warehouse.dimensions import add_stub_stocks, replace_stocks, stored_stocks
from barcube.warehouse.load import require_compatible_settings

CURRENT_SERIES = "current_series"
TICKER_MINUTES = "ticker_minutes"


def load_with_stock_changes(settings: LoadSettings) -> StreamJob:
    """Build a streaming load for `interleaved` bars and master rows that restates cuboids when stocks change.

    After each batch, the cuboids match a full reload against the current stocks, even with retention enabled.
    """
    settings = replace(settings, follow_stocks=True)

    def step(transaction: Transaction, batch: DataFrame) -> dict[str, int]:
        require_compatible_settings(transaction, settings)
        counts, bars, master = _split_batch(batch)
        if counts["master_rows"]:
            stocks = stored_stocks(transaction)
            latest = materialize(latest_master(master))
            replace_stocks(
                transaction, refresh_stocks(stocks, settings.run_date, master=latest)
            )
        if counts["bars"] or "loads" not in transaction.notes:
            warehouse_load(settings).step(transaction, bars)
        return counts

    return StreamJob("load_with_stock_changes", step)


def series_with_stock_changes(requests: DataFrame, settings: LoadSettings) -> StreamJob:
    """Build a job that maintains `dim_stock` and each request's series from `interleaved` bars and master rows.

    The series matches a full star join over all facts, regardless of which stream is ahead. If the job is
    restarted with different `requests`, their series are rebuilt from the per-ticker totals.
    """
    digest_expr = "bit_xor(xxhash64(request_id, metric, to_json(selection)))"
    [fingerprint] = summarize(
        dashboard.normalize_requests(requests), [], digest=digest_expr
    ).first()

    def step(transaction: Transaction, batch: DataFrame) -> dict[str, int]:
        transaction.keep_constant(
            window=asdict(settings.window), series_sma=settings.indicators.sma
        )
        transaction.cluster(TICKER_MINUTES, "ticker")
        is_first_batch = TICKER_MINUTES not in transaction.table_names()
        if transaction.notes.get("series_requests", fingerprint) != fingerprint:
            transaction.empty(CURRENT_SERIES)
            _add_to_series(
                transaction,
                transaction.read(TICKER_MINUTES),
                stored_stocks(transaction),
                requests,
            )
        transaction.notes["series_requests"] = fingerprint

        counts, bars, master = _split_batch(batch)
        if counts["master_rows"]:
            _apply_master(transaction, master, requests, settings)
        if counts["bars"] or is_first_batch:
            _apply_bars(transaction, bars, requests, settings)
        return counts

    return StreamJob("series_with_stock_changes", step)


def read_current_series(snapshot: Snapshot) -> DataFrame:
    """Return each request's metric per minute, omitting minutes with no remaining facts."""
    totals = add_series_totals(snapshot.read(CURRENT_SERIES)).filter("row_count > 0")
    values = dashboard.compute_metric_values(
        derive(totals, sma_ticks="double(sma_ticks)")
    )
    return values.select("request_id", "minute_ts", "metric", "metric_value")


def _split_batch(batch: DataFrame) -> tuple[dict[str, int], DataFrame, DataFrame]:
    """Split a batch by record type, returning the row counts, the bars and the master rows."""
    counts = (
        summarize(batch, [], bars="count(seq)", master_rows="count(row_id)")
        .first()
        .asDict()
    )
    bars = batch.filter("seq IS NOT NULL").select("seq", "ts", "ticker", *BAR_VALUES)
    return counts, bars, batch.filter("row_id IS NOT NULL")


def _apply_master(
    transaction: Transaction,
    master_rows: DataFrame,
    requests: DataFrame,
    settings: LoadSettings,
) -> None:
    stocks = stored_stocks(transaction)
    master = materialize(latest_master(master_rows))

    def apply_selection_deltas() -> None:
        old_attributes = with_attributes(master.select("ticker"), stocks, *DIMENSIONS)
        changelog = derive(old_attributes, sign="-1").unionByName(
            master.selectExpr("ticker", *DIMENSIONS, "1 AS sign")
        )
        deltas, metrics = materialize_with_metrics(
            dashboard.compute_selection_deltas(changelog, requests), moves="count(*)"
        )
        if metrics["moves"] and transaction.partitions(TICKER_MINUTES):
            minute_totals = prefilter_by_keys(
                transaction.read(TICKER_MINUTES), deltas, "ticker"
            )
            _append_series_totals(
                transaction,
                dashboard.compute_request_deltas(minute_totals, deltas, requests),
            )

    run_concurrently(
        master_rows.sparkSession,
        apply_selection_deltas,
        lambda: replace_stocks(
            transaction, refresh_stocks(stocks, settings.run_date, master=master)
        ),
    )


def _apply_bars(
    transaction: Transaction,
    bars: DataFrame,
    requests: DataFrame,
    settings: LoadSettings,
) -> None:
    """Add `bars` to the minute totals and request series, and insert stubs for unknown tickers.

    A stub has the same attributes as a missing stock, so the series and stubs can be written concurrently.
    """
    stocks = stored_stocks(transaction)

    def write_outputs(windowed_bars: DataFrame) -> None:
        # Use exact decimal sums, since these totals may be retracted later.
        minute_totals = dashboard.aggregate_minute_totals(
            windowed_bars, ticks_type="DECIMAL(20,0)"
        )
        closing_bars = windowed_bars.filter(
            count_windows.closes_window(settings.window)
        )
        first_closes = summarize(closing_bars, ["ticker"], closed_at="min(seq)")
        run_concurrently(
            bars.sparkSession,
            lambda: transaction.append(TICKER_MINUTES, minute_totals),
            lambda: _add_to_series(transaction, minute_totals, stocks, requests),
            lambda: add_stub_stocks(transaction, first_closes, settings.run_date),
        )

    place_batch(
        transaction,
        CURRENT_SERIES,
        bars,
        settings.window,
        settings.indicators.sma,
        write_outputs,
    )


def _add_to_series(
    transaction: Transaction,
    minute_totals: DataFrame,
    stocks: DataFrame,
    requests: DataFrame,
) -> None:
    ticker_attributes = derive(
        with_attributes(minute_totals.select("ticker").distinct(), stocks, *DIMENSIONS),
        sign="1",
    )
    deltas = dashboard.compute_selection_deltas(ticker_attributes, requests)
    _append_series_totals(
        transaction, dashboard.compute_request_deltas(minute_totals, deltas, requests)
    )


def _append_series_totals(transaction: Transaction, totals: DataFrame) -> None:
    def compact_totals(partial_totals: DataFrame) -> DataFrame:
        return add_series_totals(partial_totals).filter(
            " OR ".join(f"{name} <> 0" for name in dashboard.SERIES_TOTALS)
        )

    partial_totals = derive(totals, trade_date=trade_date("minute_ts"))
    transaction.append(
        CURRENT_SERIES,
        repartition_by_date(partial_totals),
        "trade_date",
        compact_totals,
    )
