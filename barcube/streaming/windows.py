"""Streaming count, time and session windows.

Time and session windows are stored in date-partitioned tables. These tables hold all their state, so
arbitrarily late bars are included. Each batch appends only its partial aggregates for each time window,
which are merged during compaction and on read. `final_windows` instead bounds lateness with a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from barcube.functions.clock import trade_date
from barcube.functions.columns import derive
from barcube.operators import count_windows, time_windows
from barcube.operators.bars import ARRIVAL_ORDER, build_ticker_series
from barcube.settings import WindowGeometry
from barcube.sources.buckets import TableBuckets
from barcube.sources.scratch import materialize_with_metrics
from barcube.sources.store import Snapshot, Transaction
from barcube.streaming.job import StreamJob
from barcube.streaming.tails import LookbackState
from barcube.warehouse.bar_tables import repartition_by_date

COUNT_WINDOWS = "count_windows"
TUMBLING_WINDOWS = "tumbling_windows"
SLIDING_WINDOWS = "sliding_windows"
FINAL_WINDOWS = "final_windows"
SESSION_WINDOWS = "bursts"

_WINDOW_KEY_COLUMNS = ("ticker", "window_start_ts", "window_end_ts")
_SLIDING_TOTALS = ("bar_count", "volume_sum", "close_sum", "high_price", "low_price")


def count_windows_on_arrival(geometry: WindowGeometry = WindowGeometry()) -> StreamJob:
    """Build a job that appends each window to `COUNT_WINDOWS` when it closes, with its bars' `seq` values."""
    range_exprs = count_windows.window_range_exprs(geometry)

    def step(transaction: Transaction, batch: DataFrame) -> int:
        def append_closed_windows(windowed_bars: DataFrame) -> int:
            closed_windows = count_windows.summarize_windows(
                windowed_bars, volume_sum=("sum", "volume"), bar_seqs=("sorted", "seq")
            )
            dated_windows = derive(
                closed_windows, trade_date=trade_date("window_start_ts")
            )
            return transaction.append(COUNT_WINDOWS, dated_windows)

        transaction.keep_constant(window=asdict(geometry))
        state = LookbackState(
            transaction, f"{COUNT_WINDOWS}_tails", batch, geometry.size, ["seq"]
        )
        series = build_ticker_series(batch, ARRIVAL_ORDER, tails=state.stored)
        bars_with_ranges = derive(series.rows(), **range_exprs)
        return state.advance(
            bars_with_ranges,
            count_windows.IS_IN_A_WINDOW,
            list(range_exprs),
            append_closed_windows,
        )

    return StreamJob("count_windows", step)


def tumbling_windows(minutes: int = 30) -> StreamJob:
    """Build a job that maintains one candle per ticker and `minutes`-long window in `TUMBLING_WINDOWS`."""
    columns = (*time_windows.CANDLE_COLUMNS, "first_bar", "last_bar")
    return _build_time_window_job(TUMBLING_WINDOWS, minutes, minutes, columns)


def read_tumbling_windows(snapshot: Snapshot) -> DataFrame:
    return _merge_partial_candles(snapshot.read(TUMBLING_WINDOWS)).selectExpr(
        *_WINDOW_KEY_COLUMNS, *time_windows.CANDLE_COLUMNS
    )


def sliding_windows(minutes: int = 30, slide_minutes: int = 5) -> StreamJob:
    """Build a job that maintains totals per ticker and sliding window in `SLIDING_WINDOWS`."""
    return _build_time_window_job(
        SLIDING_WINDOWS, minutes, slide_minutes, _SLIDING_TOTALS
    )


def read_sliding_windows(
    snapshot: Snapshot, min_bars: int = WindowGeometry().min_bars
) -> DataFrame:
    """Return sliding windows with at least `min_bars` bars. The rest stay stored, as late bars may fill them."""
    return _finalize_sliding_windows(
        _merge_partial_candles(snapshot.read(SLIDING_WINDOWS)), min_bars
    )


def final_windows(
    minutes: int = 30,
    slide_minutes: int = 5,
    wait_minutes: int = 10,
    min_bars: int = WindowGeometry().min_bars,
) -> StreamJob:
    """Build a job that appends each finalized sliding window with at least `min_bars` bars to `FINAL_WINDOWS`.

    A window is final once a usable bar of any ticker is `wait_minutes` past its end. Spark emits it once, in
    the next batch, and evicts it, so state holds only open windows. All earlier arrivals are included; later
    ones are included only if they arrive in that batch. The watermark delay may change between runs.

    A single far-future timestamp finalizes all earlier windows, so filter out such bars first.
    """
    if wait_minutes < 0 or not 0 < slide_minutes <= minutes:
        raise ValueError(
            "windows must slide by at most their length, and the wait must not be negative"
        )

    def prepare(bars: DataFrame) -> DataFrame:
        totals = time_windows.aggregate_watermarked_windows(
            bars, minutes, slide_minutes, wait_minutes, _SLIDING_TOTALS
        )
        return derive(
            _finalize_sliding_windows(totals, min_bars),
            trade_date=trade_date("window_start_ts"),
        )

    def step(transaction: Transaction, finalized_windows: DataFrame) -> int:
        transaction.keep_constant(**{FINAL_WINDOWS: [minutes, slide_minutes]})
        return transaction.append(
            FINAL_WINDOWS, repartition_by_date(finalized_windows), "trade_date"
        )

    return StreamJob(FINAL_WINDOWS, step, prepare)


def bursts(gap_minutes: int = 5) -> StreamJob:
    """Build a job that maintains `SESSION_WINDOWS`, splitting each ticker's bars at gaps over `gap_minutes`.

    Sessions are partitioned by end date. A bar can only merge into a session that ends no earlier than
    one gap before it, and no later than one gap plus the longest stored session after it. Only the
    bar's bucket in those date partitions is read and overwritten.
    """
    gap = f"INTERVAL {gap_minutes} MINUTES"

    def step(transaction: Transaction, batch: DataFrame) -> int:
        transaction.keep_constant(gap_minutes=gap_minutes)
        max_span_days = transaction.notes.get("burst_nights", 0)
        partial_sessions = time_windows.build_partial_bursts(batch, gap_minutes)
        first_date = trade_date(f"window_start_ts - {gap}")
        last_date = trade_date(f"window_end_ts + {gap}")
        candidate_dates = derive(
            partial_sessions,
            trade_date=f"explode(sequence({first_date}, {last_date} + {max_span_days}))",
        )
        buckets = TableBuckets(
            transaction, SESSION_WINDOWS, candidate_dates, within="trade_date"
        )
        merged_sessions, metrics = materialize_with_metrics(
            time_windows.merge_bursts(
                buckets.with_stored(partial_sessions), gap_minutes
            ),
            nights=f"max(datediff({trade_date('window_end_ts')}, {trade_date('window_start_ts')}))",
        )
        transaction.notes["burst_nights"] = max(max_span_days, metrics["nights"] or 0)
        return buckets.replace(
            derive(merged_sessions, trade_date=trade_date("window_end_ts"))
        )

    return StreamJob(SESSION_WINDOWS, step)


def _build_time_window_job(
    table: str, size: int, slide: int, columns: Sequence[str]
) -> StreamJob:
    def step(transaction: Transaction, batch: DataFrame) -> int:
        transaction.keep_constant(**{table: [size, slide]})
        partial_windows = time_windows.aggregate_partial_windows(
            batch, size, slide, columns
        )
        merged = _merge_partial_candles(
            derive(partial_windows, trade_date=trade_date("window_start_ts"))
        )
        return transaction.append(
            table, repartition_by_date(merged), "trade_date", _merge_partial_candles
        )

    return StreamJob(table, step)


def _finalize_sliding_windows(totals: DataFrame, min_bars: int) -> DataFrame:
    return totals.filter(f"bar_count >= {min_bars}").selectExpr(
        *_WINDOW_KEY_COLUMNS,
        "bar_count",
        "volume_sum",
        "double(close_sum) / bar_count AS close_avg",
        "high_price",
        "low_price",
    )


def _merge_partial_candles(parts: DataFrame) -> DataFrame:
    return time_windows.merge_candles(parts, [*_WINDOW_KEY_COLUMNS, "trade_date"])
