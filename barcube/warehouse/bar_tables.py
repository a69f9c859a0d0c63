"""Bar tables partitioned by trade date. Updates rewrite only the affected partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.clock import trade_date
from barcube.functions.columns import derive, summarize
from barcube.operators.bars import TIME_ORDER, filter_usable_bars
from barcube.operators.indicators import (
    get_required_tail_length,
    build_indicator_series,
)
from barcube.operators.joins import with_join_hint
from barcube.operators.numbering import with_sort_marker, number_from_sort_markers
from barcube.operators.series import Series
from barcube.schemas import BAR_VALUES, MEASURES
from barcube.session import run_concurrently
from barcube.settings import IndicatorPeriods
from barcube.sources.buckets import TableBuckets
from barcube.sources.scratch import materialize, materialize_with_metrics
from barcube.sources.store import Snapshot, Transaction

ARCHIVE = "bar_archive"
LATEST_BARS = "latest_bars"
INDICATORS = "bar_indicators"
_MERGED_ARRIVALS = "merged_arrivals"

# A restatement is reported only if one of these measures changes.
REPORTED_MEASURES = ("bar_return", "vwap", "sma_20", "ema_9")

_BAR_COLUMNS = ("seq", "ts", "ticker", *BAR_VALUES)
# Store the unrounded EMA too, so that a restatement can resume from any bar.
_INDICATOR_COLUMNS = (*_BAR_COLUMNS, *MEASURES, "ema_9_ticks")


def get_date_partitions(df: DataFrame) -> set[str]:
    """Return the distinct `trade_date` partition values in `df`."""
    return {str(row.trade_date) for row in df.select("trade_date").distinct().collect()}


def repartition_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date to avoid small files while still splitting large dates across tasks."""
    return df.hint("rebalance", "trade_date")


def archive_bars(transaction: Transaction, bars: DataFrame) -> int:
    """Overwrite the archive's date partitions covered by `bars`, sorted by time, ticker and arrival order."""
    marked_bars = with_sort_marker(filter_usable_bars(bars), ["ts", "ticker", "seq"])
    return transaction.replace_partitions(
        ARCHIVE, dated(marked_bars), "trade_date", sort=["sort_mark"]
    )


def read_archive(snapshot: Snapshot) -> DataFrame:
    """Return the archive with `row_no`, computed on read because any partition may be overwritten."""
    return number_from_sort_markers(
        snapshot.read(ARCHIVE), "row_no", sections=["trade_date"]
    ).rows


def merge_corrections(transaction: Transaction, bars: DataFrame) -> None:
    """Upsert the latest arrival for each ticker and timestamp, and count its `versions`.

    Batches may arrive in any order. Bars whose `seq` was already merged are ignored, so replaying
    bars is idempotent regardless of how they are batched.
    """
    incoming_bars = dated(filter_usable_bars(bars))
    if _MERGED_ARRIVALS in transaction.table_names():
        merged_seqs = transaction.read(
            _MERGED_ARRIVALS, get_date_partitions(incoming_bars)
        )
        incoming_bars = materialize(
            incoming_bars.join(merged_seqs.hint("merge"), "seq", "anti")
        )
    buckets = TableBuckets(transaction, LATEST_BARS, incoming_bars, within="trade_date")
    latest_bars = summarize(
        buckets.with_stored(derive(incoming_bars, versions="1L")),
        ["trade_date", "ticker", "ts"],
        seq="max(seq)",
        **{name: f"max_by({name}, seq)" for name in BAR_VALUES},
        versions="sum(versions)",
    )
    run_concurrently(
        bars.sparkSession,
        lambda: buckets.replace(latest_bars),
        lambda: transaction.append(
            _MERGED_ARRIVALS,
            repartition_by_date(incoming_bars.select("seq", "trade_date")),
            "trade_date",
        ),
    )


def store_indicators(
    transaction: Transaction,
    bars: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> int:
    """Compute indicators for `bars` and overwrite the entire indicator table."""
    series = build_indicator_series(bars, periods)
    rows = dated(
        series.rows().selectExpr(
            *_INDICATOR_COLUMNS, "string(NULL) AS action", "bigint(NULL) AS restated_in"
        )
    )
    transaction.empty(INDICATORS)
    return (
        TableBuckets(transaction, INDICATORS, rows, within="trade_date")
        .sized_for(series.profile.count)
        .replace(rows)
    )


def backfill_indicators(
    transaction: Transaction,
    late: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> DataFrame:
    """Insert late bars into the indicator table, and restate the bars after them.

    Each ticker's indicators are recomputed from the date of its first late bar, and only the partitions
    and buckets with changed rows are rewritten. Bars that are already stored are ignored.
    Returns the rows that were inserted or whose `REPORTED_MEASURES` changed. The table records
    the change type in `action` and the commit version in `restated_in`.
    """
    commit_version = transaction.version + 1
    late = filter_usable_bars(late).selectExpr(*_BAR_COLUMNS)
    existing_bars = transaction.read(INDICATORS, get_date_partitions(dated(late))).join(
        late, "seq", "semi"
    )
    late, metrics = materialize_with_metrics(
        late.join(existing_bars, "seq", "anti"), bars="count(*)"
    )
    if not metrics["bars"]:
        return transaction.read(INDICATORS).limit(0)

    start_dates = with_join_hint(
        summarize(late, ["ticker"], since=trade_date("min(ts)"))
    )
    history = (
        TableBuckets(transaction, INDICATORS, start_dates, within="trade_date")
        .read()
        .join(start_dates, "ticker")
    )
    reported_struct = f"struct({', '.join(REPORTED_MEASURES)})"
    affected_bars = history.filter("trade_date >= since").selectExpr(
        *_BAR_COLUMNS,
        "action",
        "restated_in",
        f"{reported_struct} AS was",
        "rsi_14 AS rsi_was",
        "ema_9_ticks AS ema_was",
    )
    lookback_bars = _tails(history.filter("trade_date < since"), periods)
    recomputed = build_indicator_series(
        affected_bars.unionByName(late, allowMissingColumns=True),
        periods,
        tails=lookback_bars,
    ).rows()
    is_unchanged = f"was <=> {reported_struct} AND rsi_was = rsi_14 AND abs(ema_9_ticks - ema_was) <= 1e-13 * abs(ema_was)"
    recomputed = derive(
        recomputed.filter("earlier_total IS NULL"),
        differs=f"NOT ({is_unchanged})",
        action=f"CASE WHEN was IS NULL THEN 'inserted' WHEN was = {reported_struct} THEN action ELSE 'updated' END",
        restated_in=f"IF(was = {reported_struct}, restated_in, {commit_version})",
    )
    recomputed = materialize(
        dated(
            recomputed.select(*_INDICATOR_COLUMNS, "action", "restated_in", "differs")
        )
    )
    restated = recomputed.filter("differs")
    buckets = TableBuckets(transaction, INDICATORS, restated, within="trade_date")
    # Replace whole days per ticker, so the anti join needs one row per ticker rather than one per bar.
    start_dates = start_dates.withColumnRenamed("ticker", "late_ticker")
    unaffected_bars = buckets.read().join(
        start_dates, F.expr("ticker = late_ticker AND trade_date >= since"), "anti"
    )
    buckets.replace(
        recomputed.filter(f"differs OR {buckets.holds_row()}").drop("differs"),
        unaffected_bars,
    )
    return transaction.read(INDICATORS, get_date_partitions(restated)).filter(
        f"restated_in = {commit_version}"
    )


def dated(bars: DataFrame) -> DataFrame:
    return derive(bars, trade_date=trade_date("ts"))


def _tails(prior_bars: DataFrame, periods: IndicatorPeriods) -> DataFrame:
    """Return each ticker's lookback bars for resuming on a new date, which needs EMA state but no VWAP sums."""
    numbered_bars = Series.of(prior_bars, ["ticker"], TIME_ORDER).rows()
    lookback_bars = numbered_bars.filter(
        f"row_no > row_total - {get_required_tail_length(periods)}"
    )
    state_exprs = (
        "IF(row_no = row_total, ema_9_ticks, NULL) AS ema_state",
        "0 AS turnover_state",
        "0 AS volume_state",
    )
    return materialize(
        lookback_bars.selectExpr(
            *_BAR_COLUMNS,
            *MEASURES,
            "row_no AS bar_no",
            "row_total AS bar_total",
            *state_exprs,
        )
    )
