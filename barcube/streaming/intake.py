"""Streaming jobs for file ingestion, bar validation, deduplication and stock master upserts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from barcube.functions.clock import trade_date
from barcube.functions.columns import derive, summarize
from barcube.operators.bars import ARRIVAL_ORDER, filter_usable_bars, with_clean_tickers
from barcube.operators.quality import BAR_RULES
from barcube.operators.series import RunningAggregate, Series
from barcube.operators.stocks import clean_master
from barcube.schemas import BAR_VALUES, STOCK_ATTRIBUTES
from barcube.session import run_concurrently
from barcube.settings import FileIngestPolicy
from barcube.sources.bar_files import ingest_bar_lines
from barcube.sources.buckets import TableBuckets
from barcube.sources.new_lines import ingest_new_lines
from barcube.sources.store import WriteRoute, Transaction
from barcube.streaming.files import FILES_PER_COMMIT, FileJob
from barcube.streaming.job import StreamJob
from barcube.warehouse.bar_tables import repartition_by_date, get_date_partitions

VALID_BARS = "valid_bars"
QUARANTINED_BARS = "quarantined_bars"
FIRST_ARRIVALS = "first_arrivals"
CURRENT_STOCKS = "current_stocks"

_LATEST_VALID_TIMES = "latest_valid_times"


def ingest_bar_files(files_per_commit: int = FILES_PER_COMMIT) -> FileJob:
    """Append the bars and rejected lines of each file in a `watch_files` stream exactly once."""

    def process_batch(
        transaction: Transaction, files_df: DataFrame
    ) -> dict[str, int] | None:
        ingest = partial(ingest_bar_lines, transaction)
        return ingest_new_lines(
            transaction, files_df, ingest, FileIngestPolicy(settle_seconds=0)
        ).result

    return FileJob("ingest_bar_files", process_batch, files_per_commit=files_per_commit)


def validate_bars() -> StreamJob:
    """Append valid bars to `VALID_BARS` and the rest, with their `status`, to `QUARANTINED_BARS`.

    An otherwise valid bar is late if a previously accepted bar for its ticker has a later timestamp.
    """
    reject_reason_sql = f"""CASE
        WHEN {BAR_RULES["no_nulls"]} THEN 'incomplete'
        WHEN {BAR_RULES["high_gte_low"]} THEN 'high_below_low'
        WHEN {BAR_RULES["positive_volume"]} THEN 'bad_volume' END"""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> dict[str, int]:
        checked_df = with_clean_tickers(derive(batch_df, status=reject_reason_sql))
        latest_times = TableBuckets(
            transaction, _LATEST_VALID_TIMES, checked_df.filter("status IS NULL")
        )
        # Each ticker's stored latest timestamp has a null seq, so it sorts before the batch's rows.
        valid_df = latest_times.with_stored(checked_df.filter("status IS NULL"))

        def route_bars() -> dict[str, int]:
            series = Series.of(valid_df, ["ticker"], ARRIVAL_ORDER).derive(
                latest_ts=RunningAggregate("max", "ts")
            )
            classified_df = derive(
                series.rows(), status="IF(ts < latest_ts, 'late', 'accepted')"
            )
            classified_df = classified_df.filter("seq IS NOT NULL").selectExpr(
                *checked_df.columns
            )
            return transaction.route(
                classified_df.union(checked_df.filter("status IS NOT NULL")),
                WriteRoute(VALID_BARS, "status = 'accepted'", batch_df.columns),
                WriteRoute(
                    QUARANTINED_BARS, "status <> 'accepted'", checked_df.columns
                ),
            )

        latest_df = summarize(valid_df, ["ticker"], ts="max(ts)")
        counts, _ = run_concurrently(
            batch_df.sparkSession, route_bars, lambda: latest_times.replace(latest_df)
        )
        return counts

    return StreamJob("validate_bars", process_batch)


def drop_repeats() -> StreamJob:
    """Deduplicate bars by ticker and timestamp, appending the first occurrence to `FIRST_ARRIVALS`.

    The output table is also the deduplication state. Only the date partitions present in the batch are read.
    """
    dedup_keys = ["trade_date", "ticker", "ts"]

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> int:
        dated_df = derive(filter_usable_bars(batch_df), trade_date=trade_date("ts"))
        agg_exprs = {name: f"min_by({name}, seq)" for name in BAR_VALUES}
        deduped_df = summarize(dated_df, dedup_keys, seq="min(seq)", **agg_exprs)
        if FIRST_ARRIVALS in transaction.table_names():
            existing_df = transaction.read(
                FIRST_ARRIVALS, get_date_partitions(dated_df)
            )
            deduped_df = deduped_df.join(existing_df.hint("merge"), dedup_keys, "anti")
        return transaction.append(
            FIRST_ARRIVALS, repartition_by_date(deduped_df), "trade_date"
        )

    return StreamJob("drop_repeats", process_batch)


def upsert_master() -> StreamJob:
    """Upsert each ticker's latest master record into `CURRENT_STOCKS`."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> int:
        updates_df = clean_master(batch_df).selectExpr(
            "ticker",
            *STOCK_ATTRIBUTES,
            "delivered_on AS eff_from",
            "row_id AS last_row_id",
            "1L AS rows_applied",
        )
        stock_buckets = TableBuckets(transaction, CURRENT_STOCKS, updates_df)
        merged_df = summarize(
            stock_buckets.with_stored(updates_df),
            ["ticker"],
            **{name: f"max_by({name}, last_row_id)" for name in STOCK_ATTRIBUTES},
            eff_from="min_by(eff_from, last_row_id)",
            last_row_id="max(last_row_id)",
            rows_applied="sum(rows_applied)",
        )
        return stock_buckets.replace(merged_df)

    return StreamJob("upsert_master", process_batch)
