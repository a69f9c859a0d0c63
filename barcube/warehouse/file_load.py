"""End-to-end load from source files: presets, the stock master, and bars."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from barcube.operators.stocks import get_latest_per_ticker, refresh_stocks
from barcube.session import run_concurrently
from barcube.settings import LoadSettings
from barcube.sources import bar_files
from barcube.sources.lines import read_lines
from barcube.sources.master_files import parse_master_lines
from barcube.sources.new_lines import ingest_new_lines
from barcube.sources.presets import read_presets
from barcube.sources.scratch import materialize
from barcube.sources.store import Transaction
from barcube.warehouse.dimensions import add_minutes, replace_stocks, stored_stocks
from barcube.warehouse.load import LoadReport, attach_lookback, stage_enriched_batch
from barcube.warehouse.screening import check_delivery

log = logging.getLogger(__name__)

FILE_ORDER = ("file_id", "line_no")


def stage_files(
    transaction: Transaction,
    settings: LoadSettings,
    files: DataFrame,
    master_location: str | None = None,
    preset_location: str | None = None,
    order: Sequence[str] = ("ts", *FILE_ORDER),
) -> LoadReport:
    """Refresh the stock dimension, and incrementally load new lines from the listed bar `files`."""
    (ingest_result, pending_line_count), _ = run_concurrently(
        transaction.store.spark,
        lambda: ingest_new_lines(
            transaction,
            files,
            partial(_ingest_lines, transaction, settings, order),
            settings.files,
        ),
        lambda: stage_stocks(transaction, settings, master_location, preset_location),
    )
    if ingest_result is None:
        return LoadReport(
            facts_stored=transaction.notes.get("facts_stored", 0),
            lines_waiting=pending_line_count,
        )
    (enriched_batch, violations), rejected_count, minutes_added = ingest_result
    report = stage_enriched_batch(transaction, enriched_batch).with_intake(
        rejected_count, minutes_added
    )
    return replace(report, breaches=violations, lines_waiting=pending_line_count)


def _ingest_lines(
    transaction: Transaction,
    settings: LoadSettings,
    order: Sequence[str],
    lines: DataFrame,
) -> list:
    """Run the steps that don't need the stock dimension: parse, enrich, validate, quarantine and add minutes."""
    spark = transaction.store.spark
    parsed = materialize(bar_files.parse_bar_lines(lines))
    bars = parsed.filter("reject_reason IS NULL").selectExpr(
        *bar_files.ACCEPTED_COLUMNS
    )
    rejected_lines = parsed.filter("reject_reason IS NOT NULL").selectExpr(
        *bar_files.REJECTED_COLUMNS
    )

    def enrich_and_validate() -> list:
        batch_with_lookback = attach_lookback(transaction, bars, settings, order)
        validate = partial(
            check_delivery,
            transaction,
            bars,
            FILE_ORDER,
            batch_with_lookback.series.profile,
        )
        return run_concurrently(spark, batch_with_lookback.measure, validate)

    return run_concurrently(
        spark,
        enrich_and_validate,
        lambda: transaction.append(bar_files.REJECTED_LINES, rejected_lines),
        lambda: add_minutes(transaction, bars, settings.hours),
    )


def stage_stocks(
    transaction: Transaction,
    settings: LoadSettings,
    master_location: str | None,
    preset_location: str | None,
) -> None:
    """Insert the presets and upsert the master records. Log a warning and continue if the master is missing."""
    spark = transaction.store.spark
    presets = master = None
    if preset_location:
        presets = get_latest_per_ticker(
            read_presets(spark, preset_location), ["preset_id"]
        )
    if master_location:
        try:
            records = parse_master_lines(read_lines(spark, master_location))
            master = materialize(get_latest_per_ticker(records, FILE_ORDER))
        except FileNotFoundError:
            log.warning(
                "going on without a stock master: nothing at %s", master_location
            )
    if presets is not None or master is not None:
        stored = stored_stocks(transaction)
        replace_stocks(
            transaction, refresh_stocks(stored, settings.run_date, presets, master)
        )
