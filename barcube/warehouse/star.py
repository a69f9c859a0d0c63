"""Public API for loading, maintaining and querying the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from barcube.operators import dashboard, drill_through, lattice, quality
from barcube.operators.facts import aggregate_stored_totals
from barcube.operators.stocks import latest_master, merge_scd2, refresh_stocks
from barcube.operators.stored_catalog import run_stored_catalog
from barcube.operators.window_queries import CatalogQuery, run_catalog
from barcube.schemas import STOCK_COLUMNS
from barcube.settings import LoadSettings
from barcube.sources.cleanup import CleanupResult
from barcube.sources.database import Database
from barcube.sources.database_sync import ChangeCounts
from barcube.sources.lines import list_files
from barcube.sources.store import BatchId, TableStore, Transaction
from barcube.warehouse.backfill import BackfillReport, stage_backfill
from barcube.warehouse.cuboids import restate_cuboids, read_lattice
from barcube.warehouse.dimensions import (
    link_minutes,
    replace_stocks,
    stored_stocks,
    drop_time_links,
)
from barcube.warehouse.file_load import stage_files, stage_stocks
from barcube.warehouse.load import LoadReport, prune_facts, stage_bars
from barcube.warehouse.replica import advance_replica, sync_replica
from barcube.warehouse.tables import (
    CUBOIDS,
    DIM_STOCK,
    DIM_TIME,
    DIM_WINDOW,
    FACTS,
    get_star_schema_tables,
)

log = logging.getLogger(__name__)


class Warehouse:
    """A star schema with eight incrementally maintained cuboids, stored in `folder` or a new scratch directory.

    All write operations are atomic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        settings: LoadSettings | None = None,
    ) -> None:
        self.store = TableStore.at(spark, folder)
        self.settings = settings or LoadSettings()

    def load_files(
        self, bars: str, master: str | None = None, presets: str | None = None
    ) -> LoadReport:
        """Load bar CSV files, master CSV files and preset XML. Raise `FileNotFoundError` if bar files are missing.

        Each bar line is ingested exactly once: appended files are read incrementally, and replaced files in full.
        A line that may be partially written is deferred to a later load; see `FileIngestPolicy`.
        """
        files = list_files(self.store.spark, bars)
        report = self.store.apply(
            lambda tx: stage_files(tx, self.settings, files, master, presets)
        )
        log.info("loaded %s: %s", bars, report)
        return report

    def load_bars(self, bars: DataFrame, batch_name: str) -> LoadReport | None:
        """Load a batch of typed bars. Return None if `batch_name` has already been loaded.

        Each ticker's bars are ordered by event time within the batch and appended after its previously loaded bars.
        """
        report = self.store.apply(
            lambda tx: stage_bars(tx, bars, self.settings), BatchId(batch_name)
        )
        log.info("delivery %s: %s", batch_name, report or "already loaded")
        return report

    def backfill(self, late: DataFrame) -> BackfillReport:
        """Insert late-arriving bars in event-time order and correct the affected windows, facts and cuboids."""
        report = self.store.apply(lambda tx: stage_backfill(tx, late, self.settings))
        log.info("backfill: %s", report)
        return report

    def load_stocks(
        self, master: str | None = None, presets: str | None = None
    ) -> None:
        """Refresh the stock dimension from master CSV files and preset XML."""
        self.store.apply(lambda tx: stage_stocks(tx, self.settings, master, presets))

    def import_stocks(self, stocks: DataFrame) -> None:
        """Seed the stock dimension from `stocks`, preserving keys. No-op if the dimension already exists."""
        if DIM_STOCK not in self.store.snapshot().table_names():
            self.store.apply(
                lambda tx: tx.replace(DIM_STOCK, stocks.selectExpr(*STOCK_COLUMNS))
            )

    def apply_master(
        self, master: DataFrame, keep_history: bool = False
    ) -> dict[str, int]:
        """Merge raw master rows into the stock dimension and return the row count per action.

        Without `follow_stocks`, stored totals remain grouped by the old attributes until `restate` or a reload.
        """
        latest_df = latest_master(master)
        run_date = self.settings.run_date

        def merge_master(transaction: Transaction) -> dict[str, int]:
            existing_df = stored_stocks(transaction)
            if keep_history:
                return replace_stocks(
                    transaction, merge_scd2(existing_df, latest_df, run_date)
                )
            return replace_stocks(
                transaction, refresh_stocks(existing_df, run_date, master=latest_df)
            )

        return self.store.apply(merge_master)

    def restate(self) -> int:
        """Regroup cuboid totals by current stock attributes without scanning facts.

        Returns the number of tickers restated.
        """
        return self.store.apply(lambda tx: restate_cuboids(tx, stored_stocks(tx)))

    def prune_facts(self, keep: int) -> int:
        """Retain the latest `keep` facts, or all if `keep` <= 0. Return the number deleted."""
        removed_count = self.store.apply(lambda tx: prune_facts(tx, keep))
        log.info("retention removed %d facts", removed_count)
        return removed_count

    def empty_facts(self) -> None:
        """Truncate all tables except the stock and time dimensions so that every batch can be reloaded.

        Resets window keys, fact keys and each ticker's warm-up.
        """

        def truncate_tables(transaction: Transaction) -> None:
            transaction.start_over(keep=(DIM_STOCK, DIM_TIME))
            drop_time_links(transaction)

        self.store.apply(truncate_tables)

    def link_minutes(self) -> int:
        """Update the time dimension with the currently loaded windows that cover each minute."""
        return self.store.apply(lambda tx: link_minutes(tx, tx.read(DIM_WINDOW)))

    def vacuum(self, grace_seconds: float | None = None) -> CleanupResult:
        """Reclaim storage from pruned facts, superseded versions and incomplete writes; see `TableStore.vacuum`."""
        result = self.store.vacuum(grace_seconds)
        log.info(
            "freed %d files of %d bytes; other runs left %d",
            result.files,
            result.bytes,
            len(result.left_over),
        )
        return result

    def sync(
        self, database: Database, changes_only: bool = False
    ) -> dict[str, ChangeCounts]:
        """Sync the star schema and cuboids to a database replica, writing only the rows that differ.

        With `changes_only`, assume the replica is unmodified since the last sync and read only the changed data.
        """
        changes = (advance_replica if changes_only else sync_replica)(
            self.store.snapshot(), database
        )
        log.info("synced: %s", changes)
        return changes

    def table(self, name: str) -> DataFrame:
        return self.store.read(name).drop("bucket")

    def lattice(self) -> DataFrame:
        """Return all eight cuboids."""
        return read_lattice(self.store.snapshot())

    def cuboid(self, name: str) -> DataFrame:
        """Return one cuboid, scanning only its partition."""
        return lattice.select_cuboid(self.lattice(), name)

    def create_views(self) -> None:
        """Register a temp view for each table in the current snapshot, and for each cuboid as `cuboid_<name>`."""
        snapshot = self.store.snapshot()
        views = {
            name: snapshot.read(name).drop("bucket") for name in snapshot.table_names()
        }
        if CUBOIDS in views:
            views |= {
                f"cuboid_{name}": lattice.select_cuboid(views[CUBOIDS], name)
                for name in lattice.CUBOIDS
            }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def series(self, requests: DataFrame) -> DataFrame:
        """Return a per-minute time series over the stored facts for each dashboard request."""
        tables = self._tables(FACTS, DIM_STOCK, DIM_TIME)
        return dashboard.build_metric_series(
            dashboard.aggregate_stored_request_totals(*tables, requests)
        )

    def filter_options(self, requests: DataFrame) -> DataFrame:
        return dashboard.filter_options(self.table(DIM_STOCK), requests)

    def slices(self, requests: DataFrame) -> DataFrame:
        return dashboard.slice_lattice(self.lattice(), requests)

    def find_facts(self, **criteria: Any) -> DataFrame:
        """Look up stored facts by `company`, `ticker`, `window_ids` or `window_nos`, skipping most other data."""
        return drill_through.find_facts(
            *self._tables(FACTS, DIM_STOCK, DIM_WINDOW), **criteria
        )

    def drill_through(
        self, by_company: DataFrame, by_window_id: DataFrame, by_window_no: DataFrame
    ) -> DataFrame:
        """Return the facts matching the dashboard, window ID and window number requests."""
        tables = self._tables(FACTS, DIM_STOCK, DIM_WINDOW)
        return drill_through.drill_through(
            *tables, by_company, by_window_id, by_window_no
        )

    def run_catalog(
        self,
        catalog: Sequence[CatalogQuery],
        requests: DataFrame,
        parameters: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Run the catalog queries for a table of window requests."""
        tables = self._tables(FACTS, DIM_WINDOW, DIM_STOCK, DIM_TIME)
        return run_catalog(catalog, requests, *tables, parameters)

    def run_stored_catalog(
        self, catalog: DataFrame, by_number: DataFrame, by_id: DataFrame
    ) -> DataFrame:
        """Run the queries stored in `catalog` for requests by per-ticker window number and by window ID."""
        requests = {"window_requests": by_number, "window_id_requests": by_id}
        return run_stored_catalog(
            catalog, get_star_schema_tables(self.store.snapshot()) | requests
        )

    def progress(self) -> DataFrame:
        """Summarize the committed windows and facts per ticker."""
        return aggregate_stored_totals(*self._tables(FACTS, DIM_WINDOW))

    def key_findings(self) -> DataFrame:
        """Return duplicate fact keys and orphaned facts. The result is empty for a consistent warehouse."""
        return quality.find_integrity_violations(
            *self._tables(FACTS, DIM_TIME, DIM_STOCK, DIM_WINDOW)
        )

    def _tables(self, *names: str) -> list[DataFrame]:
        snapshot = self.store.snapshot()
        return [snapshot.read(name).drop("bucket") for name in names]
