"""Load one batch of bars into the star schema and its cuboids.

Measures are computed from the batch and each ticker's stored lookback bars, without reading the full
history. All changes are written in one transaction, and independent steps run concurrently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.operators import count_windows
from barcube.operators.bars import (
    IS_COMPLETE,
    TIME_ORDER,
    is_among_last,
    get_last_bars,
    filter_usable_bars,
)
from barcube.operators.count_windows import IS_IN_A_WINDOW, WINDOW_COUNT_PER_BAR
from barcube.operators.facts import (
    filter_retention_candidates,
    build_facts,
    is_retention_candidate,
    get_latest_facts,
    get_lineage_columns,
)
from barcube.operators.indicators import (
    STATE_COLUMNS,
    get_required_tail_length,
    build_indicator_series,
)
from barcube.operators.lattice import DIMENSIONS, cube_totals, aggregate_fact_totals
from barcube.operators.quality import find_integrity_violations
from barcube.operators.series import Series
from barcube.operators.stocks import with_attributes
from barcube.schemas import BAR_VALUES, MEASURES
from barcube.session import run_concurrently
from barcube.settings import LoadSettings
from barcube.sources.buckets import TableBuckets
from barcube.sources.scratch import materialize_with_metrics
from barcube.sources.store import Transaction
from barcube.warehouse import dimensions
from barcube.warehouse.bar_tables import dated
from barcube.warehouse.cuboids import add_to_cuboids, add_to_ticker_totals
from barcube.warehouse.tables import (
    DIM_STOCK,
    DIM_TIME,
    DIM_WINDOW,
    FACTS,
    INCOMPLETE_BARS,
    LOADED_BARS,
    LOOKBACK_STATE,
)


@dataclass(frozen=True)
class LoadReport:
    """Metrics for one batch load. `facts_stored` is the fact table's total row count after the load.

    `lines_waiting` counts partially written trailing lines, which are deferred to a later load.
    """

    rows_read: int = 0
    rows_rejected: int = 0
    minutes_added: int = 0
    stubs_added: int = 0
    windows_closed: int = 0
    facts_written: int = 0
    facts_removed: int = 0
    facts_stored: int = 0
    breaches: dict[str, int] = field(default_factory=dict)
    lines_waiting: int = 0

    def with_intake(self, rejected_count: int, minutes: int) -> LoadReport:
        return replace(
            self,
            rows_read=self.rows_read + rejected_count,
            rows_rejected=rejected_count,
            minutes_added=minutes,
        )


def stage_bars(
    transaction: Transaction,
    bars: DataFrame,
    settings: LoadSettings,
    order: Sequence[str] = TIME_ORDER,
) -> LoadReport:
    """Stage all changes for a batch. They are not visible to readers until the commit."""
    enriched_batch, rejected_count, minutes_added = run_concurrently(
        transaction.store.spark,
        lambda: attach_lookback(transaction, bars, settings, order).measure(),
        lambda: transaction.append(INCOMPLETE_BARS, bars.filter(f"NOT {IS_COMPLETE}")),
        lambda: dimensions.add_minutes(transaction, bars, settings.hours),
    )
    return stage_enriched_batch(transaction, enriched_batch).with_intake(
        rejected_count, minutes_added
    )


@dataclass(frozen=True)
class BatchWithLookback:
    """A batch with each ticker's lookback bars prepended. Enrichment needs no other warehouse state."""

    settings: LoadSettings
    order: Sequence[str]
    tails: TableBuckets
    series: Series

    def measure(self) -> EnrichedBatch:
        """Materialize the lookback and new bars with their measures and newly closed windows.

        Bars not retained as facts or lookback state keep only the values that the cuboids aggregate.
        """
        settings = self.settings
        df = count_windows.with_window_bounds(self.series, settings.window)
        df = df.selectExpr(
            *("ticker", "bar_no", "bar_total", "ts", "earlier_total IS NULL AS is_new"),
            *(
                "first_window",
                "last_window",
                "window_start_ts",
                *_get_detail_columns(df),
            ),
        )
        if settings.keep_latest > 0 and _is_event_time_order(self.order):
            is_candidate = is_retention_candidate(settings.window, settings.keep_latest)
            needs_detail = f"NOT is_new OR {is_among_last(_get_lookback_length(settings))} OR {is_candidate}"
            prunable_columns = [
                name
                for name in _get_detail_columns(df)
                if name not in ("volume", "sma_20")
            ]
            df = derive(
                derive(df, stays=needs_detail),
                **{name: f"IF(stays, {name}, NULL)" for name in prunable_columns},
            )
        fact_count_expr = f"coalesce(sum(greatest({WINDOW_COUNT_PER_BAR}, 0)), 0)"
        ticker_count_expr = f"approx_count_distinct(IF({IS_IN_A_WINDOW}, ticker, NULL))"
        df, metrics = materialize_with_metrics(
            df,
            new_bars="count_if(is_new)",
            facts=fact_count_expr,
            tickers_with_windows=ticker_count_expr,
        )
        return EnrichedBatch(self, df, **metrics)


@dataclass(frozen=True)
class EnrichedBatch:
    source: BatchWithLookback
    rows: DataFrame
    new_bars: int
    facts: int
    tickers_with_windows: int

    @property
    def tickers(self) -> int:
        return self.source.series.profile.count


def attach_lookback(
    transaction: Transaction,
    bars: DataFrame,
    settings: LoadSettings,
    order: Sequence[str],
) -> BatchWithLookback:
    require_compatible_settings(transaction, settings)
    lookback = TableBuckets(transaction, LOOKBACK_STATE, filter_usable_bars(bars))
    window_starts = partial(count_windows.window_starts, geometry=settings.window)
    series = build_indicator_series(
        bars,
        settings.indicators,
        order,
        lookback.read(),
        settings.window.size,
        also=[window_starts],
    )
    return BatchWithLookback(settings, order, lookback, series)


def stage_enriched_batch(
    transaction: Transaction, delivery: EnrichedBatch
) -> LoadReport:
    """Stage an enriched batch's windows, stub stocks, facts, cuboids and lookback state."""
    settings = delivery.source.settings
    order = delivery.source.order
    enriched_df = delivery.rows
    spark = transaction.store.spark
    geometry = settings.window
    metadata = transaction.notes
    stocks = dimensions.stored_stocks(transaction)
    windowed_df = enriched_df.filter(IS_IN_A_WINDOW)
    # Assign keys in window close order so they don't depend on batch boundaries.
    closing_order = (
        count_windows.CLOSING_ORDER if _is_event_time_order(order) else order
    )
    windows_before = metadata.get("windows_closed", 0)
    (window_dim, windows_closed), stubs_added, candidates, *_ = run_concurrently(
        spark,
        lambda: count_windows.build_window_dimension(
            windowed_df, geometry, windows_before, closing_order
        ),
        lambda: dimensions.add_stub_stocks(
            transaction,
            get_first_window_closes(windowed_df, closing_order),
            settings.run_date,
        ),
        lambda: filter_retention_candidates(windowed_df, settings.keep_latest),
        lambda: _update_cuboids(transaction, windowed_df, stocks, settings),
        lambda: delivery.source.tails.sized_for(delivery.tickers).replace(
            get_lookback_bars(enriched_df, settings)
        ),
        lambda: _store_loaded_bars(
            transaction, enriched_df, settings, delivery.tickers
        ),
    )

    load_no = metadata.get("loads", 0) + 1
    window_dim = derive(window_dim, window_key="window_id", load_no=str(load_no))
    facts = build_facts(
        candidates, window_dim, transaction.read(DIM_STOCK), geometry, settings.stamp()
    )
    facts_before = metadata.get("facts_stored", 0)
    facts_stored, _ = run_concurrently(
        spark,
        lambda: _store_facts(
            transaction,
            facts,
            settings.keep_latest,
            delivery.facts,
            delivery.tickers_with_windows,
        ),
        lambda: _store_windows(
            transaction, window_dim, settings, delivery.tickers_with_windows
        ),
    )
    if settings.check_keys:
        is_from_prior_load = f"window_key <= {windows_before} AND bar_key <= {windows_before * geometry.size}"
        validate_fact_keys(
            transaction,
            transaction.read(FACTS).filter(
                f"window_key IS NULL OR NOT ({is_from_prior_load})"
            ),
        )

    metadata.update(loads=load_no, windows_closed=windows_before + windows_closed)
    return LoadReport(
        rows_read=delivery.new_bars,
        stubs_added=stubs_added,
        windows_closed=windows_closed,
        facts_written=delivery.facts,
        facts_removed=facts_before + delivery.facts - facts_stored,
        facts_stored=facts_stored,
    )


def prune_facts(transaction: Transaction, keep: int) -> int:
    """Retain the latest `keep` stored facts, or all if `keep` <= 0. Return the number deleted."""
    facts_before = transaction.notes.get("facts_stored", 0)
    if not 0 < keep < facts_before:
        return 0
    if transaction.notes["allow_backfill"]:
        raise ValueError("a warehouse that allows backfills must keep all its facts")
    return facts_before - _store_facts(
        transaction, transaction.read(FACTS).limit(0), keep, 0
    )


def require_compatible_settings(
    transaction: Transaction, settings: LoadSettings
) -> None:
    """Raise if `settings` are incompatible with those used to build the stored data."""
    # Data loaded without a `follow_stocks` metadata entry has no per-ticker totals.
    if "loads" in transaction.notes:
        transaction.notes.setdefault("follow_stocks", False)
    transaction.keep_constant(
        window=asdict(settings.window),
        indicators=asdict(settings.indicators),
        allow_backfill=settings.allow_backfill,
        follow_stocks=settings.follow_stocks,
    )


def validate_fact_keys(transaction: Transaction, facts: DataFrame) -> None:
    if violations := find_integrity_violations(
        facts, *map(transaction.read, (DIM_TIME, DIM_STOCK, DIM_WINDOW))
    ).take(3):
        raise ValueError(f"the facts' keys are not sound, for example: {violations}")


def get_backfill_buckets(
    transaction: Transaction, table: str, changes: DataFrame
) -> TableBuckets:
    """Bucket bars, windows or facts by stock within each date, so a backfill rewrites only the affected buckets."""
    return TableBuckets(
        transaction,
        table,
        changes,
        "stock_key" if table == FACTS else "ticker",
        within="trade_date",
    )


def get_lookback_bars(enriched_df: DataFrame, settings: LoadSettings) -> DataFrame:
    return get_last_bars(
        enriched_df, _get_lookback_length(settings), _get_detail_columns(enriched_df)
    )


def select_loaded_bars(enriched_df: DataFrame) -> DataFrame:
    """Project enriched bars to the `LOADED_BARS` schema."""
    return dated(
        enriched_df.select(
            "ticker", "bar_no", "ts", *get_lineage_columns(enriched_df), *BAR_VALUES
        )
    )


def _get_detail_columns(*sources: DataFrame | None) -> list[str]:
    return [*get_lineage_columns(*sources), *BAR_VALUES, *MEASURES, *STATE_COLUMNS]


def _get_lookback_length(settings: LoadSettings) -> int:
    return max(get_required_tail_length(settings.indicators), settings.window.size - 1)


def _is_event_time_order(order: Sequence[str]) -> bool:
    return order[0] == "ts"


def get_first_window_closes(
    windowed_df: DataFrame, closing_order: Sequence[str]
) -> DataFrame:
    closing_bars = windowed_df.filter("window_start_ts IS NOT NULL")
    return summarize(closing_bars, ["ticker"], closed_at=f"min({closing_order[0]})")


def _update_cuboids(
    transaction: Transaction,
    windowed_df: DataFrame,
    stocks: DataFrame,
    settings: LoadSettings,
) -> None:
    """Add the batch to the cuboids. Need not wait for stub inserts, as missing stocks get the same attributes."""
    if not settings.maintain_cuboids:
        return
    totals = with_attributes(aggregate_fact_totals(windowed_df), stocks, *DIMENSIONS)
    add_to_cuboids(transaction, cube_totals(totals))
    if settings.allow_backfill or settings.follow_stocks:
        add_to_ticker_totals(transaction, windowed_df, totals)


def _store_loaded_bars(
    transaction: Transaction,
    enriched_df: DataFrame,
    settings: LoadSettings,
    tickers: int,
) -> None:
    if settings.allow_backfill:
        transaction.cluster(LOADED_BARS, "ticker")
        get_backfill_buckets(
            transaction, LOADED_BARS, select_loaded_bars(enriched_df.filter("is_new"))
        ).sized_for(tickers).append()


def _store_windows(
    transaction: Transaction,
    window_dim: DataFrame,
    settings: LoadSettings,
    tickers: int,
) -> None:
    if settings.allow_backfill:
        get_backfill_buckets(transaction, DIM_WINDOW, window_dim).sized_for(
            tickers
        ).append()
    else:
        transaction.append(DIM_WINDOW, window_dim)


def _store_facts(
    transaction: Transaction,
    facts: DataFrame,
    keep: int,
    count: int,
    stock_count: int = 0,
) -> int:
    """Add a batch's `count` facts and apply retention. Facts that would be pruned immediately are never written."""
    transaction.cluster(FACTS, "stock_key", "window_key")
    stored_count = transaction.notes.get("facts_stored", 0)
    if 0 < keep < stored_count + count:
        retained_df = get_latest_facts(transaction.with_stored(FACTS, facts), keep)
        stored_count = transaction.replace(FACTS, retained_df, partition="trade_date")
    elif transaction.notes["allow_backfill"]:
        stored_count += (
            get_backfill_buckets(transaction, FACTS, facts)
            .sized_for(stock_count)
            .append(gathered=True)
        )
    else:
        stored_count += transaction.append(FACTS, facts, partition="trade_date")
    transaction.notes["facts_stored"] = stored_count
    return stored_count
