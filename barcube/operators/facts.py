"""Build the fact table, with one row per bar and containing window, and apply its retention policy."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.clock import (
    minute_number,
    minute_start,
    time_key,
    timestamp_literal,
    trade_date,
)
from barcube.functions.columns import derive, summarize
from barcube.operators.count_windows import (
    WINDOW_COUNT_PER_BAR,
    closing_bar_no_sql,
    latest_window_no_sql,
)
from barcube.operators.joins import lookup
from barcube.operators.numbering import number_rows
from barcube.operators.stocks import current_stocks
from barcube.schemas import BAR_VALUES, MEASURES
from barcube.settings import WindowGeometry
from barcube.sources.scratch import materialize_with_metrics

# Columns that identify a bar's source: its sequence number in a feed, or its line in a file.
LINEAGE_COLUMNS = ("seq", "file_id", "line_no")

_MAX_ROWS_FOR_LIMIT = 100_000
_WINDOWS_PER_PAGE = 32
_PAGES_PER_GROUP = 32
_MAX_BROADCAST_SEGMENTS = 50_000
# Each task sorts the facts it writes. One million facts take about 250 MB of memory.
_MAX_FACTS_PER_TASK = 1_000_000
_MIN_FACTS_PER_TASK = 100_000


def get_lineage_columns(*tables: DataFrame | None) -> list[str]:
    available_columns = {
        name for table in tables if table is not None for name in table.columns
    }
    return [name for name in LINEAGE_COLUMNS if name in available_columns]


def build_facts(
    assigned_bars: DataFrame,
    registry: DataFrame,
    stocks: DataFrame,
    geometry: WindowGeometry,
    load_time: datetime | None = None,
) -> DataFrame:
    """Build facts from assigned bars with their measures, the window registry and the stock dimension.

    `bar_key` is the bar's position in its window, offset by `geometry.size` for each earlier window.
    Each bar is shuffled once, to the task that will write its facts, and is only exploded there. The output
    is clustered by `trade_date` and stock, in partitions small enough to sort in memory.
    """
    passthrough_columns = [*get_lineage_columns(assigned_bars), *BAR_VALUES, *MEASURES]
    bars = assigned_bars.select(
        "ticker", "ts", "bar_no", "first_window", "last_window", *passthrough_columns
    )
    bars_with_windows = derive(
        _with_window_lists(bars, registry, stocks, geometry), time_key=time_key("ts")
    )
    facts = bars_with_windows.selectExpr(
        "time_key",
        "trade_date",
        "bar_no",
        "stock_key",
        *passthrough_columns,
        "inline(windows)",
    )
    last_bar = closing_bar_no_sql("window_no", geometry)
    position = f"(bar_no - greatest({last_bar} - {geometry.size}, 0))"
    return facts.selectExpr(
        f"{geometry.size} * (window_id - 1) + {position} AS bar_key",
        "time_key",
        "stock_key",
        "window_id AS window_key",
        *passthrough_columns,
        f"{position} = 1 AS is_window_first_bar",
        f"bar_no = {last_bar} AS is_window_last_bar",
        f"{timestamp_literal(load_time) if load_time else 'window_end_ts'} AS ingestion_ts",
        "trade_date",
    )


def star_join(facts: DataFrame, stocks: DataFrame, time_dim: DataFrame) -> DataFrame:
    """Join facts to their stock version, current or historical, and to the time dimension."""
    facts_with_stock = lookup(facts, stocks, ["stock_key"], "inner")
    join_keys = [name for name in ("time_key", "trade_date") if name in facts.columns]
    return lookup(facts_with_stock, time_dim, join_keys, "inner")


def aggregate_stored_totals(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Aggregate facts, and the windows that have any, per ticker. Neither side of the join is broadcast."""
    agg_exprs = {
        "fact_rows": "count(*)",
        "volume_sum": "sum(volume)",
        "sma_sum": "sum(sma_20)",
    }
    return summarize(
        windows.join(
            summarize(facts, ["window_key"], **agg_exprs).hint("merge"), "window_key"
        ),
        ["ticker"],
        window_count="count(*)",
        fact_rows="sum(fact_rows)",
        volume_sum="sum(volume_sum)",
        sma_sum="CAST(sum(sma_sum) AS DECIMAL(38,4))",
        last_window_end_ts="max(window_end_ts)",
    )


def get_latest_facts(
    facts: DataFrame, keep: int, key: Sequence[str] = ("bar_key",)
) -> DataFrame:
    """Return the latest `keep` facts across all tickers, ranked by minute and then `key`, or all if `keep` <= 0."""
    if keep <= 0:
        return facts
    newest_first = [F.desc(name) for name in ("time_key", *key)]
    if keep <= _MAX_ROWS_FOR_LIMIT:
        return facts.orderBy(*newest_first).limit(keep)
    return (
        number_rows(facts, newest_first, "_age")
        .rows.filter(f"_age <= {keep}")
        .drop("_age")
    )


def is_retention_candidate(geometry: WindowGeometry, keep: int) -> str:
    """Return a SQL predicate for roughly the last `keep` assigned bars of each ticker.

    When bars are in time order, these rank above all of the ticker's other bars for retention.
    """
    window_count = math.ceil(keep / min(geometry.slide, geometry.size))
    return (
        f"first_window > {latest_window_no_sql('bar_total', geometry)} - {window_count}"
    )


def get_retained_assignments(
    assigned_bars: DataFrame, geometry: WindowGeometry, keep: int
) -> DataFrame:
    """Apply retention to time-ordered assigned bars without building the fact table.

    Each retained row represents one fact. Facts are ranked in key order without generating the keys.
    """
    if keep <= 0:
        return assigned_bars
    candidates = assigned_bars.filter(is_retention_candidate(geometry, keep))
    facts = derive(
        derive(candidates, window_no="explode(sequence(first_window, last_window))"),
        time_key=time_key("ts"),
        window_end_ts="max(ts) OVER (PARTITION BY ticker, window_no)",
        first_window="window_no",
        last_window="window_no",
    )
    return get_latest_facts(
        facts, keep, key=("window_end_ts", "ticker", "window_no", "bar_no")
    )


def filter_retention_candidates(assigned_bars: DataFrame, keep: int) -> DataFrame:
    """Drop assigned bars from before the minute of the `keep`-th latest bar, as they cannot be retained."""
    if not 0 < keep <= _MAX_ROWS_FOR_LIMIT:
        return assigned_bars
    latest_timestamps = assigned_bars.select("ts").orderBy(F.desc("ts")).limit(keep)
    cutoff_minute = (
        summarize(
            latest_timestamps, [], since=f"coalesce({minute_number('min(ts)')}, 0)"
        )
        .first()
        .since
    )
    return assigned_bars.filter(f"ts >= {minute_start(cutoff_minute)}")


def _with_window_lists(
    assigned_bars: DataFrame,
    registry: DataFrame,
    stocks: DataFrame,
    geometry: WindowGeometry,
) -> DataFrame:
    """Add `trade_date`, `stock_key` and the array of containing `windows` to each assigned bar.

    A ticker's windows are grouped into small pages, which spread a hot ticker evenly across tasks.
    Pages overlap, so the page with a bar's first window also contains all its other windows. The bars of one
    page and date form a segment. Only one header row per segment is joined; it is then shuffled with the
    bars and sorted ahead of them so that its values can be forward-filled.
    """
    overlap = (geometry.size - 1) // geometry.slide
    first_page = f"greatest(window_no - {overlap}, 0) DIV {_WINDOWS_PER_PAGE}"
    last_page = f"window_no DIV {_WINDOWS_PER_PAGE}"
    paged_windows = derive(
        registry, page=f"explode(sequence({first_page}, {last_page}))"
    )
    window_slice = f"slice(windows, int(first_window - windows[0].window_no + 1), int{WINDOW_COUNT_PER_BAR})"
    paged_bars = derive(
        assigned_bars,
        page=f"first_window DIV {_WINDOWS_PER_PAGE}",
        trade_date=trade_date("ts"),
    )
    segment_keys = ["ticker", "page", "trade_date"]
    bounds = {"first_window": "min(first_window)", "last_window": "max(last_window)"}
    segments = summarize(
        paged_bars, segment_keys, **bounds, facts=f"sum{WINDOW_COUNT_PER_BAR}"
    )
    segments, metrics = materialize_with_metrics(segments, count="count(*)")
    if metrics["count"] <= _MAX_BROADCAST_SEGMENTS:
        # Prune unused pages: with retention enabled, very few contain a bar that will be stored.
        paged_windows = paged_windows.join(
            segments.select("ticker", "page").hint("broadcast"),
            ["ticker", "page"],
            "semi",
        )
    sorted_windows = (
        "sort_array(collect_list(struct(window_no, window_id, window_end_ts)))"
    )
    pages = summarize(paged_windows, ["ticker", "page"], windows=sorted_windows)
    headers = segments.join(pages.hint("merge"), ["ticker", "page"]).selectExpr(
        *segment_keys, f"{window_slice} AS windows"
    )
    headers = lookup(headers, current_stocks(stocks), ["ticker"])

    rows = _repartition_by_fact_count(
        paged_bars.unionByName(headers, allowMissingColumns=True), segments
    )
    over_clause = f"OVER (PARTITION BY {', '.join(segment_keys)}, task ORDER BY bar_no NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    rows = derive(
        rows,
        windows=f"first(windows) {over_clause}",
        stock_key=f"first(stock_key) {over_clause}",
    )
    return derive(rows.filter("bar_no IS NOT NULL"), windows=window_slice)


def _repartition_by_fact_count(rows: DataFrame, segments: DataFrame) -> DataFrame:
    """Repartition rows by a `task` ID that balances the segments' `facts` counts and keeps adjacent dates together.

    Spark would size partitions by shuffle bytes, which poorly predict how many facts the bars explode into.
    """
    spark = rows.sparkSession
    daily_counts = (
        summarize(segments, ["trade_date"], date_facts="sum(facts)")
        .toArrow()
        .sort_by("trade_date")
    )
    fact_counts = daily_counts["date_facts"].to_numpy()
    total_facts = int(fact_counts.sum())
    facts_per_core = math.ceil(total_facts / spark.sparkContext.defaultParallelism)
    facts_per_task = min(max(facts_per_core, _MIN_FACTS_PER_TASK), _MAX_FACTS_PER_TASK)
    daily_counts = spark.createDataFrame(
        daily_counts.append_column(
            "earlier_facts", pa.array(fact_counts.cumsum() - fact_counts, pa.int64())
        )
    )
    fact_offset = f"earlier_facts + pmod(xxhash64(ticker, page DIV {_PAGES_PER_GROUP}), date_facts)"
    rows = derive(
        rows.join(daily_counts.hint("broadcast"), "trade_date"),
        task=f"int(({fact_offset}) DIV {facts_per_task})",
    )
    return rows.drop("earlier_facts", "date_facts").repartitionById(
        max(math.ceil(total_facts / facts_per_task), 1), "task"
    )
