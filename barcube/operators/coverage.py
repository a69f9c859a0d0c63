"""Compute window coverage per minute without exploding windows into minutes.

A sparse ticker's window can span weeks, so each interval is split into a few aligned (dyadic) blocks of
1, 2, 4, ... minutes, as in a segment tree. Intervals are aggregated per block, and each minute then
aggregates the one block at each level that contains it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions.clock import minute_number
from barcube.functions.columns import derive, summarize
from barcube.operators.calendar import MINUTE_NUMBER
from barcube.sources.scratch import materialize_with_metrics

COVERAGE_COLUMNS = ("window_count", "ticker_count", "first_window_id", "last_window_id")


def with_covering_windows(time_dim: DataFrame, windows: DataFrame) -> DataFrame:
    """Add `COVERAGE_COLUMNS` to the time dimension for the windows that cover each minute, bounds inclusive."""
    intervals = summarize(
        windows,
        [
            "ticker",
            f"{minute_number('window_start_ts')} AS start",
            f"{minute_number('window_end_ts')} + 1 AS end",
        ],
        window_count="count(*)",
        first_window_id="min(window_id)",
        last_window_id="max(window_id)",
    ).filter("start < end")
    # To avoid double counting, count a ticker only where its earlier intervals don't overlap the current one.
    preceding_spec = "PARTITION BY ticker ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    intervals = derive(
        intervals, new_from=f"greatest(start, max(end) OVER ({preceding_spec}))"
    )
    count_structs = """array(struct(start, window_count, 0L AS ticker_count),
                    struct(new_from AS start, 0L AS window_count, 1L AS ticker_count))"""
    intervals = intervals.selectExpr(
        f"inline({count_structs})", "end", "first_window_id", "last_window_id"
    ).filter("start < end")

    agg_exprs = {
        "window_count": "coalesce(sum(window_count), 0)",
        "ticker_count": "coalesce(sum(ticker_count), 0)",
        "first_window_id": "min(first_window_id)",
        "last_window_id": "max(last_window_id)",
    }
    blocks = summarize(
        _split_into_dyadic_blocks(summarize(intervals, ["start", "end"], **agg_exprs)),
        ["level", "block"],
        **agg_exprs,
    )
    blocks, metrics = materialize_with_metrics(
        blocks, top_level="coalesce(max(level), 0)"
    )

    time_dim = time_dim.drop(*COVERAGE_COLUMNS)
    minute_levels = derive(
        time_dim, level=f"explode(sequence(0, {metrics['top_level']}))"
    )
    minute_blocks = derive(minute_levels, block=f"shiftright({MINUTE_NUMBER}, level)")
    return summarize(
        minute_blocks.join(blocks, ["level", "block"], "left"),
        time_dim.columns,
        **agg_exprs,
    )


def _split_into_dyadic_blocks(intervals: DataFrame) -> DataFrame:
    """At each level, emit an interval's first and last fully covered blocks, unless their sibling is also covered."""
    interval_levels = derive(
        intervals, level="explode(sequence(0, length(bin(end - start)) - 1))"
    )
    block_ranges = derive(
        interval_levels,
        first="shiftright(start - 1, level) + 1",
        last="shiftright(end, level) - 1",
    )
    boundary_blocks = (
        "explode(array(IF(first % 2 = 1, first, NULL), IF(last % 2 = 0, last, NULL)))"
    )
    return derive(block_ranges.filter("first <= last"), block=boundary_blocks).filter(
        "block IS NOT NULL"
    )
