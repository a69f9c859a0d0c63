"""Classify bars as due, waiting or too late using a per-ticker watermark."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.operators.joins import with_join_hint
from barcube.sources.scratch import materialize_with_metrics

_DUE, _WAITING, _TOO_LATE = range(3)
IS_DUE, IS_WAITING, IS_TOO_LATE = (
    f"fate = {status}" for status in (_DUE, _WAITING, _TOO_LATE)
)

_MAX_SEGMENT_ROWS = 50_000
_MAX_EVENT_TIME = "max(IF(earlier_total IS NULL, ts, NULL))"
_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class Watermark:
    """A `SeriesSplitter` for `build_ticker_series` that stores each bar's status in the `fate` column.

    A ticker's watermark is its maximum event time so far minus `wait_minutes`. A bar is too late if it is
    older than the watermark on arrival, and due once the watermark reaches it. The latest bar is always
    waiting. Tail rows carried over from earlier batches are always due.
    """

    wait_minutes: int
    column = "fate"

    def divide_short(self, df: DataFrame) -> DataFrame:
        window_spec = "PARTITION BY ticker ORDER BY seq"
        running_max = f"{_MAX_EVENT_TIME} OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
        return self._judged(
            derive(
                df,
                _so_far=running_max,
                _latest=f"{_MAX_EVENT_TIME} OVER ({window_spec} {_FULL_FRAME})",
            )
        )

    def divide_long(self, df: DataFrame, rows_per_task: int) -> DataFrame:
        """Classify each feed segment independently, carrying over the maximum event time of earlier segments."""
        keys = ["ticker", "_stretch"]
        segmented = _split_into_segments(df, min(rows_per_task, _MAX_SEGMENT_ROWS))
        window_spec = "PARTITION BY ticker ORDER BY _stretch"
        max_event_times = summarize(segmented, keys, latest=_MAX_EVENT_TIME).selectExpr(
            *keys,
            f"max(latest) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _so_far",
            f"max(latest) OVER ({window_spec} {_FULL_FRAME}) AS _latest",
        )
        segment_running_max = f"{_MAX_EVENT_TIME} OVER (PARTITION BY ticker, _stretch ORDER BY seq ROWS UNBOUNDED PRECEDING)"
        enriched = derive(
            segmented.join(with_join_hint(max_event_times), keys),
            _so_far=f"greatest(_so_far, {segment_running_max})",
        )
        return self._judged(enriched).drop("_stretch")

    def _judged(self, df: DataFrame) -> DataFrame:
        delay = f"INTERVAL {self.wait_minutes} MINUTES"
        status_expr = f"""CASE
            WHEN earlier_total IS NOT NULL THEN {_DUE}
            WHEN ts < _so_far - {delay} THEN {_TOO_LATE}
            WHEN ts <= _latest - {delay} AND ts < _latest THEN {_DUE}
            ELSE {_WAITING} END"""
        return derive(df, fate=status_expr).drop("_so_far", "_latest")


def _split_into_segments(bars: DataFrame, segment_size: int) -> DataFrame:
    """Add the segment id `_stretch` by bucketing `seq` into ascending ranges of about `segment_size` bars."""
    materialized, metrics = materialize_with_metrics(bars, bars="count(*)")
    num_segments = metrics["bars"] // segment_size + 1
    boundaries = materialized.approxQuantile(
        "seq", [i / num_segments for i in range(num_segments)], 0.1 / num_segments
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, *boundaries, math.inf}),
        inputCol="_arrival",
        outputCol="_stretch",
    )
    return bucketizer.transform(
        derive(materialized, _arrival="double(coalesce(seq, 0))")
    ).drop("_arrival")
