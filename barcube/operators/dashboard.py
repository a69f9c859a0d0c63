"""Evaluate a table of dashboard requests in one batch.

A request specifies a cuboid and a metric, and selects one value or all values for each of the cuboid's
dimensions. A stock matches at most eight selections, as each dimension is either its own value or a wildcard.
Enumerating those selections lets stocks be matched to requests with an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barcube.functions.clock import minute_number, minute_start
from barcube.functions.columns import derive, explode_structs, struct_of, summarize
from barcube.functions.exact import TICKS_PER_UNIT
from barcube.functions.text import trim_to_null
from barcube.operators.calendar import MINUTE_NUMBER
from barcube.operators.count_windows import WINDOW_COUNT_PER_BAR
from barcube.operators.facts import star_join
from barcube.operators.lattice import CUBOIDS, DIMENSIONS, METRICS
from barcube.operators.series import Series
from barcube.operators.stocks import with_attributes, with_defaults

DEFAULT_CUBOID = "apex"
DEFAULT_METRIC = "volume_avg"

SERIES_TOTALS = {
    name: f"sum({name})" for name in ("row_count", "volume_sum", "sma_ticks")
}
_METRIC_VALUE = f"""CASE metric
    WHEN 'volume_sum' THEN double(volume_sum)
    WHEN 'volume_avg' THEN volume_sum / row_count
    WHEN 'sma_sum' THEN sma_ticks / {TICKS_PER_UNIT}
    WHEN 'sma_avg' THEN sma_ticks / ({TICKS_PER_UNIT} * row_count) END"""


def build_single_request(
    spark: SparkSession,
    cuboid: str = DEFAULT_CUBOID,
    metric: str = DEFAULT_METRIC,
    company_name: str | None = None,
    sector: str | None = None,
    industry: str | None = None,
) -> DataFrame:
    """Build a one-row request table. Unlike in saved requests, an unknown cuboid or metric raises `ValueError`."""
    if cuboid not in CUBOIDS or metric not in METRICS:
        raise ValueError(
            f"choose a cuboid of {list(CUBOIDS)} and a metric of {list(METRICS)}"
        )
    params = dict(
        zip(
            ("cuboid", "metric", *DIMENSIONS),
            (cuboid, metric, company_name, sector, industry),
        )
    )
    columns = ", ".join(f"string(:{name}) AS {name}" for name in params)
    return spark.sql(f"SELECT 1L AS request_id, {columns}", args=params)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Replace unknown cuboids and metrics with the defaults, and build each request's `selection`.

    The selection has one filter value per dimension, where null means all. Dimensions outside the cuboid are null.
    """
    defaulted = derive(
        requests,
        cuboid=f"IF(cuboid IN {tuple(CUBOIDS)}, cuboid, '{DEFAULT_CUBOID}')",
        metric=f"IF(metric IN {METRICS}, metric, '{DEFAULT_METRIC}')",
    )
    selection_exprs = [
        f"IF({_has_dimension(name)}, {trim_to_null(name)}, NULL)" for name in DIMENSIONS
    ]
    return defaulted.selectExpr(
        "request_id",
        "cuboid",
        "metric",
        f"array({', '.join(selection_exprs)}) AS selection",
    )


def aggregate_request_totals(
    assigned_bars: DataFrame, tickers: DataFrame, stocks: DataFrame, requests: DataFrame
) -> DataFrame:
    """Aggregate additive fact totals per request and minute directly from assigned bars.

    `tickers` must include every ticker in those bars and have no duplicates.
    """
    ticker_attributes = with_attributes(tickers, stocks, *DIMENSIONS)
    return _aggregate_by_request(
        aggregate_minute_totals(assigned_bars), ticker_attributes, "ticker", requests
    )


def aggregate_minute_totals(
    assigned_bars: DataFrame, ticks_type: str = "DOUBLE"
) -> DataFrame:
    """Aggregate `SERIES_TOTALS` per ticker and `minute_no`, weighting each assigned bar by its number of facts."""
    return summarize(
        assigned_bars,
        ["ticker", f"{minute_number('ts')} AS minute_no"],
        row_count=f"sum{WINDOW_COUNT_PER_BAR}",
        volume_sum=f"sum(volume * {WINDOW_COUNT_PER_BAR})",
        sma_ticks=f"sum(CAST(sma_20_ticks AS {ticks_type}) * {WINDOW_COUNT_PER_BAR})",
    )


def compute_selection_deltas(
    signed_attributes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the selections that each ticker is added to (`sign` 1) or removed from (`sign` -1).

    `signed_attributes` holds each ticker's current `DIMENSIONS` with sign 1, and any previous ones with sign -1.
    """
    matches = _match_selections(signed_attributes, _with_selection_ids(requests))
    return summarize(matches, ["ticker", "selection_id"], sign="sum(sign)").filter(
        "sign <> 0"
    )


def compute_request_deltas(
    minute_totals: DataFrame, selection_deltas: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute signed changes to request totals from `aggregate_minute_totals` and `compute_selection_deltas`."""
    signed_exprs = {name: f"IF(sign > 0, {name}, -{name})" for name in SERIES_TOTALS}
    return _aggregate_selections_for_requests(
        derive(minute_totals.join(selection_deltas, "ticker"), **signed_exprs),
        _with_selection_ids(requests),
    )


def aggregate_stored_request_totals(
    facts: DataFrame, stocks: DataFrame, time_dim: DataFrame, requests: DataFrame
) -> DataFrame:
    """Aggregate additive totals per request and minute from the stored facts and the stock and time dimensions."""
    totals = summarize(
        facts,
        ["stock_key", "time_key"],
        row_count="count(*)",
        volume_sum="sum(volume)",
        sma_ticks=f"double(sum(sma_20) * {TICKS_PER_UNIT})",
    )
    minute_lookup = time_dim.selectExpr("time_key", f"{MINUTE_NUMBER} AS minute_no")
    minute_totals = star_join(totals, stocks.select("stock_key"), minute_lookup)
    return _aggregate_by_request(
        minute_totals, with_defaults(stocks, DIMENSIONS), "stock_key", requests
    )


def compute_metric_values(totals: DataFrame) -> DataFrame:
    """Compute each request's metric per minute from its totals."""
    return derive(totals, metric_value=_METRIC_VALUE)


def build_metric_series(totals: DataFrame) -> DataFrame:
    """Apply `compute_metric_values` and add the chart's `tick_no`. A request has at most one row per minute."""
    tick_no = "bigint(row_number() OVER (PARTITION BY request_id ORDER BY minute_ts)) AS tick_no"
    metric_values = compute_metric_values(totals)
    return metric_values.selectExpr(
        "request_id", "minute_ts", "metric", tick_no, "metric_value"
    )


def slice_lattice(lattice: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the matching groups of each request's cuboid, with the value of the requested metric."""
    metric_cases = " ".join(
        f"WHEN '{name}' THEN CAST({name} AS DECIMAL(38,4))" for name in METRICS
    )
    candidate_groups = derive(lattice, selection=_matching_selections_sql(DIMENSIONS))
    return candidate_groups.join(
        normalize_requests(requests), ["cuboid", "selection"]
    ).selectExpr(
        "request_id",
        "cuboid",
        *DIMENSIONS,
        "metric",
        "row_count",
        f"CASE metric {metric_cases} END AS metric_value",
    )


def filter_options(stocks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the available values for each dimension of a request, given its filters on the other dimensions."""
    other_filters = [
        f"IF(dimension = '{name}', NULL, selection[{i}])"
        for i, name in enumerate(DIMENSIONS)
    ]
    cuboid_dimensions = [
        f"IF({_has_dimension(name)}, '{name}', NULL)" for name in DIMENSIONS
    ]
    request_dimensions = derive(
        normalize_requests(requests),
        dimension=f"explode(array({', '.join(cuboid_dimensions)}))",
    )
    request_dimensions = request_dimensions.selectExpr(
        "request_id", "dimension", f"array({', '.join(other_filters)}) AS selection"
    )

    option_structs = [
        struct_of(dimension=f"'{name}'", option_value=name) for name in DIMENSIONS
    ]
    option_values = stocks.filter("is_current").selectExpr(
        *DIMENSIONS, explode_structs(option_structs)
    )
    other_attributes = [
        f"IF(dimension = '{name}', NULL, {name})" for name in DIMENSIONS
    ]
    candidate_options = derive(
        option_values.filter("option_value <> ''"),
        selection=_matching_selections_sql(other_attributes),
    )

    columns = ["request_id", "dimension", "option_value"]
    options = (
        candidate_options.join(request_dimensions, ["dimension", "selection"])
        .selectExpr(*columns)
        .distinct()
    )
    numbered_options = Series.of(
        options, ["request_id", "dimension"], ["option_value"]
    ).rows()
    return numbered_options.selectExpr(*columns, "row_no AS option_no")


def _has_dimension(dimension: str) -> str:
    return f"cuboid IN {tuple(name for name, cuboid_dimensions in CUBOIDS.items() if dimension in cuboid_dimensions)}"


def _matching_selections_sql(dimension_exprs: Sequence[str]) -> str:
    """Return SQL that explodes a row into the distinct selections matching its dimension values."""
    selections = [
        ", ".join(
            expr if name in cuboid_dimensions else "string(NULL)"
            for name, expr in zip(DIMENSIONS, dimension_exprs)
        )
        for cuboid_dimensions in CUBOIDS.values()
    ]
    return f"explode(array_distinct(array({', '.join(f'array({s})' for s in selections)})))"


def _aggregate_by_request(
    minute_totals: DataFrame, attributes: DataFrame, join_key: str, requests: DataFrame
) -> DataFrame:
    request_selections = _with_selection_ids(requests)
    return _aggregate_selections_for_requests(
        minute_totals.join(
            _match_selections(attributes, request_selections).select(
                join_key, "selection_id"
            ),
            join_key,
        ),
        request_selections,
    )


def _with_selection_ids(requests: DataFrame) -> DataFrame:
    return derive(
        normalize_requests(requests),
        selection_id="min(request_id) OVER (PARTITION BY selection)",
    )


def _match_selections(
    attributes: DataFrame, request_selections: DataFrame
) -> DataFrame:
    """Return each row of `attributes` once per `selection_id` that its `DIMENSIONS` match."""
    selections = request_selections.filter("request_id = selection_id").select(
        "selection", "selection_id"
    )
    return derive(attributes, selection=_matching_selections_sql(DIMENSIONS)).join(
        selections, "selection"
    )


def _aggregate_selections_for_requests(
    matched_totals: DataFrame, request_selections: DataFrame
) -> DataFrame:
    """Aggregate once per distinct selection, then join the totals to every request that shares it."""
    totals = summarize(matched_totals, ["selection_id", "minute_no"], **SERIES_TOTALS)
    return totals.join(request_selections, "selection_id").selectExpr(
        "request_id",
        f"{minute_start('minute_no')} AS minute_ts",
        "metric",
        *SERIES_TOTALS,
    )
