"""Analytical queries over selected count windows, evaluated for a whole table of requests at once."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame

from barcube.functions.columns import derive, explode_structs, struct_of, summarize
from barcube.functions.text import literal
from barcube.operators.bars import build_ticker_series, with_clean_tickers
from barcube.operators.count_windows import (
    closing_bar_no_sql,
    explode_window_join_keys,
    assign_windows,
)
from barcube.operators.facts import star_join
from barcube.operators.joins import with_join_hint, lookup, bitmap_filter_join
from barcube.settings import WindowGeometry
from barcube.sources.scratch import materialize

# Maps each scope to the expression for the window number to read and the key columns of its results.
_SCOPES = {
    "window": ("requested_no", ("request_id", "requested_no")),
    "previous": ("requested_no - 1", ("request_id", "requested_no")),
    "set": ("requested_no", ("request_id",)),
}


@dataclass(frozen=True)
class CatalogQuery:
    """A named Spark SQL query over `{facts}`, the star-joined facts of the requested windows.

    Scope 'window' selects the facts of each requested window, 'previous' those of the preceding
    window, and 'set' those of all the request's windows combined. The query must return
    `request_id`, `requested_no` (unless its scope is 'set') and at least one numeric measure, and may
    return a string `label`. It can reference `parameters` as `:name`, and the request's `min_volume`.
    """

    name: str
    sql: str
    scope: str = "window"
    parameters: Mapping[str, Any] = field(default_factory=dict)
    enabled: bool = True
    description: str = ""

    def __post_init__(self) -> None:
        if self.scope not in _SCOPES:
            raise ValueError(f"{self.name}: scope must be one of {list(_SCOPES)}")


def read_catalog(text: str) -> list[CatalogQuery]:
    """Parse a TOML catalog of `[[query]]` tables, using `[thresholds]` as shared default parameters."""
    catalog = tomllib.loads(text)
    shared_params = catalog.get("thresholds", {})
    return [
        CatalogQuery(
            **{**query, "parameters": {**shared_params, **query.get("parameters", {})}}
        )
        for query in catalog.get("query", [])
    ]


def requested_windows(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by `request_id` and explode each into one row per distinct positive `window_no`."""
    deduplicated = with_clean_tickers(requests.dropDuplicates(["request_id"]))
    explode_expr = "explode(array_distinct(window_nos)) AS window_no"
    return deduplicated.selectExpr(
        "request_id", "ticker", "min_volume", explode_expr
    ).filter("window_no > 0")


def aggregate_scoped_totals(
    bars: DataFrame, requests: DataFrame, geometry: WindowGeometry = WindowGeometry()
) -> DataFrame:
    """Aggregate the facts in each request's windows whose volume is at least its `min_volume`."""
    windowed_bars = assign_windows(build_ticker_series(bars).rows(), geometry)
    request_keys = with_join_hint(
        explode_window_join_keys(requested_windows(requests), geometry)
    )
    matched_bars = request_keys.join(windowed_bars, ["ticker", "first_window"]).filter(
        "window_no <= last_window"
    )
    totals = summarize(
        derive(matched_bars, counts="min_volume IS NULL OR volume >= min_volume"),
        ["request_id"],
        windows_found=f"count_if(bar_no = {closing_bar_no_sql('window_no', geometry)})",
        fact_rows="count_if(counts)",
        volume_sum="sum(volume) FILTER (WHERE counts)",
        high_price="max(high_price) FILTER (WHERE counts)",
        low_price="min(low_price) FILTER (WHERE counts)",
    )
    return (
        requests.select("request_id")
        .distinct()
        .join(totals, "request_id", "left")
        .selectExpr(
            "request_id",
            "int(coalesce(windows_found, 0)) AS windows_found",
            "coalesce(fact_rows, 0) AS fact_rows",
            "coalesce(volume_sum, 0) AS volume_sum",
            "high_price",
            "low_price",
        )
    )


def run_catalog(
    catalog: Sequence[CatalogQuery],
    requests: DataFrame,
    facts: DataFrame,
    windows: DataFrame,
    stocks: DataFrame,
    times: DataFrame,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run every enabled query for every request, returning one row per result, label and measure.

    `parameters` override the queries' own parameters. The fact table is scanned once for all queries,
    and only the facts of requested windows are shuffled.
    A result that depends on a window with pruned facts is replaced by a single measure, the
    `missing_facts` count.
    """
    queries = [query for query in catalog if query.enabled]
    if not queries:
        raise ValueError("the catalog has no enabled query")

    requested = requested_windows(requests).withColumnRenamed(
        "window_no", "requested_no"
    )
    window_keys = windows.selectExpr("ticker", "window_no", "window_key").hint("merge")
    closed_windows = window_keys.withColumnRenamed("window_no", "requested_no")
    window_no_exprs = ", ".join(
        dict.fromkeys(_SCOPES[query.scope][0] for query in queries)
    )
    requested = derive(
        lookup(requested, closed_windows, ["ticker", "requested_no"], "semi"),
        window_no=f"explode(array({window_no_exprs}))",
    )
    requested = with_join_hint(
        lookup(requested, window_keys, ["ticker", "window_no"], "inner").drop("ticker")
    )
    requested_facts = materialize(
        star_join(
            bitmap_filter_join(facts, requested, "window_key", "semi"), stocks, times
        )
    )
    pruned = with_join_hint(
        missing_facts(requested_facts, windows.join(requested, "window_key", "semi"))
    )

    results = []
    for query in queries:
        window_no_expr, key_columns = _SCOPES[query.scope]
        scoped_windows = requested.filter(f"window_no = {window_no_expr}")
        incomplete = summarize(
            scoped_windows.join(pruned, "window_key"),
            key_columns,
            missing_facts="sum(missing_facts)",
        )
        complete_facts = scoped_windows.join(
            incomplete, list(key_columns), "anti"
        ).join(requested_facts, "window_key")
        query_params = {**query.parameters, **(parameters or {})}
        result = facts.sparkSession.sql(
            query.sql, args=query_params, facts=complete_facts
        )
        results += [
            _unpivot_measures(query, df, key_columns) for df in (result, incomplete)
        ]
    return reduce(DataFrame.union, results)


def missing_facts(facts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the `window_key` and `missing_facts` count of each window with facts pruned by retention."""
    fact_counts = summarize(facts, ["window_key"], stored="count(*)")
    joined = windows.select("window_key", "bar_count").join(
        fact_counts.hint("merge"), "window_key", "left"
    )
    missing_counts = joined.selectExpr(
        "window_key", "bar_count - coalesce(stored, 0) AS missing_facts"
    )
    return missing_counts.filter("missing_facts > 0")


def _unpivot_measures(
    query: CatalogQuery, result: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    measures = [name for name in result.columns if name not in {*key_columns, "label"}]
    if not measures or not set(key_columns) <= set(result.columns):
        raise ValueError(
            f"{query.name} must return {', '.join(key_columns)} and at least one measure"
        )
    measure_structs = [
        struct_of(measure=literal(name), value=f"double(`{name}`)") for name in measures
    ]
    return result.selectExpr(
        f"{literal(query.name)} AS query_name",
        f"'{query.scope}' AS scope",
        "request_id",
        f"bigint({'requested_no' if 'requested_no' in key_columns else 'NULL'}) AS window_no",
        f"string({'label' if 'label' in result.columns else 'NULL'}) AS label",
        explode_structs(measure_structs),
    )
