"""Drill through from a company, a window or a stock's windows to the underlying stored facts.

Requests are resolved to stock keys or window keys through the dimensions. The keys are pushed down to the Parquet
reader, which skips nearly all row groups because facts are stored sorted by both keys, with Bloom filters.
Key sets too large to push down are applied as a filter during the scan, so only matching facts are shuffled.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import summarize
from barcube.functions.text import literal, trim_to_null, normalize_symbol
from barcube.operators.joins import with_join_hint, lookup, prefilter_by_keys
from barcube.operators.stocks import with_defaults
from barcube.operators.window_queries import requested_windows
from barcube.session import run_concurrently


def find_facts(
    facts: DataFrame,
    stocks: DataFrame,
    windows: DataFrame,
    *,
    company: str | None = None,
    ticker: str | None = None,
    window_ids: Collection[int] | None = None,
    window_nos: Collection[int] | None = None,
) -> DataFrame:
    """Return the facts that match all given filters, with their `ticker` and `company_name`.

    `window_ids` are unique across tickers. `window_nos` are numbered per ticker, so they require a company or a ticker.
    """
    company_names = _select_company_names(stocks)
    if company is not None:
        company_names = company_names.filter(
            f"company_name = {trim_to_null(literal(company))}"
        )
    if ticker is not None:
        company_names = company_names.filter(
            f"ticker = {normalize_symbol(literal(ticker))}"
        )
    if company is not None or ticker is not None:
        company_names = with_join_hint(company_names)
        facts = prefilter_by_keys(facts, company_names, "stock_key")
        windows = prefilter_by_keys(windows, company_names, "ticker")
    elif window_nos is not None:
        raise ValueError(
            "window numbers count within a ticker, so name a ticker or a company"
        )

    if window_ids is not None:
        facts = facts.filter(F.col("window_key").isin(*window_ids))
    if window_nos is not None:
        matched_windows = windows.filter(F.col("window_no").isin(*window_nos)).join(
            company_names, "ticker", "semi"
        )
        facts = _prefilter_and_join(
            facts, matched_windows.select("window_key"), "window_key"
        )
    return lookup(facts, company_names, ["stock_key"], "inner")


def drill_through(
    facts: DataFrame,
    stocks: DataFrame,
    windows: DataFrame,
    company_requests: DataFrame,
    window_id_requests: DataFrame,
    window_no_requests: DataFrame,
) -> DataFrame:
    """Return the facts matching three request tables, once per `lookup` type, with their `request_count`.

    Dashboard requests match their company's facts ('company'), and requests by ID match their windows' facts ('window').
    Requests by number match facts in their ticker's windows with a volume of at least `min_volume` ('stock_window').
    Requests are counted per key before the join to the facts, so a frequently requested window is read and returned once.
    """
    company_names = _select_company_names(stocks)
    request_count_expr = "count(DISTINCT request_id)"

    def find_by_company() -> DataFrame:
        request_counts = summarize(
            company_requests,
            [f"{trim_to_null('company_name')} AS company_name"],
            request_count=request_count_expr,
        )
        return _prefilter_and_join(
            facts,
            company_names.join(request_counts, "company_name").select(
                "stock_key", "request_count"
            ),
            "stock_key",
        )

    def find_by_window_id() -> DataFrame:
        requested_keys = window_id_requests.selectExpr(
            "request_id", "explode(window_ids) AS window_key"
        )
        return _prefilter_and_join(
            facts,
            summarize(requested_keys, ["window_key"], request_count=request_count_expr),
            "window_key",
        )

    def find_by_window_no() -> DataFrame:
        join_keys = ["ticker", "window_no"]
        request_counts = with_join_hint(
            summarize(
                requested_windows(window_no_requests),
                [*join_keys, "min_volume"],
                requests="count(*)",
            )
        )
        requested_keys = (
            prefilter_by_keys(windows, request_counts, "ticker")
            .join(request_counts, join_keys)
            .select("window_key", "min_volume", "requests")
        )
        matched_facts = _prefilter_and_join(facts, requested_keys, "window_key").filter(
            "min_volume IS NULL OR volume >= min_volume"
        )
        group_keys = ["window_key", "bar_key"]
        agg_exprs = {
            name: f"first({name})" for name in facts.columns if name not in group_keys
        }
        return summarize(
            matched_facts, group_keys, **agg_exprs, request_count="sum(requests)"
        )

    lookup_fns = {
        "company": find_by_company,
        "window": find_by_window_id,
        "stock_window": find_by_window_no,
    }
    results = zip(
        lookup_fns, run_concurrently(facts.sparkSession, *lookup_fns.values())
    )
    all_matches = reduce(
        DataFrame.unionByName,
        (df.withColumn("lookup", F.lit(lookup_type)) for lookup_type, df in results),
    )
    return lookup(all_matches, company_names, ["stock_key"], "inner")


def _select_company_names(stocks: DataFrame) -> DataFrame:
    return with_defaults(stocks, ["company_name"]).select(
        "stock_key", "ticker", "company_name"
    )


def _prefilter_and_join(
    facts: DataFrame, requested_keys: DataFrame, join_key: str
) -> DataFrame:
    requested_keys = with_join_hint(requested_keys)
    return prefilter_by_keys(facts, requested_keys, join_key).join(
        requested_keys, join_key
    )
