"""Suggest a ticker's sector from the correlation of its returns with each sector's returns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.functions.text import literal
from barcube.operators.joins import with_join_hint, lookup
from barcube.operators.market import compute_minute_returns
from barcube.operators.stocks import UNKNOWN, with_attributes
from barcube.sources.scratch import materialize


def suggest_sectors(
    bars: DataFrame, stocks: DataFrame, min_returns: int = 100
) -> DataFrame:
    """Suggest the best-correlated sector for each ticker with at least `min_returns` minute returns.

    Returns are scaled by the ticker's volatility and regressed on the market return. The residuals
    are correlated with each sector's pooled residuals, excluding the ticker itself to avoid label
    leakage. Falls back to the most common sector when no comparison is possible.
    """
    returns_df = materialize(
        with_attributes(_compute_scaled_returns(bars), stocks, "sector")
    )
    residuals_df = _with_market_residual(returns_df.filter("move IS NOT NULL"))
    pools_df = summarize(
        residuals_df.filter(f"sector <> '{UNKNOWN}'"),
        ["minute_no", "sector AS candidate"],
        total="sum(residual)",
        members="count(*)",
    )
    pools_df = summarize(
        pools_df, ["minute_no"], pools="collect_list(struct(candidate, total, members))"
    )
    eligible_df = residuals_df.filter(f"minute_count >= {min_returns}")
    candidates_df = derive(
        lookup(eligible_df, with_join_hint(pools_df), ["minute_no"]).selectExpr(
            "ticker", "sector", "residual", "inline(pools)"
        ),
        pooled="try_divide(total - IF(sector = candidate, residual, 0), "
        "sqrt(members - int(sector = candidate)))",
    )
    # Score the ticker's co-movement with the pooled residuals, in standard errors above zero.
    scores_df = summarize(
        candidates_df,
        ["ticker", "candidate"],
        evidence="try_divide(sum(residual * pooled), sqrt(sum(pooled * pooled)))",
    )
    best_df = summarize(
        scores_df.filter("evidence IS NOT NULL"),
        ["ticker"],
        best="max(struct(evidence, candidate))",
    )
    tickers_df = eligible_df.select("ticker", "minute_count", "sector").distinct()
    suggestion_sql = f"coalesce(best.candidate, {_majority_peer_sector_sql(returns_df)}) AS suggested_sector"
    return tickers_df.join(best_df, "ticker", "left").selectExpr(
        "ticker", "minute_count", "sector", suggestion_sql
    )


def _compute_scaled_returns(bars: DataFrame) -> DataFrame:
    """Compute `move` for each traded minute: its return, if any, divided by the ticker's volatility."""
    ticker_window = "OVER (PARTITION BY ticker)"
    volatility_sql = f"sqrt(avg(minute_return * minute_return) {ticker_window})"
    return compute_minute_returns(bars).selectExpr(
        "ticker",
        "minute_no",
        f"count(minute_return) {ticker_window} AS minute_count",
        f"IF(minute_return = 0, 0, try_divide(minute_return, {volatility_sql})) AS move",
    )


def _with_market_residual(returns_df: DataFrame) -> DataFrame:
    """Add the `residual` from regressing each ticker's `move` on the per-minute market mean."""
    market_df = summarize(returns_df, ["minute_no"], market="avg(move)")
    joined_df = lookup(returns_df, with_join_hint(market_df), ["minute_no"])
    betas_df = summarize(
        joined_df,
        ["ticker"],
        beta="try_divide(sum(move * market), sum(market * market))",
    )
    return derive(
        joined_df.join(with_join_hint(betas_df), "ticker"),
        residual="move - coalesce(beta, 0) * market",
    )


def _majority_peer_sector_sql(traded_df: DataFrame) -> str:
    """Build SQL for the most common sector among the other traded tickers, given a ticker's own `sector`."""
    counts_df = summarize(
        traded_df.filter(f"sector <> '{UNKNOWN}'"),
        ["sector"],
        lack="-count(DISTINCT ticker)",
    )
    # The top two sectors are enough, since excluding one ticker can only promote the second.
    candidate_exprs = [
        f"struct({negated_count} + int(sector = {literal(sector)}) AS lack, {literal(sector)} AS name)"
        for sector, negated_count in counts_df.orderBy("lack", "sector").take(2)
    ]
    if not candidate_exprs:
        return "NULL"
    return f"array_min(filter(array({', '.join(candidate_exprs)}), choice -> choice.lack < 0)).name"
