"""Stock dimension: master data cleaning, SCD Type 1 and Type 2 upserts, and lookups."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame

from barcube.functions.clock import trade_date
from barcube.functions.columns import derive, summarize
from barcube.functions.text import trim_to_null
from barcube.operators.bars import filter_usable_bars, with_clean_tickers
from barcube.operators.joins import with_join_hint, lookup
from barcube.operators.numbering import number_rows
from barcube.schemas import STOCK_ATTRIBUTES, STOCK_COLUMNS

UNKNOWN = "UNKNOWN"

# SQL expressions for the default value of each blank or missing attribute.
ATTRIBUTE_DEFAULTS = {
    "company_name": "ticker",
    "sector": f"'{UNKNOWN}'",
    "industry": f"'{UNKNOWN}'",
    "exchange": f"'{UNKNOWN}'",
    "currency": "'USD'",
    "market_cap_tier": f"'{UNKNOWN}'",
    "index_membership": "''",
}

_ATTRIBUTES_STRUCT = f"struct({', '.join(STOCK_ATTRIBUTES)})"


def clean_master(master: DataFrame) -> DataFrame:
    """Trim every field, uppercase the ticker, drop rows without a ticker, and fill blanks with defaults."""
    valid_master = with_clean_tickers(master).filter("ticker IS NOT NULL")
    fill_exprs = {
        name: f"coalesce({trim_to_null(name)}, {sql})"
        for name, sql in ATTRIBUTE_DEFAULTS.items()
    }
    return derive(valid_master, **fill_exprs)


def get_latest_per_ticker(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return the latest attributes for each ticker according to `order_by`.

    `first_place` and `last_place` hold the ticker's minimum and maximum sort key.
    """
    sort_key = f"array({', '.join(order_by)})"
    return summarize(
        df,
        ["ticker"],
        latest=f"max_by({_ATTRIBUTES_STRUCT}, {sort_key})",
        first_place=f"min({sort_key})",
        last_place=f"max({sort_key})",
    ).selectExpr("ticker", "latest.*", "first_place", "last_place")


def latest_master(master: DataFrame) -> DataFrame:
    """Clean a raw master and deduplicate it by ticker, keeping the record with the highest `row_id`."""
    return get_latest_per_ticker(clean_master(master), ["row_id"])


def current_stocks(
    dim_stock: DataFrame, columns: Sequence[str] = ("stock_key",)
) -> DataFrame:
    """Return `columns` from each ticker's current row, breaking ties by the highest `stock_key`."""
    latest_expr = f"max_by(struct({', '.join(columns)}), stock_key)"
    current = summarize(dim_stock.filter("is_current"), ["ticker"], stock=latest_expr)
    return current.selectExpr("ticker", "stock.*")


def with_attributes(df: DataFrame, dim_stock: DataFrame, *attributes: str) -> DataFrame:
    """Add each ticker's current stock attributes, using defaults for unmatched tickers.

    Expects input already aggregated to a few rows per ticker and minute. Otherwise, use
    `with_attributes_skew_safe`.
    """
    joined = df.join(current_stocks(dim_stock, attributes), "ticker", "left")
    return with_defaults(joined, attributes)


def with_attributes_skew_safe(
    df: DataFrame, dim_stock: DataFrame, *attributes: str
) -> DataFrame:
    """Add the same attributes as `with_attributes` to input that may be heavily skewed by ticker."""
    return with_defaults(
        lookup(df, current_stocks(dim_stock, attributes), ["ticker"]), attributes
    )


def with_defaults(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    fill_exprs = {
        name: f"coalesce({name}, {ATTRIBUTE_DEFAULTS[name]})" for name in attributes
    }
    return derive(df, **fill_exprs)


def refresh_stocks(
    dim_stock: DataFrame,
    run_date: date,
    presets: DataFrame | None = None,
    master: DataFrame | None = None,
    closings: DataFrame | None = None,
) -> DataFrame:
    """Return the dimension after inserting presets, upserting the master and adding stubs, in that order.

    `presets` and `master` come from `get_latest_per_ticker`. `closings` holds `closed_at`, the close
    time of each ticker's first window. The master overwrites current rows (SCD Type 1); the other
    sources only insert tickers that have no current row. `action` is 'kept', 'updated', 'inserted' or
    'stubbed'.
    """
    candidates = []
    if presets is not None:
        candidates.append(
            _build_insert_candidates(
                derive(presets, first_place="last_place"), step=1, trust=2
            )
        )
    if master is not None:
        candidates.append(_build_insert_candidates(master, step=2, trust=3))
    if closings is not None:
        stubs = derive(closings, **ATTRIBUTE_DEFAULTS, first_place="array(0L)")
        candidates.append(
            _build_insert_candidates(stubs, step=3, trust=1, moment="closed_at")
        )
    existing = (
        derive(dim_stock, action="'kept'")
        if master is None
        else _overwrite_attributes(dim_stock, master)
    )
    existing = existing.selectExpr(*STOCK_COLUMNS, "action")
    if not candidates:
        return existing

    unmatched = filter_unknown_tickers(reduce(DataFrame.union, candidates), dim_stock)
    deduplicated = summarize(
        unmatched, ["ticker"], best="max_by(attributes, trust)", turn="min(turn)"
    )
    new_stocks = deduplicated.selectExpr(
        "ticker", "best.*", "turn", "IF(turn.step = 3, 'stubbed', 'inserted') AS action"
    )
    return existing.union(
        _build_new_versions(new_stocks, ["turn", "ticker"], dim_stock, run_date)
    )


def filter_unknown_tickers(df: DataFrame, dim_stock: DataFrame) -> DataFrame:
    """Return the rows whose ticker has no current dimension row. Expects only a few rows per ticker."""
    return df.join(
        dim_stock.filter("is_current").select("ticker").distinct(), "ticker", "anti"
    )


def build_stub_stocks(
    unknown_tickers: DataFrame, dim_stock: DataFrame, run_date: date
) -> DataFrame:
    """Build stub rows for unknown tickers, assigning surrogate keys in order of their first window's `closed_at`."""
    stubs = derive(unknown_tickers, **ATTRIBUTE_DEFAULTS, action="'stubbed'")
    return _build_new_versions(
        stubs, ["closed_at", "ticker"], dim_stock, run_date
    ).drop("action")


def merge_scd2(dim_stock: DataFrame, master: DataFrame, run_date: date) -> DataFrame:
    """Return the dimension after an SCD Type 2 merge of `master`, which comes from `get_latest_per_ticker`.

    When a ticker's attributes change, its current rows are expired and a new version is inserted.
    `action` is 'kept', 'expired' or 'inserted'.
    """
    current = current_stocks(dim_stock, STOCK_ATTRIBUTES).selectExpr(
        "ticker", f"{_ATTRIBUTES_STRUCT} AS was"
    )
    changed = master.join(current, "ticker", "left").filter(
        f"NOT (was <=> {_ATTRIBUTES_STRUCT})"
    )
    inserted = _build_new_versions(
        derive(changed.drop("was"), action="'inserted'"),
        ["last_place"],
        dim_stock,
        run_date,
    )
    flagged = lookup(
        dim_stock, inserted.selectExpr("ticker", "true AS changes"), ["ticker"]
    )
    expire_condition = "changes AND is_current"
    existing = derive(
        flagged,
        eff_to=f"IF({expire_condition}, DATE'{run_date}', eff_to)",
        is_current=f"IF({expire_condition}, false, is_current)",
        action=f"IF({expire_condition}, 'expired', 'kept')",
    )
    return existing.selectExpr(*STOCK_COLUMNS, "action").union(inserted)


def build_version_history(master: DataFrame) -> DataFrame:
    """Build each ticker's SCD Type 2 history, without gaps or overlaps, from all dated master deliveries."""
    over_clause = "OVER (PARTITION BY ticker ORDER BY eff_from)"
    daily_snapshots = summarize(
        clean_master(master),
        ["ticker", "delivered_on AS eff_from"],
        stock=f"max_by({_ATTRIBUTES_STRUCT}, row_id)",
    )
    changes = derive(
        daily_snapshots, opens=f"NOT (stock <=> lag(stock) {over_clause})"
    ).filter("opens")
    versions = changes.selectExpr(
        "ticker",
        f"row_number() {over_clause} AS version_no",
        "stock.*",
        "eff_from",
        f"lead(eff_from) {over_clause} AS eff_to",
    )
    return derive(versions, is_current="eff_to IS NULL")


def with_stock_as_of(
    bars: DataFrame, dim_stock: DataFrame, *attributes: str
) -> DataFrame:
    """Return the usable bars with the `stock_key` and attributes in effect on their `trade_date`.

    The point-in-time lookup resolves one version per ticker and date, so overlapping versions never
    duplicate bars.
    """
    dated_bars = derive(filter_usable_bars(bars), trade_date=trade_date("ts"))
    ticker_dates = with_clean_tickers(bars).selectExpr(
        "ticker", f"{trade_date('ts')} AS trade_date"
    )
    effective_versions = lookup(
        dim_stock, ticker_dates.distinct(), ["ticker"], "inner"
    ).filter("eff_from <= trade_date AND (eff_to IS NULL OR eff_to > trade_date)")
    latest_expr = f"max_by(struct({', '.join(['stock_key', *attributes])}), stock_key)"
    resolved = summarize(
        effective_versions, ["ticker", "trade_date"], stock=latest_expr
    )
    resolved = with_join_hint(resolved.selectExpr("ticker", "trade_date", "stock.*"))
    return lookup(dated_bars, resolved, ["ticker", "trade_date"])


def _build_insert_candidates(
    stocks: DataFrame, step: int, trust: int, moment: str = "NULL"
) -> DataFrame:
    """Build the insert candidates for one source.

    For each ticker, the lowest `turn` determines the surrogate key order, and the candidate with the
    highest `trust` (source priority) supplies the attributes.
    """
    sort_key = f"struct({step} AS step, first_place, CAST({moment} AS TIMESTAMP_NTZ) AS moment)"
    return stocks.selectExpr(
        "ticker",
        f"{_ATTRIBUTES_STRUCT} AS attributes",
        f"{trust} AS trust",
        f"{sort_key} AS turn",
    )


def _overwrite_attributes(dim_stock: DataFrame, master: DataFrame) -> DataFrame:
    joined = lookup(
        dim_stock,
        master.selectExpr("ticker", f"{_ATTRIBUTES_STRUCT} AS listed"),
        ["ticker"],
    )
    update_condition = "is_current AND listed IS NOT NULL"
    return derive(
        joined,
        **{
            name: f"IF({update_condition}, listed.{name}, {name})"
            for name in STOCK_ATTRIBUTES
        },
        action=f"IF({update_condition}, 'updated', 'kept')",
    )


def _build_new_versions(
    stocks: DataFrame, order_by: Sequence[str], dim_stock: DataFrame, run_date: date
) -> DataFrame:
    """Build current rows with sequential surrogate keys starting after the highest existing key."""
    max_key = (
        summarize(dim_stock, [], highest="coalesce(max(stock_key), 0)").first().highest
    )
    keyed = number_rows(stocks, order_by, "stock_key", after=max_key).rows
    versions = derive(
        keyed, eff_from=f"DATE'{run_date}'", eff_to="date(NULL)", is_current="true"
    )
    return versions.selectExpr(*STOCK_COLUMNS, "action")
