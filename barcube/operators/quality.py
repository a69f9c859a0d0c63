"""Data quality checks for feed rules, value domains, column widths and key integrity."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from barcube.functions.clock import minute_number, minute_start
from barcube.functions.columns import derive, explode_structs, struct_of, summarize
from barcube.functions.text import has_text, literal, trim_whitespace
from barcube.operators.bars import (
    ARRIVAL_ORDER,
    IS_COMPLETE,
    filter_usable_bars,
    with_clean_tickers,
)
from barcube.operators.series import SeriesProfile, Series
from barcube.schemas import STOCK_ATTRIBUTES
from barcube.sources.scratch import materialize, materialize_with_metrics

# Maps each feed validation rule to the SQL condition that violates it.
BAR_RULES = {
    "no_nulls": f"NOT {IS_COMPLETE}",
    "timestamp_asc": "ts < previous_ts",
    "high_gte_low": "high_price < low_price",
    "positive_volume": "volume <= 0",
}


@dataclass(frozen=True)
class Between:
    """An inclusive range of allowed numeric values."""

    low: float
    high: float


Domain = Collection[str] | Between

# The declared value domains of the warehouse columns.
DOMAINS: dict[str, Domain] = {
    "exchange": ("NASDAQ", "NYSE", "AMEX"),
    "market_cap_tier": ("LARGE", "MID", "SMALL", "MICRO"),
    "trading_session": ("PRE", "OPEN", "CLOSE", "AFTER"),
    "window_type": ("SLIDING", "TUMBLING", "SESSION"),
    "rsi_14": Between(0, 100),
}

# The declared widths of the stock dimension's text columns, in code points.
STOCK_WIDTHS = {
    "ticker": 10,
    "company_name": 100,
    "sector": 50,
    "industry": 80,
    "exchange": 10,
    "currency": 3,
    "market_cap_tier": 10,
    "index_membership": 20,
}

# The declared precision and scale of the measures that can overflow their decimal type.
MEASURE_DECIMAL_TYPES = {
    "bar_return": (8, 6),
    "dollar_volume": (18, 2),
    "bar_range": (12, 4),
    "vwap": (12, 4),
}


def rule_breaches(
    bars: DataFrame,
    arrival_order: tuple[str, ...] = ARRIVAL_ORDER,
    previous_arrivals: DataFrame | None = None,
    profile: SeriesProfile | None = None,
) -> DataFrame:
    """Return one row per bar and violated rule in `BAR_RULES`, with a clean ticker and `rule_name`.

    `previous_arrivals` holds the `ts` of each `ticker`'s last arrival before these bars. Pass a
    `profile` of the tickers to skip the profiling pass.
    """
    has_ticker_and_ts = f"({has_text('ticker')} AND ts IS NOT NULL)"
    keyed, unkeyed = (
        with_clean_tickers(bars.filter(c))
        for c in (has_ticker_and_ts, f"NOT {has_ticker_and_ts}")
    )
    if previous_arrivals is not None:
        # These rows have null arrival-order columns, so they sort first.
        keyed = keyed.unionByName(previous_arrivals, allowMissingColumns=True)
    series = Series.of(keyed, ["ticker"], arrival_order, lookback=1, profile=profile)
    with_previous_ts = (
        series.derive(previous_ts=series.lag("ts"))
        .rows()
        .filter(f"{arrival_order[0]} IS NOT NULL")
    )
    all_bars = with_previous_ts.unionByName(unkeyed, allowMissingColumns=True)
    invalid_bars = all_bars.filter(" OR ".join(BAR_RULES.values()))
    return invalid_bars.selectExpr(
        *bars.columns,
        f"explode({_matching_condition_names_sql(BAR_RULES)}) AS rule_name",
    )


def find_domain_violations(
    tables: Mapping[str, DataFrame], domains: Mapping[str, Domain] = DOMAINS
) -> DataFrame:
    """Return out-of-domain values per table and column, with row and distinct ticker counts.

    Each table is checked only on the domain columns it contains. Nulls are treated as valid.
    """
    findings = []
    for table_name, df in tables.items():
        checks = [
            struct_of(
                column_name=f"'{name}'", bad_value=_invalid_value_sql(name, domain)
            )
            for name, domain in domains.items()
            if name in df.columns
        ]
        if not checks:
            raise ValueError(f"{table_name} has none of the columns {list(domains)}")
        ticker_sql = "ticker" if "ticker" in df.columns else "string(NULL) AS ticker"
        findings.append(
            df.selectExpr(
                f"{literal(table_name)} AS source_table",
                ticker_sql,
                explode_structs(checks),
            )
        )
    return summarize(
        reduce(DataFrame.union, findings).filter("bad_value IS NOT NULL"),
        ["source_table", "column_name", "bad_value"],
        row_count="count(*)",
        ticker_count="count(DISTINCT ticker)",
    )


def key_findings(bars: DataFrame, stocks: DataFrame) -> DataFrame:
    """Report duplicate (ticker, minute) keys, orphan bars, and tickers with multiple current stock rows."""
    minute_counts = summarize(
        filter_usable_bars(bars),
        ["ticker", f"{minute_number('ts')} AS minute_no"],
        row_count="count(*)",
    )
    bar_counts = summarize(minute_counts, ["ticker"], row_count="sum(row_count)")
    current_stock_counts = summarize(
        stocks.filter("is_current"), ["ticker"], row_count="count(*)"
    )

    def format_findings(
        finding: str, df: DataFrame, minute_sql: str = "NULL"
    ) -> DataFrame:
        minute_ts = f"CAST({minute_sql} AS TIMESTAMP_NTZ) AS minute_ts"
        return df.selectExpr(
            f"'{finding}' AS finding", "ticker", minute_ts, "row_count"
        )

    return (
        format_findings(
            "repeated_minute",
            minute_counts.filter("row_count > 1"),
            minute_start("minute_no"),
        )
        .union(
            format_findings(
                "orphan_bars", bar_counts.join(current_stock_counts, "ticker", "anti")
            )
        )
        .union(
            format_findings(
                "several_current", current_stock_counts.filter("row_count > 1")
            )
        )
    )


def find_integrity_violations(
    facts: DataFrame, times: DataFrame, stocks: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return duplicate `bar_key` values and time, stock or window foreign keys with no dimension row.

    One pass aggregates the facts to roughly one row per window, packing 64 consecutive keys into each
    bitmap, and another to one row per minute. Facts are rechecked only where a bitmap has fewer set bits than rows.
    """
    facts = derive(facts, word="shiftright(bar_key, 6)")
    key_bitmaps = summarize(
        facts,
        ["word", "stock_key", "window_key"],
        row_count="count(*)",
        bitmap="bit_or(shiftleft(1L, int(bar_key & 63)))",
    )
    key_bitmaps = materialize(key_bitmaps)

    surplus_per_word = summarize(
        key_bitmaps, ["word"], surplus="sum(row_count) - bit_count(bit_or(bitmap))"
    )
    words_with_duplicates, metrics = materialize_with_metrics(
        surplus_per_word.filter("surplus > 0"), words="count(*)"
    )
    candidates = (
        facts.join(words_with_duplicates, "word", "semi")
        if metrics["words"]
        else facts.limit(0)
    )
    duplicate_keys = summarize(candidates, ["bar_key"], row_count="count(*)").filter(
        "row_count > 1"
    )

    findings = duplicate_keys.selectExpr("'repeated'", "'bar_key'", "*")
    for foreign_key, orphans in {
        "time_key": summarize(facts, ["time_key"], row_count="count(*)").join(
            times, "time_key", "anti"
        ),
        "stock_key": key_bitmaps.join(stocks, "stock_key", "anti"),
        "window_key": key_bitmaps.join(windows.hint("merge"), "window_key", "anti"),
    }.items():
        orphan_counts = summarize(orphans, [foreign_key], row_count="sum(row_count)")
        findings = findings.union(
            orphan_counts.selectExpr("'orphan'", f"'{foreign_key}'", "*")
        )
    return findings.toDF("finding", "key_name", "key", "row_count")


def conform_stocks(
    master: DataFrame, widths: Mapping[str, int] = STOCK_WIDTHS
) -> DataFrame:
    """Trim and validate stock master rows, adding `accepted` and a comma-separated `failed_columns`."""
    trimmed = derive(
        with_clean_tickers(master),
        **{name: trim_whitespace(name) for name in STOCK_ATTRIBUTES},
    )
    failure_conditions = {
        name: f"length({name}) > {width}" for name, width in widths.items()
    }
    failure_conditions["ticker"] = (
        f"ticker IS NULL OR {failure_conditions.get('ticker', 'false')}"
    )
    validated = derive(
        trimmed,
        failed_columns=f"array_join({_matching_condition_names_sql(failure_conditions)}, ',')",
    )
    return derive(validated, accepted="failed_columns = ''")


def conform_measures(bars_with_measures: DataFrame) -> DataFrame:
    """Cast bar measures to their declared types and add a `failed_columns` array.

    A measure that overflows becomes null. `computed` preserves the original values for bars that fail.
    """
    cast_exprs = {
        name: f"TRY_CAST({name} AS DECIMAL({precision},{scale}))"
        for name, (precision, scale) in MEASURE_DECIMAL_TYPES.items()
    }
    failure_conditions = {
        "ticker": f"length(ticker) > {STOCK_WIDTHS['ticker']}",
        **{name: f"{sql} IS NULL" for name, sql in cast_exprs.items()},
    }
    return derive(
        bars_with_measures,
        **cast_exprs,
        failed_columns=_matching_condition_names_sql(failure_conditions),
        computed=f"IF({' OR '.join(failure_conditions.values())}, struct({', '.join(cast_exprs)}), NULL)",
    )


def _matching_condition_names_sql(conditions: Mapping[str, str]) -> str:
    parts = [f"IF({sql}, array('{name}'), array())" for name, sql in conditions.items()]
    return f"concat({', '.join(parts)})"


def _invalid_value_sql(column: str, domain: Domain) -> str:
    if isinstance(domain, Between):
        is_allowed = f"{column} >= {domain.low} AND {column} <= {domain.high}"
    else:
        is_allowed = f"{column} IN ({', '.join(map(literal, domain))})"
    return f"IF({is_allowed}, NULL, string({column}))"
