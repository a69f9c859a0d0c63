"""Column lists and DDL schemas for the input and warehouse tables."""

PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "volume", "trade_count")
MEASURES = (
    "bar_return",
    "bar_range",
    "dollar_volume",
    "vwap",
    "sma_20",
    "ema_9",
    "rsi_14",
)

STOCK_ATTRIBUTES = (
    "company_name",
    "sector",
    "industry",
    "exchange",
    "currency",
    "market_cap_tier",
    "index_membership",
)
STOCK_COLUMNS = (
    "stock_key",
    "ticker",
    *STOCK_ATTRIBUTES,
    "eff_from",
    "eff_to",
    "is_current",
)

_PRICE_FIELDS = ", ".join(f"{name} decimal(12,4)" for name in PRICES)
_ATTRIBUTE_FIELDS = ", ".join(f"{name} string" for name in STOCK_ATTRIBUTES)

BARS = f"seq bigint, ts timestamp_ntz, ticker string, {_PRICE_FIELDS}, volume bigint, trade_count int"
LINES = "file_id bigint, line_no bigint, line string"
MASTER = f"row_id bigint, delivered_on date, ticker string, {_ATTRIBUTE_FIELDS}"
STOCKS = (
    f"stock_key bigint, ticker string, {_ATTRIBUTE_FIELDS}, "
    "eff_from date, eff_to date, is_current boolean"
)
PRESETS = "preset_id bigint, stock_xml string"
WINDOW_REQUESTS = (
    "request_id bigint, ticker string, window_nos array<bigint>, min_volume bigint"
)
WINDOW_ID_REQUESTS = "request_id bigint, window_ids array<bigint>"
QUERY_CATALOG = (
    "query_id bigint, query_name string, scope string, enabled boolean, sql_text string, "
    "params array<struct<name:string,value:double>>"
)
DASHBOARD_REQUESTS = (
    "request_id bigint, cuboid string, metric string, "
    "company_name string, sector string, industry string"
)
WINDOW_SPECS = "spec_id bigint, window_size int, slide int, warmup int, min_bars int"
INDICATOR_SPECS = "spec_id bigint, kind string, periods int"
