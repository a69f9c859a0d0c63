"""DuckDB reference queries for the ingestion jobs."""

from barcube.plans.shared_sql import (
    ATTRIBUTES,
    BAR_VALUES,
    IS_COMPLETE,
    WITH_BARS,
    clean_master_sql,
    strip,
)


def _records_sql(lines_table: str, field_expr: str) -> str:
    """Build SQL that splits each CSV data line into `fields` and attaches its file's `header`."""
    unquoted = f"""if(starts_with({strip("f")}, '"'),
        replace(regexp_replace({strip("f")}, '^"((?:[^"]|"")*)"?', '\\1'), '""', '"'), f)"""
    return rf"""
        WITH split AS (
            SELECT *, list_transform(
                list_transform(regexp_extract_all(',' || text, ',((?:\s*"(?:[^"]|"")*"?)?[^,]*)', 1),
                               lambda f: {unquoted}), lambda f: {field_expr}) AS fields
            FROM (SELECT *, regexp_replace(replace(line, chr(65279), ''), '\r$', '') AS text
                  FROM {lines_table}))
        SELECT body.file_id, body.line_no, body.fields, head.fields AS header
        FROM split body LEFT JOIN split head ON head.file_id = body.file_id AND head.line_no = 1
        WHERE body.line_no > 1 AND {strip("body.text")} <> ''"""


def _field_sql(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _cast_field_sql(name: str, pattern: str, target_type: str) -> str:
    return f"TRY_CAST(if(regexp_full_match({_field_sql(name)}, '{pattern}'), {_field_sql(name)}, NULL) AS {target_type})"


def _attribute_sql(name: str) -> str:
    value = f"""nullif(regexp_extract(stock_xml, '\\s{name}=("[^"]*"|''[^'']*'')', 1), '')[2:-2]"""
    for entity, replacement in [
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("apos", "''"),
        ("amp", "&"),
    ]:
        value = f"replace({value}, '&{entity};', '{replacement}')"
    return value


_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_PARSED_VALUES = ["ts", "ticker", *BAR_VALUES.split(", ")]

PARSED_BAR_LINES = rf"""
    WITH typed AS (
        SELECT *, {_cast_field_sql("timestamp", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d", "TIMESTAMP")} AS ts,
               nullif(upper({_field_sql("ticker")}), '') AS ticker,
               {_cast_field_sql("open", _NUMBER_PATTERN, "DECIMAL(12,4)")} AS open_price,
               {_cast_field_sql("high", _NUMBER_PATTERN, "DECIMAL(12,4)")} AS high_price,
               {_cast_field_sql("low", _NUMBER_PATTERN, "DECIMAL(12,4)")} AS low_price,
               {_cast_field_sql("close", _NUMBER_PATTERN, "DECIMAL(12,4)")} AS close_price,
               {_cast_field_sql("volume", r"[+-]?\d+", "BIGINT")} AS volume,
               TRY_CAST(trunc({_cast_field_sql("trade_count", _NUMBER_PATTERN, "DOUBLE")}) AS INT) AS trade_count
        FROM ({_records_sql("bar_lines", strip("f"))})),
    judged AS (
        SELECT *, CASE
            WHEN header IS NULL OR NOT list_has_all(
                header, ['timestamp', 'ticker', 'open', 'high', 'low', 'close', 'volume'])
            THEN 'bad_header'
            WHEN len(fields) <> len(header) THEN 'bad_shape'
            WHEN NOT {IS_COMPLETE} OR (trade_count IS NULL AND {_field_sql("trade_count")} <> '')
            THEN 'bad_value' END AS reject_reason
        FROM typed)
    SELECT file_id, line_no, reject_reason,
           {", ".join(f"if(reject_reason IS NULL, {name}, NULL) AS {name}" for name in _PARSED_VALUES)}
    FROM judged"""

_MASTER_FIELDS = ", ".join(
    f"{_field_sql(name)} AS {name}" for name in ["ticker", *ATTRIBUTES.split(", ")]
)

MASTER_RECORDS = clean_master_sql(f"""(
    SELECT file_id, line_no, {_MASTER_FIELDS} FROM ({_records_sql("master_lines", "f")})
    WHERE list_has_all(header, ['ticker', 'company_name', 'sector', 'industry', 'exchange'])
      AND len(fields) = len(header))""")

# Supports only self-closing XML tags and the five predefined XML entities.
PRESET_STOCKS = rf"""
    SELECT preset_id, upper({strip(_attribute_sql("ticker"))}) AS ticker,
           {_attribute_sql("company")} AS company_name, {_attribute_sql("sector")} AS sector,
           {_attribute_sql("industry")} AS industry, {_attribute_sql("exchange")} AS exchange,
           coalesce({_attribute_sql("currency")}, 'USD') AS currency,
           coalesce({_attribute_sql("market_cap_tier")}, 'LARGE') AS market_cap_tier,
           coalesce({_attribute_sql("index_membership")}, '') AS index_membership
    FROM stock_presets
    WHERE regexp_full_match(stock_xml, '\s*<stock(\s+\w+=("[^"<]*"|''[^''<]*''))*\s*/>\s*')
      AND ticker <> ''"""

RULE_VIOLATIONS = f"""{WITH_BARS}
    SELECT seq, 'no_nulls' AS rule_name, ticker, ts FROM feed WHERE NOT {IS_COMPLETE}
    UNION ALL SELECT seq, 'high_gte_low', ticker, ts FROM feed WHERE high_price < low_price
    UNION ALL SELECT seq, 'positive_volume', ticker, ts FROM feed WHERE volume <= 0
    UNION ALL SELECT seq, 'timestamp_asc', ticker, ts FROM feed
              WHERE ticker IS NOT NULL AND ts IS NOT NULL
              QUALIFY ts < lag(ts) OVER (PARTITION BY ticker ORDER BY seq)"""

DOMAIN_VIOLATIONS = f"""{WITH_BARS},
    checked AS (
        SELECT 'stored_stocks' AS source_table, ticker, exchange, market_cap_tier FROM stored_stocks
        UNION ALL SELECT 'stock_master', ticker, exchange, market_cap_tier FROM master)
    SELECT source_table, column_name, bad_value, count(*) AS row_count,
           count(DISTINCT ticker) AS ticker_count
    FROM (SELECT *, 'exchange' AS column_name, exchange AS bad_value FROM checked
          WHERE exchange NOT IN ('NASDAQ', 'NYSE', 'AMEX')
          UNION ALL SELECT *, 'market_cap_tier', market_cap_tier FROM checked
          WHERE market_cap_tier NOT IN ('LARGE', 'MID', 'SMALL', 'MICRO'))
    GROUP BY ALL"""

KEY_VIOLATIONS = f"""{WITH_BARS}
    SELECT 'repeated_minute' AS finding, ticker, minute_ts, count(*) AS row_count
    FROM used GROUP BY ticker, minute_ts HAVING count(*) > 1
    UNION ALL SELECT 'orphan_bars', ticker, NULL, count(*)
              FROM used ANTI JOIN current_stocks USING (ticker) GROUP BY ticker
    UNION ALL SELECT 'several_current', ticker, NULL, count(*)
              FROM stored_stocks WHERE is_current GROUP BY ticker HAVING count(*) > 1"""

STOCK_VALIDATION_RESULTS = f"""
    SELECT row_id, ticker, failed_columns = '' AS accepted, failed_columns
    FROM (SELECT row_id, nullif(upper({strip("m.ticker")}), '') AS ticker, concat_ws(',',
            if(length(upper({strip("m.ticker")})) BETWEEN 1 AND 10, NULL, 'ticker'),
            if(length({strip("company_name")}) > 100, 'company_name', NULL),
            if(length({strip("sector")}) > 50, 'sector', NULL),
            if(length({strip("industry")}) > 80, 'industry', NULL),
            if(length({strip("exchange")}) > 10, 'exchange', NULL),
            if(length({strip("currency")}) > 3, 'currency', NULL),
            if(length({strip("market_cap_tier")}) > 10, 'market_cap_tier', NULL),
            if(length({strip("index_membership")}) > 20, 'index_membership', NULL)) AS failed_columns
          FROM stock_master m)"""

MEASURE_TYPE_VIOLATIONS = f"""{WITH_BARS}
    SELECT * FROM (
        SELECT seq, unnest([if(length(ticker) > 10, 'ticker', NULL),
                            if(abs(bar_return) >= 100, 'bar_return', NULL),
                            if(abs(dollar_volume) >= 10000000000000000, 'dollar_volume', NULL),
                            if(abs(bar_range) >= 100000000, 'bar_range', NULL),
                            if(abs(vwap) >= 100000000, 'vwap', NULL)]) AS column_name, ticker, ts
        FROM measured)
    WHERE column_name IS NOT NULL"""

BAR_ARCHIVE = f"""{WITH_BARS}
    SELECT seq, row_number() OVER (ORDER BY ts, ticker, seq) AS row_no, trade_date, ts, ticker,
           {BAR_VALUES}
    FROM used"""

LATEST_BAR_VERSIONS = f"""{WITH_BARS}
    SELECT ticker, ts, seq, {BAR_VALUES}, count(*) OVER (PARTITION BY ticker, ts) AS versions
    FROM used QUALIFY seq = max(seq) OVER (PARTITION BY ticker, ts)"""
