"""Common table expressions shared by the DuckDB reference queries.

They favor simple implementations, such as enumerating every fact row, and share no logic with the Spark code.
DuckDB evaluates only the CTEs that a query references.
"""

from barcube.plans import RUN_DATE

ATTRIBUTES = "company_name, sector, industry, exchange, currency, market_cap_tier, index_membership"
BAR_VALUES = "open_price, high_price, low_price, close_price, volume, trade_count"
MEASURES = "bar_return, bar_range, dollar_volume, vwap, sma_20, ema_9, rsi_14"

SESSION = """CASE WHEN ts::TIME < '09:30' THEN 'PRE' WHEN ts::TIME < '15:50' THEN 'OPEN'
                  WHEN ts::TIME < '16:00' THEN 'CLOSE' ELSE 'AFTER' END"""
IS_REGULAR_SESSION = "ts::TIME >= '09:30' AND ts::TIME < '16:00'"
IS_COMPLETE = """(ts IS NOT NULL AND ticker IS NOT NULL AND volume IS NOT NULL
                  AND open_price + high_price + low_price + close_price IS NOT NULL)"""
OHLCV_AGGREGATES = """first(open_price ORDER BY ts, seq) AS open_price, max(high_price) AS high_price,
    min(low_price) AS low_price, last(close_price ORDER BY ts, seq) AS close_price,
    count(*) AS bar_count, sum(volume)::BIGINT AS volume_sum"""
TURNOVER = "((high_price + low_price + close_price) * 10000)::HUGEINT * volume"


def strip(expr: str) -> str:
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def rounded_division_sql(
    dividend: str, divisor: str, scale: int, precision: int
) -> str:
    """Build SQL that rounds an integer ratio half away from zero and multiplies it by 10**-scale as a decimal."""
    a = f"({dividend})::HUGEINT"
    b = f"({divisor})::HUGEINT"
    unscaled = f"sign({a}) * sign({b}) * ((2 * abs({a}) + abs({b})) // (2 * abs({b})))"
    return f"(({unscaled})::DECIMAL(30,0) * {10**-scale:.{scale}f})::DECIMAL({precision},{scale})"


def zone(rsi: str) -> str:
    return f"CASE WHEN {rsi} > 70 THEN 'overbought' WHEN {rsi} < 30 THEN 'oversold' ELSE 'neutral' END"


def clean_master_sql(source: str) -> str:
    def trim_or_default(column: str, default: str) -> str:
        return f"coalesce(nullif({strip(column)}, ''), {default}) AS {column}"

    return f"""
        SELECT * REPLACE (
            {trim_or_default("company_name", "ticker")}, {trim_or_default("sector", "'UNKNOWN'")},
            {trim_or_default("industry", "'UNKNOWN'")}, {trim_or_default("exchange", "'UNKNOWN'")},
            {trim_or_default("currency", "'USD'")}, {trim_or_default("market_cap_tier", "'UNKNOWN'")},
            {trim_or_default("index_membership", "''")})
        FROM (SELECT * REPLACE (upper({strip("ticker")}) AS ticker) FROM {source})
        WHERE ticker <> ''"""


def lattice(facts: str) -> str:
    """Build SQL for all eight cuboids. `facts` must already include the stock attributes."""
    return f"""
        SELECT coalesce(nullif(concat_ws('_', if(grouping(company_name) = 0, 'company', NULL),
                                              if(grouping(sector) = 0, 'sector', NULL),
                                              if(grouping(industry) = 0, 'industry', NULL)), ''),
                        'apex') AS cuboid,
               company_name, sector, industry, count(*) AS row_count,
               sum(volume)::BIGINT AS volume_sum,
               {rounded_division_sql("sum(volume) * 10000", "count(*)", 4, 18)} AS volume_avg,
               sum(sma_20)::DECIMAL(38,4) AS sma_sum,
               {rounded_division_sql("sum(sma_20) * 10000", "count(*)", 4, 18)} AS sma_avg,
               max(ts) AS tick_timestamp
        FROM {facts} GROUP BY CUBE (company_name, sector, industry) HAVING count(*) > 0"""


def window_ctes_sql(source: str, order_by: str) -> str:
    """Build the `numbered`, `measured`, `windows`, `facts` and `registry` CTEs from valid bars sorted by `order_by`."""
    return f"""
    numbered AS (
        SELECT *, if(previous <> 0, (ticks - previous) / previous, 0) AS change
        FROM (SELECT *, row_number() OVER w AS n, (close_price * 10000)::BIGINT AS ticks,
                     (lag(close_price) OVER w * 10000)::BIGINT AS previous,
                     (ts::DATE IS DISTINCT FROM lag(ts::DATE) OVER w)::INT AS new_day
              FROM {source} WINDOW w AS (PARTITION BY ticker ORDER BY {order_by}))),
    looked_back AS (
        SELECT *, sum(new_day) OVER w AS day_no, sum(ticks) OVER (w ROWS 19 PRECEDING) AS last_20,
               list(ticks::DOUBLE) OVER (w ROWS 299 PRECEDING) AS closes,
               sum(greatest(change, 0)) OVER (w ROWS 13 PRECEDING) AS gains,
               sum(greatest(-change, 0)) OVER (w ROWS 13 PRECEDING) AS losses
        FROM numbered WINDOW w AS (PARTITION BY ticker ORDER BY n)),
    measured AS (
        SELECT * EXCLUDE (closes),
               if(previous <> 0, {rounded_division_sql("(ticks - previous) * 1000000", "previous", 6, 18)}, 0)
                   ::DECIMAL(18,6) AS bar_return,
               (high_price - low_price)::DECIMAL(18,4) AS bar_range,
               if(sum(volume) OVER w > 0,
                  {rounded_division_sql(f"sum({TURNOVER}) OVER w", "3 * sum(volume) OVER w", 4, 18)},
                  close_price)::DECIMAL(18,4) AS vwap,
               {rounded_division_sql("last_20", "least(n, 20)", 4, 12)} AS sma_20,
               (round(list_reduce(closes, lambda e, c: 0.2::DOUBLE * c + 0.8::DOUBLE * e))::BIGINT
                   * 0.0001)::DECIMAL(12,4) AS ema_9,
               if(losses = 0, 100, 100 * gains / (gains + losses))::DECIMAL(6,3) AS rsi_14
        FROM looked_back WINDOW w AS (PARTITION BY ticker, day_no ORDER BY n)),
    windows AS (
        SELECT closing.ticker, (closing.n - 60) // 5 AS window_no, closing.n AS last_n,
               opening.ts AS window_start_ts, closing.ts AS window_end_ts
        FROM numbered closing
        JOIN numbered opening ON opening.ticker = closing.ticker AND opening.n = closing.n - 29
        WHERE closing.n > 60 AND closing.n % 5 = 0),
    registry AS (
        SELECT *, row_number() OVER (ORDER BY window_end_ts, ticker, window_no) AS window_key
        FROM windows),
    facts AS (
        SELECT *, 30 * (window_key - 1) + place AS bar_key,
               strftime(ts, '%Y%m%d%H%M')::BIGINT AS time_key
        FROM (SELECT *, last_n - 30 + place AS n
              FROM (SELECT *, unnest(range(1, 31)) AS place FROM registry))
        JOIN measured USING (ticker, n))"""


_INPUT_CTES = f"""
    feed AS (SELECT * REPLACE (nullif(upper({strip("ticker")}), '') AS ticker) FROM bars),
    used AS (
        SELECT *, ts::DATE AS trade_date, date_trunc('minute', ts) AS minute_ts,
               round(close_price::DECIMAL(38,4) * volume, 2)::DECIMAL(38,2) AS dollar_volume
        FROM feed WHERE {IS_COMPLETE}),
    current_stocks AS (
        SELECT * FROM stored_stocks WHERE is_current
        QUALIFY stock_key = max(stock_key) OVER (PARTITION BY ticker)),
    stocks AS (
        SELECT ticker, coalesce(company_name, ticker) AS company_name,
               coalesce(sector, 'UNKNOWN') AS sector, coalesce(industry, 'UNKNOWN') AS industry,
               coalesce(exchange, 'UNKNOWN') AS exchange
        FROM (SELECT DISTINCT ticker FROM used) LEFT JOIN current_stocks USING (ticker)),
    master AS ({clean_master_sql("stock_master")}),
    latest_master AS (
        SELECT *, min(row_id) OVER (PARTITION BY ticker) AS first_row_id FROM master
        QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker)),
    reclassified AS (
        SELECT ticker, coalesce(m.company_name, s.company_name) AS company_name,
               coalesce(m.sector, s.sector) AS sector, coalesce(m.industry, s.industry) AS industry
        FROM stocks s LEFT JOIN latest_master m USING (ticker)),
    minute_closes AS (
        SELECT ticker, minute_ts, last(close_price ORDER BY ts, seq) AS close_price
        FROM used GROUP BY ALL),
    minute_returns AS (
        SELECT a.ticker, a.minute_ts,
               ((a.close_price - b.close_price) * 10000)::BIGINT / (b.close_price * 10000)::BIGINT AS r
        FROM minute_closes a JOIN minute_closes b
          ON a.ticker = b.ticker AND a.minute_ts = b.minute_ts + INTERVAL 1 MINUTE
        WHERE b.close_price > 0 AND a.close_price BETWEEN 0.9 * b.close_price AND 1.1 * b.close_price)"""

# WITH clauses for queries over bars in event-time order and in arrival order, respectively.
WITH_BARS = f"WITH RECURSIVE {_INPUT_CTES}, {window_ctes_sql('used', 'ts, seq')}"
WITH_ARRIVALS = f"WITH {_INPUT_CTES}, {window_ctes_sql('used', 'seq')}"

NEXT_STOCK_KEY = (
    "(SELECT coalesce(max(stock_key), 0) FROM stored_stocks) + row_number()"
)
NEW_VERSION = f"DATE '{RUN_DATE}' AS eff_from, NULL::DATE AS eff_to, true AS is_current"
STUB = """ticker, ticker AS company_name, 'UNKNOWN' AS sector, 'UNKNOWN' AS industry,
    'UNKNOWN' AS exchange, 'USD' AS currency, 'UNKNOWN' AS market_cap_tier, '' AS index_membership"""
STUBS = f"""
    SELECT {NEXT_STOCK_KEY} OVER (ORDER BY window_end_ts, ticker) AS stock_key, {STUB}, {NEW_VERSION}
    FROM windows ANTI JOIN current_stocks USING (ticker) WHERE window_no = 1"""
