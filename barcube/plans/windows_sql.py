"""DuckDB reference queries for the window jobs."""

from barcube.plans.shared_sql import (
    OHLCV_AGGREGATES,
    IS_REGULAR_SESSION,
    SESSION,
    TURNOVER,
    WITH_BARS,
    rounded_division_sql,
    strip,
)

WINDOW_REGISTRY = f"""{WITH_BARS}
    SELECT window_key AS window_id, ticker, window_no, window_start_ts, window_end_ts,
           30::SMALLINT AS window_size_min, 5::SMALLINT AS slide_size_min, 'SLIDING' AS window_type,
           30::SMALLINT AS bar_count, window_start_ts::DATE AS trade_date
    FROM registry"""

WINDOWS_PER_SPEC = f"""{WITH_BARS},
    members AS (
        SELECT spec_id, min_bars, ticker, (n - warmup) // slide AS window_no,
               unnest(range(greatest(1, n - window_size + 1), n + 1)) AS n
        FROM numbered, (SELECT * FROM window_specs WHERE window_size > 0 AND slide > 0 AND warmup >= 0)
        WHERE n > warmup AND (n - warmup) % slide = 0)
    SELECT spec_id, ticker, window_no, min(ts) AS window_start_ts, max(ts) AS window_end_ts,
           count(*)::INT AS bar_count, sum(volume)::BIGINT AS volume_sum,
           max(high_price) AS high_price, min(low_price) AS low_price
    FROM members JOIN numbered USING (ticker, n)
    GROUP BY spec_id, ticker, window_no, min_bars HAVING count(*) >= min_bars"""

SCOPED_TOTALS = f"""{WITH_BARS},
    requests AS (SELECT DISTINCT * REPLACE (upper({strip("ticker")}) AS ticker) FROM window_requests),
    matched AS (
        SELECT *, min_volume IS NULL OR volume >= min_volume AS counts
        FROM (SELECT request_id, ticker, min_volume, unnest(list_distinct(window_nos)) AS window_no
              FROM requests)
        JOIN facts USING (ticker, window_no))
    SELECT request_id, count(DISTINCT window_no)::INT AS windows_found,
           count(*) FILTER (counts) AS fact_rows,
           coalesce(sum(volume) FILTER (counts), 0)::BIGINT AS volume_sum,
           max(high_price) FILTER (counts) AS high_price, min(low_price) FILTER (counts) AS low_price
    FROM requests LEFT JOIN matched USING (request_id) GROUP BY request_id"""

WINDOW_CHANGES = f"""{WITH_BARS}
    SELECT *, volume_sum - lag(volume_sum) OVER w AS volume_change,
           (close_price - lag(close_price) OVER w)::DOUBLE / nullif(lag(close_price) OVER w, 0)
               AS close_change
    FROM (SELECT ticker, window_no, window_end_ts, arg_max(close_price, n) AS close_price,
                 sum(volume)::BIGINT AS volume_sum
          FROM facts GROUP BY ALL)
    WINDOW w AS (PARTITION BY ticker ORDER BY window_no)"""

WINDOWS_PER_DAY = f"""{WITH_BARS}
    SELECT ticker, trade_date, bar_count, coalesce(started, 0) AS window_count,
           30 * window_count AS fact_rows, window_count - 73 AS window_difference
    FROM (SELECT ticker, trade_date, count(*) AS bar_count FROM used GROUP BY ALL)
    LEFT JOIN (SELECT ticker, window_start_ts::DATE AS trade_date, count(*) AS started
               FROM windows GROUP BY ALL) USING (ticker, trade_date)"""

RESAMPLED_BARS = f"""{WITH_BARS}
    SELECT size_min, ticker, time_bucket(to_minutes(size_min), ts) AS period_start, {OHLCV_AGGREGATES},
           sum(trade_count)::BIGINT AS trade_count_sum
    FROM used, (VALUES (5), (30), (60), (1440)) sizes(size_min) GROUP BY 1, 2, 3"""

TRADING_SESSIONS = f"""{WITH_BARS}
    SELECT * EXCLUDE (turnover),
           if(volume_sum > 0, {rounded_division_sql("turnover", "3 * volume_sum", 4, 18)}, close_price)
               ::DECIMAL(18,4) AS session_vwap
    FROM (SELECT ticker, trade_date, {SESSION} AS trading_session, min(ts) AS window_start_ts,
                 max(ts) AS window_end_ts, {OHLCV_AGGREGATES}, sum({TURNOVER}) AS turnover
          FROM used GROUP BY 1, 2, 3)"""

MINUTE_COVERAGE = f"""{WITH_BARS},
    days AS (SELECT DISTINCT ticker, trade_date FROM used),
    missing AS (
        SELECT ticker, trade_date, m - row_number() OVER (PARTITION BY ticker, trade_date ORDER BY m) AS gap
        FROM (SELECT *, trade_date + to_minutes(570 + m) AS minute_ts FROM days, range(390) grid(m))
        ANTI JOIN used USING (ticker, minute_ts)),
    gaps AS (SELECT ticker, trade_date, gap, count(*) AS minutes FROM missing GROUP BY ALL)
    SELECT ticker, trade_date, (390 - coalesce(sum(minutes), 0))::INT AS minutes_covered,
           coalesce(sum(minutes), 0)::INT AS minutes_missing, count(gap)::INT AS gap_count,
           coalesce(max(minutes), 0)::INT AS longest_gap
    FROM days LEFT JOIN gaps USING (ticker, trade_date) GROUP BY ticker, trade_date"""

FILLED_MINUTES = f"""{WITH_BARS},
    traded AS (
        SELECT ticker, trade_date, minute_ts, {OHLCV_AGGREGATES} FROM used WHERE {IS_REGULAR_SESSION} GROUP BY 1, 2, 3),
    grid AS (
        SELECT ticker, unnest(generate_series(min(minute_ts), max(minute_ts), INTERVAL 1 MINUTE)) AS at_ts
        FROM traded GROUP BY ticker, trade_date)
    SELECT g.ticker, at_ts AS minute_ts, close_price, if(at_ts = t.minute_ts, volume_sum, 0) AS volume,
           if(at_ts = t.minute_ts, bar_count, 0) AS bar_count, at_ts > t.minute_ts AS is_filled
    FROM grid g ASOF JOIN traded t ON t.ticker = g.ticker AND at_ts >= t.minute_ts"""
