"""DuckDB reference queries for the cross-ticker analytics jobs."""

from barcube.plans.shared_sql import WITH_BARS, rounded_division_sql

TOP_MOVERS = f"""{WITH_BARS},
    closes AS (
        SELECT *, lag(close_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS earlier
        FROM (SELECT ticker, trade_date, last(close_price ORDER BY ts, seq) AS close_price
              FROM used GROUP BY ALL)),
    moves AS (
        SELECT *, {rounded_division_sql("((close_price - earlier) * 10000)::HUGEINT * 1000000", "earlier * 10000", 6, 18)}
                      AS day_return
        FROM closes JOIN stocks USING (ticker) WHERE earlier > 0)
    SELECT trade_date, sector, if(day_return > 0, 'gainer', 'loser') AS side,
           (row_number() OVER (PARTITION BY trade_date, sector, day_return > 0
                               ORDER BY abs(day_return) DESC, ticker))::INT AS rank_no,
           ticker, close_price, day_return
    FROM moves WHERE day_return <> 0 QUALIFY rank_no <= 5"""

SECTOR_BREADTH = f"""{WITH_BARS}
    SELECT sector, minute_ts, count(*) AS ticker_count,
           count(*) FILTER (bar_return > 0) AS advancing, count(*) FILTER (bar_return < 0) AS declining,
           count(*) FILTER (close_price > sma_20) AS above_sma,
           count(*) FILTER (close_price > vwap) AS above_vwap,
           count(*) FILTER (rsi_14 > 70) AS overbought, count(*) FILTER (rsi_14 < 30) AS oversold
    FROM (SELECT * FROM measured QUALIFY n = max(n) OVER (PARTITION BY ticker, minute_ts))
    JOIN stocks USING (ticker) GROUP BY ALL"""

VOLUME_BY_MINUTE = f"""{WITH_BARS}
    SELECT *, sum(volume_share) OVER (PARTITION BY sector ORDER BY minute_of_day) AS cumulative_share
    FROM (SELECT sector, (hour(ts) * 60 + minute(ts) - 570)::INT AS minute_of_day,
                 count(*) AS bar_count, sum(volume)::BIGINT AS volume_sum,
                 median(volume)::DOUBLE AS median_volume,
                 sum(volume) / sum(sum(volume)) OVER (PARTITION BY sector) AS volume_share
          FROM used JOIN stocks USING (ticker) WHERE volume > 0 GROUP BY 1, 2)"""

DAILY_RISK = f"""{WITH_BARS},
    steps AS (
        SELECT *, (close_price - lag(close_price) OVER w)::DOUBLE / lag(close_price) OVER w AS step,
               max(close_price) OVER w AS peak
        FROM used WHERE close_price > 0 WINDOW w AS (PARTITION BY ticker, trade_date ORDER BY ts, seq))
    SELECT * EXCLUDE (opened, closed),
           (opened - lag(closed) OVER w)::DOUBLE / lag(closed) OVER w AS overnight_gap
    FROM (SELECT ticker, trade_date, count(*) AS bar_count,
                 sqrt(coalesce(sum(step * step), 0)) AS realized_volatility,
                 max((peak - close_price)::DOUBLE / peak) AS max_drawdown,
                 first(open_price ORDER BY ts, seq) AS opened, last(close_price ORDER BY ts, seq) AS closed
          FROM steps GROUP BY ALL)
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)"""

SECTOR_INDEX = f"""{WITH_BARS}
    SELECT sector, minute_ts, count(*) AS ticker_count,
           100 * product(1 + avg(r)) OVER (PARTITION BY sector ORDER BY minute_ts) AS index_level
    FROM minute_returns JOIN stocks USING (ticker) GROUP BY sector, minute_ts"""

TICKER_BETAS = f"""{WITH_BARS}
    SELECT ticker, count(*) AS minute_count,
           if(min(market) < max(market), covar_pop(r, market) / var_pop(market), NULL) AS beta,
           if(min(market) < max(market) AND min(r) < max(r), corr(r, market), NULL) AS correlation
    FROM (SELECT *, avg(r) OVER (PARTITION BY minute_ts ROWS BETWEEN UNBOUNDED PRECEDING
                                 AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS market
          FROM minute_returns)
    WHERE market IS NOT NULL GROUP BY ticker HAVING count(*) >= 30"""

CLOSEST_PEERS = f"""{WITH_BARS},
    classified AS (
        SELECT * FROM minute_returns JOIN stocks USING (ticker) WHERE industry NOT IN ('', 'UNKNOWN'))
    SELECT ticker,
           (row_number() OVER (PARTITION BY ticker
                               ORDER BY round(correlation, 6) DESC, peer_ticker))::INT AS rank_no,
           industry, peer_ticker, minute_count, correlation
    FROM (SELECT a.ticker, industry, b.ticker AS peer_ticker, count(*) AS minute_count,
                 corr(a.r, b.r) AS correlation
          FROM classified a JOIN classified b USING (industry, minute_ts) WHERE a.ticker <> b.ticker
          GROUP BY 1, 2, 3 HAVING count(*) >= 60 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
    QUALIFY rank_no <= 3"""
