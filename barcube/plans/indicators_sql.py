"""DuckDB reference queries for the indicator jobs."""

from barcube.plans.shared_sql import (
    MEASURES,
    WITH_BARS,
    rounded_division_sql,
    window_ctes_sql,
    zone,
)
from barcube.schemas import PRICES


def _cross_join_specs_sql(kind: str, default_periods: int) -> str:
    return f"""numbered, (SELECT spec_id, coalesce(periods, {default_periods}) AS periods FROM indicator_specs
                          WHERE kind = '{kind}' AND coalesce(periods, 1) > 0)"""


_TRAILING_WINDOW = "PARTITION BY spec_id, ticker ORDER BY n ROWS periods - 1 PRECEDING"

BAR_INDICATORS = f"{WITH_BARS} SELECT seq, ticker, ts, {MEASURES} FROM measured"

SMA_PER_SPEC = f"""{WITH_BARS}
    SELECT spec_id, seq, ticker, ts, periods,
           {rounded_division_sql("sum(ticks) OVER w", "count(*) OVER w", 4, 12)} AS sma
    FROM {_cross_join_specs_sql("SMA", 20)} WINDOW w AS ({_TRAILING_WINDOW})"""

EMA_PER_SPEC = f"""{WITH_BARS},
    steps AS MATERIALIZED (
        SELECT spec_id, periods, ticker, n, seq, ts, ticks FROM {_cross_join_specs_sql("EMA", 9)}),
    stretches AS MATERIALIZED (
        SELECT spec_id, ticker, (n - 1) // 64 AS stretch, list(ticks::DOUBLE ORDER BY n) AS closes,
               2 / (any_value(periods) + 1) AS a
        FROM steps GROUP BY ALL),
    seeds(spec_id, ticker, stretch, seed) AS (
        SELECT spec_id, ticker, stretch, closes[1] FROM stretches WHERE stretch = 0
        UNION ALL
        SELECT spec_id, ticker, stretch + 1, list_reduce(closes, lambda e, c: a * c + (1 - a) * e, seed)
        FROM seeds JOIN stretches USING (spec_id, ticker, stretch))
    SELECT spec_id, seq, ticker, ts, periods,
           (round(list_reduce(closes[:(n - 1) % 64 + 1], lambda e, c: a * c + (1 - a) * e, seed))::BIGINT
               * 0.0001)::DECIMAL(12,4) AS ema
    FROM (SELECT *, (n - 1) // 64 AS stretch FROM steps)
    JOIN stretches USING (spec_id, ticker, stretch) JOIN seeds USING (spec_id, ticker, stretch)"""

RSI_PER_SPEC = f"""{WITH_BARS}
    SELECT *, {zone("rsi")} AS zone FROM (
        SELECT spec_id, seq, ticker, ts, periods,
               if(min(change) OVER w >= 0, 100,
                  100 * sum(greatest(change, 0)) OVER w / sum(abs(change)) OVER w)::DECIMAL(6,3) AS rsi
        FROM {_cross_join_specs_sql("RSI", 14)} WINDOW w AS ({_TRAILING_WINDOW}))"""

ZONE_EPISODES = f"""{WITH_BARS},
    runs AS (
        SELECT *, n - row_number() OVER (PARTITION BY ticker, zone ORDER BY n) AS run
        FROM (SELECT *, {zone("rsi_14")} AS zone FROM measured))
    SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY min(n)) AS episode_no, zone,
           min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS bar_count,
           min(rsi_14) AS min_rsi, max(rsi_14) AS max_rsi
    FROM runs GROUP BY ticker, zone, run"""

FORWARD_RETURNS_BY_ZONE = f"""{WITH_BARS},
    quotes AS (
        SELECT ticker, trade_date, ts, first(close_price ORDER BY seq) AS later FROM used GROUP BY ALL)
    SELECT sector, {zone("rsi_14")} AS zone, count(*) AS bar_count,
           count(*) FILTER (later > close_price) AS up_count,
           avg(later::DOUBLE / close_price - 1) AS mean_forward_return
    FROM (SELECT *, ts + INTERVAL 30 MINUTE AS due FROM measured JOIN stocks USING (ticker)) b
    ASOF JOIN quotes q ON q.ticker = b.ticker AND q.trade_date = b.trade_date AND b.due <= q.ts
    WHERE n > 60 AND close_price > 0 AND later > 0 GROUP BY ALL"""

CROSSOVERS = f"""{WITH_BARS}
    SELECT seq, ticker, ts, if(ema_9 > sma_20, 'up', 'down') AS direction, close_price, ema_9, sma_20
    FROM measured WHERE ema_9 <> sma_20
    QUALIFY (ema_9 > sma_20) <> lag(ema_9 > sma_20) OVER (PARTITION BY ticker ORDER BY n)"""

QUOTE_BOARD = f"""{WITH_BARS}
    SELECT ticker, company_name, sector, n AS bar_count, seq, ts, close_price, vwap, sma_20, ema_9, rsi_14
    FROM measured JOIN stocks USING (ticker) QUALIFY n = max(n) OVER (PARTITION BY ticker)"""

VOLUME_SPIKES = f"""{WITH_BARS}
    SELECT seq, ticker, ts, volume, earlier / 30 AS baseline_volume, volume * 30 / earlier AS volume_ratio
    FROM (SELECT *, sum(volume) OVER (PARTITION BY ticker ORDER BY n
                                      ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS earlier
          FROM numbered)
    WHERE n > 30 AND earlier > 0 AND 6 * volume > earlier"""

RETURN_OUTLIERS = f"""{WITH_BARS},
    passes(seq, ticker, ts, bar_return, round_no, removed) AS (
        SELECT seq, ticker, ts, change, 0, NULL::BOOLEAN FROM numbered
        UNION ALL
        SELECT * FROM (
            SELECT seq, ticker, ts, bar_return, round_no + 1, stddev_pop(bar_return) OVER w > 0
                   AND abs(bar_return - avg(bar_return) OVER w) > 4.5 * stddev_pop(bar_return) OVER w AS far
            FROM passes WHERE removed IS NOT TRUE WINDOW w AS (PARTITION BY ticker))
        QUALIFY bool_or(far) OVER (PARTITION BY ticker))
    SELECT * EXCLUDE (removed) FROM passes WHERE removed"""

RESTATED_BARS = f"""{WITH_BARS},
    punctual AS (SELECT * FROM used QUALIFY ts = max(ts) OVER (PARTITION BY ticker ORDER BY seq)),
    before AS (WITH {window_ctes_sql("punctual", "ts, seq")} SELECT * FROM measured)
    SELECT seq, a.ticker, a.ts, if(b.ts IS NULL, 'inserted', 'updated') AS action,
           a.bar_return, a.vwap, a.sma_20, a.ema_9
    FROM measured a LEFT JOIN before b USING (seq)
    WHERE b.ts IS NULL OR a.bar_return <> b.bar_return OR a.vwap <> b.vwap
       OR a.sma_20 <> b.sma_20 OR a.ema_9 <> b.ema_9"""


def _indicators_for_price_sql(price: str) -> str:
    """Build SQL that computes the standard indicators on `price` by substituting it for high, low and close."""
    bars = f"(SELECT * REPLACE ({price} AS high_price, {price} AS low_price, {price} AS close_price) FROM used)"
    return f"""(WITH {window_ctes_sql(bars, "ts, seq")}
        SELECT seq, '{price}' AS price_column, ticker, ts, vwap, sma_20, ema_9, rsi_14 FROM measured)"""


INDICATORS_PER_PRICE = f"{WITH_BARS} SELECT * FROM ({' UNION ALL '.join(map(_indicators_for_price_sql, PRICES))})"
