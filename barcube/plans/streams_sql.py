"""DuckDB reference queries for the final output of the streaming jobs."""

from barcube.plans.dashboard_sql import metric_series_sql
from barcube.plans.shared_sql import (
    ATTRIBUTES,
    BAR_VALUES,
    OHLCV_AGGREGATES,
    IS_COMPLETE,
    MEASURES,
    WITH_ARRIVALS,
    lattice,
    window_ctes_sql,
    zone,
)

LATTICE_BY_ARRIVAL = f"{WITH_ARRIVALS} {lattice('facts JOIN stocks USING (ticker)')}"

RECLASSIFIED_LATTICE = (
    f"{WITH_ARRIVALS} {lattice('facts JOIN reclassified USING (ticker)')}"
)

SERIES_BY_ARRIVAL = (
    f"{WITH_ARRIVALS} SELECT * EXCLUDE (tick_no) FROM ({metric_series_sql('facts')})"
)

RECLASSIFIED_SERIES = f"{WITH_ARRIVALS} SELECT * EXCLUDE (tick_no) FROM ({metric_series_sql('facts', 'reclassified')})"

BAR_STATUSES = f"""{WITH_ARRIVALS}
    SELECT seq, ticker, ts,
           coalesce(fault, if(ts < max(ts) FILTER (fault IS NULL) OVER (PARTITION BY ticker ORDER BY seq),
                              'late', 'accepted')) AS status
    FROM (SELECT *, CASE WHEN NOT {IS_COMPLETE} THEN 'incomplete'
                         WHEN high_price < low_price THEN 'high_below_low'
                         WHEN volume <= 0 THEN 'bad_volume' END AS fault
          FROM feed)"""

FIRST_ARRIVALS = f"""{WITH_ARRIVALS}
    SELECT ticker, ts, seq, {BAR_VALUES} FROM used
    QUALIFY seq = min(seq) OVER (PARTITION BY ticker, ts)"""

CURRENT_STOCKS = f"""{WITH_ARRIVALS}
    SELECT ticker, {ATTRIBUTES}, arg_min(delivered_on, row_id) OVER w AS eff_from,
           row_id AS last_row_id, count(*) OVER w AS rows_applied
    FROM master WINDOW w AS (PARTITION BY ticker) QUALIFY row_id = max(row_id) OVER w"""

INDICATORS_BY_ARRIVAL = f"""{WITH_ARRIVALS}
    SELECT seq, ticker, ts, n AS bar_no, {MEASURES} FROM measured"""

INDICATORS_IN_TIME_ORDER = f"""{WITH_ARRIVALS},
    admitted AS (
        SELECT * FROM used
        QUALIFY ts >= max(ts) OVER (PARTITION BY ticker ORDER BY seq) - INTERVAL 10 MINUTE),
    in_order AS (WITH {window_ctes_sql("admitted", "ts, seq")} SELECT seq, {MEASURES} FROM measured)
    SELECT seq, ticker, ts, in_order.seq IS NULL AS is_late, {MEASURES}
    FROM (SELECT seq, ticker, ts FROM used) LEFT JOIN in_order USING (seq)"""

RSI_ALERTS = f"""{WITH_ARRIVALS}
    SELECT seq, ticker, ts, sector, zone, rsi_14, close_price
    FROM (SELECT *, {zone("rsi_14")} AS zone FROM measured) JOIN stocks USING (ticker)
    QUALIFY n > 60 AND zone <> 'neutral' AND zone <> lag(zone) OVER (PARTITION BY ticker ORDER BY n)"""

COUNT_WINDOWS_BY_ARRIVAL = f"""{WITH_ARRIVALS}
    SELECT ticker, window_no, window_start_ts, window_end_ts, window_start_ts::DATE AS trade_date,
           sum(volume)::BIGINT AS volume_sum, list(seq ORDER BY seq) AS bar_seqs
    FROM facts GROUP BY 1, 2, 3, 4"""

TUMBLING_WINDOWS = f"""{WITH_ARRIVALS}
    SELECT ticker, window_start_ts, window_start_ts + INTERVAL 30 MINUTE AS window_end_ts, {OHLCV_AGGREGATES}
    FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, ts) AS window_start_ts FROM used) GROUP BY 1, 2"""

SLIDING_WINDOWS = f"""{WITH_ARRIVALS}
    SELECT ticker, window_start_ts, window_start_ts + INTERVAL 30 MINUTE AS window_end_ts,
           count(*) AS bar_count, sum(volume)::BIGINT AS volume_sum, avg(close_price) AS close_avg,
           max(high_price) AS high_price, min(low_price) AS low_price
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start_ts
          FROM used, range(0, 30, 5) steps(back))
    GROUP BY 1, 2 HAVING count(*) >= 20"""

# Finalized windows computed from on-time bars only. The job may also include any of a window's `late_bars`.
TIMELY_WINDOWS = f"""{WITH_ARRIVALS}
    SELECT ticker, window_start_ts, window_start_ts + INTERVAL 30 MINUTE AS window_end_ts,
           count(*) FILTER (is_timely) AS bar_count, (sum(volume) FILTER (is_timely))::BIGINT AS volume_sum,
           avg(close_price) FILTER (is_timely) AS close_avg, max(high_price) FILTER (is_timely) AS high_price,
           min(low_price) FILTER (is_timely) AS low_price, count(*) FILTER (NOT is_timely) AS late_bars
    FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start_ts,
                 feed_ts < window_start_ts + INTERVAL 40 MINUTE AS is_timely
          FROM (SELECT *, max(ts) OVER (ORDER BY seq) AS feed_ts FROM used), range(0, 30, 5) steps(back))
    WHERE window_start_ts + INTERVAL 40 MINUTE <= (SELECT max(ts) FROM used) GROUP BY 1, 2"""

SESSION_WINDOWS = f"""{WITH_ARRIVALS}
    SELECT ticker, min(ts) AS window_start_ts, max(ts) AS window_end_ts, count(*) AS bar_count,
           sum(volume)::BIGINT AS volume_sum
    FROM (SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE)
                        OVER (PARTITION BY ticker ORDER BY ts) AS burst
          FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY ticker ORDER BY ts) AS pause FROM used))
    GROUP BY ticker, burst"""
