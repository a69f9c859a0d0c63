"""DuckDB reference queries for the dimension jobs."""

from barcube.plans import RUN_DATE
from barcube.plans.intake_sql import PRESET_STOCKS
from barcube.plans.shared_sql import (
    ATTRIBUTES,
    IS_REGULAR_SESSION,
    NEW_VERSION,
    NEXT_STOCK_KEY,
    SESSION,
    STUB,
    STUBS,
    WITH_BARS,
    strip,
)


def _upsert_sql(target_table: str) -> str:
    merged_columns = ", ".join(
        f"coalesce(m.{name}, s.{name}) AS {name}" for name in ATTRIBUTES.split(", ")
    )
    return f"""
        SELECT stock_key, s.ticker, {merged_columns}, eff_from, eff_to, is_current,
               if(m.ticker IS NULL, 'kept', 'updated') AS action
        FROM {target_table} s LEFT JOIN latest_master m ON m.ticker = if(s.is_current, s.ticker, NULL)
        UNION ALL
        SELECT (SELECT coalesce(max(stock_key), 0) FROM {target_table})
                   + row_number() OVER (ORDER BY first_row_id),
               ticker, {ATTRIBUTES}, {NEW_VERSION}, 'inserted'
        FROM latest_master WHERE ticker NOT IN (SELECT ticker FROM {target_table} WHERE is_current)"""


TIME_DIMENSION = f"""
    SELECT strftime(ts, '%Y%m%d%H%M')::BIGINT AS time_key, ts::DATE AS trade_date,
           strftime(ts, '%H:%M:%S') AS trade_time, hour(ts)::SMALLINT AS hour,
           (hour(ts) * 60 + minute(ts) - 570)::SMALLINT AS minute_of_day,
           {SESSION} AS trading_session, dayname(ts) AS day_of_week,
           week(ts)::SMALLINT AS week_of_year, month(ts)::SMALLINT AS month,
           quarter(ts)::SMALLINT AS quarter, year(ts)::SMALLINT AS year,
           {IS_REGULAR_SESSION} AS is_market_open
    FROM (SELECT min(ts) AS ts FROM bars WHERE ts IS NOT NULL GROUP BY date_trunc('minute', bars.ts))"""

UPSERTED_STOCKS = f"{WITH_BARS} {_upsert_sql('stored_stocks')}"

STUB_STOCKS = f"{WITH_BARS} {STUBS}"

REFRESHED_STOCKS = f"""{WITH_BARS},
    presets AS (
        SELECT * FROM ({PRESET_STOCKS}) QUALIFY preset_id = max(preset_id) OVER (PARTITION BY ticker)),
    with_presets AS (
        SELECT * FROM stored_stocks
        UNION ALL SELECT {NEXT_STOCK_KEY} OVER (ORDER BY preset_id), ticker, {ATTRIBUTES}, {NEW_VERSION}
                  FROM presets ANTI JOIN current_stocks USING (ticker)),
    with_master AS (SELECT * EXCLUDE (action) FROM ({_upsert_sql("with_presets")}))
    SELECT * FROM with_master
    UNION ALL
    SELECT (SELECT coalesce(max(stock_key), 0) FROM with_master)
               + row_number() OVER (ORDER BY window_end_ts, ticker), {STUB}, {NEW_VERSION}
    FROM windows
    WHERE window_no = 1 AND ticker NOT IN (SELECT ticker FROM with_master WHERE is_current)"""

STOCKS_MERGED_WITH_HISTORY = f"""{WITH_BARS},
    changed AS (
        SELECT * FROM latest_master WHERE ticker IN (SELECT ticker FROM (
            SELECT ticker, {ATTRIBUTES} FROM latest_master
            EXCEPT SELECT ticker, {ATTRIBUTES} FROM current_stocks)))
    SELECT stock_key, ticker, {ATTRIBUTES}, eff_from,
           if(expires, DATE '{RUN_DATE}', eff_to) AS eff_to,
           if(expires, false, is_current) AS is_current, if(expires, 'expired', 'kept') AS action
    FROM (SELECT *, is_current AND ticker IN (SELECT ticker FROM changed) AS expires
          FROM stored_stocks)
    UNION ALL
    SELECT {NEXT_STOCK_KEY} OVER (ORDER BY row_id), ticker, {ATTRIBUTES}, {NEW_VERSION}, 'inserted'
    FROM changed"""

STOCK_HISTORY = f"""{WITH_BARS},
    daily AS (
        SELECT * FROM master QUALIFY row_id = max(row_id) OVER (PARTITION BY ticker, delivered_on)),
    openings AS (
        SELECT * FROM daily QUALIFY [{ATTRIBUTES}]
            IS DISTINCT FROM lag([{ATTRIBUTES}]) OVER (PARTITION BY ticker ORDER BY delivered_on))
    SELECT ticker, (row_number() OVER w)::INT AS version_no, {ATTRIBUTES}, delivered_on AS eff_from,
           lead(delivered_on) OVER w AS eff_to, lead(delivered_on) OVER w IS NULL AS is_current
    FROM openings WINDOW w AS (PARTITION BY ticker ORDER BY delivered_on)"""

BARS_WITH_VALID_STOCK = f"""{WITH_BARS}
    SELECT seq, b.ticker, trade_date, stock_key, company_name, sector, industry
    FROM used b LEFT JOIN stored_stocks s
      ON s.ticker = b.ticker AND eff_from <= trade_date AND trade_date < coalesce(eff_to, 'infinity')
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY stock_key DESC) = 1"""

COMPANY_FAMILIES = f"""
    WITH RECURSIVE holders AS (
        SELECT DISTINCT upper({strip("s.ticker")}) AS ticker, nullif({strip("company_name")}, '') AS name
        FROM (SELECT ticker, company_name FROM stored_stocks
              UNION ALL SELECT ticker, company_name FROM stock_master) s
        WHERE {strip("s.ticker")} <> ''),
    links AS (SELECT DISTINCT a.ticker, b.ticker AS other FROM holders a JOIN holders b USING (name)),
    reached(ticker, member) AS (
        SELECT ticker, ticker FROM holders
        UNION SELECT reached.ticker, other FROM reached JOIN links ON links.ticker = member)
    SELECT ticker, min(member) AS family_ticker, count(DISTINCT member) AS family_size
    FROM reached GROUP BY ticker"""

WINDOWS_PER_MINUTE = f"""{WITH_BARS}
    SELECT strftime(minute_ts, '%Y%m%d%H%M')::BIGINT AS time_key, count(window_key) AS window_count,
           count(DISTINCT ticker) AS ticker_count, min(window_key) AS first_window_id,
           max(window_key) AS last_window_id
    FROM (SELECT DISTINCT date_trunc('minute', ts) AS minute_ts FROM bars WHERE ts IS NOT NULL)
    LEFT JOIN registry ON minute_ts BETWEEN date_trunc('minute', window_start_ts) AND window_end_ts
    GROUP BY minute_ts"""
