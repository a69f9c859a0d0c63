"""DuckDB reference queries for the cuboid and rollup jobs."""

from barcube.plans import CUTOVER
from barcube.plans.shared_sql import SESSION, WITH_BARS, lattice, strip

_TRADED_AGGREGATES = """count(*) AS bar_count, count(DISTINCT ticker) AS ticker_count,
    sum(volume)::BIGINT AS volume_sum, sum(dollar_volume) AS dollar_volume_sum"""

FACT_LATTICE = f"{WITH_BARS} {lattice('facts JOIN stocks USING (ticker)')}"

NEW_WINDOWS_LATTICE = f"""{WITH_BARS},
    new_facts AS (SELECT * FROM facts JOIN stocks USING (ticker) WHERE window_end_ts >= '{CUTOVER}')
    {lattice("new_facts")}"""

MERGED_LATTICE = f"""{WITH_BARS},
    classified AS (
        SELECT * FROM (
            SELECT * FROM facts JOIN stocks USING (ticker) WHERE window_end_ts < '{CUTOVER}'
            UNION ALL BY NAME
            SELECT * FROM facts JOIN reclassified USING (ticker) WHERE window_end_ts >= '{CUTOVER}'))
    {lattice("classified")}"""

TRADED_LATTICE = f"""{WITH_BARS}
    SELECT ['company_sector_industry', 'company_sector', 'company_industry', 'company',
            'sector_industry', 'sector', 'industry', 'apex']
               [grouping(company_name, sector, industry) + 1] AS cuboid,
           company_name, sector, industry, {_TRADED_AGGREGATES}
    FROM used JOIN stocks USING (ticker)
    GROUP BY CUBE (company_name, sector, industry) HAVING count(*) > 0"""

TIME_ROLLUP = f"""{WITH_BARS}
    SELECT time_level, period_label, {_TRADED_AGGREGATES}
    FROM (SELECT *,
            unnest(['minute', 'hour', 'session', 'day', 'week', 'month', 'quarter', 'year']) AS time_level,
            unnest([strftime(ts, '%Y-%m-%d %H:%M'), strftime(ts, '%Y-%m-%d %H'),
                    strftime(ts, '%Y-%m-%d ') || {SESSION}, strftime(ts, '%Y-%m-%d'),
                    strftime(ts, '%G-W%V'), strftime(ts, '%Y-%m'),
                    strftime(ts, '%Y-Q') || quarter(ts), strftime(ts, '%Y')]) AS period_label
          FROM used)
    GROUP BY ALL"""

STOCK_ROLLUP = f"""{WITH_BARS}
    SELECT CASE grouping(exchange, sector, industry, ticker) WHEN 0 THEN 'ticker' WHEN 1 THEN 'industry'
                WHEN 3 THEN 'sector' WHEN 7 THEN 'exchange' ELSE 'all' END AS stock_level,
           exchange, sector, industry, ticker, {_TRADED_AGGREGATES}
    FROM used JOIN stocks USING (ticker)
    GROUP BY ROLLUP (exchange, sector, industry, ticker) HAVING count(*) > 0"""

WINDOW_ROLLUP = f"""{WITH_BARS}
    SELECT CASE grouping(trade_date, ticker) WHEN 0 THEN 'window' WHEN 1 THEN 'day' ELSE 'all' END
               AS window_level,
           trade_date, ticker, window_no, count(DISTINCT window_key) AS window_count,
           count(*) AS row_count, sum(volume)::BIGINT AS volume_sum,
           sum(dollar_volume) AS dollar_volume_sum
    FROM (SELECT * REPLACE (window_start_ts::DATE AS trade_date) FROM facts)
    GROUP BY GROUPING SETS ((trade_date, ticker, window_no), (trade_date), ()) HAVING count(*) > 0"""

SECTOR_SESSION_AGGREGATES = f"""{WITH_BARS}
    SELECT sector, trade_date, {SESSION} AS trading_session, sum(dollar_volume) AS dollar_volume_sum,
           count(*) AS dollar_volume_count, sum(sma_20) AS sma_20_sum
    FROM facts JOIN stocks USING (ticker) GROUP BY ALL"""

INDEX_TOTALS = f"""{WITH_BARS},
    members AS (
        SELECT DISTINCT ticker, upper({strip("entry")}) AS index_name
        FROM (SELECT ticker, unnest(regexp_split_to_array(index_membership, '[,|]')) AS entry
              FROM latest_master))
    SELECT index_name, trade_date, count(DISTINCT ticker) AS ticker_count, count(*) AS bar_count,
           sum(volume)::BIGINT AS volume_sum, sum(dollar_volume) AS dollar_volume_sum
    FROM used JOIN members USING (ticker) WHERE index_name <> '' GROUP BY ALL"""
