"""DuckDB reference queries for the dashboard jobs."""

from barcube.plans.loads_sql import LATEST_FACTS, STOCK_KEYS
from barcube.plans.shared_sql import SESSION, WITH_BARS, lattice, strip

_REQUESTS = f"""(
    SELECT request_id, cuboid,
           if(metric IN ('volume_sum', 'sma_sum', 'sma_avg'), metric, 'volume_avg') AS metric,
           if(contains(cuboid, 'company'), nullif({strip("company_name")}, ''), NULL) AS chosen_company,
           if(contains(cuboid, 'sector'), nullif({strip("sector")}, ''), NULL) AS chosen_sector,
           if(contains(cuboid, 'industry'), nullif({strip("industry")}, ''), NULL) AS chosen_industry
    FROM (SELECT * REPLACE (
              if(cuboid IN ('company', 'sector', 'industry', 'company_sector', 'company_industry',
                            'sector_industry', 'company_sector_industry'), cuboid, 'apex') AS cuboid)
          FROM dashboard_requests))"""

_MATCHES_SELECTION = """(chosen_company IS NULL OR chosen_company = company_name)
    AND (chosen_sector IS NULL OR chosen_sector = sector)
    AND (chosen_industry IS NULL OR chosen_industry = industry)"""


def metric_series_sql(facts: str, stocks: str = "stocks") -> str:
    return f"""
        SELECT request_id, minute_ts, metric,
               row_number() OVER (PARTITION BY request_id ORDER BY minute_ts) AS tick_no,
               CASE metric WHEN 'volume_sum' THEN sum(volume)::DOUBLE WHEN 'volume_avg' THEN avg(volume)
                           WHEN 'sma_sum' THEN sum(sma_20)::DOUBLE ELSE avg(sma_20) END AS metric_value
        FROM {facts} JOIN {stocks} USING (ticker), {_REQUESTS}
        WHERE {_MATCHES_SELECTION} GROUP BY request_id, minute_ts, metric"""


REQUESTED_SERIES = f"{WITH_BARS} {metric_series_sql('facts')}"

RETAINED_SERIES = f"{WITH_BARS} {metric_series_sql(f'({LATEST_FACTS})')}"

FILTER_OPTIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY request_id, dimension ORDER BY option_value) AS option_no
    FROM (SELECT DISTINCT request_id, dimension,
                 CASE dimension WHEN 'sector' THEN sector WHEN 'industry' THEN industry
                                ELSE company_name END AS option_value
          FROM {_REQUESTS}, (VALUES ('company_name'), ('sector'), ('industry')) d(dimension), stored_stocks
          WHERE is_current AND contains(cuboid, replace(dimension, '_name', ''))
            AND (dimension = 'company_name' OR chosen_company IS NULL OR chosen_company = company_name)
            AND (dimension = 'sector' OR chosen_sector IS NULL OR chosen_sector = sector)
            AND (dimension = 'industry' OR chosen_industry IS NULL OR chosen_industry = industry))
    WHERE option_value <> ''"""

LATTICE_SLICES = f"""{WITH_BARS}
    SELECT request_id, cuboid, company_name, sector, industry, metric, row_count,
           CASE metric WHEN 'volume_sum' THEN volume_sum WHEN 'volume_avg' THEN volume_avg
                       WHEN 'sma_sum' THEN sma_sum ELSE sma_avg END::DECIMAL(38,4) AS metric_value
    FROM ({lattice("facts JOIN stocks USING (ticker)")}) JOIN {_REQUESTS} USING (cuboid)
    WHERE {_MATCHES_SELECTION}"""

REQUESTED_FACTS = f"""{WITH_BARS},
    finds AS (
        SELECT 'company' AS lookup, request_id, bar_key FROM facts JOIN stocks USING (ticker)
        JOIN (SELECT request_id, nullif({strip("company_name")}, '') AS company_name FROM dashboard_requests)
            USING (company_name)
        UNION SELECT 'window', request_id, bar_key FROM facts
        JOIN (SELECT request_id, unnest(window_ids) AS window_key FROM window_id_requests) USING (window_key)
        UNION SELECT 'stock_window', request_id, bar_key FROM facts
        JOIN (SELECT request_id, upper({strip("ticker")}) AS ticker, unnest(window_nos) AS window_no, min_volume
              FROM window_requests) USING (ticker, window_no)
        WHERE volume >= coalesce(min_volume, volume))
    SELECT lookup, bar_key, count(*) AS request_count, ticker, company_name, stock_key, window_key, time_key,
           seq, close_price, volume, sma_20
    FROM finds JOIN facts USING (bar_key) JOIN stocks USING (ticker) JOIN {STOCK_KEYS} USING (ticker)
    GROUP BY ALL"""

STANDARD_CATALOG_RESULTS = f"""{WITH_BARS},
    asked AS (
        SELECT DISTINCT * FROM (SELECT request_id, upper({strip("ticker")}) AS ticker, min_volume,
                                       unnest(window_nos) AS window_no FROM window_requests)
        SEMI JOIN windows USING (ticker, window_no))
    SELECT 'window_summary' AS query_name, 'window' AS scope, request_id, window_no, NULL AS label,
           unnest(['volume_sum', 'price_range', 'closing_rsi', 'overbought_bars', 'oversold_bars'])
               AS measure,
           unnest([sum(volume)::DOUBLE, max(high_price) - min(low_price), arg_max(rsi_14, n),
                   count(*) FILTER (rsi_14 > 70), count(*) FILTER (rsi_14 < 30)]) AS value
    FROM asked JOIN facts USING (ticker, window_no) GROUP BY request_id, window_no
    UNION ALL
    SELECT 'previous_window', 'previous', request_id, asked.window_no, NULL,
           unnest(['volume_sum', 'close_price']), unnest([sum(volume)::DOUBLE, arg_max(close_price, n)])
    FROM asked JOIN facts ON facts.ticker = asked.ticker AND facts.window_no = asked.window_no - 1
    GROUP BY request_id, asked.window_no
    UNION ALL
    SELECT 'heavy_bars_by_session', 'set', request_id, NULL, label,
           unnest(['fact_rows', 'dollar_volume_sum']), unnest([count(*)::DOUBLE, sum(dollar_volume)])
    FROM (SELECT *, sector || ' / ' || {SESSION} AS label
          FROM asked JOIN facts USING (ticker, window_no) JOIN stocks USING (ticker))
    WHERE volume >= coalesce(min_volume, 1) GROUP BY request_id, label"""

# Contents of `requested_windows` as exposed to stored catalog queries, for each scope.
REQUESTED_WINDOWS = f"""{WITH_BARS},
    named AS (
        SELECT request_id, window_key AS window_id, nullif(window_key - 1, 0) AS previous_id
        FROM window_id_requests JOIN registry ON list_contains(window_ids, window_key)
        UNION SELECT request_id, window_key, previous_id
        FROM (SELECT * REPLACE (upper({strip("ticker")}) AS ticker) FROM window_requests)
        JOIN (SELECT *, lag(window_key) OVER (PARTITION BY ticker ORDER BY window_no) AS previous_id FROM registry)
            USING (ticker)
        WHERE list_contains(window_nos, window_no))
    SELECT unnest(['window', 'predecessor']) AS scope, request_id, window_id AS win_id, window_id FROM named
    UNION SELECT 'predecessor', request_id, window_id, previous_id FROM named WHERE previous_id IS NOT NULL
    UNION SELECT 'set', request_id, NULL, window_id FROM named"""
