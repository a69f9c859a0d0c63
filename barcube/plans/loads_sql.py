"""DuckDB reference queries for the load jobs."""

from barcube.plans import CUTOVER
from barcube.plans.intake_sql import MASTER_RECORDS, PARSED_BAR_LINES, PRESET_STOCKS
from barcube.plans.shared_sql import (
    BAR_VALUES,
    MEASURES,
    STUBS,
    WITH_BARS,
    lattice,
    window_ctes_sql,
)

LATEST_FACTS = "SELECT * FROM facts ORDER BY time_key DESC, bar_key DESC LIMIT 30"

ACCEPTED_BARS = f"SELECT * FROM ({PARSED_BAR_LINES}) WHERE reject_reason IS NULL"


def lattice_from_files_sql(order_by: str) -> str:
    return f"""
    WITH accepted AS ({ACCEPTED_BARS}), {window_ctes_sql("accepted", order_by)},
    listed AS (
        SELECT * FROM (SELECT * FROM ({MASTER_RECORDS}) UNION ALL BY NAME SELECT * FROM ({PRESET_STOCKS}))
        QUALIFY row_number() OVER (PARTITION BY ticker
                                   ORDER BY file_id DESC NULLS LAST, line_no DESC, preset_id DESC) = 1),
    classified AS (
        SELECT ts, volume, sma_20, coalesce(company_name, ticker) AS company_name,
               coalesce(sector, 'UNKNOWN') AS sector, coalesce(industry, 'UNKNOWN') AS industry
        FROM facts LEFT JOIN listed USING (ticker))
    {lattice("classified")}"""


LATTICE_FROM_FILES = lattice_from_files_sql("ts, file_id, line_no")

LOAD_COUNTS = f"""{WITH_BARS}
    SELECT (SELECT count(*) FROM bars) AS rows_read,
           (SELECT count(*) FROM bars ANTI JOIN used USING (seq)) AS rows_rejected,
           (SELECT count(DISTINCT ticker) FROM used) AS tickers,
           (SELECT count(DISTINCT date_trunc('minute', ts)) FROM bars) AS time_rows,
           (SELECT count(*) FROM windows) AS windows_closed,
           (SELECT count(*) FROM facts) AS facts_written,
           (SELECT count(*) FROM ({LATEST_FACTS})) AS facts_stored,
           (SELECT count(DISTINCT seq) FROM facts) AS bars_in_windows,
           (SELECT count(*) FROM used ANTI JOIN facts USING (seq)) AS bars_outside_windows"""

STOCK_KEYS = f"(SELECT ticker, stock_key FROM current_stocks UNION ALL SELECT ticker, stock_key FROM ({STUBS}))"

FACT_TABLE = f"""{WITH_BARS}
    SELECT bar_key, time_key, stock_key, window_key, seq, {BAR_VALUES}, {MEASURES},
           place = 1 AS is_window_first_bar, place = 30 AS is_window_last_bar,
           window_end_ts AS ingestion_ts
    FROM facts JOIN {STOCK_KEYS} USING (ticker)"""

RETAINED_FACTS = f"""{WITH_BARS}
    SELECT bar_key, time_key, window_key, ticker, seq, close_price, volume FROM ({LATEST_FACTS})"""

INCREMENTAL_LOAD_WINDOWS = f"""{WITH_BARS}
    SELECT ticker, window_no, if(window_end_ts < '{CUTOVER}', 1, 2) AS run_no,
           window_start_ts, window_end_ts, sum(volume)::BIGINT AS volume_sum,
           arg_max(vwap, n) AS vwap, arg_max(sma_20, n) AS sma_20,
           arg_max(ema_9, n) AS ema_9, arg_max(rsi_14, n) AS rsi_14
    FROM facts GROUP BY ALL"""

PROGRESS_BY_STAGE = f"""{WITH_BARS}
    SELECT stage, ticker, count(DISTINCT window_no) AS window_count, count(*) AS fact_rows,
           sum(volume)::BIGINT AS volume_sum, sum(sma_20) AS sma_sum, max(ts) AS last_window_end_ts
    FROM facts, (VALUES ('stopped'), ('finished')) stages(stage)
    WHERE stage = 'finished' OR window_end_ts < '2024-12-31' GROUP BY ALL"""

RESTATED_LATTICE = f"{WITH_BARS} {lattice('facts JOIN reclassified USING (ticker)')}"


def lattice_changes_sql(current_sql: str, previous_sql: str) -> str:
    return f"""
    SELECT later.*, later.row_count - coalesce(earlier.row_count, 0) AS row_count_change,
           later.volume_sum - coalesce(earlier.volume_sum, 0) AS volume_change,
           later.sma_sum - coalesce(earlier.sma_sum, 0) AS sma_change
    FROM ({current_sql}) later LEFT JOIN ({previous_sql}) earlier
      ON [later.cuboid, later.company_name, later.sector, later.industry]
         IS NOT DISTINCT FROM [earlier.cuboid, earlier.company_name, earlier.sector, earlier.industry]"""


_LOADED_LATTICE = lattice("facts JOIN stocks USING (ticker)")

RESTATED_LATTICE_CHANGES = f"{WITH_BARS} {lattice_changes_sql(lattice('facts JOIN reclassified USING (ticker)'), _LOADED_LATTICE)}"

BACKFILLED_LATTICE = f"""{WITH_BARS},
    punctual AS (SELECT * FROM used QUALIFY ts = max(ts) OVER (PARTITION BY ticker ORDER BY seq))
    {lattice_changes_sql(_LOADED_LATTICE, f"WITH {window_ctes_sql('punctual', 'ts, seq')} {_LOADED_LATTICE}")}"""

ROWS_PER_TABLE = f"""{WITH_BARS}
    SELECT *, row_count AS rows_on_disk FROM (
        SELECT 'dim_stock' AS table_name, count(*) + (SELECT count(*) FROM ({STUBS})) AS row_count
        FROM stored_stocks
        UNION ALL SELECT 'dim_time', count(DISTINCT date_trunc('minute', ts)) FROM bars
        UNION ALL SELECT 'dim_window', count(*) FROM windows
        UNION ALL SELECT 'fact_stock_bar', count(*) FROM ({LATEST_FACTS})
        UNION ALL SELECT 'cuboids', count(*) FROM ({lattice("facts JOIN stocks USING (ticker)")}))"""

_SYNC_CUTOFF_DATES = {1: "2024-12-31", 2: "2025-01-03", 3: "infinity", 4: "infinity"}


def _database_rows_sql(sync_no: int) -> str:
    """Build SQL for all database rows after a sync. Only cuboid rows are ever updated, versioned by fact count."""
    is_closed = f"window_end_ts < '{_SYNC_CUTOFF_DATES[sync_no]}'"
    return f"""
        SELECT {sync_no} AS sync_no, * FROM (
            SELECT 'fact_stock_bar' AS table_name, bar_key::VARCHAR AS row_key, 0 AS version, volume, sma_20
            FROM (FROM facts WHERE {is_closed} ORDER BY time_key DESC, bar_key DESC LIMIT 30)
            UNION ALL SELECT cuboid, to_json([company_name, sector, industry])::VARCHAR, row_count, volume_sum, sma_sum
            FROM ({lattice(f"facts JOIN stocks USING (ticker) WHERE {is_closed}")})
            UNION ALL SELECT 'dim_window', window_key::VARCHAR, 0, NULL, NULL FROM registry WHERE {is_closed}
            UNION ALL SELECT DISTINCT 'dim_time', date_trunc('minute', ts)::VARCHAR, 0, NULL::INT, NULL::INT
            FROM bars WHERE ts < '{_SYNC_CUTOFF_DATES[sync_no]}'
            UNION ALL SELECT 'dim_stock', stock_key::VARCHAR, 0, NULL, NULL FROM stored_stocks
            UNION ALL SELECT 'dim_stock', 'stub ' || ticker, 0, NULL, NULL
            FROM windows ANTI JOIN current_stocks USING (ticker) WHERE window_no = 1 AND {is_closed})"""


CHANGES_PER_SYNC = f"""{WITH_BARS},
    held AS (FROM ({" UNION ALL ".join(map(_database_rows_sql, _SYNC_CUTOFF_DATES))})),
    compared AS (
        FROM held FULL JOIN (SELECT sync_no + 1 AS sync_no, table_name, row_key, version AS was FROM held)
        USING (sync_no, table_name, row_key))
    SELECT sync_no::INT AS sync_no, table_name, count(version) FILTER (was IS NULL) AS rows_inserted,
           count(*) FILTER (was <> version) AS rows_updated, count(was) FILTER (version IS NULL) AS rows_deleted,
           count(version) AS row_count,
           if(table_name LIKE 'dim%', NULL, coalesce(sum(volume), 0))::BIGINT AS volume_sum,
           if(table_name LIKE 'dim%', NULL, coalesce(sum(sma_20), 0))::DECIMAL(38,4) AS sma_sum
    FROM (SELECT range AS sync_no, unnest([
              'dim_stock', 'dim_time', 'dim_window', 'fact_stock_bar', 'apex', 'company', 'sector', 'industry',
              'company_sector', 'company_industry', 'sector_industry', 'company_sector_industry']) AS table_name
          FROM range(1, 5))
    LEFT JOIN compared USING (sync_no, table_name) GROUP BY sync_no, table_name"""
