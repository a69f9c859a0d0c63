"""Parse delivered CSV files into typed bars."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.functions.text import literal, normalize_symbol
from barcube.schemas import BAR_VALUES
from barcube.sources.csv_records import read_headers, read_records
from barcube.sources.store import WriteRoute, Snapshot, Transaction

ACCEPTED_BARS = "accepted_bars"
REJECTED_LINES = "rejected_lines"

ACCEPTED_COLUMNS = ("file_id", "line_no", "ts", "ticker", *BAR_VALUES)
REJECTED_COLUMNS = ("file_id", "line_no", "reject_reason", "line")

# Header columns of a bar file.
_REQUIRED = ("timestamp", "ticker", "open", "high", "low", "close", "volume")
_OPTIONAL = ("trade_count",)

_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,4})?"
_INTEGER_PATTERN = r"[+-]?\d++"
_FIELD_PATTERNS = {
    "timestamp": _TIMESTAMP_PATTERN,
    **dict.fromkeys(("open", "high", "low", "close"), _NUMBER_PATTERN),
    "volume": _INTEGER_PATTERN,
    "coalesce(trade_count, '')": f"(?:{_NUMBER_PATTERN})?",
}


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank data line into a typed bar, or a `reject_reason` and the raw `line`.

    The reason is 'bad_header', 'bad_shape' or 'bad_value'. Only value formats are validated
    here; semantic validation is left to the feed's rules.
    """
    columns = (*_REQUIRED, *_OPTIONAL)
    records = read_records(
        lines, read_headers(lines, _REQUIRED, _OPTIONAL, trim_names=True), columns
    )
    fallback_count_sql = (
        f"TRY_CAST({_parse_field_sql('trade_count', 'DECIMAL(38,28)')} AS INT)"
    )
    typed = derive(
        derive(records, is_well_formed=_is_well_formed_sql()),
        ts=_parse_field_sql("timestamp", "TIMESTAMP_NTZ"),
        ticker=normalize_symbol("ticker"),
        open_price=_parse_field_sql("open", "DECIMAL(12,4)"),
        high_price=_parse_field_sql("high", "DECIMAL(12,4)"),
        low_price=_parse_field_sql("low", "DECIMAL(12,4)"),
        close_price=_parse_field_sql("close", "DECIMAL(12,4)"),
        volume=_parse_field_sql("volume", "BIGINT"),
        trade_count=rf"""CASE
            WHEN trade_count RLIKE r'\A\d{{1,9}}\z' THEN TRY_CAST(trade_count AS INT)
            WHEN trade_count <> '' THEN {fallback_count_sql} END""",
        lacks_count="coalesce(trade_count, '') = ''",
    )
    has_values = " AND ".join(
        [
            f"{name} IS NOT NULL"
            for name in ("ts", "ticker", *BAR_VALUES)
            if name != "trade_count"
        ]
        + ["(trade_count IS NOT NULL OR lacks_count)"]
    )
    validated = derive(
        typed,
        reject_reason=f"""CASE
            WHEN NOT has_header THEN 'bad_header'
            WHEN NOT has_shape THEN 'bad_shape'
            WHEN NOT ({has_values}) THEN 'bad_value' END""",
    )
    return validated.selectExpr(
        "file_id",
        "line_no",
        "reject_reason",
        *(
            f"IF(reject_reason IS NULL, {c}, NULL) AS {c}"
            for c in ("ts", "ticker", *BAR_VALUES)
        ),
        "IF(reject_reason IS NULL, NULL, line) AS line",
    )


def ingest_bar_lines(transaction: Transaction, lines: DataFrame) -> dict[str, int]:
    """Append valid bars to `ACCEPTED_BARS` and invalid lines to `REJECTED_LINES`, and return both row counts."""
    return transaction.route(
        parse_bar_lines(lines),
        WriteRoute(ACCEPTED_BARS, "reject_reason IS NULL", ACCEPTED_COLUMNS),
        WriteRoute(REJECTED_LINES, "reject_reason IS NOT NULL", REJECTED_COLUMNS),
    )


def summarize_ingested_files(snapshot: Snapshot) -> DataFrame:
    """Return the accepted and rejected row counts, total volume and time range of each ingested file."""
    accepted = snapshot.read(ACCEPTED_BARS)
    rejected = snapshot.read(REJECTED_LINES)
    return summarize(
        accepted.unionByName(rejected, allowMissingColumns=True),
        ["file_id"],
        accepted_rows="count_if(reject_reason IS NULL)",
        rejected_rows="count(reject_reason)",
        volume_sum="coalesce(sum(volume), 0)",
        first_ts="min(ts)",
        last_ts="max(ts)",
    )


def _is_well_formed_sql() -> str:
    """Build SQL that checks every field's format. No pattern matches a comma, so one regex covers all fields."""
    record_pattern = literal(rf"\A{','.join(_FIELD_PATTERNS.values())}\z")
    return f"concat_ws(',', {', '.join(_FIELD_PATTERNS)}) RLIKE {record_pattern}"


def _parse_field_sql(column: str, to_type: str) -> str:
    """Build SQL that casts a field, yielding null for malformed records. A cast alone is too permissive."""
    return f"TRY_CAST(IF(is_well_formed, {column}, NULL) AS {to_type})"
