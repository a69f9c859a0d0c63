"""Date and time expressions in exchange-local time.

Bars use `timestamp_ntz`. These functions avoid Spark's `date_trunc` and `date_format`, which convert
through the session time zone and shift values around daylight saving transitions.
"""

from datetime import date, datetime, time

from barcube.settings import TradingHours

MINUTES_PER_DAY = 24 * 60
_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def timestamp_literal(value: date | datetime) -> str:
    return f"TIMESTAMP_NTZ'{value}'"


def trade_date(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


def minute_number(ts: str) -> str:
    """Return whole minutes since a fixed midnight epoch, a cheap key for grouping and arithmetic."""
    return f"CAST(CAST({ts} - {_ORIGIN} AS INTERVAL MINUTE) AS BIGINT)"


def minute_start(minute_no: str) -> str:
    """Convert a `minute_number` to the timestamp at the start of that minute."""
    return f"({_ORIGIN} + CAST({minute_no} AS INTERVAL MINUTE))"


def time_key(ts: str) -> str:
    """Convert a timestamp to an integer key in yyyyMMddHHmm format."""
    date_key = f"year({ts}) * 10000L + month({ts}) * 100 + day({ts})"
    return f"(({date_key}) * 10000 + hour({ts}) * 100 + minute({ts}))"


def minutes_between(start: time, end: time) -> int:
    return (end.hour - start.hour) * 60 + end.minute - start.minute


def regular_minutes(hours: TradingHours = TradingHours()) -> int:
    return minutes_between(hours.opens, hours.closes)


def minute_of_day(ts: str, hours: TradingHours = TradingHours()) -> str:
    """Return minutes since the market open, negative for pre-market timestamps."""
    return f"(hour({ts}) * 60 + minute({ts}) - {minutes_between(time(), hours.opens)})"


def is_market_open(ts: str, hours: TradingHours = TradingHours()) -> str:
    minute = minute_of_day(ts, hours)
    return f"({minute} >= 0 AND {minute} < {regular_minutes(hours)})"


def trading_session(ts: str, hours: TradingHours = TradingHours()) -> str:
    minute = minute_of_day(ts, hours)
    return f"""CASE
        WHEN {minute} < 0 THEN 'PRE'
        WHEN {minute} < {minutes_between(hours.opens, hours.closing_starts)} THEN 'OPEN'
        WHEN {minute} < {regular_minutes(hours)} THEN 'CLOSE'
        ELSE 'AFTER' END"""
