"""Build the time dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcube.functions import clock
from barcube.functions.columns import summarize
from barcube.settings import TradingHours

# SQL expression for the `clock.minute_number` of a time dimension row.
MINUTE_NUMBER = clock.minute_number(
    "CAST(concat(trade_date, ' ', trade_time) AS TIMESTAMP_NTZ)"
)


def build_time_dimension(
    bars: DataFrame, hours: TradingHours = TradingHours()
) -> DataFrame:
    """Return one row per distinct minute in the feed, including minutes with only unusable bars."""
    # Bucket with window(), which is plain arithmetic; a minute number needs a calendar conversion per row.
    bucketed_df = bars.filter("ts IS NOT NULL").selectExpr(
        "ts", "window(ts, '1 minute').start AS minute"
    )
    minutes_df = summarize(bucketed_df, ["minute"], ts="min(ts)")
    return minutes_df.selectExpr(
        f"{clock.time_key('ts')} AS time_key",
        f"{clock.trade_date('ts')} AS trade_date",
        "format_string('%02d:%02d:%02d', hour(ts), minute(ts), second(ts)) AS trade_time",
        "smallint(hour(ts)) AS hour",
        f"smallint({clock.minute_of_day('ts', hours)}) AS minute_of_day",
        f"{clock.trading_session('ts', hours)} AS trading_session",
        f"date_format({clock.trade_date('ts')}, 'EEEE') AS day_of_week",
        "smallint(weekofyear(ts)) AS week_of_year",
        "smallint(month(ts)) AS month",
        "smallint(quarter(ts)) AS quarter",
        "smallint(year(ts)) AS year",
        f"{clock.is_market_open('ts', hours)} AS is_market_open",
    )
