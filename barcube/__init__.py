"""A warehouse and analytics library for one-minute market bars, built on Spark DataFrames."""

from barcube.settings import (
    IndicatorPeriods,
    LoadSettings,
    RsiZones,
    TradingHours,
    WindowGeometry,
)

__all__ = [
    "IndicatorPeriods",
    "LoadSettings",
    "RsiZones",
    "TradingHours",
    "WindowGeometry",
]
