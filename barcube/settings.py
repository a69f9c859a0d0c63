"""User settings for window geometry, indicator periods, trading hours, file ingestion and retention."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, field
from datetime import date, datetime, time
from typing import Literal

from barcube.schemas import PRICES

# The mean of high, low and close.
TYPICAL_PRICE = "typical"


@dataclass(frozen=True)
class WindowGeometry:
    """Parameters of a ticker's count-based windows, all measured in bars.

    Window k (1-based) ends at bar `warmup + k * slide` and contains the last `size` bars up to and
    including it. The window closes once that bar arrives, provided it has at least `min_bars` bars.
    """

    size: int = 30
    slide: int = 5
    warmup: int = 60
    min_bars: int = 20

    def __post_init__(self) -> None:
        if self.size < 1 or self.slide < 1 or self.warmup < 0:
            raise ValueError(
                f"size and slide must be positive and warmup not negative: {self}"
            )

    @property
    def kind(self) -> str:
        return "TUMBLING" if self.slide == self.size else "SLIDING"

    @property
    def ever_closes(self) -> bool:
        return self.min_bars <= self.size

    @property
    def first_window(self) -> int:
        """The number of the first window that ends at or after bar `min_bars`."""
        return max(1, -((self.warmup - self.min_bars) // self.slide))

    @property
    def first_closing_bar(self) -> int:
        return self.warmup + self.first_window * self.slide


@dataclass(frozen=True)
class IndicatorPeriods:
    """Lookback period (in bars) and input price column for each indicator.

    The output columns are always named `sma_20`, `ema_9` and `rsi_14`, regardless of these settings.
    """

    sma: int = 20
    ema: int = 9
    rsi: int = 14
    sma_price: str = "close_price"
    ema_price: str = "close_price"
    rsi_price: str = "close_price"
    vwap_price: str = TYPICAL_PRICE

    def __post_init__(self) -> None:
        if min(self.sma, self.ema, self.rsi) < 1:
            raise ValueError(f"periods must be positive: {self}")
        if not {
            self.sma_price,
            self.ema_price,
            self.rsi_price,
            *self.vwap_prices,
        } <= set(PRICES):
            raise ValueError(f"prices must be among {PRICES}: {self}")

    @property
    def vwap_prices(self) -> tuple[str, ...]:
        """The columns averaged to get the input price for VWAP."""
        return PRICES[1:] if self.vwap_price == TYPICAL_PRICE else (self.vwap_price,)


@dataclass(frozen=True)
class RsiZones:
    """RSI thresholds for classifying a bar as overbought or oversold. Both are exclusive."""

    overbought: float = 70
    oversold: float = 30


@dataclass(frozen=True)
class TradingHours:
    """Boundaries between the PRE, OPEN, CLOSE and AFTER sessions, in exchange local time."""

    opens: time = time(9, 30)
    closing_starts: time = time(15, 50)
    closes: time = time(16, 0)

    def __post_init__(self) -> None:
        if not self.opens <= self.closing_starts <= self.closes:
            raise ValueError(f"session bounds are out of order: {self}")


@dataclass(frozen=True)
class FileIngestPolicy:
    """Completeness and change detection rules for input files.

    An unterminated last line or the tail of a compressed file may be a partial write. Either is ingested only
    after the file has been unmodified for `settle_seconds`; 0 assumes files are complete on arrival. Previously
    seen files are compared by content, unless `trust_stamps` is set and their size and modification time match.
    """

    settle_seconds: float = 60
    trust_stamps: bool = False

    def __post_init__(self) -> None:
        if self.settle_seconds < 0:
            raise ValueError("settle_seconds must not be negative")


@dataclass(frozen=True)
class LoadSettings:
    """Settings for loading bars into a warehouse.

    `keep_latest` is the number of fact rows retained across all tickers; zero or less retains
    all rows. `run_date` is the effective date of new stocks. `load_time` is the load timestamp
    written to fact rows; "now" uses the processing time of each delivery or batch. If unset, each
    fact uses its window end time, which makes loads reproducible.

    `check_keys` fails the load before commit if any fact has invalid keys. `allow_backfill` retains
    all bars and per-ticker totals, which are required to backfill late bars. `follow_stocks` moves
    a reclassified stock's full history to its new groups in the cuboids.
    """

    window: WindowGeometry = WindowGeometry()
    indicators: IndicatorPeriods = IndicatorPeriods()
    hours: TradingHours = TradingHours()
    maintain_cuboids: bool = True
    keep_latest: int = 30
    run_date: date = field(default_factory=date.today)
    load_time: datetime | Literal["now"] | None = None
    check_keys: bool = False
    allow_backfill: bool = False
    files: FileIngestPolicy = FileIngestPolicy()
    follow_stocks: bool = False

    def __post_init__(self) -> None:
        if self.allow_backfill and self.keep_latest > 0:
            raise ValueError("a backfill withdraws facts, so it needs keep_latest = 0")
        if isinstance(self.load_time, str) and self.load_time != "now":
            raise ValueError('load_time must be a date and time, or "now"')

    def stamp(self) -> datetime | None:
        """Return the load timestamp, resolving "now" to the current time."""
        return datetime.now() if self.load_time == "now" else self.load_time

    @classmethod
    def from_toml(cls, text: str) -> LoadSettings:
        """Parse settings from TOML, with optional `window`, `indicators`, `hours` and `files` tables."""
        config = tomllib.loads(text)
        return cls(
            window=WindowGeometry(**config.pop("window", {})),
            indicators=IndicatorPeriods(**config.pop("indicators", {})),
            hours=TradingHours(**config.pop("hours", {})),
            files=FileIngestPolicy(**config.pop("files", {})),
            **config,
        )
