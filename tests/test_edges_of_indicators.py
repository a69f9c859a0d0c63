"""Edge-case tests for indicators and signals, with hand-computed expected values."""

from decimal import Decimal

import pytest

from barcube import schemas
from barcube.streaming import indicators as live
from tests.building import assign_seq, bar, make_df, stock
from tests.comparing import rows_of

MINUTES_PER_DAY = 24 * 60
ARRIVAL_INDEX_EXPR = "(seq - 1000) DIV 7"
# A 7% gain and a 3% loss give an RSI of exactly 70; a 7% loss and a 3% gain give exactly 30.
RSI_70_CLOSES = [100, 107, 103.79]
RSI_30_CLOSES = [100, 93, 95.79]


def make_bars_from_closes(closes, ticker="A"):
    return [bar(ticker, minute, close) for minute, close in enumerate(closes)]


def collect_by_spec(df, column):
    values_by_spec = {}
    for spec_id, _, value in rows_of(df, "spec_id", "seq", column):
        values_by_spec.setdefault(spec_id, []).append(
            float(value) if isinstance(value, Decimal) else value
        )
    return values_by_spec


def test_rsi_alert_fires_only_on_zone_entry_after_warmup(spark, store, step):
    warmup_bars = make_bars_from_closes([100] * 59 + [93, 92], "EARLY")
    bars = assign_seq(
        warmup_bars + make_bars_from_closes([100] * 59 + [*RSI_30_CLOSES, 95.78, 90])
    )
    job = live.rsi_alerts(make_df(spark, [stock(1, "A")], schemas.STOCKS))
    for batch in (bars[:-2], bars[-2:-1], bars[-1:]):
        step(job, batch)
    alerts = rows_of(store.read(live.RSI_ALERTS), "seq", "sector", "zone")
    assert alerts == [(bars[index]["seq"], "Tools", "oversold") for index in (-4, -2)]
