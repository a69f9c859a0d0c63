"""Data quality jobs that route rows to valid and quarantine tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation

from barcube.functions.columns import aliased_columns, summarize
from barcube.operators import quality
from barcube.operators.indicators import compute_bar_measures
from barcube.operators.series import SeriesProfile
from barcube.schemas import MEASURES
from barcube.session import run_concurrently
from barcube.settings import IndicatorPeriods
from barcube.sources.buckets import TableBuckets
from barcube.sources.store import WriteRoute, Transaction
from barcube.warehouse.tables import LAST_ARRIVALS, RULE_VIOLATIONS

log = logging.getLogger(__name__)

CONFORMING_STOCKS = "fitting_stocks"
REJECTED_STOCKS = "rejected_stocks"
CONFORMING_BARS = "fitting_bars"
REJECTED_BARS = "rejected_bars"


def quarantine_violations(
    transaction: Transaction, violations: DataFrame
) -> dict[str, int]:
    """Append the output of `quality.rule_breaches` to `RULE_VIOLATIONS` and return the count per rule."""
    observation = Observation()
    count_columns = aliased_columns(
        **{rule: f"count_if(rule_name = '{rule}')" for rule in quality.BAR_RULES}
    )
    transaction.append(RULE_VIOLATIONS, violations.observe(observation, *count_columns))
    log.info("rule breaches: %s", observation.get)
    return observation.get


def check_delivery(
    transaction: Transaction,
    bars: DataFrame,
    arrival: tuple[str, ...],
    profile: SeriesProfile,
) -> dict[str, int]:
    """Quarantine rule violations in a batch of usable bars.

    Each ticker's first bar is checked against its last arrival from previous batches.
    """
    last_arrivals = TableBuckets(transaction, LAST_ARRIVALS, bars)
    latest_df = summarize(
        last_arrivals.with_stored(bars),
        ["ticker"],
        ts=f"max_by(ts, struct({', '.join(arrival)}))",
    )
    violations = quality.rule_breaches(bars, arrival, last_arrivals.read(), profile)
    counts, _ = run_concurrently(
        bars.sparkSession,
        lambda: quarantine_violations(transaction, violations),
        lambda: last_arrivals.replace(latest_df),
    )
    return counts


def validate_stocks(transaction: Transaction, master: DataFrame) -> dict[str, int]:
    """Split master rows into conforming and rejected tables based on the stock dimension's schema."""
    counts = transaction.route(
        quality.conform_stocks(master),
        WriteRoute(CONFORMING_STOCKS, "accepted", master.columns),
        WriteRoute(
            REJECTED_STOCKS, "NOT accepted", [*master.columns, "failed_columns"]
        ),
    )
    log.info("master rows: %s", counts)
    return counts


def validate_measures(
    transaction: Transaction,
    bars: DataFrame,
    periods: IndicatorPeriods = IndicatorPeriods(),
) -> dict[str, int]:
    """Compute measures and split bars into conforming and rejected tables based on the declared column types."""
    counts = transaction.route(
        quality.conform_measures(
            compute_bar_measures(bars, periods).drop("bar_no", "bar_total")
        ),
        WriteRoute(
            CONFORMING_BARS, "size(failed_columns) = 0", [*bars.columns, *MEASURES]
        ),
        WriteRoute(
            REJECTED_BARS,
            "size(failed_columns) > 0",
            [*bars.columns, "computed", "failed_columns"],
        ),
    )
    log.info("measured bars: %s", counts)
    return counts
