"""Exact price arithmetic.

Prices become whole numbers of ticks of 0.0001. Sums of ticks don't depend on the order of
addition, and are several times cheaper than sums of wide decimals.
"""

TICKS_PER_UNIT = 10_000


def to_ticks(price: str) -> str:
    return f"CAST(({price}) * {TICKS_PER_UNIT} AS BIGINT)"


def from_ticks(ticks: str, precision: int = 12) -> str:
    """Ticks as a decimal with four places, or null if they don't fit `precision` digits."""
    return f"TRY_CAST(({ticks}) * 0.0001 AS DECIMAL({precision},4))"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """The exact quotient of two whole numbers, rounded half away from zero."""
    half_step = f"IF(({dividend}) < 0, -abs({divisor}), abs({divisor}))"
    return f"((2 * ({dividend}) + {half_step}) DIV (2 * ({divisor})))"


def round_half_away_from_zero(number: str) -> str:
    """A double rounded half away from zero, without the detour through text that `round` takes."""
    return f"CAST({number} + IF({number} < 0, -0.5D, 0.5D) AS BIGINT)"


def relative_change(ticks: str, earlier_ticks: str) -> str:
    """The unrounded change as a fraction of the earlier price; null if that is null or zero."""
    return f"try_divide({ticks} - {earlier_ticks}, {earlier_ticks})"


def rounded_change(ticks: str, earlier_ticks: str) -> str:
    """`relative_change`, rounded exactly to six places."""
    millionths = rounded_quotient(
        f"({ticks} - {earlier_ticks}) * 1000000", earlier_ticks
    )
    return f"TRY_CAST(IF({earlier_ticks} <> 0, {millionths}, NULL) * 0.000001 AS DECIMAL(18,6))"


def dollar_volume(price: str = "close_price", volume: str = "volume") -> str:
    return f"CAST({price} * {volume} AS DECIMAL(38,2))"
