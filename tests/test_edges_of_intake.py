"""Edge-case tests for validation, dimensions and their streaming jobs, with hand-computed expected values."""

from datetime import date

from barcube import schemas
from barcube.plans import dimensions
from barcube.streaming import intake as live
from tests.building import assign_seq, bar, stock
from tests.comparing import rows_of

MINUTES_PER_DAY = 24 * 60
ARRIVAL_INDEX_EXPR = "(seq - 1000) DIV 7"


def listed(row_id, day, ticker, **attributes):
    return {
        "row_id": row_id,
        "delivered_on": date(2025, 1, day),
        "ticker": ticker,
        **attributes,
    }


def test_scd2_creates_version_on_any_change_including_reverts_and_case_changes(run):
    sectors = [(1, "Food"), (2, "Overruled"), (2, " Food"), (4, "food"), (6, "Food")]
    master_rows = [
        listed(row_id, day, "A", sector=sector)
        for row_id, (day, sector) in enumerate(sectors)
    ]
    history_df = run(dimensions.scd2_stock_history, stock_master=master_rows)
    assert rows_of(
        history_df, "version_no", "sector", "day(eff_from)", "day(eff_to)", "is_current"
    ) == [
        (1, "Food", 1, 4, False),
        (2, "food", 4, 6, False),
        (3, "Food", 6, None, True),
    ]


def test_as_of_join_includes_eff_from_and_excludes_eff_to(run):
    stocks = [
        stock(1, "A", eff_from=date(2024, 12, 31), eff_to=date(2025, 1, 3)),
        stock(
            2, "A", eff_from=date(2025, 1, 1), eff_to=date(2025, 1, 2), is_current=False
        ),
    ]
    result_df = run(
        dimensions.bars_with_stock_as_of,
        [bar("A", day * MINUTES_PER_DAY) for day in range(5)],
        stored_stocks=stocks,
    )
    assert rows_of(result_df, ARRIVAL_INDEX_EXPR, "stock_key") == list(
        enumerate([None, 1, 2, 1, None])
    )


def test_window_covers_every_minute_in_its_range_including_overnight(run):
    # A's windows span minutes 35 to 64 and minute 40 to the next day; B's window spans minutes 36 to 65.
    bars = [
        *(bar("A", n) for n in [*range(69), MINUTES_PER_DAY + 0.5]),
        *(bar("B", n + 1.5) for n in range(65)),
    ]
    links_df = run(
        dimensions.link_minutes_to_windows,
        [*bars, bar(None, 600), bar(None, MINUTES_PER_DAY + 1)],
    )
    links_by_minute = dict(
        zip(
            [*range(69), 600, MINUTES_PER_DAY, MINUTES_PER_DAY + 1],
            (row[1:] for row in rows_of(links_df)),
            strict=True,
        )
    )
    assert [
        links_by_minute[minute]
        for minute in (
            34,
            35,
            36,
            64,
            65,
            66,
            600,
            MINUTES_PER_DAY,
            MINUTES_PER_DAY + 1,
        )
    ] == [
        *[(0, 0, None, None), (1, 1, 1, 1), (2, 2, 1, 2), (3, 2, 1, 3), (2, 2, 2, 3)],
        *[(1, 1, 3, 3)] * 3,
        (0, 0, None, None),
    ]


def test_only_valid_bars_advance_watermark_and_first_failed_check_sets_status(
    store, step
):
    first_batch = [
        bar("A", 5),
        bar("A", 9, volume=0),
        bar("A", 9, high=9, volume=0),
        bar("A", 9, high=9, volume=None),
    ]
    bars = assign_seq(
        [*first_batch, bar("A", 3), bar("A", 4), bar("A", 5), bar("B", 0)]
    )
    for batch in (bars[:4], bars[4:]):
        step(live.validate_bars(), batch)
    assert rows_of(store.read(live.VALID_BARS), ARRIVAL_INDEX_EXPR) == [
        (0,),
        (6,),
        (7,),
    ]
    statuses = ["bad_volume", "high_below_low", "incomplete", "late", "late"]
    assert rows_of(
        store.read(live.QUARANTINED_BARS), ARRIVAL_INDEX_EXPR, "status"
    ) == list(enumerate(statuses, 1))


def test_deduplication_matches_to_the_second_and_ignores_invalid_rows(store, step):
    bars = assign_seq(
        [
            bar("A", 0),
            bar("A", 1, None),
            bar("A", MINUTES_PER_DAY),
            bar(" a", 0, 99),
            bar("A", 1 / 60),
            bar("A", 1),
        ]
    )
    for batch in (bars[:3], bars[3:]):
        step(live.drop_repeats(), batch)
    assert rows_of(store.read(live.FIRST_ARRIVALS), ARRIVAL_INDEX_EXPR) == [
        (0,),
        (2,),
        (4,),
        (5,),
    ]


def test_upsert_applies_latest_row_including_blanks_and_keeps_first_eff_from(
    store, step
):
    for batch in (
        [listed(1, 9, "A", sector="Food"), listed(2, 1, "A")],
        [listed(3, 5, "a"), listed(4, 5, " ")],
    ):
        step(live.upsert_master(), batch, schemas.MASTER)
    columns = (
        "ticker",
        "sector",
        "currency",
        "day(eff_from)",
        "last_row_id",
        "rows_applied",
    )
    assert rows_of(store.read(live.CURRENT_STOCKS), *columns) == [
        ("A", "UNKNOWN", "USD", 9, 3, 3)
    ]
