"""Small synthetic input tables that cover edge cases for the tests."""

import random
from datetime import date, datetime, timedelta

from tests.building import (
    MARKET_OPEN,
    assign_seq,
    bar,
    to_csv_lines,
    make_line_rows,
    generate_random_walk,
    stock,
)

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def generate_edge_case_bars(seed=0):
    rng = random.Random(seed)
    bars = [
        *generate_random_walk("HOT", 500, seed, step=timedelta(seconds=20)),
        *generate_random_walk(
            "HOT", 300, seed + 1, datetime(2024, 12, 31, 15, 59, 59), timedelta(0)
        ),
        *generate_random_walk("HOT", 100, seed + 2, datetime(2025, 1, 3, 15, 0)),
        *generate_random_walk("NA", 140, seed),
        *generate_random_walk("PEER", 131, seed, MARKET_OPEN + timedelta(minutes=20)),
        *generate_random_walk("ØRN", 120, seed, datetime(2024, 12, 31, 22, 40)),
        *generate_random_walk("SPARSE", 90, seed, step=timedelta(minutes=97)),
        *generate_random_walk("EDGE64", 64, seed, step=timedelta(minutes=5)),
        *generate_random_walk("EDGE65", 65, seed, step=timedelta(minutes=5, seconds=1)),
        # These timestamps cover New York's spring-forward DST gap, so most don't exist in that time zone.
        *generate_random_walk("SPRING", 70, seed, datetime(2025, 3, 9, 1, 45)),
        *(bar("FLAT", minute, 7) for minute in range(110)),
        *(bar("HUGE", minute, 99999999.9999, 10**15) for minute in range(3)),
        *(
            bar("WILD", minute, close)
            for minute, close in enumerate([0.0001, 5000, 0, 3, -2, 100, 110, 99])
        ),
        *(
            bar("SHORT", minute, 10 + minute, volume)
            for minute, volume in enumerate([0, -5, 5, 1, -9, 20])
        ),
        bar("LONGER.THAN.TEN", 0),
    ]
    for row in rng.sample(
        [row for row in bars if row["ticker"] in ("HOT", "NA", "ØRN")], 60
    ):
        overrides = rng.choice(
            [
                {},
                {"volume": rng.choice([0, -300])},
                {"close_price": row["close_price"] * rng.choice([0, 10, 1000])},
                {"high_price": row["low_price"] - 1},
                {
                    "ticker": f"{IDEOGRAPHIC_SPACE}{row['ticker'].lower()}\t{NO_BREAK_SPACE}"
                },
                {"ticker": rng.choice(["", NO_BREAK_SPACE])},
                {rng.choice(list(row)): None},
            ]
        )
        bars.append({**row, **overrides})

    def simulate_arrival_time(row):
        delay = rng.choice([0] * 30 + [1, 10, 11, 3000])
        return (row["ts"] or MARKET_OPEN) + timedelta(minutes=delay)

    bars = assign_seq(sorted(bars, key=simulate_arrival_time))
    rng.shuffle(bars)
    return bars


def generate_edge_case_tables(seed=0):
    bars = generate_edge_case_bars(seed)
    stored_stocks = [
        stock(3, "HOT", "Hub Works", eff_to=date(2024, 12, 31), is_current=False),
        stock(5, "HOT", "Hub & Spoke", eff_from=date(2024, 12, 30)),
        stock(9, "HOT", "Hub 'n' Spoke 商会 " + "x" * 1500, eff_from=date(2025, 1, 2)),
        stock(10, "NA", "Hub Works", exchange="LSE"),
        stock(11, "PEER", "Hub Works", sector="", market_cap_tier=None),
        stock(12, "FLAT", sector=None, company_name=None),
        stock(14, "ØRN", is_current=None),
        stock(15, "sparse", sector="Food", industry="Bread", market_cap_tier=""),
        stock(20, "EDGE65", sector="tools", industry=None),
    ]
    master = [
        (
            1,
            date(2024, 11, 1),
            " hot ",
            "Hub & Spoke",
            "Wheels",
            "Hubs",
            "NYSE",
            "",
            "MID",
            "A,b| a ||",
        ),
        (
            4,
            date(2024, 12, 1),
            "HOT",
            "Spoke Co.",
            "Wheels",
            "Hubs",
            "nyse",
            "USD",
            None,
            "A|B",
        ),
        (
            6,
            date(2024, 12, 1),
            "NEW",
            None,
            NO_BREAK_SPACE,
            "NA",
            "NASDAQ",
            "EURO",
            "HUGE",
            None,
        ),
        (
            7,
            date(2024, 11, 15),
            "NA",
            "Hub Works",
            "Tools",
            "Hammers",
            "LSE",
            "USD",
            "MID",
            "",
        ),
        (
            8,
            date(2024, 12, 9),
            "HOT",
            "Hub & Spoke",
            "Wheels",
            "Hubs",
            "NYSE",
            "USD",
            "MID",
            "A,b| a ||",
        ),
        (
            9,
            date(2024, 12, 9),
            "\t",
            "Nobody",
            "Food",
            "Bread",
            "NYSE",
            "USD",
            "MID",
            "A",
        ),
        (
            12,
            date(2024, 11, 2),
            "ørn",
            "Spoke Co.",
            "é" * 51,
            "é" * 80,
            "AMEX",
            "USD",
            "MID",
            "B," * 11,
        ),
        (13, date(2024, 11, 2), None, None, None, None, None, None, None, None),
    ]
    bar_files = make_line_rows(
        to_csv_lines(bars[:900]),
        [BYTE_ORDER_MARK + line + "\r" for line in to_csv_lines(bars[900:])],
        [
            'volume, "close" ,low,high,open,ticker,timestamp,ticker',
            '5,1,1,1,1,"A,B",2025-01-02 10:00:00,ignored',
            '"1,200",1,1,1,1,A,2025-01-02 10:00:00,',
            "5,NaN,1,1,1,A,2025-01-02 10:00:00,",
            "5,1,1,1,1,A,2025-02-30 10:00:00,",
            "5,1,1",
            None,
            " ",
        ],
        ["timestamp,ticker,open", "2025-01-02 10:00:00,A,1"],
        [None, "anything"],
    )
    master_files = make_line_rows(
        [
            BYTE_ORDER_MARK + "exchange,industry,sector,company_name,ticker\r",
            'NYSE,,"Food, Drink","""Q"" Ltd", na\r',
            "x",
        ],
        ["ticker,company_name", "HOT,Skipped"],
    )
    presets = [
        (1, '<stock ticker=" hot" company="First"/>'),
        (2, "<stock sector='' ticker='SPARSE' company='A &amp; B' currency=''/>"),
        (3, '<stock ticker="CUT" company="Cut'),
        (4, '<stock ticker="ONLY"/>'),
        (5, '<stock ticker="sparse" sector="Food"/>'),
        (6, None),
    ]
    return {
        "bars": bars,
        "bar_lines": [*bar_files, (900, 2, "a file without a first line")],
        "stored_stocks": stored_stocks,
        "stock_master": master,
        "master_lines": master_files,
        "stock_presets": presets,
        "window_requests": [
            (1, " hot", [1, 2, 2, None, 0, -4, 100, 2**62], None),
            (1, " hot", [1, 2, 2, None, 0, -4, 100, 2**62], None),
            (2, "NA", [3, 17], 500),
            (3, "NA", [1], 10**9),
            (4, None, [1], None),
            (5, "EDGE65", None, None),
            (6, "EDGE65", [2], None),
        ],
        "window_id_requests": [
            *[(1, [1, 2, 2, None, 0, -(2**63), 2**62])] * 2,
            (7, [2, 9]),
            (8, None),
            (9, []),
        ],
        "dashboard_requests": [
            (1, None, None, "Hub Works", None, None),
            (2, "company", "sma_sum", f"{NO_BREAK_SPACE}Hub Works ", "Food", None),
            (3, "sector", "volume_sum", None, "UNKNOWN", None),
            (4, "company_sector_industry", "sma_avg", "", "Tools", "Hammers"),
            (5, "sector_industry", "nonsense", None, "tools", None),
            (6, "Sector", "sma_avg", None, "Nothing", None),
            (7, "company_industry", "sma_avg", None, None, "Nothing"),
        ],
        "window_specs": [
            (1, 30, 5, 60, 20),
            (2, 7, 3, 0, 5),
            (3, 2, 9, 4, 0),
            (4, 5, 5, 0, 6),
            (5, 1, 1, 0, -1),
            (6, 5, 0, 0, 1),
            (7, 5, 5, 0, None),
        ],
        "indicator_specs": [
            *(
                (n, kind, None)
                for n, kind in enumerate(["SMA", "EMA", "RSI", "sma", None], 1)
            ),
            *((n, kind, 1) for n, kind in enumerate(["SMA", "EMA", "RSI"], 11)),
            *((n, kind, 2**31 - 2) for n, kind in enumerate(["SMA", "EMA", "RSI"], 21)),
            (31, "SMA", 20),
            (32, "EMA", 0),
        ],
    }
