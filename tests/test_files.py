"""Tests for reading CSV and XML files. All input lines are synthetic, and many are deliberately malformed."""

import gzip
import logging
from datetime import datetime
from decimal import Decimal

import pytest

from barcube import schemas
from barcube.sources.bar_files import parse_bar_lines
from barcube.sources.lines import read_lines
from barcube.sources.master_files import parse_master_lines
from barcube.sources.presets import parse_presets, read_presets
from tests.awkward_data import BYTE_ORDER_MARK, NO_BREAK_SPACE
from tests.building import make_line_rows, make_df
from tests.comparing import rows_of

VALID_RECORD = {
    "timestamp": "2025-01-02 09:30:00",
    "ticker": "NA",
    "open": "1",
    "high": "2",
    "low": "3",
    "close": "4",
    "volume": "5",
    "trade_count": "6",
}
REJECTED = object()

# Each case is (input field, raw text, output column, expected value).
FIELD_CASES = [
    ("timestamp", " 2024-02-29 23:59:59\t", "ts", datetime(2024, 2, 29, 23, 59, 59)),
    *(
        ("timestamp", text, "ts", REJECTED)
        for text in ["2025-02-29 09:30:00", "2025-01-02 24:00:00"]
    ),
    *(
        ("timestamp", text, "ts", REJECTED)
        for text in ["2025-01-02", "2025-1-2 9:30:00", ""]
    ),
    *(
        ("timestamp", text, "ts", REJECTED)
        for text in ["2025-01-02T09:30:00", "2025-01-02 09:30:60"]
    ),
    ("ticker", f' "{NO_BREAK_SPACE}a,""b"" " ', "ticker", 'A,"B"'),
    ("ticker", '""', "ticker", REJECTED),
    ("close", "1.00005", "close_price", Decimal("1.0001")),
    ("close", "-1.00005", "close_price", Decimal("-1.0001")),
    ("close", "+.5e2", "close_price", Decimal("50")),
    ("close", "99999999.99994", "close_price", Decimal("99999999.9999")),
    ("close", "0" * 60 + "7." + "3" * 60, "close_price", Decimal("7.3333")),
    *(("close", text, "close_price", REJECTED) for text in ["99999999.99995", "1e400"]),
    *(("close", text, "close_price", REJECTED) for text in ["NaN", "inf", "1d", "1 2"]),
    ("volume", "-0012", "volume", -12),
    ("volume", "+9223372036854775807", "volume", 2**63 - 1),
    *(
        ("volume", text, "volume", REJECTED)
        for text in ["9223372036854775808", "12.0", "1e3", '"1,200"']
    ),
    ("trade_count", "12.7", "trade_count", 12),
    ("trade_count", "-0.9", "trade_count", 0),
    ("trade_count", "2147483647.9", "trade_count", 2**31 - 1),
    ("trade_count", " ", "trade_count", None),
    *(
        ("trade_count", text, "trade_count", REJECTED)
        for text in ["2147483648", "few", "NaN"]
    ),
]


def make_lines_df(spark, *files):
    return make_df(spark, make_line_rows(*files), schemas.LINES)


def test_validates_format_of_each_field(spark):
    data_lines = [
        ",".join({**VALID_RECORD, field: text}.values())
        for field, text, _, _ in FIELD_CASES
    ]
    parsed = (
        parse_bar_lines(make_lines_df(spark, [",".join(VALID_RECORD), *data_lines]))
        .toArrow()
        .sort_by("line_no")
    )
    for row, line, (_, _, column, value) in zip(
        parsed.to_pylist(), data_lines, FIELD_CASES, strict=True
    ):
        expected = (
            ("bad_value", None, line) if value is REJECTED else (None, value, None)
        )
        assert (row["reject_reason"], row[column], row["line"]) == expected, line


def test_rejects_lines_with_first_applicable_reason(spark):
    header = ",".join(VALID_RECORD)
    valid_line = ",".join(VALID_RECORD.values())
    lines_df = make_lines_df(
        spark,
        [
            header,
            valid_line + ",",
            "nonsense",
            header,
            BYTE_ORDER_MARK + " \r",
            None,
            valid_line + "\r",
            '"x,' + '""' * 50_000,
        ],
        [header.replace("volume", "Volume"), valid_line, "nonsense"],
    )
    assert rows_of(
        parse_bar_lines(lines_df), "file_id", "line_no", "reject_reason"
    ) == [
        (100, 2, "bad_shape"),
        (100, 3, "bad_shape"),
        (100, 4, "bad_value"),
        (100, 7, None),
        (100, 8, "bad_shape"),
        (200, 2, "bad_header"),
        (200, 3, "bad_header"),
    ]


def test_preserves_line_numbers_across_file_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 3000)
    set_conf("spark.sql.files.openCostInBytes", 0)
    lines = [f"line {n}\r" if n % 7 else "" for n in range(2000)]
    (tmp_path / "a [1] 100%.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"one\ntwo\n"))
    assert rows_of(read_lines(spark, str(tmp_path))) == [
        *((1, line_no, line) for line_no, line in enumerate(lines, 1)),
        (2, 1, "one"),
        (2, 2, "two"),
    ]


@pytest.mark.parametrize("name", ["absent", ".", "*.csv"])
def test_missing_input_raises_file_not_found(spark, tmp_path, name):
    with pytest.raises(FileNotFoundError):
        read_lines(spark, str(tmp_path / name))


def test_master_files_missing_columns_are_skipped_with_warning(spark, caplog):
    lines_df = make_lines_df(
        spark,
        ["ticker,company_name,exchange", "A,Skipped,NYSE"],
        [
            "note,ticker,company_name,sector,industry,exchange,sector\r",
            ',na, ,"Food, ""Drink""",NA,,x\r',
            ", ,,,,,",
        ],
    )
    with caplog.at_level(logging.WARNING):
        records = rows_of(parse_master_lines(lines_df))
    assert records == [
        (200, 2, "NA", "NA", 'Food, "Drink"', "NA", "UNKNOWN", "USD", "UNKNOWN", "")
    ]
    assert caplog.messages == [
        "skipping master file 100, which lacks the columns sector, industry"
    ]


def test_only_well_formed_stock_elements_become_presets(spark):
    elements = [
        """<stock company=' &lt;A&#66;&gt; "/>" ' ticker=" a " currency=""/>""",
        '<?xml version="1.0"?><!-- note --><stock\n ticker="NA"></stock>\n',
        '<stock ticker="B"/>left over',
        '<stock ticker="B"/><stock ticker="C"/>',
        '<stocks ticker="B"/>',
        '<stock ticker="B" company="A & B"/>',
        '<stock ticker="B" ticker="C"/>',
        '<stock ticker="B">',
        '<stock ticker=" "/>',
    ]
    assert rows_of(
        parse_presets(make_df(spark, enumerate(elements, 1), schemas.PRESETS))
    ) == [
        (1, "A", ' <AB> "/>" ', None, None, None, "", "LARGE", ""),
        (2, "NA", None, None, None, None, "USD", "LARGE", ""),
    ]


def test_reads_presets_at_any_xml_nesting_depth(spark, tmp_path):
    path = tmp_path / "schema.xml"
    elements = '<stock ticker="b" sector="Food"/> <stock ticker="A"/>'
    path.write_text(f"<schema><presets>\n{elements}</presets></schema>")
    assert rows_of(
        read_presets(spark, str(path)), "preset_id", "ticker", "sector", "currency"
    ) == [
        (1, "B", "Food", "USD"),
        (2, "A", None, "USD"),
    ]
