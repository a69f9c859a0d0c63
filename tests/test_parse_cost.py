"""A single regex match validates a bar line's values as strictly as one match per field."""

from barcube import schemas
from barcube.sources.bar_files import parse_bar_lines
from tests.building import to_csv_lines, make_line_rows, make_df
from tests.comparing import rows_of

# Keys are the fields after the timestamp and ticker. They are synthetic, and most are deliberately malformed.
EXPECTED_PARSE_RESULTS = {
    "1,2,1,2,7,12": (None, 12),
    "1,2,1,2,7,": (None, None),
    "1,2,1,2,7,12.9\r": (None, 12),
    "1,2,1,\ufeff2,7,1e2": (None, 100),
    "1,2,1,2,7,2147483647": (None, 2147483647),
    "1,2,1,2,7,2147483648": ("bad_value", None),
    "1,2,1,2,7,x": ("bad_value", None),
    "1,2,1,2,7.0,3": ("bad_value", None),
    '"1,2",,1,2,7,3': ("bad_value", None),
    '"1,2",1,2,7,3': ("bad_shape", None),
}


def test_line_values_are_validated_by_single_regex(spark, capsys):
    lines = [
        *to_csv_lines([]),
        *(f"2025-01-02 09:30:00,A,{values}" for values in EXPECTED_PARSE_RESULTS),
        "\ufeff \r",
    ]
    parsed_df = parse_bar_lines(make_df(spark, make_line_rows(lines), schemas.LINES))
    assert [
        row[1:] for row in rows_of(parsed_df, "line_no", "reject_reason", "trade_count")
    ] == list(EXPECTED_PARSE_RESULTS.values())
    parsed_df.explain()
    assert capsys.readouterr().out.count("RLIKE") <= 5
