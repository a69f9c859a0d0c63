import pytest

from barcube.operators import quality
from tests.building import make_df
from tests.comparing import rows_of


def test_checks_ranges_and_allowed_values_on_any_table(spark):
    tables = {
        "facts": make_df(spark, [(0,), (100,), (101,), (101,), (None,)], "rsi_14 int"),
        "windows": make_df(
            spark,
            [("A", "SLIDING"), ("A", "sliding")],
            "ticker string, window_type string",
        ),
    }
    assert rows_of(quality.find_domain_violations(tables)) == [
        ("facts", "rsi_14", "101", 2, 0),
        ("windows", "window_type", "sliding", 1, 1),
    ]
    with pytest.raises(ValueError, match="none of the columns"):
        quality.find_domain_violations(tables, {"colour": ["red"]})


def test_detects_duplicate_fact_keys_and_orphaned_foreign_keys(spark):
    keys = [
        (63, 1, 1, 1),
        (63, 1, 1, 1),
        (64, 2, 1, 1),
        (127, 1, 3, 4),
        (-1, 1, None, 4),
    ]
    facts = make_df(
        spark,
        keys,
        "bar_key bigint, time_key bigint, stock_key bigint, window_key bigint",
    )
    dimensions = [
        make_df(spark, [(1,)], f"{key} bigint")
        for key in ("time_key", "stock_key", "window_key")
    ]
    assert rows_of(quality.find_integrity_violations(facts, *dimensions)) == [
        ("orphan", "stock_key", None, 1),
        ("orphan", "stock_key", 3, 1),
        ("orphan", "time_key", 2, 1),
        ("orphan", "window_key", 4, 2),
        ("repeated", "bar_key", 63, 2),
    ]
