"""Parse and clean stock master records from input CSV files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from barcube.operators.stocks import clean_master
from barcube.schemas import STOCK_ATTRIBUTES
from barcube.sources.csv_records import read_headers, read_records

log = logging.getLogger(__name__)

# Header columns of a master file.
_REQUIRED = ("ticker", "company_name", "sector", "industry", "exchange")
_OPTIONAL = ("currency", "market_cap_tier", "index_membership")


def parse_master_lines(lines: DataFrame) -> DataFrame:
    """Return the cleaned records from all valid files, with `file_id` and `line_no`.

    Files missing a required column are skipped with a warning. Lines that don't match
    their header are dropped silently.
    """
    headers = read_headers(lines, _REQUIRED, _OPTIONAL, trim_names=False)
    files = lines.select("file_id").distinct().join(headers, "file_id", "left")
    for file in files.filter("missing IS NULL OR size(missing) > 0").toLocalIterator():
        missing_columns = ", ".join(file.missing or _REQUIRED)
        log.warning(
            "skipping master file %s, which lacks the columns %s",
            file.file_id,
            missing_columns,
        )

    records = read_records(lines, headers, (*_REQUIRED, *_OPTIONAL)).filter(
        "has_header AND has_shape"
    )
    return clean_master(records).selectExpr(
        "file_id", "line_no", "ticker", *STOCK_ATTRIBUTES
    )
