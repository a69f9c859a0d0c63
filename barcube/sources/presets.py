"""Read the preset stocks that seed a new warehouse from `<stock .../>` XML elements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcube import schemas
from barcube.functions.columns import derive
from barcube.functions.text import literal
from barcube.operators.bars import with_clean_tickers
from barcube.sources.lines import is_table, list_files

# Maps each column to its XML attribute and the default used when the attribute is missing.
_ATTRIBUTES = {
    "ticker": ("ticker", None),
    "company_name": ("company", None),
    "sector": ("sector", None),
    "industry": ("industry", None),
    "exchange": ("exchange", None),
    "currency": ("currency", "USD"),
    "market_cap_tier": ("market_cap_tier", "LARGE"),
    "index_membership": ("index_membership", ""),
}
_SCHEMA = ", ".join(f"`@{attribute}` string" for attribute, _ in _ATTRIBUTES.values())
_XML_OPTIONS = {"attributePrefix": "@", "ignoreSurroundingSpaces": "false"}

# Spark's XML parser validates neither the element name nor trailing content.
_XML_MISC_PATTERN = r"(?:\s|<!--.*?-->|<\?.*?\?>)*+"
_START_TAG_PATTERN = r"""<stock(?:\s+[^\s=<>/]+\s*=\s*(?:"[^"]*"|'[^']*'))*+\s*"""
_SINGLE_STOCK_PATTERN = rf"(?s)\A{_XML_MISC_PATTERN}{_START_TAG_PATTERN}(?:/>|>(?>.*?</stock\s*>)){_XML_MISC_PATTERN}\z"


def parse_presets(presets: DataFrame) -> DataFrame:
    """Return a stock record for each `stock_xml` that is a single well-formed element with a ticker."""
    options = ", ".join(f"'{name}', '{value}'" for name, value in _XML_OPTIONS.items())
    elements = presets.filter(
        f"stock_xml RLIKE {literal(_SINGLE_STOCK_PATTERN)}"
    ).selectExpr(
        "preset_id",
        f"inline(array(from_xml(stock_xml, '{_SCHEMA}, _corrupt_record string', map({options}))))",
    )
    return _elements_to_stocks(elements.filter("_corrupt_record IS NULL"))


def read_presets(spark: SparkSession, location: str) -> DataFrame:
    """Read stocks from an XML file (in document order, at any depth) or from a table of XML elements."""
    list_files(spark, location)
    if is_table(location):
        return parse_presets(spark.read.schema(schemas.PRESETS).parquet(location))
    elements = (
        spark.read.schema(_SCHEMA).options(**_XML_OPTIONS).xml(location, rowTag="stock")
    )
    return _elements_to_stocks(
        derive(elements, preset_id="monotonically_increasing_id() + 1")
    )


def _elements_to_stocks(elements: DataFrame) -> DataFrame:
    columns = [
        f"coalesce(`@{attribute}`, {'NULL' if default is None else literal(default)}) AS {name}"
        for name, (attribute, default) in _ATTRIBUTES.items()
    ]
    return with_clean_tickers(elements.selectExpr("preset_id", *columns)).filter(
        "ticker IS NOT NULL"
    )
