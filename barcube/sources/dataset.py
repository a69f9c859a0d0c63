"""Read input tables from a data directory, each stored as a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barcube import schemas

TABLE_SCHEMAS = {
    "bars": schemas.BARS,
    "bar_lines": schemas.LINES,
    "stock_master": schemas.MASTER,
    "master_lines": schemas.LINES,
    "stored_stocks": schemas.STOCKS,
    "stock_presets": schemas.PRESETS,
    "window_requests": schemas.WINDOW_REQUESTS,
    "window_id_requests": schemas.WINDOW_ID_REQUESTS,
    "query_catalog": schemas.QUERY_CATALOG,
    "dashboard_requests": schemas.DASHBOARD_REQUESTS,
    "window_specs": schemas.WINDOW_SPECS,
    "indicator_specs": schemas.INDICATOR_SPECS,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]
