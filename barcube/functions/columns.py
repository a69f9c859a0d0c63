"""Helpers for building named columns from SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def derive(rows: DataFrame, /, **expressions: str | Column) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns(
        {
            name: F.expr(e) if isinstance(e, str) else e
            for name, e in expressions.items()
        }
    )


def summarize(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys`, which are column names or aliased expressions, and aggregate."""
    return rows.groupBy(*map(F.expr, keys)).agg(*aliased_columns(**aggregates))


def struct_of(**fields: str | int) -> str:
    return (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in fields.items()) + ")"
    )


def explode_structs(structs: Sequence[str]) -> str:
    """Build a generator expression that explodes each input row into one row per struct."""
    return f"inline(array({', '.join(structs)}))"
