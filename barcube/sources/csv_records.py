"""Read fields by column name from CSV files with different headers.

Spark's CSV reader applies one header to all files and loses each row's source line. This module
joins each file's header to its lines instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcube.functions.columns import derive
from barcube.functions.text import has_text, literal, trim_whitespace
from barcube.operators.joins import lookup
from barcube.sources.scratch import materialize

_LINES_PER_CHUNK = 1000

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LINE_WITHOUT_BOM = f"replace(line, '{_BYTE_ORDER_MARK}', '')"
_TEXT_WITHOUT_CR = r"IF(endswith(line, '\r'), left(text, length(text) - 1), text)"
# Short-circuit on a visible first character to avoid searching for the BOM.
_HAS_TEXT = f"(line >= '!' AND line <= '~' OR {has_text(_LINE_WITHOUT_BOM)})"

# Matches a field after its comma. Quoted fields may contain commas and doubled quotes; an unclosed quote runs to the end.
_QUOTED_FIELD_PATTERN = r'\p{IsWhite_Space}*+"([^"]*+(?:""[^"]*+)*+)"?'
_FIELD_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?[^,]*+)"


def read_headers(
    lines: DataFrame, required: Sequence[str], optional: Sequence[str], trim_names: bool
) -> DataFrame:
    """Parse each file's first line into its field count (`width`), column indexes and `missing` required columns."""
    text = "coalesce(text, '')"
    names = _with_clean_text(lines.filter("line_no = 1")).selectExpr(
        "file_id", f"{_fields(text, trim_names)} AS names"
    )
    headers = names.selectExpr(
        "file_id",
        "size(names) AS width",
        f"array_except(array({', '.join(map(literal, required))}), names) AS missing",
        *(
            f"int(array_position(names, '{c}')) - 1 AS {c}_place"
            for c in (*required, *optional)
        ),
    )
    return materialize(headers)


def read_records(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse non-blank data lines into trimmed `columns`, with null for any column a file lacks.

    `has_header` indicates whether the file has all required columns, and `has_shape` whether the line
    has as many fields as its header.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores // 2:
        # Text compresses well, so a few input splits can contain a lot of data to parse.
        lines = lines.repartition(
            cores, F.expr(f"xxhash64(file_id, line_no DIV {_LINES_PER_CHUNK})")
        )
    data_lines = _with_clean_text(lines.filter(f"line_no > 1 AND {_HAS_TEXT}"))
    return derive(
        lookup(data_lines, headers, ["file_id"]), fields=_fields("text", trim=True)
    ).selectExpr(
        "file_id",
        "line_no",
        "line",
        "coalesce(size(missing) = 0, false) AS has_header",
        "size(fields) = width AS has_shape",
        *(f"get(fields, {name}_place) AS {name}" for name in columns),
    )


def _with_clean_text(lines: DataFrame) -> DataFrame:
    return derive(derive(lines, text=_LINE_WITHOUT_BOM), text=_TEXT_WITHOUT_CR)


def _fields(text: str, trim: bool) -> str:
    """Build SQL that splits a line into unquoted fields, with a fast path for ASCII without quotes or padding."""
    is_plain = (
        rf"{text} RLIKE r'\A(?! )[ !#-~]*+(?<! )\z' "
        f"AND NOT contains({text}, ', ') AND NOT contains({text}, ' ,')"
    )
    quoted_pattern = literal(rf"\A{_QUOTED_FIELD_PATTERN}")
    unquoted = f"""replace(regexp_replace(field, {quoted_pattern}, '$1'), '""', '"')"""
    value = f"IF(field RLIKE {quoted_pattern}, {unquoted}, field)"
    fields = f"regexp_extract_all(concat(',', {text}), {literal(_FIELD_PATTERN)}, 1)"
    cleaned = (
        f"transform({fields}, field -> {trim_whitespace(value) if trim else value})"
    )
    return f"IF({is_plain}, split({text}, ','), {cleaned})"
