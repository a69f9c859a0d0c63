"""Run a table of user-defined SQL queries against the warehouse, for all window requests at once.

A query can reference the warehouse and request tables by name, as well as `requested_windows`, which has
the columns `request_id`, `win_id` and `window_id`. Its contents depend on the query's scope:

- `window`: each requested window, as both `win_id` and `window_id`;
- `predecessor`: the same rows, plus the previous window under the same `win_id`. The previous window is
  determined across all tickers for requests by id, and within the ticker for requests by number;
- `set`: each requested window as `window_id`, with a null `win_id`, so each request has one result.

A query must return `request_id`, `win_id`, `label` and `measure`, and may reference its `params` as `:name`.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial, reduce
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from barcube.functions.columns import derive
from barcube.operators.joins import with_join_hint, lookup, prefilter_by_keys
from barcube.operators.window_queries import missing_facts, requested_windows
from barcube.session import run_concurrently
from barcube.sources.scratch import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

_RESULT_COLUMN_TYPES = {
    "request_id": "bigint",
    "win_id": "bigint",
    "label": "string",
    "measure": "double",
}
# Maps each scope to its filter on the requested windows and its `win_id` expression.
_SCOPES = {
    "window": ("window_id = win_id", "win_id"),
    "predecessor": ("true", "win_id"),
    "set": ("window_id = win_id", "bigint(NULL)"),
}
# Captures `:name` parameters. Also matches quoted text, comments and casts so that their colons are skipped.
_PARAMETER_PATTERN = re.compile(
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|::|:([^\W\d]\w*)""",
    re.S,
)
_QUERY_BATCH_SIZE = 8
_RUNTIME_FILTER = "spark.sql.optimizer.runtime.bloomFilter"
_MAX_FILTER_BITS = 1 << 27


def run_stored_catalog(
    catalog: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run every query that is not disabled and return the results tagged with `query_id` and `query_name`.

    `tables` holds the four star schema tables, `window_requests` and `window_id_requests`. Each result is
    materialized separately, so a failed query neither affects the others nor leaves partial output. It yields
    one row whose `problem` is the first that applies of 'bad_scope', 'missing_parameter' and 'bad_sql'.
    A result that depends on a window with pruned facts is replaced by a 'facts_pruned' row.
    """
    spark = catalog.sparkSession
    windows = derive(tables["dim_window"], window_key="window_id")
    requested, metrics = materialize_with_metrics(
        _with_predecessors(
            tables["window_requests"], tables["window_id_requests"], windows
        ),
        rows="count(*)",
        least="coalesce(min(window_id), 0)",
    )
    # This predicate keeps every row, but Spark only builds a runtime filter from a join side that has one.
    requested = requested.filter(f"window_id >= {metrics['least']}L")
    window_keys = with_join_hint(
        requested.selectExpr("window_id AS window_key").distinct()
    )
    facts = prefilter_by_keys(tables["fact_stock_bar"], window_keys, "window_key")
    pruned = with_join_hint(
        missing_facts(
            facts.join(window_keys, "window_key", "semi"),
            windows.join(window_keys, "window_key", "semi"),
        )
    )
    evaluate = partial(
        _evaluate_query, tables, requested, None if pruned.isEmpty() else pruned
    )

    results = [
        derive(_build_error_row(requested, ""), query_id="0L", query_name="''").limit(0)
    ]
    for batch in batched(
        catalog.filter("enabled IS NOT FALSE").toLocalIterator(), _QUERY_BATCH_SIZE
    ):
        with _enable_runtime_filters(requested, metrics["rows"]):
            batch_results = run_concurrently(
                spark, *(partial(evaluate, query) for query in batch)
            )
        for query, result in zip(batch, batch_results):
            query_name = F.lit(query.query_name).cast("string")
            results.append(
                derive(
                    result,
                    query_id=F.lit(query.query_id).cast("bigint"),
                    query_name=query_name,
                )
            )
    return reduce(DataFrame.unionByName, results).select(
        "query_id", "query_name", *_RESULT_COLUMN_TYPES, "problem"
    )


@contextmanager
def _enable_runtime_filters(asked: DataFrame, rows: int) -> Iterator[None]:
    """Temporarily let Spark apply a runtime Bloom filter to larger tables before a shuffle join with `asked`.

    A query may read facts outside the requested windows, so the facts cannot be filtered up front. The
    optimizer knows where filtering is safe, but by default requires a small build side and a very large scan.
    """
    conf = asked.sparkSession.conf
    expected_items = max(rows, 1000)
    threshold_bytes = 32 * rows + 4096 * len(asked.inputFiles())
    overrides = {
        "creationSideThreshold": threshold_bytes,
        "applicationSideScanSizeThreshold": threshold_bytes,
        **dict.fromkeys(("expectedNumItems", "maxNumItems"), expected_items),
        **dict.fromkeys(
            ("numBits", "maxNumBits"), min(8 * expected_items, _MAX_FILTER_BITS)
        ),
    }
    original_values = {
        name: conf.get(f"{_RUNTIME_FILTER}.{name}") for name in overrides
    }
    try:
        for name, value in overrides.items():
            conf.set(f"{_RUNTIME_FILTER}.{name}", str(value))
        yield
    finally:
        for name, value in original_values.items():
            conf.set(f"{_RUNTIME_FILTER}.{name}", value)


def _with_predecessors(
    requests_by_number: DataFrame, requests_by_id: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the distinct rows of the `predecessor` scope, ignoring entries that match no window."""
    window_lookup = windows.select("window_id", "ticker", "window_no").hint("merge")

    def resolve_windows(
        entries: DataFrame, sequence_column: str, *partition_by: str
    ) -> DataFrame:
        matched = lookup(
            entries, window_lookup, [*partition_by, sequence_column], "inner"
        )
        explode_expr = f"explode(array({sequence_column}, {sequence_column} - 1)) AS {sequence_column}"
        exploded = matched.selectExpr(
            "request_id", "window_id AS win_id", *partition_by, explode_expr
        )
        return lookup(
            exploded, window_lookup, [*partition_by, sequence_column], "inner"
        ).select("request_id", "win_id", "window_id")

    requested_ids = requests_by_id.selectExpr(
        "request_id", "explode(window_ids) AS window_id"
    )
    return (
        resolve_windows(requested_ids, "window_id")
        .union(
            resolve_windows(
                requested_windows(requests_by_number), "window_no", "ticker"
            )
        )
        .distinct()
    )


def _evaluate_query(
    tables: Mapping[str, DataFrame],
    asked: DataFrame,
    pruned: DataFrame | None,
    query: Row,
) -> DataFrame:
    """Return a query's complete result or an error row. For duplicate parameter names, the first is used."""
    if query.scope not in _SCOPES:
        return _build_error_row(asked, "bad_scope")
    provided_params = {
        param.name: param.value for param in reversed(query.params or []) if param
    }
    required_params = set(_PARAMETER_PATTERN.findall(query.sql_text or "")) - {""}
    if not required_params <= provided_params.keys():
        return _build_error_row(asked, "missing_parameter")
    if query.sql_text is None:
        return _build_error_row(asked, "bad_sql")

    scope_condition, win_id_expr = _SCOPES[query.scope]
    scoped_windows = derive(asked.filter(scope_condition), win_id=win_id_expr)
    try:
        result = _run_subquery(
            query.sql_text,
            {name: provided_params[name] for name in required_params},
            {**tables, "requested_windows": scoped_windows},
        )
    except (PySparkException, Py4JJavaError) as error:
        log.warning(
            "query %s has failed: %s",
            query.query_id,
            str(error).strip().partition("\n")[0],
        )
        return _build_error_row(asked, "bad_sql")
    return (
        derive(result, problem="string(NULL)")
        if pruned is None
        else _reject_pruned_windows(result, scoped_windows, pruned)
    )


def _run_subquery(
    sql: str, params: dict[str, float | None], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run `sql` as a subquery, which makes it read-only and keeps the table names local to the statement."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    columns = ", ".join(
        f"CAST({name} AS {data_type}) AS {name}"
        for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    spark = tables["requested_windows"].sparkSession
    return materialize(
        spark.sql(
            f"WITH {ctes} SELECT {columns} FROM (\n{escaped_sql}\n)",
            args=params,
            **tables,
        )
    )


def _reject_pruned_windows(
    result: DataFrame, scoped_windows: DataFrame, pruned: DataFrame
) -> DataFrame:
    incomplete = scoped_windows.join(pruned, F.expr("window_id = window_key"), "semi")
    incomplete = incomplete.selectExpr(
        "struct(request_id, win_id) AS lacking"
    ).distinct()
    complete = result.join(
        incomplete, F.expr("struct(request_id, win_id) = lacking"), "anti"
    )
    error_rows = incomplete.selectExpr("lacking.*", "'facts_pruned' AS problem")
    return complete.unionByName(error_rows, allowMissingColumns=True)


def _build_error_row(df: DataFrame, error_code: str) -> DataFrame:
    null_columns = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in _RESULT_COLUMN_TYPES.items()
    )
    return df.sparkSession.sql(
        f"SELECT {', '.join(null_columns)}, '{error_code}' AS problem"
    )
