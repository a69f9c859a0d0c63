import re

import duckdb

from barcube.plans import (
    dashboard,
    dashboard_sql,
    dimensions_sql,
    loads_sql,
    windows_sql,
)
from tests.comparing import assert_same_rows, in_order, rows_of, run_sql

SQL_BY_TABLE = {
    "fact_stock_bar": loads_sql.FACT_TABLE,
    "dim_window": windows_sql.WINDOW_REGISTRY,
    "dim_time": dimensions_sql.TIME_DIMENSION,
    "dim_stock": f"FROM stored_stocks UNION ALL BY NAME ({dimensions_sql.STUB_STOCKS})",
    "window_requests": "FROM window_requests",
    "window_id_requests": "FROM window_id_requests",
    "scoped": dashboard_sql.REQUESTED_WINDOWS,
}


def run_duckdb_query(connection, query):
    if query["scope"] not in ("window", "predecessor", "set"):
        return "bad_scope"
    connection.sql(
        f"SELECT * EXCLUDE (scope) FROM scoped WHERE scope = '{query['scope']}'"
    ).to_view("requested_windows")
    params = {
        param["name"]: f"{param['value']}::DOUBLE"
        for param in reversed(query["params"] or [])
    }
    try:
        sql = re.sub(
            r"'[^']*'|:(\w+)",
            lambda m: params[m[1]] if m[1] else m[0],
            query["sql_text"] or "",
        )
        return connection.sql(
            f"SELECT request_id, win_id, label, measure, NULL FROM ({sql})"
        ).fetchall()
    except KeyError:
        return "missing_parameter"
    except duckdb.Error:
        return "bad_sql"


def test_sample_catalog_results_match_duckdb(spark, data_root):
    data_dir, expected = str(data_root / "sf0.001"), []
    with duckdb.connect() as connection:
        for name, statement in SQL_BY_TABLE.items():
            connection.register(name, run_sql(statement, data_dir))
        for query in run_sql(
            "FROM query_catalog WHERE enabled IS NOT false", data_dir
        ).to_pylist():
            result = run_duckdb_query(connection, query)
            rows = (
                [(None, None, None, None, result)]
                if isinstance(result, str)
                else result
            )
            expected += [(query["query_id"], query["query_name"], *row) for row in rows]
    assert {row[-1] for row in expected} == {
        None,
        "bad_scope",
        "missing_parameter",
        "bad_sql",
    }
    assert_same_rows(
        rows_of(dashboard.run_query_catalog(spark, data_dir)), in_order(expected)
    )


def test_empty_catalog_returns_no_rows(run):
    assert run(dashboard.run_stored_catalog).collect() == []
