"""Helpers for comparing a DataFrame with expected rows or a DuckDB query result."""

import duckdb
import pytest

from barcube.sources.dataset import TABLE_SCHEMAS, table_path


def rows_of(result, *columns):
    """Collect the rows as tuples, sorted by their non-float values."""
    table = (result.selectExpr(*columns) if columns else result).toArrow()
    return in_order(zip(*(column.to_pylist() for column in table.columns)))


def collect_plan_metrics(result):
    """Execute a DataFrame and yield each node of its final physical plan with its metrics."""
    result.collect()
    as_java = result.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    stack = [result._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        yield node, {
            name: metric.value() for name, metric in as_java(node.metrics()).items()
        }
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        else:
            stack.extend(
                [node.plan()]
                if node.nodeName().endswith("QueryStage")
                else as_java(node.children())
            )


def count_shuffled_rows(result, column):
    node_metrics = (
        m
        for node, m in collect_plan_metrics(result)
        if column in list(node.schema().fieldNames())
    )
    return sum(metrics.get("shuffleRecordsWritten", 0) for metrics in node_metrics)


def in_order(rows):
    def sort_key(row):
        return [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(table_path(data_dir, table)).create_view(table)
        return conn.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(in_order(row.values() for row in t.to_pylist()) for t in (actual, expected))
    )
