"""Builders for small test corpora. All text is synthetic, with words generated from syllables."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "12 34",
    "x",
    "\x00",
    "İK ß ǅ é́ 🙂",
    "日本語のテキスト",
    "a" * 5000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema=TEXT_SCHEMA):
    return spark.createDataFrame(table(rows, schema), schema)


def with_conflicting_columns(df, *names):
    """Add columns whose names may collide with an operator's intermediate columns."""
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in names))


def write_tables(data_dir, **tables):
    """Write all corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(query, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def words(count, seed, syllables=_SYLLABLES):
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(word_count, seed, syllables=_SYLLABLES):
    sampled_words = words(word_count, seed, syllables)
    return " ".join(
        " ".join(sampled_words[i : i + 9]).capitalize() + "."
        for i in range(0, word_count, 9)
    )


def find_connected_components(ids, edges):
    """Map each ID to the minimum ID in its connected component, using label propagation."""
    components = {node: node for node in ids}
    while unresolved_edges := [
        (a, b) for a, b in edges if components[a] != components[b]
    ]:
        for a, b in unresolved_edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
