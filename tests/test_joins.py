import pytest
from pyspark.sql import functions as F

from barcube.operators import joins
from barcube.sources.task_files import resolve_arrow_path
from tests.comparing import rows_of, count_shuffled_rows


@pytest.mark.parametrize(
    ("pages", "most_shuffled"), [(1 << 14, 10_100), (1, 100_001)], ids=["roomy", "full"]
)
def test_bloom_filter_join_is_exact_and_shuffles_few_unmatched_rows(
    spark, forbid_broadcasts, monkeypatch, pages, most_shuffled
):
    forbid_broadcasts()
    monkeypatch.setattr(joins, "_MAX_FILTER_PAGES", pages)
    df = spark.range(-1, 100_000).selectExpr(
        "int(nullif(id, -1)) AS id", "'text' AS page", "id AS bitmap"
    )
    keys_df = spark.range(0, 200_000, 10)
    matched_df, unmatched_df = (
        joins.bloom_filter_join(df, df["id"], keys_df, how) for how in ("semi", "anti")
    )
    assert rows_of(matched_df, "count(*)", "max(id % 10)") == [(10_000, 0)]
    assert rows_of(unmatched_df, "count(*)", "min(id % 10)") == [(90_001, 1)]
    assert (
        10_000
        <= count_shuffled_rows(matched_df.select(F.max("bitmap")), "bitmap")
        <= most_shuffled
    )


def test_prefilter_by_keys_handles_special_characters(spark):
    keys = ["it's", "a\\", "${spark.master}", "%", "é\n", ""]
    stored_df = spark.createDataFrame(
        [(key,) for key in [*keys, "other", None]], "key string"
    )
    assert rows_of(
        joins.prefilter_by_keys(
            stored_df, stored_df.filter("NOT key <=> 'other'"), "key"
        )
    ) == sorted(zip(keys))


def test_resolve_arrow_path_supports_hadoop_uri_schemes():
    # The bucket is a placeholder, and no data is fetched.
    filesystem, path = resolve_arrow_path(
        "s3a://example-bucket/some%20folder/bars.csv?region=eu-west-1"
    )
    assert (filesystem.type_name, path) == ("s3", "example-bucket/some folder/bars.csv")
