"""Replay a recorded feed through a streaming job, to backfill data or test settings."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame

from barcube.functions.columns import derive, summarize
from barcube.sources.files import FileSystem, write_parquet
from barcube.sources.scratch import new_scratch_path, scratch_scope
from barcube.sources.store import TableStore
from barcube.streaming.job import StreamJob, interleaved


def batch_number_sql(df: DataFrame, arrival_col: str, num_batches: int) -> str:
    """Return a SQL expression that assigns rows to roughly equal batches by `arrival_col`, numbered from 0."""
    fractions = ", ".join(f"{i / num_batches!r}D" for i in range(num_batches))
    quantiles_df = summarize(
        df, [], starts=f"approx_percentile({arrival_col}, array({fractions}), 100)"
    )
    boundaries = (quantiles_df.first().starts or [])[1:]
    return " + ".join(
        ["0", *(f"int({arrival_col} > {boundary})" for boundary in boundaries)]
    )


def replay(
    job: StreamJob,
    df: DataFrame,
    store: TableStore,
    arrival_col: str = "seq",
    num_batches: int = 3,
) -> None:
    """Stream `df` through `job` in `arrival_col` order, into a store the job has not yet written to.

    Batches land in a watched directory one at a time. After each, the job restarts from its
    checkpoint and processes the available data.
    """
    replay_together(job, {arrival_col: df}, store, num_batches)


def replay_together(
    job: StreamJob,
    feeds: Mapping[str, DataFrame],
    store: TableStore,
    num_batches: int = 3,
) -> None:
    """Replay several feeds, keyed by arrival column, as `interleaved` streams with batches in round-robin order."""
    if job.has_fed(store):
        raise ValueError(f"{job.name} has already written to {store.folder}")
    spark = store.spark
    with scratch_scope(spark):
        folder = new_scratch_path(spark, "feed")
        fs = FileSystem(spark, folder)
        for arrival_col, df in feeds.items():
            batched_df = derive(
                df, delivery=batch_number_sql(df, arrival_col, num_batches)
            )
            write_parquet(batched_df, f"{folder}/{arrival_col}/pending", "delivery")
        streams = [
            spark.readStream.schema(feeds[name].schema).parquet(
                f"{folder}/{name}/arrived/*"
            )
            for name in feeds
        ]
        for batch_number, name in product(range(num_batches), feeds):
            if fs.exists(
                pending_path := f"{folder}/{name}/pending/delivery={batch_number}"
            ):
                fs.move(pending_path, f"{folder}/{name}/arrived/{batch_number}")
                job.catch_up(interleaved(*streams), store)
        if not job.has_fed(store):
            store.apply(
                lambda transaction: job.step(
                    transaction, job.prepared(interleaved(*feeds.values()))
                )
            )
            job.follow_up(store)
