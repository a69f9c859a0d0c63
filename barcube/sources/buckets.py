"""Hash-bucketed tables that are updated by key, rewriting only the affected buckets.

Rows are assigned to buckets by a hash of their key. A small table has one bucket, and so one directory.
When its buckets fill up, the table is rehashed into more buckets, like a hash table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple, Self, TypeVar

from pyspark.sql import DataFrame, Observation

from barcube.functions.columns import derive, aliased_columns
from barcube.functions.text import literal
from barcube.session import run_concurrently
from barcube.sources.store import WriteRoute, Transaction

T = TypeVar("T")

KEYS_PER_BUCKET_SETTING = "spark.barcube.keysPerBucket"
_KEYS_PER_BUCKET = 10_000
_NO_BUCKET = ""


class BucketOverwrite(NamedTuple):
    """A write route that overwrites `buckets` with `columns` of the rows matching `condition`."""

    buckets: TableBuckets
    condition: str
    columns: Sequence[str]


class TableBuckets:
    """The buckets of `table` that contain the keys in `changes`.

    With `within`, the table is partitioned by that column first and then by bucket. If
    `changes` lacks the column, the matching buckets are selected across all its values.
    """

    def __init__(
        self,
        transaction: Transaction,
        table: str,
        changes: DataFrame,
        key: str = "ticker",
        within: str | None = None,
    ) -> None:
        self._transaction = transaction
        self._table = table
        self._key = key
        self._partition = [within, "bucket"] if within else ["bucket"]
        self._count = transaction.notes.get(f"{table}_buckets", 1)
        self._exists = table in transaction.table_names()
        self._changes = changes
        self._stored = transaction.partitions(table)
        if any(
            not value or value.count("/") + 1 != len(self._partition)
            for value in self._stored
        ):
            raise ValueError(
                f"{table} was written without buckets; empty the store and reload"
            )

    def read(self) -> DataFrame | None:
        """Return the rows in these buckets, or None if the table doesn't exist yet."""
        return (
            self._transaction.read(self._table, self._touched).drop("bucket")
            if self._exists
            else None
        )

    def with_stored(self, df: DataFrame) -> DataFrame:
        return (
            df.unionByName(self.read(), allowMissingColumns=True)
            if self._exists
            else df
        )

    def holds_row(self) -> str:
        """Build a SQL predicate for whether a row belongs to one of the partitions that `read` returns."""
        partition_sql = (
            f"concat_ws('/', {', '.join([*self._partition[:-1], self._bucket()])})"
        )
        return (
            f"{partition_sql} IN ({', '.join(map(literal, sorted(self._touched)))})"
            if self._touched
            else "false"
        )

    def sized_for(self, num_keys: int) -> Self:
        """Pre-size an empty table for `num_keys` keys to avoid rebucketing after the first write."""
        if (
            not self._stored
            and (num_buckets := math.ceil(num_keys / self._keys_per_bucket()))
            > self._count
        ):
            self._count = self._transaction.notes[f"{self._table}_buckets"] = (
                num_buckets
            )
        return self

    def replace(
        self, df: DataFrame, retained: DataFrame | None = None, gathered: bool = False
    ) -> int:
        """Overwrite these buckets with `df` plus the rows `retained` from `read`, and return the row count.

        Retained rows aren't shuffled. Set `gathered` to skip shuffling `df` if it is already partitioned for the write.
        """
        bucketed = self._placed(df)
        if not gathered and (self._count > 1 or len(self._partition) > 1):
            bucketed = bucketed.hint("rebalance", *self._partition)
        if retained is not None:
            bucketed = bucketed.unionByName(
                self._placed(retained), allowMissingColumns=True
            )
        return self._write(
            bucketed,
            lambda df: self._transaction.append(self._table, df, self._partition),
        )

    def append(self, gathered: bool = False) -> int:
        """Append the `changes` to their buckets and return the row count. See `replace` for `gathered`."""
        bucketed = self._placed(self._changes)
        bucketed = (
            bucketed if gathered else bucketed.hint("rebalance", *self._partition)
        )
        return self._write(
            bucketed,
            lambda df: self._transaction.append(self._table, df, self._partition),
            set(),
        )

    def route(
        self,
        df: DataFrame,
        condition: str,
        columns: Sequence[str],
        *others: WriteRoute | BucketOverwrite,
    ) -> dict[str, int]:
        """Overwrite these buckets with the rows matching `condition`, and write the other routes in the same pass.

        The rows are bucketed afterwards, as every task would otherwise write a file to every bucket.
        """
        overwrites = [
            BucketOverwrite(self, condition, columns),
            *(other for other in others if isinstance(other, BucketOverwrite)),
        ]
        routes = [
            WriteRoute(overwrite.buckets._table, overwrite.condition, overwrite.columns)
            for overwrite in overwrites
        ]
        counts = self._transaction.route(
            df, *routes, *(other for other in others if isinstance(other, WriteRoute))
        )
        run_concurrently(
            df.sparkSession,
            *(overwrite.buckets._deal_routed for overwrite in overwrites),
        )
        return counts

    def _deal_routed(self) -> None:
        routed = self._transaction.read(self._table, {_NO_BUCKET}).drop("bucket")
        self._transaction.drop_partitions(self._table, {_NO_BUCKET})
        self.replace(routed)

    @cached_property
    def _touched(self) -> set[str]:
        changes, stored = self._changes, self._stored
        columns = [
            name for name in self._partition if name in (*changes.columns, "bucket")
        ]
        if not stored or self._count == 1 and columns == ["bucket"]:
            return set() if not stored or changes.isEmpty() else stored
        affected = {
            tuple(map(str, row))
            for row in self._placed(changes).select(columns).distinct().collect()
        }
        return {
            partition
            for partition in stored
            if tuple(partition.split("/")[-len(columns) :]) in affected
        }

    def _keys_per_bucket(self) -> int:
        return int(
            self._changes.sparkSession.conf.get(
                KEYS_PER_BUCKET_SETTING, str(_KEYS_PER_BUCKET)
            )
        )

    def _bucket(self) -> str:
        return f"pmod(hash({self._key}), {self._count})" if self._count > 1 else "0"

    def _placed(self, df: DataFrame) -> DataFrame:
        return derive(df, bucket=self._bucket())

    def _write(
        self,
        bucketed: DataFrame,
        append: Callable[[DataFrame], T],
        partitions_to_drop: set[str] | None = None,
    ) -> T:
        self._transaction.drop_partitions(
            self._table,
            self._touched if partitions_to_drop is None else partitions_to_drop,
        )
        observation = Observation()
        metrics = aliased_columns(
            keys=f"approx_count_distinct({self._key})",
            buckets="approx_count_distinct(bucket)",
        )
        result = append(bucketed.observe(observation, *metrics))

        load_factor = (
            observation.get["keys"]
            / max(observation.get["buckets"], 1)
            / self._keys_per_bucket()
        )
        if load_factor > 2:
            self._count = self._transaction.notes[f"{self._table}_buckets"] = (
                self._count * math.ceil(load_factor)
            )
            rebucketed = self._placed(self._transaction.read(self._table)).hint(
                "rebalance", *self._partition
            )
            self._transaction.replace(self._table, rebucketed, self._partition)
        return result
