"""Skew-safe window functions over ordered series of any length.

A standard window sends each key to one task, which fails when one ticker holds a third of the feed.
Series are therefore profiled first. Short series, which fit in one task, stay unsplit and cost one
shuffle. Long series are numbered in parallel and split into blocks. Each block includes overlapping
rows from its neighbours for lookbacks, and running aggregates carry over from preceding blocks.
Both paths produce the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import zip_longest
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

from barcube.functions.columns import derive, aliased_columns, summarize
from barcube.operators.joins import with_join_hint, lookup
from barcube.operators.numbering import number_within_groups

ROWS_PER_TASK_SETTING = "spark.barcube.rowsPerTask"

_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 4_000_000
_MIN_BLOCK_ROWS = 10_000
_ROWS_PER_PARTITION = 1_000_000
_MAX_LISTED_KEYS = 1_000
# For frames up to this many rows, recomputing the sum is cheaper than maintaining running sums.
_SHORT_LOOKBACK = 24
# Place values for splitting a double into fixed-point digits. Digit sums over 100 million rows fit in a long.
_PLACE_VALUES = (2.0**4, 2.0**-33, 2.0**-70)

_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

# SQL templates for each kind of running aggregate: the window function, the order-independent
# per-block aggregate, and the expression that merges an earlier partial result with a later one.
_RUNNING_AGGREGATES = {
    "sum": ("sum({0})", "sum({0})", "coalesce({0} + {1}, {0}, {1})"),
    "min": ("min({0})", "min({0})", "least({0}, {1})"),
    "max": ("max({0})", "max({0})", "greatest({0}, {1})"),
    "last": (
        "last({0}, true)",
        "max_by({0}, IF({0} IS NULL, NULL, row_no))",
        "coalesce({1}, {0})",
    ),
}


class RunningAggregate(NamedTuple):
    """A cumulative 'sum', 'min', 'max' or 'last' over the non-null values of a series.

    The current row is included unless `before` is set. The result is valid in same-row expressions
    and in further running aggregates; lookbacks and lookaheads must not read it.
    """

    kind: str
    value: str
    before: bool = False


class DecayedSum(NamedTuple):
    """The recurrence y[n] = value[n] + decay * y[n - 1] over an entire series.

    The result has the same usage restrictions as `RunningAggregate`.
    """

    value: str
    decay: float


# Column definitions grouped by pass. Each pass may reference columns from earlier passes.
Passes = list[dict[str, str | RunningAggregate | DecayedSum]]


class SeriesSplitter(Protocol):
    """Splits each series into subseries by adding `column`, an extra key that may depend on all its rows."""

    column: str

    def divide_short(self, rows: DataFrame) -> DataFrame:
        """Split short series. Each is already in one partition, so a window over it needs no shuffle."""

    def divide_long(self, rows: DataFrame, rows_per_task: int) -> DataFrame:
        """Split long series. Implementations must not send an entire series to a single task."""


@dataclass(frozen=True)
class SeriesProfile:
    """Size and skew statistics for the series in a table, collected in one pass.

    `long_keys` holds the key hashes of series with more than `rows_per_task` rows, as a DataFrame
    if there are too many to inline. `partitions` is the target partition count for the remaining
    series. `count` is the number of series.
    """

    keys: tuple[str, ...]
    long_keys: tuple[int, ...] | DataFrame
    rows_per_task: int = _MIN_ROWS_PER_TASK
    partitions: int = 2
    longest: int = 0
    heaviest: float = 0
    count: int = 0

    @property
    def any_long(self) -> bool:
        return self.long_keys != ()

    def separate(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into (short series rows, long series rows)."""
        key_hash = f"xxhash64({', '.join(self.keys)})"
        if isinstance(self.long_keys, DataFrame):
            join_expr = F.expr(f"{key_hash} = _long_key")
            return rows.join(self.long_keys, join_expr, "anti"), rows.join(
                self.long_keys, join_expr, "semi"
            )
        is_long = (
            f"{key_hash} IN ({', '.join(map(str, self.long_keys))})"
            if self.long_keys
            else "false"
        )
        return rows.where(f"NOT {is_long}"), rows.where(is_long)


def profile_series(
    rows: DataFrame, keys: Sequence[str], weight: str = "0"
) -> SeriesProfile:
    """Count the rows in each series and find the maximum per-series sum of `weight`.

    A series is long if its row count exceeds the Spark setting `spark.barcube.rowsPerTask`, which
    defaults to the total row count divided by the number of cores, clamped to fixed bounds.
    """
    spark = rows.sparkSession
    key_hash = f"xxhash64({', '.join(keys)}) AS key_hash"
    series_stats = summarize(rows, [key_hash], size="count(*)", weight=f"sum({weight})")
    metrics = Observation()
    observed = series_stats.observe(
        metrics,
        *aliased_columns(size="sum(size)", weight="max(weight)", series="count(*)"),
    )
    largest_series = (
        observed.orderBy(F.desc("size")).limit(_MAX_LISTED_KEYS + 1).collect()
    )
    if not largest_series:
        return SeriesProfile(tuple(keys), long_keys=())

    total_rows = metrics.get["size"]
    cores = spark.sparkContext.defaultParallelism
    default_rows_per_task = min(
        max(total_rows // cores, _MIN_ROWS_PER_TASK), _MAX_ROWS_PER_TASK
    )
    rows_per_task = int(
        spark.conf.get(ROWS_PER_TASK_SETTING, str(default_rows_per_task))
    )
    long_series = [series for series in largest_series if series.size > rows_per_task]
    long_keys = tuple(series.key_hash for series in long_series)
    if len(long_series) > _MAX_LISTED_KEYS:
        long_keys = with_join_hint(
            series_stats.where(f"size > {rows_per_task}").selectExpr(
                "key_hash AS _long_key"
            )
        )
    return SeriesProfile(
        keys=tuple(keys),
        long_keys=long_keys,
        rows_per_task=rows_per_task,
        partitions=_choose_partition_count(
            total_rows - sum(series.size for series in long_series), cores
        ),
        longest=largest_series[0].size,
        heaviest=metrics.get["weight"] or 0,
        count=metrics.get["series"],
    )


@dataclass(frozen=True)
class Series:
    """Rows grouped into ordered series, with a 1-based `row_no` and the series length `row_total`.

    `lag`, `lead`, `trailing` and `leading` return SQL expressions for `derive`. When chained, their
    combined offsets must not exceed the `lookback` and `lookahead` the series was created with.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    profile: SeriesProfile
    whole: DataFrame
    blocks: DataFrame | None = None
    block_rows: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lookback: int = 0,
        lookahead: int = 0,
        profile: SeriesProfile | None = None,
        divider: SeriesSplitter | None = None,
    ) -> Series:
        """Partition rows by non-null `keys` and the optional `divider` column, sorted by `order`.

        `profile` may come from a table that is cheaper to scan, if its series are about as long or longer.
        """
        profile = profile or profile_series(rows, keys)
        short_rows, long_rows = profile.separate(rows)
        short_rows = short_rows.repartition(profile.partitions, *keys)
        if divider:
            keys = [*keys, divider.column]
            short_rows = divider.divide_short(short_rows)
        series = cls(
            tuple(keys),
            tuple(order),
            profile,
            derive(short_rows, _block="0L", _own="true"),
        )
        series = series.derive(
            row_no=f"CAST(row_number() {series._over()} AS BIGINT)",
            row_total=f"count(*) {series._over(_FULL_FRAME)}",
        )
        if not profile.any_long:
            return series
        if divider:
            long_rows = divider.divide_long(long_rows, profile.rows_per_task)
        block_size = _choose_block_size(profile, lookback + lookahead)
        blocks = _split_into_blocks(
            number_within_groups(long_rows, keys, order),
            block_size,
            lookback,
            lookahead,
        )
        return replace(series, blocks=blocks, block_rows=block_size)

    def lag(self, value: str, rows: int = 1, default: str = "NULL") -> str:
        return f"lag({value}, {rows}, {default}) {self._over()}"

    def lead(self, value: str, rows: int = 1) -> str:
        return f"lead({value}, {rows}) {self._over()}"

    def trailing(self, aggregate: str, rows: int) -> str:
        """Return SQL for an aggregate over the last `rows` rows, including the current row. Costs O(rows) per row."""
        return f"{aggregate} {self._over(f'ROWS {rows - 1} PRECEDING')}"

    def leading(self, aggregate: str, rows: int) -> str:
        """Return SQL for an aggregate over the next `rows` rows, including the current row. Costs O(rows) per row."""
        return f"{aggregate} {self._over(f'ROWS BETWEEN CURRENT ROW AND {rows - 1} FOLLOWING')}"

    def trailing_sum(self, name: str, value: str, rows: int) -> Passes:
        """Return the passes for a rolling integer sum over the last `rows` rows, in O(1) per row."""
        return [
            {name: f"sum({value}) {self._over('ROWS UNBOUNDED PRECEDING')}"},
            {name: f"{name} - {self.lag(name, rows, '0')}"},
        ]

    def trailing_real_sum(self, name: str, value: str, rows: int) -> Passes:
        """Return the passes for a rolling sum of doubles below 2^41, with O(1) cost and at most 2^-70 error per row.

        Subtracting floating-point running sums would lose small values after a large one and leave rounding error
        where the sum should be zero. Each value is instead split into integer digits, whose running sums are exact.
        """
        if rows <= _SHORT_LOOKBACK:
            return [{name: self.trailing(f"sum({value})", rows)}]
        running_sums = {}
        trailing_sums = {}
        terms = []
        remainder = f"({value})"
        for place, unit in enumerate(_PLACE_VALUES):
            sums, differences = self.trailing_sum(
                f"{name}_{place}", f"bigint(rint({remainder} / {unit!r}D))", rows
            )
            running_sums = running_sums | sums
            trailing_sums = trailing_sums | differences
            terms.append(f"{name}_{place} * {unit!r}D")
            remainder = f"({value} - rint(({value}) / {unit!r}D) * {unit!r}D)"
        return [running_sums, trailing_sums, {name: " + ".join(terms)}]

    def derive(self, /, **columns: str | RunningAggregate | DecayedSum) -> Series:
        """Add or replace columns in one pass over the rows."""
        whole = derive(
            self.whole,
            **{name: self._in_whole(column) for name, column in columns.items()},
        )
        if self.blocks is None:
            return replace(self, whole=whole)

        blocks = self.blocks
        cumulative_columns = {
            name: column
            for name, column in columns.items()
            if not isinstance(column, str)
        }
        if cumulative_columns:
            blocks = blocks.join(
                with_join_hint(self._carried_into_blocks(cumulative_columns)),
                [*self.keys, "_block"],
            )
        blocks = derive(
            blocks,
            **{
                name: self._in_block(c, f"_before_{name}")
                for name, c in columns.items()
            },
        )
        return replace(
            self,
            whole=whole,
            blocks=blocks.drop(*(f"_before_{name}" for name in cumulative_columns)),
        )

    def compute(self, *computations: Passes) -> Series:
        """Evaluate several multi-pass computations together so that they share passes over the rows."""
        series = self
        for passes in zip_longest(*computations, fillvalue={}):
            series = series.derive(
                **{name: sql for columns in passes for name, sql in columns.items()}
            )
        return series

    def overall(self, aggregate: str, /, **values: str) -> Series:
        """Add an aggregate such as 'sum' or 'max' over the whole series to each of its rows."""
        aggregate_exprs = {
            name: f"{aggregate}({value})" for name, value in values.items()
        }
        full_window = self._over(_FULL_FRAME)
        whole = derive(
            self.whole,
            **{name: f"{sql} {full_window}" for name, sql in aggregate_exprs.items()},
        )
        if self.blocks is None:
            return replace(self, whole=whole)
        per_series = summarize(self.blocks.where("_own"), self.keys, **aggregate_exprs)
        return replace(
            self, whole=whole, blocks=lookup(self.blocks, per_series, self.keys)
        )

    def rows(self) -> DataFrame:
        """Return each input row exactly once, with the derived columns."""
        return self.per_series(lambda rows: rows)

    def per_series(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return the equivalent of `transform(self.rows())`. `transform` must process each series independently.

        Short series are already co-located, so grouping or sorting them needs no additional shuffle.
        """
        result = transform(self.short_rows())
        return (
            result
            if self.blocks is None
            else result.unionByName(transform(self.long_rows()))
        )

    def short_rows(self) -> DataFrame:
        """Return the rows of series that fit in one task. Each series is in a single partition."""
        return self.whole.drop("_block", "_own")

    def long_rows(self) -> DataFrame:
        """Return the rows of the long series. Only valid if the profile found any."""
        return self.blocks.where("_own").drop("_block", "_own")

    def _over(self, frame: str = "") -> str:
        keys = ", ".join(self.keys)
        order = ", ".join(self.order)
        return f"OVER (PARTITION BY {keys}, _block ORDER BY {order} {frame})"

    def _in_whole(self, column: str | RunningAggregate | DecayedSum) -> str | Column:
        if isinstance(column, DecayedSum):
            return _decayed_sum(column, "row_no", [*self.keys, "_block"], self.order)
        if isinstance(column, RunningAggregate):
            frame = _PRECEDING_FRAME if column.before else "ROWS UNBOUNDED PRECEDING"
            return f"{_RUNNING_AGGREGATES[column.kind][0].format(column.value)} {self._over(frame)}"
        return column

    def _in_block(
        self, column: str | RunningAggregate | DecayedSum, before: str
    ) -> str | Column:
        """Build an expression that combines a block's own rows with `before`, the carry-over from preceding blocks."""
        if isinstance(column, DecayedSum):
            is_block_start = f"row_no = _block * {self.block_rows} + 1"
            value = f"IF(_own, {column.value} + IF({is_block_start}, {column.decay!r}D * {before}, 0), 0)"
            row_number_sql = f"row_number() {self._over()}"
            return _decayed_sum(
                DecayedSum(value, column.decay),
                row_number_sql,
                [*self.keys, "_block"],
                self.order,
            )
        if isinstance(column, RunningAggregate):
            within_block_sql = self._in_whole(
                column._replace(value=f"IF(_own, {column.value}, NULL)")
            )
            return _RUNNING_AGGREGATES[column.kind][2].format(before, within_block_sql)
        return column

    def _carried_into_blocks(
        self, columns: Mapping[str, RunningAggregate | DecayedSum]
    ) -> DataFrame:
        """Return one row per block, with the aggregates of all preceding blocks in its series."""
        window_spec = f"PARTITION BY {', '.join(self.keys)} ORDER BY _block"
        block_aggregates = {}
        decayed_sums = {}
        carry_exprs = []
        for name, column in columns.items():
            if isinstance(column, DecayedSum):
                weight = (
                    f"pow({column.decay!r}D, (_block + 1) * {self.block_rows} - row_no)"
                )
                block_aggregates[name] = f"sum(({column.value}) * {weight})"
                per_block = DecayedSum(name, column.decay**self.block_rows)
                decayed_sums[name] = _decayed_sum(
                    per_block, "_block + 1", self.keys, ["_block"]
                )
                carry_exprs.append(
                    f"lag({name}, 1, 0D) OVER ({window_spec}) AS _before_{name}"
                )
            else:
                running_sql, block_sql, _ = _RUNNING_AGGREGATES[column.kind]
                block_aggregates[name] = block_sql.format(column.value)
                carry_exprs.append(
                    f"{running_sql.format(name)} OVER ({window_spec} {_PRECEDING_FRAME}) AS _before_{name}"
                )
        block_totals = summarize(
            self.blocks.where("_own"), [*self.keys, "_block"], **block_aggregates
        )
        return derive(block_totals, **decayed_sums).selectExpr(
            *self.keys, "_block", *carry_exprs
        )


def _decayed_sum(
    column: DecayedSum, row_number_sql: str, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Compute the recurrence as an exponentially weighted mean multiplied by the sum of its weights.

    The internal `ewm` function behind the pandas API on Spark is Spark's only recursive window function.
    """
    alpha = 1 - column.decay
    if alpha == 1:
        return F.expr(f"double({column.value})")
    window_spec = (
        Window.partitionBy(*keys)
        .orderBy(*map(F.expr, order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    mean = InternalFunction.ewm(F.expr(f"double({column.value})"), alpha, False).over(
        window_spec
    )
    return mean * F.expr(
        f"-expm1(({row_number_sql}) * {math.log1p(-alpha)!r}D) / {alpha!r}D"
    )


def _choose_partition_count(rows: int, cores: int) -> int:
    """Choose a partition count that uses all cores, balances load over a few task waves and keeps partitions small."""
    waves = min(max(rows // (cores * _MIN_ROWS_PER_TASK), 1), 3)
    return max(
        2, min(waves * cores, rows // _MIN_BLOCK_ROWS), rows // _ROWS_PER_PARTITION
    )


def _choose_block_size(profile: SeriesProfile, overlap_rows: int) -> int:
    """Scale the block size with the square root of the longest series' length, keeping both block size
    and block count small. Overlap adds at most 25% more rows.
    """
    return max(
        min(max(_MIN_BLOCK_ROWS, math.isqrt(profile.longest)), profile.rows_per_task),
        4 * overlap_rows,
    )


def _split_into_blocks(
    numbered_rows: DataFrame, size: int, lookback: int, lookahead: int
) -> DataFrame:
    """Assign each row to its block and replicate it to any adjacent block that needs it for lookback or lookahead."""
    first_block = f"greatest(row_no - 1 - {lookahead}, 0) DIV {size}"
    last_block = f"(least(row_no + {lookback}, row_total) - 1) DIV {size}"
    with_blocks = derive(
        numbered_rows,
        _block=f"explode(array_distinct(array({first_block}, {last_block})))",
    )
    return derive(with_blocks, _own=f"_block = (row_no - 1) DIV {size}")
