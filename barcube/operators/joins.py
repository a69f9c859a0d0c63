"""Skew-tolerant joins between a large DataFrame and a smaller table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from barcube.functions.columns import derive, summarize
from barcube.functions.text import literal
from barcube.sources.scratch import materialize, materialize_with_metrics

MAX_BROADCAST_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 32
_MAX_PUSHED_KEYS = 2000

# Bloom filters use up to 64 MB, in pages of Spark's bitmap size. Bit ranges of a key's hash select its page and bits.
_MAX_FILTER_PAGES = 1 << 14
_PAGE_BITS = 1 << 15
_BITS_PER_KEY = 32
_BIT_SHIFTS = (19, 34, 49)

# Integer bitmaps use up to 32 MB, in pages of 64 words of 64 bits. Larger keys wrap around.
_MAX_BITMAP_PAGES = 1 << 16


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join without forcing all rows of a hot key into a single task.

    Spark broadcasts `lookup_df` if it is small enough. Otherwise, adaptive query execution splits
    skewed partitions, but only if both sides are shuffled for the join and no downstream step relies
    on its partitioning. An aggregation on the join key directly before or after the join would
    disable that optimization. Adding a hash of the key to the join keys prevents both cases.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    rows = derive(rows, _key_hash=key_hash)
    lookup_df = derive(lookup_df, _key_hash=key_hash)
    return rows.join(lookup_df, [*keys, "_key_hash"], how).drop("_key_hash")


def with_join_hint(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is small, or a sort-merge hint otherwise.

    Use this where Spark's size estimate is unreliable, such as after an `explode`. The choice is based
    on in-memory size, since file size is a poor proxy for highly compressible text.
    """
    df, _, can_broadcast = _materialize_and_measure(df)
    return df.hint("broadcast" if can_broadcast else "merge")


def prefilter_by_keys(stored: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter a Parquet table by the string or integer `key` in `keys_df`. Extra rows may remain, so follow with a join.

    A small key set is pushed down to the reader, which skips row groups and pages that cannot match.
    A large set would skip little, so large integer sets use a bitmap instead, as in `bitmap_filter_join`.
    """
    keys = [
        row[0]
        for row in keys_df.select(key)
        .dropna()
        .distinct()
        .limit(_MAX_PUSHED_KEYS + 1)
        .collect()
    ]
    if len(keys) > _MAX_PUSHED_KEYS:
        if isinstance(keys[0], str):
            return stored
        bitmap, in_bitmap, _ = _build_bitmap(keys_df, key)
        return stored.join(bitmap, in_bitmap, "semi")
    in_list = ", ".join(
        literal(value) if isinstance(value, str) else f"{value}L" for value in keys
    )
    return stored.filter(f"{key} IN ({in_list})" if keys else "false")


def bitmap_filter_join(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Run a 'semi' or 'anti' join on an integer key, using a bitmap to avoid shuffling `rows` even if `keys_df` is large.

    The keys are broadcast as a bitmap of bounded size. If the key range exceeds its capacity,
    false positives are possible, so candidate matches are verified with a shuffle join.
    """
    bitmap, in_bitmap, is_exact = _build_bitmap(keys_df, key)
    if is_exact:
        return rows.join(bitmap, in_bitmap, how)
    verified_df = (
        rows.join(bitmap, in_bitmap, "semi")
        .join(keys_df.select(key).hint("merge"), key, how)
        .select(rows.columns)
    )
    return (
        verified_df
        if how == "semi"
        else verified_df.union(rows.join(bitmap, in_bitmap, "anti"))
    )


def bloom_filter_join(
    rows: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Run a 'semi' or 'anti' join of wide rows, such as text, against the single column of `keys_df`.

    If `keys_df` is too large to broadcast, a Bloom filter of bounded size is broadcast instead, and only
    candidate matches are shuffled. The filter saturates at a few hundred million keys.
    """
    keys_df, key_count, can_broadcast = _materialize_and_measure(keys_df)
    key = key.cast(keys_df.schema[0].dataType)
    if can_broadcast:
        return rows.join(keys_df.hint("broadcast"), key == keys_df[0], how)

    pages = min(
        1 << (key_count * _BITS_PER_KEY // _PAGE_BITS).bit_length(), _MAX_FILTER_PAGES
    )
    page, bits = _get_bloom_positions(keys_df[0], pages)
    positions = keys_df.select(
        page.alias("page"), F.array(*bits).alias("bits")
    ).repartition("page")
    bloom = materialize(
        summarize(
            derive(positions, bit="explode(bits)"),
            ["page"],
            bitmap="bitmap_construct_agg(bit)",
        )
    )

    page, bits = _get_bloom_positions(key, pages)
    might_contain = page == bloom["page"]
    for bit in bits:
        byte = F.conv(
            F.hex(F.substring(bloom["bitmap"], F.shiftright(bit, 3) + 1, 1)), 16, 10
        ).cast("int")
        might_contain &= F.getbit(byte, bit % 8) == 1
    verified_df = rows.join(bloom.hint("broadcast"), might_contain, "semi").join(
        keys_df.hint("merge"), key == keys_df[0], how
    )
    return (
        verified_df
        if how == "semi"
        else verified_df.union(
            rows.join(bloom.hint("broadcast"), might_contain, "anti")
        )
    )


def _build_bitmap(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column, bool]:
    """Return the bitmap pages for `key`, their join condition, and whether it is free of false positives."""
    page = f"shiftright({key}, 12) & {_MAX_BITMAP_PAGES - 1}"
    word = f"int(shiftright({key}, 6) & 63)"
    bit = f"int({key} & 63)"
    words = summarize(
        keys_df.filter(f"{key} IS NOT NULL"),
        [f"{page} AS _page", f"{word} AS word"],
        bits=f"bit_or(shiftleft(1L, {bit}))",
        least=f"min({key})",
        most=f"max({key})",
    )
    entries = "map_from_entries(collect_list(struct(word, bits)))"
    pages = summarize(
        words, ["_page"], _words=entries, least="min(least)", most="max(most)"
    )
    pages = derive(
        pages,
        _words="transform(sequence(0, 63), word -> coalesce(try_element_at(_words, word), 0L))",
    )
    pages, key_range = materialize_with_metrics(
        pages, least="coalesce(min(least), 0)", most="coalesce(max(most), 0)"
    )

    in_range = f"{key} >= {key_range['least']}L AND {key} <= {key_range['most']}L"
    in_bitmap = F.expr(
        f"({page}) = _page AND {in_range} AND getbit(_words[{word}], {bit}) = 1"
    )
    is_exact = key_range["most"] - key_range["least"] < _MAX_BITMAP_PAGES << 12
    return pages.select("_page", "_words").hint("broadcast"), in_bitmap, is_exact


def _get_bloom_positions(key: Column, pages: int) -> tuple[Column, list[Column]]:
    key_hash = F.xxhash64(key)
    bits = [
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(_PAGE_BITS - 1).cast("int")
        for shift in _BIT_SHIFTS
    ]
    return key_hash.bitwiseAND(pages - 1), bits


def _materialize_and_measure(df: DataFrame) -> tuple[DataFrame, int, bool]:
    """Return the materialized DataFrame, its row count, and whether it is small enough to broadcast."""
    field_sizes = [
        _memory_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    ]
    size_sql = f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {' + '.join(field_sizes)}), 0)"
    df, metrics = materialize_with_metrics(df, rows="count(*)", weight=size_sql)
    return df, metrics["rows"], metrics["weight"] <= MAX_BROADCAST_BYTES


def _memory_size_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        return " + ".join(
            ["16", *(_memory_size_sql(f"{value}.`{f.name}`", f.dataType) for f in kind)]
        )
    if isinstance(kind, ArrayType):
        element_size = _memory_size_sql("element", kind.elementType)
        return f"16 + coalesce(aggregate({value}, 0L, (total, element) -> total + {element_size}), 0)"
    return "8"
