"""NumPy helpers for ragged arrays and hashing, used inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def offsets(counts) -> np.ndarray:
    """Where each of consecutive runs of the given lengths starts, and where the last ends."""
    bounds = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=bounds[1:])
    return bounds


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths, each element's run and its place in that run."""
    runs = np.repeat(np.arange(len(counts)), counts)
    return runs, np.arange(len(runs)) - offsets(counts)[runs]


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """The `offsets` of the runs in which all `keys` stay the same."""
    starts = np.ones(len(keys[0]) + 1, bool)
    starts[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(starts)


def chunk_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh less than `limit` without their last element."""
    return (
        slice(*ends)
        for ends in pairwise(run_bounds(offsets(weights)[:-1] // limit).tolist())
    )


def list_array(bounds: np.ndarray, values) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the finalizer of SplitMix64."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def chain(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The hashes of sequences after one more element each."""
    return hashes * _GOLDEN_RATIO + following


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """A 64-bit hash of each span of a byte array, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    heads = eight_bytes[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    hashes = chain(lengths.astype(np.uint64), mix64(heads))
    long = np.flatnonzero(lengths > 8)
    if len(long):
        further = (lengths[long] - 1) // 8
        run, step = ragged_indices(further)
        span, skipped = long[run], 8 * (step + 1)
        tails = eight_bytes[starts[span] + skipped] & _LOW_BYTE_MASKS.take(
            lengths[span] - skipped, mode="clip"
        )
        hashes[long] += np.add.reduceat(
            mix64(tails ^ mix64(skipped.view(np.uint64))), offsets(further)[:-1]
        )
    return mix64(hashes)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each place, a hash of the `width` hashes from there on. Zeros stand in beyond the end."""
    windows = hashes.copy()
    for step in range(1, width):
        windows *= _GOLDEN_RATIO
        windows[:-step] += hashes[step:]
    return mix64(windows)
