"""Word shingles and their b-bit MinHash signatures (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barcube.llm.arrays import (
    list_array,
    mix64,
    offsets,
    run_bounds,
    span_hashes,
    struct_array,
    window_hashes,
)
from barcube.llm.hamming import HammingIndex
from barcube.llm.text import as_bytes

SKETCH_SCHEMA = "struct<n_shingles: long, fingerprint: binary, signature: array<long>>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus per-text offsets.

    Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `width`
    words produces a single shingle, and a text with no words produces none.
    """
    encoded = as_bytes(texts)
    data = np.frombuffer(b" ".join([b"", *encoded, b""]).lower(), np.uint8)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]
    word_counts = np.diff(
        np.searchsorted(starts, offsets([len(text) + 1 for text in encoded]))
    )

    # Zero-pad each text so that a short text still fills one complete shingle.
    padded_hashes = np.zeros(len(starts) + width * len(word_counts), np.uint64)
    positions = np.arange(len(starts)) + np.repeat(
        width * np.arange(len(word_counts)), word_counts
    )
    padded_hashes[positions] = span_hashes(data, starts, ends - starts)
    windows = window_hashes(padded_hashes, width)

    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    text_starts = offsets(word_counts + width)[:-1]
    shingles = np.concatenate(
        [
            np.sort(windows[pos : pos + count])
            for pos, count in zip(text_starts, shingle_counts)
        ]
    )
    distinct_indices = run_bounds(
        shingles, np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    )[:-1]
    return shingles[distinct_indices], np.searchsorted(
        distinct_indices, offsets(shingle_counts)
    )


def sketch(texts: pa.Array, width: int, index: HammingIndex) -> pa.Array:
    """Compute the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
    shingles, bounds = shingle_sets(texts, width)
    sizes = np.diff(bounds)
    non_empty = np.flatnonzero(sizes)
    starts = bounds[non_empty]

    # The shingles are already hashed, so odd multipliers serve as independent permutations.
    multipliers = (
        mix64(np.arange(1, index.symbols + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    values = shingles.astype(np.uint32) | 1
    permuted = np.empty_like(values)
    min_hashes = np.zeros((index.symbols, len(sizes)), np.uint64)
    for row, multiplier in zip(min_hashes, multipliers):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    chunks = index.pack(mix64(min_hashes.T) >> 64 - index.symbol_bits)

    fingerprints = [
        hashlib.sha256(shingles[start:end]).digest()[:16]
        for start, end in pairwise(bounds)
    ]
    return struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(fingerprints, pa.binary()),
        signature=list_array(np.arange(len(sizes) + 1) * index.chunks, chunks.ravel()),
    )
