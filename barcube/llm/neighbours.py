"""A small bigram model that identifies letters, words and word shapes that are rarely adjacent in trusted text.

Both sides of a pair are hashed into 256 classes, and counts cover all input texts. A pair is *unlikely* if it
is far rarer than expected from the marginal frequencies of its two sides. Random keystrokes produce many unlikely
letter pairs, and shuffled text many unlikely word and shape pairs, such as a lowercase letter after a full stop.
Content that the trusted texts don't cover, such as another script or topic, is not flagged as unlikely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barcube.functions.columns import summarize
from barcube.llm.text import (
    IDEOGRAPH,
    LOWER,
    MARK,
    SPACE,
    Characters,
    Words,
    chunk_batches,
)

PAIR_KINDS = ("letters", "words", "shapes")
# Class 0 marks a missing element, such as the word before the first. Pairs that contain it are ignored.
_NUM_CLASSES = 256
_RARITY_FACTOR = 8


def unlikely_pairs(texts: DataFrame) -> np.ndarray:
    """Build a boolean table of unlikely pairs, indexed by kind and class pair, from a single-column DataFrame."""
    num_cells = len(PAIR_KINDS) * _NUM_CLASSES**2

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for chunk in chunk_batches(batch[0] for batch in batches):
            for kind_counts, (pairs, _) in zip(
                counts.reshape(len(PAIR_KINDS), -1),
                _pairs_by_kind(Words(Characters(chunk))),
            ):
                kind_counts += np.bincount(pairs, minlength=len(kind_counts))
        nonzero_cells = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch({"cell": nonzero_cells, "count": counts[nonzero_cells]})

    summed = summarize(
        texts.mapInArrow(count_pairs, "cell int, count long"),
        ["cell"],
        count="sum(count)",
    ).toArrow()
    counts = np.bincount(
        summed["cell"].to_numpy(), summed["count"].to_numpy(), num_cells
    ).reshape(-1, _NUM_CLASSES, _NUM_CLASSES)
    counts[:, 0] = counts[:, :, 0] = 0
    left, right, total = (counts.sum(axis, keepdims=True) for axis in (2, 1, (1, 2)))
    return (_RARITY_FACTOR * (counts + 1) * total < left * right).reshape(
        len(PAIR_KINDS), -1
    )


def count_unlikely(words: Words, unlikely: np.ndarray) -> np.ndarray:
    """Count the unlikely pairs of each kind in each text."""
    kinds = zip(unlikely, _pairs_by_kind(words))
    return np.diff(
        [
            np.flatnonzero(table[pairs]).searchsorted(bounds)
            for table, (pairs, bounds) in kinds
        ]
    ).T


def _pairs_by_kind(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the encoded pairs and their per-text offsets for each of `PAIR_KINDS`."""
    characters = words.characters
    kinds = characters.kinds
    folded = characters.folded
    letter_classes = (folded ^ folded >> 8).astype(np.uint8) * (kinds >= LOWER)
    yield _adjacent_pairs(letter_classes, letter_classes, characters.bounds)

    word_classes = (words.hashes >> 56).astype(np.uint8)
    yield _adjacent_pairs(word_classes, word_classes, words.bounds)

    def encode_shapes(positions: np.ndarray) -> np.ndarray:
        symbol_classes = (
            IDEOGRAPH + 1 + folded[positions] % (_NUM_CLASSES - IDEOGRAPH - 1)
        )
        return np.where(kinds[positions] >= MARK, kinds[positions], symbol_classes)

    starts, ends = (
        np.flatnonzero(np.diff(kinds != SPACE, prepend=False)).reshape(-1, 2).T
    )
    yield _adjacent_pairs(
        encode_shapes(ends - 1),
        encode_shapes(starts),
        starts.searchsorted(characters.bounds),
    )


def _adjacent_pairs(
    endings: np.ndarray, beginnings: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each element's beginning class with the ending class of the previous element in the same text."""
    previous = np.empty(len(endings) + 1, np.uint16)
    previous[1:] = endings
    previous[bounds] = 0
    return previous[:-1] * _NUM_CLASSES + beginnings, bounds
