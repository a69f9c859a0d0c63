"""Vectorized text processing within a Spark task: character classes, tokenization and word hashing.

Operators process whole texts in chunks of about one megabyte, so a task's memory usage depends on
its longest text rather than on its partition size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from barcube.llm.arrays import chain, mix64, offsets, chunk_slices, span_hashes

# Character classes. Values >= MARK are word characters, and values >= LOWER are letters.
# LOWER includes caseless letters; IDEOGRAPH covers Chinese and Japanese, which are written without spaces.
SPACE, PUNCTUATION, SYMBOL, MARK, DIGIT, LOWER, UPPER, IDEOGRAPH = range(8)

# Unicode has no letters or digits beyond this code point.
_TABLE_SIZE = 0x34000
_CHUNK_BYTES = 1 << 20


def all_characters() -> pa.Array:
    """Return one string per code point in the lookup tables, with surrogates replaced by U+FFFD."""
    return pa.array(
        [
            chr(0xFFFD if 0xD800 <= code < 0xE000 else code)
            for code in range(_TABLE_SIZE)
        ]
    )


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    characters = all_characters()
    is_letter = pc.utf8_is_alpha(characters)
    is_han_or_kana = pc.match_substring_regex(
        characters, r"[\p{Han}\p{Hiragana}\p{Katakana}]"
    )
    masks_by_kind = {
        SPACE: pc.match_substring_regex(characters, r"[\pZ\t-\r\x85]"),
        PUNCTUATION: pc.match_substring_regex(
            characters, r"[.,;:!?'\"¡¿…、。，！？،؟।\p{Pd}\p{Pi}\p{Pf}()]"
        ),
        MARK: pc.match_substring_regex(characters, r"\pM"),
        DIGIT: pc.utf8_is_numeric(characters),
        LOWER: is_letter,
        UPPER: pc.and_(is_letter, pc.utf8_is_upper(characters)),
        IDEOGRAPH: pc.and_(is_letter, is_han_or_kana),
    }
    kinds = np.full(_TABLE_SIZE, SYMBOL, np.uint8)
    for kind, mask in masks_by_kind.items():
        kinds[mask.to_numpy(zero_copy_only=False)] = kind
    return kinds, code_points("".join(pc.utf8_lower(characters).to_pylist())).astype(
        np.uint16
    )


KINDS, _LOWER_CASE = _character_tables()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Decode texts to strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def chunk_texts(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (texts[chunk] for chunk in chunk_slices(sizes + 64, chunk_bytes))


def chunk_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Split a task's batches with `chunk_texts`, releasing unused Arrow memory to the OS after each batch."""
    for texts in batches:
        yield from chunk_texts(texts)
        pa.default_memory_pool().release_unused()


def text_udf(
    compute: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over one text column. `compute` must return one value per text in a chunk."""

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(compute, chunk_batches(batches))

    return F.arrow_udf(process_chunks, return_type)


class Characters:
    """The code points of a batch of texts in one flat array, with a newline after each text."""

    def __init__(self, texts: pa.Array) -> None:
        strings = as_strings(texts)
        self.bounds = offsets([len(text) + 1 for text in strings])
        self.codes = code_points("\n".join([*strings, ""]))
        table_indices = self.codes.astype(np.intp)
        self.kinds = KINDS.take(table_indices, mode="clip")
        self.folded = _LOWER_CASE.take(table_indices, mode="clip")


class Words:
    """The word tokens of a batch of texts: runs of letters, digits and marks, and single ideographs.

    `word_mask` overrides which characters count as word characters, and `breaks` marks characters that
    start a new word even in the middle of a run.
    """

    def __init__(
        self,
        characters: Characters,
        word_mask: np.ndarray | None = None,
        breaks: np.ndarray | None = None,
    ) -> None:
        word_mask = characters.kinds >= MARK if word_mask is None else word_mask
        is_joinable = word_mask & (characters.kinds != IDEOGRAPH)
        continues_word = np.zeros(len(word_mask) + 1, bool)
        continues_word[1:-1] = is_joinable[1:] & is_joinable[:-1]
        if breaks is not None:
            continues_word[:-1] &= ~breaks
        self.characters = characters
        self.starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        self.ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        self.lengths = self.ends - self.starts
        self.bounds = np.searchsorted(self.starts, characters.bounds)
        self.counts = np.diff(self.bounds)
        self.text_of = np.repeat(np.arange(len(self.counts)), self.counts)
        self.hashes = span_hashes(
            characters.folded.view(np.uint8), 2 * self.starts, 2 * self.lengths
        )

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word `values` for each text."""
        return np.bincount(self.text_of, values, len(self.counts))

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.bounds[1:][self.text_of] - np.arange(len(self))

    def has_predecessor(self) -> np.ndarray:
        return np.diff(self.text_of, prepend=-1) == 0

    def pair_hashes(self) -> np.ndarray:
        """Return the bigram hash of each word and its predecessor in the same text."""
        return mix64(
            chain(np.roll(self.hashes, 1) * self.has_predecessor(), self.hashes)
        )

    def vocabulary(self) -> tuple[np.ndarray, np.ndarray]:
        """Return one occurrence index per distinct word (case-insensitive) and each word's vocabulary ID."""
        encoded = pc.dictionary_encode(pa.array(self.hashes))
        vocab_ids = encoded.indices.to_numpy().astype(np.intp)
        occurrences = np.empty(len(encoded.dictionary), np.intp)
        occurrences[vocab_ids] = np.arange(len(vocab_ids))
        return occurrences, vocab_ids

    def offsets_in_text(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based start and end offsets of word spans within their texts, in code points."""
        text_starts = self.characters.bounds[self.text_of[first_word]]
        return self.starts[first_word] - text_starts, self.ends[last_word] - text_starts
