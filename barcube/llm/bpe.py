"""Byte-level BPE encoding and decoding of text columns, using a tokenization automaton.

The automaton is compiled once and broadcast; its size scales with the vocabulary, not the corpus.
No shuffle is needed. Token ids are returned as an array column or packed into a binary column of
little-endian unsigned 32-bit integers, the format used by training shards.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcube.llm.arrays import list_array, offsets, chunk_slices, struct_array
from barcube.llm.bpe_automaton import Automaton, compile_merges
from barcube.llm.text import (
    DIGIT,
    KINDS,
    LOWER,
    SPACE,
    SYMBOL,
    as_bytes,
    as_strings,
    code_points,
    chunk_batches,
)

# Contraction suffixes that form a separate word together with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Bytes that vocabulary files store unchanged. All other bytes are mapped to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_CLASSES = np.where(
    (KINDS > SPACE) & (KINDS < DIGIT), SYMBOL, np.minimum(KINDS, LOWER)
)
_MAX_CACHED_WORDS = 100_000
_MAX_CACHED_BYTES = 8 << 20
_TOKENS_PER_CHUNK = 1 << 19


@dataclass(frozen=True)
class Tokenizer:
    automaton: Automaton
    labels: pa.Array
    """The bytes of each token, indexed by token id."""
    added_tokens: dict[str, int]
    """Strings that are always encoded as a single token, mapped to their ids."""

    @classmethod
    def from_merges(
        cls,
        vocabulary: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        added_tokens: dict[str, int],
    ) -> Tokenizer:
        id_to_label = {token: label for label, token in vocabulary.items()}
        id_to_label |= {token: text.encode() for text, token in added_tokens.items()}
        labels = pa.array(
            [id_to_label.get(token, b"") for token in range(max(id_to_label) + 1)],
            pa.large_binary(),
        )
        return cls(compile_merges(vocabulary, merges), labels, added_tokens)

    @classmethod
    def from_file(cls, name: str, folder: str | None = None) -> Tokenizer:
        """Load a byte-level BPE file in the `tokenizers` library's format. Executors don't need the file.

        `folder` defaults to `TOKENIZER_DIR`. Truncation, padding and post-processing are not applied,
        and any other option that would change the ids raises `ValueError`.
        """
        config = json.loads(
            Path(folder or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()
        )
        _check_supported(config)
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        to_latin_1 = {0x100 + index: byte for index, byte in enumerate(unprintable)}

        def to_bytes(token_text: str) -> bytes:
            return token_text.translate(to_latin_1).encode("latin-1")

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        vocabulary = {
            to_bytes(token_text): token
            for token_text, token in config["model"]["vocab"].items()
        }
        return cls.from_merges(
            vocabulary,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            added_tokens,
        )

    def shared(self, spark: SparkSession) -> Callable[[], Tokenizer]:
        """Broadcast the lookup tables and return a function that rebuilds the tokenizer inside a task."""
        broadcast = spark.sparkContext.broadcast(
            (vars(self.automaton), self.labels, self.added_tokens)
        )
        return lambda: Tokenizer(Automaton(**broadcast.value[0]), *broadcast.value[1:])


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = {
        "a model other than BPE": model.get("type", "BPE") != "BPE",
        "a normalizer": config["normalizer"],
        "another pre-tokenizer": pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True),
        "add_prefix_space": pre_tokenizer.get("add_prefix_space"),
        **{option: model.get(option) for option in model_options},
        **{
            option: any(token.get(option) for token in config["added_tokens"])
            for option in token_options
        },
    }
    if found := [name for name, present in unsupported.items() if present]:
        raise ValueError(
            f"not a plain byte-level BPE tokenizer: it has {', '.join(found)}"
        )


def encode(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    packed: bool = False,
    text_col: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Tokenize each text without truncation and add the ids as `output`, replacing any column of that name.

    Null text is treated as empty and produces no tokens. Rows are encoded independently, including duplicates.
    """
    get_tokenizer = tokenizer.shared(docs.sparkSession)

    @F.arrow_udf("binary" if packed else "array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in _encode_batches(get_tokenizer(), batches):
            yield _pack(ids) if packed else ids

    return docs.withColumn(output, encode_udf(text_col))


def decode(
    df: DataFrame,
    tokenizer: Tokenizer,
    *,
    ids_col: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode packed or unpacked token ids and add the text as `output`, replacing any column of that name.

    Null input decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_tokenizer = tokenizer.shared(df.sparkSession)
    packed = dict(df.dtypes)[ids_col] == "binary"

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = get_tokenizer().labels
        for batch in batches:
            ids = _unpack(batch) if packed else batch
            for chunk in chunk_slices(
                ids.value_lengths().fill_null(0).to_numpy(), _TOKENS_PER_CHUNK
            ):
                yield _concat_labels(labels, ids[chunk])

    return df.withColumn(output, decode_udf(ids_col))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, *, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single Python worker, adding packed `token_ids` and the `decoded` text.

    Returns one row per input row, so an empty input produces an empty result.
    """
    get_tokenizer = tokenizer.shared(docs.sparkSession)

    @F.arrow_udf("struct<token_ids: binary, decoded: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_tokenizer = get_tokenizer()
        for packed in map(_pack, _encode_batches(task_tokenizer, batches)):
            yield struct_array(
                token_ids=packed,
                decoded=_concat_labels(task_tokenizer.labels, _unpack(packed)),
            )

    result = round_trip_udf(text_col)
    return docs.withColumns(
        {"token_ids": result["token_ids"], "decoded": result["decoded"]}
    )


def _encode_batches(
    tokenizer: Tokenizer, batches: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    """Yield the token ids of each text, using a bounded per-task cache to avoid re-encoding words."""
    cached_words = pa.array(
        [text.encode() for text in tokenizer.added_tokens], pa.large_binary()
    )
    cached_ids = pa.array(
        [[token] for token in tokenizer.added_tokens.values()], pa.list_(pa.int32())
    )
    for texts in chunk_batches(batches):
        words, text_bounds = split_words(
            as_strings(texts), list(tokenizer.added_tokens)
        )
        dict_array = pc.dictionary_encode(pa.concat_arrays([cached_words, words]))
        tokens, bounds = tokenizer.automaton.encode(
            *_flat_bytes(dict_array.dictionary[len(cached_words) :])
        )
        all_ids = pa.concat_arrays(
            [cached_ids, list_array(bounds, tokens.astype(np.int32))]
        )
        ids_per_word = all_ids.take(dict_array.indices[len(cached_words) :])
        yield list_array(
            ids_per_word.offsets.to_numpy()[text_bounds], ids_per_word.values
        )
        if (
            len(dict_array.dictionary) <= _MAX_CACHED_WORDS
            and dict_array.dictionary.nbytes <= _MAX_CACHED_BYTES
        ):
            cached_words = dict_array.dictionary
            cached_ids = all_ids


def split_words(
    texts: list[str], added_tokens: Sequence[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts for byte-level BPE, returning the UTF-8 words and each text's offsets into them.

    A word is an added token, a contraction, a run of letters, digits or other symbols with an optional
    leading space, or any remaining whitespace.
    """
    joined = "".join(texts)
    codes = code_points(joined)
    text_starts = offsets([len(text) for text in texts])
    added_spans = _find_added_tokens(joined, text_starts, added_tokens)
    is_hard_boundary = np.zeros(len(codes) + 1, bool)
    is_hard_boundary[text_starts] = True
    is_hard_boundary[[bound for span in added_spans for bound in span]] = True

    classes = _CHAR_CLASSES.take(codes, mode="clip")
    splits = is_hard_boundary.copy()
    splits[1:-1] |= classes[1:] != classes[:-1]
    precedes_word = (
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_hard_boundary[1:-1]
    )
    splits[:-2] |= precedes_word
    splits[1:-1] &= ~(precedes_word & (codes[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((codes == ord("'")) & splits[:-1])
    for suffix in _CONTRACTIONS:
        pos = apostrophes
        for step, letter in enumerate(suffix, 1):
            pos = pos[~is_hard_boundary[pos + step]]
            pos = pos[codes[pos + step] == ord(letter)]
        splits[pos + 1], splits[pos + 1 + len(suffix)] = False, True
    for start, end in added_spans:
        splits[start + 1 : end] = False

    data = joined.encode()
    character_starts = np.flatnonzero(
        np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
    )
    splits = np.flatnonzero(splits)
    buffers = [None, pa.py_buffer(character_starts[splits]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(splits) - 1, buffers
    ), splits.searchsorted(text_starts)


def _find_added_tokens(
    joined: str, text_starts: np.ndarray, added_tokens: Sequence[str]
) -> list[tuple[int, int]]:
    if not added_tokens:
        return []
    pattern = re.compile(
        "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
    )
    return [
        match.span()
        for bounds in pairwise(text_starts.tolist())
        for match in pattern.finditer(joined, *bounds)
    ]


def _concat_labels(labels: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Concatenate each row's token bytes and decode them as UTF-8."""
    tokens = ids.flatten().fill_null(-1).to_numpy()
    is_valid = (tokens >= 0) & (tokens < len(labels))
    data, label_bounds = _flat_bytes(labels.take(tokens[is_valid]))
    bounds = label_bounds[
        offsets(is_valid)[offsets(ids.value_lengths().fill_null(0).to_numpy())]
    ]
    texts = [
        data[start:end].tobytes().decode(errors="replace")
        for start, end in pairwise(bounds)
    ]
    return pa.array(texts, pa.string())


def _flat_bytes(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _pack(ids: pa.ListArray) -> pa.Array:
    tokens = ids.values.to_numpy().astype("<u4")
    return pa.array(
        [
            tokens[start:end].tobytes()
            for start, end in pairwise(ids.offsets.to_numpy())
        ],
        pa.binary(),
    )


def _unpack(packed: pa.Array) -> pa.ListArray:
    rows = [np.frombuffer(row, "<u4", len(row) // 4) for row in as_bytes(packed)]
    return list_array(
        offsets([len(row) for row in rows]), np.concatenate(rows).astype(np.int32)
    )
