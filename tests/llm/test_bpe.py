import json
import os
import random
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from barcube.llm import bpe
from barcube.llm.arrays import offsets
from barcube.llm.bpe_automaton import compile_merges
from barcube.llm.queries import TOKENIZER_FILE, token_digests
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    generate_prose,
    with_conflicting_columns,
    write_tables,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
TEXT_FRAGMENTS = [
    *"  \n\t\r\xa0\x85\x1c'''sStrevmld1²٣é́.!日🙂",
    "'ll",
    "'re",
    " the",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file(TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def apply_merges_sequentially(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        while pair in (pairs := list(pairwise(tokens))):
            tokens[pairs.index(pair) : pairs.index(pair) + 2] = [b"".join(pair)]
    return tokens


@pytest.mark.parametrize("seed", range(25))
def test_automaton_encoding_and_acceptance_match_sequential_merges(seed):
    rng = random.Random(seed)
    symbols = [b"a", b"b"]
    merges = []
    while len(merges) < 12:
        pair = tuple(
            rng.choices(symbols, [1 / len(symbol) ** 2 for symbol in symbols], k=2)
        )
        if b"".join(pair) not in symbols:
            merges.append(pair)
            symbols.append(b"".join(pair))
    vocabulary = BYTE_VOCAB | {
        symbol: token_id for token_id, symbol in enumerate(symbols[2:], 256)
    }
    automaton = compile_merges(vocabulary, merges)

    words = [
        bytes(rng.choices(b"aab", k=rng.choice([1, 3, 8, 20, 20, 250])))
        for _ in range(60)
    ]
    token_ids, bounds = automaton.encode(
        np.frombuffer(b"".join(words), np.uint8), offsets(list(map(len, words)))
    )
    expected = [
        [vocabulary[symbol] for symbol in apply_merges_sequentially(word, merges)]
        for word in words
    ]
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(bounds)
    ] == expected
    for path in product(symbols, repeat=2):
        is_canonical = list(path) == apply_merges_sequentially(b"".join(path), merges)
        assert (
            automaton.accepts(np.array([vocabulary[symbol] for symbol in path]))
            == is_canonical
        )


def test_encode_and_decode_match_reference_tokenizer(spark, tokenizer, library):
    rng = random.Random(0)
    unicode_chars = [
        chr(code) for code in range(0x34100) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12)))
            for _ in range(3000)
        ),
        *(
            "a".join(unicode_chars[i : i + 5000])
            for i in range(0, len(unicode_chars), 5000)
        ),
        *("1".join(unicode_chars[i : i + 5000]) for i in range(0, 0x20000, 5000)),
        generate_prose(100_000, "long"),
        "".join(rng.choices("ACGT", k=20_000)),
        " " * 3000 + "=" * 3000,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, enumerate(texts)).coalesce(2), "token_ids"
    )
    result = (
        bpe.decode(bpe.encode(docs_df, tokenizer).drop("text"), tokenizer)
        .toArrow()
        .sort_by("doc_id")
    )
    expected = library.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert result["token_ids"].to_pylist() == [encoding.ids for encoding in expected]
    assert result["text"].to_pylist() == [text or "" for text in texts]


def test_decoding_invalid_token_ids_matches_reference_tokenizer(
    spark, tokenizer, library
):
    rng = random.Random(1)
    token_ids = [rng.choices([*range(256), 50256, 60_000], k=8) for _ in range(300)]
    tokens_df = make_df(
        spark,
        enumerate([*token_ids, None, [], [None, -1, 64]]),
        "doc_id long, token_ids array<int>",
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in token_ids] + [
        "",
        "",
        "a",
    ]
    assert rows_of(bpe.decode(tokens_df, tokenizer), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_round_trip_packs_ids_in_one_python_operator_without_shuffle(spark, tokenizer):
    result_df = bpe.round_trip(
        make_df(spark, [(1, "Hello world"), (2, None)]), tokenizer
    )
    packed_ids = np.array([15496, 995], "<u4").tobytes()
    assert rows_of(result_df, "token_ids", "decoded") == [
        (b"", ""),
        (packed_ids, "Hello world"),
    ]
    assert get_executed_plan(result_df).count(
        "there_and_back"
    ) == 1 and "Exchange" not in get_executed_plan(result_df)


def test_rejects_unsupported_normalizer_and_out_of_order_merges(library, tmp_path):
    config = json.loads(library.to_str())
    (tmp_path / "lower.json").write_text(
        json.dumps(config | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="normalizer"):
        bpe.Tokenizer.from_file("lower.json", str(tmp_path))
    with pytest.raises(ValueError, match="earlier ones"):
        compile_merges(
            BYTE_VOCAB | {b"ab": 256, b"abc": 257}, [(b"ab", b"c"), (b"a", b"b")]
        )


def test_token_counts_and_digests_match_reference_tokenizer(spark, tmp_path, library):
    documents = [
        *enumerate([*EDGE_CASE_TEXTS, "".join(TEXT_FRAGMENTS), generate_prose(3000, 0)])
    ]
    expected = []
    for doc_id, text in documents:
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert (
        rows_of(token_digests(spark, write_tables(tmp_path, documents=documents)))
        == expected
    )
