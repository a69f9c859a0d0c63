import random
import re
from hashlib import sha256
from itertools import combinations, groupby, product
from os.path import commonprefix

import numpy as np
import pytest

from barcube.llm import queries, queries_sql
from barcube.llm.periodic_runs import (
    remove_repeats,
    find_runs,
    run_report,
    find_word_runs,
)
from barcube.llm.suffix_trees import LongestCommonExtensions
from tests.comparing import assert_same_table, rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    get_executed_plan,
    run_sql,
    with_conflicting_columns,
    write_tables,
)


def runs_by_brute_force(words, min_words):
    smallest_periods = {}
    for period in range(len(words) // 2, 0, -1):
        for is_match, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            positions = list(positions)
            if is_match and len(positions) + period >= max(min_words, 2 * period):
                smallest_periods[positions[0], len(positions) + period] = period
    return sorted(
        ([*span, period] for span, period in smallest_periods.items()),
        key=lambda run: run[::2],
    )


def fibonacci_word(size):
    previous, current = "a", "ab"
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


def looping(seed):
    rng, letters = random.Random(seed), ""
    while len(letters) < 150:
        pattern = "".join(rng.choices("abcd"[: 2 + seed % 3], k=rng.randint(1, 9)))
        letters += rng.choice(
            [pattern, pattern * rng.randint(2, 5), letters[-rng.randint(1, 40) :]]
        )
    return letters


@pytest.mark.parametrize(
    "letters",
    ["", "a", "a" * 40, "mississippi", fibonacci_word(90), *map(looping, range(6))],
)
def test_suffix_ranks_and_common_prefix_lengths_match_brute_force(letters):
    extensions = LongestCommonExtensions(list(letters.encode()))
    suffixes = [letters[i:] for i in range(len(letters) + 1)]
    assert [suffixes[i] for i in np.argsort(extensions.ranks)] == sorted(suffixes)
    first, second = (
        np.array(list(combinations(range(len(suffixes)), 2)), int).reshape(-1, 2).T
    )
    assert extensions.lengths(first, second).tolist() == [
        len(commonprefix(pair)) for pair in combinations(suffixes, 2)
    ]


def test_runs_match_brute_force_for_all_short_sequences():
    for alphabet, max_length in (("ab", 11), ("abc", 7)):
        for letters in (
            word
            for size in range(max_length + 1)
            for word in product(alphabet, repeat=size)
        ):
            assert find_word_runs(letters, 2).tolist() == runs_by_brute_force(
                letters, 2
            )


def test_overlapping_runs_and_collapsed_texts_match_brute_force(spark):
    texts = [
        *(" ".join(looping(seed)) for seed in range(150)),
        "\t\n".join(fibonacci_word(400)),
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = []
    for doc, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_by_brute_force(words, 12)
        dropped = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        expected.append(
            (
                doc,
                runs,
                " ".join(word for i, word in enumerate(words) if i not in dropped),
            )
        )
    actual = find_runs(
        with_conflicting_columns(
            make_df(spark, enumerate(texts)), "runs", "collapsed", "start"
        )
    )
    assert (
        rows_of(
            actual,
            "doc_id",
            "transform(runs, r -> array(r.start, r.length, r.period))",
            "collapsed",
        )
        == expected
    )
    assert "Exchange" not in get_executed_plan(actual)


def test_query_matches_reference_sql_on_short_and_nested_repeats(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=enumerate(
            [*(" ".join(looping(n)) for n in range(40)), *EDGE_CASE_TEXTS]
        ),
    )
    assert_same_table(
        queries.periodic_runs(spark, data_dir).toArrow(),
        run_sql(queries_sql.PERIODIC_RUNS, data_dir),
    )


def test_very_long_texts_with_short_and_long_periods(spark):
    passage = [f"w{i}" for i in range(70_000)]
    texts = [
        "so " * 200_000 + "end",
        " ".join(["start", *passage, *passage]),
        " ".join(passage + passage[:-1]),
    ]
    actual = rows_of(
        run_report(make_df(spark, enumerate(texts))),
        "doc_id",
        "n_runs",
        "start",
        "length",
        "period",
    )
    assert actual == [
        (0, 1, 0, 200_000, 1),
        (1, 1, 1, 140_000, 70_000),
        (2, 0, None, None, None),
    ]


def test_report_selects_first_longest_run_and_hashes_all_runs(spark):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    text = "x " * 12 + "a é " * 7 + "A " + "b c d " * 4 + "b c " + "y " * 11
    docs = with_conflicting_columns(
        make_df(spark, [(1, text), (1, text), (None, None)]), "id", "longest", "length"
    )
    expected = (
        1,
        3,
        12,
        14,
        2,
        7000,
        hash_text("0,12,1\n12,14,2\n27,14,3\n"),
        hash_text("x a é A b c d" + " y" * 11),
    )
    assert rows_of(run_report(docs)) == [
        (None, 0, None, None, None, None, hash_text(""), hash_text("")),
        expected,
        expected,
    ]


def test_remove_repeats_matches_brute_force_and_preserves_whitespace(spark):
    rng = random.Random(0)
    spaced_texts = [
        "".join(c + rng.choice([" ", "\n", "\r\n\t", "\x0b "]) for c in looping(seed))
        for seed in range(40)
    ]
    texts = [
        "Title\n\n  " + "très bien " * 7 + "très\nThe end\n",
        *spaced_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    expected = []
    for doc, text in enumerate(texts):
        tokens = re.findall(r"\s*\S+|\s+", text or "", re.ASCII)
        runs = runs_by_brute_force((text or "").encode().split(), 12)
        dropped = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        expected.append(
            (
                doc,
                text
                and "".join(
                    token for i, token in enumerate(tokens) if i not in dropped
                ),
                len(dropped),
            )
        )
    assert expected[0] == (0, "Title\n\n  très bien\nThe end\n", 13)

    docs = with_conflicting_columns(
        make_df(spark, enumerate(texts)), "words_cut", "words"
    )
    cleaned = remove_repeats(docs)
    assert (
        cleaned.columns == docs.columns
        and rows_of(cleaned, "doc_id", "text", "words_cut") == expected
    )
    assert (
        "Exchange" not in get_executed_plan(cleaned)
        and remove_repeats(docs.limit(0)).isEmpty()
    )
