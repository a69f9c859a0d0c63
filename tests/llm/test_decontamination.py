"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pyarrow as pa

from barcube.llm import decontamination
from barcube.llm.decontamination import (
    MatchRules,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from barcube.llm.templates import canonicalize
from tests.comparing import rows_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_df,
    generate_prose,
    with_conflicting_columns,
    words,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} with {1}, and then {0} carries {3} boxes for {1} over another {2} {4} "
    "until {0} drops {3} boxes near {1}."
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Maribel", "Tobias", "12", "3", "km")
SHORT = "Which river runs through old Vexhaven?"


def make_benchmark_df(spark, texts):
    return make_df(spark, enumerate(texts), SCHEMAS["benchmark"])


def test_numbers_names_and_units_become_typed_slots():
    text = "Ada paid $1,200.50 for twelve 3.5kg bags. The rest, said Ada, is 7%. Bags cost MORE in The Hague."
    templates = canonicalize(pa.array([text]))
    spans = zip(templates.tokens.starts, templates.tokens.ends, templates.types)
    assert " ".join(
        [text[start:end].lower(), "#", "@", "~"][token_type]
        for start, end, token_type in spans
    ) == ("@ paid ~ # for # # ~ bags the rest said @ is # ~ bags cost more in the @")


def test_reparameterised_copies_require_consistent_slot_values(spark):
    inconsistent_copy = (
        "So Ann walks 1 km with Bob, and then Cy carries 2 boxes for Di over another 4 miles "
        "until Ed drops 5 boxes near Flo."
    )
    texts = {
        1: f"{generate_prose(30, 1)} {ORIGINAL_QUESTION} {generate_prose(30, 2)}",
        2: QUESTION_TEMPLATE.format("Kwame", "Li", "4.5", "seven", "miles"),
        3: ORIGINAL_QUESTION.upper().replace(" ", "\n"),
        4: f"{generate_prose(200_000, 'long')} {SHORT}",
        5: inconsistent_copy,
        6: " ".join(ORIGINAL_QUESTION.split()[:12]),
        7: "too short " + " ".join(map(str, range(100, 130))),
        **dict(enumerate(EDGE_CASE_TEXTS, 10)),
    }
    items = [
        ORIGINAL_QUESTION,
        SHORT,
        ORIGINAL_QUESTION,
        "too short",
        " ".join(map(str, range(30))),
        None,
        "",
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*texts.items(), (2, texts[2]), (None, SHORT)]),
        "doc",
        "hash",
        "item_id",
    )
    report_df = contamination_report(docs_df, make_benchmark_df(spark, items))
    actual = rows_of(
        report_df, "doc_id", "contaminated", "item_id", "coverage", "reparameterised"
    )
    assert actual == [
        (None, True, 1, 1.0, False),
        (1, True, 0, 1.0, False),
        *[(2, True, 0, 1.0, True)] * 2,
        (3, True, 0, 1.0, False),
        (4, True, 1, 1.0, False),
        *((doc_id, False, None, 0.0, False) for doc_id in texts if doc_id > 4),
    ]
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns and rows_of(clean_df, "doc_id") == [
        (doc_id,) for doc_id in texts if doc_id > 4
    ]


def test_partial_copies_match_brute_force_with_saturated_filter(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", 1)
    items = [words(30, f"item {i}") for i in range(5)]
    docs = [
        [*words(10, i), *items[i % 5][: i % 17], "gap", *items[i % 3][30 - i % 23 :]]
        for i in range(120)
    ]
    expected = []
    for doc_id, tokens in enumerate(docs):
        ngrams = {tuple(tokens[i : i + 8]) for i in range(len(tokens))}
        for item_id, item in enumerate(items):
            covered = {
                i + offset
                for i in range(23)
                if tuple(item[i : i + 8]) in ngrams
                for offset in range(8)
            }
            expected += [(doc_id, item_id, len(covered))] * (len(covered) >= 13)
    leaks_df = find_leaks(
        make_df(spark, enumerate(map(" ".join, docs))),
        make_benchmark_df(spark, map(" ".join, items)),
    )
    assert rows_of(leaks_df, "doc_id", "item_id", "matched_tokens") == expected != []


def test_deduplicates_shared_passages_and_templates_before_matching(spark):
    preamble = "choose the one best answer to the question below"
    questions = [f"{preamble} {' '.join(words(20, f'item {i}'))}" for i in range(30)]
    math_items = [
        QUESTION_TEMPLATE.format("Maribel", "Tobias", 100 + i, 200 + i, "km")
        for i in range(30)
    ]
    passages = [
        f"{preamble} now",
        QUESTION_TEMPLATE.format("Kwame", "Li", "{0}1", "{0}2", "miles"),
    ]
    texts = {
        i: f"{generate_prose(i, i)} {passages[i % 2].format(i)} {generate_prose(9, -i)}"
        for i in range(100, 300)
    }
    docs_df = make_df(spark, [*texts.items(), (1, questions[7]), (2, math_items[0])])
    benchmark_df = make_benchmark_df(spark, questions + math_items)

    actual = rows_of(
        contamination_report(docs_df, benchmark_df),
        "doc_id",
        "n_items",
        "item_id",
        "reparameterised",
    )
    expected_shared = [
        (doc_id, 30, 30, True) if doc_id % 2 else (doc_id, 0, None, False)
        for doc_id in texts
    ]
    assert actual == [(1, 1, 7, False), (2, 30, 30, False), *expected_shared]
    evidence_df, leaks_df = decontamination._leaks_by_evidence(
        docs_df.toDF("doc", "text"), benchmark_df, MatchRules()
    )
    assert (
        evidence_df.select("evidence").distinct().count() == 3
        and leaks_df.count() == 61
    )


def test_reports_exact_match_among_items_sharing_a_template(spark):
    math_items = [
        QUESTION_TEMPLATE.format("Maribel", "Tobias", 100 + i, 200 + i, "km")
        for i in range(5)
    ]
    report_df = contamination_report(
        make_df(spark, [(1, math_items[3])]), make_benchmark_df(spark, math_items)
    )
    assert rows_of(report_df, "n_items", "item_id", "reparameterised") == [
        (5, 3, False)
    ]


def test_matches_sentence_initial_and_multiword_names_and_ignores_boilerplate(spark):
    eggs_template = "{} has {} eggs and sells {}. How many are left?"
    marbles_template = "{0} buys {1} red marbles at the fair. {0} loses {2} of them on the way. {0} counts the rest at home."
    school_template = (
        "On the way to school {} meets {} friends and gives each of them a pear."
    )
    instruction = (
        "read the question below with care and then give only the final answer please"
    )
    questions = [" ".join(words(9, seed)) for seed in range(2)]
    items = [
        eggs_template.format("Janet", 16, 9),
        marbles_template.format("Tom", 8, 3),
        school_template.format("Ann", 4),
        "Define a prime number.",
    ]
    cases = {
        eggs_template.format("Maria", 20, 7): 0,
        marbles_template.format("Sue", 12, 5): 1,
        school_template.format("Mary Jane", "twenty-one"): 2,
        "DEFINE a prime\nnumber": 3,
        f"{generate_prose(30, 1)}\ndefine a prime number\n{generate_prose(30, 2)}": 3,
        "We define a prime number as usual.": None,
        f"{generate_prose(30, 3)} {instruction} {generate_prose(30, 4)}": None,
        f"{instruction} {questions[0]}": 4,
        f"{generate_prose(30, 5)} {questions[1]}": 5,
    }
    benchmark_df = make_benchmark_df(
        spark, [*items, *(f"{instruction} {question}" for question in questions)]
    )
    report_df = contamination_report(make_df(spark, enumerate(cases)), benchmark_df)
    assert rows_of(report_df, "doc_id", "item_id") == list(enumerate(cases.values()))


def parse_words_and_slots(text, mode):
    """Parse text into (word or slot type, value, token positions) tuples.

    Assumes the text contains no words from the predefined word lists other than `km` and `mph`.
    """
    known_names = set(re.findall(r"(?<=[^.] )[A-Z]\w+", text))
    elements = []
    for position, (separator, token) in enumerate(re.findall(r"(\W*)(\w+)", text)):
        is_name = token in known_names or mode == 2 and token.istitle()
        slot = mode and (
            "#"
            if token.isdigit()
            else "~" if token in ("km", "mph") else "@" if is_name else None
        )
        if slot in ("#", "@") and separator == " " and elements[-1][0] == slot:
            elements[-1] = (
                slot,
                tuple(sorted([*elements[-1][1], token.lower()])),
                {*elements[-1][2], position},
            )
        else:
            elements.append((slot or token.lower(), (token.lower(),), {position}))
    return elements


def count_matches_by_brute_force(text, item):
    matched_positions = set()
    for mode in range(3):
        item_elements = parse_words_and_slots(item, mode)
        doc_elements = parse_words_and_slots(text, mode)
        alignments = defaultdict(list)
        for item_start, doc_start in product(
            range(len(item_elements) - 7), range(len(doc_elements) - 7)
        ):
            window = list(
                zip(
                    item_elements[item_start : item_start + 8],
                    doc_elements[doc_start : doc_start + 8],
                )
            )
            if all(a[0] == b[0] for a, b in window) and (
                not mode or 0 < sum(a[0] in "#@~" for a, _ in window) < 6
            ):
                alignments[doc_start - item_start] += window
        for aligned in alignments.values():
            value_pairs = {(a[1], b[1]) for a, b in aligned if a[0] in "#@~"}
            if all(
                len(set(values)) >= 0.75 * len(value_pairs)
                for values in zip(*value_pairs)
            ):
                matched_positions.update(*(a[2] for a, _ in aligned))
    return len(matched_positions)


def test_random_reparameterisations_match_brute_force(spark):
    rng = random.Random(0)
    slot_choices = (
        [["Ann", "Bob", "Cy Young", "Di"]] * 2
        + [["3", "14", "1 500", "92"]] * 2
        + [["km", "mph"]]
    )

    def fill_template(template, resample_rate):
        values = [rng.choice(choices) for choices in slot_choices]

        def get_slot_value(match):
            return (
                rng.choice(slot_choices[int(match[0])])
                if rng.random() < resample_rate
                else values[int(match[0])]
            )

        return re.sub(r"\d", get_slot_value, template)

    patterns = ["{}", "{}", "{}", "{}.", "0 {}", "{}. 0", "1 {}", "2 {}", "3 4 {}"]
    templates = [
        " ".join(rng.choice(patterns).format(word) for word in words(16, seed))
        for seed in range(6)
    ]
    items = [fill_template(template, 0) for template in templates]
    offsets = rng.choices([0, 0, 30, 60], k=150)
    texts = [
        fill_template(templates[i % 6][offset:], i % 5 / 5).lstrip(". ")
        for i, offset in enumerate(offsets)
    ]
    match_counts = [
        (i, i % 6, count_matches_by_brute_force(text, items[i % 6]))
        for i, text in enumerate(texts)
    ]
    expected = [row for row in match_counts if row[2] >= 13]
    leaks_df = find_leaks(
        make_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert (
        rows_of(leaks_df, "doc_id", "item_id", "matched_tokens") == expected
        and 30 < len(expected) < 120
    )
