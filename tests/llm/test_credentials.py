"""Tests for secret detection and masking. All credentials are synthetic."""

import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isopleth.llm import credentials
from isopleth.llm.automata import infer_automaton
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    create_df,
    generate_text,
)

HEX = "0123456789abcdef"
CAPITALS = string.ascii_uppercase + string.digits
FRAGMENTS = [
    "Token",
    "api_key",
    "=",
    ":",
    " ",
    "'",
    "AKIA",
    "ZZZZZZ",
    "fade" * 4,
    "ab",
    "7",
    "-",
]


def make_random_string(seed: int, length: int, alphabet: str) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


@pytest.fixture(scope="module")
def formats(spark):
    texts = [
        f"token = 'demo_{make_random_string(i, 20, CAPITALS)}' {make_random_string(-i, 40, HEX)} see release-notes-{2000 + i}"
        for i in range(1, 80)
    ]
    docs = create_df(spark, "documents", [*enumerate(texts), *EDGE_CASE_DOCUMENTS])
    return credentials.fit_secret_formats(credentials.extract_labelled_tokens(docs))


@pytest.mark.parametrize(
    "text, spans",
    [
        ("😀é PassWord : 'abcd1234'", [("assign", 3, 23)]),
        ("apikey=1234567", []),
        ("token=secret: abcdefghij", []),
        ("toKen=abcdefghij ſecret=abcdefghij", []),
        ("AKIA" + "Z" * 12 + " AKIA" + "Z" * 11, [("access", 0, 16)]),
        ("f" * 32 + " " + "f" * 31, [("hex", 0, 32), ("inferred", 33, 64)]),
        ("secret=" + "0a" * 16, [("assign", 0, 39), ("hex", 7, 39)]),
    ],
)
def test_patterns_match_expected_spans(formats, text, spans):
    assert formats.spans(text) == spans


def test_learned_formats_detect_held_out_keys_missed_by_patterns(formats):
    keys = [
        key
        for i in range(500, 600)
        for key in (
            f"demo_{make_random_string(i, 20, CAPITALS)}",
            make_random_string(i, 24, HEX),
        )
    ]
    assert sum(
        formats.spans(f"use {key}.") == [("inferred", 4, 4 + len(key))] for key in keys
    ) >= 0.97 * len(keys)
    assert not formats.spans(
        "release-notes-1999 internationalisation 4000123412341234 windows10update"
    )
    assert not formats.spans("chapter-12-summary")


@pytest.mark.parametrize(
    "key_of",
    [
        lambda seed: f"zQ7_{make_random_string(seed, 4, HEX)}",
        lambda seed: f"demo_{make_random_string(seed, 20, string.ascii_letters)}",
        lambda seed: f"9900-{make_random_string(seed, 12, string.digits)}",
        lambda seed: f"zQ.{make_random_string(seed, 7, HEX)}.{make_random_string(seed + 1000, 7, HEX)}==",
    ],
    ids=["short", "no digit", "no letter", "dotted"],
)
def test_learned_formats_match_full_span_of_standalone_keys(spark, key_of):
    # The keys are synthetic.
    docs = create_df(
        spark,
        "documents",
        [(i, f"token = '{key_of(i)}' {generate_text(i, 40)}.") for i in range(200)],
    )
    learned_formats = credentials.fit_secret_formats(
        credentials.extract_labelled_tokens(docs)
    )
    for key in map(key_of, range(500, 520)):
        assert credentials._prefilter_texts(pa.array([key])) == [key]
        for text in (f"use {key}", f"use {key}.", f"ref={key}"):
            assert learned_formats.spans(text) == [("inferred", 4, 4 + len(key))]
    assert not learned_formats.spans(f"{generate_text(900, 2000)}.")


def test_state_merging_preserves_fixed_prefix_and_generalizes_suffix():
    automaton = infer_automaton(
        f"key-{make_random_string(seed, 24, HEX)}" for seed in range(300)
    )
    assert len(automaton.counts) <= 8
    suffix = make_random_string(1000, 24, HEX)
    assert automaton.log_likelihood(f"key-{suffix}") == pytest.approx(-4 * 24, abs=8)
    assert automaton.log_likelihood(f"yek-{suffix}") < -4 * 24 - 30


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_prefilter_has_no_false_negatives(fragments):
    text = "".join(fragments)
    assert credentials._prefilter_texts(pa.array([text]))[0] or credentials._scan(
        text
    ) == ([], [])


def test_masks_secrets_and_leaves_other_texts_unchanged(spark, formats):
    docs = create_df(
        spark,
        "documents",
        [(1, f"é secret={'0a' * 16}, AKIA{'Z' * 16}."), *EDGE_CASE_DOCUMENTS],
    )
    expected_df = create_df(
        spark, "documents", [(1, "é [SECRET], [SECRET]."), *EDGE_CASE_DOCUMENTS]
    )
    assert collect_row_counts(
        credentials.mask_secrets(docs, formats), "*"
    ) == collect_row_counts(expected_df, "*")
    span_rows = docs.select(credentials.secret_spans(spark, formats)).collect()
    assert sorted(len(spans) for (spans,) in span_rows) == [0] * len(
        EDGE_CASE_DOCUMENTS
    ) + [3]
