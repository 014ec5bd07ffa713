"""Tests for PII patterns against reference regexes and the model on held-out text. All PII is fake."""

import hashlib
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm import pii_screen
from farehouse.llm.crf import Crf
from farehouse.llm.pii import (
    KINDS,
    find_spans,
    fit_tagger,
    predict_spans,
    redact_pii,
    default_tagger,
)
from farehouse.llm.pii_patterns import find_pattern_spans
from farehouse.llm.pii_segments import (
    OPEN_FEATURES,
    generate_candidates,
    incremental_features,
    inner_features,
    split_regions,
    invariant_features,
    get_token_attributes,
)
from farehouse.llm.queries import personal_data_spans
from farehouse.llm.starter_pii import generate_labelled_sentences
from farehouse.operators.scratch import create_small_df
from tests.compare import assert_same_rows
from tests.llm.builders import generate_words, make_text_df, write_table

CARD = "4111 1111 1111 1111"


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card_number(text):
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(digits(text)[::-1])
    )
    return (
        16 <= len(digits(text)) <= 19
        and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}
TEXT_FRAGMENTS = [*"a_@.+ -(0é", "a@b.c", "1.2.", "255", "256", "0007", "+1 ", CARD]


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_model_precision_and_recall_on_held_out_spans():
    predicted, expected = set(), set()
    for sentence_id, (text, spans) in enumerate(
        generate_labelled_sentences(300, seed=1)
    ):
        predicted |= {
            (sentence_id, span) for span in predict_spans(text, default_tagger())
        }
        expected |= {(sentence_id, span) for span in spans}
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Ask Dr. Okafor, or ring (202) 555-0143.",
            ["phone (202) 555-0143", "name Okafor"],
        ),
        (
            "Maria Lindqvist lives at 12 Elm Street.",
            ["name Maria Lindqvist", "address 12 Elm Street"],
        ),
        ("Kwame Okafor wrote", ["name Kwame Okafor"]),
        ("Mme Élodie Durand", ["name Élodie Durand"]),
        ("jo at example dot com", ["email jo at example dot com"]),
        ("She wrote that we look at the Apache License. Then stop.", []),
        (
            "born on 1984-02-17, SSN 078-05-1120",
            ["ssn 078-05-1120", "birth_date 1984-02-17"],
        ),
        (f"+1 (202) 555-0143 {CARD} then", [f"card {CARD}", "phone +1 (202) 555-0143"]),
        (
            "Version 2.0 of 2019-03-04 cost $1,250.00; see order 5551234567 and 4111111111111112.",
            [],
        ),
    ],
)
def test_model_detects_pii_missed_by_patterns_without_false_positives(text, expected):
    spans = find_spans(text, default_tagger())
    assert [f"{kind} {text[start:end]}" for kind, start, end, _ in spans] == expected


def test_long_pii_dense_text_is_split_into_bounded_regions_without_losing_spans():
    text = " ".join(f"({200 + n}) 555-0143," for n in range(300))
    assert max(len(region) for _, region in split_regions(text)) < 1_200
    spans = find_spans(text, default_tagger())
    assert spans == [("phone", 16 * n, 16 * n + 14, False) for n in range(300)]


def test_report_counts_base_spans_and_lists_all_spans(spark, tmp_path):
    text = "🙂 10.0.0.1 or a@example.com, tel. 202-555-0143"
    rows = [
        (1, text),
        (1, text),
        (2, None),
        (None, ""),
        (3, "x" * 300_000 + " 7" + "1" * 300_000 + "@"),
    ]
    base_spans = "email:14:27,ip:2:10"
    empty_report = (0, 0, 0, 0, hashlib.sha256().hexdigest(), "")
    pii_row = (
        1,
        1,
        1,
        0,
        0,
        hashlib.sha256(base_spans.encode()).hexdigest(),
        f"{base_spans},phone:34:46",
    )
    assert_same_rows(
        personal_data_spans(spark, write_table(tmp_path, "documents", rows)),
        [
            pii_row,
            pii_row,
            (2, *empty_report),
            (None, *empty_report),
            (3, *empty_report),
        ],
    )


def test_redaction_merges_overlaps_and_keeps_other_columns(spark):
    rows = [(1, f"é me@10.0.0.1\npaid with {CARD}."), (2, None), (3, "nothing here")]
    redacted_df = redact_pii(
        make_text_df(spark, rows, "spans", "kind"), default_tagger()
    )
    assert_same_rows(
        redacted_df.selectExpr("kind", "text", "size(spans)"),
        [
            ("x", "é [EMAIL]\npaid with [CARD].", 3),
            ("x", None, 0),
            ("x", "nothing here", 0),
        ],
    )
    assert redact_pii(make_text_df(spark, []), default_tagger()).isEmpty()


def test_tagger_learns_new_format_from_custom_labels(spark):
    rows = [
        (f"id {n}/QX ok", [{"kind": "ssn", "start": 3, "end": 9}])
        for n in range(100, 110)
    ]
    schema = {
        "text": "string",
        "spans": "array<struct<kind: string, start: int, end: int>>",
    }
    model = fit_tagger(
        create_small_df(spark, [*rows, ("id 123 ok", []), (None, None)], schema)
    )
    assert list(predict_spans("id 777/AB ok", model)) == [("ssn", 3, 9)]


def test_tagger_learns_names_without_context_cues_from_custom_labels(spark):
    rows = [
        ("we met Kwame Okafor there", [{"kind": "name", "start": 7, "end": 19}])
    ] * 10
    schema = {
        "text": "string",
        "spans": "array<struct<kind: string, start: int, end: int>>",
    }
    model = fit_tagger(create_small_df(spark, rows, schema))
    redacted_df = redact_pii(
        make_text_df(spark, [(1, "they saw Øyvind Šimek today")]), model
    )
    assert redacted_df.first().text == "they saw [NAME] today"


def test_name_is_detected_once_regardless_of_region_boundary():
    for num_prefix_words in range(350, 410):
        text = "so " * num_prefix_words + "Mme Élodie Durand" + " so" * 100
        start = 3 * num_prefix_words + 4
        assert list(predict_spans(text, default_tagger())) == [
            ("name", start, start + 13)
        ]


def test_predicted_spans_match_exhaustive_decoding():
    sentences = [text for text, _ in generate_labelled_sentences(300, seed=2)]
    lines = [
        *sentences,
        *(" ".join([*generate_words(n, 5), s]) for n, s in enumerate(sentences)),
    ]
    text = "\n".join([*lines, "dead::beef", "Dr\tLi\tWu"])
    model = default_tagger()
    expected = []
    for offset, region in split_regions(text):
        tokens, segments = generate_candidates(region)
        expected += [
            (
                KINDS[label - 1],
                offset + tokens[s.start][0],
                offset + tokens[s.end - 1][1],
            )
            for s, label in model.decode(segments)
            if label
        ]
    assert list(predict_spans(text, model)) == expected


def test_plain_prose_avoids_per_word_feature_extraction():
    words = map("".join, product("bcdfghklmn", repeat=4))
    model = default_tagger()
    get_token_attributes.cache_clear()
    assert list(predict_spans(" ".join(words), model)) == []
    assert get_token_attributes.cache_info().misses < 200


def generate_pii_lines(count, seed):
    """Generate lines of fake account numbers and addresses, keywords, symbols and unusual whitespace."""
    fragments = [
        *"aZ7²中.,@:(+-%\t\xa0   ",
        " so",
        " at",
        " dot",
        " Dr",
        " Maria",
        " born",
        "1984",
    ]
    fragments += [
        "fe80::a",
        "10.0.0.1",
        "jo@example.com",
        CARD,
        CARD.replace(" ", ""),
        "1" * 25,
    ]
    fragments += ["GB82 WEST 1234 5698 7654 32"]
    rng = random.Random(seed)
    return [
        "".join(["so ", *rng.choices(fragments, k=12), " so so"]) for _ in range(count)
    ]


@pytest.mark.parametrize(
    "change",
    [
        lambda weight, noise: weight,
        lambda weight, noise: weight + noise,
        lambda weight, noise: round(weight + noise / 2) / 10,
    ],
    ids=["starter", "other weights", "many ties"],
)
def test_screening_preserves_spans_regardless_of_weights(change):
    base_model = default_tagger()
    rng = random.Random(0)

    def perturb_weights(row):
        return [change(weight, rng.gauss(0, 1)) for weight in row]

    weights = {name: perturb_weights(row) for name, row in base_model.weights.items()}
    model = Crf(
        weights,
        list(map(perturb_weights, base_model.transitions)),
        base_model.max_lengths,
    )
    lines = [
        *generate_pii_lines(150, seed=0),
        " ".join([*generate_words(0, 50), *["at"] * 40, *generate_words(1, 50)]),
    ]
    text = "\n".join([*lines, "", " ", "7", "@"])
    expected = []
    for offset, region in split_regions(text):
        tokens, segments = generate_candidates(region)
        expected += [
            (
                KINDS[label - 1],
                offset + tokens[s.start][0],
                offset + tokens[s.end - 1][1],
            )
            for s, label in model.decode(segments)
            if label
        ]
    assert expected and list(predict_spans(text, model)) == expected


def test_spans_with_space_and_lowercase_word_fail_all_format_checks():
    passed_checks = set()
    for line in generate_pii_lines(150, seed=1):
        tokens, segments = generate_candidates(line)
        for start, end, features in segments:
            checks = {name for name in features if name.startswith("check=")} - {
                "check="
            }
            has_space = " " in line[tokens[start][0] : tokens[end - 1][1]]
            assert not (checks and has_space and "lower=True" in features)
            passed_checks |= checks
    assert passed_checks == {"check=luhn", "check=email", "check=iban", "check=ip"}


def test_segment_prefix_features_cover_all_segment_features():
    shapes = (" C", " ddd", "-", "dd", " a")
    all_features = set(inner_features("", shapes, "name"))
    for length in range(1, len(shapes) + 1):
        invariant = set(invariant_features(shapes[:length], "name"))
        prefixes = incremental_features(shapes[:length], "name") + OPEN_FEATURES
        assert invariant <= all_features and all(
            name.startswith(prefixes) for name in all_features - invariant
        )


def test_decoder_scores_only_tokens_near_candidate_entities(monkeypatch):
    original_decode, scored_segments = Crf.decode, []

    def decode_spy(model, segments, *args):
        scored_segments.extend(segments)
        return original_decode(model, segments, *args)

    monkeypatch.setattr(Crf, "decode", decode_spy)
    text = "so " * 100 + "Mme Élodie Durand" + " so" * 100 + " 42" + " so" * 100
    assert list(predict_spans(text, default_tagger())) == [("name", 304, 317)]
    distant_segments = [
        (s.start, s.end) for s in scored_segments if not 95 <= s.start <= 107
    ]
    assert distant_segments == [(203, 204)]


def test_plain_prose_segments_are_pruned_early(monkeypatch):
    original_extend = pii_screen._Tokens.extend
    extension_counts = []

    def extend_spy(tokens, keys, key_ids, positions):
        extension_counts.append(len(positions))
        return original_extend(tokens, keys, key_ids, positions)

    monkeypatch.setattr(pii_screen._Tokens, "extend", extend_spy)
    assert list(predict_spans("so " * 300, default_tagger())) == []
    assert sum(extension_counts) < 6 * 300
