"""Tests for quality counts against a Python reference and predictions against held-out labels."""

from collections import Counter

import numpy as np
import pytest

from farehouse.llm.corpus import read_table
from farehouse.llm.quality import (
    RESULT_COLUMNS,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from farehouse.operators.joins import MAX_BROADCAST_ROWS
from farehouse.operators.scratch import create_small_df
from tests.compare import assert_same_rows
from tests.llm.builders import generate_words, make_text_df, split_words

LABEL_COLUMNS = {"doc_id": "bigint", "quality": "int"}


def compute_expected_counts(text):
    words = split_words(text)
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    lines = [line for line in text.split("\n") if split_words(line)]
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    counts = (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, base_failed, not base_failed


def test_counts_match_reference_on_edge_cases(spark):
    repeated_phrase = "a b c d e f g h i " * 2
    edge_cases = [
        *(
            None,
            "",
            " \t\n",
            "é🙂\x0b<#>\x1cx y",
            "a\n\na\n \n \na \na\r\nb\na",
            "a " * 8,
            "a " * 9,
        ),
        *(
            repeated_phrase + " ".join(generate_words(1, length))
            for length in (41, 42, 30_000)
        ),
        *(" ".join(generate_words(2, length)) for length in (19, 20, 20)),
    ]
    docs_df = make_text_df(
        spark, [(None, text) for text in edge_cases], "kept", "_words", "_text"
    )
    scored_df = score_quality(docs_df, QualityModel((0,), threshold=0.0))
    assert scored_df.columns == ["doc_id", "text", "_words", "_text", *RESULT_COLUMNS]
    assert_same_rows(
        scored_df.select(*RESULT_COLUMNS[:-1]),
        (compute_expected_counts(t or "") for t in edge_cases),
        True,
    )


def test_model_rejects_held_out_low_quality_documents_and_keeps_prose(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, str(data_root / "sf0.01"), t) for t in ("documents", "labels")
    )
    model = fit_quality_model(docs_df, labels_df.filter("doc_id % 2 = 0"))
    held_out_df = score_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    confusion_matrix = Counter(
        map(
            tuple,
            held_out_df.filter("NOT base_failed").select("quality", "kept").collect(),
        )
    )
    assert confusion_matrix[1, True] > 100 and confusion_matrix[0, False] > 10
    assert confusion_matrix[1, False] == 0 and confusion_matrix[0, True] <= 1


# Synthetic spam. Each generator returns the doc_id and words of its nth row.
SPAM = [f"win{number}$$$" for number in range(60)]
SPAM_GENERATORS = {
    "copies": lambda n: (1_000 + n, SPAM),
    "copies under one id": lambda n: (1_000, SPAM),
    "near copies": lambda n: (
        1_000 + n,
        [*SPAM[: n % 60], f"code{n}", *SPAM[n % 60 + 1 :]],
    ),
    "repetitive texts": lambda n: (1_000 + n, [*SPAM[:3], f"code{n}"] * 15),
}


@pytest.mark.parametrize("flood", SPAM_GENERATORS)
def test_rejects_all_low_quality_documents_when_one_spam_type_is_a_third_of_rows(
    spark, flood
):
    clean_rows = [(n, generate_words(n, 200)) for n in range(360)]
    # Synthetic low-quality text: prose with a pipe character after every sixth word.
    low_quality_rows = [
        (
            n,
            [
                word + " |" * (position % 6 == 0)
                for position, word in enumerate(generate_words(n, 200))
            ],
        )
        for n in range(360, 400)
    ]
    rows = [*clean_rows, *low_quality_rows, *map(SPAM_GENERATORS[flood], range(200))]
    docs_df = make_text_df(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    labels_df = create_small_df(
        spark, [(doc_id, int(doc_id < 360)) for doc_id, _ in rows], LABEL_COLUMNS
    )
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels_df))
    assert_same_rows(
        scored_df.filter("kept").select("doc_id"), [(n,) for n in range(360)]
    )


def make_labelled_corpus(spark, good, junk):
    """Build synthetic documents and labels: `good` trusted, then `junk` with varying spam suffixes."""
    rows = [
        (n, " ".join(generate_words(n, 40) + SPAM[: (n >= good) * (5 + n % 7)]))
        for n in range(good + junk)
    ]
    return make_text_df(spark, rows), create_small_df(
        spark, [(n, int(n < good)) for n, _ in rows], LABEL_COLUMNS
    )


def test_no_labels_are_dropped_when_label_table_exceeds_broadcast_limit(spark):
    docs_df, labels_df = make_labelled_corpus(spark, good=300, junk=100)
    unmatched_labels_df = spark.range(
        1_000, 1_000 + 2 * MAX_BROADCAST_ROWS + 100_000
    ).selectExpr("id AS doc_id", "int(id % 8 < 5) AS quality")
    model = fit_quality_model(docs_df, labels_df, buckets=1_024)
    assert any(model.weights) and model.threshold > -10
    assert (
        fit_quality_model(docs_df, labels_df.union(unmatched_labels_df), buckets=1_024)
        == model
    )


def test_threshold_is_calibrated_on_all_out_of_fold_scores(spark):
    docs_df, labels_df = make_labelled_corpus(spark, good=2_000, junk=8_000)
    model = fit_quality_model(docs_df, labels_df, buckets=1_024)
    labelled_df, scores = docs_df.join(labels_df, "doc_id"), []
    for fold in range(5):
        train_df = labelled_df.filter(f"pmod(hash(text), 5) != {fold}")
        held_out_df = labelled_df.filter(f"pmod(hash(text), 5) = {fold}")
        scored_df = score_quality(
            held_out_df, fit_quality_model(docs_df, train_df, buckets=1_024)
        )
        scores += scored_df.selectExpr("quality", "round(log_ratio, 3)").collect()
    assert len(scores) == 10_000
    spam_scores, trusted_scores = (
        [score for quality, score in scores if quality == label] for label in (0, 1)
    )
    midpoint = (np.percentile(trusted_scores, 1) + np.median(spam_scores)) / 2
    assert model.threshold == pytest.approx(midpoint, abs=1e-12)


def test_target_distribution_includes_every_trusted_document(spark):
    # The synthetic documents share no words, so only a document's own counts can raise its score.
    docs_df = make_text_df(
        spark, [(n, " ".join(f"w{n}x{i}" for i in range(20))) for n in range(100)]
    )
    model = fit_quality_model(
        docs_df, create_small_df(spark, [(n, 1) for n in range(50)], LABEL_COLUMNS)
    )
    positive_df = score_quality(docs_df, model).filter("log_ratio > 0")
    assert_same_rows(positive_df.select("doc_id"), [(n,) for n in range(50)])


def test_single_trusted_document_sets_no_threshold(spark):
    docs_df, labels_df = make_labelled_corpus(spark, good=1, junk=30)
    assert (
        score_quality(docs_df, fit_quality_model(docs_df, labels_df))
        .filter("NOT kept")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, " ".join(generate_words(3, 50)))] * 2 + [(None, None)]]
)
def test_only_base_rules_apply_without_trusted_documents(spark, rows):
    docs_df = make_text_df(spark, rows, "trusted")
    labels_df = create_small_df(
        spark, [(1, None), (None, 1), (7, 1), (7, 0)], LABEL_COLUMNS
    )
    scored_df = score_quality(
        docs_df, fit_quality_model(docs_df, labels_df, buckets=64)
    )
    expected = [(0.0, True) if text else (None, False) for _, text in rows]
    assert_same_rows(scored_df.select("log_ratio", "kept"), expected)
