"""Tests for secret spans against Python regex matching. All credentials are fake."""

import hashlib
import re

from farehouse.llm.queries import secret_spans
from farehouse.llm.secret_scan import scan_secrets
from farehouse.operators.scratch import create_small_df
from tests.compare import assert_same_rows
from tests.llm.builders import make_text_df, write_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def compute_expected_report(text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(RULES.items())
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    serialized = ",".join(span for *_, span in sorted(spans))
    counts = (sum(rule_index == i for _, rule_index, _ in spans) for i in range(3))
    return *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized


def test_base_spans_match_reference_regexes_on_edge_cases(spark, tmp_path):
    edge_cases = [
        *(None, "", "token=abcde", "token=token: abcdefg"),
        '🙂é PassWord\' : "abc.def" ſecret=abcdefg',
        *(
            f"API_KEY={'0a' * 12} {'f' * 23} x{'1' * 24}",
            f"AKIA{'B' * 15} AKIAAKIA{'7' * 12}",
        ),
        "é secret=abcdef, " * 3_000 + "z" * 200_000,
    ]
    rows = [*enumerate(edge_cases), (4, edge_cases[4]), (None, edge_cases[5])]
    report_df = secret_spans(spark, write_table(tmp_path, "documents", rows))
    assert_same_rows(
        report_df.drop("n_live", "n_examples"),
        ((i, *compute_expected_report(text or "")) for i, text in rows),
    )


def test_rows_with_duplicate_ids_are_reported_independently(spark, tmp_path):
    distinct_texts = ["token=abcdef", f"see {'c' * 24}", "nothing here", None]
    rows = [(doc_id, text) for doc_id in (1, None) for text in distinct_texts]
    report_df = secret_spans(spark, write_table(tmp_path, "documents", rows))
    assert_same_rows(
        report_df.drop("n_live", "n_examples"),
        ((i, *compute_expected_report(text or "")) for i, text in rows),
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_secret = "Zq8Lm2Xv7Rt4Kp9Wd3Hs6Yb1"
    live_secret = "Nf5Gj0Ac8Ue2Oi7Bw4Ty9Mk3"
    rows = [
        *((n, f"use {example_secret}", f"owner {n}", "docs") for n in range(3)),
        *((n, f"use {live_secret}", "acme", f"service {n}") for n in (3, 4, 5, 6, 6)),
        (7, "password = changeme", None, None),
        (8, "db://app:k9Qw2zLp4X@host", None, None),
    ]
    schema = {"doc_id": "bigint", "text": "string", "kind": "string", "value": "string"}
    findings_df = scan_secrets(
        create_small_df(spark, rows, schema), repository="value", owner="kind"
    )
    assert_same_rows(
        findings_df.drop("value_sha256"),
        [
            *((n, "opaque", 4, 28, 3, 3, "example", False) for n in range(3)),
            *((n, "opaque", 4, 28, 4, 1, "live", True) for n in (3, 4, 5, 6, 6)),
            (7, "assign", 0, 19, 1, 1, "weak", True),
            (8, "url_password", 2, 20, 1, 1, "live", True),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(
        make_text_df(spark, []), repository="doc_id", owner="doc_id"
    ).isEmpty()
