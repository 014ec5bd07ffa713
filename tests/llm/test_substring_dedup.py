"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import substring_dedup, suffix_tree
from farehouse.llm.queries import repeated_passages
from farehouse.llm.substring_dedup import remove_repeats
from farehouse.llm.suffix_tree import PrefixPlan, Subtree
from farehouse.llm.words import Words, window_fingerprints
from tests.compare import assert_same_rows
from tests.llm.builders import generate_words, make_text_df, split_words, write_table


def brute_force_substring_dedup(rows, width):
    """Return the words remaining in each document after removing repeated windows."""
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_positions.update(range(start, start + width))
            seen.add(window)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


@pytest.mark.parametrize("range_bytes", [1, 1 << 20])
def test_subtree_has_sorted_leaves_and_correct_branch_depths(monkeypatch, range_bytes):
    monkeypatch.setattr(suffix_tree, "_RANGE_BYTES", range_bytes)
    text = "".join(
        random.Random(0).choices(["a ", "a\x00 ", "é ", "b" * 30 + " "], k=400)
    )
    words = Words.of(pa.array([text]))
    window_starts, _ = words.windows(4)
    starts = words.starts[window_starts]
    ends = words.ends[window_starts + 3] + 1
    tree = Subtree.build(words.data, starts, ends)
    labels = [text.encode()[starts[leaf] : ends[leaf]] for leaf in tree.leaves]
    assert labels == sorted(labels) and len(set(tree.deepest_nodes())) == len(
        set(labels)
    )
    common_prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(labels, labels[1:])
    ]
    assert tree.branch_depths[:-1].tolist() == common_prefix_lengths


def test_only_skewed_prefixes_are_extended():
    words = Words.of(
        pa.array(
            [f"{prefix} {n} b c" for prefix in ("the", "rare") for n in range(200)]
        )
    )
    hashes = words.fingerprints()
    empty_hashes = np.zeros(0, np.uint64)
    plan = PrefixPlan(
        4, groups=8, crowded={1: window_fingerprints(hashes, 1)[:1], 2: empty_hashes}
    )
    groups = plan.groups_of(hashes, words.windows(4)[0])
    assert len(set(groups[:200])) == 8 and len(set(groups[200:])) == 1


def test_group_exceeding_buffer_limit_is_compacted_without_losing_repeats(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_PENDING_BYTES", 1)
    batches = (
        pa.record_batch({"doc_id": [doc_id], "start": [0], "text": ["a b c "]})
        for doc_id in (5, 3, 9, 1, 7, 8)
    )
    plan = PrefixPlan(3, groups=1, crowded={})
    packets = (
        packet
        for batch in batches
        for packet in substring_dedup._build_suffix_packets(batch, plan)
    )
    repeats = pa.Table.from_batches(substring_dedup._find_group_repeats(packets, 3))
    assert sorted(repeats["doc_id"].to_pylist()) == [3, 5, 7, 8, 9]


def test_report_matches_brute_force_on_duplicates_shared_passages_and_periodic_text(
    spark, tmp_path
):
    passage = generate_words(1, 55)
    long_doc = generate_words(2, 400_000)
    corpus = [
        *(
            generate_words(seed, 30) + passage + generate_words(-seed, seed)
            for seed in range(3, 60)
        ),
        *(passage[:length] for length in (19, 20, 21)),
        *(
            ["ha"] * 21,
            ["ho"] * 20,
            list("abcde") * 5,
            long_doc,
            long_doc[1_000:1_500] + ["x"] + long_doc[-30:],
        ),
        *[["y" * 5_000] + generate_words(99, 19)] * 2,
    ]
    separators = random.Random(0).choices([" ", "\n", " \t", "\x0b"], k=len(corpus))
    rows = [
        (50 - n, sep.join(words))
        for n, (sep, words) in enumerate(zip(separators, corpus))
    ]
    rows += [(100, None), (101, ""), (2**62, " ".join(passage))]
    retained_words = brute_force_substring_dedup(rows, 20)
    digests = {
        i: hashlib.sha256(" ".join(retained_words[i]).encode()).hexdigest()
        for i in retained_words
    }
    assert_same_rows(
        repeated_passages(spark, write_table(tmp_path, "documents", rows)),
        (
            (
                i,
                len(split_words(t)),
                len(split_words(t)) - len(retained_words[i]),
                digests[i],
            )
            for i, t in rows
        ),
    )


def test_handles_small_groups_edge_case_rows_and_conflicting_columns(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("aaabcdef", k=rng.randrange(60)))) for n in range(40)
    ]
    rows += [(50, None), (51, " p q\nr s t  p q r s t\n\nu\n")]
    docs_df = make_text_df(
        spark,
        [*rows, rows[3], (51, ""), (None, rows[0][1])],
        "repeats",
        "start",
        "spans",
    )
    result = {
        row.doc_id: row
        for row in remove_repeats(docs_df, 5, group_suffixes=32).collect()
    }
    assert result.pop(None).text == rows[0][1]
    assert {
        i: split_words(row.text) for i, row in result.items()
    } == brute_force_substring_dedup(rows, 5)
    assert (result[50].text, result[51].text, result[51].start) == (
        None,
        " p q\nr s t  u\n",
        "x",
    )
    original = {doc_id: split_words(text) for doc_id, text in rows}
    for doc_id, row in result.items():
        for start, length, source_id, source_start in row.repeats:
            assert (source_id, source_start) < (doc_id, start)
            assert (
                original[doc_id][start:][:length]
                == original[source_id][source_start:][:length]
            )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_text_df(spark, [])).isEmpty()
