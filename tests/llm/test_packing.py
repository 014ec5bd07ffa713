"""Tests for sequence packing against the reference tokenizer and sequential best-fit decreasing."""

import bisect
import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from farehouse.llm.bpe import vocabulary_path
from farehouse.llm.packing import assemble_sequences, pack_pieces
from farehouse.llm.queries import packed_sequences
from farehouse.operators.scratch import create_small_df
from tests.compare import assert_same_rows
from tests.llm.builders import generate_words, write_table


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_bin = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(best_bin) if best_bin < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    "lengths",
    [
        random.Random(0).choices(range(1, 129), k=3_000),
        [64] * 100 + [42] * 150 + [1] * 5_000,
    ],
    ids=["uniform", "ties"],
)
def test_sequence_count_is_within_one_percent_of_best_fit_decreasing(spark, lengths):
    pieces_df = create_small_df(
        spark, ([length] for length in lengths), {"length": "int"}
    ).coalesce(2)
    rows = pack_pieces(pieces_df, capacity=128).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert count_valid_sequences(rows, 128) <= 1.01 * best_fit_decreasing(lengths, 128)


def test_pieces_match_document_token_ids_with_short_piece_first(spark, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    edge_cases = [
        None,
        "",
        *(" a" * length for length in (1_022, 1_023, 1_024)),
        " ".join(generate_words(0, 30_000)),
    ]
    rows = [*enumerate(edge_cases), (7, "twice"), (7, "twice"), (None, "no id")]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(token_ids), 0, -1_024)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(token_ids[start:end]))
            )
    packed_rows = packed_sequences(
        spark, write_table(tmp_path, "documents", rows)
    ).collect()
    assert_same_rows((row[:5] for row in packed_rows), expected)
    assert count_valid_sequences(packed_rows, 1_024) == best_fit_decreasing(
        [row[3] for row in expected], 1_024
    )


def test_invalid_lengths_are_not_packed_and_other_columns_pass_through(spark):
    pieces_df = create_small_df(spark, [[None], [0], [9], [8]], {"length": "int"})
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "'x' AS piece_id", "'y' AS offset"), capacity=8
    )
    assert_same_rows(
        packed_df.drop("sequence_id"),
        [(None, "x", None), (0, "x", None), (9, "x", None), (8, "x", 0)],
    )


def test_assemble_sequences_concatenates_pieces_in_offset_order(spark):
    schema = {"sequence_id": "bigint", "offset": "bigint", "tokens": "binary"}
    packed_df = create_small_df(
        spark, [(1, 1, b"aaaa"), (1, 0, b"bbbb"), (2, 0, b"cccc")], schema
    )
    assert_same_rows(
        assemble_sequences(packed_df), [(1, b"bbbbaaaa", [0, 1]), (2, b"cccc", [0])]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert packed_sequences(spark, write_table(tmp_path, "documents", [])).isEmpty()
