"""Tests BPE encoding against two reference tokenizers, and lossless round-trip decoding."""

import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farehouse.llm import bpe
from farehouse.llm.queries import token_round_trip
from farehouse.operators.scratch import create_small_df
from tests.compare import assert_same_rows
from tests.llm.builders import generate_words, make_text_df, write_table

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_PATH = bpe.vocabulary_path("byte_bpe_50k.tiktoken")
MERGES_PATH = bpe.vocabulary_path("byte_bpe_50k.json")
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a\n\n",
    "it's  12  　x",
    "<|endoftext|>",
    "🙂 日本語\x00é",
    "a\n\n",
]


@pytest.fixture(scope="module")
def by_ranks():
    lines = map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.read_vocabulary(RANKS_PATH))


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.text(" \n\t\r\x1c\x85\xa0 　as'1.é€") | st.text(), min_size=1))
def test_segmented_encoding_matches_tiktoken(encoder, by_ranks, batch):
    assert encoder.encode(pa.array(batch, pa.string())).to_pylist() == list(
        map(by_ranks, batch)
    )


def test_segment_cache_eviction_does_not_change_tokens(encoder, by_ranks, monkeypatch):
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 2_000)
    for seed in range(5):
        text = " ".join(generate_words(seed, 500))
        assert encoder.encode(pa.array([text])).to_pylist() == [by_ranks(text)]


def test_round_trip_reports_digests_of_token_ids_and_original_bytes(
    spark, tmp_path, by_ranks
):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words(1, 400_000)), "x" * 20_000]
        )
    )

    def build_expected_row(doc_id, text):
        joined_ids = " ".join(map(str, by_ranks(text)))
        digests = (
            hashlib.sha256(value.encode()).hexdigest() for value in (joined_ids, text)
        )
        return doc_id, len(by_ranks(text)), *digests, len(text)

    report_df = token_round_trip(spark, write_table(tmp_path, "documents", rows))
    assert_same_rows(
        report_df, (build_expected_row(doc_id, text or "") for doc_id, text in rows)
    )


def test_offsets_match_hugging_face_and_other_columns_pass_through(spark):
    tokenizer = Tokenizer.from_file(MERGES_PATH)
    tokenizer.encode_special_tokens = True
    tokenizer.post_processor = None
    encoded_df = bpe.encode(
        make_text_df(spark, [(None, t) for t in EDGE_CASE_TEXTS], "Token_Ids", "note"),
        MERGES_PATH,
    )
    assert encoded_df.columns == [
        "doc_id",
        "note",
        "token_ids",
        "token_starts",
        "token_ends",
    ]
    for text, row in zip(EDGE_CASE_TEXTS, encoded_df.collect(), strict=True):
        expected = tokenizer.encode(text or "", add_special_tokens=False)
        assert row.token_ids == expected.ids
        assert list(zip(row.token_starts, row.token_ends)) == expected.offsets


def test_decode_joins_multibyte_characters_and_preserves_partial_bytes(spark, by_ranks):
    emoji_ids = by_ranks("🙂")
    replacement = "\N{REPLACEMENT CHARACTER}"
    id_lists = [emoji_ids, emoji_ids[:1], emoji_ids[1:], None, [None, -1, 10**6]]
    tokens_df = create_small_df(
        spark, ([ids] for ids in id_lists), {"token_ids": "array<int>"}
    ).coalesce(1)
    complete, head, tail, missing, invalid = bpe.decode(
        tokens_df, MERGES_PATH
    ).collect()
    assert (complete.text, head.text, missing.text, invalid.text) == (
        "🙂",
        replacement,
        "",
        replacement * 3,
    )
    assert head.decoded_bytes + tail.decoded_bytes == "🙂".encode()


def test_empty_input_returns_empty_output(spark):
    assert bpe.decode(
        bpe.encode(make_text_df(spark, []), MERGES_PATH), MERGES_PATH
    ).isEmpty()


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(bpe.vocabulary_path("word_bpe_49k.json"))
