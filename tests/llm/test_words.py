"""Tests for batch word splitting and fingerprinting against per-document splitting."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.minhash import MinHash
from farehouse.llm.words import Words
from tests.llm.builders import split_words

TEXT_FRAGMENTS = [*" \t\n\x0b\x0c\r\x00\x1c\xa0aé", "b" * 7, "c" * 63]
TEXTS = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1))
def test_fingerprints_are_equal_iff_words_are_equal(batch):
    words = Words.of(pa.array(["cut off", *batch], pa.string())[1:])
    expected = [word for text in batch for word in split_words(text)]
    assert [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in batch]
    hashes = words.fingerprints().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_batch_without_words_has_empty_shingle_sets():
    minhash = MinHash()
    shingles, offsets = minhash.shingle_sets(pa.array([None, "", " "], pa.string()))
    assert (
        offsets.tolist() == [0] * 4 and not minhash.signatures(shingles, offsets).any()
    )
