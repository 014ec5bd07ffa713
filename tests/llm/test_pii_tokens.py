"""Tests for batch tokenization and token grouping against per-token regex matching."""

from hypothesis import given, settings
from hypothesis import strategies as st

from farehouse.llm.pii_segments import KEYWORDS, SPACED_TOKEN, get_token_attributes
from farehouse.llm.pii_tokens import group_tokens

# Includes a titlecase letter, uncased letters and unusual whitespace.
TEXT_FRAGMENTS = [
    *"aZé_1²½ǅ中ªßİΣ.@(🙂 \t\n\x1c\xa0\ud800",
    "S\N{KELVIN SIGN}U",
    "SEÑOR",
    "Dr",
    "rD",
    "at",
]


def assert_same_token_features(regions):
    representatives, group_ids, counts = group_tokens(regions)
    expected = [SPACED_TOKEN.findall(region) for region in regions]
    assert counts.tolist() == list(map(len, expected))
    assert [
        get_token_attributes(representatives[group_id]) for group_id in group_ids
    ] == [get_token_attributes(token) for tokens in expected for token in tokens]


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters()).map("".join))
)
def test_token_attributes_match_group_representative(regions):
    assert_same_token_features(regions)


def test_keyword_attributes_are_preserved_across_case_variants():
    transforms = (str, str.lower, str.upper, str.title, lambda word: word[::-1])
    assert_same_token_features(
        [" ".join(map(transform, KEYWORDS)) for transform in transforms]
    )
