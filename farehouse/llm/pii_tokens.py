"""Vectorized tokenization of regions, grouping tokens guaranteed to have the same attributes.

The attributes of an alphabetic non-keyword depend only on its casing and leading whitespace. One
representative therefore covers most words in prose, and the rest are never materialized as Python
strings.
"""

import zlib
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd

from farehouse.llm.batches import counts_to_offsets
from farehouse.llm.pii_segments import KEYWORDS

# Character class bit flags. Whitespace has no flags set.
_VISIBLE, _ALNUM, _NO_LETTER, _LOWER, _UPPER, _TITLE = (1 << bit for bit in range(6))


def _word_checksum(word: str) -> int:
    """Return a case-insensitive 16-bit additive checksum of the word's characters."""
    return (
        sum(zlib.crc32(ord(char).to_bytes(4, "little")) for char in word.casefold())
        & 0xFFFF
    )


_KEYWORD_CHECKSUM_MASK = np.isin(
    np.arange(1 << 16), list(map(_word_checksum, KEYWORDS))
)


def group_tokens(regions: Sequence[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return one ``SPACED_TOKEN`` per group, each token's group id and token counts per region."""
    text = "\n".join(["", *regions, ""])
    region_offsets = counts_to_offsets(
        np.array([len(region) + 1 for region in regions], int)
    )
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(int)
    unique_codes = np.flatnonzero(np.bincount(codes))
    lookup = np.zeros((2, unique_codes[-1] + 1), np.uint16)
    lookup[:, unique_codes] = np.array(
        list(map(_classify_character, unique_codes.tolist()))
    ).T
    flags, checksums = (row.take(codes) for row in lookup)

    continues_token = flags[:-1] & flags[1:] & _ALNUM > 0
    is_space = flags == 0
    starts = np.flatnonzero(~(is_space[1:] | continues_token)) + 1
    ends = np.flatnonzero(~(is_space[:-1] | continues_token)) + 1
    is_space[region_offsets] = False
    has_space = is_space[starts - 1]

    token_flags = np.bitwise_or.reduceat(flags, starts)
    is_single_char = ends - starts == 1
    maybe_keyword = _KEYWORD_CHECKSUM_MASK[
        np.add.reduceat(checksums, starts, dtype=np.uint16)
    ]
    # Code points have 21 bits.
    keys = (
        (codes[starts] * is_single_char) << 42
        | (codes[starts - 1] * has_space) << 21
        | token_flags
    )
    singletons = np.flatnonzero(
        ~is_single_char & (maybe_keyword | (token_flags & _NO_LETTER > 0))
    )
    keys[singletons] = ~singletons
    group_ids, unique_keys = pd.factorize(keys)
    representatives = np.empty(len(unique_keys), int)
    representatives[group_ids] = np.arange(len(group_ids))
    spans = zip(
        (starts - has_space)[representatives].tolist(), ends[representatives].tolist()
    )
    return (
        [text[a:b] for a, b in spans],
        group_ids,
        np.diff(np.searchsorted(starts, region_offsets)),
    )


@lru_cache(maxsize=1 << 16)
def _classify_character(code: int) -> tuple[int, int]:
    """Return a code point's character class flags and checksum contribution."""
    character = chr(code)
    if character.isspace():
        return 0, 0
    flags = {
        _VISIBLE: True,
        _ALNUM: character.isalnum(),
        _NO_LETTER: not character.isalpha(),
        _LOWER: character.islower(),
        _UPPER: character.isupper(),
        _TITLE: character.istitle() and not character.isupper(),
    }
    return sum(flag for flag, is_set in flags.items() if is_set), _word_checksum(
        character
    )
