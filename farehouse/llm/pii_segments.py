"""Candidate segment generation and span-level features for PII detection.

Every line is fully covered by segments of bounded length. The word lists here are used only as
features.
"""

import ipaddress
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

from farehouse.llm.crf import Segment
from farehouse.llm.pii_patterns import (
    EMAIL,
    extract_digits,
    iban_remainder,
    passes_luhn,
)

MAX_TOKENS = 15
MAX_WORDS = 6
MAX_DIGITS = 20
CUE_WINDOW = 4
REGION_TOKENS = 400
# Half the overlap between adjacent regions: enough for an entity and its feature context.
REGION_MARGIN = MAX_TOKENS + CUE_WINDOW
PLAIN_FEATURES = ("plain",)
# Prefixes of the features that can take any value when a segment is extended.
OPEN_FEATURES = ("last=", "lower=", "after=")
# Honorifics, common given names, street suffixes and speech verbs.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Mx Prof Señor Señora Sr Sra".split()
GIVEN_NAMES = (
    """Ahmed Alice Ana Andrew Anna Anne Barbara Bob Carlos Carmen Charles Claire Daniel
David Elena Elizabeth Emily Emma Fatima George Hans Helen Jack James Jane Jean Jennifer Jessica John
Jose Joseph Juan Julia Karen Klaus Laura Linda Lisa Lucas Luis Maria Marie Mark Mary Matthew Michael
Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sofia Sophie Susan Thomas Wei
William""".split()
)
STREET_WORDS = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road Square St Street Way".split()
)
SPEECH_VERBS = "added asked explained replied said says told writes wrote".split()
# Context words that indicate the type of the text that follows.
_CUE_WORDS = {
    "title": " ".join(TITLES).lower(),
    "name": "dear name",
    "birth": "birth birthday born dob",
    "phone": "call cell fax mobile phone tel telephone",
    "ssn": "security ssn",
    "harmless": "build invoice isbn order ref release serial sku ticket version",
}
_CUES = {word: cue for cue, words in _CUE_WORDS.items() for word in words.split()}
_WORD_CLASSES = {
    word: name
    for name, words in {
        "T": TITLES,
        "G": GIVEN_NAMES,
        "S": STREET_WORDS,
        "V": SPEECH_VERBS,
        "M": ["at"],
        "P": ["dot"],
    }.items()
    for word in words
}
KEYWORDS = [*_CUES, *_WORD_CLASSES]

_TOKEN = re.compile(r"[^\W_]+|\S")
SPACED_TOKEN = re.compile(rf"\s?(?:{_TOKEN.pattern})")
_LINE = re.compile(r"\S(?:[^\r\n]*\S)?")
_STRIDE, _OVERLAP = (
    re.compile(rf"(?:(?:{_TOKEN.pattern})\s*){{0,{count}}}")
    for count in (REGION_TOKENS - 2 * REGION_MARGIN, 2 * REGION_MARGIN)
)
_DIGIT_RUN = re.compile("d+")
_ACCOUNT = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


class TokenAttributes(NamedTuple):
    """The token attributes used to build segments and their features.

    If ``spelt`` is set, the raw text is also needed, for a digit count or a validation check.
    """

    shape: str
    cue: str
    blank: bool
    opens: bool
    closes: bool
    spelt: bool


@lru_cache(maxsize=1 << 16)
def get_token_attributes(spaced_token: str) -> TokenAttributes:
    """Return a ``SPACED_TOKEN``'s attributes. Leading whitespace becomes a space in its shape."""
    word = spaced_token.lstrip()
    return _build_token_attributes(
        spaced_token[: -len(word)], _word_shape(word), _CUES.get(word.lower(), "")
    )


@lru_cache(maxsize=1 << 12)
def _build_token_attributes(
    leading_space: str, shape: str, cue: str
) -> TokenAttributes:
    return TokenAttributes(
        shape=" " * len(leading_space) + shape,
        cue=cue,
        blank=leading_space == " ",
        opens=shape.isalnum() or shape in "(+",
        closes=shape.isalnum(),
        spelt=shape[0] in "dx@:",
    )


def split_regions(text: str) -> Iterator[tuple[int, str]]:
    """Yield (offset, region) for every non-blank line of the text.

    Lines longer than ``REGION_TOKENS`` tokens are split into regions that overlap by
    ``2 * REGION_MARGIN`` tokens.
    """
    for line in _LINE.finditer(text):
        start, end = line.span()
        while end - start > REGION_TOKENS:
            next_start = _STRIDE.match(text, start, end).end()
            region_end = _OVERLAP.match(text, next_start, end).end()
            if region_end == end:
                break
            yield start, text[start:region_end].rstrip()
            start = next_start
        yield start, text[start:end]


def generate_candidates(
    region: str, candidate_bounds: Iterable[tuple[int, int]] | None = None
) -> tuple[list[tuple[int, int]], list[Segment]]:
    """Return the (start, end) offsets of a region's tokens and the candidate segments over them.

    If given, ``candidate_bounds`` limits segments to those ranges and the single tokens in them.
    """
    tokens = [match.span() for match in _TOKEN.finditer(region)]
    attrs = list(map(get_token_attributes, SPACED_TOKEN.findall(region)))
    shapes = [token.shape for token in attrs]
    cues = [token.cue for token in attrs]
    needs_raw_text = [token.spelt for token in attrs]
    if candidate_bounds is None:
        lengths = range(1, MAX_TOKENS + 1)
        bounds = {
            (start, start + n) for n in lengths for start in range(len(tokens) - n + 1)
        }
    else:
        bounds = set(candidate_bounds)
        bounds |= {(token, token + 1) for pair in bounds for token in range(*pair)}
    segments = []
    for start, end in sorted(bounds, key=lambda pair: (pair[1], -pair[0])):
        span = region[tokens[start][0] : tokens[end - 1][1]]
        if attrs[start].opens and attrs[end - 1].closes and span.count(" ") < MAX_WORDS:
            cue = next(
                filter(None, reversed(cues[max(start - CUE_WINDOW, 0) : start])), ""
            )
            raw_text = span if any(needs_raw_text[start:end]) else ""
            inner = inner_features(raw_text, tuple(shapes[start:end]), cue)
            context = feature_before(shapes, start), feature_after(shapes, end)
            segments.append(Segment(start, end, inner + context))
        elif end - start == 1:
            segments.append(Segment(start, end, PLAIN_FEATURES))
    return tokens, segments


@lru_cache(maxsize=1 << 12)
def inner_features(span: str, shapes: tuple[str, ...], cue: str) -> tuple[str, ...]:
    """Return the features of a segment's own tokens. ``span`` only matters if one is ``spelt``."""
    shape = "".join(shapes).lstrip()
    collapsed_shape = _collapse_digit_runs(shape)
    digits = extract_digits(span)
    return (
        "span",
        f"shape={shape}",
        f"outline={collapsed_shape}",
        f"digits={min(len(digits), MAX_DIGITS)}",
        f"check={_passed_check(span, digits)}",
        f"first={shapes[0].lstrip()}",
        f"last={shapes[-1].lstrip()}",
        f"lower={' a' in ' ' + shape}",
        f"cue={cue}",
        f"cue={cue}/{collapsed_shape}",
    )


def invariant_features(shapes: tuple[str, ...], cue: str) -> tuple[str, ...]:
    """Return the inner features that stay constant as a segment without ``spelt`` tokens grows."""
    return "span", "digits=0", "check=", f"first={shapes[0].lstrip()}", f"cue={cue}"


def incremental_features(shapes: tuple[str, ...], cue: str) -> tuple[str, ...]:
    """Return the inner features whose names are only appended to as a segment grows."""
    shape = "".join(shapes).lstrip()
    collapsed_shape = _collapse_digit_runs(shape)
    return (
        f"shape={shape}",
        f"outline={collapsed_shape}",
        f"cue={cue}/{collapsed_shape}",
    )


def feature_before(shapes: Sequence[str], start: int) -> str:
    """Return the left context feature: one token, or two if no whitespace precedes the segment."""
    is_attached = start > 0 and shapes[start][0] != " "
    left_context = "".join(shapes[max(start - 1 - is_attached, 0) : start]).lstrip()
    return f"before={is_attached}/{_collapse_digit_runs(left_context)}"


def feature_after(shapes: Sequence[str], end: int) -> str:
    """Return the right context feature: one token, or two if no whitespace follows the segment."""
    is_attached = end < len(shapes) and shapes[end][0] != " "
    return f"after={_collapse_digit_runs(''.join(shapes[end : end + 1 + is_attached]))}"


@lru_cache(maxsize=1 << 12)
def _collapse_digit_runs(shape: str) -> str:
    return _DIGIT_RUN.sub("d", shape)


def _word_shape(word: str) -> str:
    if word.isdigit():
        return "d" * min(len(word), 7)
    if word.isalpha():
        case = "a" if word.islower() else "A" if word.isupper() else "C"
        return _WORD_CLASSES.get(word, case)
    return "x" if word.isalnum() else word


def _passed_check(span: str, digits: str) -> str:
    """Return the name of the validation check that the span passes, or an empty string.

    The prefilter relies on spans with both a space and a lowercase word never passing a check.
    """
    normalized = span.replace(" ", "").replace("-", "")
    if normalized == digits:
        return "luhn" if 13 <= len(digits) <= 19 and passes_luhn(digits) else ""
    if "@" in span:
        return "email" if EMAIL.fullmatch(span) else ""
    if _ACCOUNT.fullmatch(normalized):
        return "iban" if iban_remainder(normalized) == 1 else ""
    if " " in span or span.count(".") != 3 and span.count(":") < 2:
        return ""
    try:
        ipaddress.ip_address(span)
    except ValueError:
        return ""
    return "ip"
