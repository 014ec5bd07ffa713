"""Vectorized scoring of segments across many regions, to prune candidates before CRF decoding.

A segment on the best path scores at least as high as its tokens would with the outside (non-entity)
label, regardless of adjacent labels. A segment is extended only while its upper bound can still
reach that score. Both bounds are derived from the model's weights, so pruning is lossless.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from farehouse.llm.batches import counts_to_offsets, concat_ranges
from farehouse.llm.crf import Crf, Segment
from farehouse.llm.pii_patterns import extract_digits
from farehouse.llm.pii_segments import (
    CUE_WINDOW,
    MAX_DIGITS,
    MAX_TOKENS,
    MAX_WORDS,
    OPEN_FEATURES,
    PLAIN_FEATURES,
    TokenAttributes,
    feature_after,
    feature_before,
    incremental_features,
    inner_features,
    invariant_features,
    get_token_attributes,
)
from farehouse.llm.pii_tokens import group_tokens

# Allow for floating-point error, since the decoder sums scores in a different order.
_ROUNDING_TOLERANCE = 1e-6
# Initial hash table size. Prose has few distinct keys, so one entry per position is unnecessary.
_COMMON_KEY_LIMIT = 1 << 12
# A filter lives as long as its task, so limit each of its caches to a few megabytes.
_KEY_CACHE_SIZE = 1 << 14
# Padding token inserted between regions, repeated to cover the longest feature lookback.
_PADDING_TRAITS = TokenAttributes("", "", False, False, False, False)


class RegionCandidates(NamedTuple):
    """A region's candidate (start, end) token ranges and each token's outside-label score."""

    among: set[tuple[int, int]]
    ordinary: list[float]


class CandidateFilter:
    """Prunes segments using score bounds from a model whose first label is the outside label."""

    def __init__(self, model: Crf):
        self.model = model
        transitions = np.array(model.transitions)
        self._stay = transitions[0, 0]
        # Maximum transition gain per label, at least 0 since region boundaries have no transition.
        self._favour = (transitions - transitions[:, :1]).max(axis=0, initial=0)
        self._favour += (transitions - transitions[:1]).max(axis=1, initial=0)
        self._names = sorted(model.weights)
        self._reduced = lru_cache(maxsize=_KEY_CACHE_SIZE)(self._reduced_key)
        self._inner = lru_cache(maxsize=_KEY_CACHE_SIZE)(self._inner_scores)
        self._outer = lru_cache(maxsize=_KEY_CACHE_SIZE)(self._outer_scores)
        self._ceiling = lru_cache(maxsize=_KEY_CACHE_SIZE)(self._ceiling_scores)
        self._open = sum(
            self._weights_of(prefix).max(axis=0) for prefix in OPEN_FEATURES
        )
        # Shape scores assume no digits and no passed validation check. Precompute the adjustment
        # per digit count and the most that a check can lower a token's outside score.
        digit_scores = np.array(
            [self._scores([f"digits={count}"]) for count in range(MAX_DIGITS + 1)]
        )
        self._by_digits = digit_scores - digit_scores[0]
        self._check_loss = (
            self._scores(["check="])[0] - self._weights_of("check=")[:, 0].min()
        )

    def __reduce__(self) -> tuple:
        """Pickle only the model; each task builds its own caches."""
        return CandidateFilter, (self.model,)

    def contenders(self, regions: Sequence[str]) -> dict[str, RegionCandidates]:
        """Return the candidates to decode for each region, omitting regions that have none."""
        tokens = _Tokens(regions)
        ranges_by_region = defaultdict(set)
        for length, starts in self._contending_starts(tokens):
            region_ids = np.searchsorted(tokens.firsts, starts, side="right") - 1
            for region_id, start in zip(
                region_ids.tolist(), (starts - tokens.firsts[region_ids]).tolist()
            ):
                ranges_by_region[region_id].add((start, start + length))
        results = map(
            RegionCandidates,
            ranges_by_region.values(),
            self._ordinary_scores(tokens, list(ranges_by_region)),
        )
        return {
            regions[region_id]: result
            for region_id, result in zip(ranges_by_region, results)
        }

    def _contending_starts(self, tokens: "_Tokens") -> Iterator[tuple[int, np.ndarray]]:
        """Yield each segment length with the positions where an entity of that length may start."""
        contexts, (left_scores, right_scores) = tokens.contexts, self._context_scores(
            tokens
        )
        cum_blanks, cum_spelt, cum_digits = map(
            counts_to_offsets, (tokens.blank, tokens.spelt, tokens.digits)
        )
        near_spelt = np.flatnonzero(_lookahead_view(cum_spelt)[-1] > cum_spelt)
        checkable = tokens.checkable_lengths(near_spelt)
        starts = np.flatnonzero(tokens.kinds)
        # Segments with the same cue and shapes share a key, extended by one token per iteration.
        cues = [(attrs.cue,) for attrs in tokens.traits]
        keys, key_ids = self._merged(*tokens.extend(cues, tokens.cues[starts], starts))
        for length in range(1, MAX_TOKENS + 1):
            if not len(starts):
                break
            ends = starts + length
            has_valid_boundaries = tokens.opens[starts] & tokens.closes[ends - 1]
            has_spelt_token = cum_spelt[ends] > cum_spelt[starts]
            # Deduplicate by key, digit count and context so each combination is scored once.
            dims = len(keys), MAX_DIGITS + 1, len(left_scores), len(right_scores)
            indices = (
                key_ids,
                cum_digits[ends] - cum_digits[starts],
                contexts[starts],
                contexts[ends + 1],
            )
            codes = np.ravel_multi_index(indices, dims, mode="clip")
            inverse, unique_codes = pd.factorize(codes, size_hint=_COMMON_KEY_LIMIT)
            inner_ids, n_digits, left_ids, right_ids = np.unravel_index(
                unique_codes, dims
            )
            scores = (
                np.array(list(map(self._inner, keys)))[inner_ids]
                + self._by_digits[n_digits]
            )
            scores += left_scores[left_ids] + right_scores[right_ids]
            if length == 1:
                inverse[~has_valid_boundaries] = len(scores)
                scores = np.vstack([scores, self._scores(PLAIN_FEATURES)])
                min_outside = (
                    scores[:, 0][inverse]
                    + self._stay
                    - self._check_loss * has_spelt_token
                )
                cum_outside = np.bincount(ends, min_outside, len(cum_blanks)).cumsum()
                # Per start position, the threshold that a longer segment's upper bound must exceed.
                thresholds = (
                    _lookahead_view(cum_outside)[2:].min(axis=0)
                    - cum_outside
                    - (self._stay + _ROUNDING_TOLERANCE)
                )
                thresholds[:-1] -= left_scores[:, 1:].max(axis=1)[contexts]
                thresholds[near_spelt] -= self._by_digits.max()
            baseline = (
                cum_outside[ends]
                - cum_outside[starts]
                - (self._stay + _ROUNDING_TOLERANCE)
            )
            is_candidate = self._as_entity(scores, length)[inverse] > baseline
            # Keep segments that may pass validation, which shapes and digit counts cannot decide.
            is_candidate |= has_spelt_token & (length <= checkable[starts])
            yield length, starts[is_candidate & (has_valid_boundaries | (length == 1))]

            can_extend = tokens.opens[starts] & (tokens.kinds[ends] > 0)
            if length >= MAX_WORDS:
                can_extend &= cum_blanks[ends + 1] - cum_blanks[starts + 1] < MAX_WORDS
            starts = starts[can_extend]
            keys, key_ids = self._merged(
                *tokens.extend(keys, key_ids[can_extend], starts + length)
            )
            upper_bounds = self._as_entity(list(map(self._ceiling, keys)), length + 1)
            is_viable = (upper_bounds[key_ids] > thresholds[starts]) | (
                length < checkable[starts]
            )
            starts = starts[is_viable]
            key_ids = key_ids[is_viable]

    def _as_entity(self, scores: Sequence[np.ndarray], length: int) -> np.ndarray:
        """Return each row's best score plus transition gain over entities allowing ``length``."""
        gains = np.where(
            length <= np.array(self.model.max_lengths), self._favour, -np.inf
        )
        return (np.reshape(scores, (-1, len(gains))) + gains)[:, 1:].max(axis=1)

    def _merged(
        self, keys: list[tuple], key_ids: np.ndarray
    ) -> tuple[list[tuple], np.ndarray]:
        """Deduplicate keys that are equivalent under the model and remap their ids."""
        key_to_id: dict[tuple[str, ...], int] = {}
        merged_ids = [
            key_to_id.setdefault(self._reduced(key), len(key_to_id)) for key in keys
        ]
        return list(key_to_id), np.array(merged_ids, int)[key_ids]

    def _ordinary_scores(
        self, tokens: "_Tokens", region_ids: list[int]
    ) -> list[list[float]]:
        """Return the outside-label score of each token in the given regions.

        Scores match the decoder's, except for tokens flagged as ``spelt``.
        """
        counts = tokens.counts[region_ids]
        contexts = tokens.contexts
        keys = tokens.context_keys
        positions = concat_ranges(tokens.firsts[region_ids], counts)
        indices = tokens.cues[positions], contexts[positions], contexts[positions + 2]
        codes = np.ravel_multi_index(
            indices, (len(tokens.traits), len(keys), len(keys))
        )
        _, first_indices, inverse = np.unique(
            codes, return_index=True, return_inverse=True
        )
        scores = []
        for pos in positions[first_indices].tolist():
            token = tokens.traits[tokens.kinds[pos]]
            features = PLAIN_FEATURES
            if token.opens and token.closes:
                inner = inner_features(
                    "", (token.shape,), tokens.traits[tokens.cues[pos]].cue
                )
                features = (
                    *inner,
                    _left_context_feature(keys[contexts[pos]]),
                    _right_context_feature(keys[contexts[pos + 2]]),
                )
            scores.append(self.model.scores(Segment(0, 1, features))[0])
        token_scores = np.array(scores)[inverse]
        return [
            token_scores[start:end].tolist()
            for start, end in pairwise(counts_to_offsets(counts))
        ]

    def _context_scores(self, tokens: "_Tokens") -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right context scores for every context key."""
        left_scores, right_scores = zip(*map(self._outer, tokens.context_keys))
        return np.array(left_scores), np.array(right_scores)

    def _outer_scores(self, key: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return per-label scores for starting at the third shape and for ending at the first."""
        return self._scores([_left_context_feature(key)]), self._scores(
            [_right_context_feature(key)]
        )

    def _ceiling_scores(self, key: tuple[str, ...]) -> np.ndarray:
        """Return per-label upper bounds for segments with this prefix, including right context."""
        scores = self._scores(invariant_features(key[1:], key[0])) + self._open
        for prefix in filter(self._is_begun, incremental_features(key[1:], key[0])):
            scores += self._weights_of(prefix).max(axis=0)
        return scores

    def _weights_of(self, prefix: str) -> np.ndarray:
        """Return a weight row per feature with ``prefix``, plus a zero row for unknown features."""
        start = bisect_left(self._names, prefix)
        end = bisect_right(
            self._names, prefix, start, key=lambda name: name[: len(prefix)]
        )
        weights = map(self.model.weights.get, self._names[start:end])
        return np.array([[0.0] * len(self._favour), *weights])

    def _is_begun(self, prefix: str) -> bool:
        """Return whether any model feature starts with ``prefix``."""
        index = bisect_left(self._names, prefix)
        return index < len(self._names) and self._names[index].startswith(prefix)

    def _reduced_key(self, key: tuple[str, ...]) -> tuple[str, ...]:
        """Canonicalize a key if its shapes are not a prefix of any model feature.

        Only the cue, the first and last shapes, and the presence of a lowercase word are retained.
        """
        cue, shape = key[0], "".join(key[1:]).lstrip()
        if any(map(self._is_begun, incremental_features(key[1:], cue))):
            return key
        # Shapes never contain a newline, so every extension of this one stays unknown to the model.
        return (
            cue,
            key[1].lstrip(),
            "\n" + " a" * (" a" in f" {shape}"),
            key[-1].lstrip(),
        )

    def _inner_scores(self, key: tuple[str, ...]) -> np.ndarray:
        return self._scores(inner_features("", key[1:], key[0]))

    def _scores(self, features: Sequence[str]) -> np.ndarray:
        rows = filter(None, map(self.model.weights.get, features))
        return np.array(list(map(sum, zip([0.0] * len(self._favour), *rows))))


def _left_context_feature(context: tuple[str, ...]) -> str:
    """Return the left context feature for a segment that starts at the third shape."""
    shapes = [*filter(None, context[:2]), context[2] or " "]
    return feature_before(shapes, len(shapes) - 1)


def _right_context_feature(context: tuple[str, ...]) -> str:
    """Return the right context feature for a segment that ends at the first shape."""
    return feature_after([*filter(None, context[1:])], 0)


def _lookahead_view(totals: np.ndarray) -> np.ndarray:
    """Return a view whose row n holds the running totals n positions ahead (n <= MAX_TOKENS)."""
    return sliding_window_view(np.pad(totals, (0, MAX_TOKENS), "edge"), len(totals))


class _Tokens:
    """Concatenated tokens of several regions. ``kinds`` indexes ``traits``, with 0 for padding.

    ``contexts`` indexes ``context_keys``, giving the shape trigram that ends at each position.
    """

    def __init__(self, regions: Sequence[str]):
        samples, group_ids, counts = group_tokens(regions)
        attrs_to_id = {_PADDING_TRAITS: 0}
        sample_attrs = list(map(get_token_attributes, samples))
        kinds = [
            attrs_to_id.setdefault(attrs, len(attrs_to_id)) for attrs in sample_attrs
        ]
        n_digits = [
            len(extract_digits(word)) if attrs.spelt else 0
            for word, attrs in zip(samples, sample_attrs)
        ]
        self.traits = list(attrs_to_id)
        self.counts = counts
        self.firsts = CUE_WINDOW + counts_to_offsets(counts + CUE_WINDOW)
        self.kinds, self.digits = np.zeros((2, self.firsts[-1]), int)
        non_padding = concat_ranges(self.firsts[:-1], counts)
        self.kinds[non_padding], self.digits[non_padding] = np.array(
            [kinds, n_digits], int
        ).take(group_ids, 1)
        flags = np.array([(t.blank, t.opens, t.closes, t.spelt) for t in self.traits])
        self.blank, self.opens, self.closes, self.spelt = flags.T.take(
            self.kinds, axis=1
        )
        self.cues = self.cue_kinds()
        positions = np.arange(len(self.kinds))
        keys = [(attrs.shape,) for attrs in self.traits]
        key_ids = np.roll(self.kinds, 2)
        for lag in (1, 0):
            keys, key_ids = self.extend(keys, key_ids, positions - lag)
        self.context_keys, self.contexts = keys, key_ids

    def cue_kinds(self) -> np.ndarray:
        """Return the kind of each position's nearest preceding cue within ``CUE_WINDOW``, or 0."""
        cues = (
            self.kinds
            * np.array([bool(attrs.cue) for attrs in self.traits])[self.kinds]
        )
        nearest = np.zeros_like(cues)
        for lag in range(1, CUE_WINDOW + 1):
            nearest = np.where(nearest, nearest, np.roll(cues, lag))
        return nearest

    def checkable_lengths(self, starts: np.ndarray) -> np.ndarray:
        """Return the longest length that may pass validation per position (0 if not in ``starts``).

        A segment cannot pass once it contains both whitespace and a lowercase word.
        """
        is_lower = np.array([attrs.shape.lstrip() == "a" for attrs in self.traits])[
            self.kinds
        ]
        blanks, words = (
            np.flatnonzero(np.r_[flags, True]) for flags in (self.blank, is_lower)
        )
        next_blank = blanks[blanks.searchsorted(starts + 1)]
        next_word = words[words.searchsorted(starts)]
        lengths = np.zeros_like(self.kinds)
        lengths[starts] = np.maximum(next_blank, next_word) - starts
        return lengths

    def extend(
        self, keys: list[tuple], key_ids: np.ndarray, positions: np.ndarray
    ) -> tuple[list[tuple], np.ndarray]:
        """Append each position's shape to its key; return distinct keys and per-position ids."""
        pairs = key_ids * len(self.traits) + self.kinds[positions]
        key_ids, unique_pairs = pd.factorize(pairs, size_hint=_COMMON_KEY_LIMIT)
        decoded_pairs = (
            divmod(pair, len(self.traits)) for pair in unique_pairs.tolist()
        )
        return [
            (*keys[key_id], self.traits[kind].shape) for key_id, kind in decoded_pairs
        ], key_ids
