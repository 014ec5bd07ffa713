"""Vectorised whitespace tokenization, and 64-bit fingerprints of words and word n-grams.

Words are delimited by space, tab, line feed, vertical tab, form feed and carriage return.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from farehouse.llm.batches import concat_ranges, to_bytes

# Maximum word length for vectorised hashing. Longer words are rare and are hashed individually.
_VECTORISED_BYTES = 64
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds the word offsets of the texts.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace. A null text has no words."""
        data, text_bounds = to_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_word_byte[1:] != is_word_byte[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_word_byte)
        ends = np.flatnonzero(is_boundary[1:] & is_word_byte) + 1
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each ``width``-word window in a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def fingerprints(self) -> np.ndarray:
        """Return one hash per word, computed only from the word's bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def update_hash(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return _mix(
                state ^ (uint64_view[starts] & _BYTE_MASKS[np.minimum(remaining, 8)])
            )

        lengths = self.ends - self.starts
        hashes = update_hash(
            lengths.astype(np.uint64) * _GOLDEN_GAMMA, self.starts, lengths
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _VECTORISED_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = update_hash(
                hashes[pending], self.starts[pending] + offset, remaining
            )
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes


def window_fingerprints(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, in about ``log2(width)`` passes."""
    if width == 1:
        return hashes
    num_windows = max(len(hashes) - width + 1, 0)
    if width % 2:
        heads = window_fingerprints(hashes, width - 1)
        tails = hashes[width - 1 :]
    else:
        heads = window_fingerprints(hashes, width // 2)
        tails = heads[width // 2 :]
    return _mix(heads[:num_windows] * _GOLDEN_GAMMA + tails[:num_windows])


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values
