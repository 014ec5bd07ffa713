"""Shingling, MinHash signatures and sequential Bayesian pruning of candidate pairs.

Pruning follows Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search" (2012). A shingle is represented by its 64-bit fingerprint.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from farehouse.llm.batches import counts_to_offsets, concat_ranges, find_run_offsets
from farehouse.llm.words import Words, window_fingerprints


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    ``miss_probability`` bounds both the probability that a pair exactly at the similarity threshold
    shares no band, and the posterior probability that a pruned pair meets the threshold.
    """

    shingle_words: int = 5
    similarity_percent: int = 80
    miss_probability: float = 1e-6
    band_rows: int = 5
    batch_rows: int = 32
    seed: int = 0

    @cached_property
    def bands(self) -> int:
        """The minimum number of LSH bands that satisfies ``miss_probability``."""
        band_miss_prob = 1 - (self.similarity_percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """Cumulative (signature rows compared, minimum matches required) after each batch."""
        n_rows = self.bands * self.band_rows
        batch_ends = [*range(self.batch_rows, n_rows, self.batch_rows), n_rows]
        min_posterior = self.miss_probability / len(batch_ends)
        return [
            (n, next((m for m in range(n) if self.posterior(m, n) >= min_posterior), n))
            for n in batch_ends
        ]

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that the similarity meets the threshold, under a uniform prior.

        This is the upper tail of a Beta distribution, which equals the lower tail of a binomial.
        """
        t = self.similarity_percent / 100
        n = n_compared + 1
        return sum(
            math.comb(n, m) * t**m * (1 - t) ** (n - m) for m in range(n_matches + 1)
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles as a flat array with per-text offsets."""
        words = Words.of(pc.ascii_lower(texts))
        width = self.shingle_words
        # Zero-pad each text so shingles never span texts and a short text still yields one shingle.
        padded_offsets = counts_to_offsets(words.counts + width - 1)
        hashes = np.zeros(padded_offsets[-1], np.uint64)
        hashes[concat_ranges(padded_offsets[:-1], words.counts)] = words.fingerprints()
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        shingles = window_fingerprints(hashes, width)[
            concat_ranges(padded_offsets[:-1], counts)
        ]
        for start, end in pairwise(counts_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        distinct = find_run_offsets(
            shingles, np.repeat(np.arange(len(counts)), counts)
        )[:-1]
        return shingles[distinct], np.searchsorted(distinct, counts_to_offsets(counts))

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of each shingle set. Empty sets get all zeros."""
        n_rows = self.bands * self.band_rows
        rng = np.random.default_rng(self.seed)
        permutations = rng.integers(1 << 32, size=(n_rows, 2), dtype=np.uint32)
        hashes = (shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        signatures = np.zeros((len(offsets) - 1, n_rows), np.uint32)
        permuted = np.empty_like(hashes)
        for row, (factor, shift) in enumerate(permutations):
            np.multiply(hashes, factor | 1, out=permuted)
            permuted += shift
            signatures[non_empty, row] = np.minimum.reduceat(
                permuted, offsets[non_empty]
            )
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band of each signature into an LSH bucket key."""
        keys = window_fingerprints(signatures.ravel().astype(np.uint64), self.band_rows)
        return keys[:: self.band_rows].view(np.int64).reshape(-1, self.bands)

    def plausible(
        self, signatures: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that pass the Bayesian test. Pruned ones skip later batches."""
        n_matches = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in self.checkpoints:
            n_matches += (
                signatures[candidates, start:end] == signatures[query, start:end]
            ).sum(axis=1)
            candidates = candidates[n_matches >= min_matches]
            n_matches = n_matches[n_matches >= min_matches]
            start = end
            if not len(candidates):
                break
        return candidates

    def confirmed(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        query: int,
        candidates: np.ndarray,
    ) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to ``query`` meets the threshold.

        The shingle sets must be non-empty.
        """
        query_shingles = shingles[offsets[query] : offsets[query + 1]]
        sizes = offsets[candidates + 1] - offsets[candidates]
        candidate_shingles = shingles[concat_ranges(offsets[candidates], sizes)]
        is_shared = (
            query_shingles.take(
                np.searchsorted(query_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        n_shared = np.add.reduceat(
            is_shared, counts_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return candidates[
            100 * n_shared
            >= self.similarity_percent * (len(query_shingles) + sizes - n_shared)
        ]
