"""In-memory construction of suffix subtrees, and prefix-based partitioning of the full tree.

Both follow Mansour et al., "ERA: Efficient Serial and Parallel Suffix Tree Construction for Very
Long Strings" (2011).
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farehouse.llm.words import window_fingerprints

# Read budget in bytes per iteration, shared by all active suffixes.
_RANGE_BYTES = 1 << 23


@dataclass(frozen=True)
class Subtree:
    """A tree stored as its sorted leaves and their longest common prefix (LCP) array.

    ``branch_depths`` holds the depth at which each leaf diverges from the next. An internal node
    of depth ``d`` is a maximal run of leaves that diverge at depth ``d`` or deeper.
    """

    leaves: np.ndarray
    leaf_depths: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> "Subtree":
        """Build the tree top-down from the suffixes ``data[start:end]``.

        No suffix may be a proper prefix of another. Each iteration reads the next byte range of
        the active suffixes (those that still share a node) and splits their nodes. The range
        widens as fewer suffixes remain active, so memory use stays constant.
        """
        lengths = ends - starts
        leaves = np.arange(len(starts))
        branch_depths = np.zeros(len(starts), np.int64)
        padded = np.concatenate([data, np.zeros(lengths.max(initial=0), np.uint8)])
        active = leaves.copy()
        nodes = np.zeros(len(starts), np.int64)
        depth = 0
        while len(active) > 1:
            remaining = lengths[leaves[active]] - depth
            width = int(min(max(_RANGE_BYTES // len(active), 8), remaining.max()))
            labels = np.empty((len(active), 4 + width), np.uint8)
            labels[:, :4] = nodes.astype(">u4").view(np.uint8).reshape(-1, 4)
            labels[:, 4:] = sliding_window_view(padded, width)[
                starts[leaves[active]] + depth
            ]
            short_rows = np.flatnonzero(remaining < width)
            labels[short_rows, 4:] *= np.arange(width) < remaining[short_rows, None]
            order = np.argsort(labels.view(f"S{4 + width}").ravel(), kind="stable")
            leaves[active], labels, remaining = (
                leaves[active[order]],
                labels[order],
                remaining[order],
            )

            mismatches = labels[1:] != labels[:-1]
            first_mismatch = mismatches.argmax(axis=1)
            diverges = mismatches[np.arange(len(mismatches)), first_mismatch]
            lcp = np.where(
                diverges, first_mismatch - 4, np.minimum(remaining[:-1], width)
            )
            siblings = nodes[1:] == nodes[:-1]
            branch_depths[active[:-1][siblings]] = depth + lcp[siblings]

            tied = np.concatenate(
                [[False], ~diverges & (remaining[:-1] > width), [False]]
            )
            still_active = tied[:-1] | tied[1:]
            active = active[still_active]
            nodes = np.cumsum(~tied[:-1])[still_active]
            depth += width
        return cls(leaves, lengths[leaves], branch_depths)

    def deepest_nodes(self) -> np.ndarray:
        """Return the id of the node at each suffix's full depth. Equal suffixes share an id."""
        differs_from_next = self.branch_depths < self.leaf_depths
        nodes = np.empty(len(self.leaves), np.int64)
        nodes[self.leaves] = np.cumsum(differs_from_next) - differs_from_next
        return nodes


def prefix_lengths(depth: int) -> list[int]:
    """Return the candidate prefix lengths: the powers of two less than ``depth``."""
    return [1 << power for power in range((depth - 1).bit_length())]


@dataclass(frozen=True)
class PrefixPlan:
    """Assigns each suffix to a group by its shortest prefix that is not hot.

    ``crowded`` maps each length to the fingerprints of the hot prefixes, which too many suffixes
    share and which must be extended. A length with too many hot prefixes to list is omitted, and
    every prefix of that length is extended.
    """

    depth: int
    groups: int
    crowded: dict[int, np.ndarray]

    def groups_of(
        self, word_hashes: np.ndarray, suffix_starts: np.ndarray
    ) -> np.ndarray:
        """Return each suffix's group, given its first word's index. Equal suffixes share one."""
        prefixes = np.empty(len(suffix_starts), np.uint64)
        active = np.arange(len(suffix_starts))
        for length in [*prefix_lengths(self.depth), self.depth]:
            prefixes[active] = window_fingerprints(word_hashes, length)[
                suffix_starts[active]
            ]
            if length in self.crowded:
                active = active[np.isin(prefixes[active], self.crowded[length])]
        return (prefixes % self.groups).astype(np.int64)
