"""Conditional random fields over labelled segments: training and Viterbi decoding.

A labelling splits a sequence into segments. Its score is the sum of the (feature, label) weights of
each segment and the transition weights between adjacent labels. This is the semi-Markov CRF of
Sarawagi and Cohen (2004), which reduces to a linear-chain CRF when every segment has length 1.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, pairwise
from operator import add, attrgetter
from typing import NamedTuple

import numpy as np

from farehouse.llm.batches import counts_to_offsets, find_run_offsets

# Finite substitute for log(0), used when a segment exceeds a label's maximum length.
_LOG_ZERO = -1e9
_SCORE_CACHE_SIZE = 1 << 16


class Segment(NamedTuple):
    """A span of items from ``start`` to ``end`` (exclusive), with at least one feature."""

    start: int
    end: int
    features: tuple[str, ...]


class Example(NamedTuple):
    """A training sequence: candidate segments and ground-truth labels keyed by (start, end)."""

    segments: list[Segment]
    truth: dict[tuple[int, int], int]


@dataclass
class Crf:
    """A CRF model: feature weights, transition weights and the maximum segment length per label."""

    weights: dict[str, list[float]]
    transitions: list[list[float]]
    max_lengths: Sequence[int]
    _known_scores: dict = field(default_factory=dict, repr=False, compare=False)

    def decode(
        self, segments: Sequence[Segment], default_scores: Sequence[float] = ()
    ) -> list[tuple[Segment, int]]:
        """Return the Viterbi path. Segments must be sorted by end and include every length-1 span.

        If ``default_scores`` gives each item's score for label 0, items that can only take that
        label may be omitted from ``segments``. Each such gap is returned as one featureless segment.
        """
        labels = range(len(self.transitions))
        incoming = list(zip(*self.transitions))
        self_transition = self.transitions[0][0]
        # Per position and label: best path score, its last segment, and best score after a transition.
        end_scores = {0: [0.0] * len(labels)}
        backpointers = {}
        entry_scores = {0: [0.0] * len(labels)}
        gaps = (
            set(_find_uncovered_segments(segments, len(default_scores)))
            if default_scores
            else ()
        )
        for segment in sorted([*segments, *gaps], key=attrgetter("end")):
            start, end, _ = segment
            if start not in entry_scores:
                entry_scores[start] = [
                    max(map(add, end_scores[start], weights)) for weights in incoming
                ]
            if end not in end_scores:
                end_scores[end], backpointers[end] = [-math.inf] * len(labels), [
                    segment
                ] * len(labels)
            best = end_scores[end]
            if segment in gaps:
                # Accumulate item by item so rounding and tie-breaking match length-1 segments.
                best[0] = entry_scores[start][0] + default_scores[start]
                for score in default_scores[start + 1 : end]:
                    best[0] = best[0] + self_transition + score
                continue
            for label, score in enumerate(
                map(add, entry_scores[start], self.scores(segment))
            ):
                if score > best[label]:
                    best[label], backpointers[end][label] = score, segment
        path, position = [], max(end_scores)
        scores = end_scores[position]
        while position:
            label = scores.index(max(scores))
            path.append((backpointers[position][label], label))
            position = backpointers[position][label].start
            scores = list(map(add, end_scores[position], incoming[label]))
        return path[::-1]

    def scores(self, segment: Segment) -> list[float]:
        """Return the segment's score for each label."""
        key = length, features = segment.end - segment.start, segment.features
        if key not in self._known_scores:
            if len(self._known_scores) == _SCORE_CACHE_SIZE:
                self._known_scores.clear()
            length_mask = [
                0.0 if length <= max_len else _LOG_ZERO for max_len in self.max_lengths
            ]
            rows = [self.weights[name] for name in features if name in self.weights]
            self._known_scores[key] = list(map(sum, zip(length_mask, *rows)))
        return self._known_scores[key]


def _find_uncovered_segments(
    segments: Sequence[Segment], n_items: int
) -> Iterator[Segment]:
    """Yield a featureless segment for each run of items not covered by ``segments``."""
    covered = sorted({segment.start for segment in segments})
    for prev_start, next_start in pairwise([-1, *covered, n_items]):
        if prev_start + 1 < next_start:
            yield Segment(prev_start + 1, next_start, ())


def fit_crf(
    examples: Sequence[Example],
    max_lengths: Sequence[int],
    penalty: float = 0.1,
    steps: int = 60,
) -> Crf:
    """Fit a CRF by maximising the conditional log-likelihood with L2 regularisation ``penalty``.

    With no examples, all weights are 0 and decoding assigns label 0 to every item.
    """
    n_labels = len(max_lengths)
    examples = [example for example in examples if example.segments]
    if not examples:
        return Crf({}, np.zeros((n_labels, n_labels)).tolist(), max_lengths)
    lattice = Lattice(examples, max_lengths)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = lattice.loss(params.reshape(-1, n_labels))
        return (
            loss + penalty * (params @ params) / 2,
            gradient.ravel() + penalty * params,
        )

    rows = (
        _minimize_lbfgs(objective, np.zeros(lattice.observed.size), steps)
        .reshape(-1, n_labels)
        .tolist()
    )
    return Crf(dict(zip(lattice.names, rows[n_labels:])), rows[:n_labels], max_lengths)


class Lattice:
    """A single graph over all examples, with a node per item boundary and an edge per segment.

    The parameter matrix has one column per label: transition rows first, then one row per feature.
    """

    def __init__(self, examples: Sequence[Example], max_lengths: Sequence[int]):
        segments = [segment for example in examples for segment in example.segments]
        # Many segments share a feature set, so deduplicate the sets and score each once.
        feature_sets: dict[tuple[str, ...], int] = {}
        self._profiles = np.array(
            [feature_sets.setdefault(s.features, len(feature_sets)) for s in segments]
        )
        names, self._features = np.unique(
            list(chain(*feature_sets)), return_inverse=True
        )
        self.names = names.tolist()
        self._owners = np.repeat(
            np.arange(len(feature_sets)), list(map(len, feature_sets))
        )
        starts, ends = np.array([segment[:2] for segment in segments]).T
        self._nodes = counts_to_offsets(
            np.array([example.segments[-1].end + 1 for example in examples])
        )
        first_nodes = np.repeat(
            self._nodes[:-1], [len(example.segments) for example in examples]
        )
        self._sources = first_nodes + starts
        self._targets = first_nodes + ends
        self._limits = np.where((ends - starts)[:, None] <= max_lengths, 0.0, _LOG_ZERO)
        self._forward = _group_edges_by_position(ends, self._targets)
        self._backward = _group_edges_by_position(starts, self._sources)[::-1]

        n_labels = len(max_lengths)
        gold_labels = np.array(
            [e.truth.get(s[:2], -1) for e in examples for s in e.segments]
        )
        path = np.flatnonzero(gold_labels >= 0)
        adjacent = self._sources[path[1:]] == self._targets[path[:-1]]
        transition_counts = np.zeros((n_labels, n_labels))
        np.add.at(
            transition_counts,
            (gold_labels[path[:-1][adjacent]], gold_labels[path[1:][adjacent]]),
            1,
        )
        self.observed = self._counts(
            transition_counts, gold_labels[:, None] == np.arange(n_labels)
        )

    def loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the negative log-likelihood and its gradient using forward-backward."""
        n_labels = params.shape[1]
        transitions = params[:n_labels]
        weights = params[n_labels:]
        by_feature_set = [
            np.bincount(self._owners, column[self._features]) for column in weights.T
        ]
        scores = self._limits + np.column_stack(by_feature_set)[self._profiles]
        alpha_end, beta_start = np.full((2, self._nodes[-1], n_labels), _LOG_ZERO)
        alpha_start, beta_end = np.zeros((2, self._nodes[-1], n_labels))
        for edges, offsets, nodes in self._forward:
            alpha_end[nodes] = _grouped_logsumexp(
                alpha_start[self._sources[edges]] + scores[edges], offsets
            )
            alpha_start[nodes] = _log_matmul(alpha_end[nodes], transitions)
        for edges, offsets, nodes in self._backward:
            beta_start[nodes] = _grouped_logsumexp(
                scores[edges] + beta_end[self._targets[edges]], offsets
            )
            beta_end[nodes] = _log_matmul(beta_start[nodes], transitions.T)
        log_z = np.logaddexp.reduce(alpha_end[self._nodes[1:] - 1], axis=1)
        node_log_z = np.repeat(log_z, np.diff(self._nodes))[:, None]
        edge_marginals = np.exp(
            (alpha_start - node_log_z)[self._sources] + scores + beta_end[self._targets]
        )
        maxima = alpha_end.max(axis=1, keepdims=True)
        transition_counts = np.exp(transitions) * (
            np.exp(alpha_end - maxima).T @ np.exp(beta_start + maxima - node_log_z)
        )
        loss = log_z.sum() - (params * self.observed).sum()
        return loss, self._counts(transition_counts, edge_marginals) - self.observed

    def _counts(
        self, transition_counts: np.ndarray, edge_marginals: np.ndarray
    ) -> np.ndarray:
        by_feature_set = (
            np.bincount(self._profiles, column) for column in edge_marginals.T
        )
        columns = [
            np.bincount(self._features, column[self._owners])
            for column in by_feature_set
        ]
        return np.vstack([transition_counts, np.column_stack(columns)])


def _group_edges_by_position(
    positions: np.ndarray, nodes: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return (edges sorted by node, group offsets, distinct nodes) for each position."""
    order = np.lexsort((nodes, positions))
    groups = []
    for edges in np.split(order, find_run_offsets(positions[order])[1:-1]):
        offsets = find_run_offsets(nodes[edges])
        groups.append((edges, offsets, nodes[edges[offsets[:-1]]]))
    return groups


def _grouped_logsumexp(log_values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    maxima = np.maximum.reduceat(log_values, offsets[:-1])
    shifted = np.exp(log_values - np.repeat(maxima, np.diff(offsets), axis=0))
    return maxima + np.log(np.add.reduceat(shifted, offsets[:-1]))


def _log_matmul(log_values: np.ndarray, log_matrix: np.ndarray) -> np.ndarray:
    maxima = log_values.max(axis=1, keepdims=True)
    return maxima + np.log(np.exp(log_values - maxima) @ np.exp(log_matrix))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with a backtracking line search."""
    value, gradient = objective(x)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= np.linalg.norm(gradient)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history = [*history[-9:], (direction, trial[1] - gradient)]
        x, (value, gradient) = x + direction, trial
    return x
