"""Tests CRF decoding and training against brute-force enumeration of all labellings."""

import numpy as np
import pytest

from farehouse.llm.crf import Crf, Example, Lattice, Segment, fit_crf

MAX_LENGTHS = (1, 2, 3)
SEGMENTS = [
    Segment(start, end, (f"start={start}", f"length={end - start}"))
    for end in range(1, 6)
    for start in range(max(end - 3, 0), end)
]
TRUE_LABELS = {(0, 1): 0, (1, 4): 2, (4, 5): 1}


def enumerate_labellings(start=0):
    if start == 5:
        yield []
    for segment in SEGMENTS:
        for label, max_length in enumerate(MAX_LENGTHS):
            if segment.start == start and segment.end - start <= max_length:
                yield from (
                    [(segment, label), *rest]
                    for rest in enumerate_labellings(segment.end)
                )


def score_path(model, path):
    emission = sum(
        model.weights[name][label]
        for segment, label in path
        for name in segment.features
    )
    return emission + sum(
        model.transitions[a][b] for (_, a), (_, b) in zip(path, path[1:])
    )


def make_random_model(seed):
    lattice = Lattice([Example(SEGMENTS, TRUE_LABELS)] * 2, MAX_LENGTHS)
    parameters = np.random.default_rng(seed).normal(size=lattice.observed.shape)
    rows = parameters.tolist()
    return (
        lattice,
        parameters,
        Crf(dict(zip(lattice.names, rows[3:])), rows[:3], MAX_LENGTHS),
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_labelling(seed):
    *_, model = make_random_model(seed)
    best_score = max(score_path(model, path) for path in enumerate_labellings())
    assert score_path(model, model.decode(SEGMENTS)) == pytest.approx(best_score)


def test_loss_is_negative_log_likelihood_and_gradient_matches_finite_difference():
    lattice, parameters, model = make_random_model(0)
    true_path = [
        (segment, TRUE_LABELS[segment[:2]])
        for segment in SEGMENTS
        if segment[:2] in TRUE_LABELS
    ]
    log_partition = np.logaddexp.reduce(
        [score_path(model, path) for path in enumerate_labellings()]
    )
    loss, gradient = lattice.loss(parameters)
    assert loss == pytest.approx(2 * (log_partition - score_path(model, true_path)))
    perturbation = 1e-6 * np.random.default_rng(1).normal(size=parameters.shape)
    loss_delta = lattice.loss(parameters + perturbation)[0] - loss
    assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-4)


def test_fit_recovers_training_labels_and_handles_empty_input():
    path = fit_crf([Example(SEGMENTS, TRUE_LABELS)], MAX_LENGTHS).decode(SEGMENTS)
    assert {segment[:2]: label for segment, label in path} == TRUE_LABELS
    untrained = fit_crf([Example([], {})], MAX_LENGTHS)
    assert [label for _, label in untrained.decode(SEGMENTS)] == [0] * 5
    assert untrained.decode([]) == []
