"""Least-squares solver that works from moments (sufficient statistics) aggregated by Spark.

The moments of the variables (1, features..., label) are the sums of all their pairwise products,
stored as the upper triangle of the Gram matrix in row-major order. The first is the row count.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Variables are scaled by 100 before summing. Values with two decimals then sum as integers,
# avoiding rounding error that would otherwise grow with the row count.
SCALE = 100


def solve(
    moments: Sequence[float],
    feature_idx: Sequence[int] | None = None,
    tolerance: float = 1e-10,
) -> np.ndarray:
    """Return the intercept and coefficients, choosing minimum-norm coefficients if not unique.

    ``feature_idx`` restricts the fit to the features at these indices; the others get 0. Directions
    with variance below ``tolerance``, relative to the feature norms, are treated as constant.
    """
    count, means, scatter = _center_moments(moments)
    means = means.astype(float)
    scatter = scatter.astype(float)
    feature_idx = list(range(len(means) - 1) if feature_idx is None else feature_idx)
    norms = np.sqrt(np.diag(scatter) + count * means**2)[feature_idx]
    norms[norms == 0] = math.sqrt(count)
    eigvals, eigvecs = np.linalg.eigh(
        scatter[np.ix_(feature_idx, feature_idx)] / np.outer(norms, norms)
    )
    eigvecs /= norms[:, None]
    nonzero = eigvals > tolerance
    slopes = eigvecs[:, nonzero] @ (
        eigvecs[:, nonzero].T @ scatter[feature_idx, -1] / eigvals[nonzero]
    )
    null_basis, _ = np.linalg.qr(eigvecs[:, ~nonzero])
    coefficients = np.zeros(len(means) - 1)
    coefficients[feature_idx] = slopes - null_basis @ (null_basis.T @ slopes)
    return np.concatenate([[means[-1] - coefficients @ means[:-1]], coefficients])


def squared_error(moments: Sequence[float], parameters: np.ndarray) -> float:
    """Return a linear model's sum of squared errors, or 0 if it is within rounding error."""
    count, means, scatter = _center_moments(moments)
    weights = np.append(-parameters[1:], 1)
    sse = weights @ scatter @ weights + count * (weights @ means - parameters[0]) ** 2
    return float(sse) if sse > 1e-15 * moments[-1] / SCALE**2 else 0.0


def _center_moments(moments: Sequence[float]) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the row count, means and centered scatter matrix in extended precision."""
    dim = math.isqrt(2 * len(moments))
    gram = np.zeros((dim, dim), dtype=np.longdouble)
    gram[np.triu_indices(dim)] = moments
    gram += np.triu(gram, 1).T
    count, sums = gram[0, 0], gram[0, 1:]
    scatter = gram[1:, 1:] - np.outer(sums, sums) / count
    return float(count), sums / count / SCALE, scatter / SCALE**2
