"""Solver for symmetric positive semi-definite systems with a distributed sparse matrix."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farehouse.operators.grouping import aggregate


def solve_conjugate_gradient(
    matrix_df: DataFrame,
    rhs: np.ndarray,
    block_size: int = 1_000,
    tolerance: float = 1e-10,
) -> np.ndarray:
    """Solve the system by preconditioned conjugate gradient, with one job per iteration.

    ``matrix_df`` holds cached entries: ``line`` (row index), ``place`` (column index) and
    ``value``. The preconditioner inverts the block of the first ``block_size`` unknowns and the
    diagonal of the rest. The block size affects the number of iterations, not the solution.
    """
    precondition = _build_preconditioner(matrix_df, len(rhs), min(block_size, len(rhs)))
    solution, residual = np.zeros(len(rhs)), rhs
    direction = precondition(residual)
    norm_sq = initial_norm_sq = residual @ direction
    # In exact arithmetic, convergence takes at most one iteration per unknown.
    for _ in range(10 * len(rhs)):
        if norm_sq <= tolerance**2 * initial_norm_sq:
            return solution
        matvec = _matrix_vector_product(matrix_df, direction)
        step = norm_sq / (direction @ matvec)
        solution = solution + step * direction
        residual = residual - step * matvec
        preconditioned = precondition(residual)
        norm_sq, prev_norm_sq = residual @ preconditioned, norm_sq
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("the equations did not converge")


def _matrix_vector_product(matrix_df: DataFrame, vector: np.ndarray) -> np.ndarray:
    vector_table = pa.table({"place": np.arange(len(vector)), "factor": vector})
    terms = matrix_df.join(
        matrix_df.sparkSession.createDataFrame(vector_table), "place"
    )
    row_idx, sums = aggregate(terms, ["line"], "sum(value * factor)").toArrow().columns
    return np.bincount(row_idx.to_numpy(), sums.to_numpy(), len(vector))


def _build_preconditioner(
    matrix_df: DataFrame, dim: int, block_size: int
) -> Callable[[np.ndarray], np.ndarray]:
    entries = matrix_df.filter(
        f"line = place OR greatest(line, place) < {block_size}"
    ).toArrow()
    row_idx, col_idx, values = (
        entries[name].to_numpy() for name in ("line", "place", "value")
    )
    diagonal = np.bincount(row_idx, values * (row_idx == col_idx), dim)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1))
    block = np.zeros((block_size, block_size))
    mask = row_idx < block_size
    block[row_idx[mask], col_idx[mask]] = (values / scale[row_idx] / scale[col_idx])[
        mask
    ]
    inverse = np.linalg.pinv(block, rcond=1e-13, hermitian=True)

    def precondition(vector: np.ndarray) -> np.ndarray:
        scaled = vector / scale
        return (
            np.concatenate([inverse @ scaled[:block_size], scaled[block_size:]]) / scale
        )

    return precondition
