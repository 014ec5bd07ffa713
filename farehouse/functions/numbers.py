"""Rounding and NaN/infinity handling for doubles."""


def is_finite(value: str) -> str:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return f"(abs({value}) < double('Infinity'))"


def finite_sum(value: str) -> str:
    """Sum the finite values, returning 0 if there are none."""
    return f"coalesce(sum({value}) FILTER (WHERE {is_finite(value)}), 0)"


def round_to_cents(amount: str) -> str:
    """Round to two decimal places, half away from zero, as used in the metric tables.

    Floating-point sums depend on summation order. Rounding to nine places first removes that noise,
    so a mean of exactly 5.165 rounds to 5.17 regardless of partitioning or batching.
    """
    return f"round(round({amount}, 9), 2)"


def round_to_cents_half_even(amount: str) -> str:
    """Round to two decimal places, half to even, without ``bround``'s per-row decimal allocation."""
    return f"(rint(({amount}) * 100) / 100)"
