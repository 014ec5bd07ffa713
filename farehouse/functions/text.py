"""String expressions for path matching, code labels and number formatting."""

import re
from collections.abc import Mapping

from farehouse.functions.literals import text_literal
from farehouse.functions.numbers import is_finite


def regexp_full_match(text: str, pattern: str) -> str:
    """Check whether the regex matches the entire string (case-sensitive)."""
    # Make a leading wildcard non-greedy: it matches the same strings with less backtracking.
    anchored = r"(?d)\A(?:" + re.sub(r"\A\.\*(?![?+])", ".*?", pattern) + r")\z"
    return f"({text} RLIKE {text_literal(anchored)})"


def code_label(code: str, labels: Mapping[int, str]) -> str:
    """Map an integer code to its label, or null if the code is unknown."""
    cases = " ".join(
        f"WHEN {key} THEN {text_literal(label)}" for key, label in labels.items()
    )
    return f"CASE {code} {cases} END"


def display_number(value: str, decimals: int = 0, prefix: str = "") -> str:
    """Format a number like ``$1,234.50``, rounding half to even. Non-finite values become null."""
    formatted = f"format_number(bround({value}, {decimals}), {decimals})"
    return f"if({is_finite(value)}, concat({text_literal(prefix)}, {formatted}), NULL)"
