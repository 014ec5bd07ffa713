"""Row hashing expressions."""

from collections.abc import Iterable

from farehouse.functions.literals import identifier


def row_hash(columns: Iterable[str], *seeds: int) -> str:
    """Compute a 64-bit row hash consistent with ``GROUP BY`` equality.

    ``xxhash64`` skips nulls, so without the null flags (1, null) and (null, 1) would collide.
    """
    hash_args = [f"{seed}L" for seed in seeds]
    hash_args += [f"{name} IS NULL, {name}" for name in map(identifier, columns)]
    return f"xxhash64({', '.join(hash_args)})"
