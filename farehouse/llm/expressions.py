"""SQL text for work on the arrays of one row."""

from collections.abc import Sequence


def let(body: str, **values: str) -> str:
    """Evaluate each value once, in order, and give it a name for the later ones and the body.

    A column would not do: the optimizer may copy its definition into a lambda or a filter, where it
    is computed again for every element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def int_array_literal(numbers: Sequence[int]) -> str:
    """A non-empty array of integers that folds into one constant, without a tree node for each."""
    return f"CAST(split('{','.join(map(str, numbers))}', ',') AS ARRAY<BIGINT>)"


def total(numbers: str) -> str:
    """The sum of an array of integers; 0 if it is empty."""
    return f"aggregate({numbers}, 0L, (_sum, _number) -> _sum + _number)"


def prefix_sums(numbers: str) -> str:
    """The prefix sums of an array. Block totals keep the cost at ``n ** 1.5`` for long arrays."""
    blocks_before = total("slice(_blocks, 1, int(_at DIV _width))")
    own_block = total("slice(_all, _at - _at % _width + 1, _at % _width + 1)")
    block_total = total("slice(_all, _block * _width + 1, _width)")
    return let(
        f"transform(_all, (_each, _at) -> {blocks_before} + {own_block})",
        _all=numbers,
        _width="int(sqrt(size(_all))) + 1",
        _blocks=f"transform(sequence(0, _width), _block -> {block_total})",
    )


def split_words(text: str) -> str:
    """The runs of anything but ASCII white space; none for a null text."""
    return rf"regexp_extract_all(coalesce({text}, ''), '\\S+', 0)"
