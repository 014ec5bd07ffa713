"""Extract the main text of web pages using a linear-chain CRF over their leaf blocks.

The model is small enough to ship in the task closure, so pages are decoded without a shuffle.
"""

from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, xxhash64

from farehouse.llm.batches import map_column
from farehouse.llm.crf import Crf, Example, Segment, fit_crf
from farehouse.llm.html_blocks import Block, extract_leaf_blocks
from farehouse.llm.starter_pages import generate_labelled_pages

_OTHER, _MAIN = 0, 1


def fit_extractor(labelled: DataFrame, max_pages: int = 2_000) -> Crf:
    """Train an extractor on ``html`` and ``main_text``, which has one content block per line.

    Drops rows where either is null, then samples up to ``max_pages`` pages by content hash.
    """
    pages = labelled.select("html", "main_text").dropna()
    return _fit(pages.orderBy(xxhash64("html", "main_text")).limit(max_pages).collect())


@cache
def default_extractor() -> Crf:
    """Return a model trained on common page layouts, for use when no labelled pages exist."""
    return _fit(generate_labelled_pages(600))


def extract_main_text(pages: DataFrame, model: Crf) -> DataFrame:
    """Replace ``html`` with ``text`` (newline-separated content blocks) and its length ``n_chars``.

    Character references are decoded and whitespace within each block is collapsed. Null, empty or
    boilerplate-only pages produce empty text. There is no limit on page length or nesting depth.
    Each input row produces one output row. Other columns pass through unless their names collide
    with an output column.
    """

    def extract_batch(batch: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [main_text(html or "", model) for html in batch.to_pylist()],
                pa.string(),
            )
        ]

    pages = pages.withColumn("html", col("html").cast("string"))
    texts = map_column(pages, "html", extract_batch, "text string")
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def main_text(html: str, model: Crf) -> str:
    """Return the blocks that Viterbi decoding labels as main text, joined by newlines."""
    blocks = extract_leaf_blocks(html)
    path = model.decode(_blocks_to_segments(blocks))
    return "\n".join(
        [blocks[segment.start].text for segment, label in path if label == _MAIN]
    )


def _blocks_to_segments(blocks: list[Block]) -> list[Segment]:
    return [Segment(i, i + 1, block.features) for i, block in enumerate(blocks)]


def _fit(pages: Iterable[tuple[str, str]]) -> Crf:
    examples = []
    for html, text in pages:
        blocks = extract_leaf_blocks(html)
        alignment = SequenceMatcher(
            None, [b.text for b in blocks], text.split("\n"), autojunk=False
        )
        main_indices = {
            start + i
            for start, _, size in alignment.get_matching_blocks()
            for i in range(size)
        }
        labels = {
            (i, i + 1): _MAIN if i in main_indices else _OTHER
            for i in range(len(blocks))
        }
        examples.append(Example(_blocks_to_segments(blocks), labels))
    return fit_crf(examples, max_lengths=(1, 1), penalty=0.3)
