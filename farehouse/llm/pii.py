"""PII detection and redaction using a semi-Markov conditional random field and four regex patterns.

The model scores whole candidate spans by shape, checksums and context. Dynamic programming over
segments of bounded length then selects boundaries and entity kinds jointly. The model is small
enough to serialize with each task, so texts are tagged without a shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from farehouse.llm.batches import map_column
from farehouse.llm.crf import Crf, Example, Segment, fit_crf
from farehouse.llm.pii_patterns import Span, find_pattern_spans
from farehouse.llm.pii_screen import CandidateFilter
from farehouse.llm.pii_segments import (
    REGION_MARGIN,
    MAX_TOKENS,
    REGION_TOKENS,
    generate_candidates,
    split_regions,
)
from farehouse.llm.starter_pii import generate_labelled_sentences

# Maximum model span length in tokens per entity kind. Regex patterns also detect the first four.
MAX_LENGTHS = {
    "email": MAX_TOKENS,
    "ip": MAX_TOKENS,
    "card": 9,
    "phone": 12,
    "ssn": 5,
    "iban": 9,
    "birth_date": 5,
    "name": 4,
    "address": 5,
}
KINDS = list(MAX_LENGTHS)
PATTERN_KINDS = KINDS[:4]

_LABELS = ["outside", *KINDS]
_REGION_BATCH_SIZE = 1_024
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "by_pattern": pa.bool_(),
        }
    )
)


def fit_tagger(labelled: DataFrame, max_texts: int = 5_000) -> Crf:
    """Train a tagger on ``text`` and ``spans`` (structs of ``kind``, ``start`` and ``end``).

    Rows with a null in either column are dropped, and up to ``max_texts`` are sampled by hash.
    Spans that have an unknown kind or match no candidate segment are treated as non-entity text.
    Training runs on the driver with untruncated texts, so memory grows with the total word count.
    """
    texts = labelled.select("text", "spans").dropna()
    sample = texts.orderBy(xxhash64("text", "spans")).limit(max_texts).collect()
    return _fit(
        (text, [Span(s.kind, s.start, s.end) for s in spans if s])
        for text, spans in sample
    )


@cache
def default_tagger() -> Crf:
    """Return a tagger trained on synthetic examples of common formats, needing no labelled data."""
    return _fit(generate_labelled_sentences(1_000))


def redact_pii(docs: DataFrame, model: Crf) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]`` and list it in ``spans``.

    Each span has ``kind``, ``start``, ``end`` (code point offsets in the input, end exclusive) and
    ``by_pattern``. Spans are sorted in ``KINDS`` order, then by start. All regex matches are kept,
    plus model predictions that do not overlap them. Overlapping spans share the first placeholder.

    Null and empty texts are returned unchanged with no spans. Texts are never truncated. Each input
    row produces one output row, redacted independently of other rows. An existing ``spans`` column
    is replaced and other columns pass through.
    """
    candidate_filter = CandidateFilter(model)

    def redact_batch(texts: pa.Array) -> list[pa.Array]:
        raw_texts = texts.to_pylist()
        filled_texts = [text or "" for text in raw_texts]
        spans_by_text = list(
            map(
                _merge_pattern_spans,
                filled_texts,
                _tag_texts(filled_texts, candidate_filter),
            )
        )
        redacted = [
            text and _redact_spans(text, spans)
            for text, spans in zip(raw_texts, spans_by_text)
        ]
        return [pa.array(redacted, texts.type), pa.array(spans_by_text, _SPANS_TYPE)]

    span_schema = "struct<kind string, start int, end int, by_pattern boolean>"
    docs = docs.withColumn("text", col("text").cast("string"))
    return map_column(
        docs, "text", redact_batch, f"text string, spans array<{span_schema}>"
    )


def find_spans(text: str, model: Crf) -> list[tuple[str, int, int, bool]]:
    """Return the PII spans in a single text, as reported by ``redact_pii``."""
    return _merge_pattern_spans(text, predict_spans(text, model))


def predict_spans(text: str, model: Crf) -> Iterator[Span]:
    """Yield the model's predicted spans for the full text, without applying the regex patterns."""
    yield from next(_tag_texts([text], CandidateFilter(model)))


def _merge_pattern_spans(
    text: str, predicted: Iterable[Span]
) -> list[tuple[str, int, int, bool]]:
    spans = [(*span, True) for span in find_pattern_spans(text)]
    covered = {position for _, start, end, _ in spans for position in range(start, end)}
    for span in sorted(predicted, key=lambda span: span.start - span.end):
        if covered.isdisjoint(range(span.start, span.end)):
            covered.update(range(span.start, span.end))
            spans.append((*span, False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def _tag_texts(
    texts: Sequence[str], candidate_filter: CandidateFilter
) -> Iterator[list[Span]]:
    """Yield each text's spans. Where two regions overlap, each keeps spans starting in its half."""
    regions_by_text = [list(split_regions(text)) for text in texts]
    entities = _decode_entities(
        list(dict.fromkeys(r for regions in regions_by_text for _, r in regions)),
        candidate_filter,
    )
    for regions in regions_by_text:
        overlaps = [
            False,
            *(a + len(r) > b for (a, r), (b, _) in zip(regions, regions[1:])),
            False,
        ]
        yield [
            Span(span.kind, offset + span.start, offset + span.end)
            for i, (offset, region) in enumerate(regions)
            for start_token, span in entities.get(region, ())
            if REGION_MARGIN * overlaps[i]
            <= start_token
            < REGION_TOKENS - REGION_MARGIN * overlaps[i + 1]
        ]


def _decode_entities(
    regions: Sequence[str], candidate_filter: CandidateFilter
) -> dict[str, list[tuple[int, Span]]]:
    """Map regions to the entities on their best path, as (start token index, span) pairs."""
    entities = {}
    for start in range(0, len(regions), _REGION_BATCH_SIZE):
        candidates = candidate_filter.contenders(
            regions[start : start + _REGION_BATCH_SIZE]
        )
        for region, (token_ranges, outside_scores) in candidates.items():
            tokens, segments = generate_candidates(region, token_ranges)
            entities[region] = [
                (
                    s.start,
                    Span(_LABELS[label], tokens[s.start][0], tokens[s.end - 1][1]),
                )
                for s, label in candidate_filter.model.decode(segments, outside_scores)
                if label
            ]
    return entities


def _redact_spans(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _fit(labelled: Iterable[tuple[str, list[Span]]]) -> Crf:
    examples, interned = [], {}
    for text, spans in labelled:
        kinds = {(span.start, span.end): span.kind for span in spans}
        for offset, region in split_regions(text):
            tokens, segments = generate_candidates(region)
            # Most prose segments have identical features, so intern them to save memory.
            segments = [
                Segment(a, b, interned.setdefault(features, features))
                for a, b, features in segments
            ]
            gold_labels, outside = {}, set(range(len(tokens)))
            for start, end, _ in segments:
                kind = kinds.get(
                    (offset + tokens[start][0], offset + tokens[end - 1][1])
                )
                if end - start <= MAX_LENGTHS.get(kind, 0) and outside >= set(
                    range(start, end)
                ):
                    gold_labels[start, end] = _LABELS.index(kind)
                    outside -= set(range(start, end))
            examples.append(
                Example(segments, gold_labels | {(i, i + 1): 0 for i in outside})
            )
    return fit_crf(examples, max_lengths=(1, *MAX_LENGTHS.values()), steps=35)
