"""Quality filtering by a hashed n-gram likelihood ratio, using only built-in Spark functions.

Unigrams and bigrams of words and punctuation are hashed into a fixed number of buckets. One
multinomial over the buckets models trusted documents and another models the whole raw corpus. A
document's score is its mean log ratio of the two, and it is kept if the score meets a fixed
threshold. The features follow Xie et al., "Data Selection for Language Models via Importance
Resampling" (2023).

Fitting shuffles bucket counts and a few numbers per labelled text, after map-side aggregation.
Texts are shuffled only for the label join, and only if the labels are too large to broadcast.
Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.llm.corpus import select_texts
from farehouse.llm.expressions import let, int_array_literal, total, split_words
from farehouse.llm.workspace import Workspace
from farehouse.operators.grouping import pushdown_barrier
from farehouse.operators.joins import broadcast_if_small

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
RESULT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
    "log_ratio",
)

# Log ratios are stored as fixed-point integers in units of 1 / _SCALE, so their sums are exact.
_SCALE = 10_000
# Lower than any possible mean log ratio.
_KEEP_ALL_THRESHOLD = -1e9
# The tokens and their successors. The last successor is null, marking the end of the text.
_BIGRAM_ARRAYS = "_tokens, slice(_tokens, 2, size(_tokens))"
# Near-duplicates are detected with a bottom-k sketch of each text's five-word shingles.
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 32


@dataclass(frozen=True)
class QualityModel:
    """Scaled log ratios per bucket, and the minimum mean log ratio required to keep a document."""

    weights: tuple[int, ...]
    threshold: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, buckets: int = 1 << 15, *, folds: int = 5
) -> QualityModel:
    """Fit on ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), where 1 means trusted.

    The raw multinomial is estimated from all documents. The target multinomial is estimated from
    the trusted ones and smoothed towards the raw one with one pseudo-count per bucket. Labelled
    documents that pass the base rules are deduplicated within each label, including
    near-duplicates, and used to set the threshold: midway between the first percentile of trusted
    scores and the median of untrusted scores. These scores are out-of-fold to avoid leakage: texts
    are split into ``folds``, and each is scored with the target counts of the other folds.

    Null labels and ids are ignored, and an id with several labels takes the lowest. Duplicate
    documents count every time in both multinomials. The threshold rejects nothing if either class
    is missing, all trusted texts are in one fold, or the ratio does not separate the classes.
    """
    with Workspace(docs.sparkSession, "quality") as workspace:
        trust_labels = broadcast_if_small(
            workspace.store(_aggregate_trust_labels(labels))
        )
        corpus, labelled_docs = (
            select_texts(docs).join(trust_labels, "doc_id", how)
            for how in ("left", "inner")
        )
        raw_counts = np.zeros(buckets)
        counts_by_fold = np.zeros((folds, buckets))
        for bucket, corpus_count, *fold_counts in workspace.store(
            _bucket_counts(corpus, buckets, folds)
        ).collect():
            raw_counts[bucket], counts_by_fold[:, bucket] = corpus_count, fold_counts
        target_counts = counts_by_fold.sum(axis=0)
        weights = _log_ratios(raw_counts, target_counts)
        if counts_by_fold.any(axis=1).sum() < 2:
            return QualityModel(weights, _KEEP_ALL_THRESHOLD)
        fold_weights = [
            _log_ratios(raw_counts, target_counts - fold_counts)
            for fold_counts in counts_by_fold
        ]
        return QualityModel(
            weights,
            _select_threshold(
                workspace.store(_score_deduplicated_docs(labelled_docs, fold_weights))
            ),
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the ``RESULT_COLUMNS`` to every row, replacing any existing columns with those names.

    - ``n_words``, ``word_chars``: words split on ASCII whitespace, and their total code points.
    - ``n_symbols``: characters among ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once in the text.
    - ``base_failed``: fewer than 20 words, or more than 30 percent of them repeated.
    - ``log_ratio``: the mean over the text's n-grams; null if there are none.
    - ``kept``: not ``base_failed``, and a ``log_ratio`` at or above the threshold.

    A null text is treated as empty: all counts are 0 and it is not kept. Texts are never truncated,
    and the result depends only on the text, so duplicate rows get identical results.
    """
    value_exprs = (
        "bigint(size(_words))",
        "bigint(length(concat_ws('', _words)))",
        "bigint(octet_length(_text) - octet_length(regexp_replace(_text, '[#*$%&|<>]+', '')))",
        _count_duplicate_lines("_text"),
        "_repeated",
        "_failed",
        f"NOT _failed AND _score >= {model.threshold!r}D",
        "_score",
    )
    named_exprs = zip(RESULT_COLUMNS, value_exprs, strict=True)
    fields = ", ".join(f"'{name}', {value}" for name, value in named_exprs)
    result_expr = let(
        f"named_struct({fields})",
        _text="coalesce(CAST(text AS STRING), '')",
        _words=split_words("_text"),
        _repeated=_count_repeated_words("_words"),
        _failed=_fails_base_rules("_words", "_repeated"),
        _score=_mean_log_ratio(
            "_text", int_array_literal(model.weights), len(model.weights)
        ),
    )
    # Emit the struct from a generator so it is evaluated once, however its fields are used.
    return docs.drop(*RESULT_COLUMNS).selectExpr("*", f"inline(array({result_expr}))")


def _aggregate_trust_labels(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("min(quality) = 1 AS trusted"))
    )


def _assign_fold(folds: int) -> str:
    """Build SQL that assigns a fold by hashing ``text``, so exact duplicates share a fold."""
    return f"pmod(hash(text), {folds})"


def _bucket_counts(corpus: DataFrame, buckets: int, folds: int) -> DataFrame:
    """Count n-grams per bucket, over all documents and over each fold's trusted documents."""
    fold_aggs = (
        expr(f"count_if(fold = {fold}) AS in_fold_{fold}") for fold in range(folds)
    )
    return (
        corpus.selectExpr(
            f"IF(trusted, {_assign_fold(folds)}, -1) AS fold",
            f"{_tokens('text')} AS _tokens",
        )
        # A plain inline would add a filter that tokenizes the text a second time.
        .selectExpr(
            "fold", f"inline_outer(arrays_zip({_BIGRAM_ARRAYS})) AS (_token, _next)"
        )
        .filter("_token IS NOT NULL")
        .selectExpr(
            "fold", f"explode(array({', '.join(_ngram_buckets(buckets))})) AS bucket"
        )
        .groupBy("bucket")
        .agg(expr("count(*) AS in_corpus"), *fold_aggs)
    )


def _log_ratios(raw_counts: np.ndarray, target_counts: np.ndarray) -> tuple[int, ...]:
    buckets = len(raw_counts)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return tuple(
        np.rint(_SCALE * np.log(target_probs / raw_probs)).astype(int).tolist()
    )


def _score_deduplicated_docs(
    labelled_docs: DataFrame, fold_weights: list[tuple[int, ...]]
) -> DataFrame:
    """Return the ``trusted`` label and ``log_ratio`` of one text per near-duplicate group.

    Documents that fail the base rules are excluded, since they are dropped regardless of score.
    Within each label, every sketch hash is assigned to the lowest-digest text that contains it. A
    text is retained if it is assigned more than half of its own sketch.
    """
    fails_rules = _fails_base_rules("_words", _count_repeated_words("_words"))
    sketch = let(
        f"IF({fails_rules}, NULL, {_bottom_k_sketch('_words')})",
        _words=split_words("text"),
    )
    weights = f"array({', '.join(map(int_array_literal, fold_weights))})[{_assign_fold(len(fold_weights))}]"
    score = pushdown_barrier(_mean_log_ratio("text", weights, len(fold_weights[0])))
    doc_struct = "struct(digest, size(sketch) AS marks, log_ratio) AS holder"
    return (
        labelled_docs.selectExpr(
            "trusted", "text", f"{pushdown_barrier(sketch)} AS sketch"
        )
        .filter("sketch IS NOT NULL")
        .selectExpr(
            "trusted", "sketch", "xxhash64(text) AS digest", f"{score} AS log_ratio"
        )
        .selectExpr("trusted", doc_struct, "explode(sketch) AS mark")
        .groupBy("trusted", "mark")
        .agg(expr("min(holder) AS owner"))
        .groupBy("trusted", "owner")
        .count()
        .filter("2 * count > owner.marks")
        .select("trusted", "owner.log_ratio")
    )


def _bottom_k_sketch(words: str) -> str:
    """Build SQL for a text's smallest shingle hashes. The text must have at least one shingle."""
    starts = f"sequence(0, size({words}) - {_SHINGLE_WORDS})"
    shingle = ", ".join(
        f"{words}[_start + {offset}]" for offset in range(_SHINGLE_WORDS)
    )
    hashes = f"transform({starts}, _start -> xxhash64({shingle}))"
    return f"slice(sort_array(array_distinct({hashes})), 1, {_SKETCH_SIZE})"


def _select_threshold(scored_docs: DataFrame) -> float:
    # Rounding bounds the number of distinct values that an exact percentile must count.
    trusted_p1, untrusted_median = scored_docs.selectExpr(
        "percentile(round(log_ratio, 3), 0.01) FILTER (WHERE trusted)",
        "percentile(round(log_ratio, 3), 0.5) FILTER (WHERE NOT trusted)",
    ).first()
    if trusted_p1 is None or untrusted_median is None or untrusted_median >= trusted_p1:
        return _KEEP_ALL_THRESHOLD
    return (trusted_p1 + untrusted_median) / 2


def _fails_base_rules(words: str, repeated_count: str) -> str:
    is_repetitive = f"100 * {repeated_count} > {MAX_REPEATED_PERCENT}L * size({words})"
    return f"size({words}) < {MIN_WORDS} OR {is_repetitive}"


def _tokens(text: str) -> str:
    pattern = r"'[^\\s\\p{Punct}]+|\\p{Punct}+'"
    return f"regexp_extract_all(coalesce({text}, ''), {pattern}, 0)"


def _ngram_buckets(buckets: int, next_token: str = "_next") -> list[str]:
    """Build SQL for the hash buckets of ``_token`` and of the bigram starting at it."""
    return [
        f"pmod(hash({ngram}), {buckets})"
        for ngram in ("_token", f"2, _token, {next_token}")
    ]


def _mean_log_ratio(text: str, weights: str, buckets: int) -> str:
    token_score = " + ".join(
        f"_weights[{bucket}]"
        for bucket in _ngram_buckets(buckets, "get(_tokens, _at + 1)")
    )
    total_score = total(f"transform(_tokens, (_token, _at) -> {token_score})")
    mean = f"try_divide({total_score}, {2 * _SCALE}L * size(_tokens))"
    return let(mean, _weights=weights, _tokens=_tokens(text))


def _count_duplicate_lines(text: str) -> str:
    lines = rf"filter(split({text}, '\n'), _line -> _line RLIKE '\\S')"
    return let("bigint(size(_lines) - size(array_distinct(_lines)))", _lines=lines)


def _count_repeated_words(words: str) -> str:
    """Build SQL that counts the words covered by repeated windows.

    Sorting makes duplicate windows adjacent. Only windows that share a hash are materialized as
    strings.
    """
    phrase = f"concat_ws(' ', slice({words}, _start, {REPEAT_WINDOW}))"
    window_struct = f"named_struct('phrase', {phrase}, 'start', _start)"
    is_duplicate = (
        "_one.phrase IN (get(_sorted, _at - 1).phrase, get(_sorted, _at + 1).phrase)"
    )
    newly_covered = f"least(_start - get(_twins, _at - 1), {REPEAT_WINDOW})"
    return let(
        total(f"transform(_twins, (_start, _at) -> {newly_covered})"),
        _sorted=f"sort_array(transform({_find_candidate_windows(words)}, _start -> {window_struct}))",
        _twins=f"sort_array(filter(_sorted, (_one, _at) -> {is_duplicate}).start)",
    )


def _find_candidate_windows(words: str) -> str:
    """Build SQL for the 1-based start positions of windows that may be duplicates.

    A window is a candidate if the hash of its first two and last two words matches another's.
    """
    hashes = words
    for offset in (1, REPEAT_WINDOW - 2):
        shifted = f"slice(_parts, {offset + 1}, size(_parts))"
        hashes = let(
            f"zip_with(_parts, {shifted}, (_a, _b) -> xxhash64(_a, _b))", _parts=hashes
        )
    # Each key packs 32 bits of a window's hash in the high bits and its start in the low bits.
    has_hash_match = " OR ".join(
        f"shiftright(_key ^ get(_keys, _at {sign} 1), 32) = 0" for sign in "-+"
    )
    candidates = let(
        f"transform(filter(_keys, (_key, _at) -> {has_hash_match}), _key -> int(_key & {2**31 - 1}))",
        _keys="sort_array(transform(_hashes, (_hash, _at) -> shiftleft(_hash, 32) + _at + 1))",
    )
    return let(
        f"IF(size(array_distinct(_hashes)) = size(_hashes), array(), {candidates})",
        _hashes=f"slice({hashes}, 1, greatest(size({words}) - {REPEAT_WINDOW - 1}, 0))",
    )
