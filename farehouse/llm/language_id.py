"""Language identification for web pages using Bayesian fusion of four kinds of evidence.

    posterior(language) ~ P(text | language) * P(declared | language) * P(language | host)

The text likelihood is naive Bayes over byte trigrams. The other two terms, declaration accuracy and
each host's language distribution, are estimated from the input by summing per-page text predictions
as soft counts. Priors are smoothed hierarchically: host towards domain, domain towards top-level
domain (TLD), and TLD towards its country's language and the global distribution. Each level
excludes the counts of the level below, so a page is not used as its own evidence. Only a few
numbers per page are stored and shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.functions.literals import double_literal, identifier, text_literal
from farehouse.llm.batches import (
    Batches,
    map_column,
    map_partitions,
    slice_batches,
    to_bytes,
)
from farehouse.llm.expressions import let
from farehouse.llm.workspace import Workspace, materialize_result

UNDETERMINED = "und"

# Country-code TLDs where each language is dominant.
_COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
_COUNTRY_SHARE = 0.7
# Prior probability that a declared language is correct, before updating on the data.
_DECLARED_SHARE = 0.9
_BUCKET_BITS = 15
_HOST_PATTERN = r"^(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[/?#:]|$)"
_DOMAIN_PATTERN = r"[^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\...$))?(?:\.[^.]*)?$"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\s[^<>]*?(?<![\w-])lang\s*=\s*["']?([a-z]+)""",
    r"""(?i)<meta\s(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?([a-z]+)""",
)


@dataclass(frozen=True)
class TextModel:
    """Log probabilities of each trigram hash bucket per language, in alphabetical order."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a row of log-likelihoods per text, divided by 3 as each byte is in 3 trigrams."""
        buckets, offsets = _hash_trigrams(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        scores = np.zeros((len(texts), len(self.languages)))
        for lang_idx, log_probs in enumerate(self.log_probabilities):
            scores[non_empty, lang_idx] = (
                np.add.reduceat(log_probs[buckets], offsets[non_empty]) / 3
            )
        return scores


def fit_text_model(docs: DataFrame, max_languages: int = 256) -> TextModel:
    """Fit a trigram model on ``text`` labelled by ``lang``, skipping rows where either is null.

    To bound the model size, raises ``ValueError`` if there are more than ``max_languages`` labels.
    With no labelled text, the model's only language is ``UNDETERMINED``.
    """

    def count_trigrams(batches: Batches) -> Batches:
        totals: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches, "text"):
            for language in batch["lang"].unique().to_pylist():
                buckets, _ = _hash_trigrams(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                counts = np.bincount(buckets, minlength=1 << _BUCKET_BITS)
                totals[language] = totals.get(language, 0) + counts
                _check_language_count(len(totals), max_languages)
        for language, counts in totals.items():
            nonzero = np.flatnonzero(counts)
            labels = pa.array([language] * len(nonzero), pa.string())
            yield pa.record_batch(
                {"lang": labels, "bucket": nonzero, "n": counts[nonzero]}
            )

    labelled = docs.selectExpr("lower(lang) AS lang", "string(text) AS text").dropna()
    partial_counts = map_partitions(
        labelled, count_trigrams, "lang string, bucket bigint, n bigint"
    )
    with Workspace(docs.sparkSession, "trigrams") as workspace:
        trigram_counts = workspace.store(
            partial_counts.groupBy("lang", "bucket").agg(expr("sum(n) AS n"))
        )
        _check_language_count(
            trigram_counts.select("lang").distinct().count(), max_languages
        )
        table = trigram_counts.toArrow()
    languages = sorted(table["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.full((len(languages), 1 << _BUCKET_BITS), 0.5)
    lang_indices = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
    counts[lang_indices, table["bucket"].to_numpy()] += table["n"].to_numpy()
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def declared_language(html: str) -> str:
    """Build SQL for the primary language tag declared in ``<html>`` or ``<meta>``, or null."""
    matches = (
        f"nullif(regexp_extract({html}, {text_literal(p)}), '')"
        for p in _LANG_DECLARATION_PATTERNS
    )
    return f"lower(coalesce({', '.join(matches)}))"


def identify_languages(
    pages: DataFrame,
    model: TextModel,
    ids: Sequence[str] = ("page_id",),
    prior_strength: float = 5.0,
) -> DataFrame:
    """Predict the language of each row of ``pages`` (url, declared, text).

    ``prior_strength`` is the weight of each prior, as a pseudo-count of pages. The result contains
    the ``ids`` columns, ``url``, ``lang``, its ``probability``, and the per-signal predictions
    ``text_lang``, ``declared_lang`` and ``host_lang``. Ties are broken alphabetically.

    Null or empty text, a null or unknown declaration, and a null or hostless URL contribute no
    evidence; a page with no evidence falls back to the most common language. Text is never
    truncated. Each input row, including duplicates, counts as a page and produces one output row.
    Other columns are ignored, and empty input produces empty output.
    """
    languages_sql = f"array({', '.join(map(text_literal, model.languages))})"
    evidence = materialize_result(
        _score_pages(pages, ids, model, languages_sql), "language-evidence"
    )
    sums = ", ".join(f"sum(shares[{i}])" for i in range(len(model.languages)))
    levels = (
        "stack(4, 'declared', string(declared_as), 'host', host,"
        f" 'domain', {_extract_domain('host')}, 'suffix', {_extract_tld('host')}) AS (level, key)"
    )
    with Workspace(pages.sparkSession, "language-priors") as workspace:
        by_level = evidence.selectExpr("shares", levels).groupBy("level", "key")
        soft_counts = workspace.store(by_level.agg(expr(f"array({sums}) AS pages")))
        global_prior, declared_probs = _estimate_global_probabilities(
            soft_counts, len(model.languages), prior_strength
        )
        host_priors = materialize_result(
            _estimate_host_priors(
                soft_counts, model.languages, global_prior, prior_strength
            ),
            "host-priors",
        )

    def argmax_language(scores: str) -> str:
        return f"element_at({languages_sql}, int(array_position({scores}, array_max({scores}))))"

    page_prior = _dirichlet_smooth(
        "host_pages", "shares", "domain_prior", prior_strength
    )
    declared_log_probs = f"array({', '.join(map(_double_array_literal, np.log(declared_probs)))})[declared_as]"
    prediction = let(
        f"named_struct('lang', {argmax_language('_posterior')}, 'probability', array_max(_posterior),"
        f" 'text_lang', IF(array_max(shares) > 0, {argmax_language('shares')}, NULL),"
        f" 'declared_lang', declared, 'host_lang', {argmax_language('_prior')})",
        _prior=f"coalesce({page_prior}, {_double_array_literal(global_prior)})",
        _posterior=_softmax(
            f"transform(_prior, (p, i) -> ln(p) + scores[i] + {declared_log_probs}[i])"
        ),
    )
    with_priors = evidence.join(host_priors, "host", "left")
    return with_priors.selectExpr("ids.*", "url", f"inline(array({prediction}))")


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram ending at each byte into a bucket, left-padding texts with two spaces."""
    data, offsets = to_bytes(pc.ascii_lower(texts))
    trigrams = shifted = data.astype(np.uint32)
    for _ in range(2):
        shifted = np.roll(shifted, 1)
        shifted[offsets[offsets < len(data)]] = ord(" ")
        trigrams = trigrams << 8 | shifted
    return trigrams * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS, offsets


def _check_language_count(n_languages: int, max_languages: int) -> None:
    if n_languages > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")


def _score_pages(
    pages: DataFrame, ids: Sequence[str], model: TextModel, languages_sql: str
) -> DataFrame:
    """Compute each page's per-language log-likelihoods (``scores``) and soft counts (``shares``)."""

    def score_texts(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(model.log_likelihoods(texts)), pa.list_(pa.float64()))]

    normalized = pages.selectExpr(
        f"struct({', '.join(map(identifier, ids))}) AS ids",
        "url",
        f"nullif(lower(regexp_extract(trim(url), {text_literal(_HOST_PATTERN)})), '') AS host",
        "nullif(lower(regexp_extract(declared, '[A-Za-z]+', 0)), '') AS declared",
        "string(text) AS text",
    )
    return map_column(
        normalized, "text", score_texts, "scores array<double>"
    ).selectExpr(
        "*",
        f"int(coalesce(array_position({languages_sql}, declared), 0)) AS declared_as",
        f"IF(array_min(scores) < 0, {_softmax('scores')}, scores) AS shares",
    )


def _estimate_global_probabilities(
    soft_counts: DataFrame, n_languages: int, prior_strength: float
) -> tuple[np.ndarray, ...]:
    """Estimate the global prior and P(declaration | language), where row 0 means no declaration."""
    counts = np.zeros((n_languages + 1, n_languages))
    for row in soft_counts.filter("level = 'declared'").collect():
        counts[int(row.key)] = row.pages
    declared_prior = (
        _DECLARED_SHARE * np.eye(n_languages) + (1 - _DECLARED_SHARE) / n_languages
    )
    declared_counts = counts[1:] + prior_strength * declared_prior
    global_prior = (counts.sum(axis=0) + 1) / (counts.sum() + n_languages)
    return global_prior, np.vstack(
        [np.ones(n_languages), declared_counts / declared_counts.sum(axis=0)]
    )


def _estimate_host_priors(
    soft_counts: DataFrame,
    languages: list[str],
    global_prior: np.ndarray,
    prior_strength: float,
) -> DataFrame:
    """Return each host's soft counts and a prior estimated from the rest of its domain and TLD."""

    def select_level(level: str) -> DataFrame:
        level_counts = soft_counts.filter(f"level = '{level}'")
        return level_counts.selectExpr(f"key AS {level}", f"pages AS {level}_pages")

    country_cases = "".join(
        f" WHEN array_contains(split('{_COUNTRY_SUFFIXES[language]}', ' '), suffix)"
        f" THEN {_double_array_literal(_COUNTRY_SHARE * one_hot + (1 - _COUNTRY_SHARE) * global_prior)}"
        for language, one_hot in zip(languages, np.eye(len(languages)))
        if language in _COUNTRY_SUFFIXES
    )
    prior = (
        f"CASE{country_cases} ELSE {_double_array_literal(global_prior)} END"
        if country_cases
        else _double_array_literal(global_prior)
    )
    prior = _dirichlet_smooth("suffix_pages", "domain_pages", prior, prior_strength)
    prior = _dirichlet_smooth("domain_pages", "host_pages", prior, prior_strength)
    return (
        select_level("host")
        .selectExpr(
            "*",
            f"{_extract_domain('host')} AS domain",
            f"{_extract_tld('host')} AS suffix",
        )
        .join(select_level("domain"), "domain")
        .join(select_level("suffix"), "suffix")
        .selectExpr("host", "host_pages", f"{prior} AS domain_prior")
    )


def _dirichlet_smooth(
    counts: str, excluded_counts: str, prior: str, prior_strength: float
) -> str:
    """Build SQL for the Dirichlet posterior mean given ``counts`` minus ``excluded_counts``."""
    remaining = f"zip_with({counts}, {excluded_counts}, (whole, part) -> greatest(whole - part, 0D))"
    return _normalize(
        f"zip_with({remaining}, {prior}, (n, p) -> n + {double_literal(prior_strength)} * p)"
    )


def _softmax(logits: str) -> str:
    weights = "transform(_logs, x -> exp(x - _peak))"
    return let(_normalize(weights), _logs=logits, _peak="array_max(_logs)")


def _normalize(weights: str) -> str:
    total = "aggregate(_weights, 0D, (a, b) -> a + b)"
    return let("transform(_weights, w -> w / _total)", _weights=weights, _total=total)


def _double_array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(map(double_literal, values))})"


def _extract_domain(host: str) -> str:
    return f"regexp_extract({host}, {text_literal(_DOMAIN_PATTERN)}, 0)"


def _extract_tld(host: str) -> str:
    return f"substring_index({host}, '.', -1)"
