"""Queries that run each operator on its full input table, as functions of ``(spark, data_dir)``.

Texts, ids and spans are reported as counts and digests, which can be compared between runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, xxhash64

from farehouse.llm import bpe
from farehouse.llm.corpus import read_table, select_texts
from farehouse.llm.expressions import split_words
from farehouse.llm.language_id import (
    declared_language,
    fit_text_model,
    identify_languages,
)
from farehouse.llm.main_text import extract_main_text, default_extractor
from farehouse.llm.minhash import MinHash
from farehouse.llm.near_dedup import near_duplicates
from farehouse.llm.packing import pack_pieces, split_documents
from farehouse.llm.pii import PATTERN_KINDS, redact_pii, default_tagger
from farehouse.llm.quality import fit_quality_model, score_quality
from farehouse.llm.secret_scan import (
    BASE_DETECTORS,
    WIDE_DETECTORS,
    detector_kinds_array,
    scan_secrets,
)
from farehouse.llm.substring_dedup import remove_repeats
from farehouse.llm.top_k import quantize, top_k
from farehouse.operators.joins import null_safe_join


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, default_extractor())


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    vocabulary = bpe.vocabulary_path("byte_bpe_50k.tiktoken")
    return bpe.encode(
        _read_texts(spark, data_dir), vocabulary, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(token_ends, -1), 0)) AS n_chars",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, likelihood ratio and keep flag.

    The labels table identifies the trusted documents.
    """
    docs = _read_texts(spark, data_dir)
    model = fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    return score_quality(docs, model).drop("text")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page's main text and of every document.

    Each row has either a ``page_id`` or a ``doc_id``. The model is trained on the documents'
    language labels. Documents have no markup, and their source is used as the host.
    """
    docs = read_table(spark, data_dir, "documents")
    pages = read_table(spark, data_dir, "pages").selectExpr(
        "page_id", "url", "html", f"{declared_language('html')} AS declared"
    )
    pages_and_docs = extract_main_text(pages, default_extractor()).unionByName(
        docs.selectExpr("doc_id", "source AS url", "text"), allowMissingColumns=True
    )
    return identify_languages(
        pages_and_docs, fit_text_model(docs), ids=("page_id", "doc_id")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each source as an owner and each document as a repository.

    Every row reports the spans of its own text, even if its id is null or duplicated. The grouping
    key includes the text hash, so no group holds more than one document's spans.
    """
    ids = ["doc_id", "text_hash"]
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_hash", xxhash64("text")
    )
    detector_rank = f"array_position({detector_kinds_array(BASE_DETECTORS + WIDE_DETECTORS)}, kind) AS place"
    findings = (
        scan_secrets(docs, repository="doc_id", owner="source", ids=ids)
        .filter("reported")
        .groupBy(*ids)
        .agg(
            expr(
                f"sort_array(collect_set(struct(start, {detector_rank}, end, kind, verdict))) found"
            )
        )
    )
    return (
        null_safe_join(docs.select(*ids), findings, ids, "left")
        .withColumn("found", expr("coalesce(found, array())"))
        .selectExpr(
            "doc_id",
            *_span_summary_columns(
                "found", [detector.kind for detector in BASE_DETECTORS]
            ),
            "bigint(size(filter(found, span -> span.verdict = 'live'))) AS n_live",
            "bigint(size(filter(found, span -> span.verdict = 'example'))) AS n_examples",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that repeat earlier text, and hash the remaining words."""
    return remove_repeats(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(concat_ws(' ', {split_words('text')}), 256) AS kept_sha256",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII spans detected in each document."""
    tagged_docs = redact_pii(_read_texts(spark, data_dir), default_tagger())
    return tagged_docs.selectExpr(
        "doc_id", *_span_summary_columns("spans", PATTERN_KINDS, "span.by_pattern")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    chunks = split_documents(
        _read_texts(spark, data_dir), bpe.vocabulary_path("byte_bpe_50k.json")
    )
    return pack_pieces(
        chunks.selectExpr("* EXCEPT (tokens)", "crc32(tokens) AS ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles."""
    return near_duplicates(_read_texts(spark, data_dir), MinHash(shingle_words=4))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 matches among all embeddings for each one whose id is divisible by 20."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_texts(read_table(spark, data_dir, "documents"))


def _span_summary_columns(
    spans: str, base_kinds: list[str], is_base: str = "true"
) -> list[str]:
    """Build SQL for a count per base kind, a digest of the base spans, and all spans as text."""

    def serialize_spans(span_array: str) -> str:
        span_expr = "concat_ws(':', span.kind, span.start, span.end)"
        return f"array_join(transform({span_array}, span -> {span_expr}), ',')"

    def filter_by_kind(*kinds: str) -> str:
        kind_literals = ", ".join(map(repr, kinds))
        return f"filter({spans}, span -> {is_base} AND span.kind IN ({kind_literals}))"

    return [
        *(f"bigint(size({filter_by_kind(kind)})) AS n_{kind}" for kind in base_kinds),
        f"sha2({serialize_spans(filter_by_kind(*base_kinds))}, 256) AS base_sha256",
        f"{serialize_spans(spans)} AS spans",
    ]
