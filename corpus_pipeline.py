"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus
tables. Every stage except the last returns the ``documents`` columns and drops any others. Nulls in
``lang``, ``source`` and ``n_chars`` do not affect processing, and empty input gives empty output.

Usage: ``spark-submit corpus_pipeline.py <input directory> <new output directory>``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from farehouse.llm.bpe import vocabulary_path
from farehouse.llm.corpus import join_by_id, deduplicate_by_id, read_table
from farehouse.llm.near_dedup import near_duplicates
from farehouse.llm.packing import pack_pieces, split_documents
from farehouse.llm.pii import redact_pii, default_tagger
from farehouse.llm.quality import fit_quality_model, score_quality
from farehouse.llm.substring_dedup import remove_repeats
from farehouse.llm.workspace import Workspace, materialize_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive or rejected by the quality model.

    The ``labels`` table identifies the trusted documents used to train the model. Duplicate rows
    are either all kept or all dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).filter("kept").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Rows are first deduplicated by id. Rows with no words or a null id are never near-duplicates.
    """
    docs = deduplicate_by_id(docs.select(*DOCUMENT_COLUMNS))
    duplicate_ids = near_duplicates(docs).filter("NOT kept").select("doc_id")
    return join_by_id(docs, duplicate_ids, "doc_id", "left_anti")


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word span that also appears in an earlier document.

    Rows are deduplicated by id. A document whose text is removed entirely is kept with empty text.
    Rows with a null text or id pass through unchanged.
    """
    return _recompute_n_chars(remove_repeats(docs.select(*DOCUMENT_COLUMNS)))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return _recompute_n_chars(
        redact_pii(docs.select(*DOCUMENT_COLUMNS), default_tagger())
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a position in a sequence.

    Every input row produces at least one piece.
    """
    return pack_pieces(split_documents(docs, vocabulary_path("byte_bpe_50k.json")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (last_name, last_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    run(SparkSession.builder.appName("corpus").getOrCreate(), tables).write.parquet(
        output
    )
