"""End-to-end pipeline tests on a synthetic corpus with one case per stage."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from farehouse.llm.bpe import vocabulary_path
from farehouse.llm.corpus import read_table
from farehouse.operators.scratch import create_small_df
from tests.llm.builders import DOCUMENT_COLUMNS, generate_words, write_table


def generate_text(seed, length=120):
    return " ".join(generate_words(seed, length))


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean_docs = {n: generate_text(n) for n in range(60)} | {
        60: generate_text(60, 30_000),
        None: generate_text(61),
    }
    spam_docs = {n: " $$$ ".join(generate_words(n, 120)) for n in range(100, 130)}
    dirty_docs = {
        200: None,
        201: "",
        202: clean_docs[1],
        203: clean_docs[2] + " more",
        204: f"{generate_text(204)} {generate_text(3, 55)}",
        205: f"{generate_text(205)} made.up@example.com",
    }
    write_table(
        tmp_path, "labels", [(n, int(n < 100)) for n in [*range(60), *spam_docs]]
    )
    data_dir = write_table(
        tmp_path,
        "documents",
        [*(clean_docs | spam_docs | dirty_docs).items(), (5, clean_docs[5])],
    )

    def with_conflicting_columns(stage):
        def run(spark, docs_df, sf_dir):
            assert dict(docs_df.dtypes) == DOCUMENT_COLUMNS
            extra_columns = (
                f"'x' AS {name}"
                for name in ("kept", "spans", "length", "n_words", "start")
            )
            return stage(spark, docs_df.selectExpr("*", *extra_columns), sf_dir)

        return run

    stages = [
        (name, with_conflicting_columns(stage))
        for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    tokens_by_doc = {}
    for piece in corpus_pipeline.run(spark, data_dir).orderBy("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.tokens, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == clean_docs | {
        204: f"{generate_text(204)} ",
        205: f"{generate_text(205)} [EMAIL]",
    }


def test_drops_spam_when_its_labels_are_a_tiny_fraction_of_label_table(spark, tmp_path):
    clean_docs = {n: generate_text(n) for n in range(60)}
    spam_docs = {n: " $$$ ".join(generate_words(n, 120)) for n in range(100, 130)}
    unmatched_ids_df = spark.range(1_000, 3_000_000)
    labelled_ids_df = (
        spark.range(60).union(spark.range(100, 101)).union(unmatched_ids_df)
    )
    labels_df = labelled_ids_df.selectExpr("id AS doc_id", "int(id != 100) AS quality")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    data_dir = write_table(tmp_path, "documents", (clean_docs | spam_docs).items())
    filtered_df = corpus_pipeline.drop_low_quality(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(clean_docs)


def test_drops_spam_when_trusted_ids_share_a_hash_bucket(spark, tmp_path):
    same_bucket_rows = (
        spark.range(1_000, 20_000).filter("pmod(hash(id), 100) = 50").head(60)
    )
    clean_docs = {row.id: generate_text(n) for n, row in enumerate(same_bucket_rows)}
    spam_docs = {n: " $$$ ".join(generate_words(n, 120)) for n in range(100, 130)}
    write_table(
        tmp_path, "labels", [(n, int(n in clean_docs)) for n in clean_docs | spam_docs]
    )
    data_dir = write_table(tmp_path, "documents", (clean_docs | spam_docs).items())
    filtered_df = corpus_pipeline.drop_low_quality(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(clean_docs)


def test_empty_input_returns_no_rows_in_every_stage(spark, tmp_path):
    data_dir = write_table(tmp_path, "labels", [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(
            spark, create_small_df(spark, [], DOCUMENT_COLUMNS), data_dir
        ).isEmpty()
