"""Tests for top-k vector search against brute-force pairwise scoring."""

import math

import numpy as np

from farehouse.llm.corpus import read_table
from farehouse.llm.queries import nearest_embeddings
from farehouse.llm.top_k import BlockIndex, quantize, top_k
from tests.compare import assert_same_rows
from tests.llm.builders import write_table


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        candidates = (
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(candidates)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def test_top_k_is_exact_across_shards_and_batches_with_ties_and_edge_cases(
    spark, tmp_path
):
    vectors = np.random.default_rng(1).integers(-3, 4, (150, 4)) / 128
    valid_rows = [
        *enumerate(vectors.tolist(), -50),
        (200, []),
        (201, [0.5]),
        (210, [2.0**24] * 5),
    ]
    invalid_rows = [
        (300, None),
        (301, [1.0, None]),
        (302, [math.nan]),
        (303, [-math.inf]),
        (None, [1.0]),
    ]
    data_dir = write_table(
        tmp_path,
        "embeddings",
        [*valid_rows, *invalid_rows, valid_rows[0], (201, [0.25])],
    )
    quantized_df = quantize(
        read_table(spark, data_dir, "embeddings").selectExpr("*", "'x' AS weights")
    )
    result_df = top_k(
        quantized_df.filter("vec_id % 10 = 0"),
        quantized_df,
        7,
        block_size=4,
        shard_size=40,
        batch_size=6,
    )
    weights = {i: [math.floor(64 * x) for x in vector] for i, vector in valid_rows}
    assert_same_rows(
        result_df, brute_force_top_k(weights, [i for i in weights if i % 10 == 0], 7)
    )


def test_search_prunes_most_blocks_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-50, 50, (40, 16)), 32, 0)
    vectors += rng.integers(3, size=(1280, 16))
    ids = np.arange(1280)
    query_ids = np.arange(0, 1280, 64)
    index = BlockIndex(ids, vectors, block_size=16)
    hits = index.search(query_ids, vectors[query_ids], k=5)
    expected = brute_force_top_k(dict(enumerate(vectors.tolist())), query_ids, 5)
    assert list(zip(hits.ids, hits.scores)) == [
        (vec_id, score) for *_, vec_id, score in expected
    ]
    assert index.blocks_scored < 0.1 * len(query_ids) * 80


def test_returns_all_candidates_when_fewer_than_k_and_no_rows_when_empty(
    spark, tmp_path
):
    data_dir = write_table(
        tmp_path, "embeddings", [(20, [1.0]), (3, [-0.001]), (4, [-0.001])]
    )
    assert_same_rows(
        nearest_embeddings(spark, data_dir), [(20, 1, 3, -64), (20, 2, 4, -64)]
    )
    assert nearest_embeddings(spark, write_table(tmp_path, "embeddings", [])).isEmpty()
