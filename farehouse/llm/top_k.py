"""Exact top-k inner product search with block-max pruning.

Each vector component is a term with an integer weight. Documents are split by id into small blocks,
each storing its maximum and minimum weight per term and a forward index of its vectors. Summed over
a query's terms, those extremes give an upper bound on every score in the block. A query scans
blocks in descending bound order and stops when the bound falls below its k-th best score. See
Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning" (2024).

Neither side is broadcast: a task holds one bounded shard of documents and one batch of queries.
Pruning works best when neighbouring ids have similar vectors; the result is exact either way.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.llm.batches import (
    add_package_to_worker_path,
    concat_ranges,
    find_run_offsets,
    flatten_list_array,
)
from farehouse.llm.workspace import materialize_result

_INT64_MAX = np.iinfo(np.int64).max
_QUERY_CHUNK_SIZE = 512
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each component x of ``embedding`` to floor(scale * x) and materialize the result.

    Returns ``vec_id`` and ``weights``. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Duplicate ids keep the maximum vector. Other columns are ignored.
    """
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    weights = (
        embeddings.filter(f"vec_id IS NOT NULL AND {is_finite}")
        .selectExpr(
            "bigint(vec_id) AS vec_id",
            f"transform(embedding, x -> floor({scale} * double(x))) AS weights",
        )
        .groupBy("vec_id")
        .agg(expr("max(weights) AS weights"))
    )
    return materialize_result(weights, "term-weights")


def top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int = 20,
    block_size: int = 32,
    shard_size: int = 1 << 13,
    batch_size: int = 1 << 16,
) -> DataFrame:
    """Return each query's top ``k`` documents as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs must be in the format returned by ``quantize``. Ranks start at 1, with ties broken
    by the smaller id. A document with the query's own id is excluded, and a query with fewer than
    ``k`` candidates gets all of them. Short or empty vectors are zero-padded. Scores are clamped
    to the bigint range. If either input is empty, so is the result.
    """
    num_shards = max(1, math.ceil(documents.count() / shard_size))
    num_batches = max(1, math.ceil(queries.count() / batch_size))
    sharded_docs = documents.selectExpr(
        "vec_id",
        "weights",
        f"int(pmod(xxhash64(vec_id DIV {block_size}), {num_shards})) AS shard",
        f"explode(sequence(0, {num_batches - 1})) AS batch",
    )
    batched_queries = queries.selectExpr(
        "vec_id AS query_id",
        "weights AS query_weights",
        f"explode(sequence(0, {num_shards - 1})) AS shard",
        f"int(pmod(xxhash64(vec_id), {num_batches})) AS batch",
    )

    def search_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(batch, shard, k, block_size), _HITS_SCHEMA
        )

    add_package_to_worker_path(documents.sparkSession)
    cogrouped = batched_queries.groupBy("shard", "batch").cogroup(
        sharded_docs.groupBy("shard", "batch")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return hits.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )


class Hits(NamedTuple):
    """Scored documents; ``queries`` holds each hit's index into the searched queries."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


class BlockIndex:
    """Documents sorted by id and split into blocks, with per-block maximum and minimum weights."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_size: int):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._forward = vectors[order]
        self._block_size = block_size
        starts = np.arange(0, len(ids), block_size)
        extremes = [
            ufunc.reduceat(self._forward, starts) for ufunc in (np.maximum, np.minimum)
        ]
        self._extremes = np.hstack(extremes)
        self.blocks_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Hits:
        """Return the top ``k`` documents for each query.

        Queries are processed together in rounds, doubling the number of blocks each round, so all
        queries that need a block in the same round share one matrix multiplication.
        """
        sign_split = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        upper_bounds = _inner_products(sign_split, self._extremes)
        order = np.argsort(-upper_bounds, axis=1)
        thresholds = np.full(len(queries), -_INT64_MAX)
        top_hits = Hits(*np.zeros((3, 0), np.int64))
        num_visited = 0
        while True:
            round_blocks = order[:, num_visited : 2 * num_visited + 1]
            to_score = (
                np.take_along_axis(upper_bounds, round_blocks, axis=1)
                >= thresholds[:, None]
            )
            if not to_score.any():
                return top_hits
            by_block = np.argsort(round_blocks[to_score])
            blocks, query_idx = (
                round_blocks[to_score][by_block],
                np.nonzero(to_score)[0][by_block],
            )
            new_hits = [
                self._score(
                    blocks[start], query_idx[start:end], query_ids, queries, thresholds
                )
                for start, end in pairwise(find_run_offsets(blocks))
            ]
            top_hits, ranks = _top_k_per_query([top_hits, *new_hits], k)
            thresholds[top_hits.queries[ranks == k]] = top_hits.scores[ranks == k]
            num_visited += round_blocks.shape[1]

    def _score(
        self,
        block: int,
        query_idx: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
    ) -> Hits:
        self.blocks_scored += len(query_idx)
        rows = slice(block * self._block_size, (block + 1) * self._block_size)
        ids = self._ids[rows]
        scores = _inner_products(queries[query_idx], self._forward[rows])
        hit_queries, hit_docs = np.nonzero(
            (scores >= thresholds[query_idx, None])
            & (ids != query_ids[query_idx, None])
        )
        return Hits(
            query_idx[hit_queries], ids[hit_docs], scores[hit_queries, hit_docs]
        )


def _search_shard(
    batch: pa.Table, shard: pa.Table, k: int, block_size: int
) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows or not shard.num_rows:
        return
    queries, vectors = _to_padded_matrices(batch["query_weights"], shard["weights"])
    index = BlockIndex(shard["vec_id"].to_numpy(), vectors, block_size)
    query_ids = batch["query_id"].to_numpy()
    for start in range(0, len(queries), _QUERY_CHUNK_SIZE):
        chunk = slice(start, start + _QUERY_CHUNK_SIZE)
        hits = index.search(query_ids[chunk], queries[chunk], k)
        yield pa.record_batch(
            [query_ids[chunk][hits.queries], hits.ids, hits.scores], _HITS_SCHEMA
        )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert columns of weight lists to zero-padded matrices of equal width."""
    flattened = [flatten_list_array(column) for column in columns]
    width = max(1, *(np.diff(offsets).max() for _, offsets in flattened))
    for values, offsets in flattened:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        yield matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using Python ints if doubles could lose precision."""
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -_INT64_MAX, _INT64_MAX).astype(np.int64)


def _top_k_per_query(partial_hits: list[Hits], k: int) -> tuple[Hits, np.ndarray]:
    hits = Hits(*map(np.concatenate, zip(*partial_hits)))
    order = np.lexsort((hits.ids, -hits.scores, hits.queries))
    ranks = concat_ranges(1, np.diff(find_run_offsets(hits.queries[order])))
    return Hits(*(column[order[ranks <= k]] for column in hits)), ranks[ranks <= k]
