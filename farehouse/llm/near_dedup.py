"""Near-duplicate clustering using MinHash LSH, with sequential Bayesian then exact verification.

Documents with identical shingle sets are deduplicated first. Remaining documents that share an LSH
band are candidates, and are verified in two passes without materializing the candidate pairs:

1. Compare each bucket's members with its leader, the member with the most collisions. This takes
   linear time and resolves most buckets, including skewed ones with many near-duplicates.
2. For buckets that still span several components, compare members outside the largest component
   with all members, pruning only pairs that have too many exclusive shingles to be similar.

Both passes split buckets into tiles of bounded size and emit only edges that merge components.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.llm.batches import (
    Batches,
    from_bytes,
    build_list_array,
    map_column,
    map_partitions,
    iter_sorted_groups,
    to_bytes,
)
from farehouse.llm.components import connected_components
from farehouse.llm.corpus import join_by_id, deduplicate_by_id, select_texts
from farehouse.llm.minhash import MinHash
from farehouse.llm.workspace import Workspace, materialize_result

# Fixed per-document cost added to its shingle count. This also caps the documents per tile.
_MEMBER_OVERHEAD = 256
# Splitting a bucket can add a row of tiles, so split only if outsiders fill more rows than this.
_UNSPLIT_ROWS = 4


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_shingles: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for ``docs`` (doc_id, text).

    Texts are ASCII-lowercased. Two documents are connected if their word shingle sets meet the
    similarity threshold; a text shorter than one shingle counts as a single shingle.
    ``component_id`` is the smallest id in the connected component and identifies the kept document.
    Each side of a tile holds about ``tile_shingles`` shingles; this does not affect the result.

    Null texts and texts without words have no shingles and match nothing. Texts are never
    truncated. Rows are deduplicated by id, keeping the lexicographically greatest text. Rows with a
    null id are kept with a null component. Other columns are ignored; empty input returns no rows.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with Workspace(docs.sparkSession, "near-duplicates") as work:
        sketches = work.store(_compute_sketches(texts, minhash))
        canonical = work.store(
            sketches.dropna().groupBy("set_hash").agg(expr("min(doc_id) AS node"))
        )
        distinct = sketches.join(
            canonical.selectExpr("node AS doc_id"), "doc_id", "left_semi"
        )
        members = _bucket_members(distinct, work)
        candidates = join_by_id(texts, members.select("doc_id").distinct(), "doc_id")
        shingle_sets = work.store(_compute_shingle_sets(candidates, minhash))

        def verify_groups(groups: DataFrame) -> DataFrame:
            return _links(
                _assign_tiles(work.store(groups), tile_shingles, work),
                shingle_sets,
                minhash,
            )

        components = connected_components(verify_groups(_leader_groups(members)), work)
        unresolved = _find_unresolved_buckets(members, components, work)
        if not unresolved.isEmpty():
            exclusive_counts = _count_exclusive_shingles(
                shingle_sets.join(unresolved, "doc_id", "left_semi")
            )
            edges = verify_groups(
                _build_candidate_groups(
                    unresolved, exclusive_counts, minhash, tile_shingles
                )
            )
            components = connected_components(components.union(edges), work)
        labelled = sketches.join(canonical, "set_hash", "left").join(
            components, "node", "left"
        )
        result = labelled.selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(parent, node, doc_id) AS component_id",
            "doc_id <=> component_id AS kept",
        )
        return materialize_result(result, "near-duplicate-groups")


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each document's shingle count, band keys and set hash (null if no id or shingles)."""

    def sketch_batch(texts: pa.Array) -> list:
        shingles, offsets = minhash.shingle_sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]
        keys = minhash.band_keys(minhash.signatures(shingles, offsets))
        buckets = build_list_array(
            keys.ravel(), np.arange(len(offsets)) * minhash.bands
        )
        return [np.diff(offsets), pa.array(digests), buckets]

    schema = "n_shingles bigint, set_hash binary, buckets array<bigint>"
    return map_column(texts, "text", sketch_batch, schema).withColumn(
        "set_hash", expr("IF(n_shingles > 0 AND doc_id IS NOT NULL, set_hash, NULL)")
    )


def _compute_shingle_sets(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute full shingle sets and MinHash signatures, which are stored only for candidates."""

    def shingle_batch(texts: pa.Array) -> list:
        shingles, offsets = minhash.shingle_sets(texts)
        signatures = minhash.signatures(shingles, offsets).view(np.uint8)
        signature_offsets = np.arange(len(offsets)) * signatures.shape[1]
        return [
            build_list_array(shingles.view(np.int64), offsets),
            from_bytes(signatures.ravel(), signature_offsets, pa.binary()),
        ]

    return map_column(
        texts, "text", shingle_batch, "shingles array<bigint>, signature binary"
    )


def _bucket_members(sketches: DataFrame, work: Workspace) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's leader."""
    entries = sketches.selectExpr(
        "doc_id", "n_shingles", "posexplode(buckets) AS (band, bucket)"
    )
    shared_buckets = work.store(entries.groupBy("bucket").count().filter("count > 1"))
    collisions = expr("sum(count) OVER (PARTITION BY doc_id)")
    members = work.store(
        entries.join(shared_buckets, "bucket").withColumn("company", collisions)
    )
    leader = expr("max_by(doc_id, struct(company, ~doc_id)) AS leader")
    leaders = work.store(members.groupBy("bucket").agg(leader))
    return work.store(members.drop("count", "company").join(leaders, "bucket"))


def _leader_groups(members: DataFrame) -> DataFrame:
    """Build one group per leader, its only probe, with members deduplicated across buckets."""
    return members.selectExpr(
        "leader AS bucket",
        "-1 AS band",
        "doc_id",
        "n_shingles",
        "doc_id AS component",
        "doc_id = leader AS is_probe",
        "doc_id != leader AS is_target",
    ).distinct()


def _find_unresolved_buckets(
    members: DataFrame, components: DataFrame, work: Workspace
) -> DataFrame:
    """Return the non-leader members of buckets where they span several components.

    ``is_outsider`` flags members outside the bucket's largest component.
    """
    non_leaders = work.store(
        members.filter("doc_id != leader")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .selectExpr(
            "bucket", "band", "doc_id", "n_shingles", "nvl(parent, doc_id) AS component"
        )
    )
    unresolved_buckets = (
        non_leaders.groupBy("bucket", "component")
        .agg(
            expr("count(*) AS count"),
            expr(f"sum(n_shingles + {_MEMBER_OVERHEAD}) AS weight"),
        )
        .groupBy("bucket")
        .agg(
            expr("max_by(component, struct(count, component)) AS largest"),
            expr(
                "sum(weight) - max_by(weight, struct(count, component)) AS outside_weight"
            ),
            expr("count(*) AS n"),
        )
        .filter("n > 1")
    )
    return non_leaders.join(work.store(unresolved_buckets), "bucket").selectExpr(
        *non_leaders.columns, "component != largest AS is_outsider", "outside_weight"
    )


def _count_exclusive_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Count the shingles unique to each document as ``n_own``, omitting documents with none."""
    return (
        shingle_sets.selectExpr("doc_id", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(expr("count(*) AS n"), expr("min(doc_id) AS doc_id"))
        .filter("n = 1")
        .groupBy("doc_id")
        .agg(expr("count(*) AS n_own"))
    )


def _build_candidate_groups(
    unresolved: DataFrame,
    exclusive_counts: DataFrame,
    minhash: MinHash,
    tile_shingles: int,
) -> DataFrame:
    """Build up to two groups per bucket, covering every pair that could still merge components.

    Exclusive shingles add to the Jaccard union but never to the intersection, so a document with
    too many matches nothing. A document is central if it could match one with the same number of
    exclusive shingles; in any matching pair, the one with fewer is central. Central outsiders
    therefore probe the whole bucket, while other outsiders probe only the central members of the
    largest component. This keeps the cost linear for buckets of templated texts that fall just
    below the similarity threshold. If a bucket has few outsiders, all members are treated as
    central, which finds the same edges with a single group.
    """
    scaled_overlap = "100 * (n_shingles - n_own)"
    threshold = minhash.similarity_percent
    is_central = f"{scaled_overlap} >= {threshold} * (n_shingles + n_own)"
    has_few_outsiders = f"outside_weight <= {_UNSPLIT_ROWS * tile_shingles}"
    central_group = "bucket, is_outsider AND is_central, true"
    non_central_group = (
        "~bucket, is_outsider AND NOT is_central, is_central AND NOT is_outsider"
    )
    return (
        unresolved.join(exclusive_counts, "doc_id", "left")
        .fillna({"n_own": 0})
        .filter(f"{scaled_overlap} >= {threshold} * n_shingles")
        .withColumn("is_central", expr(f"{is_central} OR {has_few_outsiders}"))
        .selectExpr(
            "band",
            "doc_id",
            "n_shingles",
            "component",
            f"stack(2, {central_group}, {non_central_group}) AS (bucket, is_probe, is_target)",
        )
        .filter("is_probe OR is_target")
    )


def _assign_tiles(groups: DataFrame, tile_shingles: int, work: Workspace) -> DataFrame:
    """Partition each group into a grid of tiles, hashing probes to rows and targets to columns."""
    weight = f"n_shingles + {_MEMBER_OVERHEAD}"
    grids = groups.groupBy("bucket").agg(
        expr(
            f"ceil(sum({weight}) FILTER (WHERE is_probe) / {tile_shingles}) AS height"
        ),
        expr(
            f"ceil(sum({weight}) FILTER (WHERE is_target) / {tile_shingles}) AS width"
        ),
        expr("count(*) AS members"),
    )
    column_tiles = (
        "IF(is_target, sequence(own_column, height * width - 1, width), array())"
    )
    row_tiles = (
        "IF(is_probe, sequence(own_row * width, own_row * width + width - 1), array())"
    )
    return (
        groups.join(
            work.store(grids.filter("height > 0 AND width > 0 AND members > 1")),
            "bucket",
        )
        .withColumn("own_row", expr("pmod(xxhash64(doc_id), height)"))
        .withColumn("own_column", expr("pmod(xxhash64(doc_id), width)"))
        .withColumn("tile", expr(f"explode(array_union({column_tiles}, {row_tiles}))"))
        .selectExpr(
            *groups.columns,
            "tile",
            "is_probe AND tile DIV width = own_row AS in_row",
            "is_target AND tile % width = own_column AS in_column",
        )
    )


def _links(tiles: DataFrame, shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    def find_edges(batches: Batches) -> Batches:
        edges: list[tuple[int, int]] = []
        for tile_batches in iter_sorted_groups(batches, "bucket", "tile"):
            edges += _find_tile_edges(pa.concat_batches(tile_batches), minhash)
            if len(edges) >= 10_000:
                yield pa.record_batch(list(zip(*edges)), names=["a", "b"])
                edges = []
        if edges:
            yield pa.record_batch(list(zip(*edges)), names=["a", "b"])

    by_tile = tiles.join(shingle_sets.hint("merge"), "doc_id").repartition(
        "bucket", "tile"
    )
    return map_partitions(
        by_tile.sortWithinPartitions("bucket", "tile"), find_edges, "a bigint, b bigint"
    )


def _find_tile_edges(
    tile: pa.RecordBatch, minhash: MinHash
) -> Iterator[tuple[int, int]]:
    """Yield edges between a tile's matching probes and targets, skipping connected pairs."""
    ids, component, is_probe, in_row, in_column = (
        np.array(tile[name])
        for name in ("doc_id", "component", "is_probe", "in_row", "in_column")
    )
    shingles = tile["shingles"].values.to_numpy().view(np.uint64)
    offsets = tile["shingles"].offsets.to_numpy().astype(np.int64)
    signatures = to_bytes(tile["signature"])[0].view(np.uint32).reshape(len(ids), -1)
    earlier_keys = minhash.band_keys(signatures)[:, : max(tile["band"][0].as_py(), 0)]
    for probe in np.flatnonzero(in_row):
        is_candidate = (
            in_column
            & (component != component[probe])
            & (~is_probe | (ids > ids[probe]))
        )
        targets = np.flatnonzero(is_candidate)
        # Compare a pair that shares several bands only in the first shared band.
        targets = targets[(earlier_keys[targets] != earlier_keys[probe]).all(axis=1)]
        likely_matches = minhash.plausible(signatures, probe, targets)
        if len(likely_matches):
            matches = minhash.confirmed(shingles, offsets, probe, likely_matches)
            matched_components, first_indices = np.unique(
                component[matches], return_index=True
            )
            component[np.isin(component, matched_components)] = component[probe]
            yield from (
                (ids[probe], target_id) for target_id in ids[matches[first_indices]]
            )
