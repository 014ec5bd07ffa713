"""Exact substring deduplication using a word-level suffix tree partitioned by prefix.

1. A lossless prefilter selects candidate passages, which keeps unique text out of the tree. Equal
   windows share an anchor (a minimizer): the minimum fingerprint of their half-window n-grams.
2. Prefixes are extended until few enough suffixes share each, then hashed into memory-sized groups.
3. Each group's subtree is built from the actual text, to a depth of one window. Internal nodes at
   that depth are the repeats: every leaf under such a node, except the earliest, is a duplicate.
4. Nodes at consecutive word positions are merged into maximal repeats, which are then removed.

Each task first deduplicates its own suffixes map-side and shuffles one leaf per node, so even a
passage shared by a third of all documents reaches its group only once per slice of text.
Fingerprints are only used for routing, so a hash collision never causes a word to be removed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from farehouse.llm.batches import (
    Batches,
    counts_to_offsets,
    from_bytes,
    build_list_array,
    map_partitions,
    map_slices,
    concat_ranges,
    find_run_offsets,
    slice_batches,
    iter_sorted_groups,
)
from farehouse.llm.corpus import (
    join_by_id,
    deduplicate_by_id,
    get_shuffle_partitions,
    select_texts,
)
from farehouse.llm.suffix_tree import PrefixPlan, Subtree, prefix_lengths
from farehouse.llm.words import Words, window_fingerprints
from farehouse.llm.workspace import Workspace, materialize_result

RESULT_COLUMNS = ("repeats", "n_words", "n_removed")

# Maximum number of prefixes of each length that are sent to every task.
_LISTED_PREFIXES = 1 << 18
# Buffer size in bytes that triggers merging a group's pending suffixes into its tree.
_PENDING_BYTES = 32 << 20
_REPEATS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int32(),
        "length": pa.int32(),
        "source_id": pa.int64(),
        "source_start": pa.int32(),
    }
)
_PACKETS_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "starts": pa.list_(pa.int32()),
        "labels": pa.binary(),
        "settled": pa.list_(pa.struct(_REPEATS_SCHEMA)),
    }
)


def remove_repeats(
    docs: DataFrame, min_words: int = 20, group_suffixes: int = 1 << 18
) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every run of ``min_words`` words that occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document, based
    on the original input. Words are removed with their trailing whitespace; other text is
    unchanged. Adds ``n_words`` (before removal), ``n_removed`` and ``repeats``. Each repeat has a
    ``start`` and ``length`` in words, and the ``source_id`` and ``source_start`` of an earlier
    occurrence. ``group_suffixes`` controls subtree size and does not affect what is removed.

    Null texts stay null and have no words. Rows whose text is entirely removed are retained, and
    long texts are never truncated. Rows with the same id are deduplicated, keeping the maximum
    text. Rows with a null id are unchanged. Other columns pass through unless their names collide
    with a result column.
    """
    docs = docs.drop(*RESULT_COLUMNS).withColumn("text", col("text").cast("string"))
    docs = deduplicate_by_id(docs)
    texts = select_texts(docs).where("doc_id IS NOT NULL")
    with Workspace(docs.sparkSession, "substrings") as workspace:
        passages = workspace.store(
            _extract_passages(
                texts, workspace.store(_find_candidate_spans(texts, min_words))
            )
        )
        plan = _plan_prefixes(passages, min_words, group_suffixes, workspace)
        repeats = materialize_result(
            _collect_maximal_repeats(_find_duplicate_suffixes(passages, plan)),
            "repeats",
        )
    return _strip_repeats(join_by_id(docs, repeats, "doc_id", "left"))


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes truncated to one window, as ``data[first:last]`` with one space after each word."""

    data: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> "_Suffixes":
        columns = self.first, self.last, self.doc_ids, self.starts
        return _Suffixes(self.data, *(column[index] for column in columns))

    def labels(self) -> bytes:
        """Return the concatenated bytes of all suffixes."""
        view = memoryview(self.data)
        return b"".join(
            [view[a:b] for a, b in zip(self.first.tolist(), self.last.tolist())]
        )

    def settle(self, depth: int) -> tuple["_Suffixes", pa.RecordBatch]:
        """Deduplicate suffixes, returning each one's first occurrence and the rest as repeats."""
        nodes = Subtree.build(self.data, self.first, self.last).deepest_nodes()
        order = np.lexsort((self.starts, self.doc_ids))
        min_ranks = np.full(len(nodes), len(nodes))
        np.minimum.at(min_ranks, nodes[order], np.arange(len(nodes)))
        sources = order[min_ranks[nodes[order]]]
        duplicates = self[order[order != sources]]
        originals = self[sources[order != sources]]
        lengths = np.full(len(duplicates.starts), depth)
        repeats = _merge_adjacent_repeats(
            duplicates.doc_ids,
            duplicates.starts,
            lengths,
            originals.doc_ids,
            originals.starts,
        )
        return self[order[order == sources]], repeats


def _merge_adjacent_repeats(
    doc_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    source_ids: np.ndarray,
    source_starts: np.ndarray,
) -> pa.RecordBatch:
    """Merge position-sorted repeats that are contiguous in both the duplicate and its source."""
    ends = starts + lengths
    span_ids = np.cumsum(starts > np.roll(ends, 1))
    offsets = find_run_offsets(doc_ids, source_ids, source_starts - starts, span_ids)
    first = offsets[:-1]
    length = np.maximum.reduceat(ends, first) - starts[first]
    columns = (
        doc_ids[first],
        starts[first],
        length,
        source_ids[first],
        source_starts[first],
    )
    return pa.record_batch(list(columns), _REPEATS_SCHEMA)


def _compute_anchor_runs(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return runs of windows sharing an anchor. ``anchor`` is null on all but its first run."""
    words = Words.of(rows["text"])
    anchor_words = (window + 1) // 2
    starts, row_idx = words.windows(window)
    min_hashes = ngram_hashes = window_fingerprints(words.fingerprints(), anchor_words)
    for _ in range(window - anchor_words):
        min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
    anchors = min_hashes[starts]
    offsets = find_run_offsets(anchors, row_idx)
    # In periodic text the anchor recurs, so a run continues after one occurrence exits the window.
    anchor_exits = anchors == ngram_hashes[starts]
    anchor_exits[offsets[1:] - 1] = False
    is_periodic = np.logical_or.reduceat(anchor_exits, offsets[:-1])
    anchors = anchors[offsets[:-1]]
    starts = starts[offsets[:-1]]
    row_idx = row_idx[offsets[:-1]]
    _, first_idx, inverse, counts = np.unique(
        anchors, return_index=True, return_inverse=True, return_counts=True
    )
    return pa.record_batch(
        {
            "anchor": pa.array(
                anchors.view(np.int64), mask=starts != starts[first_idx][inverse]
            ),
            "seen_twice": is_periodic | (counts[inverse] > 1),
            "doc_id": rows["doc_id"].take(row_idx),
            "start": (starts - words.bounds[row_idx]).astype(np.int32),
            "length": (np.diff(offsets) + window - 1).astype(np.int32),
        }
    )


def _find_candidate_spans(texts: DataFrame, window: int) -> DataFrame:
    """Return, per document, the spans of windows whose anchor is not unique in the corpus."""
    schema = "anchor bigint, seen_twice boolean, doc_id bigint, start int, length int"
    return (
        map_slices(
            texts, "text", lambda rows: _compute_anchor_runs(rows, window), schema
        )
        # Salt the null anchors so that a frequent anchor does not cause partition skew.
        .withColumn("anchor", expr("coalesce(anchor, xxhash64(doc_id, start))"))
        .withColumn("occurrences", expr("count(*) OVER (PARTITION BY anchor)"))
        .where("seen_twice OR occurrences > 1")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(expr("collect_list(struct(start, length)) AS spans"))
    )


def _covered_word_ranges(
    words: Words, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping spans and return each range's row index, start word and exclusive end."""
    counts = pc.list_value_length(spans).fill_null(0).to_numpy()
    flat_spans = pc.list_flatten(spans)
    row_idx = np.repeat(np.arange(len(counts)), counts)
    starts = words.bounds[row_idx] + flat_spans.field("start").to_numpy()
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(
        starts + flat_spans.field("length").to_numpy()[order]
    )
    offsets = find_run_offsets(np.cumsum(starts >= np.roll(max_ends, 1)))
    return row_idx[offsets[:-1]], starts[offsets[:-1]], max_ends[offsets[1:] - 1]


def _extract_passages(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract candidate passages, normalised to one space after each word.

    ``likeness`` is a MinHash value, so duplicate passages tend to share it.
    """

    def extract_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(rows["text"])
        row_idx, starts, ends = _covered_word_ranges(words, rows["spans"])
        word_idx = concat_ranges(starts, ends - starts)
        offsets = counts_to_offsets(ends - starts)
        sizes = words.ends[word_idx] - words.starts[word_idx] + 1
        data = words.data.take(
            concat_ranges(words.starts[word_idx], sizes), mode="clip"
        )
        data[counts_to_offsets(sizes)[1:] - 1] = ord(" ")
        passages = from_bytes(data, counts_to_offsets(sizes)[offsets])
        ngram_hashes = window_fingerprints(
            np.pad(Words.of(passages).fingerprints(), (0, 3)), 4
        )
        return pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_idx),
                "start": starts - words.bounds[row_idx],
                "length": ends - starts,
                "likeness": np.minimum.reduceat(ngram_hashes, offsets[:-1]).view(
                    np.int64
                ),
                "text": passages,
            }
        )

    schema = "doc_id bigint, start bigint, length bigint, likeness bigint, text string"
    return map_slices(join_by_id(texts, spans, "doc_id"), "text", extract_batch, schema)


def _plan_prefixes(
    passages: DataFrame, depth: int, group_suffixes: int, workspace: Workspace
) -> PrefixPlan:
    """Find the hot prefixes: those shared by more than a quarter of a group's suffixes.

    Each slice reports only prefixes that reach half of that threshold, scaled to the slice's size.
    The unreported counts then sum to less than the other half, so no hot prefix is missed.
    """
    num_suffixes = passages.selectExpr(f"sum(length - {depth - 1})").first()[0] or 1
    half_threshold = group_suffixes / 8

    def count_prefixes(batches: Batches) -> Batches:
        for rows in slice_batches(batches, "text"):
            words = Words.of(rows["text"])
            hashes, (starts, _) = words.fingerprints(), words.windows(depth)
            for length in prefix_lengths(depth):
                prefixes, n = np.unique(
                    window_fingerprints(hashes, length)[starts], return_counts=True
                )
                is_hot = n >= half_threshold * len(starts) / num_suffixes
                columns = (
                    np.full(is_hot.sum(), length),
                    prefixes[is_hot].view(np.int64),
                    n[is_hot],
                )
                yield pa.record_batch(list(columns), names=["length", "prefix", "n"])

    counts = map_partitions(
        passages.select("text"),
        count_prefixes,
        "length bigint, prefix bigint, n bigint",
    )
    totals = counts.groupBy("length", "prefix").agg(expr("sum(n) AS n"))
    hot_prefixes = workspace.store(totals.where(f"n >= {half_threshold}"))
    counts_by_length = dict(hot_prefixes.groupBy("length").count().collect())
    lengths = [
        n
        for n in prefix_lengths(depth)
        if counts_by_length.get(n, 0) <= _LISTED_PREFIXES
    ]
    prefix_table = hot_prefixes.where(col("length").isin(lengths)).toArrow()
    prefixes = prefix_table["prefix"].to_numpy().view(np.uint64)
    # Groups are hash-partitioned, so use several per task to balance the load.
    min_groups = 4 * get_shuffle_partitions(passages.sparkSession)
    return PrefixPlan(
        depth,
        groups=max(math.ceil(num_suffixes / group_suffixes), min_groups),
        crowded={n: prefixes[prefix_table["length"].to_numpy() == n] for n in lengths},
    )


def _find_duplicate_suffixes(passages: DataFrame, plan: PrefixPlan) -> DataFrame:
    """Shuffle suffixes to their groups and return the duplicates in each group's subtree."""

    def emit_packets(batches: Batches) -> Batches:
        for rows in slice_batches(batches, "text"):
            yield from _build_suffix_packets(rows, plan)

    def find_repeats(batches: Batches) -> Batches:
        for packets in iter_sorted_groups(batches, "group"):
            yield from _find_group_repeats(packets, plan.depth)

    clustered = passages.repartitionByRange("likeness", "doc_id").sortWithinPartitions(
        "likeness"
    )
    packets = map_partitions(
        clustered, emit_packets, from_arrow_schema(_PACKETS_SCHEMA)
    )
    by_group = packets.repartition("group").sortWithinPartitions("group")
    return map_partitions(by_group, find_repeats, from_arrow_schema(_REPEATS_SCHEMA))


def _build_suffix_packets(rows: pa.RecordBatch, plan: PrefixPlan) -> Batches:
    """Yield a slice's distinct suffixes, compressed per group, along with its local repeats."""
    words = Words.of(rows["text"])
    starts, row_idx = words.windows(plan.depth)
    suffixes, local_repeats = _Suffixes(
        words.data,
        words.starts[starts],
        words.ends[starts + plan.depth - 1] + 1,
        rows["doc_id"].to_numpy()[row_idx],
        (rows["start"].to_numpy()[row_idx] + starts - words.bounds[row_idx]).astype(
            np.int32
        ),
    ).settle(plan.depth)
    groups = plan.groups_of(
        words.fingerprints(), np.searchsorted(words.starts, suffixes.first)
    )
    order = np.argsort(groups, kind="stable")
    suffixes, offsets = suffixes[order], find_run_offsets(groups[order])
    compressor = zstandard.ZstdCompressor(level=1)
    columns = [
        groups[order][offsets[:-1]],
        build_list_array(suffixes.doc_ids, offsets),
        build_list_array(suffixes.starts, offsets),
        [
            compressor.compress(suffixes[start:end].labels())
            for start, end in pairwise(offsets)
        ],
        build_list_array(
            local_repeats.to_struct_array(), offsets * len(local_repeats) // offsets[-1]
        ),
    ]
    yield pa.record_batch(columns, _PACKETS_SCHEMA)


def _find_group_repeats(batches: Batches, depth: int) -> Iterator[pa.RecordBatch]:
    """Build one group's subtree and yield its repeats.

    The buffer is periodically compacted to one leaf per distinct suffix to limit memory use.
    """
    decompressor = zstandard.ZstdDecompressor()
    labels, doc_ids, starts = bytearray(), [], []

    def deduplicate_buffer() -> tuple[_Suffixes, pa.RecordBatch]:
        data = np.frombuffer(labels, np.uint8)
        offsets = np.concatenate(
            [[0], np.flatnonzero(data == ord(" "))[depth - 1 :: depth] + 1]
        )
        positions = np.concatenate(doc_ids), np.concatenate(starts)
        return _Suffixes(data, offsets[:-1], offsets[1:], *positions).settle(depth)

    buffer_limit = _PENDING_BYTES
    for packets in slice_batches(batches, "labels"):
        yield pa.RecordBatch.from_struct_array(pc.list_flatten(packets["settled"]))
        if len(labels) > buffer_limit:
            distinct, repeats = deduplicate_buffer()
            yield repeats
            labels = bytearray(distinct.labels())
            doc_ids, starts = [distinct.doc_ids], [distinct.starts]
            buffer_limit = max(buffer_limit, 2 * len(labels))
        labels += b"".join(map(decompressor.decompress, packets["labels"].to_pylist()))
        doc_ids.append(pc.list_flatten(packets["doc_ids"]).to_numpy())
        starts.append(pc.list_flatten(packets["starts"]).to_numpy())
    yield deduplicate_buffer()[1]


def _collect_maximal_repeats(duplicates: DataFrame) -> DataFrame:
    """Merge the duplicates from all subtrees into maximal repeats, with one row per document."""

    def merge_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        counts = pc.list_value_length(rows["repeats"]).to_numpy()
        row_idx = np.repeat(np.arange(len(counts)), counts)
        fields = [
            field.to_numpy() for field in pc.list_flatten(rows["repeats"]).flatten()
        ]
        order = np.lexsort((fields[0], row_idx))
        merged = _merge_adjacent_repeats(
            row_idx[order], *(field[order] for field in fields)
        )
        offsets = find_run_offsets(merged["doc_id"].to_numpy())
        repeats = build_list_array(
            merged.drop_columns("doc_id").to_struct_array(), offsets
        )
        return pa.record_batch({"doc_id": rows["doc_id"], "repeats": repeats})

    repeats_agg = collect_list(struct(*duplicates.columns[1:])).alias("repeats")
    by_document = duplicates.repartition("doc_id").groupBy("doc_id").agg(repeats_agg)
    return map_slices(
        by_document, "repeats", merge_batch, by_document.schema.simpleString()
    )


def _strip_repeats(docs: DataFrame) -> DataFrame:
    """Remove each row's ``repeats`` from its ``text``."""

    def strip_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(rows["text"])
        row_idx, starts, ends = _covered_word_ranges(words, rows["repeats"])
        byte_starts = words.starts[starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[ends],
            words.text_bounds[row_idx + 1],
        )
        edges = np.concatenate(
            [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        range_offsets = np.searchsorted(row_idx, np.arange(len(rows) + 1))
        stripped = from_bytes(
            words.data[keep_mask],
            words.text_bounds
            - counts_to_offsets(byte_ends - byte_starts)[range_offsets],
        )
        stripped = pc.if_else(rows["text"].is_null(), None, stripped)
        return (
            rows.set_column(rows.schema.get_field_index("text"), "text", stripped)
            .append_column("n_words", pa.array(words.counts))
            .append_column(
                "n_removed",
                pa.array(np.diff(counts_to_offsets(ends - starts)[range_offsets])),
            )
        )

    docs = docs.withColumn("repeats", expr("coalesce(repeats, array())"))
    output_template = docs.selectExpr(
        "*", "bigint(NULL) AS n_words", "bigint(NULL) AS n_removed"
    )
    return map_slices(docs, "text", strip_batch, output_template.schema)
