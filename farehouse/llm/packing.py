"""Best-fit bin packing of tokenized documents into fixed-capacity sequences, in synchronous rounds.

Every piece longer than half the capacity starts a sequence and leaves a gap. Each round then:

1. Range-sorts the gaps and the unassigned pieces together by descending size.
2. Applies parenthesis matching to that order, with gaps opening and pieces closing. This pairs each
   piece with the tightest gap not taken by a piece of earlier rank. Matched rows are adjacent
   within a nesting level, and each level has at most two rows per size.
3. Shrinks each gap by the total length of the pieces assigned to it.

Large gaps are split into several slots, so even very short pieces need few rounds. Only per-size
and per-partition counts are collected to the driver, and every round is materialized.
"""

import math
from collections import Counter
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, monotonically_increasing_id

from farehouse.llm import bpe
from farehouse.llm.batches import (
    counts_to_offsets,
    from_bytes,
    map_slices,
    concat_ranges,
    flatten_list_array,
)
from farehouse.llm.corpus import join_by_id, select_texts, unique_column_name
from farehouse.llm.expressions import int_array_literal
from farehouse.llm.workspace import Workspace, materialize_result

# ``monotonically_increasing_id`` stores the partition id above this many row-number bits.
_ROW_BITS = 33


def split_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id``, and split any that exceed ``capacity``.

    The result has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``tokens`` (little-endian uint32 ids). Only a document's first piece can be
    shorter than ``capacity``. A null or empty text yields one piece containing ``end_id``. Every
    row is treated as a document, including duplicates and null ids. Other columns are ignored.
    """
    vocab_definition = bpe.read_vocabulary(vocabulary)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = flatten_list_array(
            bpe.get_encoder(vocab_definition).encode(batch["text"])
        )
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        n_pieces = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
        piece = concat_ranges(0, n_pieces)
        ends = (doc_lengths - (n_pieces - 1) * capacity)[doc_index] + piece * capacity
        lengths = np.minimum(ends, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_index),
                "piece": piece.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "tokens": from_bytes(
                    ids.view(np.uint8), 4 * counts_to_offsets(lengths), pa.binary()
                ),
            }
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
    return map_slices(select_texts(docs), "text", split_batch, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, based on its ``length``.

    Sequences are filled contiguously from offset 0. Equal-length pieces, including duplicate rows,
    are assigned individually in input order. Existing ``sequence_id`` and ``offset`` columns are
    replaced and other columns pass through. Empty input returns no rows. Both new columns are null
    if the length is null or outside the range 1 to ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    join_key = unique_column_name(pieces, "piece_id")
    keyed_pieces = materialize_result(
        pieces.withColumn(join_key, 2 * monotonically_increasing_id()), "pieces"
    )
    sizes = keyed_pieces.selectExpr(f"{join_key} AS id", "bigint(length) AS size")
    with Workspace(pieces.sparkSession, "packing") as work:
        assigned = _assign_pieces(
            sizes.filter(f"size BETWEEN 1 AND {capacity}"), capacity, work
        )
        assignments = materialize_result(
            assigned.withColumnRenamed("id", join_key), "places"
        )
    return join_by_id(keyed_pieces, assignments, join_key, "left").drop(join_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``tokens`` and piece ``offsets``."""
    parts = expr("sort_array(collect_list(struct(offset, tokens))) AS parts")
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (joined, part) -> concat(joined, part.tokens)) AS tokens",
            "parts.offset AS offsets",
        )
    )


def _assign_pieces(pieces: DataFrame, capacity: int, work: Workspace) -> DataFrame:
    """Run packing rounds until every piece has a sequence and an offset.

    A sequence uses the even id of its first piece, or an odd id if it was created empty.
    """
    long_pieces = pieces.filter(f"2 * size > {capacity}")
    assignments = [long_pieces.selectExpr("id", "id AS sequence_id", "0L AS offset")]
    gaps = long_pieces.selectExpr("id", f"{capacity} - size AS size")
    unassigned = pieces.filter(f"2 * size <= {capacity}")
    n_created = 0
    while True:
        piece_counts, gap_counts = _count_by_size(unassigned, gaps)
        if not piece_counts:
            return reduce(DataFrame.union, assignments)
        slots_per_gap = _slots_by_gap_size(piece_counts, gap_counts, capacity)
        new_sequences = _plan_new_sequences(
            piece_counts, max(gap_counts, default=0), capacity
        )
        bins = gaps.selectExpr(
            "id", "size", f"{int_array_literal(slots_per_gap)}[size] AS slots"
        )
        bins = bins.union(
            _create_empty_sequences(
                pieces.sparkSession, new_sequences, n_created, capacity
            )
        )
        n_created += new_sequences.total()
        slot_counts: Counter[int] = Counter()
        for gap_size, count in gap_counts.items():
            if slots := slots_per_gap[gap_size]:
                slot_counts[gap_size // slots] += count * slots
        for slots, count in new_sequences.items():
            slot_counts[capacity // slots] += count * slots
        ranked = _rank_slots_and_pieces(bins, unassigned, work)
        state = work.store(
            _fill_gaps(
                _match_pieces_to_slots(ranked, slot_counts, piece_counts, capacity),
                capacity,
            )
        )
        assignments.append(
            state.filter("offset IS NOT NULL").select("id", "sequence_id", "offset")
        )
        unassigned = state.filter("sequence_id IS NULL").select("id", "size")
        gaps = state.filter("NOT is_piece").select("id", "size")


def _count_by_size(
    unassigned: DataFrame, gaps: DataFrame
) -> tuple[Counter[int], Counter[int]]:
    """Count the unassigned pieces and the gaps by size."""
    combined = unassigned.selectExpr("size", "0 AS side").union(
        gaps.selectExpr("size", "1")
    )
    counts: tuple[Counter[int], Counter[int]] = Counter(), Counter()
    for size, side, count in combined.groupBy("size", "side").count().collect():
        counts[side][size] = count
    return counts


def _slots_by_gap_size(
    piece_counts: Counter[int], gap_counts: Counter[int], capacity: int
) -> list[int]:
    """Return the number of slots per gap, indexed by gap size.

    This is the gap size divided by the longest piece that fits, capped at the average number of
    pieces per usable gap (rounded up).
    """
    min_length = min(piece_counts)
    n_usable_gaps = sum(
        count for size, count in gap_counts.items() if size >= min_length
    )
    max_slots = math.ceil(piece_counts.total() / max(n_usable_gaps, 1))
    longest_fit = accumulate(
        (size * (size in piece_counts) for size in range(capacity + 1)), max
    )
    return [
        longest and min(size // longest, max_slots)
        for size, longest in enumerate(longest_fit)
    ]


def _plan_new_sequences(
    piece_counts: Counter[int], max_gap: int, capacity: int
) -> Counter[int]:
    """Count the new sequences needed for pieces that fit no gap, keyed by slots per sequence.

    Pieces at most half as long as the longest are deferred, since they may fit the resulting gaps.
    """
    new_sequences: Counter[int] = Counter()
    free_slots = 0
    for length in range(max(piece_counts), max(max_gap, max(piece_counts) // 2), -1):
        free_slots -= piece_counts[length]
        if free_slots < 0:
            slots = capacity // length
            new_sequences[slots] += -(free_slots // slots)
            free_slots %= slots
    return new_sequences


def _create_empty_sequences(
    spark: SparkSession, new_sequences: Counter[int], n_created: int, capacity: int
) -> DataFrame:
    ends = int_array_literal(list(accumulate(new_sequences.values(), initial=0)))
    return spark.range(new_sequences.total()).selectExpr(
        f"2 * (id + {n_created}) + 1 AS sequence_id",
        f"{capacity}L AS size",
        f"{int_array_literal([0, *new_sequences])}[size(filter({ends}, end -> end <= id))] AS slots",
    )


def _rank_slots_and_pieces(
    bins: DataFrame, unassigned: DataFrame, work: Workspace
) -> DataFrame:
    """Rank slots and pieces by descending size. The id in the sort key avoids partition skew."""
    slots = bins.filter("slots > 0").selectExpr(
        "size DIV slots AS size",
        "false AS is_piece",
        "id",
        "size AS room",
        "explode(sequence(1L, slots)) AS slot",
    )
    entries = slots.union(unassigned.selectExpr("size", "true", "id", "0L", "0L"))
    sort_keys = desc("size"), "is_piece", "id", "slot"
    sorted_entries = entries.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    stored = work.store(
        sorted_entries.withColumn("position", monotonically_increasing_id())
    )
    partition = f"shiftright(position, {_ROW_BITS})"
    counts = Counter(dict(stored.groupBy(expr(partition)).count().collect()))
    offsets = int_array_literal(
        list(accumulate((counts[p] for p in range(max(counts))), initial=0))
    )
    return stored.withColumn(
        "rank", expr(f"{offsets}[{partition}] + position % {1 << _ROW_BITS}")
    )


def _match_pieces_to_slots(
    ranked: DataFrame,
    slot_counts: Counter[int],
    piece_counts: Counter[int],
    capacity: int,
) -> DataFrame:
    """Match each piece to the immediately preceding slot on its nesting level, if any."""
    slot_base = [0] * (capacity + 1)
    piece_base = [0] * (capacity + 1)
    rank = depth = 0
    for size in range(capacity, 0, -1):
        slot_base[size] = depth + 1 - rank
        rank = rank + slot_counts[size]
        depth = depth + slot_counts[size]
        piece_base[size] = depth + rank
        rank = rank + piece_counts[size]
        depth = depth - piece_counts[size]
    level = (
        f"IF(is_piece, {int_array_literal(piece_base)}[size] - rank,"
        f" {int_array_literal(slot_base)}[size] + rank)"
    )
    level_window = "OVER (PARTITION BY level ORDER BY rank)"
    return ranked.withColumn("level", expr(level)).selectExpr(
        "id",
        "size",
        "is_piece",
        "slot",
        "rank",
        f"IF(is_piece, lag(id) {level_window}, id) AS sequence_id",
        f"IF(is_piece, lag(room) {level_window}, room) AS room",
    )


def _fill_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Compute the offset of each matched piece and the remaining size of each gap."""
    cumulative_size = (
        "sum(IF(is_piece, size, 0)) OVER (PARTITION BY coalesce(sequence_id, id)"
        " ORDER BY is_piece DESC, rank ROWS UNBOUNDED PRECEDING)"
    )
    return (
        matched.filter("slot <= 1")
        .withColumn("free", expr(f"room - {cumulative_size}"))
        .selectExpr(
            "id",
            "is_piece",
            "sequence_id",
            "IF(is_piece, size, free) AS size",
            f"IF(is_piece, {capacity} - free - size, NULL) AS offset",
        )
    )
