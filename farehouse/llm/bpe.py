"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text.

The ``tokenizers`` library applies the merges, using a vocabulary that maps each byte to a printable
character. Most words in a corpus repeat, so each Arrow batch is split at boundaries no token can
cross, and only segments missing from the worker's cache are tokenized. No shuffle is required.
"""

import base64
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer, models, pre_tokenizers

from farehouse.llm.batches import (
    counts_to_offsets,
    from_bytes,
    build_list_array,
    map_column,
    to_bytes,
    flatten_list_array,
)

# Bytes that may start a UTF-8 whitespace character: control codes, space and four lead bytes.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_REMEMBERED_BYTES = 16 << 20
_SEGMENTS_PER_STRING = 128


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame, vocab_path: str, offsets: bool = True, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, plus ``token_starts`` and ``token_ends`` if ``offsets``.

    ``vocab_path`` points to a ``tokenizers`` JSON file or a ``.tiktoken`` rank file. Offsets are
    end-exclusive code point positions; if a character is split across tokens, each token spans the
    whole character. Special token strings are encoded as ordinary text. ``round_trip`` also decodes
    the ids into ``decoded_bytes`` in the same pass.

    Returns one row per input row, including duplicates. Null or empty text produces no tokens, and
    text is never truncated. Other columns pass through unless they share an output column's name.
    """
    tokenizer_json = read_vocabulary(vocab_path)

    def encode_batch(texts: pa.Array) -> Iterator[pa.Array]:
        ids = get_encoder(tokenizer_json).encode(texts)
        yield ids
        if offsets:
            yield from get_token_table(tokenizer_json).offsets(ids)
        if round_trip:
            yield get_token_table(tokenizer_json).decode(ids)

    output_ddl = "token_ids array<int>"
    output_ddl += ", token_starts array<int>, token_ends array<int>" if offsets else ""
    output_ddl += ", decoded_bytes binary" if round_trip else ""
    texts = docs.withColumn("text", col("text").cast("string"))
    return map_column(texts, "text", encode_batch, output_ddl)


def decode(tokens: DataFrame, vocab_path: str) -> DataFrame:
    """Replace ``token_ids`` with ``decoded_bytes`` and their UTF-8 decoding, ``text``.

    Each row's bytes are concatenated before decoding, so characters split across tokens are
    restored. A character truncated at either end becomes U+FFFD in ``text`` but keeps its bytes in
    ``decoded_bytes``. Null or unknown ids become U+FFFD in both, and a null list is treated as
    empty. Returns one row per input row. Other columns pass through unless they share an output
    column's name.
    """
    tokenizer_json = read_vocabulary(vocab_path)
    decoded = map_column(
        tokens,
        "token_ids",
        lambda ids: [get_token_table(tokenizer_json).decode(ids)],
        "decoded_bytes binary",
    )
    return decoded.withColumn(
        "text", expr("make_valid_utf8(CAST(decoded_bytes AS STRING))")
    )


def bytes_to_unicode() -> list[str]:
    """Map visible Latin-1 bytes to themselves and the rest to code points from U+0100 upwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return [
        chr(256 + remapped.index(byte)) if byte in remapped else chr(byte)
        for byte in range(256)
    ]


def read_vocabulary(path: str) -> str:
    """Load a vocabulary as tokenizer JSON.

    The JSON is serialized with the tasks, so executors do not need access to the file.
    """
    content = Path(path).read_text(encoding="utf-8")
    if path.endswith(".tiktoken"):
        return _ranks_to_tokenizer_json(content)
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_supported
        or config.get("normalizer")
    ):
        raise ValueError(
            f"{path} is not a byte-level vocabulary that leaves texts unchanged"
        )
    return content


def _ranks_to_tokenizer_json(content: str) -> str:
    """Convert tiktoken ranks to tokenizer JSON.

    tiktoken merges any adjacent pair that forms a token, so every split of a token into two known
    tokens becomes a merge rule.
    """
    byte_to_char = dict(enumerate(bytes_to_unicode()))
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(byte_to_char): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    merges = [
        (token[:i], token[i:])
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer.to_str()


class TokenTable:
    """Lookup table from token id to bytes, built by inverting the byte-to-character mapping."""

    def __init__(self, tokenizer_json: str):
        char_to_byte = {ord(char): byte for byte, char in enumerate(bytes_to_unicode())}
        config = json.loads(tokenizer_json)
        bytes_by_id = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        self._unknown = max(bytes_by_id) + 1
        replacement = "\N{REPLACEMENT CHARACTER}".encode()
        self._tokens = pa.array(
            [bytes_by_id.get(i, replacement) for i in range(self._unknown + 1)]
        )
        data, token_offsets = to_bytes(self._tokens)
        is_continuation = (data & 0xC0) == 0x80
        self.byte_counts = np.diff(token_offsets)
        self._characters_begun = np.diff(
            counts_to_offsets(~is_continuation)[token_offsets]
        ).astype(np.int32)
        self._begins_inside = is_continuation[token_offsets[:-1]]

    def offsets(self, id_lists: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return the start (inclusive) and end (exclusive) character offsets of each token."""
        ids, row_offsets = flatten_list_array(id_lists)
        char_counts = self._characters_begun[ids]
        char_offsets = counts_to_offsets(char_counts)
        ends = (
            char_offsets[1:]
            - np.repeat(char_offsets[row_offsets[:-1]], np.diff(row_offsets))
        ).astype(np.int32)
        starts = ends - char_counts - self._begins_inside[ids]
        return build_list_array(starts, row_offsets), build_list_array(
            ends, row_offsets
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to its concatenated bytes."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, token_offsets = to_bytes(self._tokens.take(ids))
        counts = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return from_bytes(data, token_offsets[counts_to_offsets(counts)], pa.binary())


class Encoder:
    """Tokenizer with a size-bounded cache of token ids per segment."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._byte_counts = get_token_table(tokenizer_json).byte_counts
        self._segments = pa.array([], pa.string())
        self._segment_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to the same ids that ``tokenizers`` produces for the unsplit text."""
        data, text_offsets = to_bytes(texts)
        is_split_point = _find_safe_split_points(data, text_offsets)
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        ids, id_offsets = flatten_list_array(
            self._look_up(from_bytes(data, split_points))
        )
        return build_list_array(
            ids, id_offsets[np.searchsorted(split_points, text_offsets)]
        )

    def _look_up(self, segments: pa.Array) -> pa.ListArray:
        # Evict the newest entries, since frequent segments tend to be cached first.
        while self._segments.nbytes + self._segment_ids.nbytes > _REMEMBERED_BYTES:
            keep_count = len(self._segments) * 3 // 4
            self._segments, self._segment_ids = (
                self._segments[:keep_count],
                self._segment_ids[:keep_count],
            )
        dict_array = segments.dictionary_encode()
        # Build the hash table on the few distinct input segments and probe it with the larger cache.
        dict_indices = (
            pc.index_in(self._segments, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1, np.int32)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(
            len(cache_misses)
        )
        ids = pa.concat_arrays([self._segment_ids, self._merge(cache_misses)])
        self._segments, self._segment_ids = (
            pa.concat_arrays([self._segments, cache_misses]),
            ids,
        )
        return ids.take(cache_indices[dict_array.indices.to_numpy()])

    def _merge(self, segments: pa.Array) -> pa.ListArray:
        """Tokenize segments in chunks, concatenated only where the pre-tokenizer will re-split."""
        data, offsets = to_bytes(segments)
        can_concat = _find_safe_split_points(data, offsets)[offsets]
        can_concat[::_SEGMENTS_PER_STRING] = False
        token_ids: list[int] = []
        for chunk in from_bytes(data, offsets[~can_concat]).to_pylist():
            token_ids += self._tokenizer.encode_batch_fast(
                [chunk], add_special_tokens=False
            )[0].ids
        ids = np.array(token_ids, np.int32)
        return build_list_array(
            ids, np.searchsorted(counts_to_offsets(self._byte_counts[ids]), offsets)
        )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Flag positions where the pre-tokenizer always splits: a space or newline before a word."""
    is_split_point = np.zeros(len(data) + 1, bool)
    whitespace_indices = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    is_split_point[whitespace_indices] = ~_WHITESPACE_LEAD_BYTE_MASK[
        data[whitespace_indices + 1]
    ]
    is_split_point[text_offsets - 1] = False
    return is_split_point


@lru_cache(maxsize=2)
def get_token_table(tokenizer_json: str) -> TokenTable:
    """Return the token table, cached per vocabulary and worker process."""
    return TokenTable(tokenizer_json)


@lru_cache(maxsize=1)
def get_encoder(tokenizer_json: str) -> Encoder:
    """Return the worker process's shared encoder, so its segment cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_json)
