"""Byte-level BPE encoding and decoding from a ranks file, with tiktoken-compatible token ids.

The pretokenizer splits each block of texts into pieces. Each task keeps a bounded cache of encoded
pieces and only runs BPE merges on cache misses.
"""

import base64
import heapq
import re
from array import array
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from firmlink.llm.blocks import (
    to_list_array,
    to_binary_array,
    get_bytes_and_offsets,
    map_texts,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_starts,
    iter_text_parts,
)
from firmlink.llm.documents import sanitized_text
from firmlink.llm.pretokenizer import Pretokenizer

OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "token_starts": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}

_TOKEN_ID_DTYPE = np.dtype("<i4")
_NO_MERGE = np.iinfo(_TOKEN_ID_DTYPE).max

# Longer pieces are rare. They are merged individually using a heap and are not cached.
_SHORT_PIECE_BYTES = 48
_CACHED_PIECES = 400_000

# A piece always starts at the last whitespace before a non-whitespace character, so it is safe to split there.
_PIECE_START_PATTERN = re.compile(r"(?=[ \t-\r]\S)")


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    outputs: Sequence[str] = ("token_ids", "token_starts"),
) -> DataFrame:
    """Encode each row without special tokens, returning ``doc_id``, ``n_tokens`` and ``outputs``.

    ``token_ids`` holds the ids and ``token_starts`` their byte offsets in the text. ``packed_ids``
    holds the ids as little-endian 32-bit integers, and ``decoded`` the decoded bytes.
    ``ranks_path`` is a local file on the driver with one Base64 token and its rank per line.

    Null and empty texts have no tokens, and texts may have any length. Rows are encoded independently,
    including duplicates and rows with a null id. Empty input produces empty output.
    """
    codec = BpeCodec(read_ranks(ranks_path))

    def encode(texts: pa.Array) -> list:
        ids, offsets = codec.encode(texts)
        output_builders = {
            "token_ids": lambda: to_list_array(ids, offsets),
            "token_starts": lambda: to_list_array(
                codec.token_starts(ids, offsets), offsets
            ),
            "packed_ids": lambda: to_binary_array(
                ids, offsets * _TOKEN_ID_DTYPE.itemsize
            ),
            "decoded": lambda: codec.decode(ids, offsets),
        }
        return [np.diff(offsets), *(output_builders[name]() for name in outputs)]

    schema = ", ".join(
        ["n_tokens long", *(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)]
    )
    return map_texts(docs.select("doc_id", sanitized_text()), encode, schema)


def decode_documents(encoded_docs: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. Null is treated as empty; unknown ids raise."""
    codec = BpeCodec(read_ranks(ranks_path))

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return codec.decode(id_lists.flatten(), offsets).cast(pa.binary())

    return encoded_docs.withColumn("decoded", decode("token_ids"))


def read_ranks(path: str) -> dict[bytes, int]:
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BpeCodec:
    """BPE encoder and decoder for text blocks. Token ids are stored as a flat array with per-text offsets."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._pretokenizer = Pretokenizer()
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], _TOKEN_ID_DTYPE
        )
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = zip(
            *map(self._encode_part, iter_text_parts(texts, _PIECE_START_PATTERN))
        )
        return np.concatenate(ids), sum(offsets)

    def decode(self, ids: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
        data, token_offsets = get_bytes_and_offsets(self._tokens.take(ids))
        return to_binary_array(data, token_offsets[offsets])

    def token_starts(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        starts = sizes_to_offsets(pc.binary_length(self._tokens).to_numpy().take(ids))
        return starts[:-1] - np.repeat(starts[offsets[:-1]], np.diff(offsets))

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Merge table: an index of all mergeable id pairs and the ranks of the merged tokens."""
        ranks = self._ranks
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        return pd.Index(list(merges), dtype=np.int64), np.array(
            [*merges.values(), _NO_MERGE], _TOKEN_ID_DTYPE
        )

    def _encode_part(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, first_piece_indices = self._pretokenizer.split(texts)
        pieces = pc.dictionary_encode(pieces)
        packed, offsets = get_bytes_and_offsets(
            self._packed_ids(pieces.dictionary).take(pieces.indices)
        )
        return (
            packed.view(_TOKEN_ID_DTYPE),
            offsets[first_piece_indices] // _TOKEN_ID_DTYPE.itemsize,
        )

    def _packed_ids(self, unique_pieces: pa.Array) -> pa.Array:
        pieces = unique_pieces.to_numpy(zero_copy_only=False).tolist()
        if len(self._cache) > _CACHED_PIECES or not self._cache:
            self._cache = {
                token: rank.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little")
                for token, rank in self._ranks.items()
            }
        packed = list(map(self._cache.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        short_pieces = [
            pieces[i] for i in cache_misses if len(pieces[i]) <= _SHORT_PIECE_BYTES
        ]
        if short_pieces:
            self._cache.update(zip(short_pieces, self._merge_together(short_pieces)))
        for i in cache_misses:
            packed[i] = self._cache.get(pieces[i]) or self._merge_alone(pieces[i])
        return pa.array(packed, pa.large_binary())

    def _merge_together(self, pieces: list[bytes]) -> np.ndarray:
        """Apply BPE to a batch. Each pass merges the leftmost lowest-rank pair in every unfinished piece."""
        data, offsets = get_bytes_and_offsets(pa.array(pieces, pa.binary()))
        pairs, merged_ids = self._pairs
        ids = self._byte_ids.take(data)
        piece_indices = offsets_to_parent_indices(offsets)
        is_token_start = np.ones(len(ids), bool)
        active = np.arange(len(ids))
        while len(active):
            active_ids = ids[active]
            starts = find_run_starts(piece_indices[active])
            sizes = np.diff(starts, append=len(active))
            ranks = merged_ids[
                pairs.get_indexer(
                    active_ids.astype(np.int64) << 32 | np.roll(active_ids, -1)
                )
            ]
            ranks[starts - 1] = _NO_MERGE
            best_merges = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(active)), starts
            )
            can_merge = best_merges >> 32 != _NO_MERGE
            merge_positions = best_merges[can_merge] & 0xFFFFFFFF
            ids[active[merge_positions]] = ranks[merge_positions]
            is_token_start[active[merge_positions + 1]] = False
            active = active[np.repeat(can_merge, sizes) & is_token_start[active]]
        packed = to_binary_array(
            ids[is_token_start],
            sizes_to_offsets(is_token_start)[offsets] * _TOKEN_ID_DTYPE.itemsize,
        )
        return packed.to_numpy(zero_copy_only=False)

    def _merge_alone(self, piece: bytes) -> bytes:
        """Apply BPE to one piece in O(n log n), using a heap and a linked list indexed by byte offset."""
        size = len(piece)
        next_start = array("i", range(1, size + 2))
        prev_start = array("i", range(-1, size))
        # A heap entry is stale if its rank no longer matches the current pair rank at its position.
        pair_ranks = array("i", [_NO_MERGE]) * size
        heap = []

        def push_candidate(start: int) -> None:
            middle = next_start[start]
            pair_ranks[start] = (
                self._ranks.get(piece[start : next_start[middle]], _NO_MERGE)
                if middle < size
                else _NO_MERGE
            )
            if pair_ranks[start] != _NO_MERGE:
                heapq.heappush(heap, pair_ranks[start] << 32 | start)

        for start in range(size):
            push_candidate(start)
        while heap:
            rank, start = divmod(heapq.heappop(heap), 2**32)
            if pair_ranks[start] == rank:
                middle = next_start[start]
                end = next_start[middle]
                next_start[start], prev_start[end], pair_ranks[middle] = (
                    end,
                    start,
                    _NO_MERGE,
                )
                push_candidate(start)
                if start:
                    push_candidate(prev_start[start])
        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_start[start]]])
            start = next_start[start]
        return np.array(ids, _TOKEN_ID_DTYPE).tobytes()
