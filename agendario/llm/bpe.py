"""Byte-level BPE encoding and decoding using a merge ranks file."""

from __future__ import annotations

import struct
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agendario.functions.columns import ColumnOrName, to_column
from agendario.llm.batches import (
    MemoCache,
    WorkerSingleton,
    lengths_to_offsets,
    flatten,
    map_slices,
    split_at_offsets,
    to_valid_utf8,
)
from agendario.llm.pretokenize import PreTokenizer, character_classes
from agendario.llm.tables import with_struct_fields
from agendario.llm.vocabularies import read_ranks


def encode(df: DataFrame, ranks_path: str, text: ColumnOrName = "text") -> DataFrame:
    """Add a ``tokens`` column with each full text's token ``ids`` and starting byte ``offsets``.

    Special tokens are not recognized. Null or empty text yields no ids, and duplicate rows are
    encoded identically. Requires no shuffle and runs in O(n log n), even for one very long word.
    """
    ranks = read_ranks(ranks_path)
    char_classes = character_classes()
    encoder = WorkerSingleton(df.sparkSession, BpeEncoder, ranks, char_classes)
    schema = "ids array<int>, offsets array<int>"
    return df.withColumn(
        "tokens",
        map_slices(
            to_valid_utf8(text), lambda texts: encoder.get().encode(texts), schema
        ),
    )


def decode(
    df: DataFrame, ranks_path: str, ids: ColumnOrName = "tokens.ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column; null if any id is null or unknown.

    The result is binary because a subsequence of ids may end inside a multi-byte character.
    """
    decode_table = WorkerSingleton(
        df.sparkSession, _build_decode_table, read_ranks(ranks_path)
    )
    decoded = map_slices(
        to_column(ids), lambda id_lists: _decode(id_lists, decode_table.get()), "binary"
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(
    df: DataFrame, ranks_path: str, text: ColumnOrName = "text"
) -> DataFrame:
    """Encode and decode each text in the same worker, adding ``ids`` and ``decoded`` columns."""
    encoder = WorkerSingleton(
        df.sparkSession, BpeEncoder, read_ranks(ranks_path), character_classes()
    )

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = encoder.get().encode(texts).field("ids")
        decoded = _decode(ids, encoder.get().tokens)
        return pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    result = map_slices(
        to_valid_utf8(text), round_trip, "ids array<int>, decoded binary"
    )
    return with_struct_fields(df, result, "ids", "decoded")


def ids_in_byte_range(
    start: Column, end: Column, tokens: ColumnOrName = "tokens"
) -> Column:
    """Return the ids of tokens overlapping a byte range, so it can be decoded independently."""
    offsets = to_column(tokens)["offsets"]
    return F.filter(
        to_column(tokens)["ids"],
        lambda _, i: (offsets[i] < end)
        & F.coalesce(F.get(offsets, i + 1) > start, F.lit(True)),
    )


class BpeEncoder:
    """A BPE encoder that pre-tokenizes texts in batches and merges only uncached pieces."""

    def __init__(self, ranks: dict[bytes, int], char_classes: np.ndarray) -> None:
        self._splitter = PreTokenizer(char_classes)
        self.tokens = _build_decode_table(ranks)
        self._lengths = pc.binary_length(self.tokens).fill_null(0).to_numpy()
        self._memo = MemoCache(
            lambda pieces: [_pack_ids(merge_pairs(piece, ranks)) for piece in pieces]
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ``ids`` and byte ``offsets`` for each text."""
        data, text_offsets = flatten(texts)
        piece_offsets = self._splitter.cuts(data, text_offsets)
        encoded_pieces, piece_indices = self._memo.lookup(
            split_at_offsets(data, piece_offsets)
        )
        packed, packed_offsets = flatten(encoded_pieces.take(piece_indices))
        ids = packed.view("<i4")
        id_offsets = (
            packed_offsets[np.searchsorted(piece_offsets, text_offsets)] // ids.itemsize
        )
        byte_offsets = lengths_to_offsets(self._lengths.take(ids))[:-1] - text_offsets[
            :-1
        ].repeat(np.diff(id_offsets))
        list_arrays = [
            pa.ListArray.from_arrays(
                id_offsets.astype(np.int32), values.astype(np.int32)
            )
            for values in (ids, byte_offsets)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "offsets"])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merges remain."""
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    token_end = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if token_end[start] != middle or token_end[middle] != end:
            continue
        token_end[start], token_end[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], start, end))
        if end < size and (rank := get_rank(piece[start : token_end[end]])) is not None:
            heappush(heap, (rank, start, end, token_end[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(token_end) if end]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _build_decode_table(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes table, with null for unused ids and a trailing null for unknown ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        map(id_to_token.get, range(max(id_to_token) + 2)), pa.large_binary()
    )


def _decode(id_lists: pa.ListArray, decode_table: pa.Array) -> pa.Array:
    unknown_id = len(decode_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = decode_table.take(
        np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    grouped = pa.LargeListArray.from_arrays(
        offsets, token_bytes, mask=id_lists.is_null()
    )
    return pc.binary_join(grouped, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
