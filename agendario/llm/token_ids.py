"""Encode text with a pretrained tokenizer, packing the ids as little-endian uint32 binary."""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from agendario.functions.columns import ColumnOrName
from agendario.llm.batches import (
    MemoCache,
    WorkerSingleton,
    flatten,
    map_slices,
    split_at_offsets,
    to_valid_utf8,
)
from agendario.llm.vocabularies import read_vocabulary

ID_DTYPE = np.dtype("<u4")

TokenEncoder = Callable[[pa.Array], pa.Array]

# Limits memory use: the tokenizer's output takes about a kilobyte per word.
_WORDS_PER_CALL = 2048


def token_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> TokenEncoder:
    """Build an encoder from a ``tokenizers`` file, for use inside a task.

    It tokenizes each text without truncation and appends ``end_id``. No other special tokens are
    added, and special token strings in the input are treated as ordinary text. Null or empty text
    encodes to just ``end_id``.
    """
    encoder = WorkerSingleton(
        spark, CachingTokenizer, read_vocabulary(tokenizer_path), end_id
    )
    return lambda texts: encoder.get().encode(texts)


def token_ids(
    spark: SparkSession,
    tokenizer_path: str,
    end_id: int,
    text_col: ColumnOrName = "text",
) -> Column:
    """Return a column of packed token ids, as produced by ``token_encoder``."""
    return map_slices(
        to_valid_utf8(text_col), token_encoder(spark, tokenizer_path, end_id), "binary"
    )


class CachingTokenizer:
    """Tokenizer wrapper that caches ids per distinct word when that cannot change the output."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        # Disable tokenizer parallelism by default: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _uses_byte_level_pretokenizer(json.loads(tokenizer_json))
        self._end = struct.pack("<I", end_id)
        self._memo = MemoCache(self._tokenize)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        data, text_offsets = flatten(texts)
        split_offsets = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        encoded, indices = self._memo.lookup(split_at_offsets(data, split_offsets))
        packed, word_offsets = flatten(encoded.take(indices))
        ids = split_at_offsets(
            packed, word_offsets[np.searchsorted(split_offsets, text_offsets)]
        ).cast(pa.binary())
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        packed = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            texts = [word.decode() for word in words[start : start + _WORDS_PER_CALL]]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            packed += [
                struct.pack(f"<{len(encoding)}I", *encoding.ids)
                for encoding in encodings
            ]
        return packed


def _uses_byte_level_pretokenizer(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer splits, regardless of Unicode version.

    A boundary falls between an ASCII letter and a following ASCII non-letter, and before a space
    or line feed that is followed by a character that cannot be whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_ascii = data < 0x80
    # In UTF-8, non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    is_non_whitespace = (data > 0x20) & (data != 0xC2) & (data - np.uint8(0xE1) > 2)
    is_non_whitespace[text_offsets[text_offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
    is_boundary[:-2] |= ((data == ord(" ")) | (data == ord("\n")))[
        :-1
    ] & is_non_whitespace[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
