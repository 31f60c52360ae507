"""Byte-level BPE that matches tiktoken's output, using a two-tier lookup.

A regex splits texts into pre-tokens. Those already in the vocabulary, as most are in natural text, are looked up a
batch at a time through a minimal perfect hash. The rest are merged from their bytes using a linked list and a heap
of candidate pairs, so a pre-token of n bytes takes only O(n log n) time.
"""

from __future__ import annotations

import base64
import os
from array import array
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from plumewatch.llm.arrays import (
    to_binary_array,
    to_list_array,
    get_binary_buffers,
    flatten_lists,
    counts_to_offsets,
)
from plumewatch.llm.frames import broadcast_by_value, sliced_udf, sanitize_text
from plumewatch.llm.perfect_hash import PerfectHash
from plumewatch.llm.pre_tokens import PATTERN, pre_tokenize
from plumewatch.llm.words import hash_spans

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
MAX_TOKENS = 1 << 21
MEMO_ENTRIES = 1 << 19
MAX_CACHED_PIECE_BYTES = 32


class Vocabulary:
    """Ranked BPE tokens, which must include every single byte. Ranks stay below `MAX_TOKENS` to allow broadcasting."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("the vocabulary lacks a single byte")
        by_rank = {rank: token for token, rank in ranks.items()}
        if (
            len(by_rank) < len(ranks)
            or not 0 <= min(by_rank) <= max(by_rank) < MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must be distinct and lie between 0 and {MAX_TOKENS - 1}"
            )
        self.ranks, self.pattern = ranks, pattern
        self.tokens = pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())
        keys = _hash_pieces(pa.array(list(ranks), pa.binary()))
        self._slots = PerfectHash(keys)
        self._rank_in_slot = np.empty(len(ranks), np.int32)
        self._rank_in_slot[self._slots.slots(keys)] = list(ranks.values())
        self._memo: dict[bytes, bytes] = {}

    @classmethod
    def load(cls, path: str | None = None, pattern: str = PATTERN) -> Vocabulary:
        """Load a `.tiktoken` rank file. Defaults to `DEFAULT_RANKS` in `$TOKENIZER_DIR`."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pre_tokens, offsets = pre_tokenize(texts, self.pattern)
        pieces = pre_tokens.dictionary_encode()
        ranks = self._rank_in_slot[self._slots.slots(_hash_pieces(pieces.dictionary))]
        is_miss = pc.not_equal(self.tokens.take(ranks), pieces.dictionary)
        get_cached = self._memo.get
        merged = [
            get_cached(piece) or self._remember(piece)
            for piece in pieces.dictionary.filter(is_miss).to_pylist()
        ]
        single_token_ids = to_binary_array(ranks, 4 * np.arange(len(ranks) + 1))
        ids_by_piece = pc.replace_with_mask(
            single_token_ids, is_miss, pa.array(merged, pa.binary())
        )
        packed, starts = get_binary_buffers(ids_by_piece.take(pieces.indices))
        return to_list_array(packed.view(np.int32), starts[offsets] // 4)

    def decode(self, token_ids: pa.ListArray | pa.BinaryArray) -> pa.BinaryArray:
        ids, counts = flatten_lists(
            token_ids
            if pa.types.is_list(token_ids.type)
            else _unpack_token_ids(token_ids)
        )
        ids = ids.fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        data, starts = get_binary_buffers(
            tokens.fill_null("\N{REPLACEMENT CHARACTER}".encode())
        )
        return to_binary_array(data, starts[counts_to_offsets(counts)])

    def merge(self, piece: bytes) -> list[int]:
        """Encode a piece by repeatedly merging the lowest-ranked adjacent pair, taking the leftmost on ties."""
        get_rank, size = self.ranks.get, len(piece)
        next_pos = [*range(1, size + 1), -1]
        prev_pos = [*range(-1, size)]
        pairs = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(pairs)
        while pairs:
            _, start, end = heappop(pairs)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
            if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
                heappush(pairs, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heappush(pairs, (rank, start, next_pos[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return ids

    def _remember(self, piece: bytes) -> bytes:
        packed = array("i", self.merge(piece)).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_BYTES:
            if len(self._memo) >= MEMO_ENTRIES:
                self._memo.clear()
            self._memo[piece] = packed
        return packed


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False
) -> DataFrame:
    """Add `token_ids`, encoding each row independently without special tokens. Null or empty text yields no tokens.

    The ids are an array or, with `packed`, a binary of little-endian 32-bit integers as training data loaders expect.
    """
    broadcast_vocab = broadcast_by_value(docs.sparkSession, vocabulary)

    def encode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return _pack_token_ids(ids) if packed else ids

    return docs.withColumn(
        "token_ids",
        sliced_udf(encode, "binary" if packed else "array<int>")(sanitize_text()),
    )


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `decoded` bytes from array or packed `token_ids`. Null decodes to empty, a null or unknown id to U+FFFD."""
    broadcast_vocab = broadcast_by_value(encoded.sparkSession, vocabulary)
    decode = sliced_udf(lambda ids: broadcast_vocab.value.decode(ids), "binary")
    return encoded.withColumn("decoded", decode("token_ids"))


def _pack_token_ids(token_ids: pa.ListArray) -> pa.BinaryArray:
    ids, counts = flatten_lists(token_ids)
    return to_binary_array(ids.to_numpy().astype("<u4"), 4 * counts_to_offsets(counts))


def _unpack_token_ids(token_ids: pa.BinaryArray) -> pa.ListArray:
    data, offsets = get_binary_buffers(token_ids.fill_null(b""))
    if (offsets % 4).any():
        raise ValueError("packed token ids take four bytes each")
    return to_list_array(data.view("<i4"), offsets // 4)


def _hash_pieces(pieces: pa.BinaryArray) -> np.ndarray:
    data, offsets = get_binary_buffers(pieces)
    return hash_spans(data, offsets[:-1], offsets[1:])
