"""Tokenize and hash batches of text directly on their UTF-8 bytes, without creating Python strings."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from plumewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_binary_buffers,
    mix64,
    counts_to_offsets,
    concat_ranges,
)

SPACE = 0x20
# Kana and Han code point ranges. These scripts are written without spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_MAX_VECTORIZED_HASH_BYTES = 64


@dataclass
class Words:
    """A tokenized batch of texts, stored as byte spans in a shared buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `text_starts[t]` and word `offsets[t]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __post_init__(self) -> None:
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split texts on ASCII whitespace. `lower` lowercases A-Z only."""
        data, text_starts = _join_with_spaces(texts)
        if lower:
            data = data + (data - ord("A") < 26).view(np.uint8) * np.uint8(32)
        boundaries = np.flatnonzero(
            np.diff((data != SPACE) & (data - 9 > 4), prepend=False)
        )
        return cls(data, text_starts, boundaries[::2].copy(), boundaries[1::2].copy())

    @classmethod
    def of_letters(cls, texts: pa.Array, digits: bool = True) -> Words:
        """Tokenize texts into lowercase sequences of Unicode letters, combining marks and, optionally, digits."""
        data, text_starts = _join_with_spaces(pc.utf8_lower(texts))
        is_word_byte = data - ord("a") < 26
        if digits:
            is_word_byte |= data - ord("0") < 10
        lead_offsets = np.flatnonzero(data >= 0xC0)
        codes, widths = decode_code_points(data, lead_offsets)
        unique_codes, inverse = np.unique(codes, return_inverse=True)
        categories = "LMN" if digits else "LM"
        is_word_char = np.array(
            [unicodedata.category(chr(c))[0] in categories for c in unique_codes], bool
        )[inverse]
        is_word_byte[
            concat_ranges(lead_offsets[is_word_char], widths[is_word_char])
        ] = True

        boundaries = np.diff(is_word_byte, prepend=False)
        is_unspaced = np.logical_or.reduce(
            [(codes >= low) & (codes <= high) for low, high in UNSPACED_SCRIPT_RANGES]
        )
        boundaries[lead_offsets[is_unspaced]] = boundaries[
            lead_offsets[is_unspaced] + widths[is_unspaced]
        ] = True
        boundaries = np.flatnonzero(boundaries)
        start_indices = np.flatnonzero(is_word_byte[boundaries])
        return cls(
            data, text_starts, boundaries[start_indices], boundaries[start_indices + 1]
        )

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each window of `size` words within a text, and the window count per text."""
        counts = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.StringArray:
        """Join the selected words with single spaces, using the next `counts[i]` words for output string `i`."""
        offsets = counts_to_offsets(counts)
        needs_space = np.ones(len(word_indices), bool)
        needs_space[offsets[1:][counts > 0] - 1] = False
        starts = self.starts[word_indices]
        lengths = self.ends[word_indices] - starts + needs_space
        byte_offsets = counts_to_offsets(lengths)
        data = self.data[concat_ranges(starts, lengths)]
        data[byte_offsets[1:][needs_space] - 1] = SPACE
        return to_binary_array(data, byte_offsets[offsets]).view(pa.string())


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Short ranges are hashed in vectorized passes of eight bytes each."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(
        (chunks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_HASH_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of `size` values starting at each position, zero-padding past the end of the array."""
    ngram_hashes = hashes.copy()
    for offset in range(1, size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes[:-offset] += hashes[offset:]
    return mix64(ngram_hashes)


def decode_code_points(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points starting at the given byte offsets, and their byte widths. `data` must be valid UTF-8."""
    codes = data[offsets].astype(np.int64)
    widths = 1 + (codes >= 0xC0) + (codes >= 0xE0) + (codes >= 0xF0)
    codes &= 0xFF >> widths
    for byte_index in (1, 2, 3):
        pending = np.flatnonzero(widths > byte_index)
        codes[pending] = (
            codes[pending] << 6 | data[offsets[pending] + byte_index] & 0x3F
        )
    return codes, widths


def _join_with_spaces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' bytes and offsets, appending a space to each text so that words cannot span two texts."""
    return get_binary_buffers(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
