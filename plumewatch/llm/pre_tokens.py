"""Split texts into pre-tokens, which byte-level BPE encodes independently.

Character classes follow the Unicode version of the installed `regex` package. Tokenizers with older Unicode tables
may split newer characters differently.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex

from plumewatch.llm.arrays import to_binary_array, get_binary_buffers, counts_to_offsets
from plumewatch.llm.words import SPACE, decode_code_points

# The split pattern used with the public 50,000-token rank files, and the contraction suffixes it matches.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION_SUFFIXES = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1


def pre_tokenize(
    texts: pa.Array, pattern: str = PATTERN
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pattern's matches across all texts and the offset of each text's first match.

    The default `PATTERN` uses a fast path that scans the whole batch's bytes without creating Python strings.
    """
    if pattern == PATTERN:
        data, text_starts = get_binary_buffers(texts)
        boundaries = _find_token_boundaries(data, text_starts)
        return to_binary_array(data, boundaries), np.searchsorted(
            boundaries, text_starts
        )
    matches = list(map(regex.compile(pattern).findall, texts.to_pylist()))
    return pa.array(chain.from_iterable(matches), pa.string()).view(
        pa.binary()
    ), counts_to_offsets(list(map(len, matches)))


def _find_token_boundaries(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets that delimit matches of `PATTERN`.

    A match is a run of one character class, with two exceptions. Whitespace followed by non-whitespace splits before
    its last character, which joins the next token if it is a plain space. An apostrophe at the start of a match forms
    one token with any of the `_CONTRACTION_SUFFIXES` that directly follows it.
    """
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_starts] = True
    is_token_start = is_text_boundary.copy()
    is_token_start[1:-1] |= classes[1:] != classes[:-1]

    last_whitespace = np.flatnonzero(
        (classes == _WHITESPACE_CLASS) & is_token_start[1:] & ~is_text_boundary[1:]
    )
    is_token_start[last_whitespace + 1] = data[last_whitespace] != SPACE
    while (is_continuation := data[last_whitespace] >> 6 == 2).any():
        last_whitespace -= is_continuation
    is_token_start[last_whitespace] = True

    suffix_starts = np.flatnonzero((data == ord("'")) & is_token_start[:-1]) + 1
    for suffix in _CONTRACTION_SUFFIXES:
        ends = suffix_starts
        for byte in suffix:
            ends = ends[~is_text_boundary[ends]]
            ends = ends[data[ends] == byte] + 1
        is_token_start[ends - len(suffix)], is_token_start[ends] = False, True
    return np.flatnonzero(is_token_start)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the index of the `_CHAR_CLASS_PATTERN` group that matches each byte's character."""
    code_points, widths = decode_code_points(data, np.flatnonzero(data >= 0xC0))
    unique_code_points, inverse_indices = np.unique(code_points, return_inverse=True)
    classes = _classify_code_points(range(0x80)).take(data, mode="clip")
    classes[data >= 0x80] = np.repeat(
        _classify_code_points(unique_code_points)[inverse_indices], widths
    )
    return classes


def _classify_code_points(code_points: Iterable[int]) -> np.ndarray:
    return np.array(
        [
            _CHAR_CLASS_PATTERN.match(chr(code_point)).lastindex
            for code_point in code_points
        ],
        np.uint8,
    )
