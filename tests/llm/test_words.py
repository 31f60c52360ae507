import unicodedata

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumewatch.llm.arrays import argsort_hashes
from plumewatch.llm.frames import iter_slices
from plumewatch.llm.words import Words, decode_code_points
from tests.llm.corpora import EDGE_CASE_TEXTS, ascii_lower, words_of

TEXTS = st.lists(
    st.none() | st.text("aAzZ09 \t\n\x0b\r\x00\x1f.é́ß漢😀", max_size=90), max_size=6
)


def unpack_words(words):
    tokens = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_whitespace_tokens_share_hash_iff_equal(texts):
    words = Words.between_spaces(
        pa.array(["skipped", *texts, *EDGE_CASE_TEXTS], pa.string())[1:], lower=True
    )
    expected = [words_of(ascii_lower(text)) for text in texts + EDGE_CASE_TEXTS]
    assert unpack_words(words) == expected
    pairs = set(
        zip(
            words.hashes().tolist(),
            (word for doc_words in expected for word in doc_words),
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )
    assert words.joined(np.arange(len(words)), words.counts).to_pylist() == [
        " ".join(doc_words) for doc_words in expected
    ]


def test_letter_tokenization():
    texts = pa.array(["Don’t STOP—École, 42nd हिन्दी", None, "漢字かなabc。한국어 😀"])
    assert unpack_words(Words.of_letters(texts)) == [
        ["don", "t", "stop", "école", "42nd", "हिन्दी"],
        [],
        ["漢", "字", "か", "な", "abc", "한국어"],
    ]
    assert unpack_words(Words.of_letters(texts, digits=False))[0][4] == "nd"


def test_decodes_all_code_points():
    text = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if unicodedata.category(chr(code_point)) != "Cs"
    )
    data = np.frombuffer(text.encode(), np.uint8)
    code_points, widths = decode_code_points(data, np.flatnonzero(data >> 6 != 2))
    assert code_points.tolist() == list(map(ord, text)) and widths.sum() == len(data)


def test_slices_cover_all_rows_and_split_after_long_rows():
    texts = pa.array(["ab", None, "c" * 50, "", "de", "fg"])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_slices(texts, 10)
    ] == [(0, 3), (3, 6)]
    assert not list(iter_slices(texts[:0]))


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_argsort_hashes_is_exact_for_values_differing_in_low_bits(values):
    assert [values[i] for i in argsort_hashes(np.array(values, np.uint64))] == sorted(
        values
    )
