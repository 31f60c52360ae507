import os
import struct
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from plumewatch.llm import bpe
from plumewatch.llm.bpe import PATTERN, Vocabulary, decode_tokens, encode_texts
from plumewatch.llm.perfect_hash import PerfectHash
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents
from tests.samples import make_df

TEXTS = [
    *EDGE_CASE_TEXTS,
    "I'm sure they'll say it's 3.14159, DON'T you?  \n\n  <|endoftext|>   ",
    "=" * 20_001 + " " * 999,
    TextGenerator().text(20_000),
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


def make_tiktoken_encoding(vocabulary):
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def library(vocabulary):
    return make_tiktoken_encoding(vocabulary)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 64, 50_000])
def test_perfect_hash_is_minimal(n_keys):
    keys = np.random.default_rng(n_keys).integers(0, 2**64, n_keys, np.uint64)
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(n_keys))
    with pytest.raises(ValueError):
        PerfectHash(np.append(keys, keys[0]))


@settings(deadline=None)
@given(texts=st.lists(st.text("ab 'stE1\n\t.é漢😀\x1c\x85 ", max_size=60), max_size=4))
def test_encoding_matches_tiktoken(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library.encode_ordinary, texts)
    )


def test_tokenization_matches_tiktoken_for_assigned_code_points(vocabulary, library):
    """Skip code points unknown to Python, since whether they are letters depends on each library's Unicode version."""
    characters = [
        chr(code)
        for code in range(0x34000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn")
    ]
    texts = [f"a{character}'s 1{character}'d" for character in characters]
    actual = vocabulary.encode(pa.array(texts)).to_pylist()
    assert [
        text for text, ids in zip(texts, actual) if ids != library.encode_ordinary(text)
    ] == []


def test_encoding_matches_tiktoken_with_custom_rank_file_and_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 5)
    custom_vocab = Vocabulary.load(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )
    assert custom_vocab.encode(pa.array(TEXTS[1:])).to_pylist() == list(
        map(make_tiktoken_encoding(custom_vocab).encode_ordinary, TEXTS[1:])
    )


@pytest.mark.parametrize("packed", [False, True], ids=["arrays", "packed"])
def test_encode_decode_round_trip(spark, vocabulary, library, packed):
    rows = decode_tokens(
        encode_texts(make_documents(spark, TEXTS), vocabulary, packed), vocabulary
    ).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected_ids = library.encode_ordinary(row.text or "")
        assert row.token_ids == (
            struct.pack(f"<{len(expected_ids)}I", *expected_ids)
            if packed
            else expected_ids
        )
        assert row.decoded == (row.text or "").encode()


def test_null_and_unknown_ids_decode_to_replacement_character(spark, vocabulary):
    encoded_df = make_df(
        spark,
        [(None,), ([vocabulary.ranks[b"a"], None, -1, 10**6],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded.decode() for row in decode_tokens(encoded_df, vocabulary).collect()
    ] == ["", "a" + "�" * 3]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary({b"a": 0})
