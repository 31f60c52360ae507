from itertools import pairwise, product

import pyarrow as pa
import pytest
import regex

from plumewatch.llm.pre_tokens import PATTERN, pre_tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS

PARTS = ["'", "s", "re", "l", "d", "é", "1", ".", " ", "\n", "\N{IDEOGRAPHIC SPACE}"]


def split(texts, pattern=PATTERN):
    tokens, offsets = pre_tokenize(texts, pattern)
    tokens = [token.decode() for token in tokens.to_pylist()]
    return [tokens[start:end] for start, end in pairwise(offsets)]


def test_pre_tokenize_matches_regex_on_all_short_texts():
    texts = [
        "".join(parts) for size in range(6) for parts in product(PARTS, repeat=size)
    ]
    assert split(pa.array(texts)) == list(map(regex.compile(PATTERN).findall, texts))


@pytest.mark.parametrize("pattern", [PATTERN, r"\p{N}{1,3}|\P{N}+"])
@pytest.mark.parametrize(
    "texts",
    [
        [],
        [""],
        ["we'", "ve we'v", "", "e ", "I'm don't we've 12345"],
        EDGE_CASE_TEXTS[1:],
    ],
)
def test_matches_do_not_cross_text_boundaries(texts, pattern):
    sliced = pa.array(["before", *texts, "after"])[1:-1]
    assert split(sliced, pattern) == [regex.findall(pattern, text) for text in texts]
