import pytest
from pyspark.sql import functions as F

from plumewatch.llm.winnowing import (
    CHARACTER_SEPARATOR,
    Winnowing,
    format_fingerprint,
    fingerprint_documents,
    jaccard_similarity,
    matching_positions,
)
from tests.llm.corpora import TextGenerator, make_documents
from tests.samples import make_df

MASK = (1 << 64) - 1


def reference_rolling_hashes(token_hashes, k):
    """Compute k-gram hashes with a cyclic polynomial rolling hash, sliding one token at a time."""

    def rotate_left(value, steps):
        steps = 7 * steps % 64
        return ((value & MASK) << steps | (value & MASK) >> 64 - steps) & MASK

    state, gram_hashes = 0, []
    for i, token_hash in enumerate(token_hashes):
        state = (
            rotate_left(state, 1)
            ^ token_hash & MASK
            ^ (rotate_left(token_hashes[i - k], k) if i >= k else 0)
        )
        gram_hashes.append(state - (state >> 63 << 64))
    return gram_hashes[k - 1 :] or gram_hashes[-1:]


def reference_winnow(gram_hashes, window):
    starts = range(max(len(gram_hashes) - window + 1, bool(gram_hashes)))
    windows = (range(start, min(start + window, len(gram_hashes))) for start in starts)
    return [
        (gram_hashes[i], i)
        for i in sorted(
            {
                min(positions, key=lambda i: (gram_hashes[i], -i))
                for positions in windows
            }
        )
    ]


@pytest.mark.parametrize(("k", "window"), [(4, 8), (1, 1), (7, 3), (10, 4)])
def test_fingerprints_match_reference_rolling_hash(spark, k, window):
    generator = TextGenerator(k)
    texts = [generator.text(length) for length in [*range(22), 3000]] + [
        "a " * 40,
        "a b " * 20,
        "a a a b " * 12,
    ]
    token_hashes_col = F.transform(
        F.array_remove(F.split("text", " "), ""), lambda token: F.xxhash64(token)
    )
    result_df = fingerprint_documents(
        make_documents(spark, texts), Winnowing(k, window)
    ).select(token_hashes_col, "fingerprint")
    for token_hashes, fingerprint in result_df.collect():
        assert fingerprint == reference_winnow(
            reference_rolling_hashes(token_hashes, k), window
        )


def test_ties_select_rightmost_position(spark):
    row = fingerprint_documents(
        make_documents(spark, ["a " * 8]), Winnowing(2, 4)
    ).first()
    assert [entry.position for entry in row.fingerprint] == [3, 4, 5, 6]


def test_locates_shared_passages_at_guarantee_threshold(spark):
    generator_a = TextGenerator(1)
    generator_b = TextGenerator(2, "ob ul ex ym")
    winnowing = Winnowing()
    rows = []
    for prefix_len in range(150):
        passage = generator_a.text(winnowing.k + winnowing.window - 1)
        rows.append(
            (
                prefix_len,
                f"{generator_a.text(prefix_len)} {passage} {generator_a.text(0, 30)}",
                f"{generator_b.text(0, 30)} {passage}",
            )
        )
    fingerprint_cols = (winnowing.fingerprint(F.col(name)) for name in ("a", "b"))
    result_df = make_df(spark, rows, "n int, a string, b string").select(
        "n", matching_positions(*fingerprint_cols)
    )
    for prefix_len, positions in result_df.collect():
        assert positions and all(
            prefix_len <= position < prefix_len + winnowing.window
            for position in positions
        )


def test_matching_positions_equal_set_lookup_for_long_repetitive_and_empty_texts(spark):
    generator = TextGenerator()
    long_text = generator.text(200_000)
    pairs = [
        (long_text, generator.edited(long_text, 500)),
        ("a b " * 99, "a b " * 9),
        ("a " * 30, "b"),
        ("", "a"),
        ("a", ""),
    ]
    pairs_df = make_df(spark, pairs, "a string, b string")
    pairs_df = pairs_df.select(
        *(Winnowing().fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    for left, right, positions in pairs_df.select(
        "a", "b", matching_positions(F.col("a"), F.col("b"))
    ).collect():
        right_hashes = {entry.hash for entry in right}
        assert positions == [
            entry.position for entry in left if entry.hash in right_hashes
        ]


def test_similarity_ignores_case_and_punctuation_and_reflects_overlap(spark):
    generator = TextGenerator()
    text = generator.text(900)
    pairs = [
        (text, text.upper().replace(" ", ",\n")),
        (text, " ".join(text.split()[:600] + generator.words(300))),
        (text, generator.text(900)),
        ("", "..."),
        ("", "word"),
    ]
    left, right = (Winnowing().fingerprint(F.col(name)) for name in "ab")
    result_df = make_df(spark, pairs, "a string, b string").select(
        jaccard_similarity(left, right),
        format_fingerprint(left) == format_fingerprint(right),
    )
    assert result_df.collect() == [
        (1, True),
        (pytest.approx(0.5, abs=0.1), False),
        (0, False),
        (1, True),
        (0, False),
    ]


def test_supports_character_level_tokens(spark):
    result_df = fingerprint_documents(
        make_documents(spark, ["漢字, 😀😀 ab", None]),
        Winnowing(1, 1, CHARACTER_SEPARATOR),
    )
    assert sorted(result_df.select("doc_id", F.size("fingerprint")).collect()) == [
        (0, 6),
        (1, 0),
    ]


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    fingerprint_documents(spark.range(3).selectExpr("string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
