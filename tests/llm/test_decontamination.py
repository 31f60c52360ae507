import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumewatch.llm.arrays import distinct
from plumewatch.llm.decontamination import (
    LeakConfig,
    drop_contaminated,
    find_leaks,
    longest_common_subsequence,
)
from plumewatch.llm.latent_space import LatentConfig, Passages, fit_projection
from plumewatch.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents
from tests.samples import make_df

ITEMS_SCHEMA = "item_id bigint, text string"
TERMS = st.lists(st.integers(0, 4), max_size=80)


def collect_leaks_by_id(leaks_df):
    return {
        row.doc_id: [leak.item_id for leak in row.leaks]
        for row in leaks_df.where("contaminated").collect()
    }


@settings(deadline=None)
@given(TERMS, TERMS)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_term in left:
        prev_row, row = row, [0]
        for j, right_term in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_term == right_term
                else max(prev_row[j + 1], row[-1])
            )
    assert longest_common_subsequence(left, right) == row[-1]


def test_randomized_svd_approximates_top_components_of_exact_svd(spark):
    generator = TextGenerator(n_words=150)
    config = LatentConfig(stride=4, rank=3, oversampling=25, corpus_share=0.999)
    texts = [generator.text(1, 60) for _ in range(300)]
    query_texts = pa.array([generator.text(400)])
    vocabulary = pd.Index(distinct(Words.of_letters(query_texts).hashes()))
    corpus, queries = (
        Passages(text_array, vocabulary, 4)
        for text_array in (pa.array(texts), query_texts)
    )
    counts = np.vstack(
        [
            passages.times(np.eye(queries.n_columns))[:, 1:]
            for passages in (corpus, queries)
        ]
    )
    idf = 1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))

    components = (
        fit_projection(make_documents(spark, texts), queries, vocabulary, config)[1:]
        / idf[:, None]
    )
    assert components.T @ components == pytest.approx(np.eye(3), abs=1e-4)
    tfidf = counts[: len(corpus)] * idf
    assert np.linalg.norm(tfidf @ components, axis=0) == pytest.approx(
        np.linalg.svdvals(tfidf)[:3], rel=0.15
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 60_000], ids=["one block", "several blocks"]
)
def test_detects_exact_and_edited_leaks_at_any_position_without_false_positives(
    spark, block_bytes
):
    generator = TextGenerator()
    items = [generator.text(14, 90) for _ in range(250)]
    transforms = [
        str,
        lambda text: text.upper().replace(" ", " ,\n"),
        lambda text: generator.edited(text, len(text) // 60),
    ]
    contaminated = [
        f"{generator.text(0, 200)} {transforms[i % 3](item)} {generator.text(0, 200)}"
        for i, item in enumerate(items)
    ]
    contaminated[0] = f"{generator.text(60_000)} {items[0]}"
    short_overlaps = [
        f"{generator.text(50)} {' '.join(item.split()[:7])} {generator.text(50)}"
        for item in items[:50]
    ]
    docs_df = make_documents(
        spark,
        contaminated
        + short_overlaps
        + [generator.text(10, 400) for _ in range(200)]
        + EDGE_CASE_TEXTS,
    )
    leaks_df = find_leaks(
        docs_df,
        make_df(spark, list(enumerate(items)), ITEMS_SCHEMA),
        LeakConfig(block_bytes=block_bytes),
    )
    assert collect_leaks_by_id(leaks_df) == {i: [i] for i in range(len(items))}


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    generator = TextGenerator()
    question = [f"w{i}" for i in range(40)]
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    docs_df = make_documents(
        spark,
        [
            f"{generator.text(70)} {paraphrase} {answer}"
            for answer in ("It is: Forty-two.", "It is six.")
        ],
    )
    benchmark_df = make_df(
        spark,
        [("q1", " ".join(question), "forty two")],
        "item_id string, text string, answer string",
    )
    assert [
        row.leaks for row in sorted(find_leaks(docs_df, benchmark_df).collect())
    ] == [[("q1", 0.6, True)], []]


def test_drop_contaminated_handles_edge_case_items_and_ids(spark):
    item = TextGenerator().text(30)
    docs_df = make_documents(
        spark,
        [
            (None, item),
            (1, item),
            (1, item),
            (1, "the same id"),
            (2, None),
            (3, "too short"),
        ],
    )
    benchmark_df = make_df(
        spark,
        [(None, item), (None, item), (1, None), (2, ""), (3, "too short")],
        ITEMS_SCHEMA,
    )
    assert sorted(drop_contaminated(docs_df, benchmark_df).collect()) == [
        (1, "the same id"),
        (2, None),
        (3, "too short"),
    ]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 6
