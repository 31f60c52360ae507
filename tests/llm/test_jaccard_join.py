from fractions import Fraction

import pytest

from plumewatch.llm import jaccard_join, set_relations
from plumewatch.llm.jaccard_join import drop_near_duplicates, link_similar
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    make_documents,
    words_of,
)
from tests.support import sorted_rows

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_components(texts, shingle_size, threshold):
    """Compute all-pairs Jaccard similarity and label each connected component with its minimum document ID."""
    tokenized = [words_of(ascii_lower(text)) for text in texts]
    min_similarity = Fraction(str(threshold))
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized
    ]
    links = [
        [
            b
            for b, right in enumerate(shingle_sets)
            if left and len(left & right) >= min_similarity * len(left | right)
        ]
        for left in shingle_sets
    ]
    labels = list(range(len(shingle_sets)))
    while labels != (
        new_labels := [
            min(labels[b] for b in [a, *neighbors]) for a, neighbors in enumerate(links)
        ]
    ):
        labels = new_labels
    return [
        (a, len(shingle_sets[a]), labels[a], max(len(neighbors) - 1, 0))
        for a, neighbors in enumerate(links)
    ]


def make_near_duplicate_texts(generator):
    """Generate star and chain clusters of edits, duplicates, texts sharing a passage, and short five-word-vocabulary texts."""
    texts, passage = [], generator.text(70)
    for _ in range(8):
        chain = [generator.text(30, 150)]
        for _ in range(8):
            chain.append(generator.edited(chain[-1], 2))
        texts += chain + [
            generator.edited(chain[0], n_edits % 4) for n_edits in range(12)
        ]
    texts += [
        f"{generator.text(0, 9)} {passage} {generator.text(0, 9)}" for _ in range(50)
    ]
    texts += [
        " ".join(generator.random.choices("abcde", k=generator.random.randint(1, 7)))
        for _ in range(70)
    ]
    generator.random.shuffle(texts)
    return texts + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.35)])
def test_links_and_components_match_brute_force(spark, size, threshold):
    texts = make_near_duplicate_texts(TextGenerator(size))
    result_df = link_similar(make_documents(spark, texts), size, threshold).select(
        COLUMNS
    )
    assert sorted_rows(result_df) == brute_force_components(texts, size, threshold)


def test_splitting_bundles_and_lists_preserves_links(spark, monkeypatch):
    for module, name, value in [
        (jaccard_join, "LIST_ENTRIES", 4),
        (jaccard_join, "BUNDLE_SETS", 7),
        (set_relations, "BUNDLE_SETS", 3),
        (set_relations, "_PROBES_AT_ONCE", 50),
        (set_relations, "_SHINGLES_AT_ONCE", 2),
    ]:
        monkeypatch.setattr(module, name, value)
    texts = make_near_duplicate_texts(TextGenerator(9))
    assert sorted_rows(
        link_similar(make_documents(spark, texts), 2, 0.8).select(COLUMNS)
    ) == brute_force_components(texts, 2, 0.8)


def test_grouping_dense_clusters_preserves_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD_SETS", 4)
    monkeypatch.setattr(set_relations, "BUNDLE_SETS", 3)
    texts = make_near_duplicate_texts(TextGenerator(4))
    result_df = link_similar(
        make_documents(spark, texts), 3, 0.85, count_links=False
    ).drop("text")
    assert sorted_rows(result_df) == [
        row[:3] for row in brute_force_components(texts, 3, 0.85)
    ]


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    generator = TextGenerator()
    captured_dfs = []
    original_fn = jaccard_join._answers
    monkeypatch.setattr(
        jaccard_join,
        "_answers",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    base_text = generator.text(300)
    docs_df = make_documents(
        spark, [generator.edited(base_text, 2) for _ in range(5000)]
    )
    assert [row.doc_id for row in drop_near_duplicates(docs_df).collect()] == [0]
    assert captured_dfs[0].isEmpty()


def test_threshold_is_inclusive_and_ids_may_be_null_or_duplicated(spark):
    ten_words = "a b c d e f g h i j"
    rows = [
        (5, ten_words),
        (4, ten_words[:-2]),
        (3, f"{ten_words[2:]} k"),
        (None, ten_words),
        (None, "x"),
        (7, "y"),
        (7, "y"),
        (7, "z"),
    ]
    assert sorted_rows(
        link_similar(make_documents(spark, rows), 1, 0.9).select(COLUMNS)
    ) == [
        (3, 10, 3, 0),
        (4, 9, 4, 2),
        (5, 10, 4, 2),
        (7, 1, 7, 0),
        (7, 1, 7, 1),
        (7, 1, 7, 1),
        (None, 1, None, 0),
        (None, 10, 4, 2),
    ]


def test_dedup_keeps_one_row_per_component(spark):
    text = TextGenerator().text(200)
    rows = [
        (9, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, "alone"),
        (5, None),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(make_documents(spark, rows))
    assert sorted_rows(deduped_df) == [
        (2, f"{text} more"),
        (4, "alone"),
        (5, None),
        (6, None),
    ]


def test_dedup_keeps_min_text_when_ids_tie_or_are_all_null(spark):
    text_a = TextGenerator(1).text(200)
    text_b = TextGenerator(2).text(200)
    rows = [
        (1, f"{text_a} b"),
        (1, f"{text_a} a"),
        (3, text_a),
        (None, f"{text_b} b"),
        (None, f"{text_b} a"),
        (None, "alone"),
    ]
    deduped_rows = drop_near_duplicates(make_documents(spark, rows * 2)).collect()
    assert len(deduped_rows) == 3 and set(deduped_rows) == {
        (1, f"{text_a} a"),
        (None, f"{text_b} a"),
        (None, "alone"),
    }
