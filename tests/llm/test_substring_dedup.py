import pytest

from plumewatch.llm import substring_dedup
from plumewatch.llm.substring_dedup import (
    remove_repeated_spans,
    find_repeated_walks,
    split_into_unitigs,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents, words_of
from tests.support import sorted_rows


def reference_substring_dedup(texts, window):
    seen, results = set(), []
    for doc_id, words in enumerate(map(words_of, texts)):
        removed = set()
        for start in range(len(words) - window + 1):
            if (span := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(span)
        kept_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), kept_text))
    return results


def make_overlapping_texts(generator):
    """Generate texts with shared excerpts in varying contexts, near-duplicates and internal repetition."""
    passages = [generator.words(90) for _ in range(4)]

    def sample_excerpt():
        start = generator.random.randrange(60)
        return " ".join(
            generator.random.choice(passages)[
                start : start + generator.random.randint(15, 60)
            ]
        )

    texts = [
        " \n".join(f"{sample_excerpt()} {generator.text(0, 2)}" for _ in range(3))
        for _ in range(40)
    ]
    texts += [
        generator.edited(text, n_edits) for text in texts[:8] for n_edits in range(3)
    ]
    texts += [
        " ".join(generator.random.choices("ab", [9, 1], k=120)) for _ in range(10)
    ]
    texts += [" ".join(passages[0][:period] * 9) for period in (3, 19, 20, 21)]
    generator.random.shuffle(texts)
    return texts + EDGE_CASE_TEXTS * 2


@pytest.mark.parametrize(
    ("window", "spare_bits"),
    [(20, 10), (2, 10), (5, -16)],
    ids=["long", "short", "colliding"],
)
def test_span_removal_matches_reference(spark, monkeypatch, window, spare_bits):
    monkeypatch.setattr(substring_dedup, "_SPARE_BITS", spare_bits)
    texts = make_overlapping_texts(TextGenerator(window))
    result_df = remove_repeated_spans(make_documents(spark, texts), window).drop("text")
    assert sorted_rows(result_df) == reference_substring_dedup(texts, window)


def test_nonbranching_paths_become_one_row_each(spark):
    docs = make_documents(spark, ["a b c d e f g", "a b c d e f g", "x c d e y"])
    unitigs_df = (
        split_into_unitigs(find_repeated_walks(docs, 3), 3)
        .filter("rank > 0")
        .select("rank", "start", "text")
    )
    assert sorted_rows(unitigs_df) == [
        (1, 0, "a b c d"),
        (1, 2, "c d e"),
        (1, 3, "d e f g"),
        (2, 1, "c d e"),
    ]


def test_null_ids_sort_last_and_duplicate_rows_get_same_result(spark):
    rows = [(None, "a b c"), (8, "a b c"), (8, "a b c"), (9, "A b c")]
    result_df = remove_repeated_spans(make_documents(spark, rows), 3).select(
        "doc_id", "kept_text"
    )
    assert sorted_rows(result_df) == [
        (8, "a b c"),
        (8, "a b c"),
        (9, "A b c"),
        (None, ""),
    ]
