import numpy as np
import pytest

from plumewatch.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from plumewatch.llm.viterbi import decode_spans
from tests.llm.corpora import TextGenerator, make_documents
from tests.samples import make_df

# Synthetic languages. The first two share half of their syllables.
SYLLABLES = {
    "aa": "ka ri mo tu le san dor vi",
    "bb": "ka ri mo tu sch ung é ach",
    "cc": "ст ов ни ко ра ль же",
    "dd": "山 川 の は 日 本 に",
}
LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture
def writers():
    return {lang: TextGenerator(1, syllables) for lang, syllables in SYLLABLES.items()}


@pytest.fixture(scope="module")
def model(spark):
    generators = {
        lang: TextGenerator(0, syllables) for lang, syllables in SYLLABLES.items()
    }
    rows = [
        (None, generator.text(80), lang)
        for lang, generator in generators.items()
        for _ in range(30)
    ]
    return train_language_model(
        make_df(spark, [*rows, (1, None, "bb"), (2, "no label", None)], LABELLED_SCHEMA)
    )


def path_score(scores, labels, penalty):
    return scores[labels, np.arange(len(labels))].sum() - penalty * np.count_nonzero(
        np.diff(labels)
    )


def best_score(scores, penalty):
    best = np.zeros(len(scores))
    for column in scores.T:
        best = np.maximum(best, best.max() - penalty) + column
    return best.max()


@pytest.mark.parametrize("n_labels", [1, 2, 5])
@pytest.mark.parametrize("penalty", [0, 6, 5000])
def test_viterbi_decoding_finds_optimal_path(n_labels, penalty):
    offsets = np.cumsum([0, 0, 1, 63, 64, 0, 700, 5, 65, 0])
    scores = np.random.default_rng(penalty).integers(
        -5, 1, (n_labels, offsets[-1]), np.int32
    )
    starts, labels = decode_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff(starts, append=offsets[-1]))
    for start, end in zip(offsets, offsets[1:]):
        assert path_score(scores[:, start:end], path[start:end], penalty) == best_score(
            scores[:, start:end], penalty
        )


def test_identifies_language_of_held_out_texts(spark, model, writers):
    rows = [
        (None, generator.text(8, 60), lang)
        for lang, generator in writers.items()
        for _ in range(100)
    ]
    predictions = identify_languages(
        make_df(spark, rows, LABELLED_SCHEMA), model
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in predictions]) >= 0.99
    assert all(0 < row.score <= 1 for row in predictions)


def test_segments_mixed_language_text_into_spans(spark, model, writers):
    segments = [
        ("aa", writers["aa"].text(3000)),
        ("cc", writers["cc"].text(1).upper()),
        ("bb", writers["bb"].text(1000)),
    ]
    row = identify_languages(
        make_documents(spark, ["😀 " + "; 12 ".join(text for _, text in segments)]),
        model,
    ).first()
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.spans
    ] == segments
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(0.75, abs=0.01))


def test_single_foreign_word_in_same_script_does_not_split_span(spark, model, writers):
    text = f"{writers['aa'].text(20)} schungéach {writers['aa'].text(20)}"
    assert (
        len(identify_languages(make_documents(spark, [text]), model).first().spans) == 1
    )


def test_texts_without_letters_or_in_unknown_scripts_score_low(spark, model):
    docs_df = make_documents(
        spark, [None, "", "12 + 3 😀 ́", "ελληνικά", "sandor kale"]
    )
    predictions = sorted(
        identify_languages(docs_df, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [row[1:] for row in predictions[:4]] == [("und", 0)] * 3 + [
        ("bb", pytest.approx(0.25, abs=0.1))
    ]
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, model, 0.5).collect()
    ] == [4]


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs_df = make_df(spark, [(0, "words", None), (1, "123", None)], LABELLED_SCHEMA)
    untrained_model = train_language_model(docs_df)
    assert {
        row.lang_pred for row in identify_languages(docs_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in filter_by_language_score(docs_df, untrained_model).collect()
    ] == [0]
