import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from plumewatch.llm.ngram_model import NgramConfig, score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    make_documents,
    words_of,
)
from tests.support import sorted_rows

END_TOKEN = ""


class ReferenceModel:
    """Reference implementation of the smoothing formula, computed recursively from n-gram counts."""

    def __init__(self, texts, config):
        self.config = config
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = {
            ngram[0]: count for ngram, count in self.counts.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values())

    def grams(self, text):
        tokens = (END_TOKEN, *words_of(ascii_lower(text)), END_TOKEN)
        return [
            tokens[max(end - self.config.order, 0) : end]
            for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.total + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[ngram[:-1]]
        prior = self.config.prior * max(context_count, 1) ** self.config.prior_growth
        return (self.counts[ngram] + prior * self.probability(ngram[1:])) / (
            context_count + prior
        )

    def scores(self, text):
        ngrams = self.grams(text)
        unigram_score, ngram_score = (
            sum(math.log10(self.probability(ngram[start:])) for ngram in ngrams)
            for start in (-1, 0)
        )
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            self.total,
            unigram_score,
            ngram_score,
        )


def make_sentences(generator, count):
    """Generate texts from a shared pool of phrases, so that word order matters."""
    phrases = [generator.text(2, 5) for _ in range(60)]
    return [
        " ".join(generator.random.choices(phrases, k=12) + generator.words(3))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order", [2, 3, 5])
def test_automaton_scores_match_reference_model(spark, order):
    texts = (
        make_sentences(TextGenerator(order), 60)
        + EDGE_CASE_TEXTS * 2
        + [TextGenerator().text(5000)]
    )
    config = NgramConfig(order)
    model = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 5], config
    )
    scores_df = score_documents(
        make_documents(spark, texts), F.col("doc_id") % 5 > 0, config
    )
    for doc_id, (row, text) in enumerate(
        zip(sorted_rows(scores_df), texts, strict=True)
    ):
        assert row == pytest.approx(
            (doc_id, doc_id % 5 > 0, *model.scores(text)), rel=1e-9
        )


def test_probabilities_sum_to_one_for_any_context():
    texts = make_sentences(TextGenerator(), 30)
    model = ReferenceModel(texts, NgramConfig())
    for context in [
        (END_TOKEN,),
        ("unseen", "too"),
        *(ngram[:-1] for ngram in model.grams(texts[0])),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ) == pytest.approx(1)


def test_held_out_text_scores_above_unigram_and_shuffled_baselines(spark):
    generator = TextGenerator()
    texts = make_sentences(generator, 220)
    texts += [
        " ".join(generator.random.sample(text.split(), len(text.split())))
        for text in texts[200:]
    ]
    scores = sorted(
        score_documents(make_documents(spark, texts), F.col("doc_id") < 200).collect()
    )
    for original, shuffled in zip(scores[200:220], scores[220:]):
        assert (
            original.score > original.base_score + 10
            and original.score > shuffled.score + 10
        )


def test_scores_are_zero_without_training_rows(spark):
    scores_df = score_documents(
        make_documents(spark, [(None, "a b"), (1, None)]), F.col("doc_id") > 5
    )
    assert sorted_rows(scores_df) == [
        (1, False, 1, 0, 0, 0, 0),
        (None, False, 3, 0, 0, 0, 0),
    ]
