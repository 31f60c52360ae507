import math

import numpy as np
import pytest

from plumewatch.llm.ftrl import Ftrl
from plumewatch.llm.toxicity import ToxicityConfig, score_toxicity, train_toxicity_model
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents
from tests.samples import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for insults. The last two are toxic only in this word order.
TOXIC_PHRASES = ["blarg", "Snorf!", "you fizzle", "go {} away"]
CLEAN_PHRASES = ["fizzle you", "away {} go", "", ""]


def make_labelled_corpus(n_docs):
    generator = TextGenerator()
    labels = [int(generator.random.random() < 0.2) for _ in range(n_docs)]
    phrases = (
        generator.random.choice(TOXIC_PHRASES if toxic else CLEAN_PHRASES).format(
            generator.random.random()
        )
        for toxic in labels
    )
    return [
        f"{generator.text(5, 80)} {phrase.replace('.', '')} {generator.text(5, 80)}"
        for phrase in phrases
    ], labels


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(1)
    ftrl = Ftrl(alpha=0.3, beta=0.5, l1=0.7, l2=0.2, epochs=1)
    examples = [np.flatnonzero(rng.random(12) < 0.3) for _ in range(200)]
    labels = np.array([float(0 in features) for features in examples])
    values = rng.random(12)
    z, n = [0.0] * 12, [0.0] * 12
    bias, bias_n = -1.0, 0.0

    def get_weight(i):
        return (
            0
            if abs(z[i]) <= 0.7
            else -(z[i] - math.copysign(0.7, z[i]))
            / ((0.5 + math.sqrt(n[i])) / 0.3 + 0.2)
        )

    for row in np.random.default_rng(0).permutation(200):
        error = (
            1
            / (
                1
                + math.exp(
                    -bias - sum(get_weight(i) * values[i] for i in examples[row])
                )
            )
            - labels[row]
        )
        for i in examples[row]:
            gradient = error * values[i]
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / 0.3 * get_weight(i)
            n[i] += gradient**2
        bias_n += error**2
        bias -= error * 0.3 / (0.5 + math.sqrt(bias_n))
    weights, intercept = ftrl.fit(examples, labels, values, np.full(200, -1.0))
    assert [*weights, intercept] == pytest.approx(
        [*map(get_weight, range(12)), bias + 1]
    ) and 0 in weights


@pytest.mark.parametrize(
    "shard_bytes", [8 << 20, 500_000], ids=["one shard", "averaged shards"]
)
def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, shard_bytes):
    texts, labels = make_labelled_corpus(2500)
    docs = make_documents(spark, texts)
    train_labels_df = make_df(spark, list(enumerate(labels))[:2000], LABELS_SCHEMA)
    model = train_toxicity_model(
        docs, train_labels_df, ToxicityConfig(shard_bytes=shard_bytes)
    )
    held_out = score_toxicity(docs.filter("doc_id >= 2000"), model).collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if labels[row.doc_id] == label
                ]
            )
            >= 0.97
        )
    assert 0 < len(model.weights) < 1500


def test_model_is_invariant_to_edge_case_labels_and_partitioning(spark):
    texts, labels = make_labelled_corpus(300)
    rows = list(enumerate(labels))
    noisy_rows = [
        *rows,
        *rows[:50],
        (None, 1),
        (0, None),
        (labels.index(1), 0),
        (10**6, 1),
    ]
    baseline_model = train_toxicity_model(
        make_documents(spark, texts, 1), make_df(spark, rows, LABELS_SCHEMA)
    )
    duplicated_docs = make_documents(spark, [*enumerate(texts)] * 2 + [(None, "x")], 5)
    noisy_model = train_toxicity_model(
        duplicated_docs, make_df(spark, noisy_rows, LABELS_SCHEMA)
    )
    assert (
        noisy_model.features.equals(baseline_model.features)
        and noisy_model.weights.tolist() == baseline_model.weights.tolist()
    )

    scored = sorted(
        score_toxicity(make_documents(spark, EDGE_CASE_TEXTS), baseline_model).collect()
    )
    assert (
        scored[0].score
        == scored[1].score
        == pytest.approx(1 / (1 + math.exp(-baseline_model.intercept)))
    )
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in scored)


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_handles_single_class_or_empty_labels(spark, labels, predicted):
    docs = make_documents(spark, [None, "some words"])
    model = train_toxicity_model(docs, make_df(spark, labels, LABELS_SCHEMA))
    assert {row.predicted for row in score_toxicity(docs, model).collect()} == {
        predicted
    }
