import random
import statistics
from fractions import Fraction

import pytest

from plumewatch.operators.likelihood import anomaly_likelihood
from tests.samples import make_df, make_scored_row


def reference_likelihoods(scores, long_window, short_window):
    exact_scores = [Fraction(score) for score in scores]
    for end in range(1, len(exact_scores) + 1):
        history = exact_scores[max(0, end - long_window) : end]
        if len(set(history)) == 1:
            yield 0.5
        else:
            mean_diff = statistics.mean(history[-short_window:]) - statistics.mean(
                history
            )
            yield statistics.NormalDist().cdf(mean_diff / statistics.stdev(history))


def test_likelihood_matches_exact_arithmetic(spark, either_plan):
    rng = random.Random(9)
    scores_by_device = {
        "noisy, then flat, then barely moving": [rng.random() for _ in range(70)]
        + [0.7] * 60
        + [0.7 + 1e-12, 0.7] * 30,
        "one block": [rng.randrange(41) / 40 for _ in range(20)],
        "flat": [0.1] * 45,
        "single": [1.0],
    }
    pairs = [
        (device, score)
        for device, scores in scores_by_device.items()
        for score in scores
    ]
    rows = [
        make_scored_row(seq, device, anomaly=score)
        for seq, (device, score) in enumerate(pairs)
    ]
    actual = (
        anomaly_likelihood(make_df(spark, rows, "scored_readings"), 20, 4)
        .orderBy("seq")
        .collect()
    )
    expected = [
        value
        for scores in scores_by_device.values()
        for value in reference_likelihoods(scores, 20, 4)
    ]
    assert [row.likelihood for row in actual] == pytest.approx(expected, abs=1e-12)
