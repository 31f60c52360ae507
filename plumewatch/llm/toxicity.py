"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Training uses all labelled documents, hash-partitioned into shards of bounded size. In each round, every shard updates
the shared model in a separate task, and the updates are averaged (McDonald, Hall and Mann 2010). L1 regularisation
keeps the model sparse enough to broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_struct_array,
    distinct,
    mix64,
    counts_to_row_indices,
)
from plumewatch.llm.frames import (
    estimate_row_bytes,
    settle,
    broadcast_by_value,
    sliced_udf,
    iter_slices,
    sanitize_text,
    with_struct_fields,
)
from plumewatch.llm.ftrl import Ftrl, sigmoid
from plumewatch.llm.words import Words
from plumewatch.session import broadcast_if_small

MAX_WEIGHTS = 2_000_000
_FEATURE_BITS = 32
_INTERCEPT = -1


@dataclass(frozen=True)
class ToxicityConfig:
    """Feature extraction and training settings for the toxicity classifier.

    Each pattern lists the word offsets of a feature: (0, 1) is a bigram, and (0, 2) skips one word.

    Features are counted once per text and scaled by their absolute log odds ratio (Wang and Manning 2012), so that a
    few insults are not diluted by thousands of neutral words. Each shard trains only on features that occur in at
    least `min_documents` of its texts, and averaged weights with magnitude below `min_weight` are pruned.
    """

    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2))
    ftrl: Ftrl = Ftrl()
    shard_bytes: int = 8 << 20
    rounds: int = 3
    min_documents: int = 2
    min_weight: float = 0.01

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and feature hash of every pattern occurrence."""
        words = Words.of_letters(texts)
        word_hashes = words.hashes()
        rows = []
        features = []
        for pattern in self.patterns:
            starts, counts = words.window_starts(max(pattern) + 1)
            pattern_hashes = np.zeros(len(starts), np.uint64)
            for offset in pattern:
                pattern_hashes = (
                    pattern_hashes * GOLDEN_RATIO_64
                    + word_hashes[starts + offset]
                    + np.uint64(offset)
                )
            rows.append(counts_to_row_indices(counts))
            features.append(
                (mix64(pattern_hashes) >> 64 - _FEATURE_BITS).view(np.int64)
            )
        return np.concatenate(rows), np.concatenate(features)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model with at most `MAX_WEIGHTS` feature hashes and their weights."""

    features: pd.Index
    weights: np.ndarray
    intercept: float
    config: ToxicityConfig

    def margins(self, texts: pa.Array) -> np.ndarray:
        rows, features = self.config.features(texts)
        feature_idx = self.features.get_indexer(features)
        rows, feature_idx = _deduplicate_row_features(
            rows[feature_idx >= 0], feature_idx[feature_idx >= 0]
        )
        return self.intercept + np.bincount(rows, self.weights[feature_idx], len(texts))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        scores = sigmoid(self.margins(texts))
        return to_struct_array(score=scores, predicted=(scores >= 0.5).astype(np.int32))


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train a model on every document labelled 0 or 1 in `labels` (doc_id, toxic).

    Null ids and labels are ignored, conflicting labels resolve to toxic, and examples are deduplicated by text and
    label. The model is independent of row order and partitioning. With no labelled documents, it scores every text 0.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    texts_df = docs.select("doc_id", sanitize_text().alias("text"))
    train_df = texts_df.join(broadcast_if_small(labels, labels.count()), "doc_id")
    train_df = settle(train_df.select("text", "toxic").distinct())
    n_texts, n_toxic, n_bytes = train_df.agg(
        F.count("*"), F.count_if("toxic"), F.sum(estimate_row_bytes())
    ).first()
    prior_log_odds = (
        math.log((n_toxic + 0.5) / (n_texts - n_toxic + 0.5)) if n_texts else -math.inf
    )
    model = ToxicityModel(pd.Index([], np.int64), np.zeros(0), prior_log_odds, config)
    if n_texts:
        n_shards = math.ceil(n_bytes / config.shard_bytes)
        sharded_df = train_df.withColumn(
            "shard", F.pmod(F.xxhash64("text"), F.lit(n_shards)).cast("int")
        )
        for _ in range(config.rounds):
            model = _train_epoch(
                model, sharded_df.repartitionById(n_shards, "shard"), n_texts
            )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least 0.5). Null and empty texts have no features."""
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    classify_udf = sliced_udf(
        lambda texts: broadcast_model.value.classify(texts),
        "score double, predicted int",
    )
    return with_struct_fields(docs, classify_udf(sanitize_text()))


def _train_epoch(
    model: ToxicityModel, sharded_df: DataFrame, n_texts: int
) -> ToxicityModel:
    broadcast_model = broadcast_by_value(sharded_df.sparkSession, model)
    schema = "feature long, mass double"
    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _fit_shard(shard, broadcast_model.value), schema
    )
    weights = shard_weights_df.groupBy("feature").agg(
        F.round(F.sum("mass") / n_texts, 6).alias("weight")
    )
    retained_df = settle(
        weights.where(
            (F.abs("weight") >= model.config.min_weight)
            | (F.col("feature") == _INTERCEPT)
        )
    )
    if retained_df.count() > MAX_WEIGHTS:
        raise ValueError(
            f"the model has more than {MAX_WEIGHTS} weights; raise l1 or min_weight"
        )
    features, weights = (
        column.to_numpy() for column in retained_df.toArrow().sort_by("feature")
    )
    return ToxicityModel(
        pd.Index(features[1:]), weights[1:], float(weights[0]), model.config
    )


def _fit_shard(shard: pa.Table, model: ToxicityModel) -> pa.Table:
    """Train on one shard and return the current weights and their updates, scaled by the shard's row count."""
    config = model.config
    shard = shard.sort_by([("text", "ascending"), ("toxic", "ascending")])
    texts = shard["text"].combine_chunks()
    is_toxic = shard["toxic"].to_numpy()
    feature_sets = []
    for chunk in iter_slices(texts):
        rows, features = _deduplicate_row_features(*config.features(texts[chunk]))
        feature_sets += np.split(
            features.astype(np.uint32),
            np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start)),
        )
    features, doc_freq = np.unique(np.concatenate(feature_sets), return_counts=True)
    vocabulary = pd.Index(features[doc_freq >= config.min_documents])
    doc_freq = doc_freq[doc_freq >= config.min_documents]
    examples = [
        feature_idx[feature_idx >= 0]
        for feature_idx in map(vocabulary.get_indexer, feature_sets)
    ]

    n_toxic = np.zeros(len(vocabulary))
    for row in np.flatnonzero(is_toxic):
        n_toxic[examples[row]] += 1
    feature_values = _smoothed_abs_log_odds(n_toxic, doc_freq - n_toxic)
    margins = np.concatenate(
        [model.margins(texts[chunk]) for chunk in iter_slices(texts)]
    )
    weight_deltas, intercept_delta = config.ftrl.fit(
        examples, is_toxic.astype(float), feature_values, margins
    )
    is_updated = weight_deltas != 0
    features = np.concatenate([[_INTERCEPT], model.features, vocabulary[is_updated]])
    weights = np.concatenate(
        [
            [model.intercept + intercept_delta],
            model.weights,
            (weight_deltas * feature_values)[is_updated],
        ]
    )
    return pa.table({"feature": features, "mass": weights * len(shard)})


def _smoothed_abs_log_odds(n_toxic: np.ndarray, n_clean: np.ndarray) -> np.ndarray:
    """Return each feature's absolute log odds ratio, smoothed towards 0 by a pseudocount equal to one toxic text."""
    odds = (n_toxic.sum() + 1) / (n_clean.sum() + 1)
    return np.abs(np.log((n_toxic + 1) / (n_clean * odds + 1)))


def _deduplicate_row_features(
    rows: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct((rows << _FEATURE_BITS) + features)
    return pairs >> _FEATURE_BITS, pairs & (1 << _FEATURE_BITS) - 1
