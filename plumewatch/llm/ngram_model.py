"""Score documents with an n-gram language model, run as a weighted backoff automaton (Allauzen et al. 2003).

Each history seen in training is a state, and each n-gram is an arc weighted by its smoothed probability. A failure
arc backs off to the next shorter history and carries the probability mass reserved for unseen words. The model is as
large as the corpus, so it stays distributed: each block of documents fetches the counts for its reachable states and
arcs, builds that part of the automaton and traverses it to score its texts from left to right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.arrays import counts_to_offsets, concat_ranges
from plumewatch.llm.corpus_counts import (
    KeyCounts,
    plan_shuffle_layout,
    with_corpus_counts,
)
from plumewatch.llm.frames import sanitize_text
from plumewatch.llm.words import Words, gram_hashes

SCORES_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_END_TOKEN = np.uint64(0)
_ROOT_STATE = 0
_LANE_SIZE = 128


@dataclass(frozen=True)
class NgramConfig:
    """N-gram model settings: P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a), a = prior * c(h) ** prior_growth.

    This is Dirichlet smoothing (MacKay and Peto 1995) with a prior that grows with the history's vocabulary.
    Words are identified by 64-bit hashes. Longer n-grams use fingerprints `spare_bits` wider than the bit length of the
    corpus size in bytes, which bounds the collision rate at one in 2 ** spare_bits (Talbot and Brants 2008).
    """

    order: int = 3
    prior: float = 8.0
    prior_growth: float = 0.8
    spare_bits: int = 14

    def __post_init__(self) -> None:
        if self.order < 2 or self.prior <= 0:
            raise ValueError("order must be at least 2 and prior positive")


def score_documents(
    docs: DataFrame, learn_from: Column, config: NgramConfig = NgramConfig()
) -> DataFrame:
    """Train on the rows where `learn_from` is true and score all rows. Returns only the `SCORES_SCHEMA` columns.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. `score` is a text's log10
    probability under the full model. `base_score` uses the unigram model, (c + 0.5) / (N + 0.5 (V + 1)) for N training
    tokens and vocabulary size V. `n_known` counts the tokens seen in training.

    A null or empty text is a single end token. A null `learn_from` is treated as false, IDs may be null or duplicated,
    and duplicate rows are trained on and scored once per occurrence. With no training rows, both scores are 0.
    """
    is_training = F.coalesce(learn_from, F.lit(False)).alias("learned")
    input_df, layout = plan_shuffle_layout(
        docs.select(
            F.col("doc_id").cast("long"), is_training, sanitize_text().alias("text")
        )
    )
    key_bits = [64] + [layout.fingerprint_bits(config.spare_bits)] * (config.order - 1)
    scores_df = with_corpus_counts(
        input_df,
        F.col("identity"),
        layout,
        key_bits,
        lambda table: _TokenBlock(table, config),
        f"{SCORES_SCHEMA}, copies int",
    )
    return scores_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


@dataclass
class Automaton:
    """A weighted backoff automaton.

    `arcs` is keyed by `state * n_labels + label`. The root has an arc for every label, so backoff always terminates.
    """

    n_labels: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance each state in place by consuming its label, and return the path weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_labels + labels[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def walk(self, labels: np.ndarray, context_size: int) -> np.ndarray:
        """Return the weight of each label in a left-to-right traversal.

        A state depends only on the last `context_size` labels, so the traversal is vectorized across chunks of the
        sequence, each starting that many labels early to recover its initial state.
        """
        lane_starts = np.arange(0, len(labels), _LANE_SIZE)
        states = np.full(len(lane_starts), _ROOT_STATE)
        step_weights = [
            self.step(states, labels.take(lane_starts + offset, mode="clip"))
            for offset in range(-context_size, _LANE_SIZE)
        ]
        return np.stack(step_weights[context_size:], axis=1).reshape(-1)[: len(labels)]


class _TokenBlock:
    """A block of texts concatenated into one token stream.

    The stream starts with an end token, and each end token serves as the initial history for the next text.
    """

    def __init__(self, table: pa.Table, config: NgramConfig) -> None:
        self.table, self.config = table, config
        words = Words.between_spaces(table["text"].combine_chunks(), lower=True)
        self.lengths = words.counts + 1
        tokens = np.insert(words.hashes(), words.offsets, _END_TOKEN)
        positions = concat_ranges(0, self.lengths)
        train_weights = np.repeat(
            table["learned"].to_numpy() * table["copies"].to_numpy(), self.lengths
        )
        sizes = range(1, config.order + 1)
        self.ends = [np.flatnonzero(positions + 2 >= size) + 1 for size in sizes]
        self.keys = [
            gram_hashes(tokens, size)[ends - size + 1]
            for size, ends in zip(sizes, self.ends)
        ]
        self.counted = [train_weights[ends - 1] for ends in self.ends]

    def results(self, *ngram_counts: KeyCounts) -> pa.Table:
        unigrams = ngram_counts[0]
        unigram_probs = (unigrams.counts + 0.5) / (
            unigrams.total + 0.5 * (unigrams.distinct + 1)
        )
        labels = np.append(unigrams.ids[-1], unigrams.ids)
        weights = self._automaton(labels, unigram_probs, ngram_counts).walk(
            labels, self.config.order - 1
        )[1:]
        starts = counts_to_offsets(self.lengths)[:-1]
        return pa.table(
            {
                "doc_id": self.table["doc_id"],
                "learned": self.table["learned"],
                "n_tokens": self.lengths,
                "n_known": np.add.reduceat(
                    unigrams.per_key() > 0, starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), unigrams.total),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[unigrams.ids], starts
                ),
                "score": np.add.reduceat(weights, starts),
                "copies": self.table["copies"],
            }
        )

    def _automaton(
        self,
        labels: np.ndarray,
        unigram_probs: np.ndarray,
        ngram_counts: tuple[KeyCounts, ...],
    ) -> Automaton:
        """Build the block's automaton. States and arcs share one ID space: the root, then n-grams by increasing order."""
        offsets = 1 + counts_to_offsets([len(ngrams.counts) for ngrams in ngram_counts])
        count = np.concatenate(
            [[ngram_counts[0].total], *(ngrams.counts for ngrams in ngram_counts)]
        )
        label, history, suffix = (np.full(len(count), _ROOT_STATE) for _ in range(3))
        probability = np.ones(len(count))
        label[1 : offsets[1]], probability[1 : offsets[1]] = (
            np.arange(len(unigram_probs)),
            unigram_probs,
        )

        lower_order_ids = labels + 1
        prior = np.empty(offsets[-2])
        history_slice = slice(offsets[1])
        for ngrams, ends, start, stop in zip(
            ngram_counts[1:], self.ends[1:], offsets[1:], offsets[2:]
        ):
            prior[history_slice] = (
                self.config.prior
                * np.maximum(count[history_slice], 1) ** self.config.prior_growth
            )
            order_slice = slice(start, stop)
            positions = np.empty(stop - start, np.int64)
            positions[ngrams.ids] = ends
            label[order_slice], history[order_slice], suffix[order_slice] = (
                labels[positions],
                lower_order_ids[positions - 1],
                lower_order_ids[positions],
            )
            history_count = count[history[order_slice]]
            pseudocount = prior[history[order_slice]]
            # Cap counts so that a fingerprint collision cannot make an n-gram more frequent than its history or suffix.
            count[order_slice] = np.minimum(
                count[order_slice],
                np.minimum(history_count, count[suffix[order_slice]]),
            )
            probability[order_slice] = (
                count[order_slice] + pseudocount * probability[suffix[order_slice]]
            ) / (history_count + pseudocount)
            lower_order_ids[ends], history_slice = start + ngrams.ids, order_slice

        is_arc = count > 0
        is_arc[_ROOT_STATE], is_arc[1 : offsets[1]] = False, True
        arcs = np.flatnonzero(is_arc)
        targets = np.where(arcs < offsets[-2], arcs, suffix[arcs])
        targets[label[arcs] == labels[0]] = labels[0] + 1
        targets[count[targets] == 0] = _ROOT_STATE
        states = slice(offsets[-2])
        return Automaton(
            n_labels=len(unigram_probs),
            arcs=pd.Index(history[arcs] * len(unigram_probs) + label[arcs]),
            arc_weights=np.log10(probability[arcs]),
            arc_targets=targets,
            failure_weights=np.log10(prior / (count[states] + prior)),
            failure_targets=suffix[states],
        )
