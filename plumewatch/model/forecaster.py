"""Online softmax classifier that predicts the next measurement's bucket from active cells.

See Cui, Ahmad and Hawkins 2016.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from plumewatch.model.config import ModelConfig

TIE_TOLERANCE = 1e-12
BLOCK_ROWS = 48
# Maximum change in a logit within a block, to keep its exponential within floating-point range.
MAX_DRIFT = 100
# Logit for a bucket that has not been seen yet. Its exponential is 0, and unlike -inf it is safe to multiply by 0.
NO_SUPPORT_SCORE = -1e6


class Forecaster:
    """Softmax classifier for one series, storing weights only for observed cells and buckets.

    Weight rows correspond to `cells`, sorted ascending. Weight columns correspond to `buckets`, in first-seen order.
    """

    def __init__(self, config: ModelConfig) -> None:
        self.config = config
        self.cells = self.buckets = self.previous = np.zeros(0, np.int64)
        self.values = np.zeros(0)
        self.weights = np.zeros((0, 0))

    def feed(
        self,
        cells: np.ndarray,
        offsets: np.ndarray,
        buckets: np.ndarray,
        measurements: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train on the rows in order and return each row's most likely next bucket and that bucket's value.

        Row i's distinct active cells are `cells[offsets[i] : offsets[i + 1]]`.
        """
        n_known = len(self.buckets)
        bucket_to_label = {
            bucket: label for label, bucket in enumerate(self.buckets.tolist())
        }
        labels = np.array(
            [
                bucket_to_label.setdefault(bucket, len(bucket_to_label))
                for bucket in buckets.tolist()
            ]
        )
        n_seen = np.maximum.accumulate(np.maximum(labels + 1, n_known))
        self.buckets = np.array(list(bucket_to_label), np.int64)
        weight_rows = self._weight_rows(np.concatenate([self.previous, cells]))
        bounds = np.concatenate([[0], offsets + len(self.previous)])
        self.previous = cells[offsets[-2] :].astype(np.int64)

        drift_per_row = abs(self.config.learning_rate) * np.diff(bounds).max()
        block_size = (
            BLOCK_ROWS
            if drift_per_row * BLOCK_ROWS <= MAX_DRIFT
            else int(MAX_DRIFT / drift_per_row) + 1
        )
        predicted = np.empty(len(labels), np.intp)
        for start in range(0, len(labels), block_size):
            block = slice(start, start + block_size)
            logits = self._learn(
                weight_rows,
                bounds[start : start + block_size + 2],
                labels[block],
                n_seen[block],
            )
            is_max = logits >= logits.max(axis=1, keepdims=True) - TIE_TOLERANCE
            predicted[block] = np.where(is_max, self.buckets, np.inf).argmin(axis=1)
        return self.buckets[predicted], self._track_values(
            labels.tolist(), measurements.tolist(), predicted.tolist()
        )

    def _learn(
        self,
        weight_rows: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        n_seen: np.ndarray,
    ) -> np.ndarray:
        """Train on a block of rows and return their logits.

        `bounds` holds the offsets into `weight_rows` for the preceding input row, then for each row in the block.

        A gradient update applies to every active cell of a row, so it shifts a later row's logits once per shared cell.
        Updates can therefore be computed sequentially from the overlap counts and applied to the weights at the end.
        """
        n_rows = len(labels)
        lr = self.config.learning_rate
        weight_rows = weight_rows[bounds[0] : bounds[-1]]
        is_used = np.zeros(len(self.weights), bool)
        is_used[weight_rows] = True
        used_rows = is_used.nonzero()[0]
        features = np.zeros((n_rows + 1, len(used_rows)))
        features.put(
            (np.arange(n_rows + 1) * len(used_rows) - 1).repeat(np.diff(bounds))
            + is_used.cumsum().take(weight_rows),
            1,
        )
        weights = self.weights.take(used_rows, 0)
        is_unseen = np.arange(len(self.buckets)) >= n_seen[:, None]
        initial_logits = features @ weights
        overlaps = np.tril(features @ features[:-1].T, -1)

        logits = np.where(is_unseen, -np.inf, initial_logits[:-1])
        terms = np.vstack(
            [
                np.zeros_like(logits),
                np.maximum(
                    logits - logits.max(axis=1, keepdims=True), NO_SUPPORT_SCORE
                ),
            ]
        )
        updates = terms[:n_rows]
        ones = np.ones(len(self.buckets))
        for coefficients, update, label in zip(
            np.hstack([overlaps[:-1], np.eye(n_rows)]), updates, labels.tolist()
        ):
            exp_logits = np.exp(coefficients.dot(terms))
            np.multiply(exp_logits, -lr / exp_logits.dot(ones), update)
            update[label] += lr
        weights += features[:-1].T @ updates
        self.weights[used_rows] = weights
        return np.where(is_unseen, -np.inf, initial_logits[1:] + overlaps[1:] @ updates)

    def _weight_rows(self, active_cells: np.ndarray) -> np.ndarray:
        """Resize the weight matrix for new cells and buckets, and return the row index of each active cell."""
        codes, unique_cells = pd.factorize(active_cells)
        is_unseen = self.cells.searchsorted(unique_cells) == self.cells.searchsorted(
            unique_cells, "right"
        )
        cells = np.sort(
            np.concatenate([self.cells, unique_cells[is_unseen]]), kind="stable"
        )
        if (len(cells), len(self.buckets)) != self.weights.shape:
            weights = np.zeros((len(cells), len(self.buckets)))
            weights[cells.searchsorted(self.cells), : self.weights.shape[1]] = (
                self.weights
            )
            self.cells, self.weights = cells, weights
        return cells.searchsorted(unique_cells).take(codes)

    def _track_values(
        self, labels: list[int], measurements: list[float], predicted_labels: list[int]
    ) -> np.ndarray:
        """Update each bucket's moving average of unclipped measurements and return each row's forecast value."""
        values = self.values.tolist()
        weight = self.config.bucket_value_weight
        forecasts = []
        for label, observed, predicted_label in zip(
            labels, measurements, predicted_labels
        ):
            if label == len(values):
                values.append(observed)
            else:
                average = (1 - weight) * values[label] + weight * observed
                values[label] = (
                    sorted((values[label], average, observed))[1]
                    if self.config.clamp_averages
                    else average
                )
            forecasts.append(values[predicted_label])
        self.values = np.array(values)
        return np.array(forecasts)

    def dump(self) -> dict[str, np.ndarray]:
        return {
            name: getattr(self, name)
            for name in ("cells", "buckets", "previous", "values", "weights")
        }

    def restore(self, state: dict[str, np.ndarray]) -> None:
        for name in self.dump():
            setattr(self, name, state[name].copy())
