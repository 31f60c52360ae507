"""Batched Viterbi decoding with a constant transition penalty for every label change."""

from __future__ import annotations

import numpy as np

_LANE_SIZE = 64


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and label of every span on the best paths, ordered by position.

    `scores` is an integer matrix of shape (n_labels, n_positions), and `offsets` holds the sequence boundaries. Ties
    prefer the current label, then the lowest label.
    """
    path_scores = _forward_pass(scores, offsets, penalty)
    positions = np.arange(scores.shape[1], dtype=np.int32)
    is_transition = np.ones(scores.shape, bool)
    is_transition[:, 1:] = path_scores[:, :-1] < -penalty
    is_nonempty = np.diff(offsets) > 0
    seq_starts = offsets[:-1][is_nonempty]
    ends = offsets[1:][is_nonempty]
    is_transition[:, seq_starts] = True
    last_transition = np.maximum.accumulate(is_transition * positions, axis=1)

    label_by_start = np.full(len(positions), -1)
    while len(ends):
        labels = path_scores[:, ends - 1].argmax(axis=0)
        span_starts = last_transition[labels, ends - 1]
        label_by_start[span_starts] = labels
        seq_starts, ends = (
            seq_starts[span_starts > seq_starts],
            span_starts[span_starts > seq_starts],
        )
    span_starts = np.flatnonzero(label_by_start >= 0)
    return span_starts, label_by_start[span_starts]


def _forward_pass(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Compute the best score of a path ending at each label and position, relative to the best label there.

    Positions are split into lanes that are processed in parallel from estimated initial scores. A lane is recomputed
    whenever the previous lane's final scores differ from that estimate. Paths converge quickly, so two iterations are
    typical (Maleki, Musuvathi and Mytkowicz 2014).
    """
    n_labels, n_positions = scores.shape
    n_lanes = n_positions // _LANE_SIZE + 1
    carry_mask = np.ones(n_lanes * _LANE_SIZE, np.int32)
    carry_mask[offsets] = 0
    carry_mask = carry_mask.reshape(n_lanes, _LANE_SIZE).T
    padded_scores = np.pad(scores, ((0, 0), (0, n_lanes * _LANE_SIZE - n_positions)))
    scores_by_step = padded_scores.reshape(n_labels, n_lanes, _LANE_SIZE).transpose(
        2, 0, 1
    )

    path_scores = np.empty(scores_by_step.shape, np.int32)
    initial_scores = np.zeros((n_labels, n_lanes), np.int32)
    active_lanes = np.arange(n_lanes)
    while len(active_lanes):
        prev_scores = initial_scores[:, active_lanes]
        lane_scores = scores_by_step.take(active_lanes, axis=2)
        for step_scores, carry in zip(
            lane_scores, carry_mask.take(active_lanes, axis=1)
        ):
            step_scores += np.maximum(prev_scores, -penalty) * carry
            step_scores -= step_scores.max(axis=0)
            prev_scores = step_scores
        path_scores[:, :, active_lanes] = lane_scores
        final_scores = np.maximum(path_scores[-1, :, :-1], -penalty)
        active_lanes = (
            np.flatnonzero((final_scores != initial_scores[:, 1:]).any(axis=0)) + 1
        )
        initial_scores[:, 1:] = final_scores
    return path_scores.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
