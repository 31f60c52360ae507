"""Latent semantic analysis of passages using a distributed randomised SVD (Halko, Martinsson and Tropp 2011).

The TF-IDF matrix A has one row per corpus or query passage and one column per query term; other terms do not
contribute to a dot product with a query. Query rows are upweighted so that the top components discriminate between
queries instead of only describing the corpus. The first pass over the corpus counts passage frequencies and sketches
the row space as Y = A'S for a random S. The second pass computes the small Gram matrix of AQ, where Q is an
orthonormal basis of Y. Multiplying Q by the Gram matrix's eigenvectors gives the right singular vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
)
from plumewatch.llm.frames import broadcast_by_value, iter_text_slices, sanitize_text
from plumewatch.llm.words import Words

MAX_COLUMNS = 1 << 15
_ROWS_PER_BATCH = 512
_N_BANDS = 160
_SUM_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LatentConfig:
    """Latent semantic analysis settings.

    Passages are sliding windows of `2 * stride` words that start every `stride` words. `corpus_share` is the fraction
    of the total weight assigned to the corpus rather than the queries.
    """

    stride: int = 16
    rank: int = 128
    oversampling: int = 32
    corpus_share: float = 0.25

    def __post_init__(self) -> None:
        if (
            min(self.stride, self.rank) < 1
            or self.oversampling < 0
            or not 0 <= self.corpus_share < 1
        ):
            raise ValueError(
                "stride and rank must be positive, and corpus_share at least 0 and below 1"
            )


class Passages:
    """Texts encoded as term IDs, with 0 for out-of-vocabulary words. Terms share columns beyond `MAX_COLUMNS`."""

    def __init__(self, texts: pa.Array, vocabulary: pd.Index, stride: int) -> None:
        words = Words.of_letters(texts)
        self.terms = vocabulary.get_indexer(words.hashes()) + 1
        self.offsets = words.offsets
        self.n_columns = 1 + min(len(vocabulary), MAX_COLUMNS)
        n_strides = np.maximum(-(-words.counts // stride), 2) * (words.counts > 0)
        stride_offsets = counts_to_offsets(n_strides)
        n_passages = np.maximum(n_strides - 1, 0)
        columns = np.zeros(stride_offsets[-1] * stride, np.int64)
        term_to_column = np.append(0, np.arange(len(vocabulary)) % MAX_COLUMNS + 1)
        columns[concat_ranges(stride_offsets[:-1] * stride, words.counts)] = (
            term_to_column[self.terms]
        )
        self._strides = columns.reshape(-1, stride)
        self._firsts = concat_ranges(stride_offsets[:-1], n_passages)
        self.text = counts_to_row_indices(n_passages)
        self.start = concat_ranges(0, n_passages) * stride

    def __len__(self) -> int:
        return len(self._firsts)

    def terms_of(self, text_index: int) -> np.ndarray:
        return self.terms[self.offsets[text_index] : self.offsets[text_index + 1]]

    def columns(self) -> np.ndarray:
        """Return each word's column index as a (passages, words) matrix."""
        return np.hstack([self._strides[self._firsts], self._strides[self._firsts + 1]])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage term counts by `matrix`. Overlapping passages reuse the sum for their shared stride."""
        stride_sums = np.zeros((len(self._strides), matrix.shape[1]), matrix.dtype)
        for start in range(0, len(stride_sums), _ROWS_PER_BATCH):
            row_slice = slice(start, start + _ROWS_PER_BATCH)
            for columns in self._strides[row_slice].T:
                stride_sums[row_slice] += matrix.take(columns, axis=0)
        return (stride_sums[:-1] + stride_sums[1:])[self._firsts]

    def frequencies(self) -> np.ndarray:
        """Count the passages containing each term. Entry 0 is the total number of passages."""
        sorted_columns = np.sort(self.columns().astype(np.uint16), axis=1)
        counts = np.bincount(
            sorted_columns[np.diff(sorted_columns, axis=1, prepend=np.uint16(0)) > 0],
            minlength=self.n_columns,
        )
        counts[0] = len(self)
        return counts


def fit_projection(
    docs: DataFrame, queries: Passages, vocabulary: pd.Index, config: LatentConfig
) -> np.ndarray:
    """Return the projection from term counts to latent vectors: the right singular vectors scaled by IDF."""
    corpus_df = docs.select(
        F.xxhash64("doc_id", "text").alias("seed"), sanitize_text().alias("text")
    )
    n_columns = queries.n_columns
    width = min(config.rank + config.oversampling, queries.n_columns)
    broadcast_vocabulary = broadcast_by_value(docs.sparkSession, vocabulary)

    def accumulate_sketch(total: np.ndarray, batch: pa.RecordBatch) -> None:
        """Add each passage to one random column with a random sign (CountSketch; Clarkson and Woodruff 2013)."""
        passages = Passages(batch["text"], broadcast_vocabulary.value, config.stride)
        hashes = mix64(
            (batch["seed"].to_numpy()[passages.text] + passages.start).view(np.uint64)
        ).view(np.int64)
        flat_indices = passages.columns() * (width + 1) + (hashes % width)[:, None]
        np.add.at(
            total.reshape(-1),
            flat_indices.reshape(-1),
            np.repeat(np.sign(hashes).astype(float), 2 * config.stride),
        )
        total[:, width] += passages.frequencies()

    sketch, corpus_frequencies = np.hsplit(
        _aggregate_matrix(corpus_df, (n_columns, width + 1), accumulate_sketch), [width]
    )
    frequencies = corpus_frequencies + queries.frequencies()[:, None]
    idf = 1 + np.log((1 + frequencies[0]) / (1 + frequencies))
    idf[0] = 0

    query_columns = queries.columns()
    query_norms = np.sqrt((idf[query_columns, 0] ** 2).sum(axis=1))
    query_weights = (
        np.sqrt((1 - config.corpus_share) / len(queries))
        * query_norms.mean()
        / query_norms
    )
    corpus_weight = np.sqrt(config.corpus_share / max(corpus_frequencies[0, 0], 1))
    sketch = corpus_weight * sketch
    for column, samples in zip(
        sketch.T, np.random.default_rng(0).standard_normal((width, len(queries)))
    ):
        column += np.bincount(
            query_columns.reshape(-1),
            np.repeat(query_weights * samples, query_columns.shape[1]),
            n_columns,
        )
    basis = (idf * np.linalg.qr(idf * sketch).Q).astype(np.float32, order="C")
    broadcast_basis = broadcast_by_value(docs.sparkSession, basis)

    def accumulate_gram(total: np.ndarray, batch: pa.RecordBatch) -> None:
        projected = Passages(
            batch["text"], broadcast_vocabulary.value, config.stride
        ).times(broadcast_basis.value)
        total += projected.T @ projected

    projected = query_weights[:, None] * queries.times(basis)
    gram = (
        corpus_weight**2 * _aggregate_matrix(corpus_df, (width, width), accumulate_gram)
        + projected.T @ projected
    )
    top_eigenvectors = np.linalg.eigh(gram).eigenvectors[:, ::-1][:, : config.rank]
    return (basis @ top_eigenvectors).astype(np.float32, order="C")


def _aggregate_matrix(
    corpus_df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Sum a matrix over all texts using a two-stage aggregation per row band. Only the final sum reaches the driver."""
    rows_per_band = -(-shape[0] // _N_BANDS)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in iter_text_slices(batches):
            accumulate(total, batch)
        for start in range(0, shape[0], rows_per_band):
            if (band := total[start : start + rows_per_band]).any():
                yield pa.record_batch({"first": [start], "band": [band.tobytes()]})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = sum(
                (np.frombuffer(band) for band in batch["band"].to_pylist()), total
            )
        yield pa.record_batch({"first": batch["first"][:1], "band": [total.tobytes()]})

    schema = "first long, band binary"
    total = np.zeros(shape)
    partial_sums_df = corpus_df.mapInArrow(aggregate_partition, schema).withColumn(
        "team", F.floor(F.spark_partition_id() / _SUM_BATCH_SIZE)
    )
    group_sums_df = partial_sums_df.groupBy("first", "team").applyInArrow(
        merge_partial_sums, schema
    )
    for start, band in (
        group_sums_df.groupBy("first")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        total[start : start + rows_per_band] = np.frombuffer(band).reshape(-1, shape[1])
    return total
