"""Detect benchmark contamination in documents, including copied, reformatted and paraphrased items.

Document and item passages are compared by cosine similarity in a latent semantic space. Each candidate pair is verified
by the longest common subsequence of the surrounding words, and low-overlap matches must also contain the item's answer.
The corpus is scanned but never shuffled. Large benchmarks are processed in blocks, with three corpus scans per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.arrays import distinct
from plumewatch.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    select_keyed_texts,
    settle,
    broadcast_by_value,
    temp_column_name,
    iter_text_slices,
    sanitize_text,
    join_findings,
)
from plumewatch.llm.latent_space import LatentConfig, Passages, fit_projection
from plumewatch.llm.words import Words

_CELLS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LeakConfig:
    """Thresholds for detecting leaked benchmark items.

    An item has leaked if the fraction of its words found in order reaches `copy_overlap`, or `paraphrase_overlap` when
    its answer is also present. To exclude common phrases, a match also needs `min_matched_words` words, or all words of
    a shorter item. Items with fewer than `min_item_words` words are skipped.
    """

    latent: LatentConfig = LatentConfig()
    min_cosine: float = 0.35
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    min_matched_words: int = 12
    min_item_words: int = 5
    closing_words: int = 3
    block_bytes: int = 1 << 20


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Add a `contaminated` flag and `leaks`, a sorted array of (item_id, overlap, answer_found).

    `benchmark` has `item_id`, `text` and optionally `answer`. A missing answer defaults to the item's last words.
    Matching ignores case and punctuation. Null or empty texts and items never match, and duplicate items count once.
    """

    def build_result(finding: Column) -> Column:
        return F.struct(
            finding.isNotNull().alias("contaminated"),
            F.coalesce(finding["leaks"], F.array()).alias("leaks"),
        )

    return join_findings(
        docs,
        _match_benchmark_items(docs, benchmark, config),
        document_key(),
        build_result,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig = LeakConfig()
) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated and return the rest unchanged."""
    leaks = _match_benchmark_items(docs, benchmark, config)
    is_clean_col = temp_column_name()
    flagged = join_findings(
        docs,
        leaks,
        document_key(),
        lambda finding: F.struct(finding.isNull().alias(is_clean_col)),
    )
    return flagged.where(is_clean_col).drop(is_clean_col)


def longest_common_subsequence(left: Sequence[int], right: Iterable[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm with one integer per DP row (Crochemore et al. 2001)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(left):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        matches = unmatched & mask
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(left) - unmatched.bit_count()


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, config: LeakConfig
) -> DataFrame:
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.withColumn("answer", answer)
    items = items.select(
        "item_id",
        sanitize_text().alias("text"),
        sanitize_text("answer").alias("answer"),
    ).distinct()
    n_bytes = (
        items.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text", "answer")))
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / config.block_bytes)
    blocks = (
        items.where(F.pmod(F.xxhash64("*"), F.lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    )
    matches = reduce(
        DataFrame.union, (settle(_matches(docs, block, config)) for block in blocks)
    )
    leaks = F.array_sort(F.collect_set(F.struct("item_id", "overlap", "answer_found")))
    return matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(leaks.alias("leaks"))


def _matches(docs: DataFrame, block: DataFrame, config: LeakConfig) -> DataFrame:
    id_type = block.schema["item_id"].dataType.simpleString()
    schema = f"rank long, variant long, item_id {id_type}, overlap double, answer_found boolean"
    items = block.toArrow()
    items = items.filter(
        Words.of_letters(items["text"].combine_chunks()).counts
        >= max(config.min_item_words, 1)
    )
    if not len(items):
        return docs.sparkSession.createDataFrame([], schema)
    index = broadcast_by_value(
        docs.sparkSession, _ItemIndex(docs, items.sort_by("text"), config)
    )
    return select_keyed_texts(docs).mapInArrow(
        lambda batches: map(index.value.matches, iter_text_slices(batches)), schema
    )


class _ItemIndex:
    """Similarity index over a block of benchmark items, with a latent projection fitted for that block."""

    def __init__(self, docs: DataFrame, items: pa.Table, config: LeakConfig) -> None:
        self.config = config
        self.ids, texts, answers = (
            items[name].combine_chunks() for name in ("item_id", "text", "answer")
        )
        self.vocabulary = pd.Index(
            distinct(Words.of_letters(pa.concat_arrays([texts, answers])).hashes())
        )
        self.items, self.answers = self._passages(texts), self._passages(answers)
        self.projection = fit_projection(
            docs, self.items, self.vocabulary, config.latent
        )
        vectors = self.items.times(self.projection)
        self.lengths = np.maximum(
            np.linalg.norm(vectors, axis=1), np.finfo(np.float32).tiny
        )
        self.directions = np.ascontiguousarray(vectors.T / self.lengths)

    def matches(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        passages, best = self._passages(docs["text"]), {}
        for doc_idx, item_idx, start in sorted(set(self._candidates(passages))):
            if best.get((doc_idx, item_idx)) != (1.0, True) and (
                match := self._verify(passages.terms_of(doc_idx), item_idx, start)
            ):
                best[doc_idx, item_idx] = max(
                    match, best.get((doc_idx, item_idx), match)
                )
        doc_indices, item_indices = np.array(list(best), np.int64).reshape(-1, 2).T
        overlaps, answer_found = np.array(list(best.values())).reshape(-1, 2).T
        match_columns = {
            "item_id": self.ids.take(item_indices),
            "overlap": overlaps,
            "answer_found": answer_found > 0,
        }
        return pa.record_batch(
            {name: docs[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS}
            | match_columns
        )

    def _candidates(self, passages: Passages) -> Iterator[tuple[int, int, int]]:
        """Yield (document index, item index, estimated word offset of the item) for each pair of similar passages.

        A passage's norm is floored at the item passage's norm, so a single rare word cannot produce a high similarity.
        """
        vectors = passages.times(self.projection)
        norms = np.linalg.norm(vectors, axis=1)
        batch_size = max(64, _CELLS_PER_BATCH // len(self.items))
        for offset in range(0, len(vectors), batch_size):
            products = vectors[offset : offset + batch_size] @ self.directions
            doc_rows, item_rows = np.divmod(
                np.flatnonzero(products >= self.config.min_cosine * self.lengths),
                len(self.items),
            )
            is_similar = (
                products[doc_rows, item_rows]
                >= self.config.min_cosine * norms[offset + doc_rows]
            )
            doc_rows = offset + doc_rows[is_similar]
            item_rows = item_rows[is_similar]
            starts = passages.start[doc_rows] - self.items.start[item_rows]
            yield from zip(
                passages.text[doc_rows].tolist(),
                self.items.text[item_rows].tolist(),
                starts.tolist(),
            )

    def _verify(
        self, doc_terms: np.ndarray, item_idx: int, start: int
    ) -> tuple[float, bool] | None:
        """Return (overlap, answer_found) if the candidate is a leak, otherwise None.

        Unordered word overlap is an upper bound on the LCS length, so checking it first prunes most candidates cheaply.
        """
        config = self.config
        item_terms = self.items.terms_of(item_idx)
        padding = 2 * config.latent.stride + len(item_terms) // 4
        window_start = max(start - padding, 0)
        window_end = start + len(item_terms) + padding
        in_window = np.zeros(len(self.vocabulary) + 1, bool)
        in_window[doc_terms[window_start:window_end]] = True
        if not self._suffices(np.count_nonzero(in_window[item_terms]), len(item_terms)):
            return None
        n_matched = longest_common_subsequence(
            item_terms.tolist(), doc_terms[window_start:window_end].tolist()
        )
        if not self._suffices(n_matched, len(item_terms)):
            return None
        overlap = n_matched / len(item_terms)
        answer = (
            self.answers.terms_of(item_idx).tolist()
            or item_terms[-config.closing_words :].tolist()
        )
        context = doc_terms[window_start : window_end + len(answer)].tolist()
        answer_found = any(
            context[i : i + len(answer)] == answer
            for i, term in enumerate(context)
            if term == answer[0]
        )
        return (
            (overlap, answer_found)
            if answer_found or overlap >= config.copy_overlap
            else None
        )

    def _suffices(self, n_matched: int, n_words: int) -> bool:
        min_overlap = min(self.config.paraphrase_overlap, self.config.copy_overlap)
        return (
            n_matched >= min(self.config.min_matched_words, n_words)
            and n_matched / n_words >= min_overlap
        )

    def _passages(self, texts: pa.Array) -> Passages:
        return Passages(texts, self.vocabulary, self.config.latent.stride)
