"""Span-level language identification for mixed-language text.

Each word's script restricts its candidate languages. Naive Bayes over hashed byte n-grams scores the word against
those candidates, and Viterbi decoding finds the best label sequence for the whole text, with a penalty for each
language switch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
)
from plumewatch.llm.frames import (
    broadcast_by_value,
    sliced_udf,
    iter_slices,
    sanitize_text,
    with_struct_fields,
)
from plumewatch.llm.viterbi import decode_spans
from plumewatch.llm.words import SPACE, Words, decode_code_points

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Unicode code point ranges per script. Letters outside these ranges map to a single fallback script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_LABELS_SCHEMA = "lang_pred string, score double, spans array<struct<start long, end long, lang string>>"
_NGRAM_BYTE_SIZES = (2, 3, 4, 5)
_FEATURE_BITS = 17
_N_FEATURES = 1 << _FEATURE_BITS
_N_COUNTS = _N_FEATURES + len(SCRIPTS) + 1
_UNITS_PER_NAT = 64


@dataclass(frozen=True)
class LanguageConfig:
    """Language identification settings. Scores are in nats.

    `word_limit` caps a single word's penalty against a language, so a name or loanword does not start a new span.
    `script_penalty` applies instead if less than `script_share` of the language's words use that word's script.
    `pooled_share` smooths each language's n-gram distribution by interpolating it with the mean over all languages.
    """

    switch_penalty: float = 8.0
    word_limit: float = 4.0
    script_penalty: float = 20.0
    script_share: float = 0.02
    pooled_share: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A classifier for up to `MAX_LANGUAGES` languages, most frequent first, with 256 KiB of weights each."""

    languages: tuple[str, ...]
    weights: np.ndarray
    writes: np.ndarray
    config: LanguageConfig

    def label(self, texts: pa.Array) -> pa.StructArray:
        words = Words.of_letters(texts, digits=False)
        scores = self.word_scores(words)
        starts, labels = decode_spans(
            scores, words.offsets, round(self.config.switch_penalty * _UNITS_PER_NAT)
        )
        lengths = np.diff(starts, append=len(words))
        span_offsets = np.searchsorted(starts, words.offsets)

        span_scores = (
            np.add.reduceat(scores, starts, axis=1, dtype=np.float64) / _UNITS_PER_NAT
        )
        confidence = 1 / np.exp(span_scores - span_scores.max(axis=0)).sum(axis=0)
        weighted_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            weighted_counts,
            (counts_to_row_indices(np.diff(span_offsets)), labels),
            lengths * confidence,
        )
        has_letter = pc.match_substring_regex(texts, r"\pL")
        langs = pa.array(self.languages)
        return to_struct_array(
            lang_pred=pc.if_else(
                has_letter, langs.take(weighted_counts.argmax(axis=1)), UNDETERMINED
            ),
            score=pc.if_else(
                has_letter,
                weighted_counts.max(axis=1) / np.maximum(words.counts, 1),
                0.0,
            ),
            spans=to_list_array(
                _to_code_point_spans(
                    words, starts, lengths, span_offsets, langs.take(labels)
                ),
                span_offsets,
            ),
        )

    def word_scores(self, words: Words) -> np.ndarray:
        """Return a (languages, words) score matrix.

        Each word scores 0 for its best language and lower for the others. Words in an unknown script score 0 for all.
        """
        word_ids, unique_indices = _factorize_words(words)
        features, offsets = _extract_ngram_features(words, unique_indices)
        raw_scores = [
            np.add.reduceat(
                weights.take(features).sum(axis=0, dtype=np.int64), offsets[:-1]
            )
            for weights in self.weights
        ]
        candidates = self.writes[:, _detect_scripts(words, unique_indices)]
        limit, penalty = (
            round(nats * _UNITS_PER_NAT)
            for nats in (self.config.word_limit, self.config.script_penalty)
        )
        relative_scores = np.maximum(
            raw_scores
            - np.max(
                raw_scores, axis=0, where=candidates, initial=np.iinfo(np.int32).min
            ),
            -limit,
        )
        return (
            np.where(candidates, relative_scores, -penalty * candidates.any(axis=0))
            .astype(np.int32)
            .take(word_ids, axis=1)
        )


def train_language_model(
    docs: DataFrame, config: LanguageConfig = LanguageConfig()
) -> LanguageModel:
    """Train on n-gram and script counts from rows with a non-null `lang`. With no such rows, `und` is the only label."""
    labelled_df = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    lang_counts_df = (
        labelled_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    languages = tuple(row.lang for row in lang_counts_df.take(MAX_LANGUAGES + 1)) or (
        UNDETERMINED,
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")

    partial_counts_df = labelled_df.mapInArrow(
        lambda batches: _count_features(batches, languages),
        "language long, feature long, n double",
    )
    totals = partial_counts_df.groupBy("language", "feature").agg(F.sum("n")).toArrow()
    counts = np.zeros((len(languages), _N_COUNTS), np.float32)
    counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()
    parts = np.hsplit(counts, [_N_FEATURES])
    ngram_probs, script_probs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1) for part in parts
    )
    pooled_probs = ngram_probs.mean(axis=0)
    lift = np.divide(
        ngram_probs, pooled_probs, out=np.ones_like(ngram_probs), where=pooled_probs > 0
    )
    weights = (
        np.log((1 - config.pooled_share) * lift + config.pooled_share)
        * _UNITS_PER_NAT
        / len(_NGRAM_BYTE_SIZES)
    )
    return LanguageModel(
        languages,
        weights.round().astype(np.int16),
        script_probs >= config.script_share,
        config,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed only from each row's text.

    `spans` lists single-language segments as half-open code point ranges. `lang_pred` is the language with the highest
    word count, weighted by span confidence, and `score` is that count as a fraction of all words. Ties go to the
    language more frequent in training. Null texts and texts with no letters are labelled `und` with score 0.
    """
    return with_struct_fields(docs, _predict_labels(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return rows scoring above `min_score`, unchanged. Rows whose text has no letters are always dropped."""
    return docs.where(_predict_labels(docs, model)["score"] > max(min_score, 0.0))


def _predict_labels(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    return sliced_udf(lambda texts: broadcast_model.value.label(texts), _LABELS_SCHEMA)(
        sanitize_text()
    )


def _count_features(
    batches: Iterable[pa.RecordBatch], languages: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros(_N_COUNTS)
            for row_slice in iter_slices(texts):
                words = Words.of_letters(texts[row_slice], digits=False)
                word_ids, unique_indices = _factorize_words(words)
                word_counts = np.bincount(word_ids).astype(float)
                features, offsets = _extract_ngram_features(words, unique_indices)
                weights = np.repeat(word_counts, np.diff(offsets))
                for ngram_hashes in features:
                    counts += np.bincount(ngram_hashes, weights, _N_COUNTS)
                counts += np.bincount(
                    _N_FEATURES + _detect_scripts(words, unique_indices),
                    word_counts,
                    _N_COUNTS,
                )
            feature_ids = np.flatnonzero(counts)
            language_ids = np.full(len(feature_ids), languages.index(lang.as_py()))
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "feature": feature_ids,
                    "n": counts[feature_ids],
                }
            )


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as integer IDs. Return the IDs and the index of one occurrence of each distinct word."""
    word_ids, unique_hashes = pd.factorize(words.hashes())
    unique_indices = np.empty(len(unique_hashes), np.int64)
    unique_indices[word_ids] = np.arange(len(word_ids))
    return word_ids, unique_indices


def _extract_ngram_features(
    words: Words, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams starting at each byte of the selected words, including a leading space.

    Returns an (n-gram sizes, positions) feature matrix and per-word offsets into its columns.
    """
    lengths = words.ends[word_indices] - words.starts[word_indices]
    padded_offsets = counts_to_offsets(lengths + max(_NGRAM_BYTE_SIZES))
    padded = np.full(padded_offsets[-1] + 8, SPACE, np.uint8)
    padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = words.data[
        concat_ranges(words.starts[word_indices], lengths)
    ]
    windows = np.ndarray(padded_offsets[-1] + 1, "<u8", padded, strides=(1,))[
        concat_ranges(padded_offsets[:-1], lengths + 1)
    ]
    features = np.empty((len(_NGRAM_BYTE_SIZES), len(windows)), np.uint64)
    for row, size in zip(features, _NGRAM_BYTE_SIZES):
        np.bitwise_and(windows, np.uint64((1 << 8 * size) - 1), out=row)
        row *= GOLDEN_RATIO_64
        row >>= 64 - _FEATURE_BITS
    return features.view(np.int64), counts_to_offsets(lengths + 1)


def _detect_scripts(words: Words, word_indices: np.ndarray) -> np.ndarray:
    """Return the script ID of each selected word's first letter."""
    script_ranges = sorted(
        (start, end, script_id)
        for script_id, ranges in enumerate(SCRIPTS.values())
        for start, end in ranges
    )
    range_starts, range_ends, script_ids = np.array(script_ranges).T
    code_points, _ = decode_code_points(words.data, words.starts[word_indices])
    range_indices = np.searchsorted(range_starts, code_points, side="right") - 1
    return np.where(
        code_points <= range_ends[range_indices],
        script_ids[range_indices],
        len(SCRIPTS),
    )


def _to_code_point_spans(
    words: Words,
    starts: np.ndarray,
    lengths: np.ndarray,
    offsets: np.ndarray,
    langs: pa.Array,
) -> pa.Array:
    """Convert word spans to code point ranges relative to the start of each text."""
    continuation_offsets = np.flatnonzero(words.data >> 6 == 2)
    byte_offsets = (
        np.repeat(words.text_starts[:-1], np.diff(offsets)),
        words.starts[starts],
        words.ends[starts + lengths - 1],
    )
    text_start, start, end = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in byte_offsets
    )
    return to_struct_array(start=start - text_start, end=end - text_start, lang=langs)
