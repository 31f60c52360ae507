"""Predefined corpus queries. Each takes `(spark, data_dir)` and runs one operator over an entire stored table.

Text and token list outputs are returned as SHA-256 digests so that results are easy to compare across runs.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.bpe import Vocabulary, decode_tokens, encode_texts
from plumewatch.llm.decontamination import find_leaks
from plumewatch.llm.jaccard_join import link_similar
from plumewatch.llm.language_id import identify_languages, train_language_model
from plumewatch.llm.line_dedup import LineIndex
from plumewatch.llm.ngram_model import score_documents
from plumewatch.llm.substring_dedup import remove_repeated_spans
from plumewatch.llm.toxicity import score_toxicity, train_toxicity_model


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `benchmark` (item_id, text) or `pages`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def equivalent_sql(query_name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query. The SQL reads from a view named `documents`."""
    return (files(__package__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity of at least 0.9 on 3-word shingles."""
    clustered_df = link_similar(
        _read_texts(spark, data_dir), shingle_words=3, threshold=0.9, count_links=False
    )
    return clustered_df.select("doc_id", "n_shingles", "component_id")


def without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents and summarise the result for each document."""
    docs = _read_texts(spark, data_dir)
    cleaned_df = LineIndex.of(docs, min_docs=10).clean(docs)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word spans that also occur earlier in the corpus and summarise the result for each document."""
    cleaned_df = remove_repeated_spans(_read_texts(spark, data_dir), window=20)
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as little-endian 32-bit token ids, then decode the ids back to bytes."""
    vocabulary = Vocabulary.load()
    return decode_tokens(
        encode_texts(_read_texts(spark, data_dir), vocabulary, packed=True), vocabulary
    ).select(
        "doc_id",
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under trigram and unigram models trained on 80% of the corpus."""
    scores_df = score_documents(_read_texts(spark, data_dir), learn_from=~in_fold(1, 5))
    return scores_df.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and the highest fraction of item words found."""
    return find_leaks(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and span count with a model trained on 75% of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id",
        "held_out",
        "lang_pred",
        "score",
        F.size("spans").cast("long").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on 80% of the labels."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity_model(
        docs.filter(~in_fold(0, 5)), labels.filter(~in_fold(0, 5))
    )
    return score_toxicity(docs, model).select(
        "doc_id", in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
