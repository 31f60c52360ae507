"""Turn raw documents into training tokens.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All but the last
preserve the input columns. See each operator for how it handles null ids and texts, duplicate rows and empty tables.

    spark-submit --py-files plumewatch.zip --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.llm.bpe import Vocabulary, decode_tokens, encode_texts
from plumewatch.llm.decontamination import drop_contaminated
from plumewatch.llm.frames import settle, sanitize_text
from plumewatch.llm.jaccard_join import drop_near_duplicates
from plumewatch.llm.language_id import filter_by_language_score, train_language_model
from plumewatch.llm.line_dedup import LineIndex
from plumewatch.llm.queries import read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled rows, then drop texts with no letters or no dominant language."""
    return filter_by_language_score(docs, train_language_model(docs))


def strip_common_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more documents, drop documents left blank and recompute `n_chars`."""
    stripped = (
        LineIndex.of(docs, min_docs=10).strip(docs).filter(F.col("text").rlike(r"\S"))
    )
    if "n_chars" not in docs.columns:
        return stripped
    return stripped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-id document of each near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's `token_ids`, its token count, and whether the tokens decode back to its text."""
    vocabulary = Vocabulary.load()
    decoded = decode_tokens(
        encode_texts(docs.select("doc_id", "text"), vocabulary), vocabulary
    )
    round_trips = (F.col("decoded") == sanitize_text().cast("binary")).alias(
        "round_trips"
    )
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        round_trips,
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_common_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each stage's output to shared scratch storage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token table")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
