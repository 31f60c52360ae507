"""Tests that every operator handles empty tables, edge-case rows and unrelated columns."""

import pytest
from pyspark.sql import functions as F

from plumewatch.llm.bpe import Vocabulary, decode_tokens, encode_texts
from plumewatch.llm.decontamination import find_leaks
from plumewatch.llm.jaccard_join import link_similar
from plumewatch.llm.language_id import identify_languages, train_language_model
from plumewatch.llm.line_dedup import LineIndex
from plumewatch.llm.ngram_model import score_documents
from plumewatch.llm.substring_dedup import remove_repeated_spans
from plumewatch.llm.toxicity import score_toxicity, train_toxicity_model
from plumewatch.llm.winnowing import fingerprint_documents
from tests.llm.corpora import CONFLICTING_COLUMNS, make_edge_case_documents

OPERATORS = {
    "component_id": link_similar,
    "n_dropped": lambda docs: LineIndex.of(docs, 2).clean(docs),
    "fingerprint": fingerprint_documents,
    "decoded": lambda docs: decode_tokens(
        encode_texts(docs, Vocabulary.load()), Vocabulary.load()
    ),
    "n_removed": remove_repeated_spans,
    "base_score": lambda docs: score_documents(docs, F.col("doc_id") > 3),
    "leaks": lambda docs: find_leaks(
        docs, docs.filter("length(text) < 2000").withColumnRenamed("doc_id", "item_id")
    ),
    "lang_pred": lambda docs: identify_languages(docs, train_language_model(docs)),
    "predicted": lambda docs: score_toxicity(
        docs, train_toxicity_model(docs, docs.withColumn("toxic", F.col("doc_id") % 2))
    ),
}


@pytest.mark.parametrize("result", OPERATORS)
def test_overwrites_result_column_and_preserves_other_columns(spark, result):
    docs = make_edge_case_documents(spark)
    result_df = OPERATORS[result](docs.withColumn(result, F.lit("stale")))
    assert len(set(result_df.columns)) == len(result_df.columns)
    passthrough_cols = [
        f"`{name}`" for name in CONFLICTING_COLUMNS if result != "base_score"
    ]
    rows = result_df.select(
        F.col(result).cast("string") == "stale", F.array(*passthrough_cols)
    ).collect()
    assert len(rows) == docs.count()
    assert not any(is_stale for is_stale, _ in rows) and all(
        set(values) <= {"theirs"} for _, values in rows
    )


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(spark, result):
    assert (
        OPERATORS[result](make_edge_case_documents(spark).limit(0))
        .select(result)
        .collect()
        == []
    )
