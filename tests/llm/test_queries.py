"""Tests for the predefined queries against the stored tables."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plumewatch.llm import queries
from plumewatch.llm.bpe import Vocabulary
from plumewatch.llm.ngram_model import NgramConfig
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_ngram_model import ReferenceModel
from tests.support import assert_same_rows, sorted_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(data_dir):
    return (
        pq.read_table(f"{data_dir}/documents.parquet").to_pandas().sort_values("doc_id")
    )


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query",
    [
        queries.similar_documents,
        queries.without_common_lines,
        queries.without_repeated_spans,
    ],
)
def test_queries_match_equivalent_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, data_dir),
            pa.table(connection.sql(queries.equivalent_sql(query.__name__))),
        )


def test_token_round_trip(spark, data_dir, docs):
    encoding = make_tiktoken_encoding(Vocabulary.load())
    expected = []
    for doc in docs.itertuples():
        token_ids = encoding.encode_ordinary(doc.text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), doc.text.encode()
        expected.append(
            (
                doc.doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted_rows(queries.token_round_trip(spark, data_dir)) == expected


def test_language_model_scores(spark, data_dir, docs):
    model = ReferenceModel(
        [doc.text for doc in docs.itertuples() if assign_fold(doc.doc_id, 5) != 1],
        NgramConfig(),
    )
    for row, doc in zip(
        sorted_rows(queries.language_model_scores(spark, data_dir)),
        docs.itertuples(),
        strict=True,
    ):
        assert row == pytest.approx(
            (doc.doc_id, assign_fold(doc.doc_id, 5) == 1, *model.scores(doc.text)),
            rel=1e-9,
        )


def test_benchmark_leaks(spark, data_dir, docs):
    items = sorted_rows(pq.read_table(f"{data_dir}/benchmark.parquet"))
    expected = [
        (doc.doc_id, [item_id for item_id, text in items if text in doc.text])
        for doc in docs.itertuples()
    ]
    assert any(item_ids for _, item_ids in expected)
    assert (
        sorted_rows(
            queries.benchmark_leaks(spark, data_dir).select("doc_id", "item_ids")
        )
        == expected
    )


def test_predicted_languages(spark, data_dir, docs):
    result_pdf = (
        queries.predicted_languages(spark, data_dir).toArrow().to_pandas().merge(docs)
    )
    assert result_pdf.held_out.tolist() == [
        assign_fold(doc_id, 4) == 2 for doc_id in result_pdf.doc_id
    ] and len(result_pdf) == len(docs)
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() >= 0.97


def test_toxicity_scores(spark, data_root):
    labels = pq.read_table(f"{data_root}/sf0.1/labels.parquet").to_pandas()
    result_pdf = (
        queries.toxicity_scores(spark, f"{data_root}/sf0.1")
        .toArrow()
        .to_pandas()
        .merge(labels)
    )
    assert result_pdf.held_out.tolist() == [
        assign_fold(doc_id, 5) == 0 for doc_id in result_pdf.doc_id
    ]
    held_out = result_pdf[result_pdf.held_out]
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.8
