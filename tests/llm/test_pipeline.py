import pyarrow as pa
import pytest

import corpus_pipeline
from plumewatch.llm.bpe import Vocabulary
from plumewatch.llm.frames import settle
from tests.llm.corpora import TextGenerator, make_edge_case_documents
from tests.samples import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = TextGenerator(7).text(40)


@pytest.fixture
def data_dir(spark, tmp_path):
    make_df(spark, [(0, BENCHMARK_ITEM)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(spark, data_dir):
    generator = TextGenerator()
    clean_texts = [generator.text(100) for _ in range(12)]
    boilerplate = generator.text(150)
    texts = [f"{boilerplate}\n{text}" for text in clean_texts]
    texts += [
        None,
        "12345 ...",
        f"{clean_texts[0]} with a tail",
        f"{generator.text(50)} {BENCHMARK_ITEM}",
    ]
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )

    token_rows = sorted(corpus_pipeline.run(spark, data_dir).collect())
    assert [row.doc_id for row in token_rows] == list(range(12))
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in token_rows
    )
    decoded = Vocabulary.load().decode(pa.array([row.token_ids for row in token_rows]))
    assert decoded.cast(pa.string()).to_pylist() == clean_texts


@pytest.mark.parametrize("n_rows", [0, 1000], ids=["empty", "odd"])
def test_stages_preserve_schema_on_empty_and_edge_case_input(spark, data_dir, n_rows):
    docs = settle(make_edge_case_documents(spark).limit(n_rows))
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = settle(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        docs = filtered_df
    token_rows = tokenize(spark, docs, data_dir).select("round_trips").collect()
    assert token_rows == [(True,)] * docs.count() and bool(token_rows) == bool(n_rows)
