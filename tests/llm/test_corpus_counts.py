from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plumewatch.llm import corpus_counts
from plumewatch.llm.arrays import to_list_array
from plumewatch.llm.corpus_counts import ShuffleLayout, with_corpus_counts
from plumewatch.llm.frames import N_SALTS, join_group_totals
from plumewatch.llm.ngram_model import score_documents
from plumewatch.llm.substring_dedup import remove_repeated_spans
from plumewatch.llm.words import Words
from tests.llm.corpora import EDGE_CASE_TEXTS, TextGenerator, make_documents, words_of
from tests.support import session_settings, sorted_rows


@pytest.mark.parametrize(
    "layout",
    [ShuffleLayout(5, 1, 3), ShuffleLayout(3, 2, 3), ShuffleLayout(2, 3, 2)],
    ids=["one", "two", "three"],
)
def test_counts_are_independent_of_shuffle_hops(spark, layout):
    class WordBlock:
        counted = None

        def __init__(self, table):
            self.ids = table["doc_id"]
            self.words = Words.between_spaces(table["text"].combine_chunks())
            self.keys = [self.words.hashes()]

        def results(self, key_counts):
            totals = [[key_counts.total, key_counts.distinct]] * len(self.ids)
            return pa.table(
                {
                    "id": self.ids,
                    "counts": to_list_array(key_counts.per_key(), self.words.offsets),
                    "totals": totals,
                }
            )

    generator = TextGenerator()
    texts = [generator.text(1, 60) for _ in range(40)] + EDGE_CASE_TEXTS
    word_counts = Counter(word for text in texts for word in words_of(text))
    schema = "id long, counts array<long>"
    result_df = with_corpus_counts(
        make_documents(spark, texts),
        F.xxhash64("doc_id"),
        layout,
        [64],
        WordBlock,
        f"{schema}, totals array<long>",
    )
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            [word_counts[word] for word in words_of(text)],
            [word_counts.total(), len(word_counts)],
        )
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("n_bytes", "hops"), [(0, 1), (10**9, 1), (10**12, 2), (10**14, 3)]
)
def test_shuffle_layout_bounds_fan_out_and_block_size(spark, n_bytes, hops):
    layout = ShuffleLayout.for_size(spark, n_bytes)
    assert layout.hops == hops and layout.fan_out <= corpus_counts.MAX_FAN_OUT
    assert n_bytes / layout.fan_out**hops <= corpus_counts.BLOCK_BYTES


def test_merging_duplicate_rows_preserves_results(spark, monkeypatch):
    generator = TextGenerator()
    docs_df = make_documents(
        spark,
        [(None, generator.text(30))] * 100
        + [(doc_id, generator.text(30)) for doc_id in range(20)],
    )

    def collect_results():
        return sorted_rows(score_documents(docs_df, F.lit(True))), sorted_rows(
            remove_repeated_spans(docs_df)
        )

    expected = collect_results()
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(corpus_counts, "MAX_COPIES", 40)
    merged_df, _ = corpus_counts.plan_shuffle_layout(docs_df)
    assert Counter(
        row.copies for row in merged_df.dropDuplicates(["identity"]).collect()
    ) == {1: 20, 40: 2, 20: 1}
    assert collect_results() == expected


def test_join_group_totals_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(
        spark, settings | {"spark.sql.shuffle.partitions": N_SALTS // 4}
    ):
        joined_df = join_group_totals(
            skewed_df, ["key"], ["id"], F.count("*").alias("n")
        ).withColumn("task", F.spark_partition_id())
        rows = joined_df.collect()
    assert Counter(row.n for row in rows) == {2000: 2000, 1: 4000}
    assert max(Counter(row.task for row in rows).values()) < 700
