from collections import Counter

import numpy as np
import pytest

from plumewatch.llm import line_dedup
from plumewatch.llm.cuckoo import CuckooFilter
from plumewatch.llm.line_dedup import LineIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_lower,
    make_documents,
)
from tests.support import sorted_rows


def reference_line_dedup(rows, indexed_rows, min_docs):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    doc_counts = Counter(
        key
        for _, text in indexed_rows
        for key in set(map(normalize, (text or "").split("\n")))
    )
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_counts[normalize(line)] < min_docs
        ]
        results.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return Counter(results)


def cleaned(spark, index, rows):
    return Counter(sorted_rows(index.clean(make_documents(spark, rows)).drop("text")))


def make_pages(generator, first_id, count, n_lines):
    lines = [f"Line {i} é" for i in range(n_lines)] + [
        "",
        " \r",
        " ",
        "LINE 0 É",
        "\tline 1 é \r",
    ]
    return [
        (first_id + i, "\n".join(generator.random.choices(lines, k=6)))
        for i in range(count)
    ]


def test_cuckoo_filter_supports_insert_lookup_and_delete():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 60_000)
    initial_keys = keys[:12_000]
    added_keys = keys[12_000:15_000]
    absent_keys = keys[15_000:]
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.holding(initial_keys).to_bytes())
    assert cuckoo.insert(added_keys) and cuckoo.contains(keys[:15_000]).all()
    assert cuckoo.contains(absent_keys).mean() < 0.001
    cuckoo.delete(initial_keys)
    assert cuckoo.contains(added_keys).all() and np.count_nonzero(cuckoo.table) == len(
        added_keys
    )
    with pytest.raises(KeyError):
        cuckoo.delete(absent_keys)
    assert not cuckoo.insert(absent_keys)


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["filters sent", "lines sent"]
)
def test_line_dedup_matches_reference(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = (
        make_pages(TextGenerator(), 0, 60, 90)
        + [(None, text) for text in EDGE_CASE_TEXTS * 2]
        + [(7, "twice\ntwice\ntwice\ntwice")]
    )
    index = LineIndex.empty(spark, min_docs=4, n_shards=3).insert(
        make_documents(spark, rows)
    )
    assert cleaned(spark, index, rows) == reference_line_dedup(rows, rows, 4)


def test_delete_reverts_insert_after_save_and_load(spark, tmp_path):
    generator = TextGenerator(1)
    old_rows = make_pages(generator, 0, 12, 30)
    new_rows = make_pages(generator, 100, 200, 300)
    base_index = LineIndex.empty(spark, min_docs=3, n_shards=2).insert(
        make_documents(spark, old_rows)
    )
    base_index.insert(make_documents(spark, new_rows)).save(str(tmp_path / "index"))
    after_insert = LineIndex.load(spark, str(tmp_path / "index"))
    assert cleaned(spark, after_insert, old_rows + new_rows) == reference_line_dedup(
        old_rows + new_rows, old_rows + new_rows, 3
    )

    after_delete = after_insert.delete(make_documents(spark, new_rows))
    assert cleaned(spark, after_delete, old_rows + new_rows) == reference_line_dedup(
        old_rows + new_rows, old_rows, 3
    )
    assert sorted_rows(after_delete.counts) == sorted_rows(base_index.counts)
    n_fingerprints = sum(
        np.count_nonzero(CuckooFilter.from_bytes(row["filter"]).table)
        for row in after_delete.filters.collect()
    )
    assert n_fingerprints == base_index.counts.filter("n_docs >= 3").count() > 0
    with pytest.raises(ValueError, match="not in the index"):
        after_delete.delete(make_documents(spark, new_rows[:1]))


def test_incremental_update_writes_only_delta_counts(spark):
    rows = [(doc_id, f"footer\nline {doc_id}") for doc_id in range(40)]
    new_rows = [(99, "Footer\nnew")]
    base_index = LineIndex.of(make_documents(spark, rows), min_docs=41)
    after_insert = base_index.insert(make_documents(spark, new_rows))
    new_files = set(after_insert.references.inputFiles()) - set(
        base_index.references.inputFiles()
    )
    assert spark.read.parquet(*new_files).count() == 2
    assert (
        cleaned(spark, after_insert, rows)
        == reference_line_dedup(rows, rows + new_rows, 41)
        != reference_line_dedup(rows, rows, 41)
    )

    after_delete = after_insert.delete(make_documents(spark, rows[:1]))
    assert after_delete.common.isEmpty() and after_delete.filters.isEmpty()
    assert Counter(row.n_docs for row in after_delete.counts.collect()) == {
        40: 1,
        1: 40,
    }


def test_min_docs_is_inclusive_and_filter_false_positives_are_kept(spark, monkeypatch):
    monkeypatch.setattr(LineIndex, "_suspects", lambda _, lines: lines)
    docs_df = make_documents(spark, ["ten\nnine"] * 9 + [" TEN", None])
    stripped_df = LineIndex.of(docs_df).strip(docs_df)
    assert [text for _, text in sorted_rows(stripped_df)] == ["nine"] * 9 + ["", None]
