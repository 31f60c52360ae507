import gzip
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from plumewatch.llm import fixity
from plumewatch.llm.fixity import audit_replicas, hash_ranges, build_merkle_trees
from plumewatch.llm.warc import read_warc, write_warc
from tests.llm.corpora import TextGenerator
from tests.samples import make_df
from tests.support import sorted_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LOCATION_COLUMNS = ["file", "ordinal", "offset", "length"]
DATE = datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
# Synthetic pages, including adversarial input for the parser.
EDGE_CASE_PAGES = [
    (None, None, None),
    (1, "https://example.org/a b\r\nWARC-Type: forged/é", ""),
    (2, "https://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🌫"),
    (2, "https://example.org/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n🌫"),
    (3, "https://example.org/long", TextGenerator().text(100_000)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    generator = TextGenerator()
    archive_dir = tmp_path_factory.mktemp("warc") / "a b"
    rows = EDGE_CASE_PAGES + [
        (page_id, f"https://example.org/{page_id}", generator.text(1, 30))
        for page_id in range(10, 1500)
    ]
    pages_df = (
        make_df(spark, rows, PAGES_SCHEMA)
        .withColumn("file", F.lit("a clashing column"))
        .repartition(2)
    )
    return (
        archive_dir,
        rows,
        write_warc(pages_df, str(archive_dir), DATE, file_bytes=110_000),
    )


def test_records_round_trip(spark, archive):
    archive_dir, rows, manifest_df = archive
    records = (
        read_warc(spark, str(archive_dir))
        .join(manifest_df, [*LOCATION_COLUMNS, "sha256"])
        .collect()
    )
    assert sorted(
        ((row.page_id, row.url, row.payload.decode()) for row in records), key=str
    ) == sorted(((page_id, url, html or "") for page_id, url, html in rows), key=str)
    assert len({row.headers["warc-record-id"] for row in records}) == len(rows)
    assert {
        (row.headers["warc-type"], row.headers["warc-date"]) for row in records
    } == {("resource", "2024-05-06T07:08:09Z")}
    assert gzip.decompress(next(archive_dir.glob("*.warc.gz")).read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, rows, PAGES_SCHEMA), str(archive_dir), DATE)


def test_retried_task_writes_identical_files(spark, tmp_path):
    first_df, retry_df = (
        write_warc(
            make_df(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path / name), DATE
        )
        for name, rows in [("one", EDGE_CASE_PAGES), ("other", EDGE_CASE_PAGES[::-1])]
    )
    assert sorted_rows(first_df) == sorted_rows(retry_df)


def test_intact_replica_matches_manifest_merkle_root(archive):
    archive_dir, _, manifest_df = archive
    leaves = [
        manifest_df.select(*LOCATION_COLUMNS, "sha256"),
        hash_ranges(manifest_df, str(archive_dir)),
    ]
    trees_df = build_merkle_trees(
        leaves[0]
        .withColumn("replica", F.lit("a"))
        .union(leaves[1].withColumn("replica", F.lit("b")))
    )
    root, other_root = (
        trees_df.filter(F.col("level") == fixity.ROOT)
        .select("sha256", "length")
        .collect()
    )
    assert root == other_root and root.length == sum(
        file.stat().st_size for file in archive_dir.glob("*.warc.gz")
    )


def test_audit_locates_all_corruption_types(spark, archive, tmp_path, monkeypatch):
    monkeypatch.setattr(fixity, "SECTION_BYTES", 50_000)
    monkeypatch.setattr(fixity, "_READ_BYTES", 999)
    archive_dir, _, manifest_df = archive
    mirror = Path(shutil.copytree(archive_dir, tmp_path / "mirror"))
    records = sorted_rows(manifest_df.select(LOCATION_COLUMNS))
    files_by_count = sorted(
        {record[0] for record in records},
        key=lambda name: -sum(record[0] == name for record in records),
    )
    altered, truncated, extended, emptied = (
        [record for record in records if record[0] == name]
        for name in files_by_count[:4]
    )

    content = bytearray((mirror / altered[0][0]).read_bytes())
    for offset in (0, altered[300][2] - 1, altered[300][2], len(content) - 1):
        content[offset] ^= 1
    (mirror / altered[0][0]).write_bytes(content)
    (mirror / truncated[0][0]).write_bytes(
        (archive_dir / truncated[0][0]).read_bytes()[: truncated[-2][2] + 5]
    )
    (mirror / extended[0][0]).write_bytes(
        (archive_dir / extended[0][0]).read_bytes() + b"junk"
    )
    (mirror / emptied[0][0]).write_bytes(b"")
    (mirror / "stray.warc.gz").write_bytes(b"stray")

    audit_df = audit_replicas(
        manifest_df.union(manifest_df),
        {"primary": str(archive_dir), "mirror": str(mirror)},
    )
    assert sorted_rows(audit_df) == sorted(
        [
            *(
                ("mirror", *altered[ordinal], "altered")
                for ordinal in (0, 299, 300, -1)
            ),
            ("mirror", *truncated[-2], "truncated"),
            *(("mirror", *record, "missing") for record in [truncated[-1], *emptied]),
            (
                "mirror",
                extended[0][0],
                len(extended),
                sum(extended[-1][2:]),
                4,
                "unexpected",
            ),
            ("mirror", "stray.warc.gz", 0, 0, 5, "unexpected"),
        ]
    )
    with pytest.raises(PythonException, match="no valid record at offset"):
        read_warc(spark, str(mirror)).collect()


def test_handles_empty_archives_and_missing_replicas(spark, archive, tmp_path):
    empty_manifest_df = write_warc(
        make_df(spark, [], PAGES_SCHEMA), str(tmp_path / "empty"), DATE
    )
    assert read_warc(spark, str(tmp_path / "empty")).isEmpty()
    assert audit_replicas(
        empty_manifest_df, {"primary": str(tmp_path / "empty")}
    ).isEmpty()
    _, rows, manifest_df = archive
    audit_df = audit_replicas(manifest_df, {"lost": str(tmp_path / "nowhere")})
    assert audit_df.groupBy("problem").count().collect() == [("missing", len(rows))]
