"""Read and write WARC 1.1 archives with one gzip member per record, the layout used by web crawlers.

Tasks access files through PyArrow (local, HDFS, S3, GCS or Azure) so that they can stream and seek in files of any
size. The *catalogue* lists each record's file, ordinal, offset, length and the SHA-256 of its compressed bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plumewatch.sources.storage import HadoopFileSystem

READ_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))
_LOCATION_FIELDS = [
    ("file", pa.string()),
    ("ordinal", pa.int64()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
    ("sha256", pa.string()),
]
_CATALOGUE_SCHEMA = pa.schema(
    [*_LOCATION_FIELDS, ("page_id", pa.int64()), ("url", pa.string())]
)
_RECORD_SCHEMA = pa.schema(
    [
        *_LOCATION_FIELDS,
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write each page (page_id, url, html) as a resource record in a new folder and return the catalogue.

    Each task writes its own files without a shuffle, and task retries are idempotent. The catalogue in `_catalogue`
    is committed last. A null `html` becomes an empty payload, a null `url` is stored as `about:blank`, and characters
    that are invalid in a header are percent-encoded. Duplicate rows are written as separate records.
    """
    filesystem = HadoopFileSystem(pages.sparkSession, folder)
    if filesystem.exists(folder):
        raise FileExistsError(folder)
    uri = filesystem.uri(folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records_df = pages.select(
        F.col("page_id").cast("long"), "url", F.col("html").cast("binary")
    )
    catalogue_df = records_df.sortWithinPartitions("page_id", "url", "html").mapInArrow(
        lambda batches: _write_files(batches, uri, date, file_bytes),
        from_arrow_schema(_CATALOGUE_SCHEMA),
    )
    catalogue_df.write.parquet(f"{folder}/_catalogue/records")
    return read_catalogue(pages.sparkSession, folder)


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_CATALOGUE_SCHEMA)).parquet(
        f"{folder}/_catalogue/records"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file` name and `size` of each non-empty `.warc.gz` file in a folder."""
    if not HadoopFileSystem(spark, folder).exists(folder):
        return spark.createDataFrame([], "file string, size long")
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(folder)
    )
    return files_df.select(
        F.substring_index("path", "/", -1).alias("file"), F.col("length").alias("size")
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record with its `headers` and `payload`. The result can also serve as an external archive's catalogue.

    Raises on a corrupt file; use `fixity.audit_replicas` to locate the corruption.
    """
    uri = HadoopFileSystem(spark, folder).uri(folder)
    return list_files(spark, folder).mapInArrow(
        lambda batches: _read_files(batches, uri), from_arrow_schema(_RECORD_SCHEMA)
    )


def open_file(folder_uri: str, filename: str) -> pa.NativeFile:
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    return filesystem.open_input_file(f"{folder}/{filename}")


def write_file_atomic(folder_uri: str, filename: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden temporary file and rename it, so that readers never see a partial file."""
    filesystem, folder = fs.FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, buffer_size=READ_BYTES) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(temp_path, f"{folder}/{filename}")


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    def stream_and_catalogue(
        records: Iterable[tuple[dict, bytes]], entries: list[dict]
    ) -> Iterator[bytes]:
        for entry, member in records:
            entries.append(entry)
            yield member

    for filename, records in groupby(
        _assign_records_to_files(batches, date, file_bytes),
        key=lambda record: record[0]["file"],
    ):
        entries: list[dict] = []
        write_file_atomic(uri, filename, stream_and_catalogue(records, entries))
        yield pa.RecordBatch.from_pylist(entries, _CATALOGUE_SCHEMA)


def _assign_records_to_files(
    batches: Iterable[pa.RecordBatch], date: str, file_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    partition_id = TaskContext.get().partitionId()
    file_idx = 0
    ordinal = 0
    offset = 0
    for batch in batches:
        for page_id, url, html in zip(
            batch["page_id"].to_pylist(), batch["url"].to_pylist(), batch["html"]
        ):
            if offset >= file_bytes:
                file_idx, ordinal, offset = file_idx + 1, 0, 0
            filename = f"pages-{partition_id:05d}-{file_idx:05d}.warc.gz"
            payload = html.as_py() or b""
            digest = hashlib.sha256(payload).hexdigest()
            headers = {
                "WARC-Type": "resource",
                "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{filename}/{ordinal}/{digest}').urn}>",
                "WARC-Date": date,
                "WARC-Target-URI": quote(url or "about:blank", _PRINTABLE),
                "WARC-Block-Digest": f"sha256:{digest}",
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            }
            header_block = "".join(
                f"{field}: {value}\r\n" for field, value in headers.items()
            )
            member = gzip.compress(
                f"WARC/1.1\r\n{header_block}\r\n".encode() + payload + b"\r\n\r\n",
                4,
                mtime=0,
            )
            yield _build_record_location(filename, ordinal, offset, member) | {
                "page_id": page_id,
                "url": url,
            }, member
            ordinal = ordinal + 1
            offset = offset + len(member)


def _read_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for filename in (
        filename for batch in batches for filename in batch["file"].to_pylist()
    ):
        rows, n_bytes, offset = [], 0, 0
        with open_file(uri, filename) as stream:
            try:
                for ordinal, (member, record) in enumerate(_iter_gzip_members(stream)):
                    rows.append(
                        _build_record_location(filename, ordinal, offset, member)
                        | _parse_record(record)
                    )
                    n_bytes, offset = n_bytes + len(record), offset + len(member)
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, n_bytes = [], 0
            except (zlib.error, ValueError) as error:
                raise ValueError(
                    f"{filename} has no valid record at offset {offset}: {error}"
                ) from error
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[bytes, bytes]]:
    """Yield the compressed and decompressed bytes of each gzip member."""
    chunk = b""
    while chunk := chunk or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        compressed = [chunk]
        decompressed = [decompressor.decompress(chunk)]
        while not decompressor.eof:
            compressed.append(stream.read(READ_BYTES))
            if not compressed[-1]:
                raise ValueError("the file ends early")
            decompressed.append(decompressor.decompress(compressed[-1]))
        chunk = decompressor.unused_data
        yield b"".join(compressed).removesuffix(chunk), b"".join(decompressed)


def _parse_record(record: bytes) -> dict:
    header_block, _, body = record.partition(b"\r\n\r\n")
    version, *lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        field.strip().lower(): value.strip()
        for field, _, value in (line.partition(":") for line in lines)
    }
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or length < 0 or body[length:] != b"\r\n\r\n":
        raise ValueError("the member is not exactly one WARC record")
    return {"headers": list(headers.items()), "payload": body[:length]}


def _build_record_location(
    filename: str, ordinal: int, offset: int, member: bytes
) -> dict:
    digest = hashlib.sha256(member).hexdigest()
    return {
        "file": filename,
        "ordinal": ordinal,
        "offset": offset,
        "length": len(member),
        "sha256": digest,
    }
