"""Read CSV deliveries as numbered lines and parse them into readings.

A delivery is one logical CSV file: either a plain file or, when too large for a single writer,
a `file_name=<name>` folder of ordered part files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.functions.fields import (
    REJECTION_REASON,
    parse_number,
    with_columns_evaluated_once,
    with_series_columns,
)
from plumewatch.schema import (
    LINE_ORDER,
    SCORE_FIELDS,
    SERIES_COLUMNS,
    TEXT_FIELDS,
    WIRE_FIELDS,
)
from plumewatch.session import (
    broadcast_if_small,
    cached,
    session_defaults,
    get_task_count,
)
from plumewatch.sources.storage import HadoopFileSystem

SPLIT_KEY = ("file_path", "file_block_start")
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
READS_PER_TASK = 2
REJECT_COLUMNS = ("file_name", "line_no", "reason", "n_fields", "line_text")
REJECT_SCHEMA = (
    "file_name string, line_no bigint, reason string, n_fields int, line_text string"
)
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or all files under a folder, as `file_name`, `line_no` (1-based) and `line_text`."""
    return number_lines(
        _with_split_metadata(spark.read.text(path, recursiveFileLookup=True)), path
    )


def watch_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream the `path`, `length` and delivery `file_name` of one file, or of files arriving in a folder."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(path)
    # By default Spark silently skips a file that is a week older than the newest one it has seen.
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_SCHEMA)
        .option("maxFileAge", "36500d")
    )
    # The file stream source only accepts a single file if it is given as a glob pattern.
    folder, slash, name = _escape_glob(path.rstrip("/")).rpartition("/")
    files = reader.load(f"{folder}{slash}{{{name}}}", recursiveFileLookup=True)
    listing = files.select("path", "length", "_metadata.file_path")
    return listing.withColumn(
        "file_name", _delivery_name(HadoopFileSystem(spark, path).depth(path))
    ).drop("file_path")


def read_text(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the given files and folders as `line_text` with input split metadata.

    Listing and read parallelism are capped because the input consists of many small files. By default Spark
    would launch one listing task per path and read only a few files per task.
    """
    n_tasks = get_task_count(spark)
    with session_defaults(spark, {LISTING_PARALLELISM_SETTING: str(n_tasks)}):
        text = spark.read.text(
            [_escape_glob(path) for path in paths], recursiveFileLookup=True
        )
    return _with_split_metadata(text).coalesce(n_tasks * READS_PER_TASK)


@contextmanager
def parsed_in_place(text: DataFrame, root: str) -> Iterator[DataFrame]:
    """Parse and number the output of `read_text`, including headers, in one scan without shuffling the lines.

    Caching keeps row IDs stable, so line numbers can be derived from each input split's first ID and row count.
    """
    lines = parse_lines(
        text.withColumn("read_order", F.monotonically_increasing_id()),
        skip_header=False,
    )
    columns = *SPLIT_KEY, "read_order", *WIRE_FIELDS, "n_fields", "readable", "reason"
    with cached(
        lines.selectExpr(*columns, "if(readable, NULL, line_text) AS line_text")
    ) as parsed:
        split_counts = parsed.groupBy(*SPLIT_KEY).agg(
            F.count("*").alias("count"), F.min("read_order").alias("first_read")
        )
        with cached(_compute_split_offsets(split_counts, root)) as split_offsets:
            joined = parsed.join(
                broadcast_if_small(split_offsets, split_offsets.count()),
                list(SPLIT_KEY),
            )
            yield joined.withColumn(
                "line_no", F.expr("before + read_order - first_read + 1")
            )


def _escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?,\\]", r"\\\g<0>", path)


def _with_split_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "value AS line_text", *(f"_metadata.{name}" for name in SPLIT_KEY)
    )


def number_lines(text: DataFrame, root: str) -> DataFrame:
    """Number lines within each input split and add the split's offset, so no task has to process a whole file."""
    split_offsets = _compute_split_offsets(text.groupBy(*SPLIT_KEY).count(), root)
    return (
        text.selectExpr("*", "monotonically_increasing_id() AS read_order")
        .repartition(get_task_count(text.sparkSession), *SPLIT_KEY)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_path, file_block_start ORDER BY read_order) AS in_block",
        )
        .join(split_offsets, list(SPLIT_KEY), "left")
        .selectExpr("file_name", "before + in_block AS line_no", "line_text")
    )


def _compute_split_offsets(split_counts: DataFrame, root: str) -> DataFrame:
    """Add each split's delivery `file_name` and replace `count` with `before`, the number of preceding lines."""
    splits = split_counts.withColumn(
        "file_name",
        _delivery_name(HadoopFileSystem(split_counts.sparkSession, root).depth(root)),
    )
    window_spec = (
        "PARTITION BY file_name ORDER BY length(file_path), file_path, file_block_start"
    )
    return splits.selectExpr(
        "* EXCEPT (count)", f"sum(count) OVER ({window_spec}) - count AS before"
    )


def _delivery_name(root_depth: int) -> Column:
    """Return a file's path relative to the root or, for a part file, its `file_name` partition value.

    Spark escapes partition values, so they need a second round of URL decoding.
    """

    def url_decode_expr(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    rel_path = url_decode_expr(
        f"regexp_replace(file_path, '^[^/]*(//[^/]*)?(/[^/]+){{0,{root_depth}}}/', '')"
    )
    part_regex = f"'(?s)^file_name=(?:{HIVE_DEFAULT_PARTITION})?([^/]*)/[^/]*$'"
    return F.expr(
        f"if({rel_path} RLIKE {part_regex}, {url_decode_expr(f'regexp_extract({rel_path}, {part_regex})')}, {rel_path})"
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write numbered lines as deliveries readable by `read_lines`. Large deliveries are written in parallel."""
    sorted_lines = lines.repartitionByRange(
        get_task_count(lines.sparkSession), *LINE_ORDER
    ).sortWithinPartitions(*LINE_ORDER)
    sorted_lines.select("file_name", "line_text").write.partitionBy("file_name").text(
        folder
    )


def parse_lines(lines: DataFrame, skip_header: bool = True) -> DataFrame:
    """Split lines on commas, without quote handling or trimming. Only headers are dropped, if `skip_header` is set.

    Adds the 28 wire fields, the series columns, `n_fields`, `readable`, and `reason`: the first of
    'short_line', 'bad_score', 'bad_time' and 'bad_measurement' that applies, or null. Scores are
    parsed only from lines with exactly 28 fields; otherwise they default to 0.
    """
    score_exprs = {
        name: f"if(size(fields) = {len(WIRE_FIELDS)}, {parse_number(f'get(fields, {index})')}, 0D)"
        for index, name in enumerate(SCORE_FIELDS, len(TEXT_FIELDS))
    }
    has_null_score = " OR ".join(f"{name} IS NULL" for name in SCORE_FIELDS)
    parse_error = f"CASE WHEN n_fields < {len(TEXT_FIELDS)} THEN 'short_line' WHEN {has_null_score} THEN 'bad_score' END"
    tokenized = with_columns_evaluated_once(
        lines.filter("line_no != 1") if skip_header else lines,
        fields="split(line_text, ',')",
    )
    readings = with_columns_evaluated_once(
        tokenized, n_fields="size(fields)", **score_exprs
    ).selectExpr(
        "* EXCEPT (fields)",
        *(f"get(fields, {index}) AS {name}" for index, name in enumerate(TEXT_FIELDS)),
    )
    return with_series_columns(readings).selectExpr(
        "*",
        f"{parse_error} IS NULL AS readable",
        f"ifnull({parse_error}, {REJECTION_REASON}) AS reason",
    )


def parse_usable_lines(lines: DataFrame, skip_header: bool = True) -> DataFrame:
    """Parse lines and return only those that are valid for scoring."""
    return parse_lines(lines, skip_header).filter("reason IS NULL")


def validate_and_write_lines(
    lines: DataFrame, accepted_path: str, rejected_path: str, skip_header: bool = True
) -> None:
    """Write two new tables: valid readings, and rejected lines with their rejection reason."""
    parsed = parse_lines(lines, skip_header)
    parsed.filter("reason IS NULL").selectExpr(
        *LINE_ORDER, *SERIES_COLUMNS, *WIRE_FIELDS
    ).write.parquet(accepted_path)
    parsed.filter("reason IS NOT NULL").selectExpr(*REJECT_COLUMNS).write.parquet(
        rejected_path
    )
