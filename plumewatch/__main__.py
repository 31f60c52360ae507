"""Command-line entry point. Run `python -m plumewatch JOB SETTINGS.toml`, or pass this file to `spark-submit`."""

from __future__ import annotations

import argparse
import uuid
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumewatch.operators.backfill import BatchScorer
from plumewatch.operators.readings import get_valid_readings
from plumewatch.settings import Settings
from plumewatch.sources.catalog import SCHEMAS
from plumewatch.streaming.alerts import Alerter
from plumewatch.streaming.archive import Archiver
from plumewatch.streaming.detector import Detector
from plumewatch.streaming.intake import DeviceSequencer, MessageGuard, RedeliveryFilter
from plumewatch.streaming.loader import Loader
from plumewatch.streaming.monitors import ChartMonitor, DeviceMonitor
from plumewatch.streaming.pacing import PacedDetector
from plumewatch.streaming.rehearsal import drain
from plumewatch.streaming.resizer import TopicResizer
from plumewatch.streaming.summaries import DeviceStatusSummary, WindowSummary
from plumewatch.workflow import (
    clean_detect_alert,
    export_models,
    load_detect_monitor,
    load_files,
)

STREAMING_JOBS = {
    "watch": ("publish each new CSV file to the raw topic", [Loader]),
    "guard": (
        "split the raw topics into usable readings and dead letters",
        [MessageGuard],
    ),
    "deduplicate": (
        "copy the raw topics without redelivered readings",
        [RedeliveryFilter],
    ),
    "sequence": (
        "number each device's raw messages and mark late ones",
        [DeviceSequencer],
    ),
    "detect": (
        "score the raw topics into the enriched topic, and report each batch",
        [PacedDetector],
    ),
    "monitor": (
        "keep the overall chart and each device's window",
        [ChartMonitor, DeviceMonitor],
    ),
    "alert": ("raise and clear alerts", [Alerter]),
    "summarise": (
        "keep the status table and the ten-minute totals",
        [DeviceStatusSummary, WindowSummary],
    ),
    "archive": ("store the enriched topic by day", [Archiver]),
    "resize": (
        "copy the raw topics to new ones with other partition counts",
        [TopicResizer],
    ),
}
FILE_JOBS = {
    "load": "publish the new CSV files to the raw topic",
    "run": "load, detect and monitor in sequence, and show flagged readings",
}
WORK_DIR_JOBS = {
    "run-alerts": "deduplicate, detect and alert in sequence, and show the alerts",
    "export": "copy the detector's models to the table that 'score' continues",
}
TABLE_JOBS = {
    "backfill": "score a table of readings with fresh models",
    "score": "score the next table of readings with the saved models",
    "warm-up": "train on a table of readings and hand the models to the detector",
}


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="plumewatch", description="Online anomaly scores for fleets of sensors."
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page, which is off otherwise",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    descriptions = (
        FILE_JOBS
        | WORK_DIR_JOBS
        | TABLE_JOBS
        | {name: job[0] for name, job in STREAMING_JOBS.items()}
    )
    for name, description in descriptions.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument("settings", help="a TOML file")
        if name in TABLE_JOBS:
            subparser.add_argument(
                "readings", help="a Parquet table of seq and the 24 text fields"
            )
        if name in STREAMING_JOBS:
            subparser.add_argument(
                "--drain",
                action="store_true",
                help="stop once the waiting input is processed",
            )
        elif name not in WORK_DIR_JOBS:
            subparser.add_argument(
                "--name",
                help="a finished run's name does nothing; by default the input names the run",
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    settings = Settings.from_toml(args.settings)
    builder = SparkSession.builder.appName(f"plumewatch-{args.job}")
    spark = builder.config("spark.ui.enabled", args.spark_ui).getOrCreate()
    if args.job in STREAMING_JOBS:
        settings = replace(
            settings, stop_when_drained=settings.stop_when_drained or args.drain
        )
        drain(
            *(job_class(spark, settings) for job_class in STREAMING_JOBS[args.job][1])
        )
    elif args.job == "load":
        load_files(spark, settings, args.name)
    elif args.job == "run":
        load_detect_monitor(spark, settings, args.name).filter("flagged").show(
            truncate=False
        )
    elif args.job == "run-alerts":
        clean_detect_alert(spark, settings).show(truncate=False)
    elif args.job == "export":
        export_models(spark, settings, settings.table_folder("score"), uuid.uuid4().hex)
    else:
        _score_table(spark, settings, args)


def _score_table(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    readings = spark.read.schema(SCHEMAS["readings"]).parquet(args.readings)
    scorer = BatchScorer(spark, settings.table_folder(args.job), settings.model)
    run_name = args.name or _get_input_id(readings)
    if args.job == "backfill":
        scorer.backfill(readings, run_name)
    elif args.job == "score":
        scorer.score_next(readings, run_name)
    else:
        scorer.train(readings, run_name)
        Detector(spark, settings).hand_over(
            scorer.models.read(), get_valid_readings(readings)
        )


def _get_input_id(df: DataFrame) -> str:
    """Derive a deterministic id from the input files' metadata, so that a retry resumes the failed run."""
    file_hash = F.xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    file_ids = df.select(file_hash.alias("id"))
    return f"files{file_ids.distinct().selectExpr('bit_xor(id)').first()[0]}"


if __name__ == "__main__":
    main()
