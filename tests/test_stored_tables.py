"""Check invariants on the stored tables for queries that have no SQL equivalent."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from plumewatch.model.alignment import LastResult
from plumewatch.model.config import ModelConfig
from plumewatch.model.learners import Scorer
from plumewatch.plans import audits, loading, monitoring, with_common_ctes
from tests.samples import payload
from tests.support import run_sql, sorted_rows
from tests.test_regions import brute_force_events

ARRIVAL_ORDER_SQL = "msg_offset, topic, partition_no"
HISTORY_SQL = "FROM usable_readings ORDER BY seq"
RAW_MESSAGES_SQL = f"FROM all_raw WHERE reason IS NULL ORDER BY {ARRIVAL_ORDER_SQL}"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def select(data_dir):
    return lambda statement: run_sql(with_common_ctes(statement), data_dir)


@pytest.fixture(scope="module")
def history(select):
    return score_sequentially(select(HISTORY_SQL))


@pytest.fixture(scope="module")
def streamed(select):
    return score_sequentially(select(RAW_MESSAGES_SQL))


def score_sequentially(readings):
    """Score pre-sorted readings one device at a time, without Spark."""
    scorer, scored_pdfs = Scorer(ModelConfig()), []
    for _, device_pdf in readings.to_pandas().groupby("device_id"):
        low = device_pdf.get("low", 0.0)
        high = device_pdf.get("high", 0.1)
        bucket_width = (high - low) / 100
        inputs = {
            "season": (device_pdf.event_time.dt.dayofyear - 1) * 124 // 366,
            "bucket": np.floor(
                (device_pdf.measurement.clip(low, high) - low + bucket_width / 2)
                / bucket_width
            ).astype(int),
            "measurement": device_pdf.measurement,
        }
        (results,) = scorer.feed([scorer.start(None)], [pa.record_batch(inputs)])
        scored_pdfs.append(
            device_pdf.assign(**inputs, **dict(zip(LastResult._fields, results)))
        )
    return pd.concat(scored_pdfs)


def assert_equals(actual_df, expected_pdf):
    assert sorted_rows(actual_df) == sorted_rows(
        pa.Table.from_pandas(expected_pdf[actual_df.columns], preserve_index=False)
    )


def assert_learns(scored_pdf):
    """Assert low anomaly scores and forecasts beating the running mean (pooled from record 50); outliers must score high."""
    by_device = scored_pdf.groupby("device_id")
    running_mean = by_device.measurement.transform(
        lambda values: values.expanding().mean().shift()
    )
    after_warmup = scored_pdf.record_number >= 50
    assert (
        scored_pdf.anomaly[after_warmup].mean() < 0.3
        and (scored_pdf.anomaly[after_warmup] >= 0.7).mean() < 0.2
    )
    model_errors, baseline_errors = (
        (forecast - scored_pdf.measurement)[after_warmup].abs()
        for forecast in (scored_pdf.prediction, running_mean)
    )
    assert model_errors.median() < baseline_errors.median()
    assert scored_pdf.prediction_next.between(
        by_device.measurement.cummin(), by_device.measurement.cummax()
    ).all()
    assert (scored_pdf.anomaly[scored_pdf.record_number == 2] == 1).all()
    for _, device_pdf in by_device:
        first_per_bucket = device_pdf.drop_duplicates("bucket")
        for i, row in enumerate(first_per_bucket.itertuples()):
            if (
                row.record_number >= 2
                and (
                    abs(first_per_bucket.bucket.to_numpy()[:i] - row.bucket) >= 40
                ).all()
            ):
                assert row.anomaly >= 0.5


def test_models_learn_from_stored_history(history):
    assert_learns(history)


def test_raw_topic_messages_match_csv_lines(spark, data_dir, select):
    lines = select(
        """
        SELECT *, key_hash % 10 AS lane, row_number() OVER (PARTITION BY lane ORDER BY file_name, line_no) - 1 AS place
        FROM all_lines JOIN key_hashes USING (device_id) WHERE readable ORDER BY lane, place"""
    ).to_pylist()
    messages = (
        loading.load_csv_to_raw_topic(spark, data_dir)
        .orderBy("partition_no", "msg_offset")
        .collect()
    )
    assert [(*row[:3], json.loads(row.msg_value), row.anomaly) for row in messages] == [
        (
            row["lane"],
            row["place"],
            row["device_id"],
            json.loads(payload(row)),
            row["anomaly"],
        )
        for row in lines
    ]


def test_regional_events_match_brute_force(spark, data_dir, select):
    expected = brute_force_events(select("FROM scored_readings").to_pylist())
    assert sorted_rows(monitoring.regional_anomaly_events(spark, data_dir)) == expected


def assert_quantile(values, estimate, quantile, tolerance):
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + tolerance) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - tolerance) * len(values) - 1
    )


def test_approx_quantiles_are_within_tolerance(spark, data_dir, select):
    measurements_by_code = dict(
        sorted_rows(
            select(
                "SELECT parameter_code, list(measurement) FROM usable_readings GROUP BY 1"
            )
        )
    )
    for code, n_readings, *estimates in audits.approx_encoder_ranges(
        spark, data_dir
    ).collect():
        values = measurements_by_code.pop(code)
        assert n_readings == len(values)
        for estimate, quantile in zip(estimates, (0.01, 0.5, 0.99)):
            assert_quantile(values, estimate, quantile, 0.001)
    assert not measurements_by_code

    scores = sorted_rows(
        select(
            "SELECT device_id, list(anomaly), list(error) FROM scored_readings GROUP BY 1"
        )
    )
    approx_rows = sorted_rows(audits.approx_score_quantiles(spark, data_dir))
    for (_, anomalies, errors), row in zip(scores, approx_rows, strict=True):
        for values, estimate, quantile in zip(
            (anomalies, anomalies, errors, errors), row[2:], (0.5, 0.99, 0.5, 0.99)
        ):
            assert_quantile(values, estimate, quantile, 0.002)


def test_approx_counts_are_within_tolerance(spark, data_dir, select):
    daily_stats = select(
        "SELECT event_time::DATE, count(*), list(DISTINCT device_id) FROM usable_readings GROUP BY 1"
    )
    seen_devices = set()
    approx_rows = sorted_rows(audits.approx_model_counts(spark, data_dir))
    for (*exact_values, devices), row in zip(
        sorted_rows(daily_stats), approx_rows, strict=True
    ):
        seen_devices.update(devices)
        assert row[:2] == tuple(exact_values) and row[2:] == pytest.approx(
            (len(devices), len(seen_devices)), rel=0.05, abs=2
        )

    message_counts = dict(
        sorted_rows(
            select("SELECT device_id, count(*) FROM all_raw WHERE readable GROUP BY 1")
        )
    )
    total = sum(message_counts.values())
    heavy_hitters = audits.approx_busy_devices(spark, data_dir).collect()
    assert {
        device for device, count in message_counts.items() if count >= 0.02 * total
    } <= {row.device_id for row in heavy_hitters}
    for device, estimate, total_messages in heavy_hitters:
        assert total_messages == total and message_counts[device] >= 0.01 * total
        assert abs(estimate - message_counts[device]) <= 0.005 * total
