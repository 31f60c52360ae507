"""Boundary-case tests using small inputs with hand-computed expected results."""

from datetime import date, datetime, timedelta

import pytest

from plumewatch.operators import evaluation, monitoring, series_audits, topic_audits
from tests.samples import (
    DEVICE,
    START,
    make_df,
    line,
    payload,
    make_reading,
    make_scored_row,
)
from tests.support import sorted_rows

JUST_BELOW_THRESHOLD = 0.6999999999999999


def make_scored_df(spark, *rows):
    return make_df(spark, rows[::-1], "scored_readings")


def make_series(column, values, device_id="a"):
    """Build scored rows for one device at one-minute intervals, setting `column` to each of `values`."""
    return [
        make_scored_row(seq, device_id, seq, **{column: value})
        for seq, value in enumerate(values)
    ]


def time_at(minutes):
    return START + timedelta(minutes=minutes)


def make_readings_df(spark, *rows):
    return make_df(
        spark, [row | {"seq": seq} for seq, row in enumerate(rows)], "readings"
    )


def test_display_window_and_downsampling_at_501_row_boundary(spark):
    rows = [
        row
        for size in (500, 501, 502)
        for row in make_series("anomaly", [0.7] + [0.0] * (size - 1), str(size))
    ]
    scored_df = make_scored_df(spark, *rows)
    first_record_df = (
        monitoring.recent_readings(scored_df)
        .groupBy("device_id")
        .agg({"record_number": "min"})
    )
    assert sorted_rows(first_record_df) == [("500", 0), ("501", 0), ("502", 1)]
    flagged_df = (
        monitoring.get_display_windows(scored_df)
        .filter("anomaly > 0")
        .select("device_id", "readings_since")
    )
    assert sorted_rows(flagged_df) == [("500", 499), ("501", 500)]
    slots_df = monitoring.downsample_history(scored_df).select(
        "device_id", "slot", "first_x", "n_readings", "n_flagged"
    )
    assert sorted_rows(slots_df.filter("slot IN (0, 500)")) == [
        ("500", 0, 0, 1, 1),
        ("501", 0, 0, 1, 1),
        ("501", 500, 500, 1, 0),
        ("502", 0, 0, 2, 1),
        ("502", 500, 501, 1, 0),
    ]


def test_score_equal_to_threshold_is_flagged(spark):
    scored_df = make_scored_df(
        spark, *make_series("anomaly", [JUST_BELOW_THRESHOLD, 0.7, 0.725, 0.0, 0.7])
    )
    assert sorted_rows(
        monitoring.device_charts(scored_df).filter("series = 'flagged'").select("x")
    ) == [(1,), (2,), (4,)]
    sweep_df = evaluation.threshold_sweep(scored_df).filter("k BETWEEN 27 AND 30")
    assert sorted_rows(sweep_df) == [
        (27, 0.675, 4, 1, 2),
        (28, 0.7, 3, 1, 2),
        (29, 0.725, 1, 1, 1),
        (30, 0.75, 0, 0, 0),
    ]


def test_episode_uses_first_peak_and_ends_only_on_unflagged_row(spark):
    scored_df = make_scored_df(
        spark,
        make_scored_row(1, minute=50, anomaly=0.7, measurement=1.0),
        make_scored_row(2, minute=9000, anomaly=0.9, measurement=2.0),
        make_scored_row(3, "b"),
        make_scored_row(4, minute=10, anomaly=0.9, measurement=3.0),
        make_scored_row(5, anomaly=JUST_BELOW_THRESHOLD),
        make_scored_row(6, minute=1, anomaly=1.0, measurement=4.0),
    )
    assert sorted_rows(monitoring.anomaly_episodes(scored_df)) == [
        ("a", 1, 4, 3, time_at(10), time_at(9000), 0.9, 2.0, False),
        ("a", 6, 6, 1, time_at(1), time_at(1), 1.0, 4.0, True),
    ]


def test_anomaly_context_assigns_equidistant_row_to_earlier_flag(spark):
    scored_df = make_scored_df(
        spark,
        *make_series("anomaly", [0.7 if seq in (6, 10) else 0.0 for seq in range(17)])
    )
    context_df = monitoring.anomaly_context(scored_df).select(
        "seq", "flag_seq", "distance"
    )
    assert sorted_rows(context_df.filter("seq IN (0, 1, 6, 8, 9, 15, 16)")) == [
        (1, 6, -5),
        (6, 6, 0),
        (8, 6, 2),
        (9, 10, -1),
        (15, 10, 5),
    ]


def test_devices_rank_by_flag_count_then_peak_then_id_code_point(spark):
    rows = [
        make_scored_row(0, device_id, anomaly=0.7) for device_id in "éZabcdefgh"
    ] + [make_scored_row(0, "peak", anomaly=1.0), make_scored_row(0, "calm")]
    ranked_df = monitoring.top_anomalous_devices(
        make_scored_df(spark, *rows, *make_series("anomaly", [0.7, 0.7], "twice"))
    )
    assert [row[2] for row in sorted_rows(ranked_df)] == ["twice", "peak", *"Zabcdefg"]


def test_rollup_treats_null_code_as_separate_group(spark):
    area_codes = {"state_code": "10", "county_code": "001"}
    scored_df = make_scored_df(
        spark,
        make_scored_row(1, anomaly=1.0, site_num="1", **area_codes),
        make_scored_row(2, anomaly=0.5, **area_codes),
        make_scored_row(3, "b", **area_codes),
    )
    assert sorted_rows(monitoring.anomaly_rollup(scored_df)) == [
        (date(2024, 3, 1), "all", None, None, None, 3, 2, 1, 1, 0.5),
        (date(2024, 3, 1), "county", "10", "001", None, 3, 2, 1, 1, 0.5),
        (date(2024, 3, 1), "site", "10", "001", "1", 1, 1, 1, 1, 1.0),
        (date(2024, 3, 1), "site", "10", "001", "null", 2, 2, 0, 0, 0.25),
        (date(2024, 3, 1), "state", "10", None, None, 3, 2, 1, 1, 0.5),
    ]


def test_forecast_accuracy_starts_at_second_row_and_learning_curve_at_third(spark):
    pairs = [(1.0, 99.0), (2.0, 2.0), (4.0, 1.0), (4.0, 8.0), (9.0, 9.0)]
    rows = [
        make_scored_row(seq, measurement=actual, prediction=predicted, anomaly=seq / 4)
        for seq, (actual, predicted) in enumerate(pairs)
    ]
    scored_df = make_scored_df(spark, *rows, make_scored_row(0, "single"))
    accuracy_df = evaluation.forecast_accuracy(scored_df)
    curve_df = evaluation.learning_curve(scored_df)
    assert sorted_rows(accuracy_df) == [
        ("a", 4, 1.75, 2.5, 4.0, 2.0),
        ("single", 0, None, None, None, None),
    ]
    assert sorted_rows(curve_df) == [
        (None, 2, 2, 1, 0.625, 1, 3.5),
        (None, 4, 1, 1, 1.0, 1, 0.0),
    ]


def test_range_rule_lookback_is_exactly_48_rows(spark):
    """The initial 9 keeps the 5 in row 48 in range, but not the 6 in row 49. Range bounds are inclusive."""
    cases = [(5.0, 0.7), (6.0, 0.7), (6.0, 0.0), (0.5, 0.0)]
    rows = make_series("measurement", [9.0] + [1.0] * 47) + make_series(
        "anomaly", [1.0] * 48, "short"
    )
    rows += [
        make_scored_row(seq, measurement=value, anomaly=score)
        for seq, (value, score) in enumerate(cases, 48)
    ]
    assert sorted_rows(
        evaluation.compare_with_range_rule(make_scored_df(spark, *rows))
    ) == [
        ("a", 1, 1, 1, 1),
        ("short", 0, 0, 0, 0),
    ]


def test_stuck_sensor_requires_six_equal_readings_after_deduplication(spark):
    rows = make_series("measurement", [1.0] * 5 + [2.0] * 6)
    duplicates = [
        make_scored_row(20, minute=4, measurement=1.0),
        make_scored_row(21, minute=7, measurement=2.0, anomaly=0.7),
    ]
    runs_df = series_audits.stuck_sensor_runs(make_scored_df(spark, *rows, *duplicates))
    assert sorted_rows(runs_df) == [("a", time_at(5), time_at(10), 2.0, 6, 1)]


def test_score_chain_audit_detects_repeats_gaps_and_resets(spark):
    scored_df = make_scored_df(
        spark,
        make_scored_row(1, minute=1, prediction=9.0, prediction_next=1.0),
        make_scored_row(2, minute=2, prediction=1.0, prediction_next=2.0),
        make_scored_row(3, minute=1, prediction=9.0, prediction_next=1.0),
        make_scored_row(4, minute=3, prediction=2.0, prediction_next=3.0),
        make_scored_row(5, minute=5, prediction=0.0, anomaly=0.1, prediction_next=5.0),
        make_scored_row(6, minute=6, prediction_next=6.0),
        make_scored_row(7, minute=1, prediction=9.0, prediction_next=1.0),
    )
    assert sorted_rows(series_audits.score_chain_audit(scored_df)) == [
        (3, "a", "repeat", 1),
        (5, "a", "gap", 4),
        (6, "a", "reset", 5),
        (7, "a", "repeat", 1),
    ]


def test_late_reading_can_also_be_duplicate_or_correction(spark):
    rows = (
        make_reading(0, "0.02"),
        make_reading(3, 1),
        make_reading(0, "2E-2"),
        make_reading(3, 2),
        make_reading(3, 1),
        make_reading(9, "?"),
    )
    assert sorted_rows(
        series_audits.arrival_order_audit(make_readings_df(spark, *rows))
    ) == [(DEVICE, 5, 1, 180, 1, 2)]


def test_gap_must_exceed_twice_the_shortest_modal_interval(spark):
    readings_df = make_readings_df(
        spark, *(make_reading(hour) for hour in (9, 0, 1, 2, 2, 4, 6))
    )
    gaps_df = series_audits.reading_gaps(readings_df).select(
        "gap_start", "gap_end", "gap_minutes", "usual_minutes"
    )
    assert sorted_rows(gaps_df) == [(time_at(360), time_at(540), 180, 60)]


@pytest.fixture
def raw_messages(spark):
    """Return synthetic messages for a device that hashes to partition 0. The last value is deliberately truncated."""
    rows = [
        (
            "air_raw",
            0,
            10,
            DEVICE.encode(),
            payload(make_reading(0, "2E-2")),
            datetime(2024, 1, 1),
        ),
        ("air_raw", 0, 20, None, payload(make_reading(0, "0.02")), None),
        ("air_raw", 0, 30, b"other", payload(make_reading(1, 5)), datetime(2024, 1, 3)),
        ("air_raw", 4, 10, DEVICE.encode(), payload(make_reading(2, "?")), None),
        ("air_raw_mobile", 0, 10, DEVICE.encode(), payload(make_reading(3, 1)), None),
        ("air_raw", 0, 40, DEVICE.encode(), b"{", datetime(2024, 1, 2)),
    ]
    return make_df(spark, rows, "raw_messages")


def test_routing_audit_counts_only_parseable_messages(raw_messages):
    assert sorted_rows(topic_audits.audit_routing(raw_messages)) == [
        (DEVICE, 0, 5, 3, 1, 2)
    ]


def test_consumer_lag_includes_message_at_next_offset(spark, raw_messages):
    offsets_df = make_df(
        spark,
        [("g", "air_raw", 0, 20), ("g", "air_raw", 4, 11), ("g", "gone", 0, 0)],
        "group_offsets",
    )
    assert sorted_rows(topic_audits.compute_consumer_lag(raw_messages, offsets_df)) == [
        ("g", "air_raw", 0, 1, 3, 20, datetime(2024, 1, 2)),
        ("g", "air_raw", 4, 1, 0, None, None),
        ("g", "gone", 0, 0, 0, None, None),
    ]


def test_reconcile_load_matches_on_event_time_and_numeric_value(spark, raw_messages):
    csv_readings = [
        make_reading(3, "header"),
        make_reading(0, "0.020"),
        make_reading(1, 6),
        make_reading(2, 1),
    ]
    lines_df = make_df(
        spark,
        [
            ("f", line_no, line(fields))
            for line_no, fields in enumerate(csv_readings, 1)
        ],
        "csv_lines",
    )
    assert sorted_rows(topic_audits.reconcile_load(lines_df, raw_messages)) == [
        (DEVICE, 1, 1, 2, 1, 1)
    ]


def test_partition_load_lists_all_partitions_and_counts_reassigned_devices(spark):
    """The two key hashes end in 0 and 1, so the second device is reassigned when there is only one partition."""
    load_df = topic_audits.compute_partition_load(
        make_readings_df(spark, make_reading(), make_reading(), make_reading(poc="2")),
        [1, 5],
    )
    empty_partitions = [(5, partition, 0, 0, 0) for partition in (2, 3, 4)]
    assert sorted_rows(load_df) == [
        (1, 0, 2, 3, 1),
        (5, 0, 1, 2, 0),
        (5, 1, 1, 1, 0),
        *empty_partitions,
    ]
