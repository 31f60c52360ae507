"""Tests for the physical plan properties that determine performance on large tables."""

import re

import pytest

from plumewatch.plans import evaluation, loading, monitoring
from tests.support import session_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query, mode="formatted"):
        query(spark, f"{data_root}/sf0.001").explain(mode)
        return capsys.readouterr().out

    return explain


def count(node_name, plan):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (monitoring.flag_anomalies, 0),
        (loading.to_series, 1),
        (monitoring.anomaly_episodes, 1),
        (monitoring.anomaly_likelihood, 1),
    ],
)
def test_shuffle_count(plan_of, query, n_shuffles):
    assert count("Exchange", plan_of(query)) == n_shuffles


@pytest.mark.parametrize(
    "query", [monitoring.recent_readings, monitoring.recent_anomalies]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, query):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*, 501, Partial", plan_of(query)
    )


@pytest.mark.parametrize(
    "query", [loading.decode_enriched_messages, loading.split_invalid]
)
def test_parser_codegen_stays_within_jit_limit(plan_of, query):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_windows_over_split_hot_keys_shuffle_once(spark, plan_of, split_hot_keys):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 20}):
        plan = plan_of(evaluation.forecast_accuracy)
    assert (
        len(re.findall(r"hashpartitioning\(device_id#\d+, _slice#", plan))
        == count("Window", plan)
        == 1
    )
