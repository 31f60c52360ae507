"""Tests that queries return the same results as their equivalent SQL statements."""

from importlib.resources import files

import pytest

from plumewatch.plans import audits, get_equivalent_sql, evaluation, loading, monitoring
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_sql, session_settings

QUERIES = {
    name: query
    for module in (
        audits,
        evaluation,
        loading,
        monitoring,
    )
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
}
SQL_FILES = (files("plumewatch.plans") / "sql").iterdir()
QUERIES_WITH_SQL = sorted(
    {path.name.removesuffix(".sql") for path in SQL_FILES} - {"common_terms"}
)
PER_DEVICE_WINDOWS = [
    "anomaly_context",
    "anomaly_episodes",
    "arrival_order_audit",
    "chart_full_history",
    "compare_with_range_rule",
    "forecast_accuracy",
    "learn_alert_threshold",
    "learning_curve",
    "monitor_series",
    "reading_gaps",
    "recent_anomalies",
    "recent_readings",
    "score_chain_audit",
    "stuck_sensor_runs",
    "threshold_sweep",
    "to_series",
]


@pytest.fixture(scope="module", params=["stored", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "stored":
        return f"{data_root}/sf0.01"
    output_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, output_dir)
    return output_dir


@pytest.mark.parametrize("name", PER_DEVICE_WINDOWS)
def test_hot_key_splitting_preserves_results(spark, data_root, split_hot_keys, name):
    data_dir = f"{data_root}/sf0.01"
    with session_settings(spark, {"spark.sql.shuffle.partitions": 40}):
        assert_same_rows(
            QUERIES[name](spark, data_dir), run_sql(get_equivalent_sql(name), data_dir)
        )
