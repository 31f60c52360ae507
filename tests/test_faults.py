import random
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pytest

from plumewatch.operators import faults
from plumewatch.plans import get_equivalent_sql
from plumewatch.sources.catalog import SCHEMAS
from tests.samples import START, make_df, make_scored_row
from tests.support import assert_same_rows


def make_edge_case_times():
    """Return timestamps from microseconds to centuries apart, including some on time bucket boundaries."""
    rng = random.Random(7)
    random_times = [
        START
        + timedelta(microseconds=rng.choice([-1, 1]) * int(10 ** rng.uniform(0, 16)))
        for _ in range(150)
    ]
    boundary_times = [
        datetime(1970, 1, 1) + timedelta(microseconds=n * 2**44 + offset)
        for n in (-1, 0, 97)
        for offset in (-1, 0, 1)
    ]
    return random_times + boundary_times


@pytest.mark.parametrize(
    "operator", [faults.fault_detection_report, faults.learn_alert_threshold]
)
def test_matches_sql_range_join_on_edge_case_labels(spark, either_plan, operator):
    rng = random.Random(1)
    times = make_edge_case_times()
    readings = [
        make_scored_row(
            seq,
            rng.choice("aaabc"),
            event_time=rng.choice(times),
            anomaly=rng.randrange(81) / 80,
        )
        | {"parameter_code": rng.choice(["x", "y", None])}
        for seq in range(600)
    ]
    end_times = [*times, None, datetime.max]
    labels = [
        (i, rng.choice("aaaz"), rng.choice(times), rng.choice(end_times), None)
        for i in range(120)
    ]
    labels += [
        (200 + i, "b", time, time + timedelta(days=1), "DRIFT")
        for i, time in enumerate(times[-12:])
    ]
    tables = {name: make_df(spark, [], name) for name in SCHEMAS}
    tables["scored_readings"] = make_df(
        spark,
        [*readings, make_scored_row(999, "lone", parameter_code="w")],
        "scored_readings",
    )
    tables["fault_labels"] = make_df(spark, labels + labels[:9], "fault_labels")
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        expected = pa.table(connection.sql(get_equivalent_sql(operator.__name__)))
    assert_same_rows(
        operator(tables["scored_readings"], tables["fault_labels"]), expected
    )
