"""Small synthetic tables with ties, nulls, extreme values and deliberately malformed records."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from tests.samples import (
    DEVICE,
    START,
    make_df,
    line,
    payload,
    make_reading,
    make_scored_row,
)

CODES = ["1", "1", "1", "1", "01", " 1", "", None, "null", "🌫", "￮"]
DATES = ["2024-03-10"] * 9 + [
    "2024-11-03",
    "2024-12-31",
    "1969-12-31",
    "0001-01-01",
    "9999-12-31",
    "2023-02-29",
    None,
]
TIMES = [f"{hour}:{minute}" for hour in range(6) for minute in ("00", "09", "30")] + [
    "02:30",
    "23:59",
    "24:00",
    "",
]
VALUES = [
    "0.020",
    "2E-2",
    " .02 ",
    "0",
    "-0.0",
    "0.1",
    "0.1001",
    "-999",
    "1e30",
    "NaN",
    "",
    None,
]
SCORES = [0.0, 0.0, 0.025, 0.675, 0.7, 0.7, 0.6999999999999998, 1.0]


def write_edge_case_tables(spark, output_dir):
    rng = random.Random(11)
    choice = rng.choice

    def sample_seqs(n_rows):
        return [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), n_rows - 2)]

    def sample_reading():
        return make_reading(
            poc=choice(CODES),
            parameter_code=choice(["44201"] * 5 + ["", None]),
            date_gmt=choice(DATES),
            time_gmt=choice(TIMES),
            sample_measurement=choice(VALUES),
            method_name=choice(["", None, 'a "b" \\', "\tc"]),
            units_of_measure=choice(["ppm", "PPM", None]),
            date_of_last_change=choice(["", None, "2024-01-01", "2024-1-2"]),
        )

    def sample_csv_line():
        fields = {name: value or "" for name, value in sample_reading().items()}
        full_line = line(
            fields,
            *choice([[]] * 4 + [["x"], ["1", ".5", "0.7", "2e1"], ["1", "", "3", "4"]]),
        )
        return choice([full_line] * 9 + ["", " ", full_line[:40]])

    def sample_timestamp():
        extremes = [
            datetime(1, 1, 1),
            datetime(1969, 12, 31, 23, 59, 59, 999_999),
            datetime.max,
        ]
        return (
            choice(extremes)
            if rng.random() < 0.05
            else START + timedelta(minutes=30 * rng.randrange(150))
        )

    def generate_messages(topics):
        positions = {
            (choice(topics), rng.randrange(3), choice([0, 2**62]) + rng.randrange(150))
            for _ in range(900)
        }
        for position in sorted(positions):
            full_payload = payload(
                sample_reading()
                | {"anomaly": choice([*SCORES, None, 1, "high"]), "error": rng.random()}
            )
            value = choice(
                [full_payload] * 15 + [None, b"{}", b"[]", b"\xff", full_payload[:-1]]
            )
            yield *position, choice([None, b"\xff", DEVICE.encode()]), value, choice(
                [None, sample_timestamp()]
            )

    def sample_scored_row(seq):
        forecast_fields = {
            name: choice([0.0, 0.0, 0.0, -0.0, 0.5])
            for name in ("prediction", "error", "prediction_next")
        }
        codes = {
            name: choice(["1", None, "null"])
            for name in ("state_code", "county_code", "site_num", "parameter_code")
        }
        values = {
            "event_time": sample_timestamp(),
            "measurement": choice([0.0] * 6 + [-0.0, rng.random()]),
            "anomaly": choice(SCORES),
        }
        return make_scored_row(seq, choice(devices)) | forecast_fields | codes | values

    def sample_indices():
        return choice([None, [], [None], rng.choices([1, 2, 3, 4, None], k=5)])

    devices = ["a"] * 12 + ["A", "", "🌫", "￮"]
    line_counts = {
        "b.csv": 200,
        "B.csv": 100,
        "🌫.csv": 50,
        "￮.csv": 50,
        "only a header": 1,
    }
    partition_offsets = [
        ("air_raw", 0, 70),
        ("air_raw", 1, -1),
        ("air_raw_mobile", 2, 2**62 + 9),
        ("AIR_RAW", 0, 0),
        ("gone", 0, 0),
    ]
    tables = {
        "readings": [sample_reading() | {"seq": seq} for seq in sample_seqs(900)],
        "csv_lines": [
            (name, i + 1, sample_csv_line())
            for name, n_lines in line_counts.items()
            for i in range(n_lines)
        ],
        "raw_messages": generate_messages(
            ["air_raw", "air_raw_mobile", "AIR_RAW", " air,raw"]
        ),
        "enriched_messages": generate_messages(["air_enriched", "other"]),
        "scored_readings": [
            *map(sample_scored_row, sample_seqs(1200)),
            make_scored_row(9999, "single", anomaly=1.0),
        ],
        "fault_labels": [
            (
                label_id,
                choice(devices),
                sample_timestamp(),
                choice([None, sample_timestamp()]),
                None,
            )
            for label_id in range(40)
        ]
        * 2,
        "inferences": [
            (seq, choice(devices), rng.random(), choice([None, 0.5]), choice(SCORES))
            for seq in sample_seqs(60)
        ],
        "cell_traces": [
            (
                seq,
                choice(devices),
                0.0,
                sample_indices(),
                sample_indices(),
                sample_indices(),
            )
            for seq in sample_seqs(80)
        ],
        "pooler_columns": [
            (-column, rng.choices([None, -1, 999, 1000], k=choice([0, 275, 280])))
            for column in range(50)
        ],
        "encoder_ranges": [],
        "group_offsets": [
            (group, *partition_offset)
            for group in ("scoring", "Scoring")
            for partition_offset in partition_offsets
        ],
        "events": [],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_df(spark, rows, name).toArrow(), f"{output_dir}/{name}.parquet"
        )
