"""Schema definitions for readings and messages."""

from __future__ import annotations

# The 24 text fields of a reading in wire order: column name -> JSON property.
TEXT_FIELDS = {
    "state_code": "stateCode",
    "county_code": "countyCode",
    "site_num": "siteNum",
    "parameter_code": "parameterCode",
    "poc": "poc",
    "latitude": "latitude",
    "longitude": "longitude",
    "datum": "datum",
    "parameter_name": "parameterName",
    "date_local": "dateLocal",
    "time_local": "timeLocal",
    "date_gmt": "dateGMT",
    "time_gmt": "timeGMT",
    "sample_measurement": "sampleMeasurement",
    "units_of_measure": "unitsOfMeasure",
    "mdl": "mdl",
    "uncertainty": "uncertainty",
    "qualifier": "qualifier",
    "method_type": "methodType",
    "method_code": "methodCode",
    "method_name": "methodName",
    "state_name": "stateName",
    "county_name": "countyName",
    "date_of_last_change": "dateOfLastChange",
}

# The four score fields (doubles) that follow the text fields in the wire format.
SCORE_FIELDS = {
    "prediction": "prediction",
    "error": "error",
    "anomaly": "anomaly",
    "prediction_next": "predictionNext",
}

WIRE_FIELDS = TEXT_FIELDS | SCORE_FIELDS
DEVICE_CODES = ("state_code", "county_code", "site_num", "parameter_code", "poc")
SERIES_FIELDS = (*DEVICE_CODES, "date_gmt", "time_gmt", "sample_measurement")

TEXT_SCHEMA = ", ".join(f"{name} string" for name in TEXT_FIELDS)
SCORE_SCHEMA = ", ".join(f"{name} double" for name in SCORE_FIELDS)

SERIES_COLUMNS = ("device_id", "event_time", "measurement")
SERIES_SCHEMA = "device_id string, event_time timestamp_ntz, measurement double"
SCORED_COLUMNS = (
    "device_id",
    "record_number",
    "event_time",
    "measurement",
    *SCORE_FIELDS,
)

MESSAGE_ID = ("topic", "partition_no", "msg_offset")
MESSAGE_ID_SCHEMA = "topic string, partition_no bigint, msg_offset bigint"
MESSAGE_COLUMNS = (*MESSAGE_ID, "msg_key", "msg_value")
MESSAGE_SCHEMA = f"{MESSAGE_ID_SCHEMA}, msg_key binary, msg_value binary"
ARRIVAL_ORDER = ("msg_offset", "topic", "partition_no")
LINE_ORDER = ("file_name", "line_no")

ALERT_THRESHOLD = 0.7
DISPLAY_WINDOW = 501
RAW_PARTITIONS = 10
