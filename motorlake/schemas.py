"""Schemas for the input tables and for the readings passed between layers."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE, TIMESTAMP = DateType(), TimestampType()


def schema_of(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from the given fields, followed by a nullable field for each keyword argument."""
    return StructType(
        [
            *fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


KEYLESS_POLICIES_SCHEMA = schema_of(
    person_id=BIGINT,
    kidsdriv=INT,
    birth=STRING,
    age=INT,
    homekids=INT,
    yoj=INT,
    income=STRING,
    parent1=STRING,
    home_val=STRING,
    mstatus=STRING,
    gender=STRING,
    education=STRING,
    occupation=STRING,
    travtime=INT,
    car_use=STRING,
    bluebook=STRING,
    tif=INT,
    car_type=STRING,
    red_car=STRING,
    oldclaim=STRING,
    clm_freq=INT,
    revoked=STRING,
    mvr_pts=INT,
    clm_amt=STRING,
    car_age=INT,
    claim_flag=INT,
    urbanicity=STRING,
)
RAW_POLICIES_SCHEMA = schema_of(
    StructField("policy_id", BIGINT), *KEYLESS_POLICIES_SCHEMA
)
POLICY_EXTRACTS_SCHEMA = schema_of(*RAW_POLICIES_SCHEMA, extract_ts=TIMESTAMP)

RAW_TELEMETRY_SCHEMA = schema_of(
    deviceid=STRING,
    timemili=BIGINT,
    timestamp_text=STRING,
    variable_name=STRING,
    value_text=STRING,
    alarmclass=INT,
)
READINGS_SCHEMA = schema_of(
    device_id=STRING, event_ms=BIGINT, pid=STRING, value=DOUBLE, alarm_class=INT
)

MESSAGES_SCHEMA = schema_of(
    msg_offset=BIGINT, msg_partition=INT, msg_time=TIMESTAMP, body=BINARY
)
# Fields of the JSON message body, in the same order as the corresponding READINGS_SCHEMA columns.
MESSAGE_BODY_SCHEMA = schema_of(
    device_id=STRING, timestamp=BIGINT, PID=STRING, value=DOUBLE, alarm_class=INT
)

VEHICLE_HISTORY_SCHEMA = schema_of(
    policy_id=BIGINT,
    person_id=BIGINT,
    car_type=STRING,
    car_use=STRING,
    car_age=DOUBLE,
    bluebook=DOUBLE,
    red_car=STRING,
    tif=INT,
    travtime=INT,
    effective_start=TIMESTAMP,
    effective_end=TIMESTAMP,
    is_current=BOOLEAN,
    version_no=INT,
)
CLAIM_FEED_SCHEMA = schema_of(
    claim_id=BIGINT,
    policy_id=BIGINT,
    person_id=BIGINT,
    claim_date=DATE,
    claim_amount=DOUBLE,
    claim_type=STRING,
)
CLAIM_INTAKE_SCHEMA = schema_of(
    claim_id=BIGINT, received_ts=TIMESTAMP, channel=STRING, police_report=BOOLEAN
)
CLAIM_REVIEWS_SCHEMA = schema_of(
    review_id=BIGINT,
    claim_id=BIGINT,
    opened_ts=TIMESTAMP,
    closed_ts=TIMESTAMP,
    outcome=STRING,
)
CSV_LINES_SCHEMA = schema_of(file_name=STRING, line_no=BIGINT, line_text=STRING)
STAGE_RUNS_SCHEMA = schema_of(
    platform=STRING, layer=STRING, start_ts=TIMESTAMP, end_ts=TIMESTAMP
)

INPUT_SCHEMAS = {
    "raw_policies": RAW_POLICIES_SCHEMA,
    "policy_extracts": POLICY_EXTRACTS_SCHEMA,
    "raw_telemetry": RAW_TELEMETRY_SCHEMA,
    "telemetry_messages": MESSAGES_SCHEMA,
    "vehicle_history": VEHICLE_HISTORY_SCHEMA,
    "claim_feed": CLAIM_FEED_SCHEMA,
    "claim_intake": CLAIM_INTAKE_SCHEMA,
    "claim_reviews": CLAIM_REVIEWS_SCHEMA,
    "policy_csv": CSV_LINES_SCHEMA,
    "telemetry_csv": CSV_LINES_SCHEMA,
    "stage_runs": STAGE_RUNS_SCHEMA,
}

# Maps schema column names to source-system column names where they differ.
SOURCE_COLUMN_NAMES = {
    "person_id": "id",
    "timestamp_text": "timestamp",
    "variable_name": "variable",
    "value_text": "value",
}
