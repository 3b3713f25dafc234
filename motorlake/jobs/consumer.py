"""Hourly consumer that ingests the message topic and builds the anomaly and per-device risk tables.

Only ingestion is incremental. Outlier flags depend on all values in a channel, so late-arriving data can change the
flags of earlier readings. Silver and gold are therefore fully rebuilt from the landing tables.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from motorlake.functions.aggregates import distinct_count
from motorlake.operators.audits import require, combine_summaries
from motorlake.plans.readings import clean_readings
from motorlake.plans.risk import HIGH_ALARM_CLASS, compute_device_risk, flag_anomalies
from motorlake.sources.run_log import logged_stage, report
from motorlake.sources.staging import unique_name
from motorlake.sources.warehouse import Warehouse
from motorlake.streaming.landing import read_all_landing_tables, land_messages

LIVE_SILVER = "live_silver_readings"
LIVE_ANOMALIES = "live_anomalies"
DEVICE_RISK = "live_device_risk"
CONSUMER_AUDIT = "consumer_audit"


def run_consumer(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint_dir: str | None = None,
    replay_name: str | None = None,
    high_alarm_class: int = HIGH_ALARM_CLASS,
) -> DataFrame:
    """Ingest new messages, rebuild and audit the three downstream tables, and return the risk summary."""
    run_id = unique_name("consumer")
    with logged_stage(warehouse, "streaming_bronze", run_id):
        land_messages(messages, warehouse, checkpoint_dir, run_id, replay_name)
    with logged_stage(warehouse, "streaming_silver", run_id):
        refresh_silver(warehouse)
    with logged_stage(warehouse, "streaming_gold", run_id):
        risk = warehouse.replace(
            DEVICE_RISK,
            compute_device_risk(refresh_anomalies(warehouse, high_alarm_class)),
        )
        audit_consumer(warehouse)
    return risk


def refresh_silver(warehouse: Warehouse) -> DataFrame:
    """Rebuild the live silver table. Message metadata is ignored, so redeliveries and replays are deduplicated."""
    return warehouse.replace(
        LIVE_SILVER, clean_readings(read_all_landing_tables(warehouse))
    )


def refresh_anomalies(
    warehouse: Warehouse, high_alarm_class: int = HIGH_ALARM_CLASS
) -> DataFrame:
    """Rebuild the anomaly table, which contains every live reading with its anomaly flag."""
    return warehouse.replace(
        LIVE_ANOMALIES, flag_anomalies(warehouse.read(LIVE_SILVER), high_alarm_class)
    )


def audit_consumer(warehouse: Warehouse) -> Row:
    """Report counts for the landing, silver, anomaly and risk tables, and raise if they are inconsistent."""
    landing_stats = read_all_landing_tables(warehouse).agg(
        F.count("*").alias("landed_rows"),
        F.count_if(F.isnull("device_id")).alias("null_device_rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
    silver_stats = warehouse.read(LIVE_SILVER).agg(
        F.count("*").alias("silver_rows"),
        F.count_if("value_outlier").alias("outliers"),
        F.count_if(F.isnull("alarm_class")).alias("null_classes"),
    )
    anomaly_stats = warehouse.read(LIVE_ANOMALIES).agg(
        F.count("*").alias("flagged_rows"), distinct_count("device_id").alias("devices")
    )
    risk_stats = warehouse.read(DEVICE_RISK).agg(F.count("*").alias("summary_rows"))
    counts = report(
        warehouse,
        CONSUMER_AUDIT,
        combine_summaries(landing_stats, silver_stats, anomaly_stats, risk_stats),
    )
    require(
        counts.silver_rows <= counts.landed_rows,
        "silver has no more rows than were landed",
    )
    require(
        counts.flagged_rows == counts.silver_rows,
        "every silver reading is in the anomaly table",
    )
    require(counts.summary_rows == counts.devices, "the summary has one row per device")
    return counts
