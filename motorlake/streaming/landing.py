"""Ingest the topic into a landing table: one typed row per delivery, including invalid, late and duplicate messages."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.operators.audits import union_with_source
from motorlake.plans.messages import decode
from motorlake.sources import files
from motorlake.sources.warehouse import Warehouse

LANDING_TABLE = "landed_readings"


def landing_table_name(replay: str | None = None) -> str:
    """Return the landing table name for the original load or for a named replay."""
    if replay is None:
        return LANDING_TABLE
    if not re.fullmatch(r"[a-z0-9_]+", replay):
        raise ValueError(
            "name a replay with lower-case letters, digits and underscores"
        )
    return f"{LANDING_TABLE}_{replay}"


def land_messages(
    messages: DataFrame,
    warehouse: Warehouse,
    checkpoint_root: str | None = None,
    run_id: str | None = None,
    replay: str | None = None,
) -> DataFrame:
    """Append all unprocessed messages, stop the stream, and return the landing table.

    Checkpoints are stored per namespace under ``checkpoint_root`` (by default in the warehouse), and the next run
    resumes from them. A named ``replay`` reads the topic from the beginning into a separate table, leaving the
    original landing table unchanged.
    """
    table = landing_table_name(replay)
    checkpoint = f"{checkpoint_root or warehouse.folder('progress')}/{warehouse.namespace}/{table}"
    _require_matching_checkpoint(warehouse, table, checkpoint)
    files.make_folder(warehouse.spark, warehouse.folder(table))
    decoded_df = (
        decode(messages)
        .drop("body")
        .withColumns({"ingested_at": F.now(), "run_id": F.lit(run_id).cast("string")})
    )
    writer = decoded_df.writeStream.options(
        checkpointLocation=checkpoint, path=warehouse.folder(table)
    )
    writer.trigger(availableNow=True).toTable(
        warehouse.table_name(table), warehouse.table_format
    ).awaitTermination()
    return warehouse.read(table)


def read_all_landing_tables(warehouse: Warehouse) -> DataFrame:
    """Union the landing table and all replay tables, with the source table name in the ``landing`` column."""
    tables = sorted(
        path.rpartition("/")[2]
        for path in files.glob(warehouse.spark, warehouse.folder(f"{LANDING_TABLE}*"))
    )
    return union_with_source(
        {table: warehouse.read(table) for table in tables or [LANDING_TABLE]}, "landing"
    )


def summarize_landing_runs(landing_df: DataFrame) -> DataFrame:
    """Return row counts and offset ranges per run and topic partition."""
    return landing_df.groupBy("run_id", "msg_partition").agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct("msg_offset").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(F.isnull("device_id")).alias("null_device_rows"),
    )


def replay_report(landing_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Compare per-channel row counts for the original load, the replays and the silver table built from both."""
    combined_df = landing_df.select("pid", "landing").unionByName(
        silver_df.select("pid", "value_outlier"), allowMissingColumns=True
    )
    return combined_df.groupBy("pid").agg(
        F.count_if(F.col("landing") == LANDING_TABLE).alias("first_rows"),
        F.count_if(F.col("landing") != LANDING_TABLE).alias("replay_rows"),
        F.count_if(F.isnull("landing")).alias("silver_rows"),
        F.count_if("value_outlier").alias("outlier_rows"),
    )


def _require_matching_checkpoint(
    warehouse: Warehouse, table: str, checkpoint: str
) -> None:
    """Raise if an existing table is paired with a new checkpoint, or an existing checkpoint with a new table.

    Spark would silently skip messages in either case.
    """
    log_dirs = (
        f"{warehouse.folder(table)}/_spark_metadata",
        f"{checkpoint}/offsets",
        f"{checkpoint}/commits",
    )
    has_sink_log, has_offsets, has_commits = (
        files.glob_exists(warehouse.spark, f"{log_dir}/[0-9]*") for log_dir in log_dirs
    )
    if (has_sink_log and not has_offsets) or (has_commits and not has_sink_log):
        raise RuntimeError(
            f"the progress in {checkpoint} is not that of {table}; name a replay to read the topic anew"
        )
