"""SCD Type 2 vehicle history from a stream of extracts, which may arrive split across batches and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.functions.times import epoch_day
from motorlake.operators.joins import bloom_prefilter
from motorlake.operators.scd2 import compute_corrections
from motorlake.plans.extracts import EXTRACT_TS_COLUMN, clean_extracts
from motorlake.plans.star import VEHICLE
from motorlake.schemas import (
    BIGINT,
    POLICY_EXTRACTS_SCHEMA,
    VEHICLE_HISTORY_SCHEMA,
    schema_of,
)
from motorlake.streaming.micro_batches import (
    BATCH,
    DAY,
    BatchLog,
    Publish,
    drain,
    refuse_earlier_layout,
)

# Each row holds the state of a version after the micro-batch whose ID is ``revision``.
REVISED_VERSIONS_SCHEMA = schema_of(
    *VEHICLE_HISTORY_SCHEMA, revision=BIGINT, event_day=BIGINT
)
LATEST_REVISIONS_SQL = """SELECT policy_id, version.*, version_no, revision FROM (
    SELECT policy_id, version_no, max(revision) AS revision,
        max_by(struct(* EXCEPT (policy_id, version_no, revision)), revision) AS version
    FROM {rows} GROUP BY policy_id, version_no)"""


def track_vehicle_history(
    extracts: DataFrame, folder: str, publish: Publish | None = None
) -> DataFrame:
    """Incrementally update the vehicle history in ``folder`` and return it.

    A late row can create a backdated version or conflict with an accepted row, so the extracts are retained. Each
    micro-batch rolls the affected policies back to its earliest extract and replays the stored extracts from there.
    Only inserted, updated or retracted versions are logged, and the history is the latest revision of each.
    """
    spark = extracts.sparkSession
    extract_log = BatchLog(
        spark,
        f"{folder}/extracts",
        schema_of(*POLICY_EXTRACTS_SCHEMA, event_day=BIGINT),
    )
    version_log = BatchLog(spark, f"{folder}/versions", REVISED_VERSIONS_SCHEMA)
    refuse_earlier_layout(spark, version_log.folder)
    publish = publish or spark.sql

    def build_history_query(before: int | None = None) -> str:
        log_sql = (
            version_log.query()
            if before is None
            else f"SELECT * FROM ({version_log.query()}) WHERE revision < {before}"
        )
        latest_sql = LATEST_REVISIONS_SQL.format(rows=f"({log_sql})")
        return f"SELECT * EXCEPT (revision) FROM ({latest_sql}) WHERE effective_start IS NOT NULL"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        extract_log.add(
            batch_df.withColumn(DAY, epoch_day(F.unix_millis(EXTRACT_TS_COLUMN))),
            batch_id,
        )
        changes_df = _changed_versions(
            spark.sql(build_history_query(before=batch_id)),
            extract_log.read(),
            batch_id,
        )
        # Revisions are never read by day. A null day puts a batch's rows in one partition, so they appear atomically.
        version_log.add(
            changes_df.withColumns(
                {"revision": F.lit(batch_id), DAY: F.lit(None).cast(BIGINT)}
            ),
            batch_id,
        )
        publish(build_history_query())

    drain(extracts, folder, process_batch)
    return publish(build_history_query())


def _changed_versions(
    history_df: DataFrame, extracts_df: DataFrame, batch_id: int
) -> DataFrame:
    batch_df = extracts_df.filter(F.col(BATCH) == batch_id)
    earliest_micros = batch_df.agg(F.unix_micros(F.min(EXTRACT_TS_COLUMN))).first()[0]
    if earliest_micros is None:
        return history_df.limit(0)
    start_ts = F.timestamp_micros(F.lit(earliest_micros))
    replay_df = extracts_df.filter(
        (F.col(DAY) >= epoch_day(F.unix_millis(start_ts)))
        & (F.col(EXTRACT_TS_COLUMN) >= start_ts)
    )
    if batch_id > 0:
        # Both sides use the same Bloom filter, so a false-positive policy is recomputed with no changes.
        history_df, replay_df = (
            bloom_prefilter(df, batch_df, [VEHICLE.key])
            for df in (history_df, replay_df)
        )
    return compute_corrections(
        history_df,
        clean_extracts(replay_df, born_by=None),
        VEHICLE,
        EXTRACT_TS_COLUMN,
        start_ts,
    )
