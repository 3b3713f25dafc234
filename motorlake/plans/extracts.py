"""Validation and reporting for nightly extracts: snapshots of the policy table, each identified by ``extract_ts``."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from motorlake.functions.times import EPOCH
from motorlake.operators.audits import count_by_key, union_with_source
from motorlake.operators.joins import broadcast_join_if_small
from motorlake.operators.scd2 import mark_changes
from motorlake.plans.policies import clean_policies, cast_policies
from motorlake.plans.star import POLICYHOLDER, VEHICLE, deduplicate_people
from motorlake.schemas import KEYLESS_POLICIES_SCHEMA, POLICY_EXTRACTS_SCHEMA
from motorlake.sources.staging import stage

EXTRACT_TS_COLUMN = "extract_ts"
EXTRACT_KEY = ["policy_id", EXTRACT_TS_COLUMN]
NULL_KEY, CONFLICT = "null_key", "conflict"


def get_extract_times(extracts: DataFrame) -> list[datetime]:
    """Return the distinct extract timestamps in ascending order."""
    timestamps = extracts.select(F.unix_micros(EXTRACT_TS_COLUMN)).distinct().collect()
    return sorted(EPOCH + timedelta(microseconds=micros) for (micros,) in timestamps)


def get_accepted_rows(extracts: DataFrame) -> DataFrame:
    """Deduplicate to one row per policy and extract, dropping null keys and keys with conflicting rows.

    Conflicts are detected by comparing each key's minimum and maximum 64-bit row hash, so each task shuffles only one
    row per key. Two different rows are treated as equal on a hash collision, with probability 1 in 2 ** 64.
    """
    columns = KEYLESS_POLICIES_SCHEMA.names
    # xxhash64 skips nulls, so hash the null flags too to detect a value shifting into an adjacent null column.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    grouped = (
        extracts.filter("policy_id IS NOT NULL")
        .withColumn("digest", row_hash)
        .groupBy(*EXTRACT_KEY)
    )
    deduped = grouped.agg(
        F.any_value(F.struct(*columns)).alias("row"),
        (F.min("digest") == F.max("digest")).alias("agreed"),
    )
    return deduped.filter("agreed").select("policy_id", "row.*", EXTRACT_TS_COLUMN)


def get_rejected_rows(extracts: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the distinct rejected rows, each with its rejection ``reason``."""
    keyed_rows = extracts.filter("policy_id IS NOT NULL")
    duplicate_keys = keyed_rows.groupBy(*EXTRACT_KEY).count().filter("count > 1")
    accepted_keys = accepted.select(*EXTRACT_KEY, F.lit(True).alias("settled"))
    conflict_keys = (
        duplicate_keys.join(accepted_keys, EXTRACT_KEY, "left")
        .filter("settled IS NULL")
        .select(*EXTRACT_KEY)
    )
    conflicting = broadcast_join_if_small(
        keyed_rows, conflict_keys, EXTRACT_KEY, "left_semi"
    )
    rejected = (
        extracts.filter("policy_id IS NULL")
        .unionByName(conflicting)
        .select(*POLICY_EXTRACTS_SCHEMA.names)
        .distinct()
    )
    return rejected.withColumn(
        "reason", F.when(F.isnull("policy_id"), NULL_KEY).otherwise(CONFLICT)
    )


def validation_report(
    extracts: DataFrame, accepted: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count the total, duplicate, null-key, conflicting and accepted rows in each extract."""
    categories = {
        "null_key_rows": rejected.filter(F.col("reason") == NULL_KEY),
        "conflicting_rows": rejected.filter(F.col("reason") == CONFLICT),
        "accepted_rows": accepted,
    }
    duplicate_count = (F.col("total_rows") - sum(map(F.col, categories))).alias(
        "repeated_rows"
    )
    return count_by_key(EXTRACT_TS_COLUMN, total_rows=extracts, **categories).select(
        EXTRACT_TS_COLUMN, "total_rows", duplicate_count, *categories
    )


def clean_extracts(extracts: DataFrame, born_by: date | None) -> DataFrame:
    """Cast and clean the accepted rows of all extracts into silver policies."""
    return clean_policies(cast_policies(get_accepted_rows(extracts)), born_by)


def change_report(extracts: DataFrame) -> DataFrame:
    """Count the new, changed, unchanged and absent (previously seen) keys per extract and dimension."""
    required_cols = dict.fromkeys(
        (*POLICYHOLDER.columns, *VEHICLE.columns, EXTRACT_TS_COLUMN)
    )
    cleaned = stage(clean_extracts(extracts, born_by=None).select(*required_cols))
    dim_changes = {
        "policyholder": mark_changes(
            deduplicate_people(cleaned, EXTRACT_TS_COLUMN),
            POLICYHOLDER,
            EXTRACT_TS_COLUMN,
        ),
        "vehicle": mark_changes(cleaned, VEHICLE, EXTRACT_TS_COLUMN),
    }
    changes = union_with_source(
        {
            name: df.select(EXTRACT_TS_COLUMN, "change")
            for name, df in dim_changes.items()
        },
        "dimension",
    )
    # Include every extract and dimension pair, even if the extract has no keys for that dimension.
    all_pairs = (
        extracts.select(EXTRACT_TS_COLUMN)
        .distinct()
        .withColumn("dimension", F.explode(F.lit(list(dim_changes))))
    )
    counts = (
        changes.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy(EXTRACT_TS_COLUMN, "dimension")
        .agg(
            *(
                F.count_if(F.col("change") == kind).alias(f"{kind}_keys")
                for kind in ("new", "changed", "unchanged")
            )
        )
    )
    prior_window = (
        Window.partitionBy("dimension")
        .orderBy(EXTRACT_TS_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    known_key_count = F.zeroifnull(F.sum("new_keys").over(prior_window))
    return counts.withColumn(
        "absent_keys", known_key_count - F.col("changed_keys") - F.col("unchanged_keys")
    )
