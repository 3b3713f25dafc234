"""Jobs that maintain dimension history: validate and merge nightly extracts, and repair corrupted history."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motorlake.functions.times import as_utc
from motorlake.jobs.gold import load_dimension
from motorlake.operators.scd2 import apply_snapshots, rewind_history
from motorlake.plans.extracts import (
    EXTRACT_TS_COLUMN,
    get_accepted_rows,
    get_extract_times,
    get_rejected_rows,
    validation_report,
)
from motorlake.plans.history import find_ambiguous_policies, repair
from motorlake.plans.policies import clean_policies, cast_policies
from motorlake.plans.star import POLICYHOLDER, VEHICLE, deduplicate_people
from motorlake.sources.history_folder import OutOfOrderError
from motorlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ACCEPTED_EXTRACTS = "accepted_extracts"
REJECTED_EXTRACTS = "rejected_extracts"
POLICYHOLDER_HISTORY = "dim_policyholder_history"
EXTRACTS_WITHOUT_PERSON = "extracts_without_person"
REPAIRED_HISTORY = "repaired_vehicle_history"
UNREPAIRABLE = "unrepairable_policies"


def validate_extracts(warehouse: Warehouse, extracts: DataFrame) -> DataFrame:
    """Write accepted rows, quarantine rejected rows with a reason, and return the counts per extract.

    Resubmitted extracts are overwritten. Others are retained so that a late-arriving extract can be merged in order.
    """
    is_incoming = F.col(EXTRACT_TS_COLUMN).isin(get_extract_times(extracts))
    accepted = _replace_where(
        warehouse, ACCEPTED_EXTRACTS, is_incoming, get_accepted_rows(extracts)
    )
    rejected = _replace_where(
        warehouse, REJECTED_EXTRACTS, is_incoming, get_rejected_rows(extracts, accepted)
    )
    return validation_report(extracts, accepted, rejected)


def merge_policyholder_extracts(
    warehouse: Warehouse, extracts: DataFrame, max_birth_date: date
) -> DataFrame:
    """Validate extracts, merge the stored accepted rows into the policyholder history, and return the history.

    If no history exists, the earliest extract initializes it. Otherwise it is rolled back to the earliest incoming
    extract, so late data gives the same result as a full rebuild. All extracts from that point are merged in one pass.
    """
    validate_extracts(warehouse, extracts)
    accepted = warehouse.read(ACCEPTED_EXTRACTS)
    history_exists = warehouse.exists(POLICYHOLDER_HISTORY)
    extract_times = get_extract_times(extracts if history_exists else accepted)
    if history_exists and not extract_times:
        return warehouse.read(POLICYHOLDER_HISTORY)
    start_ts = F.lit(min(extract_times, default=None)).cast("timestamp")
    in_merge_range = F.col(EXTRACT_TS_COLUMN) >= start_ts
    is_earliest = F.col(EXTRACT_TS_COLUMN) == start_ts
    cleaned = clean_policies(
        cast_policies(accepted.filter(in_merge_range)), max_birth_date
    )
    policies = cleaned.select("policy_id", *POLICYHOLDER.columns, EXTRACT_TS_COLUMN)
    _replace_where(
        warehouse,
        EXTRACTS_WITHOUT_PERSON,
        in_merge_range,
        policies.filter("person_id IS NULL"),
    )
    snapshots = deduplicate_people(policies, EXTRACT_TS_COLUMN)
    if history_exists:
        history = rewind_history(warehouse.read(POLICYHOLDER_HISTORY), start_ts)
    else:
        initial_history = apply_snapshots(
            None, snapshots.filter(is_earliest), POLICYHOLDER, EXTRACT_TS_COLUMN
        )
        history = warehouse.replace(POLICYHOLDER_HISTORY, initial_history)
        snapshots = snapshots.filter(~is_earliest)
    return warehouse.replace(
        POLICYHOLDER_HISTORY,
        apply_snapshots(history, snapshots, POLICYHOLDER, EXTRACT_TS_COLUMN),
    )


def load_vehicle_extract(warehouse: Warehouse, extract_ts: datetime) -> DataFrame:
    """Merge the stored accepted rows of one extract into the vehicle dimension, as of ``extract_ts``."""
    accepted = warehouse.read(ACCEPTED_EXTRACTS).filter(
        F.col(EXTRACT_TS_COLUMN) == F.lit(as_utc(extract_ts))
    )
    return load_dimension(
        warehouse, clean_policies(cast_policies(accepted), None), VEHICLE, extract_ts
    )


def backfill_vehicles(
    warehouse: Warehouse, extract_times: Sequence[datetime]
) -> DataFrame:
    """Load validated extracts sequentially, skipping any that are out of order, and return the change feed."""
    for extract_ts in extract_times:
        try:
            load_vehicle_extract(warehouse, extract_ts)
        except OutOfOrderError as exc:
            log.warning("%s", exc)
    return warehouse.changes(VEHICLE.name)


def repair_history(warehouse: Warehouse, history: DataFrame) -> DataFrame:
    """Write and return the repaired vehicle history, and record the policies that need manual review."""
    warehouse.replace(UNREPAIRABLE, find_ambiguous_policies(history))
    return warehouse.replace(REPAIRED_HISTORY, repair(history))


def _replace_where(
    warehouse: Warehouse, name: str, condition: Column, df: DataFrame
) -> DataFrame:
    """Replace the rows matching ``condition`` with ``df``, and return the matching rows of the updated table."""
    merged = (
        df.unionByName(warehouse.read(name).filter(~condition))
        if warehouse.exists(name)
        else df
    )
    return warehouse.replace(name, merged).filter(condition)
