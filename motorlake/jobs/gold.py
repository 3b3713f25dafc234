"""Jobs that load the star schema. Dimensions keep SCD Type 2 history; fact tables are overwritten."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlake.concurrency import run_together
from motorlake.operators.audits import (
    count_where,
    require_unique_key,
    union_with_source,
)
from motorlake.operators.scd2 import Dimension, open_versions, compute_version_changes
from motorlake.plans.star import (
    POLICYHOLDER,
    VEHICLE,
    build_claims_fact,
    build_snapshot,
    build_telemetry_fact,
)
from motorlake.sources import files
from motorlake.sources.history_folder import HistoryStore
from motorlake.sources.swap_folder import DoubleBufferedTable
from motorlake.sources.warehouse import Warehouse

FACT_CLAIMS = "fact_claims"
FACT_TELEMATICS = "fact_telematics"
STAR_TABLES = (POLICYHOLDER.name, VEHICLE.name, FACT_CLAIMS, FACT_TELEMATICS)
POLICIES_WITHOUT_PERSON = "policies_without_person"


def import_history(
    warehouse: Warehouse, dimension: Dimension, history: DataFrame
) -> None:
    """Take over history that was kept elsewhere, unless the warehouse already has the dimension."""
    if not warehouse.exists(dimension.name):
        warehouse.update_history(dimension.name, lambda store: store.start(history))


def load_dimension(
    warehouse: Warehouse, policies: DataFrame, dimension: Dimension, as_of: datetime
) -> DataFrame:
    """Atomically create or upsert a dimension from silver policies, and return the stored table.

    Raises on null or duplicate policy keys, or if ``as_of`` precedes the last load, as these would corrupt the history.
    """
    require_unique_key(policies, "policy_id")
    return _load_dimension_table(warehouse, policies, dimension, as_of)


def load_dimension_folder(
    path: str, policies: DataFrame, dimension: Dimension, as_of: datetime
) -> DataFrame:
    """Load a path-based dimension that is not registered in the catalog. Otherwise the same as ``load_dimension``."""
    spark = policies.sparkSession
    store = HistoryStore(DoubleBufferedTable(spark, files.qualify_path(spark, path)))
    require_unique_key(policies, "policy_id")
    _upsert_dimension(store, policies, dimension, as_of)
    return spark.sql(store.query())


def load_policyholders(
    warehouse: Warehouse, policies: DataFrame, as_of: datetime
) -> DataFrame:
    """Load the policyholder dimension and write policies with a null ``person_id`` to a separate table."""
    policyholders, _ = run_together(
        warehouse.spark,
        lambda: load_dimension(warehouse, policies, POLICYHOLDER, as_of),
        lambda: warehouse.replace(
            POLICIES_WITHOUT_PERSON, policies.filter("person_id IS NULL")
        ),
    )
    return policyholders


def write_partitioned_by_date(
    warehouse: Warehouse, name: str, readings: DataFrame, rebalance: bool = True
) -> DataFrame:
    """Overwrite a table with readings, partitioned by ``event_date``.

    With ``rebalance``, each partition is written by only as many tasks as its size requires, instead of by every task.
    The shuffle can be skipped when the readings span only a day or two.
    """
    fact = build_telemetry_fact(readings)
    return warehouse.replace(
        name,
        fact.hint("rebalance", "event_date") if rebalance else fact,
        ["event_date"],
    )


def load_star(
    warehouse: Warehouse,
    policies: DataFrame,
    claims: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    gather_days: bool = True,
) -> None:
    """Load both dimensions from silver policies and overwrite both fact tables. The load is idempotent."""

    def load_dims_and_claims() -> DataFrame:
        load_policyholders(warehouse, policies, as_of)
        # load_policyholders has already validated the policy keys.
        vehicles = _load_dimension_table(warehouse, policies, VEHICLE, as_of)
        return warehouse.replace(FACT_CLAIMS, build_claims_fact(claims, vehicles))

    run_together(
        warehouse.spark,
        load_dims_and_claims,
        lambda: write_partitioned_by_date(
            warehouse, FACT_TELEMATICS, readings, gather_days
        ),
    )


def star_report(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the four tables, plus counts of current dimension rows and claims matching no vehicle."""
    current = {"current_rows": F.col("is_current")}
    unmatched = {"unmatched_rows": ~F.col("matched")}
    checks = {
        POLICYHOLDER.name: current,
        VEHICLE.name: current,
        FACT_CLAIMS: unmatched,
        FACT_TELEMATICS: {},
    }
    return union_with_source(
        {
            name: count_where(warehouse.read(name), **conditions)
            for name, conditions in checks.items()
        },
        "table_name",
    )


def _load_dimension_table(
    warehouse: Warehouse, policies: DataFrame, dimension: Dimension, as_of: datetime
) -> DataFrame:
    return warehouse.update_history(
        dimension.name,
        lambda store: _upsert_dimension(store, policies, dimension, as_of),
    )


def _upsert_dimension(
    store: HistoryStore, policies: DataFrame, dimension: Dimension, as_of: datetime
) -> None:
    store.require_in_order(as_of)
    snapshot = build_snapshot(policies, dimension)
    if store.exists():
        store.store(
            compute_version_changes(
                store.current(), store.closed(), snapshot, dimension, as_of
            ),
            as_of,
        )
    else:
        store.start(open_versions(snapshot, as_of), as_of)
