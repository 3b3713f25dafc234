"""Job that reconciles claims against policies."""

from pyspark.sql import DataFrame

from motorlake.plans.claims import reconcile, reconciliation_summary
from motorlake.sources.run_log import report
from motorlake.sources.warehouse import Warehouse

RECONCILED_POLICIES = "reconciled_policies"
RECONCILIATION_SUMMARY = "reconciliation_summary"


def reconcile_claims(
    warehouse: Warehouse, claims: DataFrame, policies: DataFrame
) -> DataFrame:
    """Write and return per-policy balances, and report the largest discrepancy and the unbalanced policy count."""
    reconciled = warehouse.replace(RECONCILED_POLICIES, reconcile(claims, policies))
    report(warehouse, RECONCILIATION_SUMMARY, reconciliation_summary(reconciled))
    return reconciled
