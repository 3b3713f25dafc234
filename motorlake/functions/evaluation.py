"""Helpers to avoid re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so that it is evaluated once per row, however many downstream filters reference it.

    Predicate pushdown inlines a projected expression at every reference, which would parse a line or message once
    per filtered field. Wrapping the expression in a generator blocks the pushdown.
    """
    return F.explode_outer(F.array(expression))
