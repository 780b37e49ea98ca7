"""Aggregates that distinguish constant columns from columns with very low variance."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import var_pop, when


def variance_or_null(name: str) -> Column:
    """Return the population variance, or null if all values are equal.

    Merging partial aggregates introduces rounding error, so testing for zero variance is unreliable.
    """
    return when(F.min(name) < F.max(name), var_pop(name))
