"""Numeric cleanup applied where vendor or stored values enter a computation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; other values are unchanged.

    NaN is not NULL in Spark: ``coalesce`` keeps it, ``NaN > 0`` is true and it would
    poison every window mean, so it is turned into a missing value on entry.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))
