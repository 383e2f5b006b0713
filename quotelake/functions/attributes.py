"""Dimension attributes derived from a company name.

Every tracked company is a bank.  The country rule is a case-sensitive substring test: a
name containing ``Arab`` is listed in Jordan, any other in India.  The marker and both
countries are parameters so that other registries can use their own rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTOR = "Banking"
COUNTRY_MARKER = "Arab"
MARKED_COUNTRY = "Jordan"
DEFAULT_COUNTRY = "India"


def sector_of(sector: str = SECTOR) -> Column:
    """The sector of a company: one value for the whole registry."""
    return F.lit(sector)


def country_of(
    name: Column | str,
    marker: str = COUNTRY_MARKER,
    marked: str = MARKED_COUNTRY,
    default: str = DEFAULT_COUNTRY,
) -> Column:
    """``marked`` when ``name`` contains ``marker`` with that exact case, else ``default``."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name.contains(marker), F.lit(marked)).otherwise(F.lit(default))
