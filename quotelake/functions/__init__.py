"""Column expressions: date parsing, NaN handling, dimension attributes and signal labels."""

from quotelake.functions.attributes import country_of, sector_of
from quotelake.functions.dates import (
    date_text,
    is_readable_date,
    timestamp_text,
    trading_date,
    wall_clock,
)
from quotelake.functions.labels import macd_bias, rsi_zone, trend
from quotelake.functions.numbers import nan_to_null

__all__ = [
    "country_of",
    "date_text",
    "is_readable_date",
    "macd_bias",
    "nan_to_null",
    "rsi_zone",
    "sector_of",
    "timestamp_text",
    "trading_date",
    "trend",
    "wall_clock",
]
