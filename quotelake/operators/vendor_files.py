"""Reading vendor files exactly as the vendor writes them: comma-separated text, columns vary.

Each file's text becomes landed rows in the vendor layout that the bronze load takes. A file
without adjusted closes gets its closes there. A file that lacks another column it needs makes
its dates unreadable, so the load rejects the symbol whole, as for any unreadable date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRICES = {"Open": "vendor_open", "High": "vendor_high", "Low": "vendor_low", "Close": "vendor_close"}
NEEDED = ["Date", *PRICES, "Volume"]


def _number(text: Column) -> Column:
    """The finite number in a cell, else NULL."""
    value = F.trim(text).try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != float("inf")), value)


def missing_columns(header: Column) -> Column:
    """The needed columns that a header line lacks."""
    return F.array_except(F.lit(NEEDED), header)


def landed_rows(files: DataFrame) -> DataFrame:
    """One row per data line of ``files`` (file_path, content, landed_at), in the vendor layout.

    The symbol is the file's name without ``.csv``. Blank lines and files without data lines
    give no rows; ``lacks`` lists the columns that the row's file should have but has not.
    """
    # Each text is cut, and its header read, once per file: beside the generator both would run for every line.
    texts = files.repartition("file_path").select("file_path", "landed_at", F.split("content", "\r?\n", -1).alias("lines"))
    headed = texts.select(
        F.regexp_extract("file_path", r"([^/]*?)(?:\.csv)?$", 1).alias("symbol"),
        F.col("file_path").alias("source_file"),
        "landed_at",
        F.split(F.get("lines", F.lit(0)), ",", -1).alias("header"),
        "lines",
    )
    opened = headed.select("symbol", "source_file", "landed_at", "header", F.posexplode("lines").alias("at", "line")).where(
        (F.col("at") > 0) & (F.trim("line") != "")
    )
    cells = F.split("line", ",", -1)

    def cell(name: str) -> Column:
        return F.get(cells, (F.array_position("header", name) - 1).cast("int"))

    close = _number(cell("Close"))
    lacks = missing_columns(F.col("header"))
    return opened.select(
        "symbol",
        F.when(F.size(lacks) == 0, cell("Date")).alias("vendor_date"),
        *[_number(cell(name)).alias(column) for name, column in PRICES.items()],
        F.when(F.array_contains("header", "Adj Close"), _number(cell("Adj Close"))).otherwise(close).alias("vendor_adj_close"),
        _number(cell("Volume")).cast("long").alias("vendor_volume"),
        "source_file",
        (F.col("at") + 1).alias("line_no"),
        "landed_at",
        lacks.alias("lacks"),
    )
