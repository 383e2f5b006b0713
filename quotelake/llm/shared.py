"""Tables that a job writes between its steps, and the keys and names its joins use.

A written table cuts the lineage: later steps read it again from shared storage, so a lost
executor costs only its unfinished tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.sources.workspace import new_run_folder


def written(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a fresh folder under the shared checkpoint folder and reads it back."""
    path = new_run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Just the ID and the text, under fixed names; other columns cannot clash with a step's own."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; wide enough for billions of texts. Null stays null."""
    return F.unhex(F.md5(text))


def document_key(doc_id: Column, text: Column) -> Column:
    """128 bits that stand for an (ID, text): rows equal in both count as one document."""
    ident = doc_id.cast("string")
    sized = F.coalesce(F.concat(F.length(ident).cast("string"), F.lit(":"), ident), F.lit("null"))
    return F.unhex(F.md5(F.concat(sized, F.when(text.isNull(), "!").otherwise(":"), F.coalesce(text, F.lit("")))))
