"""Column and byte helpers shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import table_path

#: Maps the bytes A-Z to a-z and leaves every other byte as it is.
LOWER_BYTES = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def filled(text: str | Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` also changes letters beyond ASCII, and ``translate`` works character
    by character; texts of plain ASCII therefore take the faster ``lower``.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def keep_decided(docs: DataFrame, id_col: str, digest: Column, decided: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``decided`` drops; all columns stay as they are.

    ``decided`` has doc_id, digest and kept for every row of ``docs``. Rows are matched by
    identifier and ``digest`` of their text, since identifiers may be null or repeat. Of kept
    rows that agree in both, one stays.
    """
    checkpoint_root(docs.sparkSession)
    marked = (decided.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
              .agg(F.bool_and("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1").checkpoint())
    # The columns travel as one, so that none can clash with those made here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), digest.alias("digest"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
    result, repeated = rows.join(marked, same, "left_anti"), marked.where("kept")
    if not repeated.isEmpty():
        result = result.union(rows.join(repeated, same, "left_semi").dropDuplicates(["row_id", "digest"]))
    return result.select("row.*")
