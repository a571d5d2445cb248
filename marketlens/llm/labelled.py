"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import filled


def fold(id_col: Column, folds: int = 4) -> Column:
    """A document's fold, from the CRC-32 of its identifier as text."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds


def training_texts(docs: DataFrame, labels: DataFrame, label: str, held_out: int, rows: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``rows`` documents for each label value, outside fold ``held_out``.

    Which ones follows from a hash of the identifier, so a rerun takes the same. Labels
    other than 0 and 1 are left out. The sample of identifiers has at most twice ``rows``
    rows and is broadcast.
    """
    known = (labels.where(F.col(label).isin(0, 1) & (fold(F.col(id_col)) != held_out))
             .select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label")))
    order = F.xxhash64("_id")
    sample = known.where("label = 0").orderBy(order).limit(rows).union(known.where("label = 1").orderBy(order).limit(rows))
    texts = docs.select(F.col(id_col).alias("_id"), filled(text_col).alias("text"))
    return texts.join(F.broadcast(sample), "_id").select("text", "label")
