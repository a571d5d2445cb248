"""Exact deduplication by a tree merge of digest runs.

Texts are read and hashed once. Every row joins one of many runs, which are sorted by
digest and written to the shared checkpoint folder. A run keeps one entry per digest: the
identifier that stays and how many rows it stands for. Rounds of merging then
join ``fan_in`` runs at a time, until one entry per digest is left. The answer
travels back over the same first-level runs, so a text that makes up a third of
all rows never meets in one task, neither on the way up nor on the way down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .text import ascii_lower, filled, keep_decided

#: What must agree for two texts to be equal: the SHA-256 digest, verified by the
#: length and a second hash of another family.
KEYS = ("digest", "n_bytes", "check")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "largest", runs: int = 4096, fan_in: int = 64) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z only; null counts as
    empty. ``keep`` is ``largest`` or ``smallest`` (identifier). Rows that repeat an
    identifier stay or go together. A null identifier never wins against another.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (lower-case hex). An
    empty table gives an empty result; other columns are ignored.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    if runs < 1 or fan_in < 2:
        raise ValueError("runs must be at least 1 and fan_in at least 2")
    checkpoint_root(docs.sparkSession)
    best = F.max if keep == "largest" else F.min
    text = docs.select(F.col(id_col).alias("doc_id"), ascii_lower(filled(text_col)).alias("text"))
    rows = text.select(
        "doc_id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("n_bytes"),
        F.xxhash64("text").alias("check"),
        F.pmod(F.hash("doc_id"), F.lit(runs)).alias("run"),
    ).repartition(*KEYS, "run").sortWithinPartitions(*KEYS, "run").checkpoint()  # serves the first runs and the way back

    first = rows.groupBy(*KEYS, "run").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    merged, width = first, runs
    while width > 1:
        width = -(-width // fan_in)
        merged = (merged.groupBy(*KEYS, F.floor(F.col("run") / fan_in).cast("int").alias("run"))
                  .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))

    back = first.select(*KEYS, "run").join(merged.drop("run"), list(KEYS))
    return rows.join(back, [*KEYS, "run"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts; all columns stay as they are.

    It is a row that :func:`exact_groups` keeps. Identifiers may be null or repeat.
    """
    groups = exact_groups(docs, id_col, text_col, keep).select("doc_id", F.col("text_sha256").alias("digest"), "kept")
    return keep_decided(docs, id_col, F.sha2(ascii_lower(filled(text_col)), 256), groups)
