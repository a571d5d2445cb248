"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def materialize(df: DataFrame, keep: list[str], **computed: Column) -> DataFrame:
    """Compute ``computed`` once per row, behind a barrier the optimizer keeps.

    Filters on parsed payload fields would otherwise be pushed below the
    projection with the parse inlined into every predicate and field access,
    so one payload is parsed many times. Expanding a one-element array
    (``inline``) yields new columns that filters cannot be pushed through;
    it costs no shuffle and stays inside whole-stage code generation.
    """
    fields = [c.alias(name) for name, c in computed.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
