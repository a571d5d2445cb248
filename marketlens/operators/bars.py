"""Event-time OHLCV bars from ticks.

One bar per symbol and epoch-aligned window ``[start, start + duration)`` in
UTC: open of the earliest tick, close of the latest (the smallest value when
several ticks share the time, and likewise for the open), mean close, max
high, min low and total volume. Every tick counts, redeliveries too. Windows
without ticks give no row.

The plan is one partial aggregate per input partition, one shuffle of partial
states keyed by ``(symbol, window)`` and a final merge, so a hot symbol costs
one partial row per partition and window, not one row per tick.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def shift_hours(col, hours: int):
    """Move a timestamp by a whole number of hours (wall-clock shift of stored times)."""
    return col + F.make_dt_interval(F.lit(0), F.lit(int(hours))) if hours else col


def bar_aggregates():
    """The six bar aggregates over ticks (``open, close, high, low, volume, event_time``)."""
    first = F.min(F.struct(F.col("event_time"), F.col("open")))
    last = F.max(F.struct(F.col("event_time"), (-F.col("close")).alias("neg_close")))
    return [
        first.getField("open").alias("open_price"),
        (-last.getField("neg_close")).alias("close_price"),
        F.avg("close").alias("avg_close"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
        F.sum("volume").alias("total_volume"),
    ]


def ohlcv_bars(ticks: DataFrame, duration: str = "5 minutes", shift: int = 8) -> DataFrame:
    """Aggregate ticks into bars; window bounds are moved by ``shift`` hours
    after windowing (the stored tables keep a wall-clock shift)."""
    grouped = ticks.groupBy("symbol", F.window("event_time", duration).alias("w")).agg(*bar_aggregates())
    return grouped.select(
        "symbol",
        shift_hours(F.col("w.start"), shift).alias("window_start"),
        shift_hours(F.col("w.end"), shift).alias("window_end"),
        "open_price", "close_price", "avg_close", "max_high", "min_low", "total_volume",
    )


def vwap_bars(ticks: DataFrame, duration: str = "5 minutes", shift: int = 8) -> DataFrame:
    """Per symbol and window, the volume-weighted price beside the mean close.

    ``ticks`` also hold ``quote_volume``. Ticks without one count in ``avg_close`` and
    ``total_volume`` only; ``vwap`` is null where no priced volume is left.
    """
    priced = F.when(F.col("quote_volume").isNotNull(), F.col("volume"))
    grouped = ticks.groupBy("symbol", F.window("event_time", duration).alias("w")).agg(
        F.avg("close").alias("avg_close"), F.sum("volume").alias("total_volume"),
        F.sum("quote_volume").alias("quote_volume"), F.sum(priced).alias("priced"))
    return grouped.select(
        "symbol", shift_hours(F.col("w.start"), shift).alias("window_start"),
        shift_hours(F.col("w.end"), shift).alias("window_end"),
        F.try_divide("quote_volume", "priced").alias("vwap"), "avg_close", "total_volume", "quote_volume")
