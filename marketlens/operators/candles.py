"""Candles kept as partial states, so that new rows update them without reading old ones again.

A partial state holds what a candle needs from the rows of one load: the opening and closing
price with their times, sum and count of the closing prices, highest, lowest and total volume.
States of the same candle merge into the state of all their rows. Tables of such states are
only ever appended to. Readers merge them, and so see each candle once, with all loads so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.time import utc_date
from .bars import shift_hours

STATE = ("opening struct<at: timestamp, price: double>, closing struct<at: timestamp, price: double>, close_sum double, "
         "close_count long, high double, low double, volume double")
CANDLES = f"symbol string, {STATE}, day date"
BARS = f"symbol string, window_start timestamp, {STATE}, n_late long, day date"


def _state(at: str, open_price: str, close: str, high: str, low: str, volume: str) -> list[Column]:
    """The partial state of some rows. Of prices at the same time the smallest counts; nulls don't."""
    def priced(column: str, price: Column) -> Column:
        return F.when(F.col(column).isNotNull(), F.struct(F.col(at).alias("at"), price.alias("price")))

    return [F.min(priced(open_price, F.col(open_price))).alias("opening"),
            # The closing price is kept negated, so that the largest state has the smallest price.
            F.max(priced(close, -F.col(close))).alias("closing"),
            F.sum(close).alias("close_sum"), F.count(close).alias("close_count"),
            F.max(high).alias("high"), F.min(low).alias("low"), F.sum(volume).alias("volume")]


def _merged() -> dict[str, Column]:
    return {"open": F.min("opening").getField("price"), "close": -F.max("closing").getField("price"),
            "mean": F.try_divide(F.sum("close_sum"), F.sum("close_count")), "high": F.max("high"), "low": F.min("low"),
            "volume": F.sum("volume")}


def partial_days(bars: DataFrame) -> DataFrame:
    """The state that some stored bars give to their symbols' daily candles."""
    return bars.groupBy("symbol", utc_date(F.col("window_start")).alias("day")).agg(
        *_state("window_start", "open_price", "close_price", "max_high", "min_low", "total_volume"))


def daily_candles(states: DataFrame) -> DataFrame:
    """Candles per symbol and stored day from the states of all loads."""
    m = _merged()
    return states.groupBy("symbol", "day").agg(
        m["open"].alias("open_price"), m["high"].alias("high_price"), m["low"].alias("low_price"), m["close"].alias("close_price"),
        m["mean"].alias("avg_price"), m["volume"].alias("total_volume"))


def partial_bars(ticks: DataFrame, grace: int = 10, shift: int = 8) -> DataFrame:
    """The state that some ticks give to their five-minute bars.

    ``ticks`` also hold ``publish_time``; ``n_late`` counts those published over ``grace``
    seconds after their window's end. Stored times are moved by ``shift`` hours.
    """
    window = F.window("event_time", "5 minutes")
    late = F.col("publish_time") > window.getField("end") + F.make_dt_interval(secs=F.lit(grace))
    start = shift_hours(F.col("w.start"), shift)
    states = ticks.withColumn("late", late).groupBy("symbol", window.alias("w")).agg(
        *_state("event_time", "open", "close", "high", "low", "volume"), F.count_if("late").alias("n_late"))
    return states.select("symbol", start.alias("window_start"), *[c for c in states.columns if c not in ("symbol", "w")],
                         utc_date(start).alias("day"))


def corrected_bars(states: DataFrame, ended_by: Column | None = None) -> DataFrame:
    """The nine-column bars and ``n_late`` from the states of all micro-batches.

    With ``ended_by`` (a stored time), only bars whose window has ended by then: a live view
    leaves out windows that still fill by passing the stored time of ``grace`` seconds ago.
    """
    m, end = _merged(), F.col("window_start") + F.expr("interval 5 minutes")
    if ended_by is not None:
        states = states.where(end <= ended_by)
    return states.groupBy("symbol", "window_start", end.alias("window_end")).agg(
        m["open"].alias("open_price"), m["close"].alias("close_price"), m["mean"].alias("avg_close"), m["high"].alias("max_high"),
        m["low"].alias("min_low"), m["volume"].alias("total_volume"), F.sum("n_late").alias("n_late"))
