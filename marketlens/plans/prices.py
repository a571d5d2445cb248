"""Price views over the stored five-minute bars.

All views start from the bars whose ``window_start`` lies at or after
``as_of - hours`` (no upper bound); the comparison is on stored values, which
already carry the writer's wall-clock shift.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import dollar_price, signed_percent
from ..functions.time import truncate_utc
from ..operators.ranking import with_global_position
from .timeframe import lookback

ROLLUP_COLUMNS = ["symbol", "minute", "avg_price", "total_volume", "low_price",
                  "high_price", "open_price", "close_price"]


def bars_lookback(bars: DataFrame, as_of: Column, hours: int = 24) -> DataFrame:
    """Stored bars of the last ``hours`` before ``as_of``, repeats kept."""
    return lookback(bars, "window_start", hours, as_of)


def rollup(bars: DataFrame, unit: str = "minute") -> DataFrame:
    """Per symbol and ``window_start`` truncated to ``unit``: mean close, total
    volume, lowest low, highest high, and the candle's open and close.

    The open is that of the earliest bar and the close that of the latest;
    among bars with the same start the non-null and then the smallest value
    wins, so the result is deterministic.
    """
    first = F.min(F.struct(F.col("window_start"), F.col("open_price").isNull().alias("n"),
                           F.col("open_price").alias("v")))
    last = F.max(F.struct(F.col("window_start"), F.col("close_price").isNotNull().alias("n"),
                          (-F.col("close_price")).alias("v")))
    return (bars.groupBy("symbol", truncate_utc(F.col("window_start"), unit).alias("minute"))
            .agg(F.avg("close_price").alias("avg_price"),
                 F.sum("total_volume").alias("total_volume"),
                 F.min("min_low").alias("low_price"),
                 F.max("max_high").alias("high_price"),
                 first.getField("v").alias("open_price"),
                 (-last.getField("v")).alias("close_price")))


def minute_rollup(bars: DataFrame, as_of: Column, unit: str = "minute", hours: int = 24) -> DataFrame:
    """The price page's rollup of recent bars, ordered by time."""
    return rollup(bars_lookback(bars, as_of, hours), unit).orderBy("minute", "symbol")


def select_symbols(df: DataFrame, symbols: list[str] | None) -> DataFrame:
    """Keep the listed symbols (exact text); an empty list keeps all."""
    return df.where(F.col("symbol").isin(list(symbols))) if symbols else df


def list_price_symbols(rollup_rows: DataFrame, defaults: int = 2) -> DataFrame:
    """Symbols in first-seen order: ``symbol, first_minute, rank, is_default``."""
    firsts = rollup_rows.groupBy("symbol").agg(F.min("minute").alias("first_minute"))
    ranked = with_global_position(firsts, [F.col("first_minute").asc(), F.col("symbol").asc()])
    return ranked.select("symbol", "first_minute", "rank",
                         (F.col("rank") <= defaults).alias("is_default"))


def default_symbols(rollup_rows: DataFrame, defaults: int = 2) -> DataFrame:
    """The first ``defaults`` symbols in first-seen order, as a top-k (each
    partition keeps its best ``defaults`` before the final merge)."""
    firsts = rollup_rows.groupBy("symbol").agg(F.min("minute").alias("first_minute"))
    return firsts.orderBy(F.col("first_minute").asc(), F.col("symbol").asc()).limit(defaults).select("symbol")


def price_series(rollup_rows: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """Rollup rows of the selected symbols with the candle ``direction``
    (1 up, -1 down, 0 flat, null when open or close is null)."""
    rows = select_symbols(rollup_rows, symbols)
    direction = F.signum(F.col("close_price") - F.col("open_price")).cast("int")
    return rows.select(*ROLLUP_COLUMNS, direction.alias("direction"))


def series_ranges(rollup_rows: DataFrame) -> DataFrame:
    """Per symbol, price and volume spans and the padded chart axis ranges:
    price padded by 0.3 x span on both sides, volume by 3 x span above."""
    agg = rollup_rows.groupBy("symbol").agg(
        F.min("avg_price").alias("min_price"), F.max("avg_price").alias("max_price"),
        F.min("total_volume").alias("min_volume"), F.max("total_volume").alias("max_volume"))
    span_p = F.col("max_price") - F.col("min_price")
    span_v = F.col("max_volume") - F.col("min_volume")
    return agg.select(
        "symbol", "min_price", "max_price",
        (F.col("min_price") - 0.3 * span_p).alias("price_low"),
        (F.col("max_price") + 0.3 * span_p).alias("price_high"),
        "min_volume", "max_volume",
        F.col("min_volume").alias("volume_low"),
        (F.col("max_volume") + 3 * span_v).alias("volume_high"))


def latest_price_change(rollup_rows: DataFrame) -> DataFrame:
    """Per symbol, the latest row's minute and price, its change from the row
    before (or from itself when alone) and that change in percent (0 when the
    previous price is 0). Gaps in time are ignored.

    Only the two newest rows per symbol matter: ``row_number() <= 2`` lets the
    optimizer keep the top two per partition before the shuffle, so a hot
    symbol moves two rows per partition, not its whole history.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("minute").desc())
    top2 = (rollup_rows.select("symbol", "minute", "avg_price")
            .withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2))
    paired = (top2.withColumn("_prev", F.lead("avg_price").over(w))
              .withColumn("_prev_minute", F.lead("minute").over(w))
              .where(F.col("_rn") == 1))
    prev = F.when(F.col("_prev_minute").isNull(), F.col("avg_price")).otherwise(F.col("_prev"))
    change = F.col("avg_price") - prev
    pct = (F.when(change.isNull(), F.lit(None).cast("double"))
           .when(prev == 0, F.lit(0.0))
           .otherwise(F.try_divide(100 * change, prev)))
    return paired.select("symbol", "minute", "avg_price",
                         change.alias("price_change"), pct.alias("price_change_pct"))


def price_metric_cards(changes: DataFrame, symbols: list[str]) -> DataFrame:
    """Display text of the selected symbols' latest price and percent change:
    ``$30123.46`` and ``+0.00%`` (null values read ``nan``)."""
    rows = select_symbols(changes, symbols)
    change_text = F.when(F.col("price_change_pct").isNull(), F.lit("+nan%")).otherwise(
        signed_percent("price_change_pct"))
    return rows.select("symbol", dollar_price("avg_price").alias("price_text"),
                       change_text.alias("change_text"))


def bar_conflicts(bars: DataFrame) -> DataFrame:
    """Stored bars whose symbol and window start occur more than once:
    ``n_rows``, ``n_versions`` (distinct rows over all nine columns, nulls
    equal) and ``volume_spread`` (max minus min total volume)."""
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull())
    versions = keyed.groupBy(*keyed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (versions.groupBy("symbol", "window_start")
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 (F.max("total_volume") - F.min("total_volume")).alias("volume_spread"))
            .where(F.col("n_rows") > 1))


def bar_gaps(bars: DataFrame, bar_minutes: int = 5) -> DataFrame:
    """Per symbol, how many bar windows are missing between its first and
    last stored bar: ``first_window, last_window, n_windows`` (distinct
    window starts), ``n_expected`` and ``n_missing``.

    Counting distinct windows is a two-phase aggregate, so a symbol holding
    most of the table is counted by many tasks; no per-symbol sort is needed.
    """
    step = bar_minutes * 60
    keyed = bars.where(F.col("symbol").isNotNull() & F.col("window_start").isNotNull())
    agg = keyed.groupBy("symbol").agg(
        F.min("window_start").alias("first_window"), F.max("window_start").alias("last_window"),
        F.count_distinct("window_start").alias("n_windows"))
    span = F.unix_seconds("last_window") - F.unix_seconds("first_window")
    expected = (F.floor(span / step) + 1).cast("long")
    return agg.select("symbol", "first_window", "last_window", "n_windows",
                      expected.alias("n_expected"), (expected - F.col("n_windows")).alias("n_missing"))


def price_indicators(bars: DataFrame, average: int = 20, strength: int = 14) -> DataFrame:
    """Moving average, price bands and relative strength at every stored window.

    A symbol's copies of a window are one point, with their mean close as its price;
    points without a price are left out and gaps in time are ignored. The bands lie two
    standard deviations from the average. Relative strength is the share of rises in the
    last ``strength`` changes, in percent, and 50 when the price stood still. Columns are
    null until enough points exist.

    Copies merge before the shuffle, so a window partition holds one small row per
    symbol and five minutes.
    """
    points = (bars.groupBy("symbol", "window_start").agg(F.avg("close_price").alias("price"))
              .where(F.col("price").isNotNull()))
    by_time = Window.partitionBy("symbol").orderBy("window_start")
    recent, changes = by_time.rowsBetween(1 - average, 0), by_time.rowsBetween(1 - strength, 0)
    points = points.withColumn("n", F.row_number().over(by_time)) \
        .withColumn("change", F.col("price") - F.lag("price").over(by_time))
    rises = F.sum(F.greatest("change", F.lit(0.0))).over(changes)
    falls = F.sum(F.greatest(-F.col("change"), F.lit(0.0))).over(changes)
    points = points.select("*", F.avg("price").over(recent).alias("mean"), F.stddev_pop("price").over(recent).alias("spread"),
                           rises.alias("rises"), falls.alias("falls"))
    full = F.col("n") >= average
    moved = F.col("rises") + F.col("falls")
    return points.select(
        "symbol", "window_start", "price", F.when(full, F.col("mean")).alias("sma_20"),
        F.when(full, F.col("mean") + 2 * F.col("spread")).alias("upper_band"),
        F.when(full, F.col("mean") - 2 * F.col("spread")).alias("lower_band"),
        F.when(F.col("n") > strength, F.when(moved == 0, 50.0).otherwise(F.try_divide(100 * F.col("rises"), moved))).alias("rsi_14"))


def symbol_comparison(bars: DataFrame) -> DataFrame:
    """Per symbol over all bars: ``n_points, return_pct, volatility, max_fall_pct, market_correlation``.

    A change runs between two prices exactly five minutes apart. The market's change at a time
    is the mean of all symbols' changes. A symbol has at most one price for each five minutes,
    so its window stays small however many rows the table holds.
    """
    points = (bars.groupBy("symbol", "window_start").agg(F.avg("close_price").alias("price")).where(F.col("price") > 0))
    in_time = Window.partitionBy("symbol").orderBy("window_start")
    previous = F.when(F.lag("window_start").over(in_time) == F.col("window_start") - F.expr("interval 5 minutes"),
                      F.lag("price").over(in_time))
    peak = F.max("price").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    points = points.select("symbol", "window_start", "price", (100 * (F.col("price") - previous) / previous).alias("change"),
                           (100 * (peak - F.col("price")) / peak).alias("fall"))
    points = points.withColumn("market", F.avg("change").over(Window.partitionBy("window_start")))
    market = F.when(F.col("change").isNotNull(), F.col("market"))
    varies = (F.min("change") < F.max("change")) & (F.min(market) < F.max(market))
    correlation = F.try_divide(F.covar_pop("change", market), F.stddev_pop("change") * F.stddev_pop(market))
    first, last = F.min_by("price", "window_start"), F.max_by("price", "window_start")
    return points.groupBy("symbol").agg(
        F.count("*").alias("n_points"), (100 * (last - first) / first).alias("return_pct"),
        F.stddev_pop("change").alias("volatility"), F.max("fall").alias("max_fall_pct"),
        F.when(varies, correlation).alias("market_correlation"))
