"""As-of lookups: the newest price before a time, or the oldest one after it.

Times and prices of one symbol are put in order together, and each time takes the nearest
price on its side. Every symbol and day is ordered by itself, so that a symbol with most of
the rows spreads over its days. What earlier or later days hold is carried along as one
price a day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import utc_date


def nearest_prices(probes: DataFrame, points: DataFrame) -> DataFrame:
    """``probes`` with ``price``: that of the nearest point of its symbol, null without one.

    ``points`` hold ``symbol, at, price`` with prices that aren't null, one row for each symbol
    and ``at``. ``probes`` hold ``symbol``, ``at`` and ``later`` beside other columns. The
    point taken is the latest at or before ``at``, or where ``later`` the earliest at or after it.
    """
    kept = [c for c in probes.columns if c not in ("symbol", "at")]
    rows = (points.select("symbol", "at", "price", F.lit(1).alias("turn"))
            .unionByName(probes.select("symbol", "at", *kept, F.when(F.col("later"), 0).otherwise(2).alias("turn")),
                         allowMissingColumns=True)
            .withColumn("day", utc_date(F.col("at")))
            # The join below drops these rows in any case. Dropped here, they leave both of its sides
            # with the same input, which is then read and shuffled once.
            .where(F.col("symbol").isNotNull() & F.col("day").isNotNull()))
    # Looking back and ahead past nulls costs the same for every row. A frame that runs to the end of
    # its partition is gone through anew for each row, so its cost is the square of a day's rows.
    previous, following = F.expr("lag(price) ignore nulls"), F.expr("lead(price) ignore nulls")
    within = Window.partitionBy("symbol", "day").orderBy("at", "turn")
    days = rows.groupBy("symbol", "day").agg(F.max_by("price", F.when(F.col("turn") == 1, F.col("at"))).alias("close"),
                                             F.min_by("price", F.when(F.col("turn") == 1, F.col("at"))).alias("open"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    days = days.select("symbol", "day", F.expr("lag(close) ignore nulls").over(by_day).alias("before"),
                       F.expr("lead(open) ignore nulls").over(by_day).alias("after"))

    def either(later: Column, earlier: Column) -> Column:
        return F.when(F.col("later"), later).otherwise(earlier)

    found = (rows.withColumn("same_day", either(following.over(within), previous.over(within)))
             .where(F.col("turn") != 1).join(days, ["symbol", "day"]))
    return found.select("symbol", "at", *kept, F.coalesce("same_day", either(F.col("after"), F.col("before"))).alias("price"))
