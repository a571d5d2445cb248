"""Tables that are kept up to date load by load, and tables laid out by day."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from conftest import data_root, normalized
from marketlens import schemas
from marketlens.functions.time import utc_literal
from marketlens.jobs import upkeep, views
from marketlens.operators.feed import ticker_index, watchlist_from_index, watchlist_news
from marketlens.sources.tables import read_table, table_path

START = dt.datetime(2024, 1, 1, 23, 50)


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_candles_after_every_load(spark, scratch_dir):
    def bar(minute, opening, close, high=1.0, low=1.0, volume=1.0):
        start = START + dt.timedelta(minutes=minute)
        return ("A", start, start + dt.timedelta(minutes=5), opening, close, None, high, low, volume)

    loads = [[bar(0, None, 5.0, high=7.0), bar(5, 2.0, None)], [bar(5, 1.0, 6.0, volume=None), bar(10, 4.0, 8.0)],
             [bar(0, 9.0, 3.0, low=-1.0), bar(10, 3.0, 8.5)]]
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    # Per load: open, high, low, close, mean close and volume of both days.
    expected = [{first: (2.0, 7.0, 1.0, 5.0, 5.0, 2.0)},
                {first: (1.0, 7.0, 1.0, 6.0, 5.5, 2.0), second: (4.0, 1.0, 1.0, 8.0, 8.0, 1.0)},
                {first: (9.0, 7.0, -1.0, 6.0, 14 / 3, 3.0), second: (3.0, 1.0, 1.0, 8.0, 8.25, 2.0)}]
    table = os.path.join(scratch_dir, "candles")
    for number, (rows, want) in enumerate(zip(loads, expected)):
        for _ in range(2):  # a load that is run again counts once
            upkeep.update_daily_candles(spark.createDataFrame(rows, schemas.BARS), table, f"load-{number}")
        assert {r["day"]: tuple(r)[2:] for r in upkeep.read_daily_candles(spark, table).collect()} == want


def test_watchlist_from_index_equals_archive(spark, scratch_dir):
    responses = read_table(spark, os.path.join(data_root(), "odd"), "feed_responses")
    table = os.path.join(scratch_dir, "index")
    for part in (0, 1, 2, 1):
        upkeep.extend_ticker_index(responses.where(F.pmod("response_id", F.lit(3)) == part), table, f"load-{part}")
    entries = upkeep.read_ticker_entries(spark, table)
    assert ticker_index(entries).groupBy("ticker", "url", "published_at").count().where("count > 1").isEmpty()
    for bounds in ((None, None), (utc_literal("2024-02-01 00:00:00"), utc_literal("2024-03-15 00:00:00"))):
        want = _rows(watchlist_news(responses, ["QNTX", "VALO"], *bounds, n=10))
        assert want and _rows(watchlist_from_index(entries, ["QNTX", "VALO"], *bounds, n=10)) == want


def test_views_read_recent_days_only(spark, scratch_dir):
    base = os.path.join(data_root(), "odd")
    counts = upkeep.tables_by_day(spark, base, scratch_dir)
    again = upkeep.tables_by_day(spark, scratch_dir)
    assert _rows(counts) == _rows(again)
    for name in ("bars_lookback", "recent_news", "minute_rollup"):
        assert _rows(getattr(views, name)(spark, scratch_dir)) == _rows(getattr(views, name)(spark, base))
    for name, column in upkeep.PAGE_TABLES.items():
        assert _rows(read_table(spark, scratch_dir, name)) == _rows(read_table(spark, base, name))
        recent, _ = views.recent_rows(spark, scratch_dir, name, column)
        opened = {r[0].rsplit("/", 2)[-2] for r in recent.select(F.input_file_name()).distinct().collect()}
        whole = {f for f in os.listdir(table_path(scratch_dir, name)) if f.startswith("day=")}
        assert len(opened) == 2 < len(whole) and max(opened) == max(f for f in whole if "HIVE" not in f)
