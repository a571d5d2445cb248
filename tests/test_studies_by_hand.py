"""Price reactions, coverage gaps and symbol comparisons on small rows with results worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.feed import news_coverage_gaps
from marketlens.operators.klines import parse_klines
from marketlens.plans.news_and_quotes import news_price_reaction
from marketlens.plans.prices import symbol_comparison

START = dt.datetime(2024, 1, 1)


def _bars(spark, closes):
    """Bars of (symbol, minute of the start, close)."""
    rows = spark.createDataFrame(closes, "symbol string, minute int, close_price double")
    start = F.lit(START) + F.make_dt_interval(F.lit(0), F.lit(0), F.col("minute"))
    return rows.select("symbol", start.alias("window_start"), "close_price")


def _news(spark, rows):
    """Articles of (id, symbol, minute of publication)."""
    return spark.createDataFrame([(i, s, None if m is None else START + dt.timedelta(minutes=m)) for i, s, m in rows],
                                 "news_id string, symbol string, published_at timestamp")


def test_reaction_takes_the_nearest_known_prices(spark):
    bars = _bars(spark, [("A", 0, 10.0), ("A", 0, 20.0), ("A", 5, None), ("A", 60, 30.0), ("A", 3000, 45.0), ("B", 0, 0.0), ("B", 60, 1.0)])
    news = _news(spark, [("early", "A", 4), ("at", "A", 5), ("at", "A", 5), ("next", "A", 66), ("late", "A", 3000), ("none", "A", None),
                         ("zero", "B", 5), ("other", "C", 5)])
    got = {r["news_id"]: tuple(r)[3:] for r in news_price_reaction(news, bars).collect()}
    assert got == {"at": (15.0, 30.0, 100.0), "next": (30.0, 45.0, 50.0), "zero": (0.0, 1.0, None)}


def test_reaction_across_days_and_without_a_symbol(spark):
    day = 24 * 60
    bars = _bars(spark, [("A", 0, 10.0), ("A", 3 * day, 20.0), ("A", 3 * day + 5, None), ("A", 6 * day, 40.0), (None, 0, 1.0), (None, day, 2.0)])
    news = _news(spark, [("between", "A", day), ("twice", "A", 4 * day), ("twice", "A", 4 * day), ("same", "A", 4 * day), ("unnamed", None, day)])
    got = sorted(tuple(r)[0:1] + tuple(r)[3:] for r in news_price_reaction(news, bars).collect())
    assert got == [("between", 10.0, 20.0, 100.0), ("same", 20.0, 40.0, 100.0), ("twice", 20.0, 40.0, 100.0)]
    assert news_price_reaction(news.limit(0), bars).count() == news_price_reaction(news, bars.limit(0)).count() == 0


def _executed_reaction(spark, folder):
    """The plan that ran for one article over stored tables."""
    _bars(spark, [("A", 0, 10.0), ("A", 90, 20.0)]).write.parquet(f"{folder}/bars")
    _news(spark, [("n", "A", 10)]).write.parquet(f"{folder}/news")
    reaction = news_price_reaction(spark.read.parquet(f"{folder}/news"), spark.read.parquet(f"{folder}/bars"))
    assert [tuple(r)[3:] for r in reaction.collect()] == [(10.0, 20.0, 100.0)]
    return reaction._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]


def test_reaction_goes_through_a_day_once(spark, scratch_dir):
    assert "unboundedfollowing" not in _executed_reaction(spark, scratch_dir)


def test_reaction_reads_each_table_once(spark, scratch_dir):
    assert _executed_reaction(spark, scratch_dir).count("FileScan parquet") == 2


def test_gaps_between_delivered_periods(spark):
    def response(symbol, start, end, body='{"feed": []}'):
        return (0, symbol, f"20240101T{start}", f"20240101T{end}", START, 200, body)
    failed = '{"Information": "quota"}'
    rows = [response("A", "0000", "0100"), response("A", "0100", "0200"), response("A", "0300", "0400"),
            response("A", "0150", "0210", failed), response("A", "0200", "0500", failed), response("A", "0000", "0200", failed),
            response("A", "0900", "0800"), response("A", "9999", "0800"), response("B", "0000", "0100", "{"), response("C", "0000", "0100")]
    got = news_coverage_gaps(spark.createDataFrame(rows, schemas.FEED_RESPONSE)).orderBy("symbol", "gap_start").collect()
    assert [(r["symbol"], r["gap_start"].hour, r["gap_end"].hour, r["n_failed"]) for r in got] == [
        ("A", 2, 3, 2), ("A", 4, 5, 1), ("B", 0, 1, 1)]


def test_comparison_of_symbols(spark):
    bars = _bars(spark, [("A", 0, 100.0), ("A", 5, 110.0), ("A", 10, 99.0), ("A", 20, 100.0),
                         ("B", 0, 50.0), ("B", 5, 50.0), ("B", 10, 50.0), ("C", 0, 0.0), ("D", 0, 7.0)])
    got = {r["symbol"]: r for r in symbol_comparison(bars).collect()}
    assert set(got) == {"A", "B", "D"}
    assert (got["A"]["n_points"], got["A"]["return_pct"]) == (4, 0.0)
    assert (got["A"]["volatility"], got["A"]["max_fall_pct"], got["A"]["market_correlation"]) == pytest.approx((10, 10, 1))
    assert (got["B"]["volatility"], got["B"]["market_correlation"], got["D"]["volatility"]) == (0, None, None)


def test_ticks_of_far_years_count(spark):
    data = b'{"k": {"t": 300000000000000, "s": "A", "o": "1", "c": "1", "h": "1", "l": "1", "v": "1"}}'
    ticks = parse_klines(spark.createDataFrame([("m", START, data)], schemas.MESSAGE))
    assert ticks.select(F.unix_millis("event_time").alias("ms")).first()["ms"] == 300_000_000_000_000
