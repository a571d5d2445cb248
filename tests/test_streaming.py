"""Streaming bars and news on small hand-made landing folders: equality with
batch, late rows dropped, restart from a checkpoint without duplicates."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators.bars import ohlcv_bars
from marketlens.operators.enrich import enrich_sentiment
from marketlens.operators.klines import parse_klines
from marketlens.operators.news import news_rows
from marketlens.operators.scorers import letter_count_scorer
from marketlens.sources.sinks import TableContractError, append_bars, create_table, read_stored
from marketlens.streaming import jobs as sj

BASE_MS = 1704067200000  # 2024-01-01 00:00:00 UTC


def _kline(i, minute, symbol="AAA", price=10.0):
    t = BASE_MS + minute * 60_000 + i
    payload = {"k": {"t": t, "s": symbol, "o": str(price), "c": str(price + 1), "h": str(price + 2),
                     "l": str(price - 1), "v": "1.5"}}
    return json.dumps(payload).encode()


def _write(spark, folder, rows):
    spark.createDataFrame(rows, schemas.MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def _pub(minute):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute, seconds=1)


def _run_bars(spark, run, delay):
    out = sj.start_bar_stream(spark, os.path.join(run, "landing"), os.path.join(run, "bars"),
                              os.path.join(run, "rejects"), os.path.join(run, "ckpt"), delay,
                              max_files_per_trigger=1, available_now=True)
    for q in out:
        q.awaitTermination()


def test_stream_bars_equal_batch_for_closed_windows(spark, scratch_dir):
    # Messages made up for the test; the last one is cut off on purpose.
    rows = [(f"m{m}-{i}", _pub(m), _kline(i, m)) for m in range(0, 40) for i in range(3)]
    rows.append(("bad", _pub(1), b'{"k":{"t":1'))
    landing = os.path.join(scratch_dir, "landing")
    for part in range(4):
        _write(spark, landing, [r for r in rows if int(r[1].minute) // 10 == part])
    create_table(spark, os.path.join(scratch_dir, "bars"), schemas.BARS)
    _run_bars(spark, scratch_dir, "10 minutes")
    streamed = read_stored(spark, os.path.join(scratch_dir, "bars"), schemas.BARS)
    batch = ohlcv_bars(parse_klines(spark.createDataFrame(rows, schemas.MESSAGE)))
    # The newest tick is at minute 39; windows ending by minute 29 are closed.
    closed = batch.where(F.col("window_end") <= F.lit("2024-01-01 08:29:00").cast("timestamp"))
    assert sorted(streamed.collect()) == sorted(closed.collect())
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects")).collect()
    assert [(r["message_id"], r["reason"]) for r in rejects] == [("bad", "bad_json")]


def test_late_tick_is_dropped_and_bar_unchanged(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _write(spark, landing, [(f"a{m}", _pub(m), _kline(0, m, price=10.0)) for m in range(0, 30)])
    # The next micro-batch emits the first window (the watermark is then 28 minutes) ...
    _write(spark, landing, [(f"b{m}", _pub(m), _kline(0, m, price=10.0)) for m in range(30, 35)])
    # ... so this tick for minute 2 arrives after its bar was written.
    _write(spark, landing, [("late", _pub(35), _kline(5, 2, price=500.0))])
    _write(spark, landing, [(f"c{m}", _pub(m), _kline(0, m, price=10.0)) for m in range(35, 40)])
    create_table(spark, os.path.join(scratch_dir, "bars"), schemas.BARS)
    _run_bars(spark, scratch_dir, "1 minute")
    bars = read_stored(spark, os.path.join(scratch_dir, "bars"), schemas.BARS)
    first = bars.where(F.col("window_start") == F.lit("2024-01-01 08:00:00").cast("timestamp")).collect()
    assert len(first) == 1 and first[0]["max_high"] == 12.0 and first[0]["total_volume"] == 7.5


def test_restart_from_checkpoint_appends_each_bar_once(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    rows = [(f"m{m}", _pub(m), _kline(0, m)) for m in range(0, 60)]
    create_table(spark, os.path.join(scratch_dir, "bars"), schemas.BARS)
    _write(spark, landing, rows[:25])
    _run_bars(spark, scratch_dir, "5 minutes")
    first_run = read_stored(spark, os.path.join(scratch_dir, "bars"), schemas.BARS).count()
    _write(spark, landing, rows[25:])
    _run_bars(spark, scratch_dir, "5 minutes")
    bars = read_stored(spark, os.path.join(scratch_dir, "bars"), schemas.BARS)
    assert 0 < first_run < bars.count()
    assert bars.groupBy("symbol", "window_start").count().where("count > 1").count() == 0
    batch = ohlcv_bars(parse_klines(spark.createDataFrame(rows, schemas.MESSAGE)))
    closed = batch.where(F.col("window_end") <= F.lit("2024-01-01 08:54:00").cast("timestamp"))
    assert sorted(bars.collect()) == sorted(closed.collect())


def test_stream_refuses_a_missing_table(spark, scratch_dir):
    _write(spark, os.path.join(scratch_dir, "landing"), [("m", _pub(0), _kline(0, 0))])
    with pytest.raises(TableContractError):
        _run_bars(spark, scratch_dir, "5 minutes")


def test_news_stream_equals_batch_enrichment(spark, scratch_dir):
    def msg(i):
        arts = [{"symbol": "AAA", "url": f"u{i}-{j}", "title": "t", "summary": "a happy note" * j,
                 "time_published": "20240101T010203", "sentiment_score": 0.1, "fetched_at": "20240101T0200"}
                for j in range(3)]
        return (f"n{i}", _pub(i), json.dumps(arts).encode())
    rows = [msg(i) for i in range(12)] + [("bad", _pub(3), b"{}")]
    landing = os.path.join(scratch_dir, "landing")
    _write(spark, landing, rows[:6])
    _write(spark, landing, rows[6:])
    create_table(spark, os.path.join(scratch_dir, "news"), schemas.NEWS)
    for q in sj.start_news_stream(spark, landing, os.path.join(scratch_dir, "news"),
                                  os.path.join(scratch_dir, "rejects"), os.path.join(scratch_dir, "ckpt"),
                                  letter_count_scorer, 10, max_files_per_trigger=1, available_now=True):
        q.awaitTermination()
    streamed = read_stored(spark, os.path.join(scratch_dir, "news"), schemas.NEWS)
    batch = enrich_sentiment(news_rows(spark.createDataFrame(rows, schemas.MESSAGE)), letter_count_scorer)
    assert sorted(streamed.collect()) == sorted(batch.collect())
    assert [r["reason"] for r in spark.read.parquet(os.path.join(scratch_dir, "rejects")).collect()] == ["not_array"]


def test_news_stream_in_continuous_mode(spark, scratch_dir):
    def msg(i):
        arts = [{"symbol": "BBB", "url": f"c{i}", "title": "t", "summary": "one more note",
                 "time_published": "20240101T010203", "sentiment_score": "0.2", "fetched_at": "20240101T0200"}]
        return (f"c{i}", _pub(i), json.dumps(arts).encode())
    rows = [msg(i) for i in range(5)]
    landing = os.path.join(scratch_dir, "landing")
    _write(spark, landing, rows)
    create_table(spark, os.path.join(scratch_dir, "news"), schemas.NEWS)
    queries = sj.start_news_stream(spark, landing, os.path.join(scratch_dir, "news"),
                                   os.path.join(scratch_dir, "rejects"), os.path.join(scratch_dir, "ckpt"),
                                   letter_count_scorer, 10, available_now=False, interval="1 second")
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    streamed = read_stored(spark, os.path.join(scratch_dir, "news"), schemas.NEWS)
    batch = enrich_sentiment(news_rows(spark.createDataFrame(rows, schemas.MESSAGE)), letter_count_scorer)
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_batch_and_stream_share_a_table(spark, scratch_dir):
    """Rows appended before, between and after stream runs are all seen, each once."""
    table, source, ckpt = (os.path.join(scratch_dir, n) for n in ("shared_bars", "shared_in", "shared_ckpt"))
    create_table(spark, table, schemas.BARS)

    def bar(symbol):
        at = dt.datetime(2024, 1, 1)
        return spark.createDataFrame([(symbol, at, at + dt.timedelta(minutes=5), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)], schemas.BARS)

    def tick(symbol, ms):
        numbers = {k: "1.00000000" for k in "ochlv"}
        data = json.dumps({"k": {"t": ms, "s": symbol, **numbers}}).encode()
        return (f"{symbol}{ms}", dt.datetime(2024, 1, 2), data)

    for run, first in enumerate(("A", "B")):
        append_bars(bar(first), table)
        base = 1_704_153_600_000 + run * 3_600_000
        spark.createDataFrame([tick(f"S{run}", base), tick("late", base + 1_800_000)], schemas.MESSAGE).write.mode("append").parquet(source)
        for query in sj.start_bar_stream(spark, source, table, os.path.join(scratch_dir, "shared_rejects"), ckpt,
                                         "1 minute", available_now=True):
            query.awaitTermination()
    append_bars(bar("C"), table)
    seen = sorted(r.symbol for r in read_stored(spark, table, schemas.BARS).collect())
    assert [s for s in seen if s != "late"] == ["A", "B", "C", "S0", "S1"]
