"""Message topic round trip, feed file scan, and the shape of key plans."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.jobs import klines as kjobs
from marketlens.jobs import views
from marketlens.operators import feed
from marketlens.operators.klines import parse_klines
from marketlens.sources.messages import read_feed_files, read_messages, write_messages
from marketlens.sources.sinks import append_bars, create_table
from marketlens.sources.tables import read_table


def test_published_messages_round_trip_through_a_text_topic(spark, sf_small, scratch_dir):
    resp = read_table(spark, sf_small, "feed_responses")
    msgs = feed.publish_feed_messages(resp)
    topic = os.path.join(scratch_dir, "topic")
    write_messages(msgs, topic)
    back = read_messages(spark, topic, fmt="text", streaming=False)
    assert sorted(r["value"] for r in back.collect()) == sorted(r["message"] for r in msgs.collect())
    for line in back.collect():
        for record in json.loads(line["value"]):
            assert "summary" in record and "sentiment_score" in record


def test_feed_files_flatten_like_the_table(spark, sf_small, scratch_dir):
    resp = read_table(spark, sf_small, "feed_responses").where("body LIKE '{%'").limit(3).collect()
    folder = os.path.join(scratch_dir, "feeds")
    os.makedirs(folder)
    for r in resp:
        with open(os.path.join(folder, f"{r['response_id']}.json"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps(json.loads(r["body"]), indent=2))
    files = read_feed_files(spark, folder, symbol="AAA")
    flat = feed.flatten_feed(files)
    expected = sum(1 for r in resp for a in (json.loads(r["body"]).get("feed") or [])
                   if isinstance(a, dict) and a.get("title") is not None and a.get("url") is not None)
    assert flat.count() == expected


def test_append_bars_roundtrip(spark, sf_small, scratch_dir):
    table = os.path.join(scratch_dir, "bars")
    create_table(spark, table, schemas.BARS)
    bars = kjobs.ohlcv_bars(spark, sf_small)
    append_bars(bars, table)
    assert sorted(spark.read.parquet(table).collect()) == sorted(bars.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_reaches_the_scan_and_views_stay_in_the_jvm(spark, sf_small):
    plan = _plan(views.minute_rollup(spark, sf_small))
    assert "PushedFilters: [IsNotNull(window_start), GreaterThanOrEqual(window_start" in plan
    for df in (kjobs.ohlcv_bars(spark, sf_small), views.top_articles_newest(spark, sf_small),
               views.sentiment_by_symbol_model(spark, sf_small)):
        text = _plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_top_two_per_symbol_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(views.latest_price_change(spark, sf_small))
    assert "WindowGroupLimit" in plan


def test_parse_reads_only_needed_columns(spark, sf_small):
    df = parse_klines(read_table(spark, sf_small, "kline_messages")).select("symbol", F.col("close"))
    assert "ReadSchema: struct<data:binary>" in _plan(df)


def test_bars_need_one_shuffle(spark, sf_small):
    plan = _plan(kjobs.ohlcv_bars(spark, sf_small))
    # One exchange for the (symbol, window) aggregate; the spread of a small
    # scan over the cores may add a round-robin one.
    hash_exchanges = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert len(hash_exchanges) == 1


def test_lexicon_match_is_a_broadcast_hash_join(spark, sf_small):
    from marketlens.jobs import scoring
    plan = _plan(scoring.lexicon_sentiment(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_command_line_runner_writes_a_job_result(spark, sf_small, scratch_dir):
    from marketlens import cli
    out = os.path.join(scratch_dir, "rollup")
    cli.main(["views.hourly_rollup", sf_small, out, "--param", "hours=48"])
    expected = views.hourly_rollup(spark, sf_small, hours=48)
    assert sorted(spark.read.parquet(out).collect()) == sorted(expected.collect())


def test_quote_and_feed_loaders_append_and_keep_rejects(spark, sf_small, scratch_dir):
    from marketlens.jobs import backfill, ingest
    quotes_table, news_table = os.path.join(scratch_dir, "quotes"), os.path.join(scratch_dir, "news")
    create_table(spark, quotes_table, schemas.QUOTE)
    create_table(spark, news_table, schemas.NEWS)
    backfill.load_quotes(spark, sf_small, quotes_table, os.path.join(scratch_dir, "quote_rejects"))
    assert sorted(spark.read.parquet(quotes_table).collect()) == sorted(ingest.parse_quotes(spark, sf_small).collect())
    n_rejects = spark.read.parquet(os.path.join(scratch_dir, "quote_rejects")).count()
    assert n_rejects == ingest.quote_rejects(spark, sf_small).count()
    appended = backfill.load_feed_news(spark, sf_small, news_table, os.path.join(scratch_dir, "feed_rejects"),
                                       os.path.join(scratch_dir, "run"))
    assert sorted(spark.read.parquet(news_table).collect()) == sorted(appended.collect())
    assert sorted(appended.collect()) == sorted(ingest.feed_to_news_rows(spark, sf_small).collect())


def test_kafka_records_become_messages_and_bars(spark):
    import datetime as dt
    from marketlens.operators.bars import ohlcv_bars
    from marketlens.operators.klines import parse_klines
    from marketlens.sources.messages import from_kafka
    # Broker records made up for the test.
    payload = json.dumps({"k": {"t": 1704067200000, "s": "AAA", "o": "1", "c": "2", "h": "3", "l": "0.5",
                                "v": "4"}}).encode()
    rows = [(None, payload, "klines", 0, i, dt.datetime(2024, 1, 1, 0, 0, 1), 0) for i in range(3)]
    kafka = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, "
                                        "timestamp timestamp, timestampType int")
    msgs = from_kafka(kafka)
    assert msgs.columns == ["message_id", "publish_time", "data"]
    assert sorted(r["message_id"] for r in msgs.collect()) == ["klines/0/0", "klines/0/1", "klines/0/2"]
    bar = ohlcv_bars(parse_klines(msgs)).first()
    assert bar["total_volume"] == 12.0


def _hash_exchanges_have_partial_aggregates(plan: str) -> bool:
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" not in line:
            continue
        child = next((x for x in lines[i + 1:] if "Sort [" not in x and x.strip()), "")
        if "partial_" not in child and "Aggregate" in plan:
            return False
    return True


def test_aggregations_reduce_before_every_shuffle(spark, sf_small):
    from marketlens.jobs import quality, scoring
    jobs = [kjobs.ohlcv_bars, views.minute_rollup, views.daily_sentiment_by_symbol, quality.reject_summary,
            quality.late_ticks, scoring.lexicon_sentiment, views.bar_gaps]
    for job in jobs:
        plan = _plan(job(spark, sf_small))
        assert "Exchange hashpartitioning" in plan, job.__name__
        assert _hash_exchanges_have_partial_aggregates(plan), (job.__name__, plan)
