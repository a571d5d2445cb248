"""Topics, alerts, page refresh and the stricter parsing rules, on small rows made up for the tests."""

from __future__ import annotations

import json
import math
import os

import pytest
from conftest import data_root, normalized
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.jobs import pages, topics, views
from marketlens.operators.klines import classify_klines
from marketlens.operators.lexicon import rule_based_sentiment
from marketlens.operators.news import explode_news, news_rejects
from marketlens.operators.quotes import classify_quotes
from marketlens.sources.messages import read_topic, write_messages
from marketlens.sources.sinks import append_once, create_table, read_stored
from marketlens.streaming.jobs import on_time, start_alert_stream


def _messages(spark, *texts):
    rows = [(str(i), t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "message_id string, data binary").select(
        "message_id", F.current_timestamp().alias("publish_time"), "data")


def test_topic_lines_keep_their_ids_and_text(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    texts = ['["naïve \\n “quoted”"]', "[]", '[{"a": 1}]', "[]"]
    write_messages(spark.createDataFrame([(t,) for t in texts], "message string"), topic)
    first, again = (read_topic(spark, topic, streaming=False).collect() for _ in range(2))
    assert sorted(r["data"].decode() for r in first) == sorted(texts)
    assert {r["message_id"] for r in first} == {r["message_id"] for r in again} and len({r["message_id"] for r in first}) == 4


def test_topic_path_goes_on_in_its_folder(spark, scratch_dir):
    base, folder = os.path.join(data_root(), "sf0.001"), os.path.join(scratch_dir, "path")

    def stopped():
        raise RuntimeError("made-up stop before the stream")

    with pytest.raises(Exception, match="made-up stop"):
        topics.feed_topic_to_news_table(spark, base, stopped, folder)
    first, again = (normalized(tuple(r) for r in topics.feed_topic_to_news_table(spark, base, folder=folder).collect()) for _ in range(2))
    assert first == again == normalized(tuple(r) for r in topics.feed_topic_to_news_table(spark, base).collect())
    assert topics.quote_topic_to_table(spark, base, folder + "-quotes").count() == topics.quote_topic_to_table(spark, base, folder + "-quotes").count()


def test_symbols_and_quotes_must_be_json_strings(spark):
    def kline(s):
        return json.dumps({"k": {"t": 0, "s": s, "o": 1, "c": 1, "h": 1, "l": 1, "v": 1}})
    got = classify_klines(_messages(spark, kline("A"), kline(5), kline({"a": 1}))).orderBy("message_id").collect()
    assert [r["reject_reason"] for r in got] == [None, "missing_field", "missing_field"]
    body = {"05. price": "1.5", "06. volume": "7", "07. latest trading day": "2024-01-02"}
    bodies = [body, body | {"05. price": 1.5}, body | {"06. volume": 7}]
    rows = [(i, "A", json.dumps({"Global Quote": b})) for i, b in enumerate(bodies)]
    quotes = spark.createDataFrame(rows, "response_id long, symbol string, body string").withColumn("fetched_at", F.current_timestamp())
    got = classify_quotes(quotes).orderBy("response_id").collect()
    assert [r["reject_reason"] for r in got] == [None, "bad_price", "bad_volume"]


def test_array_whose_object_repeats_a_key_is_read(spark):
    messages = _messages(spark, '[{"symbol": "A", "url": "u", "url": "w"}, 5]')
    assert [tuple(r)[1:4] for r in explode_news(messages).orderBy("position").collect()] == [(0, "A", "w"), (1, None, None)]
    assert {r["reason"] for r in news_rejects(messages).collect()} == {"bad_time", "bad_record"}


def test_object_that_repeats_a_key_is_no_array(spark):
    messages = _messages(spark, '{"symbol": "A", "symbol": "B"}').unionByName(_messages(spark, '{"symbol": "A", "symbol": }'))
    assert sorted(r["reason"] for r in news_rejects(messages).collect()) == ["bad_json", "not_array"]


def test_ticks_are_late_by_their_publication(spark):
    ticks = spark.sql("""SELECT timestamp_seconds(10) AS event_time, timestamp_seconds(s) AS publish_time
                         FROM VALUES (11), (360), (361) AS t(s)""")
    assert on_time(ticks, "1 minute").count() == 2


def test_alerts_compare_across_restarts(spark, scratch_dir):
    bars, alerts = os.path.join(scratch_dir, "bars"), os.path.join(scratch_dir, "alerts")
    create_table(spark, bars, schemas.BARS)
    create_table(spark, alerts, schemas.ALERTS)
    for closes in ([(0, 100.0), (1, 100.4)], [(3, 101.4), (4, 0.0)], [(5, 7.0)]):
        rows = spark.createDataFrame(closes, "n int, close double").select(
            F.lit("A").alias("symbol"), F.timestamp_seconds(F.col("n") * 300).alias("window_start"),
            F.timestamp_seconds(F.col("n") * 300 + 300).alias("window_end"), F.col("close").alias("close_price"))
        empty = spark.createDataFrame([], schemas.BARS)
        append_once(empty.unionByName(rows, allowMissingColumns=True), bars, f"load-{closes[0][0]}")
        for query in start_alert_stream(spark, bars, alerts, os.path.join(scratch_dir, "checkpoint"), available_now=True):
            query.awaitTermination()
    got = read_stored(spark, alerts, schemas.ALERTS).orderBy("window_start").collect()
    assert [(r["close_price"], r["previous_close"]) for r in got] == [(101.4, 100.4), (0.0, 101.4)]


def test_refreshed_views_equal_the_single_ones(spark):
    base = os.path.join(data_root(), "sf0.001")
    counts = {(r["page"], r["view"]): r["n_rows"] for r in pages.refresh_dashboard(spark, base).collect()}
    assert len(counts) == 16
    for page, name in [("prices", "series_ranges"), ("news", "news_summary"), ("news", "top_articles_highest")]:
        single = normalized(tuple(r) for r in getattr(views, name)(spark, base).collect())
        assert normalized(tuple(r) for r in spark.table(f"{page}_{name}").collect()) == single
        assert counts[page, name] == len(single)


@pytest.mark.parametrize("text,valence", [
    ("good", 2.0), ("kind of good", 2.0 - 0.293 ), ("not good", -0.74 * 2), ("not not good", 0.74 ** 2 * 2),
    ("never so good", 1.25 * (2 + 0.293)), ("without doubt good", 2.0), ("never good", -0.74 * 2),
    ("least good", -0.74 * 2), ("at least good", 2.0), ("the very least good", 2 + 0.293 * 0.95), ("least of all good", 2.0),
    ("a kiss of death", -1.5), ("the kiss of", 1.8), ("not the kiss of death", 0.74 * 1.5), ("yeah right good", 2.0)])
def test_rule_based_scores_worked_by_hand(spark, text, valence):
    lexicon = spark.createDataFrame([("good", 2.0), ("kind", 1.5), ("kiss", 1.8)], "word string, valence double")
    docs = spark.createDataFrame([("a", text)], "news_id string, description string")
    assert rule_based_sentiment(docs, lexicon).first()["compound"] == pytest.approx(valence / math.sqrt(valence ** 2 + 15))
