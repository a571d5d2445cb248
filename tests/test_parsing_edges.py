"""Edge cases of the parsers, built from small hand-made rows."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.functions.parsing import single_json
from marketlens.operators import feed, klines, news, quotes


def _messages(spark, payloads):
    rows = [(f"m{i}", dt.datetime(2024, 1, 1, 0, 0, i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.MESSAGE)


def _kline(t=1704067200000, s="BTC", o="10", c="11", h="12", low="9", v="1", **extra):
    k = {"t": t, "T": t + 999, "s": s, "o": o, "c": c, "h": h, "l": low, "v": v}
    k.update(extra)
    return json.dumps({"e": "kline", "k": {key: val for key, val in k.items() if val is not ...}}).encode()


def test_kline_reasons(spark):
    # Messages made up for the test, several deliberately corrupted.
    payloads = [
        _kline(),                                   # a tick
        _kline(o=10.5, c=11),                       # bare numbers are fine
        b'{"result":null}',                         # no k
        _kline(v=...),                              # v absent
        _kline(o="n/a"),                            # not a number
        b'{"k":{"t":1',                             # cut off
        b"\xff\xfe{}",                              # invalid UTF-8
        _kline(s=""),                               # empty symbol
        _kline(o="NaN"),
        _kline(h="Infinity"),
        _kline(t=1704067200000.5),                  # not whole
        b'{"k":5}',                                 # k not an object
        _kline(s=None),                             # null symbol
    ]
    out = klines.classify_klines(_messages(spark, payloads)).orderBy("message_id").collect()
    reasons = {r["message_id"]: r["reject_reason"] for r in out}
    assert [reasons[f"m{i}"] for i in range(len(payloads))] == [
        None, None, "not_kline", "missing_field", "bad_number", "bad_json", "bad_utf8",
        "missing_field", "bad_number", "bad_number", "bad_number", "not_kline", "missing_field"]
    tick = [r for r in out if r["message_id"] == "m1"][0]
    assert tick["open"] == 10.5 and tick["event_time"] == dt.datetime(2024, 1, 1, 0, 0)
    parsed = klines.parse_klines(_messages(spark, payloads)).count()
    rejected = klines.kline_rejects(_messages(spark, payloads)).count()
    assert parsed + rejected == len(payloads)


def test_upper_case_keys_do_not_shadow_lower_case(spark):
    msg = json.dumps({"k": {"t": 1704067200000, "T": 1704067299999, "s": "X", "S": "Y",
                            "o": "1", "c": "2", "h": "3", "l": "0.5", "v": "4", "V": "40"}}).encode()
    row = klines.parse_klines(_messages(spark, [msg])).first()
    assert row["symbol"] == "X" and row["volume"] == 4.0
    assert row["event_time"] == dt.datetime(2024, 1, 1)


def _news_messages(spark, docs):
    return _messages(spark, [d if isinstance(d, bytes) else json.dumps(d).encode() for d in docs])


def test_news_message_reasons_and_defaults(spark):
    # Articles and messages made up for the test, several deliberately malformed.
    good = {"symbol": "AAA", "url": "u", "title": "t", "time_published": "20250914T073637",
            "sentiment_score": "0.25", "fetched_at": "20250914T0800"}
    docs = [
        [good, {"time_published": "20250914T073637"}, 5, {"time_published": ""},
         {"time_published": "20250914T0736"}, {**good, "sentiment_score": "n/a"},
         {**good, "sentiment_score": None}],
        [],
        {"symbol": "AAA"},
        b"[{\"symbol\":",
        b"\xc3\x28",
    ]
    msgs = _news_messages(spark, docs)
    rej = {(r["message_id"], r["position"]): r["reason"] for r in news.news_rejects(msgs).collect()}
    assert rej == {("m0", 2): "bad_record", ("m0", 3): "bad_time", ("m0", 4): "bad_time",
                   ("m0", 5): "bad_score", ("m2", None): "not_array", ("m3", None): "bad_json",
                   ("m4", None): "bad_utf8"}
    rows = news.news_rows(msgs).orderBy("alphavantage_sentiment_score").collect()
    assert len(rows) == 3
    bare = [r for r in rows if r["symbol"] == ""][0]
    assert bare["title"] == "" and bare["description"] == "" and bare["alphavantage_sentiment_score"] == 0.0
    assert bare["finbert_sentiment"] is None and bare["finbert_score"] is None
    assert bare["published_at"] == dt.datetime(2025, 9, 14, 15, 36, 37)
    scored = [r for r in rows if r["alphavantage_sentiment_score"] == 0.25]
    assert len(scored) == 1
    exploded = news.explode_news(msgs).where("message_id = 'm0'").orderBy("position").collect()
    assert [r["position"] for r in exploded] == list(range(7))
    assert exploded[2]["symbol"] is None and exploded[2]["url"] is None


def test_news_id_is_deterministic_and_distinguishes_inputs(spark):
    base = {"symbol": "A", "url": "u", "time_published": "20250914T073637", "fetched_at": "f"}
    docs = [[base], [base], [{**base, "fetched_at": "g"}], [{**base, "symbol": "A|", "url": "u"}]]
    ids = [r["news_id"] for r in news.news_rows(_news_messages(spark, docs)).collect()]
    assert ids[0] == ids[1] and len(set(ids)) == 3


def _responses(spark, bodies):
    rows = [(i, "AAA", "20240101T0000", "20240102T0000", dt.datetime(2024, 1, 2, 3, 4, 5), 200, b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_RESPONSE)


def test_flatten_feed_defaults_rejects_and_messages(spark):
    # Provider responses made up for the test, one cut off on purpose.
    art = {"title": "T", "url": "U", "time_published": "20240101T010203", "summary": "S", "source": "Src",
           "overall_sentiment_score": 0.2, "overall_sentiment_label": "Somewhat-Bullish",
           "ticker_sentiment": [{"ticker": "AAA", "relevance_score": "0.5"}]}
    bodies = [json.dumps({"feed": [art, {"url": "x"}, {"title": "only"}, {"title": "t2", "url": "u2"}]}),
              json.dumps({"Information": "quota"}), '{"feed": [', json.dumps({"feed": []})]
    resp = _responses(spark, bodies)
    flat = feed.flatten_feed(resp).orderBy("response_id", "position").collect()
    assert [(r["response_id"], r["position"]) for r in flat] == [(0, 0), (0, 3)]
    assert flat[0]["headline"] == "T" and flat[0]["fetched_at"] == "20240102T0304"
    assert flat[1]["summary"] == "" and flat[1]["sentiment_score"] == 0.0 and flat[1]["sentiment"] == ""
    rej = sorted((r["response_id"], r["position"], r["reason"]) for r in feed.feed_rejects(resp).collect())
    assert rej == [(0, 1, "missing_title"), (0, 2, "missing_url"), (2, None, "bad_json")]
    msgs = {r["response_id"]: r for r in feed.publish_feed_messages(resp).collect()}
    assert set(msgs) == {0, 3} and msgs[3]["message"] == "[]" and msgs[3]["n_records"] == 0
    records = json.loads(msgs[0]["message"])
    assert [r["title"] for r in records] == ["T", "t2"]
    assert set(records[0]) == {"symbol", "headline", "url", "title", "summary", "source", "time_published",
                               "sentiment", "sentiment_score", "fetched_at"}
    assert records[0]["sentiment_score"] == 0.2


def test_publish_feed_messages_round_trip(spark, sf_small):
    from marketlens.sources.tables import read_table
    resp = read_table(spark, sf_small, "feed_responses")
    flat = sorted(tuple(r[c] for c in feed.RECORD_COLUMNS)
                  for r in feed.flatten_feed(resp).collect())
    msgs = feed.publish_feed_messages(resp).collect()
    again = sorted(tuple(rec[c] for c in feed.RECORD_COLUMNS)
                   for m in msgs for rec in json.loads(m["message"]))
    assert again == flat
    assert sum(m["n_records"] for m in msgs) == len(flat)


def test_quote_reasons(spark):
    def body(price="1.5", volume="10", day="2024-01-02"):
        q = {"01. symbol": "AAA", "05. price": price, "06. volume": volume, "07. latest trading day": day}
        return json.dumps({"Global Quote": {k: v for k, v in q.items() if v is not None}})
    # Quote responses made up for the test, most of them deliberately unusable.
    bodies = [body(), "not json", json.dumps({"Information": "quota"}), json.dumps({"Global Quote": {}}),
              body(price="None"), body(volume="123.0"), body(volume=""), body(day="2024-13-01"), body(volume=None)]
    rows = [(i, "AAA", dt.datetime(2024, 1, 2), b) for i, b in enumerate(bodies)]
    resp = spark.createDataFrame(rows, schemas.QUOTE_RESPONSE)
    reasons = {r["response_id"]: r["reject_reason"] for r in quotes.classify_quotes(resp).collect()}
    assert [reasons[i] for i in range(len(bodies))] == [
        None, "bad_json", "no_quote", "no_quote", "bad_price", "bad_volume", "bad_volume", "bad_date", "bad_volume"]
    q = quotes.parse_quotes(resp).first()
    assert (q["price"], q["volume"], q["timestamp"]) == (1.5, 10, dt.date(2024, 1, 2))


def test_daily_quotes_takes_latest_fetch_and_largest_id_on_ties(spark):
    def body(p):
        return json.dumps({"Global Quote": {"05. price": p, "06. volume": "1", "07. latest trading day": "2024-01-02"}})
    t1, t2 = dt.datetime(2024, 1, 2, 10), dt.datetime(2024, 1, 2, 11)
    rows = [(1, "A", t1, body("1")), (2, "A", t2, body("2")), (3, "A", t2, body("3")), (3, "A", t2, body("3"))]
    out = quotes.daily_quotes(spark.createDataFrame(rows, schemas.QUOTE_RESPONSE)).first()
    assert (out["n_quotes"], out["price"], out["last_fetched_at"]) == (4, 3.0, t2)


def test_watchlist_ranks_by_best_relevance_then_url(spark):
    def art(url, rel, tp="20240101T000000", ticker="AAA"):
        return {"title": "t", "url": url, "time_published": tp,
                "ticker_sentiment": [{"ticker": ticker, "relevance_score": rel}]}
    bodies = [json.dumps({"feed": [art("b", "0.5"), art("a", "0.5"), art("c", "0.1"), art("d", "n/a"),
                                   art("e", "0.9", tp="bad"), art("f", "0.9", ticker="aaa")]}),
              json.dumps({"feed": [art("c", "0.7")]})]
    out = feed.watchlist_news(_responses(spark, bodies), ["AAA"], n=2).orderBy("rank").collect()
    assert [(r["url"], r["relevance"], r["rank"]) for r in out] == [("c", 0.7, 1), ("a", 0.5, 2)]
    bounded = feed.watchlist_news(_responses(spark, bodies), ["AAA"],
                                  F.lit("2024-01-02").cast("timestamp"), None)
    assert bounded.count() == 0


def test_feed_with_oddly_shaped_elements_still_flattens(spark):
    # Responses made up for the test: a feed holding a number and a string
    # among articles, and an article whose ticker list holds a bare string.
    art = {"title": "T", "url": "U", "time_published": "20240101T010203",
           "ticker_sentiment": [{"ticker": "AAA", "relevance_score": "0.4"}, "junk"]}
    bodies = [json.dumps({"feed": [art, 5, "text", {"title": "t2", "url": "u2"}]}),
              json.dumps({"feed": "not a list"})]
    resp = _responses(spark, bodies)
    flat = feed.flatten_feed(resp).orderBy("position").collect()
    assert [(r["position"], r["title"]) for r in flat] == [(0, "T"), (3, "t2")]
    rej = sorted((r["response_id"], r["position"], r["reason"]) for r in feed.feed_rejects(resp).collect())
    assert rej == [(0, 1, "missing_title"), (0, 2, "missing_title")]
    ranked = feed.watchlist_news(resp, ["AAA"]).collect()
    assert [(r["url"], r["relevance"]) for r in ranked] == [("U", 0.4)]


def test_quote_shapes(spark):
    # Quote bodies made up for the test.
    bodies = [json.dumps({"Global Quote": "x"}), json.dumps({"Global Quote": {"01. symbol": "A"}}),
              json.dumps({"Global Quote": {"05. price": "12.5", "06. volume": "7",
                                           "07. latest trading day": "2024-02-29"}}), "[1, 2]",
              json.dumps({"Global Quote": {"05. price": 12.5, "06. volume": "7", "07. latest trading day": "2024-02-29"}})]
    rows = [(i, "AAA", dt.datetime(2024, 1, 2), b) for i, b in enumerate(bodies)]
    out = {r["response_id"]: r for r in quotes.classify_quotes(spark.createDataFrame(rows, schemas.QUOTE_RESPONSE))
           .collect()}
    assert [out[i]["reject_reason"] for i in range(5)] == ["no_quote", "bad_price", None, "bad_json", "bad_price"]
    assert out[2]["price"] == 12.5 and out[2]["timestamp"] == dt.date(2024, 2, 29)


def test_one_json_value_with_space_around_it(spark):
    one = ["[]", " \r\n\t[1, [2]]\t\n ", "\n{\"a\": [1]}\r\n", "1", ' "]" ', "[\n1\n]"]
    other = ["", " \n", "[1]]", "[1] [2]", "{} {}", "{}]", "[", "]", "1, 2", "[1]\u00a0", None]
    texts = spark.createDataFrame([(text, text in one) for text in one + other], "text string, expected boolean")
    found = texts.select("text", "expected", single_json("text").alias("found"))
    assert [r["text"] for r in found.collect() if r["found"] != r["expected"]] == []
    # No copy of the text without line breaks is made for each use.
    assert "translate" not in found._jdf.queryExecution().executedPlan().toString()
