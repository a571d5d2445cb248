"""Edge cases of bars, views, enrichment, text functions and sinks."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.functions import sentiment as S
from marketlens.functions import text as X
from marketlens.functions.parsing import compact_seconds_time
from marketlens.operators import enrich, lexicon, scorers
from marketlens.operators.bars import ohlcv_bars
from marketlens.operators.ranking import with_global_position
from marketlens.plans import news_views as nv
from marketlens.plans import prices as pv
from marketlens.sources import sinks

TICK = "symbol string, open double, close double, high double, low double, volume double, event_time timestamp"


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def test_bar_open_close_and_boundaries(spark):
    ticks = spark.createDataFrame([
        ("A", 11.0, 13.0, 14.0, 10.0, 2.0, _t(0, 4, 59)),
        ("A", 10.0, 11.0, 12.0, 9.0, 1.0, _t(0, 0)),
        ("A", 10.0, 11.0, 12.0, 9.0, 1.0, _t(0, 0)),     # a redelivery counts again
        ("A", 5.0, 6.0, 7.0, 4.0, 1.0, _t(0, 5)),         # opens the next bar
        ("B", 1.0, 3.0, 3.0, 1.0, 1.0, _t(16, 0)),
        ("B", 1.0, 2.0, 3.0, 1.0, 1.0, _t(16, 0)),        # tie on time: smallest close
    ], TICK)
    bars = {(r["symbol"], r["window_start"]): r for r in ohlcv_bars(ticks, shift=8).collect()}
    a = bars[("A", _t(8, 0))]
    assert (a["open_price"], a["close_price"], a["max_high"], a["min_low"], a["total_volume"]) == (10, 13, 14, 9, 4)
    assert a["avg_close"] == pytest.approx((13 + 11 + 11) / 3)
    assert a["window_end"] == _t(8, 5)
    assert ("A", _t(8, 5)) in bars
    b = bars[("B", dt.datetime(2024, 1, 2, 0, 0))]
    assert b["close_price"] == 2.0



def test_compact_time(spark):
    df = spark.createDataFrame([("20250914T073637",), ("",), ("20250914T0736",), ("20251314T073637",),
                                ("20240101T235960",), ("20240101T240000",)], "t string")
    got = [r[0] for r in df.select(compact_seconds_time("t")).collect()]
    assert got == [dt.datetime(2025, 9, 14, 7, 36, 37), None, None, None, None, None]


def _rollup_rows(spark, rows):
    return spark.createDataFrame(rows, "symbol string, minute timestamp, avg_price double")


def test_latest_price_change_cases(spark):
    rows = [("A", _t(0, 0), 100.0), ("A", _t(0, 5), 110.0), ("B", _t(0, 0), 100.0),
            ("C", _t(0, 0), 0.0), ("C", _t(0, 5), 5.0), ("D", _t(0, 0), 1.0), ("D", _t(0, 5), None)]
    out = {r["symbol"]: r for r in pv.latest_price_change(_rollup_rows(spark, rows)).collect()}
    assert (out["A"]["price_change"], out["A"]["price_change_pct"]) == (10.0, 10.0)
    assert (out["B"]["price_change"], out["B"]["price_change_pct"]) == (0.0, 0.0)
    assert (out["C"]["price_change"], out["C"]["price_change_pct"]) == (5.0, 0.0)
    assert out["D"]["price_change"] is None and out["D"]["price_change_pct"] is None


def test_rollup_picks_earliest_open_and_latest_close(spark):
    bars = spark.createDataFrame([
        ("A", _t(0, 0), _t(0, 5), 1.0, 2.0, 2.0, 3.0, 0.5, 1.0),
        ("A", _t(0, 5), _t(0, 10), 2.0, 4.0, 4.0, 5.0, 1.5, None),
        ("A", _t(0, 5), _t(0, 10), 2.0, 3.0, 3.0, 5.0, 1.5, 2.0),
    ], schemas.BARS)
    r = pv.rollup(bars, "hour").first()
    assert (r["open_price"], r["close_price"], r["total_volume"], r["low_price"], r["high_price"]) == (1, 3, 3, 0.5, 5)
    assert r["avg_price"] == pytest.approx(3.0)


def test_global_position_matches_sorting(spark):
    random.seed(7)
    rows = [(f"s{i:04d}", _t(random.randint(0, 3), random.randint(0, 59))) for i in range(500)]
    df = spark.createDataFrame(rows, "symbol string, first_minute timestamp")
    ranked = with_global_position(df, [F.col("first_minute").asc(), F.col("symbol").asc()], partitions=7)
    got = {r["symbol"]: r["rank"] for r in ranked.collect()}
    expected = {s: i + 1 for i, (s, _) in enumerate(sorted(rows, key=lambda x: (x[1], x[0])))}
    assert got == expected


NEWS_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.NEWS.fields)


def _news(spark, rows):
    full = [dict(news_id=None, symbol="A", title="t", description="d", url="u", source="s",
                 published_at=_t(12, 0), alphavantage_sentiment=None, alphavantage_sentiment_score=None,
                 finbert_sentiment=None, finbert_score=None) | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in schemas.NEWS_COLUMNS) for r in full], NEWS_DDL)


def test_news_filter_bounds(spark):
    news = _news(spark, [dict(news_id="cut", published_at=_t(0, 0)), dict(news_id="after", published_at=_t(23, 0)),
                         dict(news_id="old", published_at=dt.datetime(2023, 12, 31, 23, 59)),
                         dict(news_id="null", published_at=None)])
    as_of = F.lit("2024-01-01 12:00:00").cast("timestamp")
    kept = sorted(r["news_id"] for r in nv.filter_news(news, as_of, 12).collect())
    assert kept == ["after", "cut"]


def test_summary_ties_and_empty(spark):
    news = _news(spark, [dict(news_id="1", finbert_sentiment="positive"),
                         dict(news_id="2", finbert_sentiment="negative")])
    s = nv.news_summary(news).first()
    assert s["most_common_finbert_sentiment"] == "negative" and s["most_common_alphavantage_sentiment"] == "N/A"
    empty = nv.news_summary(news.limit(0)).first()
    assert tuple(empty) == (0, 0.0, "N/A", "N/A", None)


def test_top_articles_nulls_last_both_ways(spark):
    news = _news(spark, [dict(news_id="a", finbert_score=None), dict(news_id="b", finbert_score=0.5),
                         dict(news_id="c", finbert_score=0.9)])
    hi = [r["news_id"] for r in nv.top_articles(news, "highest", 10).orderBy("rank").collect()]
    lo = [r["news_id"] for r in nv.top_articles(news, "lowest", 10).orderBy("rank").collect()]
    assert hi == ["c", "b", "a"] and lo == ["b", "c", "a"]


def test_sentiment_by_symbol_zero_fills_and_skips_unlabelled(spark):
    news = _news(spark, [dict(symbol="A", finbert_sentiment="positive"), dict(symbol="B", finbert_sentiment=""),
                         dict(symbol="C", finbert_sentiment=None)])
    out = sorted(tuple(r) for r in nv.sentiment_by_symbol(news, "finbert_sentiment").collect())
    assert out == [("A", "", 0), ("A", "positive", 1), ("B", "", 1), ("B", "positive", 0)]


def test_text_functions(spark):
    df = spark.createDataFrame([(None,), ("\x00 a",), ('a"b',), ("“q” ‘s’",), ("  x\x1f ",)], "t string")
    clean = [r[0] for r in df.select(X.sanitize_text("t")).collect()]
    assert clean == ["", " a", 'a"b', "\"q\" 's'", "x"]
    cut = [r[0] for r in df.select(X.sanitize_text("t", escape_double=True, max_len=2)).collect()]
    assert cut[2] == "a\\"
    labels = spark.createDataFrame([("somewhat-bullish",), ("NEUTRAL",), ("",), (None,)], "l string")
    assert [r[0] for r in labels.select(X.display_case("l")).collect()] == ["Somewhat-Bullish", "Neutral", "", None]
    titles = spark.createDataFrame([("x" * 80,), ("y" * 81,)], "t string")
    out = [r[0] for r in titles.select(X.preview("t", 80)).collect()]
    assert out == ["x" * 80, "y" * 80 + "..."]
    nums = spark.createDataFrame([(2.675,), (30123.456,), (None,), (-0.004,)], "v double")
    assert [r[0] for r in nums.select(X.fixed_decimals("v", 2)).collect()] == ["2.67", "30123.46", "nan", "-0.00"]
    assert [r[0] for r in nums.select(X.signed_percent("v")).collect()][:2] == ["+2.67%", "+30123.46%"]


def test_bands_and_polarity(spark):
    df = spark.createDataFrame([(-0.35,), (-0.15,), (0.15,), (0.35,), (0.0,), (None,)], "s double")
    bands = [r[0] for r in df.select(S.sentiment_band("s")).collect()]
    assert bands == ["Bearish", "Somewhat-Bearish", "Somewhat-Bullish", "Bullish", "Neutral", None]
    pol = spark.createDataFrame([(0.05,), (-0.05,), (0.06,), (-0.06,)], "c double")
    assert [r[0] for r in pol.select(S.polarity_label("c")).collect()] == ["NEUTRAL", "NEUTRAL", "POSITIVE", "NEGATIVE"]


def test_label_from_logits(spark):
    df = spark.createDataFrame([([2.0, 1.0, 0.0],), ([0.0, 0.0, 0.0],), ([0.0, 1000.0, 0.0],), (None,)],
                               "l array<double>")
    label, score = S.label_from_logits("l")
    got = [(r[0], r[1]) for r in df.select(label, score).collect()]
    assert got[0][0] == "positive" and got[0][1] == pytest.approx(0.665241, abs=1e-6)
    assert got[1] == ("positive", pytest.approx(1 / 3))
    assert got[2] == ("negative", 1.0)
    assert got[3] == (None, None)


def _rows_for_enrich(spark, n):
    rows = [(f"id{i}", "A", "t", "x" * (i % 5) + "!" * (i == 3), "u", "s", _t(0, 0), "", 0.0, None, None)
            for i in range(n)]
    return spark.createDataFrame(rows, NEWS_DDL).coalesce(1)


def test_enrichment_keeps_rows_and_isolates_failed_batches(spark):
    rows = _rows_for_enrich(spark, 25)
    ok = enrich.enrich_sentiment(rows, scorers.letter_count_scorer, batch_size=10)
    assert ok.count() == 25 and ok.where("finbert_sentiment IS NULL").count() == 0
    failed = enrich.enrich_sentiment(rows, scorers.failing_scorer, batch_size=10)
    assert failed.count() == 25 and failed.where("finbert_sentiment IS NOT NULL").count() == 0
    short = enrich.enrich_sentiment(rows, scorers.short_scorer, batch_size=10)
    assert short.count() == 25 and short.where("finbert_score IS NOT NULL").count() == 0
    fussy = enrich.enrich_sentiment(rows, scorers.fussy_letter_count_scorer, batch_size=1)
    nulls = sorted(r["news_id"] for r in fussy.where("finbert_score IS NULL").collect())
    assert nulls == sorted([f"id{i}" for i in range(25) if i % 5 == 0 or i == 3])


def _lexicon_brute_force(text, lex):
    s, n = 0.0, 0
    ws = "".join(re.escape(c) for c in X.EDGE_WHITESPACE)
    for tok in re.split(f"[{ws}]+", (text or "").lower()):
        if not tok:
            continue
        v = lex.get(tok)
        if v is None:
            v = lex.get(tok.strip(lexicon.ASCII_PUNCTUATION))
        if v is not None:
            s, n = s + v, n + 1
    return 0.0 if n == 0 else s / math.sqrt(s * s + 15)


def test_lexicon_matches_brute_force(spark):
    # Made-up words and valences for the test.
    lex_rows = [("good", 1.9), ("Bad", -2.5), ("bad", -1.5), (":)", 2.0), ("gain", 1.0)]
    lex = {"good": 1.9, "bad": -2.0, ":)": 2.0, "gain": 1.0}
    texts = ["Good good!", "BAD... gain", ":) not bad", None, "", "nothing here", "　good bad\t", "(gain)"]
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "news_id string, description string")
    got = {r["news_id"]: r["compound"] for r in
           lexicon.lexicon_sentiment(docs, spark.createDataFrame(lex_rows, schemas.LEXICON)).collect()}
    for i, t in enumerate(texts):
        assert got[str(i)] == pytest.approx(_lexicon_brute_force(t, lex)), t


def test_rule_based_heuristics_move_scores_the_right_way(spark):
    lex = spark.createDataFrame([("good", 1.9), ("bad", -2.5)], schemas.LEXICON)
    texts = {"plain": "the deal is good", "neg": "the deal is not good", "boost": "the deal is very good",
             "damp": "the deal is slightly good", "caps": "the deal is GOOD", "bang": "the deal is good!!!",
             "but": "the deal is bad but good", "none": "nothing to see"}
    docs = spark.createDataFrame(list(texts.items()), "news_id string, description string")
    c = {r["news_id"]: r["compound"] for r in lexicon.rule_based_sentiment(docs, lex).collect()}
    assert c["neg"] < 0 < c["plain"]
    assert c["boost"] > c["plain"] > c["damp"]
    assert c["caps"] > c["plain"] and c["bang"] > c["plain"]
    assert c["but"] > 0 and c["none"] == 0.0


def test_sinks_refuse_missing_target_and_required_nulls(spark, scratch_dir):
    bars = spark.createDataFrame([(None, _t(0, 0), _t(0, 5), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)],
                                 T.StructType([T.StructField(f.name, f.dataType) for f in schemas.BARS.fields]))
    with pytest.raises(sinks.TableContractError):
        sinks.append_checked(bars, os.path.join(scratch_dir, "missing"), schemas.BARS, schemas.BARS_REQUIRED)
    target = os.path.join(scratch_dir, "bars")
    sinks.create_table(spark, target, schemas.BARS)
    with pytest.raises(Exception):
        sinks.append_checked(bars, target, schemas.BARS, schemas.BARS_REQUIRED)
    assert spark.read.parquet(target).count() == 0
    wrong = os.path.join(scratch_dir, "wrong")
    spark.createDataFrame([(1,)], "x int").write.parquet(wrong)
    with pytest.raises(sinks.TableContractError):
        sinks.check_table(spark, wrong, schemas.BARS)


def test_bar_gaps_counts_missing_windows(spark):
    def bar(sym, minute):
        return (sym, _t(8, minute), _t(8, minute + 5), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
    bars = spark.createDataFrame([bar("A", 0), bar("A", 5), bar("A", 5), bar("A", 20), bar("B", 10)],
                                 schemas.BARS)
    out = {r["symbol"]: r for r in pv.bar_gaps(bars).collect()}
    assert (out["A"]["n_windows"], out["A"]["n_expected"], out["A"]["n_missing"]) == (3, 5, 2)
    assert (out["B"]["n_windows"], out["B"]["n_expected"], out["B"]["n_missing"]) == (1, 1, 0)


def test_symbol_by_label_has_no_limit_of_labels(spark):
    from marketlens.plans import news_views as nv
    rows = spark.range(1001).selectExpr("if(id % 2 = 0, 'A', 'B') as symbol", "concat('label', id) as finbert_sentiment")
    out = nv.sentiment_by_symbol(rows, "finbert_sentiment")
    assert out.count() == 2002 and out.selectExpr("sum(n_articles)").first()[0] == 1001


def test_a_malformed_reply_leaves_its_whole_batch_unscored(spark):
    from marketlens.operators import enrich

    def scorer():
        return lambda texts: [[1.0, 0.0, 0.0] if t != "bad" else ["x"] for t in texts]

    df = spark.createDataFrame([("a",), ("b",), ("bad",), ("c",)], "description string").coalesce(1)
    assert [r.logits for r in enrich.classify_text(df, scorer, batch_size=4).collect()] == [None] * 4
