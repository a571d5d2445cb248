"""The parsers' reject rules against plain-Python versions of the same rules,
on randomly generated payloads (all made up for the test, many deliberately
malformed)."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens import schemas
from marketlens.operators import klines, news

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
TIME = re.compile(r"[0-9]{8}T[0-9]{6}")
MISSING = object()

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _no_constants(name):
    raise ValueError(name)


def _load(data: bytes):
    """(text, parsed) or a reason string."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        return text, json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "bad_json"


def _finite(value) -> float | None:
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, (int, float)):
        v = float(value)
    elif isinstance(value, str) and DECIMAL.fullmatch(value):
        v = float(value)
    else:
        return None
    return v if math.isfinite(v) else None


def kline_reason(data: bytes):
    loaded = _load(data)
    if isinstance(loaded, str):
        return loaded
    _, obj = loaded
    if not isinstance(obj, dict):
        return "bad_json"
    k = obj.get("k")
    if not isinstance(k, dict):
        return "not_kline"
    names = ("t", "s", "o", "c", "h", "l", "v")
    if any(k.get(n) is None for n in names) or k["s"] == "":
        return "missing_field"
    t = _finite(k["t"])
    if t is None or t != math.floor(t) or abs(t) >= 2.5e14:
        return "bad_number"
    if any(_finite(k[n]) is None for n in ("o", "c", "h", "l", "v")):
        return "bad_number"
    return None


number_text = st.one_of(
    st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False).map(str),
    st.sampled_from(["n/a", "", "NaN", "Infinity", "1e400", ".5", "5.", "+3", "1_000", " 7"]))
field_value = st.one_of(number_text, st.floats(allow_nan=False, allow_infinity=False, width=32),
                        st.integers(-10**6, 10**6), st.none(), st.just(MISSING), st.booleans(),
                        st.just({"x": 1}))
time_value = st.one_of(st.integers(0, 2 * 10**12), st.just(1704067200000.5), st.just("1704067200000"),
                       st.just("1.7e12"), st.none(), st.just(MISSING), st.just("soon"))
symbol_value = st.one_of(st.sampled_from(["AAA", "", "b-c"]), st.none(), st.just(MISSING))


@st.composite
def kline_payloads(draw):
    k = {"t": draw(time_value), "s": draw(symbol_value),
         **{n: draw(field_value) for n in ("o", "c", "h", "l", "v")}, "T": 5}
    k = {key: val for key, val in k.items() if val is not MISSING}
    shape = draw(st.sampled_from(["ok", "ok", "ok", "no_k", "k_scalar", "array", "cut", "bad_utf8"]))
    if shape == "no_k":
        doc = {"result": None}
    elif shape == "k_scalar":
        doc = {"k": draw(st.sampled_from([5, "x", None, [1]]))}
    elif shape == "array":
        doc = [k]
    else:
        doc = {"e": "kline", "k": k}
    data = json.dumps(doc).encode()
    if shape == "cut":
        data = data[:draw(st.integers(1, len(data) - 1))]
    if shape == "bad_utf8":
        data = data[:3] + b"\xff" + data[3:]
    return data


@SETTINGS
@given(payloads=st.lists(kline_payloads(), min_size=1, max_size=25))
def test_kline_reasons_follow_the_rules(spark, payloads):
    rows = [(f"m{i}", dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    got = {r["message_id"]: r["reject_reason"]
           for r in klines.classify_klines(spark.createDataFrame(rows, schemas.MESSAGE)).collect()}
    for i, p in enumerate(payloads):
        assert got[f"m{i}"] == kline_reason(p), p


def news_reasons(data: bytes):
    """Message reason, or the list of element reasons."""
    loaded = _load(data)
    if isinstance(loaded, str):
        return loaded
    _, doc = loaded
    if not isinstance(doc, list):
        return "not_array"
    out = []
    for e in doc:
        if not isinstance(e, dict):
            out.append("bad_record")
            continue
        tp = e.get("time_published")
        ok_time = isinstance(tp, str) and TIME.fullmatch(tp)
        if ok_time:
            try:
                dt.datetime.strptime(tp, "%Y%m%dT%H%M%S")
            except ValueError:
                ok_time = False
        score = e.get("sentiment_score")
        if not ok_time:
            out.append("bad_time")
        elif score is not None and _finite(score) is None:
            out.append("bad_score")
        else:
            out.append(None)
    return out


@st.composite
def news_payloads(draw):
    def element():
        e = {"symbol": draw(symbol_value), "url": draw(st.sampled_from(["u1", "u2", MISSING])),
             "time_published": draw(st.one_of(
                 st.sampled_from(["20240101T010203", "20240230T010203", "20240101T0102", "", "2024010lT010203"]),
                 st.none(), st.just(MISSING), st.integers(0, 5))),
             "sentiment_score": draw(st.one_of(number_text, st.none(), st.just(MISSING),
                                               st.floats(-1, 1, allow_nan=False)))}
        return {k: v for k, v in e.items() if v is not MISSING}
    shape = draw(st.sampled_from(["ok", "ok", "ok", "object", "mixed", "cut", "bad_utf8", "empty"]))
    if shape == "object":
        doc = element()
    elif shape == "empty":
        doc = []
    elif shape == "mixed":
        doc = [element(), 7, "text", element()]
    else:
        doc = [element() for _ in range(draw(st.integers(1, 4)))]
    data = json.dumps(doc).encode()
    if shape == "cut":
        data = data[:draw(st.integers(1, len(data) - 1))]
    if shape == "bad_utf8":
        data = b"\xc3\x28" + data
    return data


@SETTINGS
@given(payloads=st.lists(news_payloads(), min_size=1, max_size=15))
def test_news_reasons_follow_the_rules(spark, payloads):
    rows = [(f"m{i}", dt.datetime(2024, 1, 1), p) for i, p in enumerate(payloads)]
    msgs = spark.createDataFrame(rows, schemas.MESSAGE)
    got = {}
    for r in news.news_rejects(msgs).collect():
        got.setdefault(r["message_id"], {})[r["position"]] = r["reason"]
    n_rows = news.news_rows(msgs).count()
    expected_rows = 0
    for i, p in enumerate(payloads):
        want = news_reasons(p)
        if isinstance(want, str):
            assert got.get(f"m{i}") == {None: want}, p
        else:
            expected = {pos: reason for pos, reason in enumerate(want) if reason is not None}
            assert got.get(f"m{i}", {}) == expected, p
            expected_rows += sum(1 for reason in want if reason is None)
    assert n_rows == expected_rows


def quote_reason(body: str):
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return "bad_json"
    if not isinstance(doc, dict):
        return "bad_json"
    q = doc.get("Global Quote")
    if not isinstance(q, dict) or not q:
        return "no_quote"
    price = q.get("05. price")
    if _finite(price) is None or isinstance(price, bool):
        return "bad_price"
    vol = q.get("06. volume")
    if not (isinstance(vol, str) and re.fullmatch(r"[0-9]+", vol)) or int(vol) >= 2**63:
        return "bad_volume"
    day = q.get("07. latest trading day")
    try:
        if not (isinstance(day, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day)):
            return "bad_date"
        dt.datetime.strptime(day, "%Y-%m-%d")
    except ValueError:
        return "bad_date"
    return None


@st.composite
def quote_bodies(draw):
    q = {"01. symbol": "AAA",
         "05. price": draw(st.one_of(number_text, st.just(MISSING), st.just("None"))),
         "06. volume": draw(st.sampled_from(["12", "", "123.0", "007", "-5", MISSING, "99999999999999999999"])),
         "07. latest trading day": draw(st.sampled_from(["2024-01-02", "2024-02-30", "2024-1-2", "", MISSING]))}
    q = {k: v for k, v in q.items() if v is not MISSING}
    shape = draw(st.sampled_from(["ok", "ok", "ok", "empty", "scalar", "quota", "cut", "array"]))
    doc = {"Global Quote": q} if shape == "ok" else {
        "empty": {"Global Quote": {}}, "scalar": {"Global Quote": "x"},
        "quota": {"Information": "note"}, "cut": {"Global Quote": q}, "array": [q]}[shape]
    body = json.dumps(doc, indent=draw(st.sampled_from([None, 2])))
    if shape == "cut":
        body = body[:draw(st.integers(1, len(body) - 1))]
    return body


@SETTINGS
@given(bodies=st.lists(quote_bodies(), min_size=1, max_size=25))
def test_quote_reasons_follow_the_rules(spark, bodies):
    from marketlens.operators import quotes
    rows = [(i, "AAA", dt.datetime(2024, 1, 2), b) for i, b in enumerate(bodies)]
    got = {r["response_id"]: r["reject_reason"]
           for r in quotes.classify_quotes(spark.createDataFrame(rows, schemas.QUOTE_RESPONSE)).collect()}
    for i, b in enumerate(bodies):
        assert got[i] == quote_reason(b), b


def flatten_brute_force(body: str):
    try:
        doc = json.loads(body, parse_constant=_no_constants)
    except ValueError:
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("feed"), list):
        return []
    out = []
    for pos, a in enumerate(doc["feed"]):
        if isinstance(a, dict) and a.get("title") is not None and a.get("url") is not None:
            score = a.get("overall_sentiment_score")
            out.append((pos, a["title"], a.get("summary") or "" if a.get("summary") is not None else "",
                        0.0 if score is None else _finite(score)))
    return out


@st.composite
def feed_bodies(draw):
    def article():
        a = {"title": draw(st.sampled_from(["T1", "T2", None, MISSING])),
             "url": draw(st.sampled_from(["u1", None, MISSING])),
             "summary": draw(st.sampled_from(["s", "", None, MISSING])),
             "overall_sentiment_score": draw(st.one_of(st.floats(-1, 1, allow_nan=False), st.none(),
                                                       st.just(MISSING), st.just("0.25"), st.just("n/a")))}
        return {k: v for k, v in a.items() if v is not MISSING}
    shape = draw(st.sampled_from(["ok", "ok", "mixed", "no_feed", "feed_scalar", "cut"]))
    feed_items = [article() for _ in range(draw(st.integers(0, 4)))]
    if shape == "mixed":
        feed_items = feed_items + [5, "x", article()]
    doc = {"items": "1", "feed": feed_items} if shape in ("ok", "mixed", "cut") else (
        {"Information": "quota"} if shape == "no_feed" else {"feed": "none"})
    body = json.dumps(doc)
    if shape == "cut":
        body = body[:draw(st.integers(1, len(body) - 1))]
    return body


@SETTINGS
@given(bodies=st.lists(feed_bodies(), min_size=1, max_size=15))
def test_flatten_feed_follows_the_rules(spark, bodies):
    from marketlens.operators import feed
    rows = [(i, "AAA", "a", "b", dt.datetime(2024, 1, 2), 200, b) for i, b in enumerate(bodies)]
    resp = spark.createDataFrame(rows, schemas.FEED_RESPONSE)
    got = {}
    for r in feed.flatten_feed(resp).collect():
        got.setdefault(r["response_id"], []).append((r["position"], r["title"], r["summary"], r["sentiment_score"]))
    bad = {r["response_id"] for r in feed.feed_rejects(resp).collect() if r["reason"] == "bad_json"}
    for i, b in enumerate(bodies):
        want = flatten_brute_force(b)
        if want is None:
            assert i in bad and i not in got, b
        else:
            assert sorted(got.get(i, [])) == sorted(want), b


@pytest.mark.parametrize("tail", [" x", "{}", "]", "\n x", ",1"])
def test_text_after_the_json_value_is_rejected(spark, tail):
    """Payloads made up for the test: each is valid but for what follows it."""
    import datetime as dt

    from marketlens import schemas
    from marketlens.operators import feed, klines, news, quotes
    at = dt.datetime(2024, 1, 1)
    kline = '{"k":{"t":1704067200000,"s":"A","o":"1","c":"1","h":"1","l":"1","v":"1"}}'
    quote = '{"Global Quote":{"05. price":"1.5","06. volume":"10","07. latest trading day":"2024-01-02"}}'
    messages = spark.createDataFrame([("good", at, bytearray(kline.encode())), ("bad", at, bytearray((kline + tail).encode()))], schemas.MESSAGE)
    assert [tuple(r)[::2] for r in klines.kline_rejects(messages).collect()] == [("bad", "bad_json")]
    messages = spark.createDataFrame([("good", at, bytearray(b"[]")), ("bad", at, bytearray(("[]" + tail).encode()))], schemas.MESSAGE)
    assert [r.message_id for r in news.news_rejects(messages).collect()] == ["bad"]
    responses = spark.createDataFrame([(1, "A", at, quote), (2, "A", at, quote + tail)], schemas.QUOTE_RESPONSE)
    assert [r.response_id for r in quotes.parse_quotes(responses).collect()] == [1]
    bodies = spark.createDataFrame([(1, '{"feed":[]}'), (2, '{"feed":[]}' + tail)], "response_id long, body string")
    assert {r.response_id: r.usable for r in feed.parse_responses(bodies).collect()} == {1: True, 2: False}


def test_a_final_line_feed_is_not_part_of_a_value(spark):
    from marketlens.functions import parsing
    df = spark.createDataFrame([("1.5\n", "12\n", "2024-01-02\n", "20240102T030405\n")], "a string, b string, c string, d string")
    row = df.select(parsing.finite_decimal("a"), parsing.digits_long("b"), parsing.iso_date("c"), parsing.compact_seconds_time("d")).first()
    assert list(row) == [None] * 4
