"""Results do not depend on the session time zone: payload times and stored
times are UTC, so sessions in a 5:45-offset zone and in a zone with a
daylight-saving change inside the data's span give the same rows."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_as_sql, data_root
from marketlens.jobs import ingest, klines, scoring, views

ZONE_SENSITIVE = [
    (ingest, "flatten_feed"), (ingest, "news_rows"), (ingest, "feed_to_news_rows"), (ingest, "parse_quotes"),
    (ingest, "daily_quotes"), (klines, "kline_minute_rollup"), (views, "hourly_rollup"),
    (views, "article_cards"), (views, "daily_sentiment_by_symbol"), (views, "sentiment_vs_quote"),
    (views, "list_news_symbols"), (scoring, "enrich_sentiment"),
]


@pytest.fixture(params=["Asia/Kathmandu", "America/New_York"])
def far_zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("module,name", ZONE_SENSITIVE, ids=[n for _, n in ZONE_SENSITIVE])
def test_same_rows_in_another_session_zone(far_zone, module, name):
    base = os.path.join(data_root(), "sf0.001")
    df = getattr(module, name)(far_zone, base)
    assert_same_as_sql(df, base, getattr(module, name.upper() + "_SQL"))
