"""Properties: results do not depend on row order or partitioning, bars keep
tick volume, and enrichment keeps every row for any batch size."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlens.functions.sentiment import label_from_logits, letter_count_logits
from marketlens.operators import enrich, scorers
from marketlens.operators.bars import ohlcv_bars

TICK = "symbol string, open double, close double, high double, low double, volume double, event_time timestamp"

quarters = st.integers(min_value=0, max_value=400).map(lambda x: x / 4)
ticks = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), quarters, quarters, quarters, quarters, quarters,
                           st.integers(min_value=0, max_value=1800)), min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ticks, parts=st.integers(min_value=1, max_value=5), seed=st.integers(0, 10**6))
def test_bars_ignore_order_and_partitioning(spark, rows, parts, seed):
    data = [(s, o, c, h, lo, v, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=t)) for s, o, c, h, lo, v, t in rows]
    df = spark.createDataFrame(data, TICK)
    a = sorted(ohlcv_bars(df).collect())
    shuffled = df.repartition(parts).orderBy(F.rand(seed))
    b = sorted(ohlcv_bars(shuffled).collect())
    assert a == b
    vol_in = sum(r[5] for r in data)
    vol_out = sum(r["total_volume"] for r in a)
    assert vol_in == vol_out


texts = st.lists(st.one_of(st.none(), st.text(alphabet="aeoAEO xyz!", max_size=30)), min_size=1, max_size=30)


@SETTINGS
@given(values=texts, batch=st.integers(min_value=1, max_value=12))
def test_enrichment_keeps_rows_and_matches_jvm_logits(spark, values, batch):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "id string, description string")
    scored = enrich.classify_text(df, scorers.letter_count_scorer, "description", batch)
    label, score = label_from_logits(letter_count_logits("description"))
    expected = df.select("id", label.alias("l"), score.alias("s"))
    got = {r["id"]: (r["label"], r["score"]) for r in scored.collect()}
    assert len(got) == len(values)
    for r in expected.collect():
        assert got[r["id"]][0] == r["l"]
        assert abs(got[r["id"]][1] - r["s"]) < 1e-12
