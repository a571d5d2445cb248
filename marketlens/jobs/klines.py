"""Jobs over the landed kline topic: ticks, rejects, bars and the end-to-end views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.bars import ohlcv_bars as _bars, vwap_bars
from ..operators.klines import classify_klines, parse_klines as _parse, rejects_from, ticks_from
from ..plans.prices import latest_price_change, minute_rollup
from ..plans.timeframe import as_of_column, cutoff
from ..session import run_folder
from ..sources.sinks import stored
from ..sources.tables import read_table

#: Stored bar times carry this wall-clock shift, in hours.
STORED_SHIFT_HOURS = 8


def parse_klines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ticks, one per valid kline message row.

    Messages are parsed once into ``out_dir`` (by default a new folder of the run), which
    also gets the ``rejects`` with their reasons.
    """
    out = out_dir or run_folder(spark, "parse-klines")
    parsed = stored(classify_klines(read_table(spark, base_dir, "kline_messages", cpu_bound=True)), f"{out}/parsed")
    rejects_from(parsed).write.parquet(f"{out}/rejects")
    return ticks_from(parsed)


def kline_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kline message rows that are not ticks, one reason each."""
    return rejects_from(classify_klines(read_table(spark, base_dir, "kline_messages", cpu_bound=True)))


def ohlcv_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute bars over the whole kline table, window times shifted 8 hours."""
    ticks = _parse(read_table(spark, base_dir, "kline_messages", cpu_bound=True))
    return _bars(ticks, "5 minutes", STORED_SHIFT_HOURS)


def kline_vwap_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume-weighted price of every five-minute window, beside its mean close."""
    ticks = ticks_from(classify_klines(read_table(spark, base_dir, "kline_messages", cpu_bound=True)), "quote_volume")
    return vwap_bars(ticks, "5 minutes", STORED_SHIFT_HOURS)


def _recent_bars(spark: SparkSession, base_dir: str, as_of, hours: int, arrival_margin_hours):
    msgs = read_table(spark, base_dir, "kline_messages", cpu_bound=True)
    ref = as_of_column(as_of, msgs, "publish_time")
    first_needed = cutoff(ref, hours + STORED_SHIFT_HOURS)
    if arrival_margin_hours is not None:
        # A kline is published after it opens; with that (less a clock-skew
        # margin) the Parquet scan can skip row groups of older messages.
        msgs = msgs.where(F.col("publish_time") >= cutoff(first_needed, arrival_margin_hours))
    ticks = ticks_from(classify_klines(msgs))
    # Only ticks whose (shifted) window can pass the look-back reach the shuffle.
    window_start = F.window("event_time", "5 minutes").start + F.make_dt_interval(
        F.lit(0), F.lit(STORED_SHIFT_HOURS))
    ticks = ticks.where(window_start >= cutoff(ref, hours))
    return _bars(ticks, "5 minutes", STORED_SHIFT_HOURS), ref


def kline_minute_rollup(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                        arrival_margin_hours: int | None = None) -> DataFrame:
    """Raw kline messages to bars to the per-minute rollup of the last ``hours``.

    ``as_of="latest"`` takes the arrival time of the newest message as the
    clock, which is what "now" meant when the messages were live. Setting
    ``arrival_margin_hours`` asserts that no message is published more than
    that many hours before its kline opens, and prunes older messages at the
    scan.
    """
    bars, ref = _recent_bars(spark, base_dir, as_of, hours, arrival_margin_hours)
    return minute_rollup(bars, ref, "minute", hours)


def kline_price_change(spark: SparkSession, base_dir: str, as_of="latest", hours: int = 24,
                       arrival_margin_hours: int | None = None) -> DataFrame:
    """Each symbol's latest rolled-up price from raw messages and its change."""
    bars, ref = _recent_bars(spark, base_dir, as_of, hours, arrival_margin_hours)
    return latest_price_change(minute_rollup(bars, ref, "minute", hours))


# DuckDB statements of the same results ------------------------------------

KLINE_TICKS_SQL = r"""
WITH m AS (
  SELECT message_id, publish_time, TRY(decode(data)) AS txt FROM kline_messages
), j AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                 THEN txt::JSON END AS doc FROM m
), k AS (
  SELECT *, CASE WHEN json_type(doc, '$.k') = 'OBJECT' THEN json_extract(doc, '$.k') END AS k FROM j
), f AS (
  SELECT *,
    json_extract_string(k, '$.t') AS t, CASE WHEN json_type(k, '$.s') = 'VARCHAR' THEN json_extract_string(k, '$.s') END AS s,
    json_extract_string(k, '$.o') AS o, json_extract_string(k, '$.c') AS c,
    json_extract_string(k, '$.h') AS h, json_extract_string(k, '$.l') AS l,
    json_extract_string(k, '$.v') AS v, json_extract_string(k, '$.q') AS q
  FROM k
), n AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(t AS DOUBLE) END AS td,
    CASE WHEN regexp_full_match(o, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(o AS DOUBLE) END AS od,
    CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c AS DOUBLE) END AS cd,
    CASE WHEN regexp_full_match(h, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(h AS DOUBLE) END AS hd,
    CASE WHEN regexp_full_match(l, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(l AS DOUBLE) END AS ld,
    CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS vd,
    CASE WHEN regexp_full_match(q, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(q AS DOUBLE))
         THEN TRY_CAST(q AS DOUBLE) END AS qd
  FROM f
), r AS (
  SELECT *, CASE
    WHEN txt IS NULL THEN 'bad_utf8'
    WHEN doc IS NULL THEN 'bad_json'
    WHEN k IS NULL THEN 'not_kline'
    WHEN t IS NULL OR s IS NULL OR o IS NULL OR c IS NULL OR h IS NULL OR l IS NULL OR v IS NULL OR s = '' THEN 'missing_field'
    WHEN td IS NULL OR NOT isfinite(td) OR td <> floor(td) OR abs(td) >= 9.2e15
      OR od IS NULL OR NOT isfinite(od) OR cd IS NULL OR NOT isfinite(cd)
      OR hd IS NULL OR NOT isfinite(hd) OR ld IS NULL OR NOT isfinite(ld)
      OR vd IS NULL OR NOT isfinite(vd) THEN 'bad_number'
  END AS reason FROM n
)
"""

PARSE_KLINES_SQL = KLINE_TICKS_SQL + r"""
SELECT message_id, s AS symbol, od AS open, cd AS close, hd AS high, ld AS low, vd AS volume,
       timezone('UTC', epoch_ms(td::BIGINT)) AS event_time
FROM r WHERE reason IS NULL
"""

KLINE_REJECTS_SQL = KLINE_TICKS_SQL + r"""
SELECT message_id, publish_time, reason FROM r WHERE reason IS NOT NULL
"""

_BARS_FROM_TICKS = r"""
, ticks AS (
  SELECT s AS symbol, od AS open, cd AS close, hd AS high, ld AS low, vd AS volume,
         epoch_ms(td::BIGINT) AS et, publish_time
  FROM r WHERE reason IS NULL
), bars AS (
  SELECT symbol,
    timezone('UTC', time_bucket(INTERVAL 5 MINUTE, et) + INTERVAL 8 HOUR) AS window_start,
    timezone('UTC', time_bucket(INTERVAL 5 MINUTE, et) + INTERVAL 8 HOUR + INTERVAL 5 MINUTE) AS window_end,
    arg_min(open, (et, open)) AS open_price,
    arg_max(close, (et, -close)) AS close_price,
    avg(close) AS avg_close, max(high) AS max_high, min(low) AS min_low, sum(volume) AS total_volume
  FROM ticks GROUP BY symbol, time_bucket(INTERVAL 5 MINUTE, et)
)
"""

OHLCV_BARS_SQL = KLINE_TICKS_SQL + _BARS_FROM_TICKS + "SELECT * FROM bars"

KLINE_VWAP_BARS_SQL = KLINE_TICKS_SQL + r"""
, w AS (SELECT *, time_bucket(INTERVAL 5 MINUTE, epoch_ms(td::BIGINT)) + INTERVAL 8 HOUR AS start FROM r WHERE reason IS NULL)
SELECT s AS symbol, timezone('UTC', start) AS window_start, timezone('UTC', start + INTERVAL 5 MINUTE) AS window_end,
  sum(qd) / nullif(sum(vd) FILTER (qd IS NOT NULL), 0) AS vwap, avg(cd) AS avg_close, sum(vd) AS total_volume, sum(qd) AS quote_volume
FROM w GROUP BY s, start
"""

_ROLLUP_OF_KLINE_BARS = r"""
, recent AS (
  SELECT * FROM bars
  WHERE window_start >= (SELECT max(publish_time) FROM kline_messages) - INTERVAL 24 HOUR
), rollup AS (
  SELECT symbol, date_trunc('minute', window_start) AS minute,
    avg(close_price) AS avg_price, sum(total_volume) AS total_volume,
    min(min_low) AS low_price, max(max_high) AS high_price,
    first(open_price ORDER BY window_start, open_price NULLS LAST) AS open_price,
    first(close_price ORDER BY window_start DESC, close_price NULLS LAST) AS close_price
  FROM recent GROUP BY symbol, date_trunc('minute', window_start)
)
"""

KLINE_MINUTE_ROLLUP_SQL = (KLINE_TICKS_SQL + _BARS_FROM_TICKS + _ROLLUP_OF_KLINE_BARS
                           + "SELECT * FROM rollup ORDER BY minute, symbol")

#: Latest and previous rollup row per symbol, as a statement over ``rollup``.
PRICE_CHANGE_OF_ROLLUP = r"""
, ranked AS (
  SELECT symbol, minute, avg_price,
    row_number() OVER (PARTITION BY symbol ORDER BY minute DESC) AS rn,
    lead(avg_price) OVER (PARTITION BY symbol ORDER BY minute DESC) AS prev_raw,
    lead(minute) OVER (PARTITION BY symbol ORDER BY minute DESC) AS prev_minute
  FROM rollup
), picked AS (
  SELECT symbol, minute, avg_price,
    CASE WHEN prev_minute IS NULL THEN avg_price ELSE prev_raw END AS prev
  FROM ranked WHERE rn = 1
)
SELECT symbol, minute, avg_price, avg_price - prev AS price_change,
  CASE WHEN avg_price - prev IS NULL THEN NULL WHEN prev = 0 THEN 0.0
       ELSE 100 * (avg_price - prev) / prev END AS price_change_pct
FROM picked
"""

KLINE_PRICE_CHANGE_SQL = KLINE_TICKS_SQL + _BARS_FROM_TICKS + _ROLLUP_OF_KLINE_BARS + PRICE_CHANGE_OF_ROLLUP
