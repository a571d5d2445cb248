"""Data-quality jobs: duplicates, reject counts and arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.klines import classify_klines, rejects_from, ticks_from
from ..operators.news import news_rejects as _news_rejects
from ..sources.tables import read_table
from .ingest import NEWS_REJECTS_SQL
from .klines import KLINE_REJECTS_SQL, KLINE_TICKS_SQL


def message_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Redelivery and republishing on both message topics."""
    return quality.message_duplicates(spark, kline=read_table(spark, base_dir, "kline_messages", cpu_bound=True),
                                      news=read_table(spark, base_dir, "news_messages", cpu_bound=True))


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected messages per topic and reason."""
    k = rejects_from(classify_klines(read_table(spark, base_dir, "kline_messages", cpu_bound=True)))
    n = _news_rejects(read_table(spark, base_dir, "news_messages", cpu_bound=True))
    rejects = (k.select(F.lit("kline").alias("topic"), "message_id", "reason")
               .unionByName(n.select(F.lit("news").alias("topic"), "message_id", "reason")))
    return quality.reject_summary(rejects)


def late_ticks(spark: SparkSession, base_dir: str, grace_seconds: int = 10) -> DataFrame:
    """Per symbol, ticks that arrive after their bar closed plus a grace period."""
    ticks = ticks_from(classify_klines(read_table(spark, base_dir, "kline_messages", cpu_bound=True)), "publish_time")
    return quality.late_ticks(ticks, grace_seconds)


MESSAGE_DUPLICATES_SQL = """
SELECT topic, count(*) AS n_rows, count(DISTINCT message_id) AS n_ids,
  count(*) - count(DISTINCT message_id) AS n_redelivered, count(DISTINCT data) AS n_payloads,
  (SELECT count(*) FROM (SELECT data FROM all_msgs a WHERE a.topic = t.topic GROUP BY data
                         HAVING count(DISTINCT message_id) >= 2)) AS n_shared_payloads
FROM (SELECT 'kline' AS topic, message_id, data FROM kline_messages
      UNION ALL SELECT 'news', message_id, data FROM news_messages) t
GROUP BY topic
""".replace("FROM all_msgs a", "FROM (SELECT 'kline' AS topic, message_id, data FROM kline_messages "
            "UNION ALL SELECT 'news', message_id, data FROM news_messages) a")

REJECT_SUMMARY_SQL = f"""
SELECT topic, reason, count(*) AS n_messages, count(DISTINCT message_id) AS n_distinct_ids
FROM (SELECT 'kline' AS topic, message_id, reason FROM ({KLINE_REJECTS_SQL})
      UNION ALL SELECT 'news' AS topic, message_id, reason FROM ({NEWS_REJECTS_SQL}))
GROUP BY topic, reason
"""

LATE_TICKS_SQL = KLINE_TICKS_SQL + """
, t AS (SELECT s AS symbol, publish_time, timezone('UTC', epoch_ms(td::BIGINT)) AS et FROM r WHERE reason IS NULL)
SELECT symbol, count(*) AS n_ticks,
  count(*) FILTER (WHERE publish_time > timezone('UTC', time_bucket(INTERVAL 5 MINUTE, et AT TIME ZONE 'UTC'))
                   + INTERVAL 5 MINUTE + INTERVAL 10 SECOND) AS n_late,
  max(epoch_us(publish_time) - epoch_us(et)) / 1e6 AS max_delay_s
FROM t GROUP BY symbol
"""
