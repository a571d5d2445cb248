"""Data-quality measurements over the landed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def message_duplicates(spark: SparkSession, **topics: DataFrame) -> DataFrame:
    """Per topic: rows, distinct ids, redeliveries, distinct payloads and
    payloads republished under two or more ids.

    Payloads are compared by their SHA-256 digest, so the shuffles move 32
    bytes per message instead of the message itself.
    """
    out = None
    for name, msgs in topics.items():
        per_id = msgs.groupBy("message_id").agg(F.count(F.lit(1)).alias("c"))
        ids = per_id.agg(F.count(F.lit(1)).alias("n_ids"), F.sum("c").alias("n_rows"))
        per_payload = (msgs.select(F.sha2("data", 256).alias("d"), "message_id").distinct()
                       .groupBy("d").agg(F.count(F.lit(1)).alias("ids")))
        payloads = per_payload.agg(F.count(F.lit(1)).alias("n_payloads"),
                                   F.count_if(F.col("ids") >= 2).alias("n_shared_payloads"))
        row = spark.range(1).select(
            F.lit(name).alias("topic"),
            F.coalesce(ids.select("n_rows").scalar(), F.lit(0)).cast("long").alias("n_rows"),
            ids.select("n_ids").scalar().cast("long").alias("n_ids"),
            payloads.select("n_payloads").scalar().cast("long").alias("n_payloads"),
            payloads.select("n_shared_payloads").scalar().cast("long").alias("n_shared_payloads"))
        row = row.select("topic", "n_rows", "n_ids", (F.col("n_rows") - F.col("n_ids")).alias("n_redelivered"),
                         "n_payloads", "n_shared_payloads")
        out = row if out is None else out.unionByName(row)
    return out


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Count rejects (``topic, message_id, reason``) per topic and reason."""
    return rejects.groupBy("topic", "reason").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_distinct("message_id").alias("n_distinct_ids"))


def late_ticks(ticks: DataFrame, grace_seconds: int = 10, duration: str = "5 minutes") -> DataFrame:
    """Per symbol: ticks, ticks published after their window's end plus
    ``grace_seconds``, and the largest publish delay in seconds."""
    window_end = F.window("event_time", duration).end
    late = F.col("publish_time") > window_end + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(int(grace_seconds)))
    delay = (F.unix_micros("publish_time") - F.unix_micros("event_time")) / 1e6
    return ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_ticks"), F.count_if(late).alias("n_late"),
        F.max(delay).cast("double").alias("max_delay_s"))
