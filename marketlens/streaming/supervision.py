"""Running several ingest branches together, each restarted alone when it fails."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import BATCH_LOG


def supervise(branches: dict[str, Callable[[], list[StreamingQuery]]], restarts: int = 5, pause: float = 1.0) -> dict[str, int]:
    """Start all branches and wait until they have ended: how often each was restarted.

    A branch is a function that starts its queries from their checkpoints. When one of them
    fails, the branch's other queries are stopped and all of it starts again; other branches run
    on. After ``restarts`` restarts of a branch, its next failure is raised, and all queries stop.
    """
    running, counts = {name: start() for name, start in branches.items()}, dict.fromkeys(branches, 0)
    try:
        while any(query.isActive for queries in running.values() for query in queries) or _failed(running):
            for name in _failed(running):
                failure = next(query.exception() for query in running[name] if query.exception())
                _stop(running[name])
                if counts[name] == restarts:
                    raise failure
                counts[name] += 1
                logging.getLogger("marketlens.supervision").warning("restart %d of %s after: %s", counts[name], name, failure)
                running[name] = branches[name]()
            time.sleep(pause)
    finally:
        for queries in running.values():
            _stop(queries)
    return counts


def _failed(running: dict[str, list[StreamingQuery]]) -> list[str]:
    return [name for name, queries in running.items() if any(query.exception() for query in queries)]


def _stop(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def read_batch_log(spark: SparkSession, log_path: str) -> DataFrame:
    """What every micro-batch read and rejected, with ``lag``: the age of its newest message when it was stored."""
    log = spark.read.schema(BATCH_LOG).parquet(log_path)
    return log.withColumn("lag", F.col("stored_at") - F.col("newest_message"))
