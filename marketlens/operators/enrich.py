"""Model enrichment of news rows.

The scorer runs in Python on Arrow batches (an iterator pandas UDF that sees
only the text column); each Arrow batch is cut into calls of at most
``batch_size`` texts. A call that raises, or answers with a different number
of rows than it was sent, is logged and its rows keep null model columns, so
no row is lost and the job keeps running. With a time limit, the same goes for
calls that don't answer within it. The label and softmax confidence
are then computed from the logits by built-in expressions.
"""

from __future__ import annotations

import itertools
import logging
import queue
import sys
import threading
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.sentiment import label_from_logits
from ..schemas import NEWS_COLUMNS
from . import scorers

# Ship this module's and the scorers' code with each UDF, so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(scorers)


def _scorer_for(make_scorer: Callable) -> Callable:
    """Build the scorer once per Python worker when the factory names a
    ``cache_key``; otherwise once per task."""
    key = getattr(make_scorer, "cache_key", None)
    if key is None:
        return make_scorer()
    cache = sys.__dict__.setdefault("_marketlens_scorers", {})
    if key not in cache:
        cache[key] = make_scorer()
    return cache[key]


def _rows_of(score: Callable, texts: list[str]) -> list[list[float]] | None:
    """The reply to one scoring call; None if it fails. The whole reply is converted before any of it counts."""
    try:
        rows = score(texts)
        if len(rows) != len(texts):
            raise ValueError(f"{len(rows)} results for {len(texts)} texts")
        return [[float(x) for x in row] for row in rows]
    except Exception as exc:
        logging.getLogger("marketlens.enrich").warning("scoring call of %d texts failed: %s", len(texts), exc)
        return None


def calls_within(score: Callable, calls: list[list[str]], limit: float, at_once: int) -> list[list[list[float]] | None]:
    """The replies to scoring calls, ``at_once`` of them running; None for those without one after ``limit`` seconds.

    A call's time starts when it is made. One that is given up keeps its thread until it
    returns or its Python process ends, but no longer counts as running.
    """
    replies: list = [None] * len(calls)
    answered: queue.SimpleQueue = queue.SimpleQueue()
    running: dict[int, float] = {}
    waiting = iter(range(len(calls)))

    def make(call: int) -> None:
        answered.put((call, _rows_of(score, calls[call])))

    while True:
        for call in itertools.islice(waiting, at_once - len(running)):
            running[call] = time.monotonic() + limit
            threading.Thread(target=make, args=(call,), daemon=True).start()
        if not running:
            return replies
        try:
            call, rows = answered.get(timeout=max(0.0, min(running.values()) - time.monotonic()))
            if running.pop(call, None):
                replies[call] = rows
        except queue.Empty:
            now = time.monotonic()
            for call in [c for c, end in running.items() if end <= now]:
                del running[call]
                logging.getLogger("marketlens.enrich").warning(
                    "scoring call of %d texts given up after %s seconds", len(calls[call]), limit)


def logits_udf(make_scorer: Callable, batch_size: int = 10, limit: float | None = None, at_once: int = 8):
    """A pandas UDF mapping texts to three logits (null for failed calls).

    With ``limit``, a call is given up after so many seconds, and each task makes up to
    ``at_once`` calls at the same time, so the scorer must allow that.
    """
    size = max(1, int(batch_size))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = _scorer_for(make_scorer)
        for texts in batches:
            values = texts.fillna("").astype(str).tolist()
            calls = [values[start:start + size] for start in range(0, len(values), size)]
            replies = calls_within(score, calls, limit, at_once) if limit else [_rows_of(score, c) for c in calls]
            out = [row for call, reply in zip(calls, replies) for row in reply or [None] * len(call)]
            yield pd.Series(out, dtype=object)
    return logits


def score_calls(df: DataFrame, keys: list[str], make_scorer: Callable, text: Column) -> DataFrame:
    """Add ``logits``, with one scoring call for all rows that agree in ``keys`` (null if it fails)."""
    built: list[Callable] = []

    def call(rows: pd.DataFrame) -> pd.DataFrame:
        if not built:
            built.append(_scorer_for(make_scorer))
        replies = _rows_of(built[0], rows.pop("_text").fillna("").tolist())
        rows["logits"] = replies or [None] * len(rows)
        return rows

    schema = T.StructType([*df.schema.fields, T.StructField("logits", T.ArrayType(T.DoubleType()))])
    return df.withColumn("_text", text).groupBy(*keys).applyInPandas(call, schema)


def classify_text(df: DataFrame, make_scorer: Callable, text_col: str = "description",
                  batch_size: int = 10, limit: float | None = None) -> DataFrame:
    """Add ``logits``, ``label`` and ``score`` for ``text_col``."""
    scored = df.withColumn("logits", logits_udf(make_scorer, batch_size, limit)(F.col(text_col)))
    label, score = label_from_logits("logits")
    return scored.withColumn("label", label).withColumn("score", score)


def enrich_sentiment(news: DataFrame, make_scorer: Callable, text_col: str = "description",
                     batch_size: int = 10, limit: float | None = None) -> DataFrame:
    """Fill ``finbert_sentiment`` and ``finbert_score`` of news rows from
    ``text_col`` (the description, not the title). Calls that take over ``limit`` seconds
    are given up; without a limit, a call that never answers holds up the job."""
    scored = classify_text(news, make_scorer, text_col, batch_size, limit)
    return (scored.withColumn("finbert_sentiment", F.col("label"))
            .withColumn("finbert_score", F.col("score"))
            .select(*NEWS_COLUMNS))


def rescore_failed(news: DataFrame, make_scorer: Callable, text_col: str = "description", batch_size: int = 10) -> DataFrame:
    """Score the rows that lack a model label or score; every other row stays as it is.

    Rows whose call fails again keep what they had. Only the rows to score reach Python.
    """
    failed = F.col("finbert_sentiment").isNull() | F.col("finbert_score").isNull()
    scored = classify_text(news.where(failed), make_scorer, text_col, batch_size)
    done = F.col("label").isNotNull()
    scored = (scored.withColumn("finbert_sentiment", F.when(done, F.col("label")).otherwise(F.col("finbert_sentiment")))
              .withColumn("finbert_score", F.when(done, F.col("score")).otherwise(F.col("finbert_score"))))
    return news.where(~failed).unionByName(scored.select(*news.columns))
