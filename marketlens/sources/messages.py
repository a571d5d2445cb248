"""Broker messages: decoding bytes, and the text topic format.

Messages land as rows of ``message_id, publish_time, data``. Decoding never
fails a job: bytes that are not valid UTF-8 give a null text and ``valid`` false,
and byte order marks and white space are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def decode_messages(messages: DataFrame, topic: str) -> DataFrame:
    """``topic, message_id, publish_time, text, valid`` for each message row."""
    text = F.col("data").cast("string")
    valid = F.is_valid_utf8(text)
    return messages.select(
        F.lit(topic).alias("topic"), "message_id", "publish_time",
        F.when(valid, text).alias("text"), valid.alias("valid"))


def decode_topics(**topics: DataFrame) -> DataFrame:
    """Decode several topics into one frame (``decode_topics(kline=..., news=...)``)."""
    frames = [decode_messages(df, name) for name, df in topics.items()]
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def read_messages(spark, path: str, fmt: str = "text", streaming: bool = True,
                  options: dict[str, str] | None = None) -> DataFrame:
    """Read a message topic landed by a broker connector.

    ``fmt="text"`` reads one message per line into a ``value`` column; any
    other Spark source (``parquet``, ``kafka`` when its connector is on the
    class path) passes through with its ``options``.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def read_topic(spark, path: str, streaming: bool = True) -> DataFrame:
    """A text topic (see :func:`write_messages`) as landed messages: one per line.

    The message id is made of the file's name and the line's number, so equal lines have ids of
    their own, which are the same whenever they are read again. The publish time is the file's.
    Files are read whole; :func:`write_messages` keeps them small.
    """
    files = read_messages(spark, path, streaming=streaming, options={"wholetext": "true"})
    lines = files.select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_modification_time").alias("publish_time"),
                         F.posexplode(F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")).alias("line", "text"))
    return lines.select(F.concat_ws("/", "file", "line").alias("message_id"), "publish_time", F.col("text").cast("binary").alias("data"))


def write_messages(messages: DataFrame, path: str, column: str = "message", file_messages: int = 1000) -> None:
    """Append messages to a topic folder as text, one message per line.

    Messages are single-line JSON (``to_json`` escapes line breaks inside
    strings), so a line-oriented reader or broker connector gets one message
    per line back. No file holds more than ``file_messages``.
    """
    messages.select(F.col(column).alias("value")).write.mode("append").option("maxRecordsPerFile", file_messages).text(path)


def read_feed_files(spark, path: str, symbol: str | None = None) -> DataFrame:
    """Archived provider responses stored one JSON document per file.

    Returns the columns of the responses table that a file can supply:
    ``response_id`` (a hash of the file path), ``symbol`` (given by the
    caller, since the body does not name the requested ticker),
    ``fetched_at`` (the file's modification time) and ``body``. Files may be
    pretty-printed; each is read whole.
    """
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("response_id"),
        F.lit(symbol).cast("string").alias("symbol"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka source rows as landed messages: the message id is
    ``topic/partition/offset`` (unique per record), the publish time the
    broker timestamp and the data the record value. Works on batch and
    streaming frames alike."""
    message_id = F.concat_ws("/", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(message_id.alias("message_id"), F.col("timestamp").alias("publish_time"),
                          F.col("value").alias("data"))
