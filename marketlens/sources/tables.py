"""Reading the landed and stored tables with explicit schemas."""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.time import utc_date
from .sinks import file_system

#: The partition column of tables laid out by day.
DAY = "day"

#: The schema each named table is read with. No schema is inferred.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "kline_messages": schemas.MESSAGE,
    "news_messages": schemas.MESSAGE,
    "feed_responses": schemas.FEED_RESPONSE,
    "quote_responses": schemas.QUOTE_RESPONSE,
    "price_bars": T.StructType([T.StructField(f.name, f.dataType) for f in schemas.BARS.fields]),
    "stock_bars": T.StructType([T.StructField(f.name, f.dataType) for f in schemas.BARS.fields]),
    "news_articles": T.StructType([T.StructField(f.name, f.dataType) for f in schemas.NEWS.fields]),
    "news_fetches": schemas.NEWS_FETCH,
    "sentiment_lexicon": schemas.LEXICON,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, cpu_bound: bool = False, since: Column | None = None) -> DataFrame:
    """Read one table as Parquet with its declared schema.

    Of a table that is laid out by day (:func:`write_by_day`), only the days from ``since`` on
    are read if it is given. Other tables are read whole.

    ``cpu_bound`` marks scans that feed per-row parsing or scoring. Where a table's
    files give too few input partitions for that, set ``marketlens.input.partitions``
    on the session: these scans are then spread over so many partitions. It is unset
    by default, and scans keep the partitions of their files.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if schema is not None and DAY in df.columns:
        df = (df if since is None else df.where(F.col(DAY) >= since)).select(*schema.names)
    partitions = spark.conf.get("marketlens.input.partitions", None) if cpu_bound else None
    return df.repartition(int(partitions)) if partitions else df


def write_by_day(rows: DataFrame, path: str, column: str) -> None:
    """Write a table with a folder for each UTC date of ``column``; rows without one have a folder too.

    Rows are dealt out by time, so a day with many rows is written by several tasks.
    """
    in_time = rows.withColumn(DAY, utc_date(F.col(column))).repartitionByRange(DAY, column).sortWithinPartitions(DAY, column)
    in_time.write.partitionBy(DAY).parquet(path)


def newest_day(spark: SparkSession, base_dir: str, name: str) -> Column | None:
    """The last date that a table laid out by day has a folder for; None for other tables. No file is opened."""
    fs, hadoop = file_system(spark, table_path(base_dir, name))
    folders = [s.getPath().getName() for s in fs.listStatus(hadoop.Path(table_path(base_dir, name)))]
    days = [f.removeprefix(f"{DAY}=") for f in folders if re.fullmatch(DAY + r"=\d+-\d\d-\d\d", f)]
    return F.lit(max(days)).cast("date") if days else None


def read_stream_table(spark: SparkSession, path: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files of table ``name`` as a stream."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)
