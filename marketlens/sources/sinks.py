"""Checked appends to the stored bars and news tables.

Spark's writers create missing targets and Parquet reads every column back
as nullable, so the table contract is enforced here: a target must already
exist with exactly the expected column names and types, and rows with a null
in a required column fail the write before anything is committed. Creating a
table is a separate, explicit call.

Batch jobs and streams append to the same folder, so any Parquet reader sees the rows of both.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import BARS, BARS_REQUIRED, NEWS, NEWS_REQUIRED, QUOTE, QUOTE_REQUIRED


class TableContractError(RuntimeError):
    """The target table is missing or its schema differs from the contract."""


def _plain(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table with ``schema`` at ``path``."""
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows of a stored table with its declared columns, whoever wrote them."""
    return spark.read.schema(T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])).parquet(path)


def append_once(df: DataFrame, path: str, key: str, partition_by: str | None = None) -> bool:
    """Append ``df`` to the Parquet table at ``path``, once for each ``key``. Returns whether ``df`` was computed.

    A job that is repeated after a failure calls this again with the same key: nothing is
    added if its rows are there, and an append that was cut short is completed. Rows are
    first written to a folder within the table that readers skip. When that folder is whole
    it gets its final name, and its files then move into the table one by one, so a reader
    sees each row at most once at any time. Appends by several jobs don't disturb each other.
    """
    spark, root = df.sparkSession, path.rstrip("/")
    fs, hadoop = file_system(spark, root)
    whole = hadoop.Path(f"{root}/_appends/{key}")
    new = not fs.exists(whole)
    if new:
        attempt = f"{root}/_attempts/{key}-{uuid.uuid4().hex}"
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(attempt)
        fs.mkdirs(whole.getParent())
        if not fs.rename(hadoop.Path(attempt), whole):
            raise OSError(f"cannot name the append {key} to {path}")
    _move_into_table(spark, root, key)
    return new


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and Hadoop's package of file classes."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    return hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration()), hadoop


def _move_into_table(spark: SparkSession, root: str, key: str) -> None:
    """Move the files of a whole append to where readers look for them, below the same partition folders."""
    fs, hadoop = file_system(spark, root)
    whole = hadoop.Path(f"{root}/_appends/{key}")
    prefix = len(fs.makeQualified(whole).toUri().getPath()) + 1
    files = fs.listFiles(whole, True)
    while files.hasNext():
        file = files.next().getPath()
        folder, _, name = file.toUri().getPath()[prefix:].rpartition("/")
        if name.startswith(("_", ".")):
            continue
        target = hadoop.Path(f"{root}/{folder}/{key}-{name}" if folder else f"{root}/{key}-{name}")
        fs.mkdirs(target.getParent())
        if not fs.rename(file, target):
            raise OSError(f"cannot move {file} into {root}")


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Have ``write`` fill the folder ``path``, unless an earlier run has filled it.

    It writes to another folder that is renamed when whole, so one that was cut short doesn't count.
    """
    fs, hadoop = file_system(spark, path)
    if not fs.exists(hadoop.Path(path)):
        attempt = f"{path}-{uuid.uuid4().hex}"
        write(attempt)
        if not fs.rename(hadoop.Path(attempt), hadoop.Path(path)):
            raise OSError(f"cannot name {path}")


def appended_keys(spark: SparkSession, path: str) -> list[str]:
    """The keys of all appends to the table at ``path``. Those that were cut short are completed first."""
    root = path.rstrip("/")
    fs, hadoop = file_system(spark, root)
    folder = hadoop.Path(f"{root}/_appends")
    keys = [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    for key in keys:
        _move_into_table(spark, root, key)
    return keys


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that several outputs share one computation."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def check_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Raise :class:`TableContractError` unless ``path`` holds a table with
    exactly ``schema``'s column names and types."""
    try:
        found = spark.read.parquet(path).schema
    except Exception as exc:
        raise TableContractError(f"target table {path} does not exist or cannot be read") from exc
    if _plain(found) != _plain(schema):
        raise TableContractError(f"target table {path} has columns {_plain(found)}, expected {_plain(schema)}")


def enforce_required(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Fail the running job on a null in any ``required`` column."""
    cols = []
    for name in df.columns:
        c = F.col(name)
        if name in required:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"null in required column {name}"))).otherwise(c)
        cols.append(c.alias(name))
    return df.select(*cols)


def append_checked(df: DataFrame, path: str, schema: T.StructType, required: tuple[str, ...] = (),
                   key: str | None = None) -> None:
    """Append ``df`` to an existing table after the contract checks.

    A failed check writes nothing. With ``key``, a repeated call adds nothing (see
    :func:`append_once`); without one, every call appends.
    """
    check_table(df.sparkSession, path, schema)
    append_once(enforce_required(df.select(*schema.fieldNames()), required), path, key or uuid.uuid4().hex)


def append_bars(bars: DataFrame, path: str, key: str | None = None) -> None:
    """Append bars to the existing nine-column bars table."""
    append_checked(bars, path, BARS, BARS_REQUIRED, key)


def append_news(rows: DataFrame, path: str, key: str | None = None) -> None:
    """Append rows to the existing eleven-column news table."""
    append_checked(rows, path, NEWS, NEWS_REQUIRED, key)


def append_quotes(quotes: DataFrame, path: str, key: str | None = None) -> None:
    """Append typed quotes to the existing quotes table."""
    append_checked(quotes, path, QUOTE, QUOTE_REQUIRED, key)
