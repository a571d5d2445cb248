"""Allow and block rules for URLs, without joining pages with the rules.

All keys that the corpus's URLs can match are known beforehand, so a cascade of Bloom filters
decides exactly which of them are listed. The first filter holds the listed keys. The second
holds the other keys of the corpus that the first lets through by mistake, the third the listed
keys that the second lets through, and so on until no mistake is left. A key is listed if the
first filter that lacks it is the second, the fourth and so on.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.sinks import stored
from .text import ascii_lower, filled

#: Words whose presence in a host name, between dots and hyphens, puts the host on the block list.
BLOCKED_WORDS = ("ads", "adult", "bets", "betting", "bingo", "casino", "dating", "escort", "gambling", "jackpot", "lottery", "pharmacy",
                 "pills", "poker", "porn", "sex", "slots", "spam", "viagra", "xxx")


class Level(NamedTuple):
    """One Bloom filter: its bits in 64-bit words, and how many of them each key sets."""

    words: np.ndarray
    hashes: int


def _mix(values: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit numbers that differ from seed to seed (the finalizer of splitmix64)."""
    x = values.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def positions(a: np.ndarray, b: np.ndarray, level: int, hashes: int, bits: int) -> Iterator[np.ndarray]:
    """The bits that keys with the hashes a and b set in a level."""
    at, step = _mix(a, level), _mix(b, level)
    for _ in range(hashes):
        yield at % np.uint64(bits)
        at = at + step


def holds(level: Level, number: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether a level has all bits of each key."""
    held = np.ones(len(a), bool)
    for at in positions(a, b, number, level.hashes, 64 * len(level.words)):
        held &= (level.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
    return held


def first_missing(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each key, the first level that lacks it, or the number of levels."""
    missing, left = np.full(len(a), len(levels)), np.arange(len(a))
    for number, level in enumerate(levels):
        held = holds(level, number, a[left], b[left])
        missing[left[~held]] = number
        left = left[held]
    return missing


def _filter(keys: DataFrame, number: int, count: int, false_rate: float) -> Level:
    """A Bloom filter of ``count`` keys. Each partition sets its own bits; the driver gets the filter alone."""
    hashes = max(1, round(-math.log2(false_rate)))
    size = max(1, math.ceil(count * hashes / math.log(2) / 64))

    def own_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(size, np.uint64)
        for batch in batches:
            for at in positions(np.asarray(batch.column(0)), np.asarray(batch.column(1)), number, hashes, 64 * size):
                np.bitwise_or.at(words, at >> np.uint64(6), np.uint64(1) << (at & np.uint64(63)))
        used = np.flatnonzero(words)
        yield pa.record_batch([pa.array(used), pa.array(words[used].view(np.int64))], ["word", "bits"])

    found = keys.mapInArrow(own_bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(size, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Level(words, hashes)


def _let_through(level: Broadcast, number: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keeps the keys that a level holds, rightly or not."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(holds(level.value, number, np.asarray(batch.column(0)), np.asarray(batch.column(1)))))
    return keep


def build_cascade(listed: DataFrame, others: DataFrame, folder: str) -> list[Level]:
    """The cascade that tells the keys ``listed`` from all ``others``, two disjoint tables of hashes a and b.

    The first level lets about as many others through as keys are listed, each further one half
    of what reaches it. The cascade so grows with the listed keys, and hardly with the others.
    """
    levels: list[Level] = []
    count, n_others = listed.count(), others.count()
    while count:
        rate = min(0.5, count / max(n_others, 1)) if not levels else 0.5
        levels.append(_filter(listed, len(levels), count, rate))
        newest = others.sparkSession.sparkContext.broadcast(levels[-1])
        mistakes = stored(others.mapInArrow(_let_through(newest, len(levels) - 1), "a long, b long"), f"{folder}/{len(levels)}")
        listed, others, count = mistakes, listed, mistakes.count()
    return levels


def _test(levels: Broadcast, passes: int, number: int):
    """A function of earlier answers and of both hashes of the keys: adds the answers for the keys of one pass."""
    @F.arrow_udf("array<boolean>")
    def is_listed(before: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
        first, second = (np.asarray(x.flatten()) for x in (a, b))
        found = (first_missing(levels.value, first, second) % 2 == 1) & (first % passes == number)
        found |= before.flatten().to_numpy(zero_copy_only=False)
        offsets = np.asarray(before.offsets)
        return pa.ListArray.from_arrays(pa.array(offsets - offsets[0]), pa.array(found))
    return is_listed


def mark_listed(rows: DataFrame, keys: str, listed: DataFrame, result: str, keys_at_once: int = 50_000_000) -> DataFrame:
    """``rows`` with the array column ``result``: which of the texts in the array column ``keys`` are in ``listed`` (column key).

    The cascade covers every key of ``rows``, so the answer is exact. Executors hold the cascade
    of ``keys_at_once`` listed keys at most, about ten bits each; a longer list takes several
    passes over the rows, each for the keys of one hash range.
    """
    folder = run_folder(rows.sparkSession, "url-cascade")

    def hashes(key: Column) -> list[Column]:
        return [F.xxhash64(key).alias("a"), F.xxhash64(F.lit("second"), key).alias("b")]

    universe = stored(rows.select(F.explode(keys).alias("key")).select(*hashes(F.col("key"))).distinct(), f"{folder}/universe")
    wanted = listed.where(F.col("key").isNotNull()).select(*hashes(F.col("key"))).distinct()
    known = stored(universe.join(wanted, ["a", "b"], "left_semi"), f"{folder}/listed")
    others = universe.join(known, ["a", "b"], "left_anti")
    passes = max(1, -(-known.count() // keys_at_once))
    rows = rows.withColumn(result, F.transform(keys, lambda _: F.lit(False)))
    for number in range(passes):
        def own(df: DataFrame, number: int = number) -> DataFrame:
            return df.where(F.pmod("a", F.lit(passes)) == number) if passes > 1 else df

        levels = build_cascade(own(known), stored(own(others), f"{folder}/others-{number}"), f"{folder}/levels-{number}")
        is_listed = _test(rows.sparkSession.sparkContext.broadcast(levels), passes, number)
        a, b = F.transform(keys, lambda k: hashes(k)[0]), F.transform(keys, lambda k: hashes(k)[1])
        rows = rows.withColumn(result, is_listed(F.col(result), a, b))
        if passes > 1:
            rows = stored(rows, f"{folder}/pass-{number}")
    return rows


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.regexp_extract(filled(url), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return ascii_lower(host), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def hosts_with_words(pages: DataFrame, words: tuple[str, ...] = BLOCKED_WORDS, url_col: str = "url") -> DataFrame:
    """The hosts of ``pages`` whose name has one of ``words`` between dots and hyphens: column host."""
    hosts = pages.select(split_url(F.col(url_col))[0].alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))


def filter_urls(pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule: page_id, host, path, rule and verdict.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all hosts
    below it, for paths that start with its own. The longest rule wins, and of equally long ones
    the one with the longer host, then block. URLs that no rule fits are blocked if their host is
    among ``blocked_hosts`` (column host), else allowed; their rule is null. A null URL or one
    without ``://`` has an empty host and path. Repeated rows are judged as often as they occur.

    The driver gets the rules' shapes, their numbers of host labels and path characters.
    """
    # A rule's text is its host and its path, so a URL has one candidate for each shape of rules.
    labels, length = F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("length")
    shapes = [(r["labels"], r["length"]) for r in rules.select(labels, length).distinct().orderBy("labels", "length").collect()]
    host, path = split_url(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    own_host = {n: F.substring_index("host", ".", -n) for n, _ in shapes}
    texts = [F.concat(own_host[n], F.substring("path", 1, m)) for n, m in shapes]
    verdicts = ("allow", "block")
    keys = [F.concat(F.lit(f"{verdict} "), text) for text in texts for verdict in verdicts]
    rows = rows.withColumn("keys", F.array(*keys, F.concat(F.lit("host "), F.col("host"))))
    listed = (rules.select(F.concat("verdict", F.lit(" "), "host", "path").alias("key"))
              .union(blocked_hosts.select(F.concat(F.lit("host "), "host"))))
    rows = mark_listed(rows, "keys", listed, "listed")
    fitting = [F.when(F.get("listed", F.lit(i * len(verdicts) + j)),
                      F.struct(F.char_length(text).alias("length"), F.char_length(own_host[n]).alias("host"),
                               F.lit(verdict).alias("verdict"), text.alias("rule")))
               for i, (text, (n, _)) in enumerate(zip(texts, shapes)) for j, verdict in enumerate(verdicts)]
    best = F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<verdict: string, rule: string>")
    rest = F.when(F.element_at("listed", -1), "block").otherwise("allow")
    return (rows.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", rest).alias("verdict")))
