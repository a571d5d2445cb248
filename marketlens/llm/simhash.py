"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found without comparing all pairs: the
64 bits are cut into 16 segments and each segment is replaced by its number of set
bits. One differing bit moves one of these counts by one, so the Manhattan distance
of two such points never exceeds the number of differing bits. Points at most two
apart share a grid cell when each is entered in its own and the adjoining cells; an
equi-join on cells finds them, and the fingerprints themselves then decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .components import connected_components
from .text import LOWER_BYTES, filled, keep_decided

SEED = 42
SEGMENTS, WIDTH = 16, 4
#: Hashes whose bits are counted at a time.
BLOCK = 1 << 15


def fingerprint(text: str, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    Words are runs between ASCII white space, A-Z in lower case. Fewer words than a
    shingle holds make one shingle; no words give 0. A bit is set if more than half
    of the shingles' XXH64 hashes have it set.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER_BYTES).split()
    if not words:
        return 0
    line, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    one = xxhash.xxh64_intdigest
    hashes = [one(line[i:j - 1], SEED) for i, j in zip(starts, ends[size - 1:].tolist())]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        block = np.array(hashes[at:at + BLOCK], ">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """(doc_id, digest, bits): the SHA-256 digest of every text, and its fingerprint as a signed 64-bit number."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), filled(text_col).alias("text"),
                       F.sha2(filled(text_col), 256).alias("digest"))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column("doc_id"), batch.column("digest"), pa.array(bits.view(np.int64))], ["doc_id", "digest", "bits"])

    return rows.mapInArrow(of, "doc_id long, digest string, bits long")


def segment_counts(bits: Column) -> Column:
    """The set bits of each 4-bit segment, each count in its segment's place."""
    ones = F.lit(0x1111111111111111)
    first, *others = (F.shiftrightunsigned(bits, i).bitwiseAND(ones) for i in range(WIDTH))
    return sum(others, first)


def _cells(point: Column) -> Column:
    """A point's own grid cell and those one step away along one axis."""
    cells = [point]
    for i in range(SEGMENTS):
        step = 1 << (WIDTH * i)
        count = F.shiftrightunsigned(point, WIDTH * i).bitwiseAND(F.lit(15))
        cells += [F.when(count < WIDTH, point + F.lit(step)), F.when(count > 0, point - F.lit(step))]
    return F.array_compact(F.array(*cells))


def links(nodes: DataFrame, max_bits: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints ``bits`` that differ in at most ``max_bits`` bits (0 to 2)."""
    if not 0 <= max_bits <= 2:
        raise ValueError("cells of neighbouring counts cover distances up to 2 bits")
    entered = nodes.select("bits", F.explode(_cells(segment_counts(F.col("bits")))).alias("cell"))
    a, b = entered.withColumnRenamed("bits", "a"), entered.withColumnRenamed("bits", "b")
    return (a.join(b, "cell").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 2, runs: int = 256) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and a
    component is what links connect; its id is its smallest doc_id. Null texts are
    empty, and texts without words share the fingerprint 0. An empty table gives an
    empty result. Equal fingerprints are joined as one node, and the answer returns to
    the documents by (fingerprint, run), so no group of copies meets in one task.
    """
    return _components(docs, id_col, text_col, shingle, max_bits, runs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.col("first.doc_id").alias("component_id"))


def _components(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int, runs: int = 256) -> DataFrame:
    """(doc_id, digest, bits, first): ``first`` has the doc_id and digest of the component's first row, null ids last."""
    checkpoint_root(docs.sparkSession)
    rows = (fingerprints(docs, id_col, text_col, shingle)
            .withColumn("run", F.pmod(F.hash("doc_id"), F.lit(runs))).checkpoint())
    entries = rows.groupBy("bits", "run").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")).alias("first"))
    nodes = entries.groupBy("bits").agg(F.min("first").alias("first")).checkpoint()
    joined = connected_components(links(nodes, max_bits)).withColumnRenamed("node", "bits")
    roots = joined.join(nodes, "bits").groupBy("root").agg(F.min("first").alias("of_all"))
    named = (nodes.join(joined.join(roots, "root"), "bits", "left")
             .select("bits", F.coalesce("of_all", "first").alias("first")))
    back = entries.select("bits", "run").join(named, "bits")
    return rows.join(back, ["bits", "run"]).select("doc_id", "digest", "bits", "first")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row, of the smallest id, of each component; all columns stay as they are.

    Identifiers may be null or repeat; null comes last.
    """
    groups = _components(docs, id_col, text_col, shingle, max_bits).select(
        "doc_id", "digest", F.expr("doc_id <=> first.doc_id and digest = first.digest").alias("kept"))
    return keep_decided(docs, id_col, F.sha2(filled(text_col), 256), groups)
