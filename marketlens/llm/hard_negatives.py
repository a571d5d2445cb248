"""Hard negatives for contrastive training: texts of other labels that score close to a positive.

Anchors of one label that point the same way form a cluster. For a batch of candidates, a
cluster puts them in the order of an upper bound on their score with any of its anchors: the
candidate's length times the cosine of its angle to the cluster's centre, less the angle that
the cluster's anchors reach from there. All anchors of the cluster walk down this one list
together, and each stops where the bound proves that nothing further can change its result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder

#: Candidates that a cluster scores in one step of its walk.
STEP = 512


def scaled(vectors: pa.Array, size: int) -> np.ndarray:
    """Each component x as floor(256 x). Vectors shorter than ``size`` end in zeros; what lies beyond is cut off."""
    values, lengths = np.asarray(vectors.flatten(), np.float64), np.diff(np.asarray(vectors.offsets))
    result = np.zeros((len(vectors), size))
    column = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    row = np.repeat(np.arange(len(vectors)), lengths)
    fits = column < size
    result[row[fits], column[fits]] = np.floor(256 * values[fits])
    return result


class Cluster(NamedTuple):
    """Anchors of one label: their positions, direction of the centre and the widest angle from it."""

    label: int
    members: np.ndarray
    centre: np.ndarray
    angle: float


def _unit(vectors: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(lengths > 0, lengths, 1)


def cluster_anchors(vectors: np.ndarray, labels: np.ndarray, size: int = 32) -> list[Cluster]:
    """Clusters of about ``size`` anchors. Evenly spaced anchors of a label serve as first centres."""
    clusters, directions = [], _unit(vectors)
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        centres = directions[rows[::size]]
        for _ in range(2):
            nearest = np.argmax(directions[rows] @ centres.T, axis=1)
            centres = _unit(np.array([directions[rows[nearest == c]].sum(axis=0) for c in range(len(centres))]))
        for c in np.unique(nearest):
            members = rows[nearest == c]
            cosine = np.clip(directions[members] @ centres[c], -1, 1)
            clusters.append(Cluster(int(label), members, centres[c], float(np.arccos(cosine.min()))))
    return clusters


class Search:
    """The best ``k`` candidates of every anchor and slot, over batches of candidates.

    A slot takes candidates whose score lies between ``low`` and ``high`` (arrays of anchors by
    slots). Higher scores come first, then smaller identifiers.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, clusters: list[Cluster], low: np.ndarray, high: np.ndarray,
                 same_label: bool, k: int):
        self.ids, self.vectors, self.clusters, self.low, self.high = ids, vectors, clusters, low, high
        self.same_label, self.k = same_label, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((*low.shape, k), -np.inf)
        self.found = np.zeros((*low.shape, k), np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        lengths = np.linalg.norm(vectors, axis=1)
        largest = lengths.max(initial=0) * self.lengths.max(initial=0)
        if largest >= 2**53:
            raise OverflowError("scores of 2^53 and more are not exact")
        # Whole numbers and all their partial sums are exact in the smaller type up to 2^24.
        exact = np.float32 if largest < 2**24 else np.float64
        ours, theirs = self.vectors.astype(exact), vectors.astype(exact)
        for cluster in self.clusters:
            rows = np.flatnonzero((labels == cluster.label) == self.same_label)
            cosine = np.clip(vectors[rows] @ cluster.centre / np.where(lengths[rows] > 0, lengths[rows], 1), -1, 1)
            # A little more than the bound, for rounding.
            bound = lengths[rows] * (np.cos(np.maximum(np.arccos(cosine) - cluster.angle, 0)) + 1e-6)
            order = np.argsort(-bound, kind="stable")
            rows, bound, members = rows[order], bound[order], cluster.members
            for at in range(0, len(rows), STEP):
                # The score that a candidate must reach to enter the slot that is easiest to enter.
                needed = np.maximum(self.low[members], self.scores[members, :, -1]).min(axis=1)
                members = members[bound[at] * self.lengths[members] >= needed]
                if not len(members):
                    break
                step = rows[at:at + STEP]
                self._enter(members, ids[step], (ours[members] @ theirs[step].T).astype(np.float64))

    def _enter(self, members: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        for slot in range(self.low.shape[1]):
            low = np.maximum(self.low[members, slot], self.scores[members, slot, -1])
            fits = (scores >= low[:, None]) & (scores <= self.high[members, slot, None]) & (ids != self.ids[members, None])
            row, column = np.nonzero(fits)
            if not len(row):
                continue
            touched, row = np.unique(row, return_inverse=True)
            held = members[touched]
            owner = np.concatenate([np.repeat(np.arange(len(held)), self.k), row])
            score = np.concatenate([self.scores[held, slot].ravel(), scores[touched[row], column]])
            found = np.concatenate([self.found[held, slot].ravel(), ids[column]])
            order = np.lexsort((found, -score, owner))
            first = np.searchsorted(owner[order], np.arange(len(held)))
            best = order[first[:, None] + np.arange(self.k)]
            self.scores[held, slot], self.found[held, slot] = score[best], found[best]

    def rows(self) -> pa.RecordBatch:
        """anchor (its position), slot, score and id of everything found."""
        anchor, slot, place = np.nonzero(self.scores > -np.inf)
        return pa.record_batch([pa.array(anchor), pa.array(slot), pa.array(self.scores[anchor, slot, place].astype(np.int64)),
                                pa.array(self.found[anchor, slot, place])], ["anchor", "slot", "score", "id"])


def _best(rows: DataFrame, anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` of all rows for each anchor and slot: anchor, slot, score, id and rank.

    Every partition sends at most ``k`` rows for a slot.
    """
    vectors = np.stack(anchors["vector"])
    clusters = cluster_anchors(vectors, anchors["label"].to_numpy())
    shared = rows.sparkSession.sparkContext.broadcast((anchors["id"].to_numpy(), vectors, clusters, low, high, same_label, k))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value)
        for batch in batches:
            found.add(np.asarray(batch.column(0)), np.asarray(batch.column(1)), scaled(batch.column(2), vectors.shape[1]))
        yield found.rows()

    order = Window.partitionBy("anchor", "slot").orderBy(F.col("score").desc(), "id")
    return (rows.mapInArrow(search, "anchor long, slot long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest_share: int = 80,
                        block: int = 20_000, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest negatives that score a little less.

    ``anchors`` are some of the ``rows``. A score is the inner product of two vectors whose
    components x became floor(256 x). The positives are the other rows of the anchor's label with
    the highest scores; the negatives of a positive are the rows of other labels that score at
    most as much as it and at least ``lowest_share`` percent of that. Ties go to smaller identifiers.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score. Rows
    without an identifier, a label or a vector, or with a null or infinite component or NaN, take
    no part. Vectors of different length are compared over the shorter one. Rows that repeat an
    identifier all count as candidates, but as one anchor. Scores must stay below 2^53.

    Anchors are compared with all rows in blocks of about ``block``, the only rows that are broadcast.
    """
    spark, folder = rows.sparkSession, run_folder(rows.sparkSession, "hard-negatives")

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return (df.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
                .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")))

    rows = usable(rows)
    chosen = usable(anchors).dropDuplicates(["id"])
    blocks = -(-chosen.count() // block)
    for number in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).orderBy("id").toArrow().combine_chunks()
        if not part.num_rows:
            continue
        vectors = part["vector"].combine_chunks()
        vectors = scaled(vectors, int(np.diff(np.asarray(vectors.offsets)).max()))
        held = pd.DataFrame({"id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "vector": list(vectors)})
        everything = np.full((len(held), 1), np.inf)
        _best(rows, held, -everything, everything, True, positives).write.parquet(f"{folder}/positives/{number}")
        near = spark.read.parquet(f"{folder}/positives/{number}").toPandas()
        score, found = np.full((len(held), positives), -1), np.zeros((len(held), positives), np.int64)
        score[near["anchor"], near["rank"] - 1], found[near["anchor"], near["rank"] - 1] = near["score"], near["id"]
        # Slots without a positive, or with one below zero, take nothing.
        low = np.where(score >= 0, -(-lowest_share * score // 100), np.inf)
        mined = _best(rows, held, low, score, False, negatives)
        slots = spark.createDataFrame(pd.DataFrame({
            "anchor": np.repeat(np.arange(len(held)), positives), "slot": np.tile(np.arange(positives), len(held)),
            "anchor_id": np.repeat(held["id"].to_numpy(), positives), "positive_id": found.ravel(),
            "positive_score": score.ravel()}))
        (mined.join(slots, ["anchor", "slot"]).select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                                      F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{folder}/mined/{number}"))
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not blocks:
        return spark.createDataFrame([], result)
    return spark.read.schema(result).option("recursiveFileLookup", "true").parquet(f"{folder}/mined")
