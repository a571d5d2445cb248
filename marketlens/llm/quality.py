"""Text quality by a generalised additive model with pairwise interactions.

A score is a sum of table entries: one table for each feature and one for each of the
strongest pairs of features. The tables are learnt by boosting: in every round each
feature in turn gets a shallow tree on its binned values, fitted to what the sum still
misses. Scoring a text takes one bin number for each feature and one addition for each
table, and every table can be read as the effect of its feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import fold, training_texts
from .text import filled

FEATURES = ("log_words", "word_length", "distinct_words", "repeated_neighbours", "upper", "digits", "stops",
            "exclamations", "bars", "other_marks", "line_breaks", "beyond_ascii")


def _bytes(chars: str) -> list[int]:
    return [ord(c) for c in chars]


UPPER, DIGITS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789")
STOPS, OTHER = _bytes(".,;:?"), _bytes("#$%&*+<=>@[]^_`{}~\\/")


def features(text: str) -> list[float]:
    """The values of FEATURES for a whole text; all are defined for an empty one."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n, size = max(len(words), 1), max(len(raw), 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    share = lambda codes: counts[codes].sum() / size  # noqa
    return [np.log1p(len(words)), size / n, len(set(words)) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
            share(UPPER), share(DIGITS), share(STOPS), counts[33] / size, counts[124] / size, share(OTHER),
            counts[10] / size, counts[128:].sum() / size]


@dataclass
class AdditiveModel:
    """Lookup tables over binned features, and over pairs of coarser bins."""

    edges: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities of label 1 for the rows of ``x``."""
        total = np.full(len(x), self.start)
        for j, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[j], x[:, j], "right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], x[:, i], "right"), np.searchsorted(self.coarse[j], x[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _cuts(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.linspace(0, 1, bins + 1)[1:-1]))


def _tree(g: np.ndarray, h: np.ndarray, leaves: int, smooth: float) -> np.ndarray:
    """Leaf values, by bin, of a tree that greedily splits the bins' gradient sums."""
    ends = [(0, len(g))]
    gc, hc = np.concatenate(([0], g.cumsum())), np.concatenate(([0], h.cumsum()))
    worth = lambda a, b: (gc[b] - gc[a]) ** 2 / (hc[b] - hc[a] + smooth)  # noqa
    while len(ends) < leaves:
        best = (1e-9, None, None)
        for k, (a, b) in enumerate(ends):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = worth(a, at) + worth(at, b) - worth(a, b)
                i = int(gain.argmax())
                best = max(best, (gain[i], k, a + 1 + i), key=lambda x: x[0])
        if best[1] is None:
            break
        a, b = ends.pop(best[1])
        ends += [(a, best[2]), (best[2], b)]
    out = np.empty(len(g))
    for a, b in ends:
        out[a:b] = (gc[b] - gc[a]) / (hc[b] - hc[a] + smooth)
    return out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 64, leaves: int = 3,
        n_pairs: int = 6, pair_bins: int = 8, smooth: float = 5.0) -> AdditiveModel:
    """Learn the tables from features ``x`` and labels ``y`` (0 or 1).

    Without rows of both labels the score is one half, or the label's smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    n = x.shape[1]
    edges = [_cuts(x[:, j], bins) if len(x) else np.empty(0) for j in range(n)]
    coarse = [_cuts(x[:, j], pair_bins) if len(x) else np.empty(0) for j in range(n)]
    model = AdditiveModel(edges, start, [np.zeros(len(e) + 1) for e in edges], coarse)
    if len(set(y.tolist())) < 2:
        return model
    at = [np.searchsorted(edges[j], x[:, j], "right") for j in range(n)]
    total = np.full(len(x), start)

    def residual() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j in range(n):
            g, h = residual()
            size = len(model.tables[j])
            step = rate * _tree(np.bincount(at[j], g, size), np.bincount(at[j], h, size), leaves, smooth)
            model.tables[j] += step
            total += step[at[j]]

    low = [np.searchsorted(coarse[j], x[:, j], "right") for j in range(n)]
    g, h = residual()
    cells = {(i, j): low[i] * (len(coarse[j]) + 1) + low[j] for i, j in combinations(range(n), 2)}
    gain = {k: (np.bincount(c, g) ** 2 / (np.bincount(c, h) + smooth)).sum() for k, c in cells.items()}
    chosen = sorted(gain, key=lambda k: -gain[k])[:n_pairs]
    tables = {(i, j): np.zeros((len(coarse[i]) + 1) * (len(coarse[j]) + 1)) for i, j in chosen}
    for _ in range(rounds // 3):
        for k in chosen:
            g, h = residual()
            c, shape = cells[k], (len(coarse[k[0]]) + 1, len(coarse[k[1]]) + 1)
            gs, hs = (np.bincount(c, v, len(tables[k])).reshape(shape) for v in (g, h))
            # One split along the first feature, then a tree along the second one on either side.
            side = _tree(gs.sum(1), hs.sum(1), 2, smooth)
            first = side == side[0]
            step = np.empty(shape)
            for part in (first, ~first):
                if part.any():
                    step[part] = _tree(gs[part].sum(0), hs[part].sum(0), 2, smooth)
            step = rate * step.ravel()
            tables[k] += step
            total += step[c]
    model.pairs = [(i, j, t.reshape(len(coarse[i]) + 1, -1)) for (i, j), t in tables.items()]
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", held_out: int = 2, rows: int = 10_000) -> AdditiveModel:
    """Fit on at most ``rows`` labelled documents of each label, outside fold ``held_out``.

    Only feature values reach the driver, 12 numbers a document.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([features(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.record_batch([values, batch.column("label")], ["x", "label"])

    got = training_texts(docs, labels, label, held_out, rows).mapInArrow(measure, "x array<double>, label int").toArrow()
    x = np.array(got["x"].to_pylist(), float).reshape(-1, len(FEATURES))
    order = np.lexsort(x.T)
    return fit(x[order], got["label"].to_numpy()[order].astype(float))


def score(model: AdditiveModel, text: Column) -> Column:
    """The probability that a text is good; null counts as empty."""
    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.predict(np.array([features(t) for t in batch]).reshape(-1, len(FEATURES))))

    return of(filled(text))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, held_out: int = 2,
                  rows: int = 10_000) -> DataFrame:
    """Score every text: doc_id, held_out (whether its fold was kept from training), score and predicted.

    Texts may be null or empty. ``predicted`` is 1 from ``threshold`` on. An empty table gives
    an empty result; without labels every score is one half.
    """
    model = train(docs, labels, held_out=held_out, rows=rows)
    return (docs.select(F.col("doc_id").cast("long"), (fold(F.col("doc_id")) == held_out).alias("held_out"),
                        score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the texts that score below ``threshold``; all columns stay as they are."""
    return docs.where(score(train(docs, labels), F.col("text")) >= threshold)
