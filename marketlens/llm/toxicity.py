"""Toxic texts, by a support vector machine on a string kernel.

The kernel compares two strings by the subsequences of four symbols that they share.
Gaps are allowed and weigh less, so an insult stays recognisable with letters inserted,
replaced or spread out. Training words are compared with a few landmarks only (Nyström's
method). What the machine learns is then a weighted sum over subsequences, kept as one
table of weights, so a text is scored without any landmark at hand.

A label speaks of a whole text, but an insult is one word of one sentence. A text
therefore scores as its worst sentence and a sentence as its worst word, and training
keeps choosing anew which words of the toxic texts earned the label.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import fold, training_texts
from .text import filled

#: Symbols: 0 ends a word, 1 to 26 are letters without accents, then digits, other letters of Latin-1 and other marks.
#: Letters of other scripts are spread over the symbols 1 to 26.
DIGIT, LETTER, MARK, SYMBOLS = 27, 28, 29, 32
#: Characters that are left out (accents written apart, invisible ones), and those not looked up yet.
NOTHING, UNKNOWN = 254, 255
#: Small letters that pass for a letter from a to z, and that letter.
LOOKALIKES = dict(zip("авекмнорстухѕіјһԁԛԝαβεικνορτυχγωıłøđħŧɡɑ", "abekmhopctyxsijhdqwabeikvoptuxywilodhtga"))
#: Between these code points, and from the third on, scripts have so many letters that one takes two symbols.
WIDE = 0x2E80, 0xFB00, 0x20000
ENDS = " \t\r\n\f\v.,;:!?()[]{}\"|/"
#: Subsequences: the places of the second to fourth symbol after the first, and the weight of each gap.
PLACES = list(combinations(range(1, 6), 3))
GAP = 0.6
#: Characters scored at a time.
BLOCK = 1 << 20


def _symbol(code: int) -> int:
    char = chr(code)
    kind = unicodedata.category(char)
    if char in ENDS or char.isspace():
        return 0
    if unicodedata.combining(char) or kind == "Cf":
        return NOTHING
    parts = unicodedata.normalize("NFKD", char.lower())
    base = parts[0] if len(parts) == 1 or parts[0] < "\u1100" else char
    base = LOOKALIKES.get(base, base)
    if "a" <= base <= "z":
        return ord(base) - 96
    if char.isdigit():
        return DIGIT
    if code < 256:
        return LETTER if char.isalpha() else MARK
    if kind[0] in "LM":
        return 1 + ord(base) % 26
    return MARK if char in "‘’‐‑" else 0


#: The symbol of every code point, filled in as characters occur.
TABLE = np.full(0x110000, UNKNOWN, np.uint8)


def symbols(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's symbols with an end on either side, and the place of each in the text.

    Ends between single letters are left out, so a word that is spelt with spaces or dots
    between its letters reads as one word.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    s = TABLE[codes]
    if (s == UNKNOWN).any():
        for code in np.unique(codes[s == UNKNOWN]).tolist():
            TABLE[code] = _symbol(code)
        s = TABLE[codes]
    place = np.arange(-1, len(s) + 6)
    s = np.concatenate(([0], s, [0, 0, 0, 0, 0, 0])).astype(np.uint8)
    wide = np.flatnonzero(((codes >= WIDE[0]) & (codes < WIDE[1]) | (codes >= WIDE[2])) & (s[1:-6] > 0) & (s[1:-6] <= 26)) + 1
    if len(wide):
        s = np.insert(s, wide + 1, 1 + codes[wide - 1] // 26 % 26)
        place = np.insert(place, wide + 1, place[wide])
    if (s == NOTHING).any():
        s, place = s[s != NOTHING], place[s != NOTHING]
    end = s == 0
    spread = np.zeros(len(s), bool)
    spread[2:-2] = end[2:-2] & end[:-4] & end[4:] & ~end[1:-3] & ~end[3:-1]
    kept = np.flatnonzero(~spread)
    return s[kept], place[kept]


def subsequences(s: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way of placing gaps: the subsequence that starts at every symbol, as a number, and its weight.

    The number is 0, which never has a weight, where a word ends between the first and the last symbol.
    """
    n = len(s) - PLACES[-1][-1]
    at = [s[i:n + i].astype(np.int32) for i in range(PLACES[-1][-1] + 1)]
    within = {c: np.logical_and.reduce([at[i] > 0 for i in range(1, c)]) for c in range(3, len(at))}
    for a, b, c in PLACES:
        yield (((at[0] * SYMBOLS + at[a]) * SYMBOLS + at[b]) * SYMBOLS + at[c]) * within[c], GAP ** (c - 3)


def word_features(word: str) -> dict[int, float]:
    """The weights of a word's subsequences. None reaches beyond the word."""
    s, _ = symbols(word)
    found: dict[int, float] = {}
    for codes, weight in subsequences(s):
        for code in codes.tolist():
            if (code >> 5) & 31 and (code >> 10) & 31:
                found[code] = found.get(code, 0.0) + weight
    return found


@dataclass
class Machine:
    """A weight for each subsequence, and how the worst word's sum becomes a probability."""

    weights: np.ndarray
    slope: float = 0.0
    shift: float = 0.0

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest sum of weights over the words of each text; 0 for a text without words."""
        out = np.zeros(len(texts))
        some, size = [], 0
        for i, text in enumerate(texts):
            while len(text) > BLOCK:
                cut = text.rfind(" ", 1, BLOCK)
                cut = BLOCK if cut < 0 else cut
                out[i] = max(out[i], self._block([(i, text[:cut])], out)[i])
                text = text[cut:]
            some.append((i, text))
            size += len(text)
            if size > BLOCK:
                self._block(some, out)
                some, size = [], 0
        return self._block(some, out)

    def _block(self, some: list[tuple[int, str]], out: np.ndarray) -> np.ndarray:
        s, at = symbols("\n\n".join(text for _, text in some))
        total = np.zeros(len(s), np.float32)
        for codes, weight in subsequences(s):
            total[:len(codes)] += self.weights[codes] * np.float32(weight)
        words = np.flatnonzero(s == 0)
        if len(some) and len(words):
            sums = np.add.reduceat(total, words)
            starts = np.cumsum([0] + [len(text) + 2 for _, text in some])[:-1] - 1
            of = np.searchsorted(starts, at[words], "right") - 1
            np.maximum.at(out, np.array([i for i, _ in some])[of], sums)
        return out

    def predict(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.worst(texts) + self.shift, -50, 50)))


def _separate(z: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps on its support vectors."""
    z = np.hstack([z, np.ones((len(z), 1))])
    w, inside = np.zeros(z.shape[1]), np.ones(len(z), bool)
    for _ in range(30):
        a = z[inside] * weight[inside, None]
        w = np.linalg.solve(a.T @ z[inside] + penalty * np.eye(len(w)), a.T @ y[inside])
        now = y * (z @ w) < 1
        if (now == inside).all():
            break
        inside = now
    return w


def strongest(text: str, weights: np.ndarray, count: int) -> list[str]:
    """The words of a text with the highest sums of weights, highest first."""
    s, at = symbols(text)
    total = np.zeros(len(s), np.float32)
    for codes, weight in subsequences(s):
        total[:len(codes)] += weights[codes] * np.float32(weight)
    ends = np.flatnonzero(s == 0)
    words = np.flatnonzero(np.diff(ends) > 1)
    sums = np.add.reduceat(total, ends)[words] if len(words) else np.empty(0)
    found = dict.fromkeys(text[at[ends[i]] + 1:at[ends[i + 1]]].lower() for i in words[np.argsort(-sums, kind="stable")[:4 * count]])
    return list(found)[:count]


def surprise(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """By how many standard errors, beyond 3, the share of toxic texts that hold a subsequence exceeds that of the others."""
    seen = np.zeros((2, SYMBOLS ** 4))
    for text, y in zip(texts, labels.astype(int)):
        s, _ = symbols(text)
        codes = np.unique(np.concatenate([c for c, _ in subsequences(s)]))
        seen[y][codes[((codes >> 5) & 31 > 0) & ((codes >> 10) & 31 > 0)]] += 1
    n1 = labels.sum()
    n0 = len(labels) - n1
    p = seen.sum(0) / len(labels)
    return np.maximum((seen[1] / n1 - seen[0] / n0) / np.sqrt(p * (1 - p) * (1 / n1 + 1 / n0) + 1e-9) - 3, 0).astype(np.float32)


def fit(texts: list[str], labels: np.ndarray, landmarks: int = 400, rounds: int = 4, penalty: float = 0.3) -> Machine:
    """Learn from whole texts and their labels (1: toxic). Without both labels every score is the labels' share.

    The words suspected first hold subsequences that are surprisingly common in toxic texts.
    Each round then trains on the worst word of every toxic text, as it is and with a character
    inserted, against the worst words of all other texts, so that the machine meets the innocent
    words it would mistake.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(np.zeros(SYMBOLS ** 4, np.float32), 0.0, float(np.log(share / (1 - share))))
    if len(set(labels.tolist())) < 2:
        return machine
    weights, innocent = surprise(texts, labels), {}
    for _ in range(rounds):
        suspects = [w[0] for t, y in zip(texts, labels) if y and (w := strongest(t, weights, 1))]
        for text, y in zip(texts, labels):
            if not y:
                innocent.update(dict.fromkeys(strongest(text, weights, 3)))
        often = Counter(suspects)
        guilty = [w for w in suspects if w not in innocent or often[w] > 2]
        if not guilty or not innocent:
            break
        guilty += [w[:i] + mark + w[i:] for w in guilty if len(w) > 3 for i, mark in ((len(w) // 2, "*"), (len(w) // 3, "x"))]
        step = max(1, len(innocent) // (landmarks // 2))
        marks = dict.fromkeys([w for w, _ in often.most_common(landmarks // 2)] + list(innocent)[::step])
        column = {c: i for i, c in enumerate(sorted({c for m in marks for c in word_features(m)}))}

        def spread(words: list[str]) -> np.ndarray:
            out = np.zeros((len(words), len(column)), np.float32)
            for i, word in enumerate(words):
                for c, v in word_features(word).items():
                    if c in column:
                        out[i, column[c]] = v
            return out

        basis = spread(list(marks))
        basis /= np.sqrt((basis ** 2).sum(1, keepdims=True)) + 1e-9
        values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
        good = values > 1e-5
        project = basis.T @ (vectors[:, good] / np.sqrt(values[good]))
        words = guilty + list(innocent)
        z = np.concatenate([spread(words[i:i + 500]) @ project for i in range(0, len(words), 500)])
        y = np.repeat([1.0, -1.0], [len(guilty), len(innocent)])
        w = _separate(z, y, np.where(y > 0, max(1.0, len(innocent) / len(guilty) / 4), 1.0), penalty)
        weights = np.zeros(SYMBOLS ** 4, np.float32)
        weights[list(column)] = project @ w[:-1]

    machine.weights = weights
    top = machine.worst(texts)
    scale = top.std() or 1.0
    x, b = np.stack([top / scale, np.ones(len(top))], 1), np.zeros(2)
    for _ in range(50):
        q = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (labels - q) - 0.05 * b)
    machine.slope, machine.shift = float(b[0] / scale), float(b[1])
    return machine


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", held_out: int = 2, rows: int = 1000) -> Machine:
    """Fit on at most ``rows`` labelled texts of each label, outside fold ``held_out``."""
    got = training_texts(docs, labels, label, held_out, rows).toArrow()
    pairs = sorted(zip(got["text"].to_pylist(), got["label"].to_pylist()))
    return fit([t for t, _ in pairs], np.array([y for _, y in pairs], float))


def score(machine: Machine, text: Column) -> Column:
    """The probability that a text is toxic; null counts as empty."""
    @F.pandas_udf("double")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(machine.predict(batch.tolist()))

    return of(filled(text))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, held_out: int = 2, rows: int = 1000) -> DataFrame:
    """Score every text: doc_id, held_out (whether its fold was kept from training), score and predicted.

    Texts may be null or empty. ``predicted`` is 1 from ``threshold`` on. An empty table gives
    an empty result; without labels every score is one half.
    """
    machine = train(docs, labels, held_out=held_out, rows=rows)
    return (docs.select(F.col("doc_id").cast("long"), (fold(F.col("doc_id")) == held_out).alias("held_out"),
                        score(machine, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
