"""Encoding texts with a SentencePiece vocabulary, and decoding them again.

A batch's distinct words are written one after another and indexed by a suffix array.
Every piece of the vocabulary is found in it by binary search, which gives all its
occurrences at once as one range. The occurrences, put in order of position, are the edges
of a graph over the text, and relaxing it yields the segmentation: of all edges that join
two neighbouring segments, the best-ranked one is taken until none is left. All words relax
side by side, and long ones by a queue of their edges, which takes time in proportion to their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import filled

SPACE = "▁"
#: Distinct characters of words that are indexed together.
BLOCK = 1 << 20
#: Words beyond this length are cut where no piece can reach across, and relax by a queue.
LONG = 48


class Vocabulary:
    """The pieces of a merge-ranked model with byte fallback, read from its file."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        self.names = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        if len(self.bytes) < 256:
            raise ValueError("the model has no byte fallback")
        if any(SPACE in self.names[i].lstrip(SPACE) for i in plain):
            raise ValueError("pieces that reach across a word's start are not supported")
        self.single = {self.names[i]: i for i in plain if len(self.names[i]) == 1}
        # Higher scores merge first; equal scores merge from the left, whichever piece they make.
        self.ids = np.array([i for i in plain if len(self.names[i]) > 1], np.int64)
        scores = np.array([model.get_score(int(i)) for i in self.ids])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
        self.lengths = np.array([len(self.names[i]) for i in self.ids])
        self.longest = int(self.lengths.max())
        self.letters = np.zeros((len(self.ids), self.longest), np.int32)
        for row, i in enumerate(self.ids):
            self.letters[row, :self.lengths[row]] = [ord(c) for c in self.names[i]]

        #: A word with the spaces before it. A character that no piece joins to others is a word of its own.
        joining = "".join(map(re.escape, sorted({c for i in self.ids for c in self.names[i]} - {SPACE})))
        self.word = re.compile(f"{SPACE}*[{joining}]+|{SPACE}+|.", re.DOTALL)
        pairs = {name[k:k + 2] for name in (self.names[i] for i in self.ids) for k in range(len(name) - 1)}
        self.pairs = np.array(sorted(ord(a) << 21 | ord(b) for a, b in pairs))

        #: The text of each piece, by id.
        self.raw = [n.replace(SPACE, " ").encode() for n in self.names]
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])

    def char_ids(self, char: str) -> list[int]:
        """A single character's piece, or those of its bytes."""
        known = self.single.get(char)
        return [known] if known is not None else [self.bytes[b] for b in char.encode("utf-8", "surrogatepass")]


def cut_long(word: str, vocabulary: Vocabulary) -> list[str]:
    """A word in parts between which no two neighbouring characters stand together in any piece."""
    letters = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    ends = (np.flatnonzero(~np.isin(letters[:-1] << 21 | letters[1:], vocabulary.pairs)) + 1).tolist()
    return [word[a:b] for a, b in zip([0, *ends], [*ends, len(word)])]


def relax_long(begin: int, size: int, edges: np.ndarray, vocabulary: Vocabulary) -> list[tuple[int, int]]:
    """The segments of one word as (start, edge), -1 for single characters.

    ``edges`` holds, by length and start, the piece that covers these characters. Its best edge
    comes from a queue; entries whose segments have changed since are passed over.
    """
    rank, own = vocabulary.rank, edges[:, begin:begin + size].T.tolist()
    length, before, made = [1] * size, list(range(-1, size - 1)), [-1] * size

    def entry(at: int, joined: int) -> tuple[int, int, int] | None:
        edge = own[at][joined] if joined <= vocabulary.longest else -1
        return (int(rank[edge]), at, joined) if edge >= 0 else None

    queue = [e for e in (entry(at, 2) for at in range(size - 1)) if e]
    heapify(queue)
    while queue:
        _, at, joined = heappop(queue)
        after = at + length[at]
        if not length[at] or after >= size or length[at] + length[after] != joined:
            continue
        length[at], length[after], made[at] = joined, 0, own[at][joined]
        after = at + joined
        if after < size:
            before[after] = at
            new = entry(at, joined + length[after])
            if new:
                heappush(queue, new)
        if at:
            new = entry(before[at], length[before[at]] + joined)
            if new:
                heappush(queue, new)
    return [(begin + at, made[at]) for at in range(size) if length[at]]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The positions of ``text`` in order of what follows them, compared over ``depth`` characters."""
    letter = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    # As many letters as fit into one number are compared at once.
    bits = int(letter.max()).bit_length()
    width = min(62 // bits, len(letter))
    rank = np.zeros_like(letter)
    for k in range(width):
        rank[:len(letter) - k] |= letter[k:] << bits * (width - 1 - k)
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64) + 1
    while width < depth:
        ahead = np.zeros_like(rank)
        ahead[:-width] = rank[width:]
        rank = np.unique(rank * (len(rank) + 2) + ahead, return_inverse=True)[1].astype(np.int64) + 1
        width *= 2
    return np.argsort(rank, kind="stable")


def occurrences(text: np.ndarray, order: np.ndarray, pieces: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's range in the suffix array, by one binary search for all pieces together."""
    found = []
    padded = np.concatenate((text, np.zeros(pieces.shape[1], text.dtype)))
    for upper in (False, True):
        low, high = np.zeros(len(pieces), np.int64), np.full(len(pieces), len(order), np.int64)
        while (open_ := low < high).any():
            middle = (low + high) // 2
            at = order[np.minimum(middle, len(order) - 1)]
            below, same = np.zeros(len(pieces), bool), np.ones(len(pieces), bool)
            for i in range(pieces.shape[1]):
                here, want = padded[at + i], pieces[:, i]
                live = same & (i < lengths)
                below |= live & (here < want)
                same &= ~live | (here == want)
            right = open_ & (below | same if upper else below)
            low = np.where(right, middle + 1, low)
            high = np.where(open_ & ~right, middle, high)
        found.append(low)
    return found[0], found[1]


def encode_words(words: list[str], vocabulary: Vocabulary) -> list[list[int]]:
    """The piece ids of each word; a word begins with its spaces, written as SPACE."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if not sizes.sum():
        return [[] for _ in words]
    # A zero stands between words, so no piece is found across them.
    text = np.frombuffer("\0".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int32)
    begins = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    inner = np.ones(len(text), bool)
    inner[(begins + sizes)[:-1]] = False

    order = suffix_array(text, vocabulary.longest)
    first, last = occurrences(text, order, vocabulary.letters, vocabulary.lengths)
    count = last - first
    piece = np.repeat(np.arange(len(count)), count)
    at = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
    edges = np.full((vocabulary.longest + 1, len(text)), -1, np.int32)
    edges[vocabulary.lengths[piece], at] = piece

    start = np.flatnonzero(inner)
    of = np.searchsorted(begins, start, "right") - 1
    long = [segment for word in np.flatnonzero(sizes > LONG) for segment in relax_long(int(begins[word]), int(sizes[word]), edges, vocabulary)]
    short = sizes[of] <= LONG
    start, of = start[short], of[short]
    length = np.ones(len(start), np.int64)
    made = np.full(len(start), -1, np.int64)
    done = [tuple(np.array(long, np.int64).reshape(-1, 2).T)]
    none = np.iinfo(np.int64).max
    while len(start):
        joined = length[:-1] + length[1:]
        edge = np.where((of[:-1] == of[1:]) & (joined <= vocabulary.longest), edges[np.minimum(joined, vocabulary.longest), start[:-1]], -1)
        cost = np.append(np.where(edge >= 0, vocabulary.rank[edge] * (len(text) + 1) + start[:-1], none), none)
        heads = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
        best = np.minimum.reduceat(cost, heads)
        runs = np.diff(np.append(heads, len(of)))
        live = np.repeat(best < none, runs)
        done.append((start[~live], made[~live]))
        merge = np.flatnonzero(live & (cost == np.repeat(best, runs)))
        length[merge] += length[merge + 1]
        made[merge] = edge[merge]
        live[merge + 1] = False
        start, of, length, made = start[live], of[live], length[live], made[live]

    start, made = (np.concatenate(x) for x in zip(*done))
    sort = np.argsort(start)
    start, made = start[sort], made[sort]
    # Characters without a piece of their own take one id for each of their bytes.
    alone = np.flatnonzero(made < 0)
    letters, which = np.unique(text[start[alone]], return_inverse=True)
    spelt = [vocabulary.char_ids(chr(c)) for c in letters.tolist()]
    count = np.ones(len(start), np.int64)
    count[alone] = np.array([len(s) for s in spelt], np.int64)[which]
    first = np.append(0, np.cumsum(count))
    ids = np.empty(first[-1], np.int64)
    ids[first[:-1][made >= 0]] = vocabulary.ids[made[made >= 0]]
    for k in range(max(map(len, spelt), default=0)):
        has = np.array([len(s) > k for s in spelt])[which]
        ids[first[alone[has]] + k] = np.array([s[k] if len(s) > k else 0 for s in spelt])[which[has]]
    bounds = first[np.searchsorted(start, np.append(begins, len(text) + 1))].tolist()
    ids = ids.tolist()
    return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def split_words(text: str, vocabulary: Vocabulary) -> list[str]:
    """A text in words, each with the spaces before it; no piece reaches from one into the next."""
    words = vocabulary.word.findall((" " + text).replace(" ", SPACE)) if text else []
    if max(map(len, words), default=0) > LONG:
        return [part for word in words for part in (cut_long(word, vocabulary) if len(word) > LONG else (word,))]
    return words


def encode_batch(texts: list[str], vocabulary: Vocabulary, known: dict[str, list[int]]) -> list[list[int]]:
    """The piece ids of whole texts. ``known`` keeps the ids of words met before."""
    split = [split_words(t, vocabulary) for t in texts]
    new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in known]
    block, size = [], 0
    for word in new + [""]:
        if block and (not word or size > BLOCK):
            known.update(zip(block, encode_words(block, vocabulary)))
            block, size = [], 0
        block.append(word)
        size += len(word)
    return [list(chain.from_iterable(map(known.__getitem__, words))) for words in split]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of piece ids; bytes that form no character become U+FFFD."""
    return b"".join(map(vocabulary.raw.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_documents(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                     memory: int = 400_000) -> DataFrame:
    """Encode every whole text, one row per input row.

    Returns doc_id, ids (array of piece ids), n_pieces and restored: whether decoding the ids
    gives the text again, which fails only for texts with the character U+2581. The ids are those
    of the SentencePiece library for the same model. A null or empty text has none. ``model_file`` is read once, where the query is built. Each task remembers the ids of
    words it has met and forgets them all beyond ``memory`` words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, list[int]] = {}
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at + len(texts) < batch.num_rows and size < 4 * BLOCK:
                    texts.append(batch.column(1)[at + len(texts)].as_py())
                    size += len(texts[-1])
                if len(known) > memory:
                    known.clear()
                ids = encode_batch(texts, shared.value, known)
                lengths = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))
                flat = pa.array(np.fromiter(chain.from_iterable(ids), np.int32, lengths.sum()))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.ListArray.from_arrays(ends, flat), pa.array(lengths),
                                       pa.array([decode(i, shared.value) == t for i, t in zip(ids, texts)])],
                                      ["doc_id", "ids", "n_pieces", "restored"])
                at += len(texts)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), filled(text_col).alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>, n_pieces long, restored boolean")


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` (doc_id, ids) as texts: doc_id and text. Null ids give an empty text.

    White space other than single spaces survives; the character U+2581 comes back as a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode(ids.as_py() or [], shared.value) for ids in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(back, "doc_id long, text string")
