"""Aligning two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges. All ranges are put in order of their start, and
the furthest end so far is carried along: where a token starts at that end, both tokenizers
have a boundary, and a new group begins. Tokens of one group overlap and are linked. How many
documents hold a linked pair of ids tells which tokens of the two vocabularies belong together.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from .text import filled

#: Characters of text that are aligned at once, unless one text is longer.
BLOCK = 1_000_000

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<struct<pair: long, links: long>>")


class ByteTokenizer:
    """A byte-level BPE tokenizer file, run by a fast encoder that gives the same ids.

    The encoder takes merges in the order of their ids, so the file must number them that way.
    It is slow on long runs without white space (or of nothing else); texts with such runs go
    through the tokenizer itself.
    """

    PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    LONG_RUN = re.compile(r"\S{4000}|\s{4000}")

    def __init__(self, model: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        vocabulary, merges = (json.loads(model)["model"][key] for key in ("vocab", "merges"))
        joined = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in merges]
        if [vocabulary[token] for token in joined] != list(range(256, 256 + len(joined))):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        # Visible Latin-1 characters stand for their own byte, further characters for the others in turn.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte_of.__getitem__, token)): vocabulary[token] for token in vocabulary
                 if vocabulary[token] < 256 + len(joined)}
        self.raw = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
        self.fast = tiktoken.Encoding("ranks", pat_str=self.PARTS, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(model)
        self.whole.encode_special_tokens = True

    def encode(self, text: str) -> list[int]:
        if self.LONG_RUN.search(text):
            return self.whole.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


class PieceTokenizer:
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        self.raw = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()
                    for i, piece in enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))]

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text, num_threads=1)


class Aligner:
    """Aligns blocks of texts by two tokenizers, each with ``encode`` and the bytes ``raw`` of its ids."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.lengths = [np.array([len(r) for r in t.raw], np.int64) for t in (a, b)]
        #: Every id as text with what may follow it: another token of its side, or the end of its side.
        self.words = np.array([b"%d%c" % (i, mark) for t, marks in ((a, b",|"), (b, b",;")) for mark in marks
                               for i in range(len(t.raw))], object)

    def tokens(self, text: str) -> tuple[list[int], list[int]]:
        """The ids of a text by both tokenizers; none if either loses bytes of it."""
        if not text:
            return [], []
        spaced = " " + text
        a, b, raw = self.a.encode(spaced), self.b.encode(text), spaced.encode()
        whole = b"".join(map(self.a.raw.__getitem__, a)) == raw == b"".join(map(self.b.raw.__getitem__, b))
        return (a, b) if whole else ([], [])

    def align(self, texts: list[str]) -> dict[str, pa.Array]:
        """The columns n_a to pairs of :func:`align_tokenizers` for some texts.

        The texts are laid end to end. Both tokenizers end where a text ends, so no group
        reaches into the next text.
        """
        both = [self.tokens(text) for text in texts]
        counts = [np.array([len(pair[side]) for pair in both], np.int64) for side in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(pair[side] for pair in both), np.int64, counts[side].sum()) for side in (0, 1)]
        docs = [np.repeat(np.arange(len(texts)), n) for n in counts]
        sizes = [length[i] for length, i in zip(self.lengths, ids)]
        ends = [np.cumsum(size) for size in sizes]

        start, end = np.concatenate([e - s for e, s in zip(ends, sizes)]), np.concatenate(ends)
        order = np.lexsort((end, start))
        reached = np.maximum.accumulate(end[order])
        opens = np.ones(len(order), bool)
        opens[1:] = start[order][1:] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1
        groups = group[:len(ids[0])], group[len(ids[0]):]
        n_groups = int(opens.sum())
        in_group = [np.bincount(g, minlength=n_groups) for g in groups]
        doc_of = np.empty(n_groups, np.int64)
        doc_of[groups[0]] = docs[0]

        def per_doc(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(doc_of, values, len(texts)).astype(np.int64)

        pair, links, doc = self._pairs(ids, groups, n_groups, doc_of)
        offsets = np.concatenate([[0], np.cumsum(np.bincount(doc, minlength=len(texts)))]).astype(np.int32)
        linked = pa.StructArray.from_arrays([pa.array(pair), pa.array(links)], ["pair", "links"])
        pairs = pa.ListArray.from_arrays(pa.array(offsets), linked)
        return {"n_a": pa.array(counts[0]), "n_b": pa.array(counts[1]), "n_groups": pa.array(per_doc()),
                "n_links": pa.array(per_doc(in_group[0] * in_group[1])),
                "groups_sha256": pa.array(self._digests(ids, groups, in_group, counts), pa.string()), "pairs": pairs}

    def _pairs(self, ids: list, groups: tuple, n_groups: int, doc_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's distinct linked pairs of ids, how often it links them, and the text's number.

        Ids that repeat within a group are counted before the group is expanded.
        """
        n_a, n_b = map(len, self.lengths)
        (key_a, times_a), (key_b, times_b) = (np.unique(g * n + i, return_counts=True) for g, n, i in zip(groups, (n_a, n_b), ids))
        group_a, group_b = key_a // n_a, key_b // n_b
        partners = np.bincount(group_b, minlength=n_groups)
        first = np.cumsum(partners) - partners
        repeat = partners[group_a]
        left = np.repeat(np.arange(len(key_a)), repeat)
        right = np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat - first[group_a], repeat)
        key = (doc_of[group_a[left]] * n_a + key_a[left] % n_a) * n_b + key_b[right] % n_b
        order = np.argsort(key, kind="stable")
        key, links = key[order], (times_a[left] * times_b[right])[order]
        starts = np.flatnonzero(np.diff(key, prepend=-1))
        links = np.add.reduceat(links, starts) if len(starts) else links
        return key[starts] % (n_a * n_b), links, key[starts] // (n_a * n_b)

    def _digests(self, ids: list, groups: tuple, in_group: list, counts: list) -> list[str]:
        """The SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        n_a, n_b = map(len, self.lengths)
        last_a, last_b = (np.diff(g, append=-1) != 0 for g in groups)
        words = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        before_a, before_b = (np.cumsum(n) for n in in_group)
        words[np.arange(len(ids[0])) + (before_b - in_group[1])[groups[0]]] = ids[0] + n_a * last_a
        words[np.arange(len(ids[1])) + before_a[groups[1]]] = 2 * n_a + ids[1] + n_b * last_b
        words, ends = self.words[words].tolist(), np.cumsum(counts[0] + counts[1]).tolist()
        return [hashlib.sha256(b"".join(words[start:end])[:-1]).hexdigest() if end > start else ""
                for start, end in zip([0, *ends], ends)]


def align_tokenizers(docs: DataFrame, byte_model: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE file (A) and a SentencePiece model (B) match in each whole text.

    Returns one row per input row: doc_id; n_a and n_b, its tokens; n_groups, the pieces between
    bytes where both have a boundary; n_links, the pairs of tokens that share a group; n_best, the
    links whose pair of ids is in as many documents as any pair of the same A id; count_sum, over
    all links the documents that hold the pair; and groups_sha256 of the ids in their groups.
    Texts that are null or empty, or that either tokenizer doesn't keep byte by byte, have no
    tokens: zeros and an empty digest. Repeated rows and rows without an identifier count as
    documents of their own. Both files are read once, where the query is built.

    Texts are encoded once; their links are kept in the shared checkpoint folder.
    """
    spark = docs.sparkSession
    with open(byte_model, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokenizer(models.value[0]), PieceTokenizer(models.value[1]))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            while at < batch.num_rows:
                texts, size = [], 0
                while at + len(texts) < batch.num_rows and size < BLOCK:
                    texts.append(batch.column(1)[at + len(texts)].as_py())
                    size += len(texts[-1])
                columns = {"row": pa.array(range(row, row + len(texts)), pa.int64()), "doc_id": batch.column(0).slice(at, len(texts)),
                           **aligner.align(texts)}
                yield pa.record_batch(list(columns.values()), list(columns))
                row, at = row + len(texts), at + len(texts)

    folder = run_folder(spark, "alignment")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), filled(text_col).alias("text"))
    rows.mapInArrow(align, ALIGNED).write.parquet(f"{folder}/aligned")
    aligned = spark.read.schema(ALIGNED).parquet(f"{folder}/aligned")
    links = aligned.select("row", F.inline("pairs"))
    # A pair's number is the A id times the size of vocabulary B, plus the B id.
    size_b = len(PieceTokenizer(models.value[1]).raw)
    counts = links.groupBy("pair").agg(F.count("*").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / size_b)))
    counts.withColumn("best", F.col("documents") == most).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("pair long, documents long, best boolean").parquet(f"{folder}/counts")
    # A pair has one count, so a hash table of the counts needs no sorting of the links.
    sums = links.join(counts.hint("shuffle_hash"), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"))
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256")
