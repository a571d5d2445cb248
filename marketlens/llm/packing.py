"""Packing tokenised documents into training sequences of fixed length.

Each partition packs its documents as they come, by the sum-of-squares rule. Open
windows are counted by fill level, and a document goes where the sum of the squared
counts grows least. Levels then stay evenly used, so a window that a later document
completes is rarely missing. Documents longer than a window give whole windows first;
what a nearly full window lacks is cut from one document kept aside for that.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import filled

COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
           "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}
#: Bytes of an id.
ID = 4


class WordTokenizer(dict):
    """Token ids of texts, as little-endian 32-bit numbers.

    Made for byte-level BPE models that ignore case and drop white space: the parts between
    spaces are then tokenised alone. Ids of parts already seen are kept, ``memory`` of them at
    most before all are forgotten. Words of Latin letters and the punctuation after them go
    straight to the model; all other parts go through the whole tokenizer.
    """

    PLAIN = re.compile(r"([a-zß-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, model: str, memory: int = 500_000):
        super().__init__({"": b""})
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.memory = Tokenizer.from_str(model), memory
        self.pieces = self.tokenizer.model.tokenize
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {i: level.pre_tokenize_str(chr(i))[0][0] for i in range(0xDF, 0x100)}

    def __missing__(self, part: str) -> bytes:
        plain = self.PLAIN.fullmatch(part.lower())
        if plain:
            ids = [t.id for run in plain.groups() if run for t in self.pieces(run.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        self[part] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def ids(self, text: str) -> bytes:
        if len(self) > self.memory:
            self.clear()
            self[""] = b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


class Packer:
    """Packs one stream of documents; ``rows`` collects the finished pieces."""

    def __init__(self, first_sequence: int, window: int = 4096, step: int = 32):
        self.window, self.step = window, step
        self.top = window // step
        self.counts = np.zeros(self.top + 1, np.int64)
        self.open: list[list[tuple[int, list]]] = [[] for _ in range(self.top + 1)]
        self.filler: deque = deque()
        self.sequence = first_sequence
        self.rows: dict[str, list] = {c: [] for c in COLUMNS}

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total, at = len(ids) // ID, 0
        while total - at >= self.window:
            self._close([(doc_id, at, ids[at * ID:(at + self.window) * ID], total)])
            at += self.window
        if at == total:
            return
        piece = (doc_id, at, ids[at * ID:], total)
        if not self.filler:
            self.filler.append(piece)
        else:
            self._place(piece)

    def _place(self, piece: tuple) -> None:
        """Put a piece where the sum of squared level counts grows least; ties go to the fullest window."""
        size = len(piece[2]) // ID
        steps, n = -(-size // self.step), self.counts
        # A window leaving level h for h + steps changes the sum by 2 (n[h + steps] - n[h]) + 2; full ones don't count.
        last = self.top - steps
        after = n[steps:self.top + 1].copy()
        after[-1] = -1
        change = after - n[:last + 1]
        change[1:][n[1:last + 1] == 0] = np.iinfo(np.int64).max
        change[0] = after[0]
        level = last - int(np.argmin(change[::-1]))
        fill, pieces = (0, []) if level == 0 else self.open[level].pop()
        if level:
            n[level] -= 1
        pieces.append(piece)
        fill += size
        if self.window - fill < 2 * self.step:
            self._top_up(fill, pieces)
        else:
            level = -(-fill // self.step)
            self.open[level].append((fill, pieces))
            n[level] += 1

    def _top_up(self, fill: int, pieces: list) -> None:
        """Fill a window from the documents kept aside and close it; without enough of them it stays open."""
        while fill < self.window and self.filler:
            doc_id, start, ids, total = self.filler.popleft()
            cut = min(self.window - fill, len(ids) // ID)
            pieces.append((doc_id, start, ids[:cut * ID], total))
            if cut * ID < len(ids):
                self.filler.appendleft((doc_id, start + cut, ids[cut * ID:], total))
            fill += cut
        if fill == self.window:
            self._close(pieces)
        else:
            self.open[self.top].append((fill, pieces))

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            length = len(ids) // ID
            for column, value in zip(self.rows.values(), (doc_id, start, length, zlib.crc32(ids), total, self.sequence, offset)):
                column.append(value)
            offset += length
        self.sequence += 1

    def finish(self) -> None:
        """Close all windows: the emptiest ones fill up the fullest, and the last rest goes to powers of two."""
        windows = deque(w for level in reversed(self.open) for w in level)
        while windows:
            fill, pieces = windows.popleft()
            while fill + sum(len(p[2]) for p in self.filler) // ID < self.window and windows:
                self.filler.extend(windows.pop()[1])
            self.open = [[] for _ in self.open]
            self._top_up(fill, pieces)
            if self.open[self.top]:
                self.filler.extend(self.open[self.top].pop()[1])
        while self.filler:
            left = sum(len(p[2]) for p in self.filler) // ID
            size, pieces = min(self.window, 1 << (left.bit_length() - 1)), []
            while size:
                doc_id, start, ids, total = self.filler.popleft()
                cut = min(size, len(ids) // ID)
                pieces.append((doc_id, start, ids[:cut * ID], total))
                if cut * ID < len(ids):
                    self.filler.appendleft((doc_id, start + cut, ids[cut * ID:], total))
                size -= cut
            self._close(pieces)

    def take(self) -> pa.RecordBatch:
        batch = pa.record_batch([pa.array(v, COLUMNS[c]) for c, v in self.rows.items()], list(COLUMNS))
        for column in self.rows.values():
            column.clear()
        return batch


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   window: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where it lies in its document and in its sequence.

    Every document is tokenised without special tokens and ends with ``end_id``; a null or
    empty text is that id alone. Sequences hold ``window`` ids, or a smaller power of two for
    the few rests of each partition, so none needs padding. ``tokenizer_file`` is read once,
    where the query is built. Repeated rows are packed as often as they occur.

    Returns doc_id, start, length, ids_crc32 (of the piece's ids as little-endian 32-bit
    numbers), doc_tokens, sequence_id and offset. An empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end = end_id.to_bytes(ID, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(model.value)
        packer = Packer(TaskContext.get().partitionId() << 33, window)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, tokenizer.ids(text.as_py()) + end)
            yield packer.take()
        packer.finish()
        yield packer.take()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), filled(text_col).alias("text"))
    return rows.mapInArrow(pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
