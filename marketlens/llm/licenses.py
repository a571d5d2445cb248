"""Licences that texts state, by identifier tags and by notice phrases.

One Aho-Corasick automaton finds all phrases in a single pass over a text's words.
Identifier tags are followed by an expression such as ``(MIT OR Apache-2.0) AND
BSD-3-Clause``; a shunting-yard parser evaluates it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import filled

#: Phrases that name a licence by themselves, as words in lower case.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "redistribution and use in source and binary forms": "bsd",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "reserved",
}
#: Words after which an identifier expression stands.
TAG = "spdx license identifier"
#: Labels of identifiers, by the start of the identifier in lower case, and how freely the text may
#: be used: 1 without conditions worth naming, 0 not at all.
IDENTIFIERS = {
    "mit": ("mit", 1.0), "apache-2": ("apache-2", 1.0), "bsd": ("bsd", 1.0), "isc": ("isc", 1.0), "cc0": ("cc0", 1.0),
    "unlicense": ("unlicense", 1.0), "mpl-2": ("mpl-2", 0.7), "lgpl": ("lgpl", 0.6), "gpl-2": ("gpl-2", 0.4),
    "gpl-3": ("gpl-3", 0.4), "agpl-3": ("agpl-3", 0.3), "cc-by-nc": ("cc-by-nc", 0.2), "cc-by-nd": ("cc-by-nd", 0.3),
    "cc-by-sa": ("cc-by-sa", 0.6), "cc-by": ("cc-by", 0.9), "reserved": ("reserved", 0.0),
}
FREEDOM = dict(IDENTIFIERS.values())
#: What a licence exception adds to the freedom of its licence.
EXCEPTION = 0.2

#: ASCII letters in lower case and digits stay, other ASCII becomes a space, bytes beyond ASCII stay.
WORDS = bytes(
    b if b >= 0x80 or chr(b) in string.digits + string.ascii_lowercase else b + 32 if chr(b) in string.ascii_uppercase else 32
    for b in range(256))
TAG_LINE = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: Licence names that look like common words.
PLAIN_NAMES = {"beerware", "curl", "ruby", "sleepycat", "vim", "zlib"}
#: All other identifiers hold a digit or two capitals; exceptions may say what they are.
IDENTIFIER = re.compile(r"[0-9]|[A-Z].*[A-Z]|-exception")


def evaluate(expression: str) -> tuple[frozenset[str], float] | None:
    """The labels and the freedom of a licence expression; None if it doesn't parse.

    ``or`` lets the reader choose the freer side, ``and`` binds to the stricter one, and
    ``with`` loosens a licence by an exception. Text after a complete expression is ignored,
    as in ``MIT and see the file COPYING``.
    """
    labels: set[str] = set()
    values: list[float] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append(min(1.0, left + EXCEPTION) if operator == "with" else (max if operator == "or" else min)(left, right))

    wants_value = True
    for match in TOKEN.finditer(expression):
        name = match[0].rstrip(".")
        token = name.lower()
        if wants_value:
            if token == "(":
                operators.append(token)
            elif token == ")" or token in PRECEDENCE:
                return None
            elif token in IDENTIFIERS or token in PLAIN_NAMES or IDENTIFIER.search(name):
                label, freedom = next((v for k, v in IDENTIFIERS.items() if token.startswith(k)), (token, 0.5))
                if operators[-1:] != ["with"]:
                    labels.add(label)
                values.append(freedom)
                wants_value = False
            elif operators and operators[-1] in PRECEDENCE:
                operators.pop()
                wants_value = False
                break
            else:
                return None
        elif token == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply()
            operators.append(token)
            wants_value = True
        else:
            break
    if wants_value or "(" in operators:
        return None
    while operators:
        apply()
    return frozenset(labels), values[0]


def automaton():
    """Finds `` phrase `` (with a space on either side) for every known phrase."""
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrases, base in ((NOTICES, False), (BASE_PHRASES, True)):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (len(phrase) + 1, label, base))
    found.add_word(f" {TAG} ", (len(TAG) + 1, "", False))
    found.make_automaton()
    return found


def scan(text: str, phrases) -> dict:
    """What :func:`find_licenses` returns for one text, but for its identifier."""
    words = text.encode("utf-8", "surrogatepass").translate(WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, freedom, at, n, tagged = [], set(), set(), [], 0, 0, False
    for end, (length, label, is_base) in phrases.iter(line):
        if not label:
            tagged = True
            continue
        labels.add(label)
        freedom.append(FREEDOM[label])
        if is_base:
            start = end - length
            n, at = n + line.count(" ", at, start), start
            starts.append(n)
            base.add(label)
    for value in filter(None, map(evaluate, TAG_LINE.findall(text) if tagged else [])):
        labels |= value[0]
        freedom.append(value[1])
    return {"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": min(freedom, default=0.5)}


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that each text states: one row per input row.

    Words are runs of ASCII letters and digits, case aside, and of all characters beyond
    ASCII. Returns doc_id, n_words, n_base (places of base phrases), first_word and last_word
    (their smallest and largest word position, else null), base_labels, labels (all, tags and
    further notices too) and score: how freely the text may be used, by its strictest licence,
    from 0 to 1, and 0.5 where it states none. Null texts are empty.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                        ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = automaton()
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": i} | scan(t.as_py(), phrases) for i, t in zip(batch.column(0).to_pylist(), batch.column(1))], schema)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), filled(text_col).alias("text"))
    return rows.mapInArrow(find, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                                 "base_labels string, labels string, score double")
