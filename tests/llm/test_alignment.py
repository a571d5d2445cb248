"""Aligned tokenizers against a version that compares every pair of tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlens.llm import alignment

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made-up texts: empty, blank, with special tokens as text, many scripts, runs and characters that a tokenizer loses.
TEXTS = [None, "", " ", "  two  spaces ", "<|endoftext|> <s> <unk>", "plain words, and 1234 numbers!", "plain words", "a\r\nb\tc\n\n\n",
         "日本語のテキスト and emoji 🎉👍🏽", "Ελληνικά кириллица عربي", "a▁b", "=" * 5000, "ab" * 3000, " " * 4500 + "x", "\x00\x85é́",
         "don't we're I'LL", "plain words"]


def brute_force(texts):
    """Links of each text, from byte offsets where both tokenizers end."""
    a_model, b_model = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_model.encode_special_tokens = True
    raw_a = {i: raw for raw, i in alignment.ByteTokenizer(open(FILES[0], encoding="utf-8").read()).fast._mergeable_ranks.items()}
    found = []
    for text in texts:
        groups = []
        if text:
            a = a_model.encode(" " + text, add_special_tokens=False).ids
            b = b_model.encode(text)
            raw_b = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
                     for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
            if b"".join(raw_a[i] for i in a) == b"".join(raw_b) == (" " + text).encode():
                i = j = end_a = end_b = 0
                group = ([], [])
                while i < len(a) or j < len(b):
                    if end_a <= end_b and i < len(a):
                        end_a, i = end_a + len(raw_a[a[i]]), i + 1
                        group[0].append(a[i - 1])
                    else:
                        end_b, j = end_b + len(raw_b[j]), j + 1
                        group[1].append(b[j - 1])
                    if end_a == end_b:
                        groups.append(group)
                        group = ([], [])
        found.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in found]
    documents, best = Counter(pair for link in links for pair in link), defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for groups, link in zip(found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(link.values()),
               sum(n for pair, n in link.items() if documents[pair] == best[pair[0]]),
               sum(n * documents[pair] for pair, n in link.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "")


def test_alignment_equals_brute_force(spark):
    random.seed(5)
    letters = "aeinrst  .,-'\n0159éß漢🎉"
    texts = TEXTS + ["".join(random.choices(letters, k=random.randrange(300))) for _ in range(60)]
    docs = spark.createDataFrame([(None if i == 3 else i, t, "x", 7) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row string, pair int").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *FILES).collect()}
    assert got == {None if i == 3 else i: want for i, want in enumerate(brute_force(texts))}


def test_alignment_of_no_documents(spark):
    result = alignment.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *FILES)
    assert result.count() == 0


def test_ids_must_follow_merges():
    with pytest.raises(ValueError, match="order"):
        alignment.ByteTokenizer('{"model": {"vocab": {"a": 0, "b": 1, "ab": 2}, "merges": [["a", "b"]]}}')
