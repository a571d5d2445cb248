"""Piece ids of texts with long words equal those of the SentencePiece library."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from marketlens.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(MODEL)


def test_ids_equal_the_library(vocabulary):
    random.seed(4)
    # Made-up texts of mixed scripts, runs of one or two letters, and words around the length where the method changes.
    texts = ["".join(random.choices("abcdefgh  \n\t,.0123=漢字é🎉-", k=random.randrange(400))) for _ in range(500)]
    texts += ["x", "", "a\n", "=" * 3000, "ab" * 2000, "word" * 100, " " * 300 + "a" + " " * 90, "字" * 500]
    texts += ["the" * 16 + "t" * k for k in range(-2, 3)]
    model = SentencePieceProcessor(model_file=MODEL)
    assert pieces.encode_batch(texts, vocabulary, {}) == model.encode(texts)


def test_a_million_letters_without_blanks(vocabulary):
    random.seed(5)
    text = "".join(random.choices("abcdefghijklmnopqrstuvwxyz0123456789,", k=1_000_000))
    assert pieces.encode_batch([text], vocabulary, {}) == [SentencePieceProcessor(model_file=MODEL).encode(text)]
