"""Scorer factories for :func:`marketlens.operators.enrich.enrich_sentiment`.

A scorer factory takes no arguments and returns ``score(texts) -> rows of
three logits`` (positive, negative, neutral). The factory runs once per
Python worker, so a real model is loaded once and reused across batches.
"""

from __future__ import annotations

import threading

import numpy as np


def letter_count_scorer():
    """Deterministic stand-in for a sentiment model: the logits of a text are
    the counts of ``a``, ``e`` and ``o`` in it, lower-cased. It exercises
    batching, alignment and the softmax without model weights; it says
    nothing about sentiment."""
    def score(texts):
        lowered = [t.lower() for t in texts]
        return np.array([[t.count("a"), t.count("e"), t.count("o")] for t in lowered], dtype=float)
    return score


def failing_scorer():
    """A scorer whose every call fails, as an unreachable model service does."""
    def score(texts):
        raise ConnectionError("scoring service unavailable")
    return score


def short_scorer():
    """A scorer that answers with one row fewer than it was sent."""
    inner = letter_count_scorer()

    def score(texts):
        return inner(texts)[:-1]
    return score


def fussy_letter_count_scorer():
    """The letter-count stand-in, except that a call fails when a text is
    empty or contains ``!`` (an input the service refuses)."""
    inner = letter_count_scorer()

    def score(texts):
        for t in texts:
            if t == "" or "!" in t:
                raise ValueError("text refused by the scoring service")
        return inner(texts)
    return score


def silent_letter_count_scorer():
    """The letter-count stand-in, except that a call with a text of over 3,000
    characters never answers, as an overloaded service does."""
    inner = letter_count_scorer()

    def score(texts):
        if any(len(t) > 3000 for t in texts):
            threading.Event().wait()
        return inner(texts)
    return score
