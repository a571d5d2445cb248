"""Sentiment label rules and the logits-to-label step, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The model's class names, in logit order.
MODEL_LABELS = ("positive", "negative", "neutral")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def sentiment_band(score: Column | str) -> Column:
    """The provider's five-band label of a sentiment score.

    ``<= -0.35`` Bearish, ``<= -0.15`` Somewhat-Bearish, ``< 0.15`` Neutral,
    ``< 0.35`` Somewhat-Bullish, otherwise Bullish; a null score stays null.
    """
    s = _c(score)
    return (F.when(s.isNull(), F.lit(None).cast("string"))
            .when(s <= -0.35, "Bearish")
            .when(s <= -0.15, "Somewhat-Bearish")
            .when(s < 0.15, "Neutral")
            .when(s < 0.35, "Somewhat-Bullish")
            .otherwise("Bullish"))


def polarity_label(compound: Column | str) -> Column:
    """POSITIVE above 0.05, NEGATIVE below -0.05, otherwise NEUTRAL."""
    c = _c(compound)
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(c > 0.05, "POSITIVE")
            .when(c < -0.05, "NEGATIVE")
            .otherwise("NEUTRAL"))


def letter_count_logits(text: Column | str) -> Column:
    """Stand-in model logits: counts of ``a``, ``e`` and ``o`` in the
    lower-cased text (null reads as empty). Deterministic and reproducible in
    SQL, it exercises batching, alignment and the softmax; it says nothing
    about sentiment."""
    t = F.lower(F.coalesce(_c(text), F.lit("")))
    n = F.char_length(t)
    return F.array(*[(n - F.char_length(F.replace(t, F.lit(ch), F.lit("")))).cast("long")
                     for ch in ("a", "e", "o")])


def label_from_logits(logits: Column | str) -> tuple[Column, Column]:
    """Label and softmax confidence of three class logits.

    The label is the class of the largest logit, the lowest index on ties; the
    confidence is ``1 / sum(exp(x_i - max))``, which cannot overflow and lies
    in [1/3, 1]. A null logits array gives nulls.
    """
    arr = F.transform(_c(logits), lambda x: x.cast("double"))
    top = F.array_max(arr)
    idx = F.array_position(arr, top)
    # Spelled as a CASE: element_at over a literal array with a null index
    # does not reliably give null.
    label = F.when(idx == 1, MODEL_LABELS[0]).when(idx == 2, MODEL_LABELS[1]).when(idx == 3, MODEL_LABELS[2])
    denom = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
    score = F.lit(1.0) / denom
    return label, score
