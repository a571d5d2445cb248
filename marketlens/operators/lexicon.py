"""Lexicon sentiment of documents.

Each document is split on white space; a token matches a lexicon word when,
lower-cased, it equals the word as is or with leading and trailing ASCII
punctuation removed (the as-is match wins). The valences of matching tokens
are summed, every occurrence counted, and normalised to
``s / sqrt(s^2 + alpha)``; a document with no match scores 0.

Plan: tokens are exploded next to a per-row id, matched against the lexicon
with a join that Spark chooses by the lexicon's size, and summed per row id. All tokens of a row sit in the same partition, so the
partial aggregate reduces each document to one row before the only shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sentiment import polarity_label

#: White space that separates tokens (the characters Python's str.split uses).
WHITESPACE_CLASS = (r"[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

#: The 32 ASCII punctuation characters stripped from token edges.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_PUNCT_CLASS = "[" + "".join("\\" + c if c in "\\[]^-" else c for c in ASCII_PUNCTUATION) + "]"
EDGE_PUNCTUATION_PATTERN = f"^{_PUNCT_CLASS}+|{_PUNCT_CLASS}+$"

def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """``w, v``: lower-cased words with the mean valence of their entries.

    Spark chooses the join by the lexicon's size.
    """
    return lexicon.groupBy(F.lower("word").alias("w")).agg(F.avg("valence").alias("v"))


def tokens(text: Column) -> Column:
    """White-space tokens of a text, case kept (null reads as empty)."""
    parts = F.split(F.coalesce(text, F.lit("")), WHITESPACE_CLASS)
    return F.filter(parts, lambda t: t != "")


def strip_edge_punctuation(token: Column) -> Column:
    return F.regexp_replace(token, EDGE_PUNCTUATION_PATTERN, "")


def _match(exploded: DataFrame, lex: DataFrame) -> DataFrame:
    """Add ``v``: the valence of ``tok`` as is, else of ``stripped``."""
    as_is = lex.select(F.col("w").alias("tok"), F.col("v").alias("_v1"))
    bare = lex.select(F.col("w").alias("stripped"), F.col("v").alias("_v2"))
    joined = exploded.join(as_is, "tok", "left").join(bare, "stripped", "left")
    return joined.withColumn("v", F.coalesce("_v1", "_v2")).drop("_v1", "_v2")


def _compound(s: Column, n: Column, alpha: float) -> Column:
    return F.when(n == 0, F.lit(0.0)).otherwise(s / F.sqrt(s * s + F.lit(alpha)))


def lexicon_sentiment(docs: DataFrame, lexicon: DataFrame, id_col: str = "news_id",
                      text_col: str = "description", alpha: float = 15.0) -> DataFrame:
    """``id, compound, label`` per document row."""
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                       F.transform(tokens(F.col(text_col)), F.lower).alias("_toks"))
    exploded = rows.select("_row", "_id", F.explode_outer("_toks").alias("tok"))
    exploded = exploded.withColumn("stripped", strip_edge_punctuation(F.col("tok")))
    matched = _match(exploded, lexicon_table(lexicon))
    per_row = matched.groupBy("_row", "_id").agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    out = per_row.select(F.col("_id").alias(id_col), _compound(F.col("s"), F.col("n"), alpha).alias("compound"))
    return out.withColumn("label", polarity_label("compound"))


# Rule-based scoring (Hutto and Gilbert, ICWSM 2014) -------------------------

#: Negation words: a lexicon word within three tokens after one of these has
#: its valence scaled by NEGATION_SCALAR.
NEGATIONS = (
    "aint", "arent", "cannot", "cant", "couldnt", "darent", "didnt", "doesnt",
    "ain't", "aren't", "can't", "couldn't", "daren't", "didn't", "doesn't",
    "dont", "hadnt", "hasnt", "havent", "isnt", "mightnt", "mustnt", "neither",
    "don't", "hadn't", "hasn't", "haven't", "isn't", "mightn't", "mustn't",
    "neednt", "needn't", "never", "none", "nope", "nor", "not", "nothing", "nowhere",
    "oughtnt", "shant", "shouldnt", "uhuh", "wasnt", "werent",
    "oughtn't", "shan't", "shouldn't", "uh-uh", "wasn't", "weren't",
    "without", "wont", "wouldnt", "won't", "wouldn't", "rarely", "seldom", "despite",
)

#: Degree words that raise the intensity of the following lexicon word.
BOOSTERS_UP = (
    "absolutely", "amazingly", "awfully", "completely", "considerable", "considerably",
    "decidedly", "deeply", "effing", "enormous", "enormously", "entirely", "especially",
    "exceptional", "exceptionally", "extreme", "extremely", "fabulously", "flipping", "flippin",
    "frackin", "fracking", "fricking", "frickin", "frigging", "friggin", "fully", "fuckin",
    "fucking", "fuggin", "fugging", "greatly", "hella", "highly", "hugely", "incredible",
    "incredibly", "intensely", "major", "majorly", "more", "most", "particularly", "purely",
    "quite", "really", "remarkably", "so", "substantially", "thoroughly", "total", "totally",
    "tremendous", "tremendously", "uber", "unbelievably", "unusually", "utter", "utterly", "very",
)

#: Degree words that lower the intensity of the following lexicon word.
BOOSTERS_DOWN = (
    "almost", "barely", "hardly", "kind of", "kinda", "kindof", "kind-of", "less", "little",
    "marginal", "marginally", "occasional", "occasionally", "partly", "scarce", "scarcely",
    "slight", "slightly", "somewhat", "sort of", "sorta", "sortof", "sort-of",
)

#: After "never", these words praise more ("never so good"), and "without doubt" denies nothing.
NEVER_SO, NEVER_SO_SCALAR = ("so", "this"), 1.25

#: Phrases whose lexicon words take the phrase's valence instead of their own.
IDIOMS = {
    "the shit": 3.0, "the bomb": 3.0, "bad ass": 1.5, "badass": 1.5, "bus stop": 0.0, "yeah right": -2.0,
    "kiss of death": -1.5, "to die for": 3.0, "beating heart": 3.1, "broken heart": -2.9,
}

#: "least" denies the word behind it ("least happy"), but not after one of these.
LEAST_AFTER = ("at", "very")

#: Constants of the method: degree-word step, capitals step, negation scale,
#: per-mark emphasis of "!" (at most four) and of "?" (two or three; 0.96 above).
BOOSTER_STEP = 0.293
CAPS_STEP = 0.733
NEGATION_SCALAR = -0.74
EXCLAIM_STEP = 0.292
QUESTION_STEP = 0.18
QUESTION_MAX = 0.96


def _sign(x: Column) -> Column:
    return F.when(x > 0, F.lit(1.0)).when(x < 0, F.lit(-1.0)).otherwise(F.lit(0.0))


def phrase_values(words: str, phrases: dict[str, float]) -> Column:
    """For each word of an array of lower-case words, the value of a phrase that it is part of, or null.

    Texts without any of the phrases' words in a row are passed over.
    """
    values = F.create_map(*[F.lit(x) for item in phrases.items() for x in item])
    longest = max(len(p.split()) for p in phrases)

    def value(_: Column, i: Column) -> Column:
        found = []
        for length in range(longest, 0, -1):
            for before in range(length):
                run = F.concat_ws(" ", *[F.get(words, i + (k - before)) for k in range(length)])
                found.append(F.try_element_at(values, run))
        return F.coalesce(*found)

    text = F.concat(F.lit(" "), F.array_join(words, " ", ""), F.lit(" "))
    some = reduce(Column.__or__, [F.contains(text, F.lit(f" {p} ")) for p in phrases])
    return F.when(some, F.transform(words, value)).otherwise(F.transform(words, lambda _: F.lit(None).cast("double")))


def rule_based_sentiment(docs: DataFrame, lexicon: DataFrame, id_col: str = "news_id",
                         text_col: str = "description", alpha: float = 15.0) -> DataFrame:
    """``id, compound, label`` with the rule-based heuristics: capitals,
    degree words (also of two words, as "kind of") and negation within three
    preceding tokens, "least", idioms, contrast around "but", and "!"/"?" emphasis. Each negation
    counts, so two of them mostly cancel out.

    The context of each token (capitals, degree steps, negation, contrast)
    needs only the document's own token array and the small fixed word lists
    above, so it is computed row-locally; the lexicon match then uses the
    same hash join and per-row aggregation as :func:`lexicon_sentiment`.
    """
    boost = F.create_map(*[x for w in BOOSTERS_UP for x in (F.lit(w), F.lit(BOOSTER_STEP))],
                         *[x for w in BOOSTERS_DOWN for x in (F.lit(w), F.lit(-BOOSTER_STEP))])
    negs = F.array(*[F.lit(w) for w in NEGATIONS])
    text = F.coalesce(F.col(text_col), F.lit(""))

    def is_caps(t):
        return (t == F.upper(t)) & (t != F.lower(t))

    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                       text.alias("_text"), tokens(text).alias("_raw"))
    rows = rows.select("_row", "_id", "_text", "_raw",
                       F.transform("_raw", strip_edge_punctuation).alias("_w"))
    cap_diff = F.exists("_w", is_caps) & ~F.forall("_w", is_caps)
    rows = rows.select("_row", "_id", "_text", "_raw", "_w", cap_diff.alias("_capdiff"),
                       F.transform("_w", F.lower).alias("_low"))
    capdiff = F.col("_capdiff")
    step = F.transform("_low", lambda w, i: F.coalesce(
        F.try_element_at(boost, w), F.try_element_at(boost, F.concat(F.coalesce(F.get("_low", i - 1), F.lit("")), F.lit(" "), w)),
        F.lit(0.0)))
    loud = F.transform("_w", is_caps)
    # A degree word written in capitals (in mixed-case text) pushes harder.
    step = F.zip_with(step, loud, lambda st, c: F.when((st != 0) & capdiff & c, st + _sign(st) * CAPS_STEP)
                      .otherwise(st))

    def negation(distance: int) -> Column:
        """By what each token multiplies the valence of the word ``distance`` tokens on."""
        def factor(w, i):
            between = [F.coalesce(F.get("_low", i + k), F.lit("")) for k in range(1, distance)]
            so = reduce(Column.__or__, [b.isin(*NEVER_SO) for b in between], F.lit(False))
            doubt = reduce(Column.__or__, [b == "doubt" for b in between], F.lit(False))
            least = (w == "least") & ~F.coalesce(F.get("_low", i - 1), F.lit("")).isin(*LEAST_AFTER) if distance == 1 else F.lit(False)
            return (F.when(least, F.lit(NEGATION_SCALAR)).when((w == "never") & so, F.lit(NEVER_SO_SCALAR)).when((w == "without") & doubt, F.lit(1.0))
                    .when(F.array_contains(negs, w), F.lit(NEGATION_SCALAR)).otherwise(F.lit(1.0)))
        return F.transform("_low", factor)

    rows = rows.select("_row", "_id", "_text", "_raw", "_low", capdiff.alias("_capdiff"),
                       step.alias("_step"), loud.alias("_loud"), *[negation(k).alias(f"_neg{k}") for k in (1, 2, 3)])
    n = F.size("_low")

    def shifted(col, k, fill):
        # Element i of the result is element i - k of the input (fill before the start).
        return F.slice(F.concat(F.array_repeat(fill, k), F.col(col)), 1, n)

    zipped = F.arrays_zip(
        F.transform("_raw", F.lower).alias("tok"),
        # In "kind of" the first word is no praise.
        F.transform("_low", lambda w, i: F.when((w == "kind") & (F.get("_low", i + 1) == "of"), F.lit("kind of")).otherwise(w))
        .alias("stripped"),
        F.col("_loud").alias("loud"), phrase_values("_low", IDIOMS).alias("idiom"),
        *[shifted("_step", k, F.lit(0.0)).alias(f"s{k}") for k in (1, 2, 3)],
        *[shifted(f"_neg{k}", k, F.lit(1.0)).alias(f"n{k}") for k in (1, 2, 3)])
    bangs = F.least(F.char_length("_text") - F.char_length(F.replace("_text", F.lit("!"), F.lit(""))), F.lit(4))
    qs = F.char_length("_text") - F.char_length(F.replace("_text", F.lit("?"), F.lit("")))
    q_emph = F.when(qs > 3, F.lit(QUESTION_MAX)).when(qs > 1, qs * QUESTION_STEP).otherwise(F.lit(0.0))
    exploded = rows.select("_row", "_id", (bangs * EXCLAIM_STEP + q_emph).alias("_emph"), "_capdiff",
                           F.array_position("_low", "but").alias("_but"),
                           F.posexplode_outer(zipped).alias("_pos", "c"))
    caps = F.when(F.col("_capdiff") & F.col("c.loud"), F.lit(CAPS_STEP)).otherwise(F.lit(0.0))
    adj = caps + F.col("c.s1") + F.col("c.s2") * 0.95 + F.col("c.s3") * 0.9
    negated = F.col("c.n1") * F.col("c.n2") * F.col("c.n3")
    pos = F.col("_pos") + 1
    contrast = (F.when(F.col("_but") == 0, 1.0).when(pos < F.col("_but"), 0.5)
                .when(pos > F.col("_but"), 1.5).otherwise(1.0))
    tok = F.when(F.col("c.stripped") != "kind of", F.col("c.tok"))
    exploded = exploded.select("_row", "_id", "_emph", tok.alias("tok"),
                               F.col("c.stripped").alias("stripped"), F.col("c.idiom").alias("idiom"), adj.alias("adj"),
                               negated.alias("neg"), contrast.alias("contrast"))
    matched = _match(exploded, lexicon_table(lexicon))
    base = F.when(F.col("v").isNotNull(), F.coalesce("idiom", "v"))
    v = (base + _sign(base) * F.col("adj"))
    v = v * F.col("neg") * F.col("contrast")
    per_row = matched.groupBy("_row", "_id").agg(F.sum(F.when(base.isNotNull(), v)).alias("s"),
                                                 F.count("v").alias("n"), F.first("_emph").alias("emph"))
    s_ = F.col("s")
    total = F.when(s_ > 0, s_ + F.col("emph")).when(s_ < 0, s_ - F.col("emph")).otherwise(s_)
    compound = F.when(F.col("n") == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), total / F.sqrt(total * total + F.lit(alpha)))))
    out = per_row.select(F.col("_id").alias(id_col), compound.alias("compound"))
    return out.withColumn("label", polarity_label("compound"))
