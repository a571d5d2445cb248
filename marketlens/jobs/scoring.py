"""Scoring jobs: model enrichment, logits, text cleaning, bands and lexicon scores.

No model weights ship with the library. The enrichment jobs use a deterministic
letter-count stand-in; pass a scorer of your own to
:func:`marketlens.operators.enrich.enrich_sentiment`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.sentiment import label_from_logits as _label, letter_count_logits, sentiment_band as _band
from ..functions.text import sanitize_text as _sanitize
from ..operators import enrich, lexicon, scorers
from ..operators.news import news_rows as _news_rows
from ..session import run_folder
from ..sources.sinks import stored
from ..sources.tables import read_table
from .ingest import NEWS_ROWS_SQL


def enrich_sentiment(spark: SparkSession, base_dir: str, batch_size: int = 10) -> DataFrame:
    """News rows from the news topic, scored from their descriptions."""
    rows = _news_rows(read_table(spark, base_dir, "news_messages", cpu_bound=True))
    return enrich.enrich_sentiment(rows, scorers.letter_count_scorer, "description", batch_size)


def enrich_on_failure(spark: SparkSession, base_dir: str, batch_size: int = 10) -> DataFrame:
    """Enrichment against an unreachable scorer: every row kept, model columns null."""
    rows = _news_rows(read_table(spark, base_dir, "news_messages", cpu_bound=True))
    return enrich.enrich_sentiment(rows, scorers.failing_scorer, "description", batch_size)


def enrich_with_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrichment one text per call against a scorer that refuses some texts."""
    rows = _news_rows(read_table(spark, base_dir, "news_messages", cpu_bound=True))
    return enrich.enrich_sentiment(rows, scorers.fussy_letter_count_scorer, "description", 1)


def score_with_time_limit(spark: SparkSession, base_dir: str, limit: float = 1.0,
                          make_scorer: Callable = scorers.silent_letter_count_scorer) -> DataFrame:
    """News rows, each scored in a call of its own that is given up after ``limit`` seconds.

    The rows are kept in a folder of the run, with the identifiers of those whose call was
    given up or failed beside them.
    """
    out = run_folder(spark, "score-with-limit")
    rows = _news_rows(read_table(spark, base_dir, "news_messages", cpu_bound=True))
    scored = stored(enrich.enrich_sentiment(rows, make_scorer, "description", 1, limit), f"{out}/news")
    scored.where(F.col("finbert_sentiment").isNull()).select("news_id").write.parquet(f"{out}/given_up")
    return scored


def rescore_failed_news(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        make_scorer: Callable = scorers.letter_count_scorer, batch_size: int = 10) -> DataFrame:
    """The stored news with the articles scored whose scoring had failed, written to
    ``out_dir`` (by default a new folder of the run). All other rows stay as they are."""
    rows = enrich.rescore_failed(read_table(spark, base_dir, "news_articles"), make_scorer, "description", batch_size)
    return stored(rows, out_dir or f"{run_folder(spark, 'rescore-news')}/news")


def label_from_logits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stand-in logits of every stored article's description, with label and confidence."""
    news = read_table(spark, base_dir, "news_articles", cpu_bound=True)
    logits = letter_count_logits("description")
    label, score = _label(logits)
    return news.select("news_id", logits.alias("logits"), label.alias("label"), score.alias("score"))


def sanitize_text(spark: SparkSession, base_dir: str, escape_double: bool = False,
                  max_len: int | None = None) -> DataFrame:
    """Descriptions cleaned for a text model."""
    news = read_table(spark, base_dir, "news_articles", cpu_bound=True)
    return news.select("news_id", _sanitize("description", escape_double, max_len).alias("clean"))


def sentiment_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Provider band recomputed from the score, and whether the stored label agrees."""
    news = read_table(spark, base_dir, "news_articles", cpu_bound=True)
    band = _band("alphavantage_sentiment_score")
    return news.select("news_id", F.col("alphavantage_sentiment_score").alias("score"), band.alias("band"),
                       (band == F.col("alphavantage_sentiment")).alias("matches"))


def lexicon_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-valence lexicon score and label of every stored article's description."""
    return lexicon.lexicon_sentiment(read_table(spark, base_dir, "news_articles", cpu_bound=True),
                                     read_table(spark, base_dir, "sentiment_lexicon"))


def lexicon_sentiment_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule-based lexicon score with negation, degree words, capitals and emphasis."""
    return lexicon.rule_based_sentiment(read_table(spark, base_dir, "news_articles", cpu_bound=True),
                                        read_table(spark, base_dir, "sentiment_lexicon"))


STAND_IN_LABELS = """
, lg AS (
  SELECT *, lower(coalesce(description, '')) AS low FROM scored_input
), cnt AS (
  SELECT *, strlen(low) - strlen(replace(low, 'a', '')) AS la, strlen(low) - strlen(replace(low, 'e', '')) AS le,
            strlen(low) - strlen(replace(low, 'o', '')) AS lo FROM lg
), lab AS (
  SELECT *, CASE WHEN la >= le AND la >= lo THEN 'positive' WHEN le >= lo THEN 'negative' ELSE 'neutral' END AS label,
    1.0 / (exp(la - greatest(la, le, lo)) + exp(le - greatest(la, le, lo)) + exp(lo - greatest(la, le, lo))) AS score
  FROM cnt
)
"""

UNSCORED_COLUMNS = ("news_id, symbol, title, description, url, source, published_at, alphavantage_sentiment, "
                 "alphavantage_sentiment_score")

ENRICH_SENTIMENT_SQL = (f"WITH scored_input AS ({NEWS_ROWS_SQL})" + STAND_IN_LABELS
                        + f"SELECT {UNSCORED_COLUMNS}, label AS finbert_sentiment, score AS finbert_score FROM lab")

ENRICH_ON_FAILURE_SQL = NEWS_ROWS_SQL

ENRICH_WITH_FAILURES_SQL = (f"WITH scored_input AS ({NEWS_ROWS_SQL})" + STAND_IN_LABELS + f"""
SELECT {UNSCORED_COLUMNS},
  CASE WHEN description = '' OR contains(description, '!') THEN NULL ELSE label END AS finbert_sentiment,
  CASE WHEN description = '' OR contains(description, '!') THEN NULL ELSE score END AS finbert_score
FROM lab""")

SCORE_WITH_TIME_LIMIT_SQL = (f"WITH scored_input AS ({NEWS_ROWS_SQL})" + STAND_IN_LABELS + f"""
SELECT {UNSCORED_COLUMNS},
  CASE WHEN length(description) <= 3000 THEN label END AS finbert_sentiment,
  CASE WHEN length(description) <= 3000 THEN score END AS finbert_score
FROM lab""")

RESCORE_FAILED_NEWS_SQL = "WITH scored_input AS (SELECT * FROM news_articles)" + STAND_IN_LABELS + f"""
SELECT {UNSCORED_COLUMNS},
  CASE WHEN finbert_sentiment IS NULL OR finbert_score IS NULL THEN label ELSE finbert_sentiment END AS finbert_sentiment,
  CASE WHEN finbert_sentiment IS NULL OR finbert_score IS NULL THEN score ELSE finbert_score END AS finbert_score
FROM lab"""

LABEL_FROM_LOGITS_SQL = "WITH scored_input AS (SELECT * FROM news_articles)" + STAND_IN_LABELS + """
SELECT news_id, [la, le, lo]::BIGINT[] AS logits, label, score FROM lab
"""

SANITIZE_TEXT_SQL = r"""
SELECT news_id,
  regexp_replace(
    translate(
      trim(coalesce(description, ''),
           chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' '
           || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196)
           || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233)
           || chr(8239) || chr(8287) || chr(12288)),
      chr(8220) || chr(8221) || chr(8216) || chr(8217), '""' || chr(39) || chr(39)),
    '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]', '', 'g') AS clean
FROM news_articles
"""

SENTIMENT_BAND_SQL = """
WITH b AS (
  SELECT news_id, alphavantage_sentiment_score AS score, alphavantage_sentiment AS stored,
    CASE WHEN alphavantage_sentiment_score IS NULL THEN NULL
         WHEN alphavantage_sentiment_score <= -0.35 THEN 'Bearish'
         WHEN alphavantage_sentiment_score <= -0.15 THEN 'Somewhat-Bearish'
         WHEN alphavantage_sentiment_score < 0.15 THEN 'Neutral'
         WHEN alphavantage_sentiment_score < 0.35 THEN 'Somewhat-Bullish'
         ELSE 'Bullish' END AS band
  FROM news_articles
)
SELECT news_id, score, band, band = stored AS matches FROM b
"""

LEXICON_SENTIMENT_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS rid, news_id, lower(coalesce(description, '')) AS low FROM news_articles
), lex AS (
  SELECT lower(word) AS w, avg(valence) AS v FROM sentiment_lexicon GROUP BY 1
), toks AS (
  SELECT rid, unnest(regexp_split_to_array(low,
    '[\t\n\x0B\x0C\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS tok
  FROM docs
), m AS (
  SELECT t.rid, coalesce(l1.v, l2.v) AS v
  FROM toks t
  LEFT JOIN lex l1 ON l1.w = t.tok
  LEFT JOIN lex l2 ON l2.w = regexp_replace(t.tok, '^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$', '', 'g')
  WHERE t.tok <> ''
), s AS (
  SELECT rid, sum(v) AS s, count(v) AS n FROM m GROUP BY rid
), c AS (
  SELECT d.news_id, CASE WHEN coalesce(s.n, 0) = 0 THEN 0.0 ELSE s.s / sqrt(s.s * s.s + 15) END AS compound
  FROM docs d LEFT JOIN s ON d.rid = s.rid
)
SELECT news_id, compound,
  CASE WHEN compound > 0.05 THEN 'POSITIVE' WHEN compound < -0.05 THEN 'NEGATIVE' ELSE 'NEUTRAL' END AS label
FROM c
"""
