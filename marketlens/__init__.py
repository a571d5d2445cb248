"""marketlens: market-data and news-sentiment analytics on Spark.

The library turns raw broker messages and archived provider responses into
typed ticks, event-time OHLCV bars and scored news rows, and answers the
analytical views built on those tables (price rollups and changes, sentiment
breakdowns, summaries, top articles). Every function is a lazy
``DataFrame -> DataFrame`` or ``Column -> Column`` transformation, so the same
ingest code serves batch backfills and Structured Streaming jobs.
"""

__version__ = "0.1.0"
