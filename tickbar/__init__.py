"""tickbar: market price bars on Spark.

Builds one-minute OHLCV bars from trades, keeps vendor bar history clean,
encodes and decodes bars as JSON topic messages, fits and evaluates a
per-symbol next-close linear model, scores live bars with Structured
Streaming and answers trailing-window, latest-value and ad-hoc questions
about stored predictions.  Every operator is a DataFrame -> DataFrame
function keyed by symbol, so the same code runs on one symbol or millions.
"""

__version__ = "0.3.0"
