"""ticklake: crypto market-tick analytics on Spark.

Raw venue WebSocket frames and the keyed event topic are normalised into one
typed trade feed, stored by day and symbol, summarised per symbol and day,
turned into per-symbol window features, and used to train and apply a
gradient-boosted price model.  Every step is a ``DataFrame -> DataFrame``
function, so batch jobs and Structured Streaming queries share one code path.
"""

__version__ = "0.1.0"
