"""Declared schemas of the input tables and of the tables this library writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic records as the Kafka source delivers them.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Raw WebSocket frames as the collectors land them.
FRAME = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("venue", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

# The trade store as exported: every value is text.
STORED_TRADE = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("trade_id", "trade_partition", "exchange", "symbol", "side",
                 "price", "quantity", "notional_value", "timestamp")
])

# The prediction store as exported: every value is text.
STORED_PREDICTION = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("symbol", "predicted_at", "current_price", "predicted_price",
                 "predicted_in_minutes", "exchange", "timestamp")
])

# The keyed topic read by the generic upsert.
KEYED_MESSAGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The six fields of a market event on the topic.
EVENT = T.StructType([
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])
EVENT_FIELDS = tuple(EVENT.fieldNames())

# The trade table written from the topic, stored by trade_date and symbol.
TRADE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("notional_value", T.DoubleType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("trade_partition", T.StringType()),
    T.StructField("trade_id", T.StringType()),
])
TRADE_COLUMNS = tuple(TRADE.fieldNames())

# Trade rows made straight from raw frames, keyed by the frame position.
FRAME_TRADE = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("outer_pos", T.IntegerType()),
    T.StructField("inner_pos", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("side", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("notional_value", T.DoubleType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("trade_partition", T.StringType()),
    T.StructField("trade_id", T.StringType()),
])

# Rows that an ingest does not store, with the reason.
REJECT = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("value", T.StringType()),
])

# The prediction table this library writes.
PREDICTION = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("current_price", T.DoubleType()),
    T.StructField("predicted_price", T.DoubleType()),
    T.StructField("horizon_ticks", T.IntegerType()),
    T.StructField("predicted_at", T.TimestampType()),
])

# The 13 model inputs, in vector order.
MODEL_INPUTS = (
    "price", "quantity", "notional_value",
    "price_lag_1", "price_lag_3", "price_lag_5",
    "price_change_1", "price_change_3",
    "rolling_avg_5", "rolling_avg_10", "rolling_vol_5", "volatility_5",
    "side_numeric",
)
