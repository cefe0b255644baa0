"""Runnable jobs over a folder of landed tables: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the tables it needs (``market_events``, ``exchange_frames``,
``market_trades``, ``price_predictions``, ``keyed_messages``) from
``tables_dir``, runs one operator chain and returns the result lazily.  Jobs
that store something write under the session's shared work folder
(``spark.checkpoint.dir``) and return what they stored.
"""

from __future__ import annotations

import hashlib

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import timefmt as TF
from ticklake.operators import enrich as E
from ticklake.operators import features as FT
from ticklake.operators import cross_venue, feeds, history, lookups, signals, summary, upsert
from ticklake.plans import evaluation, feature_store, ingest, store
from ticklake.plans import model as M
from ticklake.plans import training
from ticklake.session import ensure_checkpoint_dir, shared_root, work_dir
from ticklake.sources import tables, topic

# Parameters of the example lookups: the busiest stored symbol and one day.
EXAMPLE_SYMBOL = "BTC-USD"
EXAMPLE_DAY = "2025-06-10"


# ---------------------------------------------------------------- raw frames

def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.exchange_frames(spark, tables_dir)


def normalize_binance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binance force orders: one liquidation per frame that carries data.o."""
    return feeds.normalize_venue(_frames(spark, tables_dir), "binance")


def normalize_bybit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bybit liquidation-topic frames: one liquidation each."""
    return feeds.normalize_venue(_frames(spark, tables_dir), "bybit")


def normalize_okx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OKX liquidation-orders: one liquidation per detail of every data item."""
    return feeds.normalize_venue(_frames(spark, tables_dir), "okx")


def normalize_kraken(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kraken trade channel: one trade per data element; bad elements alone rejected."""
    return feeds.normalize_venue(_frames(spark, tables_dir), "kraken")


def normalize_coinbase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coinbase market_trades: one trade per trade of every events element."""
    return feeds.normalize_venue(_frames(spark, tables_dir), "coinbase")


def unified_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All five venues in one typed feed with lower-cased exchange and side and a kind."""
    return feeds.unified_feed(_frames(spark, tables_dir))


def frame_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames and frame elements the venue rules reject, with one reason each."""
    return feeds.frame_rejects(_frames(spark, tables_dir))


def encode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events as topic records: symbol key bytes, six-field JSON value."""
    records = topic.encode(feeds.unified_feed(_frames(spark, tables_dir)))
    return records.select("frame_id", "outer_pos", "inner_pos", "key", "value")


def frames_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw frames to per-symbol daily statistics, with no topic in between."""
    trades = ingest.frames_to_trades(_frames(spark, tables_dir))
    return summary.trade_daily_summary(trades).select(*summary.SUMMARY_COLUMNS)


def frames_to_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw frames to enriched trade rows, stored by day and symbol with their rejects."""
    root = work_dir(spark, "frame-trades")
    return ingest.store_frame_trades(spark, _frames(spark, tables_dir), f"{root}/trades", f"{root}/rejects")


# ---------------------------------------------------------------- event topic

def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.market_events(spark, tables_dir)


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = topic.distinct_records(_events(spark, tables_dir)).select("partition", "offset", "value")
    return topic.decoded_events(records)


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic values decoded into the six typed event fields."""
    return _decoded(spark, tables_dir)


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records that do not decode, with the reason."""
    records = topic.distinct_records(_events(spark, tables_dir)).select("partition", "offset", "value")
    return topic.decode_rejects(records)


def notional_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price times quantity of each decoded event, exact, half-up to 2 places."""
    return E.with_notional(_decoded(spark, tables_dir)).select(
        "partition", "offset", "price", "quantity", "notional_value"
    )


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """13-digit epoch-millisecond times rewritten as UTC ISO text; others unchanged."""
    return _decoded(spark, tables_dir).select(
        "partition", "offset", "timestamp", TF.iso_millis(F.col("timestamp")).alias("iso_time")
    )


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event-time text of each decoded event parsed to a UTC instant."""
    return E.with_event_time(_decoded(spark, tables_dir)).select("partition", "offset", "timestamp", "event_time")


def drop_bad_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded events whose time parses; the dropped count is the observation ``drop_bad_times``."""
    timed = E.with_event_time(_decoded(spark, tables_dir)).observe(
        "drop_bad_times", F.count_if(F.col("event_time").isNull()).alias("dropped")
    )
    return timed.filter(F.col("event_time").isNotNull()).select("partition", "offset", "event_time")


def partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC trading day and storage key symbol#day of each timed event."""
    timed = E.with_event_time(_decoded(spark, tables_dir)).filter(F.col("event_time").isNotNull())
    day = E.trade_day(F.col("event_time"))
    return timed.select(
        "partition", "offset", "symbol", day.alias("trade_date"), E.storage_key(F.col("symbol"), day).alias("trade_partition")
    )


def trade_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable, unique, time-sorted trade ids from the source position."""
    timed = E.with_event_time(_decoded(spark, tables_dir)).filter(F.col("event_time").isNotNull())
    return timed.select(
        "partition",
        "offset",
        E.trade_id(F.col("event_time"), F.col("exchange"), E.position_token(topic.POSITION)).alias("trade_id"),
    )


def _trade_table_dir(spark: SparkSession, tables_dir: str) -> str:
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/ticklake/trade-table-{tag}"


def write_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode, enrich and store every topic event by day and symbol; return the table."""
    root = _trade_table_dir(spark, tables_dir)
    return ingest.write_trades(spark, _events(spark, tables_dir), f"{root}/trades", f"{root}/rejects")


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record the trade ingest does not store, with the reason."""
    return ingest.ingest_rejects(_events(spark, tables_dir))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each ingest stage: landed, records, decoded, rejected, bad_time, written."""
    return ingest.row_counts(_events(spark, tables_dir))


def topic_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13-input training table from the topic's trades, safe for hot symbols."""
    featured = store.featured_trades(_topic_trades_once(spark, tables_dir))
    return featured.filter(FT.train_ok(schemas.MODEL_INPUTS)).select(
        "partition", "offset", "symbol", "event_time", *schemas.MODEL_INPUTS[:12], "side_numeric", "label"
    )


def refresh_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's training table, brought up to date by one delivery per day of broker time."""
    root = work_dir(spark, "feature-store")
    events = _events(spark, tables_dir)
    arrived = events.groupBy("partition", "offset").agg(
        F.first("value").alias("value"), TF.utc_date(F.first("timestamp")).alias("delivered_on"))
    trades = ingest.trades_of(ingest.classify(arrived), "delivered_on")
    trades.write.partitionBy("delivered_on").parquet(f"{root}/deliveries")
    landed = spark.read.schema(trades.schema).parquet(f"{root}/deliveries")
    features = feature_store.FeatureStore(spark, f"{root}/features")
    for (day,) in sorted(landed.select("delivered_on").distinct().collect()):
        features.deliver(int(day.strftime("%Y%m%d")), landed.where(F.col("delivered_on") == F.lit(day)))
    return features.table()


def cross_venue_price_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per asset and minute, the widest gap between venues' volume-weighted prices."""
    return signals.cross_venue_price_gap(ingest.topic_trades(_events(spark, tables_dir)))


def liquidation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and 5 minutes, liquidations against the trailing hour, with an alert flag."""
    return signals.liquidation_alerts(ingest.topic_trades(_events(spark, tables_dir)))


def _topic_trades_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's trades, decoded once and kept on shared storage for plans that read them repeatedly."""
    ensure_checkpoint_dir(spark)
    trades = ingest.topic_trades(_events(spark, tables_dir))
    return trades.select("partition", "offset", "exchange", "symbol", "side", "price", "quantity", "notional_value", "event_time").checkpoint()


def time_synced_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every market event with the latest price of its asset on all five venues at that moment."""
    return cross_venue.time_synced_feed(_topic_trades_once(spark, tables_dir))


def liquidation_cascades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of liquidations that sweep one asset across venues, and its traded price around each."""
    return cross_venue.liquidation_cascades(_topic_trades_once(spark, tables_dir))


def market_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every symbol stands: last price and the last 24 hours, from the stored trade table."""
    root = work_dir(spark, "overview")
    ingest.write_trades(spark, _events(spark, tables_dir), f"{root}/trades", f"{root}/rejects")
    return store.market_overview(spark, f"{root}/trades")


# ---------------------------------------------------------------- stored trades

def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.market_trades(spark, tables_dir)


def scan_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored trade item exactly as stored."""
    return history.scan_trades(_stored(spark, tables_dir))


def load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trades as typed history, skipping items with a missing field or bad number."""
    return history.load_history(_stored(spark, tables_dir))


def training_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether at least 500 stored items exist to train on."""
    return history.training_gate(_stored(spark, tables_dir), M.MIN_TRAINING_ROWS)


def limit_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1,000 stored trades by event time, then trade id."""
    return lookups.limit_trades(_stored(spark, tables_dir))


def trades_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored trades of one symbol over all days."""
    return lookups.trades_by_symbol(_stored(spark, tables_dir), EXAMPLE_SYMBOL)


def trades_by_symbol_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trades of one symbol on one day, ranked by trade id."""
    return lookups.trades_by_symbol_day(_stored(spark, tables_dir), EXAMPLE_SYMBOL, EXAMPLE_DAY)


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and UTC day statistics of the stored trades."""
    return summary.stored_daily_summary(_stored(spark, tables_dir))


def _featured(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.featured_trades(_stored(spark, tables_dir), skew_safe=True)


def side_sign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade side as a number: buy 1.0, sell -1.0, else 0.0."""
    return FT.with_side_numeric(load_history(spark, tables_dir)).select("trade_id", "side", "side_numeric")


def _series_select(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return _featured(spark, tables_dir).select("trade_id", "symbol", "event_time", *cols)


def price_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price 1, 3 and 5 ticks earlier in the symbol's series."""
    return _series_select(spark, tables_dir, "price", "price_lag_1", "price_lag_3", "price_lag_5")


def price_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fractional change against the price 1 and 3 ticks earlier."""
    return _series_select(spark, tables_dir, "price_change_1", "price_change_3")


def rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing mean price over 6 and 11 ticks."""
    return _series_select(spark, tables_dir, "rolling_avg_5", "rolling_avg_10")


def rolling_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing quantity over 6 ticks."""
    return _series_select(spark, tables_dir, "rolling_vol_5")


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing sample standard deviation of price over 6 ticks."""
    return _series_select(spark, tables_dir, "volatility_5")


def forward_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price 5 ticks later, the training target."""
    return _series_select(spark, tables_dir, "label").withColumn("horizon_ticks", F.lit(FT.HORIZON_TICKS).cast("int"))


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which series rows can train and which can be scored."""
    return _featured(spark, tables_dir).select(
        "trade_id",
        FT.train_ok(schemas.MODEL_INPUTS).alias("train_ok"),
        FT.score_ok().alias("score_ok"),
    )


def feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete training rows: 13 window inputs and the 5-tick label."""
    return history.feature_table(_stored(spark, tables_dir), skew_safe=True)


# ---------------------------------------------------------------- model

def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 inputs of each training row as one vector in fixed order."""
    return M.assembled_array(feature_table(spark, tables_dir)).select("trade_id", "features", "label")


def train_validation_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """80/20 seeded random split of the training table."""
    return M.random_split(feature_table(spark, tables_dir)).select("trade_id", "split")


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest 80% train, the rest validate; labels past the cutoff dropped from training."""
    featured = _featured(spark, tables_dir).filter(FT.train_ok(schemas.MODEL_INPUTS)).persist()
    return M.chronological_split(featured).select("trade_id", "split", "cutoff")


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inputs centred and scaled with training-split statistics."""
    rows = M.assemble(M.random_split(feature_table(spark, tables_dir)))
    scaler = M.scaler_model(rows.filter(F.col("split") == "train"))
    return scaler.transform(rows).select("trade_id", "split", vector_to_array("scaled").alias("scaled"))


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R-squared of a last-price predictor against the 5-tick label."""
    rows = feature_table(spark, tables_dir).withColumn("prediction", F.col("price"))
    return M.regression_metrics(rows)


def _registry(spark: SparkSession, tables_dir: str) -> M.ModelRegistry:
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return M.ModelRegistry(spark, f"{shared_root(spark)}/ticklake/models-{tag}")


def _train(spark: SparkSession, tables_dir: str):
    """Fit, report validation metrics and save a new version; None below the gate."""
    return training.train_and_publish(_stored(spark, tables_dir), _registry(spark, tables_dir))


def train_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the pooled GBT model; predictions for every training-table row."""
    trained = _train(spark, tables_dir)
    if trained is None:
        return spark.createDataFrame([], "trade_id string, split string, label double, prediction double")
    return trained.model.transform(trained.rows).select("trade_id", "split", "label", "prediction")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a new version, load the newest complete one, and predict with both."""
    trained = _train(spark, tables_dir)
    if trained is None:
        return spark.createDataFrame([], "trade_id string, version string, prediction_saved double, prediction_loaded double")
    rows, fitted = trained.rows, trained.model
    version, loaded = _registry(spark, tables_dir).load_newest(fallback=fitted)
    saved = fitted.transform(rows).select("trade_id", F.col("prediction").alias("prediction_saved"))
    again = loaded.transform(rows).select("trade_id", F.col("prediction").alias("prediction_loaded"))
    return saved.join(again, "trade_id").select(
        "trade_id", F.lit(version).alias("version"), "prediction_saved", "prediction_loaded"
    )


def walk_forward_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The price model refitted before each week on what was known then, measured on that week."""
    ensure_checkpoint_dir(spark)
    return evaluation.walk_forward(_featured(spark, tables_dir).checkpoint())


def _newest_model(spark: SparkSession, tables_dir: str):
    registry = _registry(spark, tables_dir)
    version, loaded = registry.load_newest()
    if loaded is None:
        trained = _train(spark, tables_dir)
        if trained is None:
            return None
        trained.rows.unpersist()
        version, loaded = registry.load_newest(fallback=trained.model)
    return loaded


def score_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every scoreable stored trade with the newest model version."""
    model = _newest_model(spark, tables_dir)
    if model is None:
        return spark.createDataFrame([], "trade_id string, symbol string, exchange string, timestamp string, price double, prediction double")
    rows = M.scoring_rows(_featured(spark, tables_dir))
    return M.score(model, rows).select("trade_id", "symbol", "exchange", "timestamp", "price", "prediction")


def write_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write stand-in predictions (previous price) to the prediction table; return it."""
    featured = _featured(spark, tables_dir)
    scored = featured.filter(FT.score_ok() & F.col("price_lag_1").isNotNull()).withColumn(
        "prediction", F.col("price_lag_1")
    )
    rows = M.prediction_rows(scored, F.col("event_time"))
    table = work_dir(spark, "predictions")
    M.write_prediction_batch(rows, table, 0)
    return M.read_prediction_table(spark, table).drop("batch_id")


# ---------------------------------------------------------------- predictions

def _predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.price_predictions(spark, tables_dir)


def list_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored prediction as stored."""
    return lookups.list_predictions(_predictions(spark, tables_dir))


def prediction_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct predicted symbols with counts and newest prediction time."""
    return lookups.prediction_symbols(_predictions(spark, tables_dir))


def latest_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's 50 newest predictions, newest first."""
    return lookups.latest_predictions(_predictions(spark, tables_dir))


def prediction_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions against the prices that followed, per symbol."""
    return evaluation.prediction_accuracy(_predictions(spark, tables_dir), _stored(spark, tables_dir))


# ---------------------------------------------------------------- keyed topic

def upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid JSON message per id of the keyed topic."""
    return upsert.upsert_by_id(tables.keyed_messages(spark, tables_dir))


def upsert_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed-topic messages the upsert skips, with the reason."""
    return upsert.upsert_rejects(tables.keyed_messages(spark, tables_dir))


# ---------------------------------------------------------------- streams
#
# Stream jobs read the landed table files of ``tables_dir`` as a file stream,
# run to the end of the available input (``availableNow``) with checkpointed
# progress, and return what the stream wrote.  In production the same start
# functions run with a 30-second processing-time trigger, or on Kafka.

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _topic_stream(spark: SparkSession, tables_dir: str):
    from ticklake.streaming import common as C

    return C.table_stream(spark, tables_dir, "market_events", schemas.TOPIC_RECORD)


def read_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic as a stream from the earliest record; one row per distinct record."""
    from ticklake.streaming import ingest as SI

    root = work_dir(spark, "event-records")
    _run(SI.start_record_log(_topic_stream(spark, tables_dir), root, available_now=True))
    return SI.read_records(spark, root)


def _streamed_ingest(spark: SparkSession, tables_dir: str) -> str:
    from ticklake.streaming import ingest as SI

    root = work_dir(spark, "stream-ingest")
    _run(SI.start_ingest(_topic_stream(spark, tables_dir), root, available_now=True))
    return root


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous topic ingest into the trade table; the table after the stream."""
    from ticklake.streaming import ingest as SI

    return SI.read_trades(spark, _streamed_ingest(spark, tables_dir))


def stream_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-symbol daily statistics maintained over the event stream."""
    from ticklake.streaming import ingest as SI

    return SI.read_summary(spark, _streamed_ingest(spark, tables_dir))


def stream_publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames normalised as they arrive and published as keyed topic records."""
    from ticklake.streaming import common as C
    from ticklake.streaming import ingest as SI

    root = work_dir(spark, "publish")
    frames = C.table_stream(spark, tables_dir, "exchange_frames", schemas.FRAME)
    _run(SI.start_publish(frames, root, available_now=True))
    return SI.read_published(spark, root)


def stream_upsert_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed upsert run as a stream; the newest record per id at the end."""
    from ticklake.streaming import common as C
    from ticklake.streaming import upserts as SU

    root = work_dir(spark, "upsert")
    messages = C.table_stream(spark, tables_dir, "keyed_messages", schemas.KEYED_MESSAGE)
    _run(SU.start_upsert(messages, root, available_now=True))
    return SU.read_upserts(spark, root)


def stream_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-side window features of the live topic, carrying each symbol's last 10 rows."""
    from ticklake.streaming import scoring as SS

    root = work_dir(spark, "stream-features")
    _run(SS.start_features(_topic_stream(spark, tables_dir), root, carry=True, available_now=True))
    return SS.read_features(spark, root)


def _stream_scores(spark: SparkSession, tables_dir: str, carry: bool) -> DataFrame:
    from ticklake.streaming import scoring as SS

    if _newest_model(spark, tables_dir) is None:
        return spark.createDataFrame([], schemas.PREDICTION)
    root = work_dir(spark, "stream-score")
    _run(SS.start_scoring(_topic_stream(spark, tables_dir), root, _registry(spark, tables_dir), carry=carry, available_now=True))
    return SS.read_predictions(spark, root)


def stream_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live scoring with the newest model, carrying recent rows across batches."""
    return _stream_scores(spark, tables_dir, carry=True)


def score_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live scoring with windows restarted in every micro-batch."""
    return _stream_scores(spark, tables_dir, carry=False)


def topic_to_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic, train on the stored trades, store predictions and report each symbol's day."""
    loop = store.MarketLoop(spark, work_dir(spark, "market"))
    loop.take_in(_topic_stream(spark, tables_dir))
    loop.predict()
    return loop.report()


def retrain_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One round of the periodic refit: a new version and its validation metrics."""
    import threading

    registry = _registry(spark, tables_dir)
    published = training.retrain_loop(spark, lambda: _stored(spark, tables_dir), registry, threading.Event(), rounds=1)
    if not published:
        return spark.createDataFrame([], "version string, n bigint, rmse double, mae double, r2 double")
    version, metrics = published[-1]
    return metrics.select(F.lit(version).alias("version"), "*")
