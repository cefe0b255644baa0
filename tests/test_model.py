"""Model steps: split, scaling, metrics, learnable series, version round trip, gate."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ticklake import jobs, schemas
from ticklake.operators import history
from ticklake.plans import model as M
from ticklake.plans import training


def _stored(spark, n, price=lambda i: 100 + 10 * math.sin(i / 50), symbol="BTC-USD"):
    rows = []
    start = datetime(2024, 1, 1)
    for i in range(n):
        ts = (start + timedelta(seconds=i)).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
        p, q = round(price(i), 6), float(1 + i % 5)
        rows.append((f"{ts}#okx#{i:05d}", f"{symbol}#2024-01-01", "okx", symbol, "buy" if i % 3 else "sell",
                     repr(p), repr(q), repr(round(p * q, 2)), ts))
    return spark.createDataFrame(rows, schemas.STORED_TRADE)


def test_random_split_is_seeded_and_balanced(spark, sf001):
    table = history.feature_table(spark.read.parquet(f"{sf001}/market_trades.parquet"))
    a = M.random_split(table).select("trade_id", "split")
    b = M.random_split(table.repartition(3)).select("trade_id", "split")
    assert a.exceptAll(b).count() == 0
    n = a.count()
    share = a.filter("split = 'train'").count() / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n)


def test_scaling_uses_training_statistics(spark, sf001):
    rows = M.assemble(M.random_split(history.feature_table(spark.read.parquet(f"{sf001}/market_trades.parquet"))))
    scaled = M.scaler_model(rows.filter("split = 'train'")).transform(rows)
    pdf = scaled.select("split", vector_to_array("features").alias("x"), vector_to_array("scaled").alias("z")).toPandas()
    train = np.stack(pdf[pdf.split == "train"].x.to_numpy())
    mean, std = train.mean(axis=0), train.std(axis=0, ddof=1)
    x, z = np.stack(pdf.x.to_numpy()), np.stack(pdf.z.to_numpy())
    want = np.where(std > 0, (x - mean) / np.where(std > 0, std, 1), 0.0)
    assert np.allclose(z, want, rtol=1e-7, atol=1e-7)


def test_metrics_formulas(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (4.0, 4.0), (3.0, 2.0)], "label double, prediction double")
    m = M.regression_metrics(df).first()
    err = np.array([-0.5, 1.0, 0.0, 1.0])
    labels = np.array([1.0, 2.0, 4.0, 3.0])
    assert m.n == 4
    assert m.rmse == pytest.approx(math.sqrt((err ** 2).mean()))
    assert m.mae == pytest.approx(np.abs(err).mean())
    assert m.r2 == pytest.approx(1 - (err ** 2).sum() / ((labels - labels.mean()) ** 2).sum())
    flat = spark.createDataFrame([(1.0, 1.5), (1.0, 1.0)], "label double, prediction double")
    assert M.regression_metrics(flat).first().r2 is None


def test_gate(spark, scratch):
    registry = M.ModelRegistry(spark, f"{scratch}/models")
    assert training.train_and_publish(_stored(spark, 499), registry) is None
    gate = history.training_gate(_stored(spark, 500)).first()
    assert gate.can_train and gate.rows_loaded == 500


def test_learnable_series_and_round_trip(spark, scratch):
    registry = M.ModelRegistry(spark, f"{scratch}/models")
    fit = training.train_and_publish(_stored(spark, 2000), registry, M.GbtParams(max_iter=30))
    scored = fit.model.transform(fit.rows)
    validation = scored.filter("split = 'validation'")
    mean_label = fit.rows.filter("split = 'train'").agg(F.avg("label")).first()[0]
    model_rmse = M.regression_metrics(validation).first().rmse
    mean_rmse = M.regression_metrics(validation.withColumn("prediction", F.lit(mean_label))).first().rmse
    assert model_rmse < mean_rmse
    assert scored.filter(F.isnan("prediction") | F.col("prediction").isNull()).count() == 0
    assert registry.newest() == fit.version
    version, loaded = registry.load_newest()
    again = loaded.transform(fit.rows).select("trade_id", F.col("prediction").alias("p2"))
    joined = scored.join(again, "trade_id")
    assert joined.filter(F.col("prediction") != F.col("p2")).count() == 0


def test_training_rows_lie_in_a_partition_per_core(spark, monkeypatch):
    class Layout:
        def fit(self, rows):
            return rows.rdd.getNumPartitions(), rows.count()

    monkeypatch.setattr(M, "pipeline", lambda params: Layout())
    table = history.feature_table(_stored(spark, 600))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert M.fit(table) == (spark.sparkContext.defaultParallelism, table.count())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert M.training_partitions(30_000_000, cores=12, most=200) == 24
    assert M.training_partitions(30_000_000, cores=12, most=8) == 8


def test_scoring_frees_the_training_rows(spark, scratch, monkeypatch):
    train, fits = training.train_and_publish, []

    def short(stored, registry):
        fits.append(train(stored, registry, M.GbtParams(max_iter=2)))
        return fits[-1]

    monkeypatch.setattr(training, "train_and_publish", short)
    _stored(spark, 600).write.parquet(f"{scratch}/market_trades.parquet")
    assert jobs.score_prices(spark, scratch).count() == 595
    assert not fits[0].rows.storageLevel.useMemory


def test_incomplete_version_is_not_loaded(spark, scratch):
    registry = M.ModelRegistry(spark, f"{scratch}/models")
    fit = training.train_and_publish(_stored(spark, 600), registry, M.GbtParams(max_iter=3))
    fit.model.write().save(f"{scratch}/models/v9999999999999-unfinished")
    assert registry.newest() == fit.version


def test_chronological_split(spark, sf001):
    featured = history.featured_trades(spark.read.parquet(f"{sf001}/market_trades.parquet"))
    featured = featured.filter(__import__("ticklake.operators.features", fromlist=["train_ok"]).train_ok(schemas.MODEL_INPUTS))
    out = M.chronological_split(featured).select("trade_id", "event_time", "label_time", "split", "cutoff").toPandas()
    n = len(out)
    ordered = out.sort_values(["event_time", "trade_id"]).reset_index(drop=True)
    cutoff = ordered.event_time[int(0.8 * n)]
    assert (out.cutoff == cutoff).all()
    assert ((out.event_time >= cutoff) == (out.split == "validation")).all()
    train_side = out[out.event_time < cutoff]
    assert ((train_side.label_time >= cutoff) == (train_side.split == "dropped")).all()
