"""The pooled price model: assemble, split, scale, train, evaluate, version, score.

Training reads only DataFrames; no rows pass through the driver.  The
driver only sees scalars: row counts, a split cutoff, metric values and
model version names.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ticklake import schemas
from ticklake.functions import numeric as N

INPUTS = list(schemas.MODEL_INPUTS)
SEED = 42
TRAIN_FRACTION = 0.8
MIN_TRAINING_ROWS = 500
HORIZON_TICKS = 5
_SPLIT_RESOLUTION = 1_000_000
TASK_ROWS = 2_000_000  # training rows in one task, at most, while there are enough shuffle partitions


@dataclass(frozen=True)
class GbtParams:
    """Gradient-boosted trees: 100 trees of depth 5, step 0.1, 80% rows, sqrt inputs."""

    max_iter: int = 100
    max_depth: int = 5
    step_size: float = 0.1
    subsampling_rate: float = 0.8
    feature_subset: str = "sqrt"
    seed: int = SEED
    partitions: int | None = None  # layout of the training rows; default: see ``training_partitions``


def assembler() -> VectorAssembler:
    """The 13 inputs as one vector; rows with a NULL or NaN input are skipped."""
    return VectorAssembler(inputCols=INPUTS, outputCol="features", handleInvalid="skip")


def assemble(rows: DataFrame) -> DataFrame:
    return assembler().transform(rows)


def random_split(rows: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """``split`` 'train' or 'validation' from a seeded hash of the trade id.

    The draw depends only on the id and the seed, so it is the same for any
    partitioning or row order, and independent of symbol, time and values.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("trade_id")), F.lit(_SPLIT_RESOLUTION))
    return rows.withColumn(
        "split", F.when(draw < int(train_fraction * _SPLIT_RESOLUTION), F.lit("train")).otherwise(F.lit("validation"))
    )


def time_cutoff(rows: DataFrame, fraction: float = TRAIN_FRACTION, bucket_seconds: int = 60) -> object:
    """Event time of row ``floor(fraction * n) + 1`` in time order, or None.

    Found from counts, never from a global sort: counts per time bucket
    locate the bucket, counts per distinct time inside it locate the time.
    """
    n = rows.count()
    k = int(fraction * n) + 1
    if n == 0 or k > n:
        return None
    bucket = F.floor(F.unix_micros("event_time") / F.lit(bucket_seconds * 1_000_000)).cast("long")
    counts = rows.groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n"))
    # One row per time bucket: a small table, ordered in one task.
    upto = Window.orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    located = counts.withColumn("upto", F.sum("n").over(upto)).filter(F.col("upto") >= k).orderBy("b").first()
    before = located["upto"] - located["n"]
    inside = rows.filter(bucket == located["b"]).groupBy("event_time").agg(F.count(F.lit(1)).alias("n"))
    upto_t = Window.orderBy("event_time").rowsBetween(Window.unboundedPreceding, 0)
    hit = (
        inside.withColumn("upto", F.sum("n").over(upto_t) + F.lit(before))
        .filter(F.col("upto") >= k)
        .orderBy("event_time")
        .first()
    )
    return hit["event_time"]


def chronological_split(featured: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Earliest rows train, the rest validate; training rows whose label lies past the cutoff are dropped.

    ``featured`` carries ``event_time`` and ``label_time`` (the time of the
    row 5 ticks later).
    """
    cutoff = time_cutoff(featured, fraction)
    c = F.lit(cutoff).cast("timestamp")
    split = (
        F.when(F.col("event_time") >= c, F.lit("validation"))
        .when(F.col("label_time") >= c, F.lit("dropped"))
        .otherwise(F.lit("train"))
    )
    return featured.withColumn("split", split).withColumn("cutoff", c)


def scaler_model(train: DataFrame):
    """Mean and sample standard deviation of each input over the training rows."""
    return StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(train)


def pipeline(params: GbtParams = GbtParams()) -> Pipeline:
    gbt = GBTRegressor(
        featuresCol="scaled",
        labelCol="label",
        predictionCol="prediction",
        maxIter=params.max_iter,
        maxDepth=params.max_depth,
        stepSize=params.step_size,
        subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset,
        lossType="squared",
        seed=params.seed,
    )
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)
    return Pipeline(stages=[assembler(), scaler, gbt])


def training_partitions(n_rows: int, cores: int, most: int) -> int:
    """A partition per core, or a few equal rounds of them for many rows; never more than ``most``.

    Trees take hundreds of short jobs, each with a task per partition, so
    partitions beyond the cores cost more time than the rows in them.
    """
    rounds = max(1, -(-n_rows // (cores * TASK_ROWS)))
    return min(most, cores * rounds)


def fit(train: DataFrame, params: GbtParams = GbtParams()) -> PipelineModel:
    """Fit on a fixed layout of the training rows, so the fit does not depend on row order.

    Rows with an infinite input or label can't be scaled and are left out of
    the fit; the observation ``fit_rows`` counts them.
    """
    spark = train.sparkSession
    n = params.partitions or training_partitions(
        train.count(), spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    finite = F.forall(F.array(*INPUTS, "label"), lambda x: F.abs(x) < float("inf"))
    train = train.observe("fit_rows", F.count("*").alias("given"), F.count_if(~finite).alias("infinite")).where(finite)
    laid_out = train.select("trade_id", *INPUTS, "label").repartition(n, "trade_id").sortWithinPartitions("trade_id").persist()
    try:
        return pipeline(params).fit(laid_out)
    finally:
        laid_out.unpersist()


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, RMSE, MAE and R-squared in one pass; R-squared NULL when all labels are equal."""
    err = F.col(label) - F.col(prediction)
    m = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    return m.select(
        "n",
        F.sqrt("_mse").alias("rmse"),
        "mae",
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
    )


class ModelRegistry:
    """Immutable model versions in one folder; a version is complete once marked.

    A version is written to its own folder and marked complete only after the
    save finished, so a reader never loads a version that is being written.
    """

    MARK = "_COMPLETE"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def save(self, model: PipelineModel) -> str:
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{version}"
        model.write().save(path)
        self._fs.create(self._path(f"{path}/{self.MARK}")).close()
        return version

    def versions(self) -> list[str]:
        root = self._path(self.root)
        if not self._fs.exists(root):
            return []
        names = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and self._fs.exists(self._path(f"{self.root}/{name}/{self.MARK}")):
                names.append(name)
        return sorted(names)

    def newest(self) -> str | None:
        found = self.versions()
        return found[-1] if found else None

    def load(self, version: str) -> PipelineModel:
        return PipelineModel.load(f"{self.root}/{version}")

    def load_newest(self, fallback: PipelineModel | None = None) -> tuple[str | None, PipelineModel | None]:
        """The newest complete version; ``fallback`` if none loads."""
        version = self.newest()
        if version is None:
            return None, fallback
        try:
            return version, self.load(version)
        except Exception:
            if fallback is None:
                raise
            return None, fallback


def scoring_rows(featured: DataFrame) -> DataFrame:
    """Rows fit to score: usable price, quantity, notional and time, all 13 inputs set."""
    from ticklake.operators import features as FT

    cond = FT.score_ok()
    for name in INPUTS:
        cond = cond & FT.usable(F.col(name))
    return featured.filter(cond)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Apply the model; rows with a NULL prediction are left out."""
    return model.transform(rows).filter(F.col("prediction").isNotNull())


def prediction_rows(scored: DataFrame, predicted_at, keep: tuple[str, ...] = ()) -> DataFrame:
    """Prediction-table rows: one per trade, prediction rounded half-up to 6 places, and the columns to ``keep``.

    Scored rows are unique per trade id already (one per topic position or
    stored trade), and a replayed batch overwrites its own folder, so no
    de-duplication shuffle is needed.
    """
    return scored.select(
        "trade_id",
        "symbol",
        "exchange",
        "event_time",
        F.col("price").alias("current_price"),
        N.round_half_up(F.col("prediction"), 6).alias("predicted_price"),
        F.lit(HORIZON_TICKS).cast("int").alias("horizon_ticks"),
        predicted_at.cast("timestamp").alias("predicted_at"),
        *keep,
    )


def write_prediction_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Replace one batch folder of the prediction table; a replayed batch rewrites it."""
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={int(batch_id)}")


def read_prediction_table(spark: SparkSession, table: str) -> DataFrame:
    from ticklake.sources.tables import path_exists

    if not path_exists(spark, table):
        return spark.createDataFrame([], schemas.PREDICTION)
    df = spark.read.option("basePath", table).parquet(table)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PREDICTION.fields])


def assembled_array(rows: DataFrame) -> DataFrame:
    return assemble(rows).withColumn("features", vector_to_array("features"))
