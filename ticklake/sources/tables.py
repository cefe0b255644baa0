"""Read landed tables with declared schemas; a missing table reads as empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticklake import schemas
from ticklake.session import accept_repeated_keys


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_parquet(spark: SparkSession, path: str, schema: T.StructType, spread: bool = True) -> DataFrame:
    """Parquet at ``path`` with ``schema``; zero rows with that schema if absent.

    With ``spread``, a table stored in fewer splits than the cluster has cores
    (one large row group, say) is spread round-robin, so per-row JSON and time
    work before the first shuffle uses every core.  Tables in many splits are
    read as they are.  Tables whose first step is a shuffle anyway are read
    without spreading.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if spread and df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def market_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic; its jobs start with the shuffle that removes landed copies."""
    accept_repeated_keys(spark)
    return read_parquet(spark, table_path(tables_dir, "market_events"), schemas.TOPIC_RECORD, spread=False)


def exchange_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_parquet(spark, table_path(tables_dir, "exchange_frames"), schemas.FRAME)


def market_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "market_trades"), schemas.STORED_TRADE, spread=False)


def price_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(tables_dir, "price_predictions"), schemas.STORED_PREDICTION, spread=False)


def keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    accept_repeated_keys(spark)
    return read_parquet(spark, table_path(tables_dir, "keyed_messages"), schemas.KEYED_MESSAGE)
