"""Train the pooled price model on stored history and publish versions."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.operators import history
from ticklake.plans import model as M

RETRAIN_SECONDS = 300
log = logging.getLogger(__name__)


@dataclass
class Fit:
    rows: DataFrame  # feature-table rows with ``split``
    model: PipelineModel
    version: str
    metrics: DataFrame  # n, rmse, mae, r2 on validation rows


def train_and_publish(stored: DataFrame, registry: M.ModelRegistry, params: M.GbtParams = M.GbtParams()) -> Fit | None:
    """Fit on the training split, report validation metrics, save a new version.

    Returns None when fewer than 500 stored items exist (counted before
    cleaning), and nothing is trained.
    """
    gate = history.training_gate(stored, M.MIN_TRAINING_ROWS).first()
    if not gate["can_train"]:
        return None
    rows = M.random_split(history.feature_table(stored)).persist()
    model = M.fit(rows.filter(F.col("split") == "train"), params)
    version = registry.save(model)
    validation = model.transform(rows.filter(F.col("split") == "validation"))
    metrics = M.regression_metrics(validation)
    m = metrics.first()  # one row
    log.info("model %s: validation n=%s rmse=%s mae=%s r2=%s", version, m["n"], m["rmse"], m["mae"], m["r2"])
    return Fit(rows, model, version, metrics)


def retrain_loop(
    spark: SparkSession,
    load_stored: Callable[[], DataFrame],
    registry: M.ModelRegistry,
    stop: threading.Event,
    interval_seconds: int = RETRAIN_SECONDS,
    rounds: int | None = None,
    params: M.GbtParams = M.GbtParams(),
) -> list[tuple[str, DataFrame]]:
    """Refit on all history every ``interval_seconds`` until ``stop`` is set.

    Each fit is a new immutable version; scorers pick up the newest complete
    one at their next batch.  Returns (version, metrics) of every fit.
    """
    published = []
    done = 0
    while not stop.is_set() and (rounds is None or done < rounds):
        fit = train_and_publish(load_stored(), registry, params)
        if fit is not None:
            fit.rows.unpersist()
            published.append((fit.version, fit.metrics))
        done += 1
        if rounds is not None and done >= rounds:
            break
        stop.wait(interval_seconds)
    return published
