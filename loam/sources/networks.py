"""Frozen networks stored as a table: one row of layer weights and biases per network."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.session import read_table

# Per layer, the weights (outputs x inputs) and the biases of the outputs.
Layers = list[tuple[np.ndarray, np.ndarray]]


def _layers(row) -> Layers:
    return [(np.array(w, np.float64), np.array(b, np.float64)) for w, b in zip(row["weights"], row["bias"])]


def read_networks(spark: SparkSession, data_dir: str, task: str) -> dict[str, Layers]:
    """The networks of one task by name; repeated rows count once.

    A task has a handful of networks of some thousand weights. Jobs apply them
    to all their rows, so the weights go along with the code.
    """
    rows: DataFrame = read_table(spark, data_dir, "networks").where(F.col("task") == task)
    return {r["network"]: _layers(r) for r in rows.dropDuplicates(["network"]).orderBy("network").collect()}
