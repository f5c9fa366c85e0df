"""Fitted models against least squares, simple baselines and their quality after reload."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from loam.plans import image_models, images


def test_transfer_head_beats_the_largest_class(spark, data_root):
    folder = f"{data_root}/sf0.1"
    hits = image_models.image_transfer_train(spark, folder).select((F.col("pred_id") == F.col("label_id")).cast("int")).toPandas()
    labels = images.readable_labeled(spark, folder).groupBy("label").count().toPandas()["count"]
    assert hits.iloc[:, 0].mean() > labels.max() / labels.sum()
