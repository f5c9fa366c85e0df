"""Image classifier: fit on the tensor table, keep the best iteration count, score test images.

Pixels (48 x 48 RGB bytes) become 6912 features in [0, 1]; a multinomial
logistic regression is fitted on train rows only with MLlib, one fit per
iteration budget, and the budget with the best validation accuracy is kept.
Loss and accuracy of train and valid for every budget go to the run history.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType

from loam.functions.arrays import argmax_first
from loam.operators.images import SIZE, backbone_features
from loam.plans import images as ip
from loam.session import job_dir, stored
from loam.sources.history import log_epoch_values
from loam.sources.networks import Layers, read_networks

ITERATION_SCHEDULE = (15, 40)
HEAD_SCHEDULE = (25, 100)
REGULARIZATION = 0.01
# The head has few features, so it needs little restraint.
HEAD_REGULARIZATION = 0.0001


def with_features(tensors: DataFrame) -> DataFrame:
    """``(path, id, label_id, features)``: the pixel bytes scaled to [0, 1] as an MLlib vector."""
    rows = ip.with_unit_floats(tensors.select("path", "id", "label_id", "pixels"))
    return rows.select("path", "id", "label_id", array_to_vector("pixels").alias("features"))


def class_probabilities(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Rows with ``probs`` (class probabilities in label-id order) and ``pred_id`` (first largest)."""
    scored = model.transform(rows).withColumn("probs", vector_to_array("probability"))
    return scored.withColumn("pred_id", argmax_first(F.col("probs")))


def _quality(scored: DataFrame) -> tuple[float, float]:
    """(mean cross-entropy, accuracy) of scored rows."""
    p_true = F.get(F.col("probs"), F.col("label_id"))
    r = scored.agg(F.avg(-F.ln(F.greatest(p_true, F.lit(1e-15)))).alias("loss"),
                   F.avg((F.col("pred_id") == F.col("label_id")).cast("double")).alias("acc")).first()
    return r["loss"], r["acc"]


def fit_by_accuracy(train: DataFrame, valid: DataFrame, store: str, run: str, schedule,
                    penalty: float = REGULARIZATION) -> LogisticRegressionModel:
    """Fit one model per iteration budget; save, reload and return the one with the best validation accuracy.

    Loss and accuracy of every budget go to the history in ``store``, the model to ``store/model``.
    """
    spark = train.sparkSession
    best, logged = None, []
    for iters in schedule:
        model = LogisticRegression(featuresCol="features", labelCol="label_id", family="multinomial",
                                   regParam=penalty, maxIter=iters).fit(train)
        for split, rows in (("train", train), ("valid", valid)):
            loss, accuracy = _quality(class_probabilities(model, rows))
            logged += [(iters, split, "loss", loss), (iters, split, "accuracy", accuracy)]
        if best is None or (accuracy or 0.0) > (best[1] or 0.0):
            best = (model, accuracy)
    log_epoch_values(spark, f"{store}/history", run, "image", logged)
    best[0].write().overwrite().save(f"{store}/model")
    return LogisticRegressionModel.load(f"{store}/model")


def train_classifier(spark: SparkSession, store: str, schedule=ITERATION_SCHEDULE) -> LogisticRegressionModel:
    """Fit on the pixels of the tensor table in ``store``; save and return the kept model."""
    train = with_features(ip.read_tensors(spark, store, "train")).cache()
    valid = with_features(ip.read_tensors(spark, store, "valid")).cache()
    model = fit_by_accuracy(train, valid, store, "image-logistic", schedule)
    train.unpersist()
    valid.unpersist()
    return model


def prepared_classifier(spark: SparkSession, data_dir: str) -> str:
    """Prepare the images and fit the classifier; returns the folder that holds both."""
    store = job_dir(spark, "image_classifier")
    ip.prepare_images(spark, data_dir, store)
    train_classifier(spark, store)
    return store


def image_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities of every validation image under the kept classifier."""
    store = prepared_classifier(spark, data_dir)
    model = LogisticRegressionModel.load(f"{store}/model")
    scored = class_probabilities(model, with_features(ip.read_tensors(spark, store, "valid")))
    return scored.select("path", "label_id", "pred_id", "probs")


def predict_test(spark: SparkSession, store: str, model: LogisticRegressionModel) -> DataFrame:
    """``(id, character)``: the class name of the most probable class of every test image."""
    index = spark.read.parquet(f"{store}/label_index").select(F.col("label_id").alias("pred_id"),
                                                              F.col("label").alias("character"))
    scored = class_probabilities(model, with_features(ip.read_tensors(spark, store, "test")))
    return scored.join(F.broadcast(index), "pred_id").select("id", "character")


def image_predict_test(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Predicted class name of every test image by the kept classifier, also written as CSV.

    ``store`` is the folder of an earlier :func:`prepared_classifier`, whose
    model and images are read; without one, both are made first.
    """
    store = store or prepared_classifier(spark, data_dir)
    run = job_dir(spark, "image_predict")
    pred = stored(predict_test(spark, store, LogisticRegressionModel.load(f"{store}/model")), f"{run}/predicted")
    # one sorted file is what readers of the predictions expect; it holds an id and a name per test image
    pred.orderBy("id").coalesce(1).write.option("header", True).csv(f"{run}/predictions")
    return pred


def network_features(pixels: Column, layers: Layers) -> Column:
    """The features of 48 x 48 RGB bytes under a frozen convolutional network."""
    @pandas_udf(ArrayType(FloatType()))
    def features(images: pd.Series) -> pd.Series:
        # some images at a time, so that a layer's inputs stay small
        parts = [images.iloc[i:i + 64] for i in range(0, len(images), 64)]
        found = [backbone_features(np.stack([np.frombuffer(b, np.uint8).reshape(SIZE, SIZE, 3) for b in p]) / 255, layers)
                 for p in parts]
        return pd.Series([row.astype(np.float32) for part in found for row in part], dtype=object)
    return features(pixels)


def image_backbone_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of every readable image under the stored image backbone."""
    (layers,) = read_networks(spark, data_dir, "image").values()
    images = ip.resized(ip.usable_files(spark, data_dir)).where(F.col("reason").isNull())
    return images.select("path", network_features(F.col("pixels"), layers).alias("features"))


def image_transfer_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new classification head on a frozen pretrained backbone; class probabilities of the validation images.

    The stored backbone is only applied, never fitted. The head is a
    multinomial logistic regression on its features of the training images,
    with the iteration budget chosen by validation accuracy.
    """
    store = job_dir(spark, "image_transfer")
    ip.prepare_images(spark, data_dir, store)
    (layers,) = read_networks(spark, data_dir, "image").values()

    def embedded(split: str) -> DataFrame:
        rows = ip.read_tensors(spark, store, split).select("path", "label_id", network_features(F.col("pixels"), layers)
                                                           .alias("values"))
        rows = stored(rows, f"{store}/features_{split}")
        return rows.select("path", "label_id", array_to_vector("values").alias("features"))

    train, valid = embedded("train"), embedded("valid")
    head = fit_by_accuracy(train, valid, store, "image-transfer-head", HEAD_SCHEDULE, HEAD_REGULARIZATION)
    return class_probabilities(head, valid).select("path", "label_id", "pred_id", "probs")
