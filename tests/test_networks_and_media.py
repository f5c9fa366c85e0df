"""Stored networks, single passes over media files, and reports on model scores."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loam.operators import images as im
from loam.plans import image_models, images, translation


@pytest.fixture
def passes(spark, monkeypatch):
    """Counts the rows that a kernel receives."""
    def watch(module, kernel):
        seen, original = spark.sparkContext.accumulator(0), getattr(module, kernel)

        def counted(batches):
            def watched():
                for b in batches:
                    seen.add(b.num_rows)
                    yield b
            return original(watched())
        monkeypatch.setattr(module, kernel, counted)
        return seen
    return watch


def test_each_image_is_decoded_once(spark, sf_small, passes):
    seen = passes(im, "resize_batches")
    images.image_dataset_prepare(spark, sf_small).collect()
    assert seen.value == images.usable_files(spark, sf_small).count() > 0


def test_convolution_by_its_definition():
    rng = np.random.default_rng(4)
    image, weights, bias = rng.random((5, 6, 2)), rng.normal(size=(3, 18)), rng.normal(size=3)
    found = im.convolve(image[None], weights, bias)[0]
    for y in range(3):
        for x in range(3):
            seen = [image[r, c, k] if 0 <= r < 5 and 0 <= c < 6 else 0.0
                    for r in range(2 * y - 1, 2 * y + 2) for c in range(2 * x - 1, 2 * x + 2) for k in range(2)]
            assert np.allclose(found[y, x], np.maximum(weights @ seen + bias, 0))


def test_backbone_features_of_every_image(spark, sf_small):
    rows = image_models.image_backbone_features(spark, sf_small).collect()
    assert len(rows) == images.image_resize_rgb(spark, sf_small).count() and {len(r.features) for r in rows} == {32}


def test_kept_classifier_predicts_without_fitting(spark, sf_mid, monkeypatch):
    store = image_models.prepared_classifier(spark, sf_mid)
    monkeypatch.setattr(image_models, "LogisticRegression", None)
    first, second = (sorted(map(tuple, image_models.image_predict_test(spark, sf_mid, store).collect())) for _ in range(2))
    assert first == second and len(first) == images.read_tensors(spark, store, "test").count()


def test_scores_are_named_by_a_stored_index(spark, sf_mid, tmp_path, monkeypatch):
    images.image_label_index(spark, sf_mid).write.parquet(f"{tmp_path}/index")
    want = images.image_score_eval(spark, sf_mid).orderBy("model").collect()
    monkeypatch.setattr(images, "probe_files", None)
    assert images.image_score_eval(spark, sf_mid, f"{tmp_path}/index").orderBy("model").collect() == want
    report = images.image_class_report(spark, sf_mid, f"{tmp_path}/index").groupBy("model").agg(
        F.sum("support").alias("n"), F.sum("predicted").alias("p"), F.sum("correct").alias("c")).orderBy("model").collect()
    assert [(r.model, r.n, r.p, r.c) for r in report] == [(r.model, r.n, r.n, r.correct) for r in want]


def test_class_report_example(spark):
    counts = spark.createDataFrame([("m", 0, 0, 3), ("m", 0, 1, 1), ("m", 0, 2, 1), ("m", 1, 0, 2), ("m", 1, 1, 0), ("m", 1, 2, 0),
                                    ("m", 2, 0, 0), ("m", 2, 1, 0), ("m", 2, 2, 0)], "model string, true_id int, pred_id int, count long")
    index = spark.createDataFrame([("a", 0), ("b", 1), ("c", 2)], "label string, label_id int")
    found = [tuple(r)[3:] for r in images.class_report(counts, index).orderBy("label_id").collect()]
    assert found == [(5, 5, 3, 0.6, 0.6, 0.6, "b"), (2, 1, 0, 0.0, 0.0, 0.0, "a"), (0, 1, 0, 0.0, None, 0.0, None)]


def test_epochs_hold_every_image_in_their_own_order(spark):
    rows = spark.createDataFrame([(f"p{i:03}", i % 5) for i in range(100)], "path string, label_id int")
    found = images.epoch_batches(rows, epochs=3, size=32, seed=1).collect()
    orders = [[r.path for r in sorted(found, key=lambda r: r.position) if r.epoch == e] for e in (1, 2, 3)]
    assert all(len(set(o)) == 100 for o in orders) and len({tuple(o) for o in orders}) == 3
    assert {(r.position, r.batch_id) for r in found} == {(p, (p - 1) // 32) for p in range(1, 101)}
    again = images.epoch_batches(rows.repartition(7), epochs=3, size=32, seed=1).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, found))


def test_token_loss_by_its_definition(spark):
    labels = spark.createDataFrame([("1", "A-é 0"), ("2", "")], "id string, text string").select(
        "id", translation.character_labels(F.col("text")).alias("labels"))
    ids = {r.id: r.labels for r in labels.collect()}
    assert ids == {"1": [4, 40, 3, 41, 30, 2], "2": [2]}
    steps = np.random.default_rng(1).normal(size=(8, 42)) * 500
    rows = [("c", "1", steps.tolist()), ("c", "2", steps.tolist()), ("c", "1", steps[:5].tolist()), ("c", "9", steps.tolist()), ("d", "9", [])]
    scores = spark.createDataFrame(rows, "checkpoint string, item_id string, scores array<array<double>>")
    found = {r.checkpoint: r for r in translation.token_loss(scores, labels).collect()}
    losses = [np.logaddexp.reduce(s) - s[k] for i in ("1", "2") for s, k in zip(steps, ids[i])]
    assert (found["c"].sentences, found["c"].skipped, found["c"].tokens) == (2, 2, 7)
    assert math.isclose(found["c"].cross_entropy, np.mean(losses))
    assert tuple(found["d"])[1:] == (0, 1, 0, None, None)
