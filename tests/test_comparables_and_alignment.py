"""Nearest sales, word times and checkpoint comparison against plain versions."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from loam.plans import checkpoints, comparables, word_times


def metres(a, b):
    (p1, l1), (p2, l2) = np.radians(a), np.radians(b)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((l2 - l1) / 2) ** 2
    return round(2 * 6371000 * np.arcsin(np.sqrt(min(h, 1.0))))


def test_nearest_sales_by_brute_force(spark, tmp_path):
    rng = np.random.default_rng(7)
    town = rng.normal([47.5, -122.2], 0.02, (150, 2))
    world = np.column_stack([rng.uniform(-90, 90, 40), rng.uniform(-180, 180, 40)])
    places = np.concatenate([town, world, np.repeat([[47.5, -122.2]], 30, axis=0), [[0.0, 179.999], [0.0, -179.999], [90.0, 10.0]]])
    known = [(i, float(lat), float(long), 1000.0 + i) for i, (lat, long) in enumerate(places)]
    asked = [(1000 + i, float(lat), float(long)) for i, (lat, long) in enumerate(np.concatenate([places[::7], [[0.0, 180.0], [-90.0, 0.0], [47.5, -122.2]]]))]
    subjects = spark.createDataFrame([*asked, (5000, None, 1.0)], "sale_id long, lat double, long double")
    sales = spark.createDataFrame([*known, (900, 47.5, None, 1.0)], "sale_id long, lat double, long double, price double")
    found = {(r.sale_id, r.rank): (r.near_sale_id, r.distance_m, r.price) for r in comparables.nearest_sales(subjects, sales, str(tmp_path / "all")).collect()}
    expected = {}
    for sale_id, *place in asked:
        nearest = sorted((metres(place, k[1:3]), k[0], k[3]) for k in known)[:5]
        expected |= {(sale_id, rank): (i, m, price) for rank, (m, i, price) in enumerate(nearest, 1)}
    assert found == expected
    few = comparables.nearest_sales(subjects.where("sale_id < 1002"), sales.where("sale_id < 3"), str(tmp_path / "few"))
    assert few.count() == 6
    assert comparables.nearest_sales(subjects, sales.limit(0), str(tmp_path / "none")).count() == 0


def test_only_sales_within_reach_are_compared(spark):
    reach = [r[0] for r in spark.range(comparables.SIZES).orderBy("id").select(comparables.reach_m(F.col("id"))).collect()]
    # the diagonal of the cube one size below, and a metre for rounding; in the end all of the Earth
    assert reach[1] == pytest.approx(8 * 3 ** 0.5 + 1) and reach[8] == pytest.approx(1024 * 3 ** 0.5 + 1, abs=0.01)
    assert reach[-1] == pytest.approx(np.pi * 6371000 + 1)


@pytest.mark.parametrize("label", [[], [1], [1, 1], [1, 3, 2], [2, 3, 2]])
def test_best_alignment_by_brute_force(label):
    rng = np.random.default_rng(len(label))
    label, blank = np.array(label, int), 4
    for frames in range(1, 6):
        probs = rng.random((frames, 5))
        probs[rng.random((frames, 5)) < 0.2] = 0
        best = 0.0
        for classes in itertools.product(range(5), repeat=frames):
            if [c for c, _ in itertools.groupby(classes) if c != blank] == list(label):
                best = max(best, np.prod(probs[np.arange(frames), classes]))
        found = word_times.best_alignment(probs, label, blank)
        assert (found is None) == (best == 0)
        if found:
            log_prob, path = found
            classes = np.r_[label, blank][np.where(path % 2, path // 2, -1)]
            assert log_prob == pytest.approx(np.log(best)) == pytest.approx(np.log(probs[np.arange(frames), classes]).sum())
            assert [c for c, _ in itertools.groupby(classes) if c != blank] == list(label)


def test_alignment_of_a_long_label():
    label = np.tile([1, 2, 2, 3], 100)
    probs = np.full((1000, 5), 0.2)
    log_prob, path = word_times.best_alignment(probs, label, 4)
    assert log_prob == pytest.approx(1000 * np.log(0.2))
    assert [c for c, _ in itertools.groupby(np.r_[label, 4][np.where(path % 2, path // 2, -1)]) if c != 4] == list(label)


def test_times_of_words(spark):
    spoken = [28, 1, 1, 28, 2, 27, 27, 28, 3, 28]  # "ab c"
    frames = [[1.0 if c == k else 0.0 for c in range(29)] for k in spoken]
    clips = spark.createDataFrame([("1", "x", frames), ("2", "x", frames), ("3", "x", [])], "clip_id string, checkpoint string, frames array<array<double>>")
    texts = spark.createDataFrame([("1", "Ab c"), ("2", "b"), ("3", "a b")], "id string, text string")
    found = {r.clip_id: r for r in word_times.word_times(clips, texts).collect()}
    assert found["1"].classes == spoken and found["1"].words == ["ab", "c"] and found["1"].log_prob == 0
    assert found["1"].starts == pytest.approx([0.008, 0.064]) and found["1"].ends == pytest.approx([0.04, 0.072])
    for clip, words in ("2", ["b"]), ("3", ["a", "b"]):
        assert found[clip].words == words and found[clip].log_prob is found[clip].classes is found[clip].starts is found[clip].ends is None


def test_checkpoints_differ_only_beyond_chance(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        n, errors = int(rng.integers(1, 12)), int(rng.integers(0, 4))
        rows += [("speech", str(i), "x", n, errors), ("speech", str(i), "y", n, errors + int(rng.random() < 0.3)),
                 ("speech", str(i), "z", n, int(rng.integers(0, 4))), ("translation", str(i), "x", n, errors), ("translation", str(i), "y", n, errors)]
    rows += [("speech", "none", "x", 0, 3), ("speech", "none", "y", 0, 0), ("speech", "alone", "x", 5, 5), ("speech", "lost", "x", 5, 5), ("speech", "lost", "y", 5, None)]
    sentences = spark.createDataFrame(rows, "task string, id string, checkpoint string, n_ref int, edits int")
    found = {(r.task, r.a, r.b): r for r in checkpoints.compare_checkpoints(sentences).collect()}
    assert found.keys() == {("speech", "x", "y"), ("speech", "x", "z"), ("speech", "y", "z"), ("translation", "x", "y")}
    assert all(r.n == 400 for r in found.values())
    assert found["speech", "x", "y"].better == "x" and found["speech", "x", "z"].better is None
    same = found["translation", "x", "y"]
    assert same.lo == same.hi == 0 and same.better is None
    # against draws of single sentences
    figures = np.array([[e, f, n] for (_, _, _, n, e), (*_, f) in zip(rows[0:2000:5], rows[1:2000:5], strict=True)])
    drawn = figures[rng.integers(0, 400, (20000, 400))].sum(axis=1)
    differences = (drawn[:, 1] - drawn[:, 0]) / drawn[:, 2]
    row = found["speech", "x", "y"]
    assert 0.015 < (differences <= row.lo).mean() < 0.035 and 0.015 < (differences >= row.hi).mean() < 0.035
    assert row.wer_b - row.wer_a == pytest.approx((figures[:, 1] - figures[:, 0]).sum() / figures[:, 2].sum())
