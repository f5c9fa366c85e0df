"""Speech operators: cleaning, character codes, CTC decoding and loss, sampling."""

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from loam.functions import text as tx
from loam.plans import speech as sp


def test_clean_examples_and_ambiguity(spark):
    rows = [("1", "Li ho"), ("1", "Li ho"), ("2", "li2 ho"), ("3", "li-ho"), ("4", "ab\n"), ("5", "x"), ("5", "y"),
            ("6", None), ("7", "ok"), ("7", None)]
    kept, counts = sp.clean_transcripts(spark.createDataFrame(rows, "id string, text string"))
    assert {r.id: r.text for r in kept.collect()} == {"1": "Li ho"}
    c = counts.first()
    assert (c.rows_before, c.ids_before, c.ambiguous_ids, c.rows_after) == (10, 7, 2, 1)


def test_char_encode_example(spark):
    df = spark.createDataFrame([("Az b!",), ("",), ("é\U0001F600",)], "t string")
    got = [r[0] for r in df.select(tx.encode_characters("t")).collect()]
    assert got == [[1, 26, 27, 2, 0], [], [0, 0]]


def test_greedy_decode_example(spark):
    classes = [1, 1, 28, 1, 2, 2, 28, 27, 0, 3]
    frames = [[1.0 if c == k else 0.0 for k in range(29)] for c in classes]
    df = spark.createDataFrame([("a", "x", frames), ("b", "x", [])], "clip_id string, checkpoint string, frames array<array<float>>")
    got = {r.clip_id: (r.ids, r.text) for r in sp.greedy_decode(df).collect()}
    assert got == {"a": ([1, 1, 2, 27, 0, 3], "aab c"), "b": ([], "")}


def test_ctc_loss_example():
    probs = np.zeros((2, 29))
    probs[:, 1] = 0.5
    probs[:, 28] = 0.5
    assert abs(sp.ctc_negative_log_likelihood(probs, np.array([1])) - 0.287682) < 1e-6


def test_ctc_loss_against_path_enumeration():
    rng = np.random.default_rng(7)
    for label in ([1], [1, 1], [2, 1, 2], []):
        probs = rng.random((4, 29))
        probs /= probs.sum(axis=1, keepdims=True)
        total = 0.0
        for path in itertools.product(range(29), repeat=4):
            merged = [k for i, k in enumerate(path) if i == 0 or k != path[i - 1]]
            if [k for k in merged if k != 28] == label:
                total += math.prod(probs[t, k] for t, k in enumerate(path))
        assert abs(sp.ctc_negative_log_likelihood(probs, np.array(label, dtype=np.int64)) + math.log(total)) < 1e-9


def test_ctc_loss_without_alignment_is_nan():
    probs = np.full((1, 29), 1 / 29)
    assert math.isnan(sp.ctc_negative_log_likelihood(probs, np.array([1, 1])))


def test_sample_draws_are_real_pairs_and_stable(spark):
    pairs = spark.createDataFrame([("c", str(i), f"r{i}", f"h{i}") for i in range(30)],
                                  "checkpoint string, id string, reference string, hypothesis string")
    a = sorted(tuple(r) for r in sp.sample_pairs(pairs).collect())
    b = sorted(tuple(r) for r in sp.sample_pairs(pairs.repartition(7)).collect())
    assert a == b and [r[1] for r in a] == [1, 2, 3, 4, 5]
    assert all(r[3] == f"r{r[2]}" and r[4] == f"h{r[2]}" for r in a)


def test_charset_code_points(spark):
    df = spark.createDataFrame([("\U0001F600",), (" ",)], "c string")
    assert [r[0] for r in df.select(sp.code_point(F.col("c"))).collect()] == [0x1F600, 32]
