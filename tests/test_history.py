"""Run-history operators and their streaming forms."""

import datetime as dt
import os
import tempfile

from loam.operators import history as h

T0 = dt.datetime(2016, 3, 1, 12, 0, 0)


def series(values, run="r", task="image", metric="loss", split="valid"):
    return [(100 + i, run, task, i + 1, split, metric, v, i) for i, v in enumerate(values)]


def test_leaderboard_ties_share_rank(spark):
    best = spark.createDataFrame(
        [("x", "wer", "translation", 3, 0.2), ("y", "wer", "translation", 4, 0.2), ("z", "wer", "translation", 5, 0.3),
         ("p", "accuracy", "image", 1, 0.9), ("q", "accuracy", "image", 1, 0.8)],
        "run string, metric string, task string, best_epoch int, best_value double")
    ranks = {r.run: r["rank"] for r in h.leaderboard(best).collect()}
    assert ranks == {"x": 1, "y": 1, "z": 3, "p": 1, "q": 2}


def _sorted(df, key):
    return sorted(tuple(r) for r in df.orderBy(*key).collect())


def _same(a, b):
    def norm(v):
        return "nan" if isinstance(v, float) and v != v else v
    return [tuple(norm(x) for x in r) for r in a] == [tuple(norm(x) for x in r) for r in b]
