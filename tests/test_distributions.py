"""Histograms, drift and category modes of the sales table against plain NumPy."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loam.plans import house


def test_split_drift_matches_sorted_values(spark, sf_small):
    sales = house.distinct_sales(spark, sf_small).toPandas()
    for r in house.house_split_drift(spark, sf_small).collect():
        ours, train = (np.sort(sales.loc[sales.split == s, r.column_name].dropna()) for s in (r.split, "train"))
        at = np.union1d(ours, train)
        shares = [np.searchsorted(v, at, side="right") / len(v) for v in (ours, train)]
        assert math.isclose(r.ks, np.abs(shares[0] - shares[1]).max(), abs_tol=1e-12)
        assert math.isclose(r.mean_shift, (ours.mean() - train.mean()) / train.std(), abs_tol=1e-9)


def test_feature_histograms_count_every_value(spark, sf_small):
    found = house.house_feature_histograms(spark, sf_small).groupBy("column_name").agg(F.sum("count").alias("n")).collect()
    train = house.derived_sales(spark, sf_small).where("split = 'train'")
    want = train.agg(*[F.count(c).alias(c) for c in house.MODEL_FEATURES + house.SIDE_FLAGS + ["zipcode"]]).first().asDict()
    assert {r.column_name: r.n for r in found} == want


def test_category_modes(spark, sf_small):
    tables = {m: house.house_category_dataset(spark, sf_small, m) for m in ("one_hot", "rebased", "both")}
    zips = house.read_sales(spark, sf_small).where("split = 'train'").select("zipcode").distinct().count()
    sizes = {m: {r[0] for r in t.select(F.size("features")).distinct().collect()} for m, t in tables.items()}
    assert sizes == {"one_hot": {23 + zips}, "rebased": {23}, "both": {23 + zips}}
    assert "zip_code" not in tables["one_hot"].columns and "zip_code" in tables["rebased"].columns
    hot = F.aggregate(F.slice("features", 24, zips), F.lit(0.0), lambda a, x: a + x)
    assert {r[0] for r in tables["one_hot"].where("split = 'train'").select(hot).distinct().collect()} == {1.0}
    with pytest.raises(ValueError):
        house.house_category_dataset(spark, sf_small, "two_hot")
