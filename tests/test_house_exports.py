"""Correlations against NumPy, and the CSV exports of the processed splits."""

import glob
import math
import os

import numpy as np
import pytest
from loam.plans import house


def test_split_exports(spark, sf_small):
    found = {r.sale_id: r for r in house.house_splits_export(spark, sf_small).collect()}
    scaled = {r.sale_id: r for r in house.house_standardize(spark, sf_small).collect()}
    sales = {r.sale_id: r for r in house.distinct_sales(spark, sf_small).collect()}
    assert found.keys() == scaled.keys()
    for sale, row in found.items():
        assert [row[c] for c in house.MODEL_FEATURES] == [scaled[sale][c] for c in house.MODEL_FEATURES]
        price = sales[sale].price
        assert row.split == sales[sale].split
        assert row.price == (None if row.split == "test" or price is None else pytest.approx(math.log1p(price)))


def test_export_files(spark, tmp_path):
    rows = [(1, "train", 1.5, 0.1, 1), (2, "test", None, None, 0), (3, "train", None, 1 / 3, 0)]
    sales = spark.createDataFrame(rows, "sale_id long, split string, price double, x double, zip__7 int")
    assert sorted(map(tuple, house.export_splits(sales, str(tmp_path)).collect())) == rows
    heads = {s: {open(f, encoding="utf-8").readline().strip() for f in glob.glob(os.path.join(tmp_path, s, "*.csv")) if os.path.getsize(f)}
             for s in ("train", "test")}
    assert heads == {"train": {"sale_id,price,x,zip__7"}, "test": {"sale_id,x,zip__7"}}
    assert house.export_splits(sales.limit(0), f"{tmp_path}/none").count() == 0
