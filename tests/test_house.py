"""House-price jobs: hand-worked cases and laws over the stored tables."""

import math

from pyspark.sql import functions as F

from loam.functions import features as ft
from loam.plans import house


def test_age_examples(spark):
    rows = [(2000, "2015-06-14"), (2000, "2015-06-15"), (2015, "2014-12-01"), (2015, "2014-05-02")]
    df = spark.createDataFrame(rows, "y int, d string").withColumn("d", F.to_date("d"))
    got = df.select(ft.days_since_mid_june("y", "d").alias("days"),
                    ft.years_since_mid_june("y", "d").alias("years")).collect()
    assert [(r.days, r.years) for r in got] == [(5477, 14), (5478, 15), (-196, 0), (-409, -1)]


def test_impossible_dates_are_rejected(spark):
    df = spark.createDataFrame([(2015, 2, 30), (2015, 4, 31), (2016, 2, 29), (2015, 13, 1)], "y int, m int, d int")
    got = [r[0] for r in df.select(ft.is_real_date("y", "m", "d")).collect()]
    assert got == [False, False, True, False]


def test_haversine_one_degree(spark):
    v = spark.range(1).select(ft.haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0))).first()[0]
    assert abs(v - 111.194927) < 1e-5


def test_correlation_matrix_laws(spark, sf_small):
    rows = house.house_correlation_matrix(spark, sf_small).collect()
    r = {(x.a, x.b): x.r for x in rows}
    assert len(rows) == 22 * 22
    for (a, b), v in r.items():
        if v is not None:
            assert abs(v) <= 1.0
            assert math.isclose(v, r[(b, a)], abs_tol=1e-12)
    assert r[("log_price", "log_price")] == 1.0


def test_split_counts_law(spark, sf_small):
    for row in house.house_split_counts(spark, sf_small).collect():
        assert row.clean <= row.sales <= row.raw_rows


def test_ingest_partitions_every_sale(spark, sf_small):
    out = house.house_ingest(spark, sf_small)
    sales = house.distinct_sales(spark, sf_small)
    assert out.select("sale_id").distinct().count() == out.count()
    assert out.count() <= sales.count()
