"""Comparable sales: the nearest known sales of each house whose price is asked for.

Places are put into cubes of space at many sizes, each twice as wide as the one
before. A house looks for the smallest cube around it that holds enough known
sales. The nearest ones can then be no further away than that cube's diagonal, so
they lie in the next larger cubes at and around the house, and only sales of those
cubes within that distance are sorted. Cubes work alike at the poles and at the date line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loam.functions.features import EARTH_RADIUS_KM, haversine_km
from loam.plans import house
from loam.session import job_dir, read_table, stored

NEIGHBOURS = 5
# The width of the smallest cubes. A diagonal and the metre that rounding adds must fit in twice the width.
FINEST_M = 8.0
# With the last size, all places on Earth lie in adjoining cubes.
SIZES = 22


def cube(level: Column) -> list[Column]:
    """The three numbers of the cube of size ``level`` that holds the place ``lat``, ``long``."""
    lat, long, width = F.radians("lat"), F.radians("long"), F.lit(FINEST_M) * F.pow(F.lit(2.0), level)
    axes = (F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat))
    return [F.floor(F.lit(EARTH_RADIUS_KM * 1000) * a / width).alias(name) for a, name in zip(axes, "xyz", strict=True)]


def reach_m(level: Column) -> Column:
    """How far the nearest sales can be, in metres over ground, if the cube one size below ``level`` holds enough of them."""
    diagonal, across = F.lit(3 ** 0.5 * FINEST_M / 2) * F.pow(F.lit(2.0), level), 2000 * EARTH_RADIUS_KM
    # distances are rounded, for which a metre is added
    return F.asin(F.least(diagonal / across, F.lit(1.0))) * across + 1


def nearest_sales(subjects: DataFrame, known: DataFrame, store: str, k: int = NEIGHBOURS) -> DataFrame:
    """``(sale_id, rank, near_sale_id, distance_m, price)``: the ``k`` nearest ``known`` sales of each subject.

    ``subjects`` has ``sale_id``, ``lat`` and ``long``; ``known`` also ``price``.
    Distances are whole metres, and of equal ones the smaller ``sale_id`` comes
    first. Rows without a place are left out. Subjects in one place are looked up
    once, and no place needs more than its first ``k`` known sales, so large
    groups at one address cost little. Intermediate tables are written below ``store``.
    """
    placed = F.col("lat").isNotNull() & F.col("long").isNotNull()
    subjects = subjects.where(placed).select("sale_id", "lat", "long")
    first = Window.partitionBy("lat", "long").orderBy("sale_id")
    known = known.where(placed).withColumn("at", F.row_number().over(first)).where(F.col("at") <= k)
    levels = F.explode(F.sequence(F.lit(0), F.lit(SIZES - 1))).alias("level")
    cubes = stored(known.select(F.col("sale_id").alias("near_sale_id"), "price", F.col("lat").alias("near_lat"), F.col("long").alias("near_long"),
                                "lat", "long", levels).withColumns({c: x for c, x in zip("xyz", cube(F.col("level")), strict=True)}).drop("lat", "long"),
                   f"{store}/cubes")
    enough = cubes.groupBy("level", "x", "y", "z").agg(F.count("*").alias("n")).where(F.col("n") >= k).drop("n")
    places = subjects.select("lat", "long").distinct()
    own = places.select("lat", "long", levels).select("lat", "long", "level", *cube(F.col("level")))
    # the next larger size, or the last one where fewer than k sales are known
    size = F.least(F.coalesce(F.min(F.when(F.col("found"), F.col("level"))) + 1, F.lit(SIZES - 1)), F.lit(SIZES - 1))
    sized = own.join(enough.withColumn("found", F.lit(True)), ["level", "x", "y", "z"], "left").groupBy("lat", "long").agg(size.alias("level"))
    around = reduce(lambda rows, c: rows.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1))), "xyz",
                    sized.select("lat", "long", "level", *cube(F.col("level"))))
    metres = F.round(haversine_km("long", "lat", "near_long", "near_lat") * 1000).cast("long")
    pairs = around.join(cubes, ["level", "x", "y", "z"]).withColumn("distance_m", metres).where(F.col("distance_m") <= reach_m(F.col("level")))
    pairs = pairs.select("lat", "long", "near_sale_id", "distance_m", "price")
    order = Window.partitionBy("lat", "long").orderBy("distance_m", "near_sale_id")
    nearest = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return subjects.join(nearest, ["lat", "long"]).select("sale_id", "rank", "near_sale_id", "distance_m", "price")


def house_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest train sales of every test sale, with their distances and prices, to explain a predicted price."""
    sales = read_table(spark, data_dir, "house_sales").select("sale_id", "split", "lat", "long", "price").distinct()
    known = sales.where("split = 'train' AND price IS NOT NULL")
    return nearest_sales(sales.where("split = 'test'"), known, job_dir(spark, "house_comparables"))
