"""House-sale exports: fixed schema, CSV split readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

# Column names and types of one sale, in export order.
SALE_SCHEMA = StructType([
    StructField("sale_id", LongType()), StructField("id", LongType()), StructField("split", StringType()),
    StructField("price", DoubleType()), StructField("sale_yr", IntegerType()),
    StructField("sale_month", IntegerType()), StructField("sale_day", IntegerType()),
    StructField("bedrooms", IntegerType()), StructField("bathrooms", DoubleType()),
    StructField("sqft_living", IntegerType()), StructField("sqft_lot", IntegerType()),
    StructField("floors", DoubleType()), StructField("waterfront", IntegerType()),
    StructField("view", IntegerType()), StructField("condition", IntegerType()),
    StructField("grade", IntegerType()), StructField("sqft_above", IntegerType()),
    StructField("sqft_basement", IntegerType()), StructField("yr_built", IntegerType()),
    StructField("yr_renovated", IntegerType()), StructField("zipcode", IntegerType()),
    StructField("lat", DoubleType()), StructField("long", DoubleType()),
    StructField("sqft_living15", IntegerType()), StructField("sqft_lot15", IntegerType()),
])

SPLITS = ("train", "valid", "test")


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sales table, read with the fixed sale schema (no inference)."""
    return spark.read.schema(SALE_SCHEMA).parquet(f"{data_dir.rstrip('/')}/house_sales.parquet")


def read_splits(spark: SparkSession, paths: dict[str, str], schema: StructType = SALE_SCHEMA) -> DataFrame:
    """Read one CSV export per split (with header) and stack them with a ``split`` column.

    Each file is read with the types of ``schema``, by the column names in its
    header; a test export without a price column gets NULL prices, and columns
    that the schema lacks are left out.
    """
    file_schema = StructType([f for f in schema.fields if f.name != "split"])
    parts = []
    for split, path in paths.items():
        header = spark.read.option("header", True).csv(path).columns
        known = {f.name: f for f in file_schema.fields}
        fields = StructType([known.get(name, StructField(name, StringType())) for name in header])
        df = (spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
              .schema(fields).csv(path).withColumn("split", F.lit(split)))
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[(F.col(f.name) if f.name in out.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema.fields])
