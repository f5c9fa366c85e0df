"""House-price jobs: ingest, profile, feature engineering, fitting and scoring.

Each public function takes ``(spark, data_dir)``, reads ``house_sales`` from
``data_dir`` and returns a DataFrame. Repeated exports of a sale (same
``sale_id``) are copies and count once. Statistics are fitted on train rows
and applied to every split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.functions.features import (
    assemble_date, days_since_mid_june, is_real_date, log_target, nonzero_flag, years_since_mid_june,
)
from loam.operators import profile, tabular
from loam.operators.ordering import first_rows
from loam.session import cut_lineage, job_dir, stored
from loam.sources.house import SALE_SCHEMA, SPLITS, read_sales

# The numeric attributes that are profiled and correlated, in report order.
ATTRIBUTES = [
    "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view", "condition",
    "grade", "sqft_above", "sqft_basement", "yr_built", "yr_renovated", "zipcode", "lat", "long",
    "sqft_living15", "sqft_lot15", "sale_yr", "sale_month", "sale_day",
]
# Raw attributes that enter the model as they are.
RAW_FEATURES = [
    "bedrooms", "bathrooms", "sqft_living", "sqft_lot", "floors", "waterfront", "view", "condition",
    "grade", "sqft_above", "sqft_basement", "lat", "long", "sqft_living15", "sqft_lot15",
]
# The nineteen model features, in feature-vector order.
MODEL_FEATURES = RAW_FEATURES + ["renovated", "distance", "built2sale_day", "built2sale_year"]
# On which side of the centroid a house lies.
SIDE_FLAGS = ["greater_long", "less_long", "greater_lat", "less_lat"]


def distinct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with repeated exports removed (rows with the same ``sale_id`` are copies).

    Copies agree on every column, so deduplicating on ``(sale_id, split)``
    removes the same rows, and makes ``split`` a grouping key: a filter on the
    split then reaches the Parquet scan instead of waiting for the shuffle.
    """
    return read_sales(spark, data_dir).dropDuplicates(["sale_id", "split"])


def materialized_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sales written once to the shared checkpoint folder, for jobs that pass over them several times.

    Each later pass (centroid, scaler, correlations, the final select) then
    reads the written rows instead of deduplicating the raw export again.
    """
    return cut_lineage(distinct_sales(spark, data_dir))


def dated_sales(spark: SparkSession, data_dir: str, sales: DataFrame | None = None) -> DataFrame:
    """Distinct sales whose sale date is real, with ``sale_date``."""
    s = distinct_sales(spark, data_dir) if sales is None else sales
    return s.where(is_real_date("sale_yr", "sale_month", "sale_day")).withColumn(
        "sale_date", assemble_date("sale_yr", "sale_month", "sale_day"))


def _invalid_reason() -> F.Column:
    return (F.when(~is_real_date("sale_yr", "sale_month", "sale_day"), F.lit("invalid_date"))
            .when(~F.coalesce(F.col("split").isin(*SPLITS), F.lit(False)), F.lit("unknown_split"))
            .when(F.col("split").isin("train", "valid") & F.col("price").isNull(), F.lit("missing_price")))


def house_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales: fixed schema, repeats removed, invalid rows quarantined, written by split.

    Invalid rows (impossible date, unknown split, train or valid row without a
    price) go to the quarantine with their reason; the rest are the clean
    table. Both are written in one pass over the deduplicated sales,
    partitioned by ``status`` (clean or quarantine) and split, so the clean
    table is the ``status=clean`` folder, partitioned by split, and reading it
    back prunes the quarantine away.
    """
    out = job_dir(spark, "house_ingest")
    sales = distinct_sales(spark, data_dir).withColumn("reason", _invalid_reason())
    sales = sales.withColumn("sale_date", F.when(F.col("reason").isNull() | (F.col("reason") != "invalid_date"),
                                                 assemble_date("sale_yr", "sale_month", "sale_day")))
    sales = sales.withColumn("status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine")))
    sales.write.mode("overwrite").partitionBy("status", "split").parquet(f"{out}/sales")
    back = spark.read.parquet(f"{out}/sales").where(F.col("status") == "clean")
    return back.select(*[F.col(f.name).cast(f.dataType) for f in SALE_SCHEMA.fields], F.col("sale_date").cast("date"))


def house_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split as stored, as distinct sales, and as kept by ingest."""
    raw = read_sales(spark, data_dir)
    clean = is_real_date("sale_yr", "sale_month", "sale_day") & ~(
        F.col("split").isin("train", "valid") & F.col("price").isNull())
    per_sale = raw.groupBy("split", "sale_id").agg(F.count(F.lit(1)).alias("copies"), F.first(clean).alias("ok"))
    return per_sale.groupBy("split").agg(
        F.sum("copies").cast("long").alias("raw_rows"), F.count(F.lit(1)).cast("long").alias("sales"),
        F.count_if(F.col("ok")).cast("long").alias("clean"))


def house_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split and column of the raw export: type, position, rows and non-NULL count."""
    return profile.column_profile(read_sales(spark, data_dir), "split")


def house_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per split and attribute."""
    return profile.describe_numeric(distinct_sales(spark, data_dir), ["price"] + ATTRIBUTES, "split")


def house_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width bins of log price per split, empty bins kept."""
    return profile.histogram(distinct_sales(spark, data_dir), log_target("price"), "split", bins=30)


def house_nonzero_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: sales, and how many were renovated, have a basement, a view or waterfront."""
    s = distinct_sales(spark, data_dir)
    return s.groupBy("split").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        profile.count_nonzero("yr_renovated").cast("long").alias("renovated"),
        profile.count_nonzero("sqft_basement").cast("long").alias("with_basement"),
        profile.count_nonzero("view").cast("long").alias("with_view"),
        profile.count_nonzero("waterfront").cast("long").alias("waterfront"))


def _train_with_log_price(spark: SparkSession, data_dir: str) -> DataFrame:
    s = distinct_sales(spark, data_dir).where(F.col("split") == "train")
    return s.withColumn("log_price", log_target("price"))


def house_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of attributes and log price over train sales."""
    return profile.correlation_pairs(_train_with_log_price(spark, data_dir), ["log_price"] + ATTRIBUTES)


def house_feature_ranking(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Attributes ranked by signed r with log price on train; ``kept`` when |r| > threshold."""
    corr = profile.target_correlation(_train_with_log_price(spark, data_dir), ["log_price"] + ATTRIBUTES, "log_price")
    return profile.rank_by_correlation(corr, "log_price", threshold)


def train_centroid(spark: SparkSession, data_dir: str, sales: DataFrame | None = None) -> tuple[float | None, float | None]:
    """Mean longitude and latitude of distinct train sales with both coordinates."""
    s = distinct_sales(spark, data_dir) if sales is None else sales
    return tabular.fit_centroid(s.where(F.col("split") == "train"))


def house_geo_features(spark: SparkSession, data_dir: str, fixed_origin: bool = False) -> DataFrame:
    """Distance from the train centroid (or the fixed origin) and four side flags per sale."""
    origin = tabular.FIXED_ORIGIN if fixed_origin else train_centroid(spark, data_dir)
    geo = tabular.geo_columns(origin)
    s = distinct_sales(spark, data_dir)
    return s.select("sale_id", *[c.alias(n) for n, c in geo.items()])


def age_columns() -> dict[str, F.Column]:
    return {
        "built2sale_day": days_since_mid_june("yr_built", "sale_date"),
        "built2sale_year": years_since_mid_june("yr_built", "sale_date"),
        "renovated": nonzero_flag("yr_renovated"),
    }


def house_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale date, days and whole years from mid-June of the build year, and a renovated flag."""
    s = dated_sales(spark, data_dir)
    return s.select("sale_id", "sale_date", *[c.alias(n) for n, c in age_columns().items()])


def derived_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated distinct sales with the age, renovation, distance and side-of-centroid features added."""
    sales = materialized_sales(spark, data_dir)
    origin = train_centroid(spark, data_dir, sales)
    s = dated_sales(spark, data_dir, sales)
    geo = tabular.geo_columns(origin)
    return s.withColumns({**age_columns(), "distance": geo["distance_km"], **{c: geo[c] for c in SIDE_FLAGS}})


def standardized_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, tabular.Scaler]:
    """Derived sales with the nineteen model features z-scored by train statistics."""
    d = derived_sales(spark, data_dir)
    scaler = tabular.fit_scaler(d.where(F.col("split") == "train"), MODEL_FEATURES)
    return d.withColumns({c: scaler.apply(c) for c in MODEL_FEATURES}), scaler


def house_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nineteen model features of every sale, z-scored with train means and population stds."""
    z, _ = standardized_sales(spark, data_dir)
    return z.select("sale_id", *[F.col(c).cast("double") for c in MODEL_FEATURES])


def zip_categories(spark: SparkSession, data_dir: str, sales: DataFrame | None = None) -> list[int]:
    """Sorted distinct zip codes of train sales."""
    s = read_sales(spark, data_dir) if sales is None else sales
    return tabular.fit_categories(s.where(F.col("split") == "train"), "zipcode")


def house_zip_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip code one-hot against the sorted train zip codes; the category list is persisted."""
    cats = zip_categories(spark, data_dir)
    spark.createDataFrame([(i, c) for i, c in enumerate(cats)], "zip_index int, zipcode int") \
        .write.mode("overwrite").parquet(f"{job_dir(spark, 'zip_one_hot')}/categories")
    s = distinct_sales(spark, data_dir)
    idx = tabular.category_index("zipcode", cats)
    return s.select("sale_id", "zipcode", idx.alias("zip_index"),
                    tabular.one_hot(idx, len(cats)).alias("zip_onehot"))


def train_zip_minimum(spark: SparkSession, data_dir: str, sales: DataFrame | None = None) -> int:
    """The smallest zip code of train sales."""
    s = read_sales(spark, data_dir) if sales is None else sales
    return s.where(F.col("split") == "train").agg(F.min("zipcode")).first()[0]


def house_zip_rebase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip codes rebased to ``zipcode - min(train zipcode) + 1``, gaps kept."""
    z0 = train_zip_minimum(spark, data_dir)
    return distinct_sales(spark, data_dir).select("sale_id", tabular.rebase_codes("zipcode", z0).alias("zip_code"))


def assembled_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Model-ready rows and the rows left out for a NULL feature.

    Rows carry ``features`` (the nineteen standardized values in order),
    ``zip_code`` (rebased) and ``label`` (log price, NULL in test).
    """
    z, _ = standardized_sales(spark, data_dir)
    z0 = train_zip_minimum(spark, data_dir)
    z = z.select("sale_id", "split", "zipcode", "price",
                 F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES]).alias("features"),
                 tabular.rebase_codes("zipcode", z0).alias("zip_code"),
                 F.when(F.col("split") != "test", log_target("price")).alias("label"))
    complete = F.forall("features", lambda x: x.isNotNull())
    return z.where(complete), z.where(~complete)


def house_assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ordered feature array per sale, with the zip index and log-price label apart.

    The number of rows left out for NULL features is written next to the run.
    """
    kept, dropped = assembled_sales(spark, data_dir)
    spark.createDataFrame([(dropped.count(),)], "rows_left_out long") \
        .write.mode("overwrite").parquet(f"{job_dir(spark, 'house_assemble_features')}/left_out")
    return kept.select("sale_id", "split", "features", "zip_code", "label")


def house_category_dataset(spark: SparkSession, data_dir: str, mode: str = "one_hot") -> DataFrame:
    """The model-ready table with the zip code coded as ``mode`` says, written by split.

    The feature array holds the nineteen standardized features and the side
    flags, then, in modes ``one_hot`` and ``both``, the zip code's indicators.
    Modes ``rebased`` and ``both`` have the rebased code in a column of its own,
    for models that learn a vector per code. Sales with a NULL feature are left
    out, and their number is written beside the table.
    """
    if mode not in ("one_hot", "rebased", "both"):
        raise ValueError(f"unknown category mode {mode!r}; use one_hot, rebased or both")
    run = job_dir(spark, "house_category_dataset")
    z, _ = standardized_sales(spark, data_dir)
    features = F.array(*[F.col(c).cast("double") for c in MODEL_FEATURES + SIDE_FLAGS])
    codes = []
    if mode != "rebased":
        cats = zip_categories(spark, data_dir)
        indicators = tabular.one_hot(tabular.category_index("zipcode", cats), len(cats))
        features = F.concat(features, indicators.cast("array<double>"))
    if mode != "one_hot":
        codes = [tabular.rebase_codes("zipcode", train_zip_minimum(spark, data_dir)).alias("zip_code")]
    complete = F.lit(True)
    for c in MODEL_FEATURES:
        complete = complete & F.col(c).isNotNull()
    z.agg(F.count_if(~complete).alias("rows_left_out")).write.parquet(f"{run}/left_out")
    rows = z.where(complete).select("sale_id", "split", features.alias("features"), *codes, log_target("price").alias("label"))
    rows.write.partitionBy("split").parquet(f"{run}/sales")
    return spark.read.schema(rows.schema).parquet(f"{run}/sales").select(*rows.columns)


def export_splits(sales: DataFrame, folder: str) -> DataFrame:
    """Write each split of ``sales`` as CSV files with a header below ``folder``, and read them all back.

    All exports have the same fields in the same order, but ``price`` is left out of
    the test export. NULLs are empty fields. The rows read back have the split they
    were exported under.
    """
    spark = sales.sparkSession
    exports = []
    for (split,) in sorted(sales.select("split").distinct().collect()):
        rows = sales.where(F.col("split") == split).drop("split", *(["price"] if split == "test" else []))
        rows.write.option("header", True).csv(f"{folder}/{split}")
        exports.append(spark.read.schema(rows.schema).option("header", True).csv(f"{folder}/{split}").withColumn("split", F.lit(split)))
    if not exports:
        return sales
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports).select(*sales.columns)


def house_splits_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed splits as CSV exports for model training, read back without the zip code's indicator fields."""
    run = job_dir(spark, "house_splits_export")
    z, _ = standardized_sales(spark, data_dir)
    cats = zip_categories(spark, data_dir)
    fields = [*[F.col(c).cast("double") for c in MODEL_FEATURES], *SIDE_FLAGS,
              tabular.rebase_codes("zipcode", train_zip_minimum(spark, data_dir)).alias("zip_code")]
    indicators = [F.when(F.col("zipcode") == c, 1).otherwise(0).alias(f"zip__{c}") for c in cats]
    price = F.when(F.col("split") != "test", log_target("price")).alias("price")
    sales = stored(z.select("sale_id", "split", price, *fields, *indicators), f"{run}/sales")
    return export_splits(sales, f"{run}/exports").drop(*[f"zip__{c}" for c in cats])


def house_feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution of every unscaled model feature over train sales, in bins that suit its values."""
    train = cut_lineage(derived_sales(spark, data_dir).where(F.col("split") == "train").select(
        *MODEL_FEATURES, "zipcode", *SIDE_FLAGS))
    return profile.automatic_histograms(train, train.columns)


def house_split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far every attribute's distribution in the other splits lies from that in train."""
    return profile.drift(materialized_sales(spark, data_dir).select("split", *ATTRIBUTES), ATTRIBUTES, "split", "train")


def house_head(spark: SparkSession, data_dir: str, n: int | None = 5) -> DataFrame:
    """The first ``n`` train sales by house id, then sale id, with their position."""
    s = distinct_sales(spark, data_dir).where(F.col("split") == "train")
    s = s.select("sale_id", "id", "split", "price", "zipcode", "sqft_living")
    top = first_rows(s, ["id", "sale_id"], n)
    return top.select(F.col("position").cast("int"), "sale_id", "id", "split", "price", "zipcode", "sqft_living")


def house_approx_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles per zip code from a mergeable sketch; ``n`` is exact."""
    s = distinct_sales(spark, data_dir).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return s.groupBy("zipcode").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("q")).select(
        "zipcode", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def house_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-zip mean log price of train, scored on valid: MAE in price units and MSE in log space."""
    s = distinct_sales(spark, data_dir).where(F.col("price").isNotNull())
    means = s.where(F.col("split") == "train").groupBy("zipcode").agg(F.avg(log_target("price")).alias("m"))
    valid = s.where(F.col("split") == "valid").join(means, "zipcode")
    scored = valid.select("zipcode", F.abs(F.expm1("m") - F.col("price")).alias("ae"),
                          F.pow(F.col("m") - log_target("price"), 2).alias("se"))
    return scored.rollup("zipcode").agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.avg("ae").alias("mae"), F.avg("se").alias("mse_log"))


def house_features_prepare(spark: SparkSession, data_dir: str, threshold: float = 0.0) -> DataFrame:
    """Raw sales to the model-ready table, every statistic fitted on train.

    Chain: log target, renovation flag, geographic distance and side flags,
    sale-date assembly and age features, selection of the model features whose
    |r| with log price on train exceeds ``threshold``, z-scoring of the kept
    features, the zip-code one-hot and the rebased zip code. Sales with an
    impossible date are left out. The fitted state (centroid, scaler, zip list,
    zip minimum) is a handful of numbers, so applying it never shuffles sales.
    """
    sales = materialized_sales(spark, data_dir)
    origin = train_centroid(spark, data_dir, sales)
    d = dated_sales(spark, data_dir, sales)
    geo = tabular.geo_columns(origin)
    d = d.withColumns({**age_columns(), "distance": geo["distance_km"],
                       **{k: v for k, v in geo.items() if k != "distance_km"},
                       "log_price": log_target("price")})
    train = d.where(F.col("split") == "train")
    corr = profile.target_correlation(train, MODEL_FEATURES + ["log_price"], "log_price")
    r = {row["column_name"]: row["r"] for row in corr.collect()}
    kept = [c for c in MODEL_FEATURES if r.get(c) is not None and abs(r[c]) > threshold]
    scaler = tabular.fit_scaler(train, kept)
    cats = zip_categories(spark, data_dir, sales)
    z0 = train_zip_minimum(spark, data_dir, sales)
    idx = tabular.category_index("zipcode", cats)
    return d.select(
        "sale_id", "split", "zipcode",
        *[scaler.apply(c).alias(c) for c in kept],
        "greater_long", "less_long", "greater_lat", "less_lat",
        tabular.one_hot(idx, len(cats)).alias("zip_onehot"),
        tabular.rebase_codes("zipcode", z0).alias("zip_code"),
        F.when(F.col("split") != "test", F.col("log_price")).alias("label"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs whose results are exact.

SPLIT_COUNTS_SQL = """
SELECT split, CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS sales,
       CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS clean
FROM (
  SELECT split, sale_id, count(*) AS copies,
         bool_or(try_cast(format('{:04d}-{:02d}-{:02d}', sale_yr, sale_month, sale_day) AS DATE) IS NOT NULL
                 AND NOT (split IN ('train', 'valid') AND price IS NULL)) AS ok
  FROM house_sales GROUP BY split, sale_id)
GROUP BY split
"""

NONZERO_COUNTS_SQL = """
SELECT split, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE coalesce(yr_renovated <> 0, false)) AS BIGINT) AS renovated,
       CAST(count(*) FILTER (WHERE coalesce(sqft_basement <> 0, false)) AS BIGINT) AS with_basement,
       CAST(count(*) FILTER (WHERE coalesce(view <> 0, false)) AS BIGINT) AS with_view,
       CAST(count(*) FILTER (WHERE coalesce(waterfront <> 0, false)) AS BIGINT) AS waterfront
FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales)
GROUP BY split
"""

HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, sale_id) AS INTEGER) AS position,
       sale_id, id, split, price, zipcode, sqft_living
FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales WHERE split = 'train')
ORDER BY id, sale_id
LIMIT 5
"""

ZIP_REBASE_SQL = """
SELECT sale_id, CAST(zipcode - (SELECT min(zipcode) FROM house_sales WHERE split = 'train') + 1 AS INTEGER) AS zip_code
FROM (SELECT DISTINCT sale_id, zipcode FROM house_sales)
"""

AGE_FEATURES_SQL = """
SELECT sale_id, sale_date,
       CAST(date_diff('day', make_date(yr_built, 6, 15), sale_date) AS INTEGER) AS built2sale_day,
       CAST(trunc((12 * (sale_yr - yr_built) + (sale_month - 6) + (sale_day - 15) / 31.0) / 12.0) AS INTEGER)
         AS built2sale_year,
       CAST(yr_renovated <> 0 AS INTEGER) AS renovated
FROM (SELECT *, try_cast(format('{:04d}-{:02d}-{:02d}', sale_yr, sale_month, sale_day) AS DATE) AS sale_date
      FROM (SELECT DISTINCT ON (sale_id) * FROM house_sales))
WHERE sale_date IS NOT NULL
"""

# The raw-export profile, one SELECT per column in table order, built from the sale schema.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT split, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"CAST({i + 1} AS INTEGER) AS position, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count({f.name}) AS BIGINT) AS non_null FROM house_sales GROUP BY split"
    for i, f in enumerate(SALE_SCHEMA.fields))
