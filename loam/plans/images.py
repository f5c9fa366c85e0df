"""Image jobs: scans, label index, class counts, split, tensors, augmentation and scores.

Labeled images are ``images/train/<label>/<file>`` and unlabeled ones
``images/test/<id>.<ext>`` in ``image_files`` (``path``, ``content``, ...). The
folder name is the label exactly as stored. Class ids are ranks of the labels
in code-point order, so they never depend on listing order. Logit vectors in
``image_scores`` have one value per class in class-id order.
"""

from __future__ import annotations

import math
from fractions import Fraction

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType, StructField, StructType

from loam.functions.arrays import argmax_first, log_sum_exp
from loam.operators import images as im
from loam.operators.ordering import number_rows
from loam.session import job_dir, read_table, stored

LABELED_PATH = r"^images/train/([^/]+)/([^/]+)$"
TEST_PATH = r"^images/test/([^/]+)$"
ACCEPTED_TEST_NAME = r"^([0-9]+)\.[A-Za-z]{3}$"
ACCEPTED_TEST_PATH = r"^images/test/([0-9]+)\.[A-Za-z]{3}$"
VALID_SHARE = 0.15
SPLIT_SEED = 1111
AUGMENT_COPIES = 2
AUGMENT_SEED = 7
EPOCHS = 50
BATCH_SIZE = 32
SHUFFLE_SEED = 17


def labeled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, label, content)`` of files one folder below ``images/train/``."""
    files = read_table(spark, data_dir, "image_files").where(
        F.col("path").startswith("images/train/") & F.col("path").rlike(LABELED_PATH))
    return files.select("path", F.regexp_extract("path", LABELED_PATH, 1).alias("label"), "content")


def test_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, name, id)`` of files directly in ``images/test/``; ``id`` is NULL for other names."""
    files = read_table(spark, data_dir, "image_files").where(
        F.col("path").startswith("images/test/") & F.col("path").rlike(TEST_PATH)).select("path")
    name = F.regexp_extract("path", TEST_PATH, 1)
    stem = F.regexp_extract(name, ACCEPTED_TEST_NAME, 1)
    return files.select("path", name.alias("name"),
                        F.when(name.rlike(ACCEPTED_TEST_NAME), stem.try_cast("bigint")).alias("id"))


def probe_files(files: DataFrame) -> DataFrame:
    """Readability, stored size and channels of each ``(path, content)`` row."""
    return files.select("path", "content").mapInArrow(im.probe_batches, im.PROBE_SCHEMA)


def scanned_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    probed = probe_files(labeled_files(spark, data_dir))
    return probed.select("path", F.regexp_extract("path", LABELED_PATH, 1).alias("label"), "readable",
                         "height", "width", "channels", "reason")


def scan_labeled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labeled file with its label, readability and stored size; unreadable ones go to a reject table."""
    scanned = scanned_labeled(spark, data_dir)
    scanned.where(~F.col("readable")).select("path", "label", "reason").write.mode("overwrite").parquet(
        f"{job_dir(spark, 'scan_labeled_images')}/rejects")
    return scanned


def scan_test_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test files named ``<digits>.<ext>`` with their integer id and rank; other names are reported."""
    names = test_names(spark, data_dir)
    names.where(F.col("id").isNull()).select("path", "name").write.mode("overwrite").parquet(
        f"{job_dir(spark, 'scan_test_images')}/other_names")
    accepted = names.where(F.col("id").isNotNull()).select("id", "path")
    return number_rows(accepted, ["id"]).select("id", "path", "position")


def label_index(readable_labels: DataFrame) -> DataFrame:
    """``(label, label_id, num_classes)``: 0-based ranks of the distinct labels in code-point order.

    The distinct labels are the classes (tens to thousands of values), so they
    are ranked on the driver in UTF-8 byte order, which is code-point order.
    """
    labels = sorted((r["label"] for r in readable_labels.select("label").distinct().collect()),
                    key=lambda c: c.encode("utf-8"))
    rows = [(c, i, len(labels)) for i, c in enumerate(labels)]
    return readable_labels.sparkSession.createDataFrame(rows, "label string, label_id int, num_classes int")


def readable_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, label)`` of readable labeled images."""
    return scanned_labeled(spark, data_dir).where(F.col("readable")).select("path", "label")


def stored_readable(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """``(path, label)`` of readable labeled images, written once so that each file is examined once."""
    return stored(readable_labeled(spark, data_dir), f"{job_dir(spark, job)}/readable")


def image_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class ids of the labels of readable images, persisted as a table."""
    path = f"{job_dir(spark, 'image_label_index')}/label_index"
    label_index(readable_labeled(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("label", "label_id", "num_classes")


def image_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and readable images per label folder."""
    return scanned_labeled(spark, data_dir).groupBy("label").agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.count_if(F.col("readable")).cast("long").alias("images"))


def valid_quotas(counts: dict[str, int], valid: float = VALID_SHARE) -> dict[str, int]:
    """Validation images per label: ``ceil(valid * n)`` in all, by floors and largest remainders.

    Remainder ties go to the label that comes first in code-point order.
    """
    n = sum(counts.values())
    total = math.ceil(Fraction(str(valid)) * n)
    quota = {c: total * k // n for c, k in counts.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(total * counts[c] % n), c.encode("utf-8")))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _path_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("path")).bitwiseAND(F.lit(0x7FFFFFFF)).cast("long")


def last_valid_images(images: DataFrame, valid: float = VALID_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """``(label, last)``: the last validation image of each label that has any, as ``(hash, path)``.

    Images are numbered by ``(label rank, hash of seed and path, path)``. A
    label's first ``quota`` positions, found from the small per-label counts,
    are validation. No label's images are ever gathered in a single task.
    """
    counts = {r["label"]: r["n"] for r in images.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = valid_quotas(counts, valid)
    ends, before = [], 0
    for rank, c in enumerate(sorted(counts, key=lambda c: c.encode("utf-8"))):
        ends.append((c, rank, before + quota[c] if quota[c] else None))
        before += counts[c]
    table = images.sparkSession.createDataFrame(ends, "label string, _rank long, _end long")
    # one row per class
    keyed = images.select("path", "label").join(F.broadcast(table), "label").withColumn("_hash", _path_hash(seed))
    numbered = number_rows(keyed, ["_rank", "_hash", "path"], out="_pos")
    return numbered.where(F.col("_pos") == F.col("_end")).select(
        "label", F.struct(F.col("_hash").alias("hash"), "path").alias("last"))


def with_split(images: DataFrame, last_valid: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: valid up to the label's last validation image, train after it."""
    place = F.struct(_path_hash(seed).alias("hash"), "path")
    split = F.when(place <= F.col("last"), F.lit("valid")).otherwise(F.lit("train"))
    return images.join(last_valid, "label", "left").withColumn("split", split).drop("last")


def stratified_split(images: DataFrame, valid: float = VALID_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """``(path, label, split)``: per label, its quota of images with the smallest seeded hashes is valid."""
    return with_split(images, last_valid_images(images, valid, seed), seed).select("path", "label", "split")


def image_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labeled images split into train and 15% valid with every label's share kept."""
    return stratified_split(stored_readable(spark, data_dir, "image_stratified_split"))


def one_hot_label(label_id: Column, k: Column | int) -> Column:
    """A length-k 0/1 array with 1 at ``label_id``."""
    k = F.lit(k) if isinstance(k, int) else k
    return F.transform(F.sequence(F.lit(0), k - 1), lambda i: F.when(i == label_id, 1).otherwise(0))


def image_label_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class id of every readable labeled image as a length-K indicator vector."""
    images = stored_readable(spark, data_dir, "image_label_vectors")
    index = label_index(images)
    return images.join(F.broadcast(index), "label").select(
        "path", "label_id", one_hot_label(F.col("label_id"), F.col("num_classes")).alias("onehot"))


def epoch_batches(images: DataFrame, epochs: int = EPOCHS, size: int = BATCH_SIZE,
                  seed: int = SHUFFLE_SEED) -> DataFrame:
    """``(epoch, position, batch_id, path, label_id)``: the images in a new random order for every epoch.

    The images are numbered once, in the order of a hash of the seed and the path,
    so the result does not depend on partitioning. Each epoch permutes these numbers
    by a rule of its own, which gives every position without another sort.
    """
    numbered = number_rows(images.select("path", "label_id", _path_hash(seed).alias("_hash")), ["_hash", "path"], out="_number")
    n = numbered.count()

    @pandas_udf("long")
    def position(number: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(im.shuffled(number.to_numpy() - 1, key.to_numpy(), n) + 1)
    rows = numbered.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    return rows.withColumn("position", position("_number", F.xxhash64(F.lit(seed), "epoch"))).select(
        "epoch", "position", F.floor((F.col("position") - 1) / F.lit(size)).cast("long").alias("batch_id"), "path",
        "label_id")


def image_epoch_batches(spark: SparkSession, data_dir: str, epochs: int = EPOCHS, size: int = BATCH_SIZE,
                        seed: int = SHUFFLE_SEED) -> DataFrame:
    """The training images shuffled anew for every epoch and cut into batches."""
    images = stored_readable(spark, data_dir, "image_epoch_batches")
    train = stratified_split(images).where(F.col("split") == "train")
    return epoch_batches(train.join(F.broadcast(label_index(images)), "label"), epochs, size, seed)


# ---------------------------------------------------------------- pixels

def usable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(path, content)`` of the labeled files and the accepted test files."""
    path = F.col("path")
    return read_table(spark, data_dir, "image_files").where(
        path.startswith("images/") & (path.rlike(LABELED_PATH) | test_id().isNotNull())).select("path", "content")


def test_id() -> Column:
    """The number in the path of an accepted test file; NULL for any other path."""
    return F.nullif(F.regexp_extract("path", ACCEPTED_TEST_PATH, 1), F.lit("")).try_cast("bigint")


def path_label() -> Column:
    """The folder name in the path of a labeled file; NULL for any other path."""
    return F.when(F.col("path").rlike(LABELED_PATH), F.regexp_extract("path", LABELED_PATH, 1))


def resized(files: DataFrame) -> DataFrame:
    """``(path, reason, pixels)``: 48 x 48 RGB bytes, or a reason when the file cannot be decoded."""
    return files.select("path", "content").mapInArrow(im.resize_batches, im.RESIZED_SCHEMA)


def with_unit_floats(images: DataFrame) -> DataFrame:
    """``images`` with the bytes of ``pixels`` as floats in [0, 1]."""
    kinds = [StructField(f.name, ArrayType(FloatType()) if f.name == "pixels" else f.dataType) for f in images.schema]
    return images.mapInArrow(im.unit_float_batches, StructType(kinds))


def image_resize_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable labeled and accepted test images as 48 x 48 RGB floats in [0, 1]."""
    out = usable_files(spark, data_dir).mapInArrow(im.resize_float_batches, im.RESIZED_FLOATS_SCHEMA).where(F.col("reason").isNull())
    return out.select("path", F.lit(im.SIZE).alias("height"), F.lit(im.SIZE).alias("width"),
                      F.lit(3).alias("channels"), "pixels")


def image_channels_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable images at their stored size as channel-first RGB floats (a true transpose)."""
    out = usable_files(spark, data_dir).mapInArrow(im.channels_first_batches, im.CHW_SCHEMA)
    return out.select("path", "height", "width", F.lit(3).alias("channels"), "pixels_chw")


def prepare_images(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Both image folders to one split tensor table, written by split under ``store``.

    Undecodable files go to ``store/rejects`` with a reason, the label index to
    ``store/label_index``, and the tensors to ``store/tensors`` partitioned by
    split, so one split can be read alone.
    """
    decoded = stored(resized(usable_files(spark, data_dir)), f"{store}/decoded")
    decoded.where(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(
        f"{store}/rejects")
    good = decoded.where(F.col("reason").isNull()).withColumns({"id": test_id(), "label": path_label()})
    names = good.where(F.col("label").isNotNull()).select("path", "label")
    # both tables have a row per class; read back from files, their sizes are known when Spark plans the joins
    index = stored(label_index(names), f"{store}/label_index").select("label", "label_id")
    last_valid = stored(last_valid_images(names), f"{store}/last_valid")
    split = F.when(F.col("id").isNotNull(), F.lit("test")).otherwise(F.col("split"))
    table = with_split(good.join(index, "label", "left"), last_valid).select(
        "path", "id", "label", "label_id", split.alias("split"), F.lit(im.SIZE).alias("height"),
        F.lit(im.SIZE).alias("width"), F.lit(3).alias("channels"), "pixels")
    table.write.mode("overwrite").partitionBy("split").parquet(f"{store}/tensors")
    return read_tensors(spark, store)


def read_tensors(spark: SparkSession, store: str, split: str | None = None) -> DataFrame:
    """The tensor table of ``store``, or only one split of it (partition pruning reads only that folder)."""
    df = spark.read.parquet(f"{store}/tensors")
    if split is not None:
        df = df.where(F.col("split") == split)
    return df.select("path", "id", "label", "label_id", "split", "height", "width", "channels", "pixels")


def image_dataset_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labeled and test image folders as one split 48 x 48 RGB tensor table."""
    return prepare_images(spark, data_dir, job_dir(spark, "image_dataset_prepare"))


def _uniform(seed: int, k: int) -> Column:
    """A number in [0, 1) fixed by the seed, the path, the copy and ``k``."""
    h = F.xxhash64(F.lit(seed), F.col("path"), F.col("copy"), F.lit(k)).bitwiseAND(F.lit((1 << 52) - 1))
    return h.cast("double") / F.lit(float(1 << 52))


def augment_train(tensors: DataFrame, copies: int = AUGMENT_COPIES, seed: int = AUGMENT_SEED) -> DataFrame:
    """``copies`` random affine variants of each train image; parameters hashed from seed, path and copy."""
    rows = tensors.where(F.col("split") == "train").select("path", "label", "pixels")
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    rows = rows.withColumns({
        "angle": (_uniform(seed, 0) * 2 - 1) * 10.0,
        "zoom": 0.9 + _uniform(seed, 1) * 0.2,
        "shift_x": (_uniform(seed, 2) * 2 - 1) * 0.1,
        "shift_y": (_uniform(seed, 3) * 2 - 1) * 0.1,
        "flip": _uniform(seed, 4) < 0.5,
    })
    out = rows.select("path", "copy", "pixels", "angle", "zoom", "shift_x", "shift_y", "flip").mapInArrow(
        im.augment_batches, im.AUGMENTED_SCHEMA)
    return out.select("path", "copy", path_label().alias("label"), "pixels")


def image_augment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two seeded random variants of every training image."""
    tensors = prepare_images(spark, data_dir, job_dir(spark, "image_augment"))
    return augment_train(tensors)


# ---------------------------------------------------------------- scores

def known_labels(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """The label index stored at ``index_path``, or one built from the image files when none is given."""
    return spark.read.parquet(index_path) if index_path else image_label_index(spark, data_dir)


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores with ``true_label`` from the path (NULL for test paths)."""
    return read_table(spark, data_dir, "image_scores").select("path", "model", "logits", path_label().alias("true_label"))


def image_score_decode(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Predicted class id and name of each logit vector, beside the true label where there is one."""
    pred = scored_rows(spark, data_dir).where(F.col("logits").isNotNull()).withColumn(
        "pred_id", argmax_first(F.col("logits")))
    names = known_labels(spark, data_dir, index_path).select(
        F.col("label_id").alias("pred_id"), F.col("label").alias("pred_label"))
    return pred.join(names, "pred_id", "left").select(
        "path", "model", "pred_id", "pred_label", "true_label",
        F.when(F.col("true_label").isNotNull(), F.col("pred_label") == F.col("true_label")).alias("correct"))


def with_true_id(scores: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``true_id``, the class id of the true label."""
    return scores.join(index.select(F.col("label").alias("true_label"), F.col("label_id").alias("true_id")),
                       "true_label", "left")


def image_score_eval(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Accuracy and mean cross-entropy of each model's logits against the folder labels."""
    rows = with_true_id(scored_rows(spark, data_dir), known_labels(spark, data_dir, index_path))
    ok = F.col("logits").isNotNull() & F.col("true_id").isNotNull()
    loss = log_sum_exp(F.col("logits")) - F.get(F.col("logits"), F.col("true_id"))
    scored = rows.select("model", ok.alias("ok"), F.when(ok, argmax_first(F.col("logits")) == F.col("true_id"))
                         .alias("hit"), F.when(ok, loss).alias("loss"))
    out = scored.groupBy("model").agg(
        F.count_if("ok").cast("long").alias("n"), F.count_if(F.col("hit")).cast("long").alias("correct"),
        F.avg("loss").alias("cross_entropy"), F.count_if(~F.col("ok")).cast("long").alias("skipped"))
    return out.select("model", "n", "correct", F.try_divide(F.col("correct").cast("double"), F.col("n")).alias("accuracy"),
                      "cross_entropy", "skipped")


def confusion_counts(scores: DataFrame, index: DataFrame) -> DataFrame:
    """``(model, true_id, pred_id, count)`` for every pair of classes, zeros included."""
    rows = with_true_id(scores, index)
    scored = rows.where(F.col("logits").isNotNull() & F.col("true_id").isNotNull()).select(
        "model", "true_id", argmax_first(F.col("logits")).alias("pred_id"))
    counts = scored.groupBy("model", "true_id", "pred_id").agg(F.count(F.lit(1)).alias("count"))
    ids = F.sequence(F.lit(0), F.lit(index.count() - 1))
    grid = rows.select("model").distinct().select("model", F.explode(ids).alias("true_id")).select(
        "model", "true_id", F.explode(ids).alias("pred_id"))
    return grid.join(counts, ["model", "true_id", "pred_id"], "left").select(
        "model", F.col("true_id").cast("int"), F.col("pred_id").cast("int"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def image_confusion_matrix(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """K x K counts of true against predicted class per model, zeros included."""
    return confusion_counts(scored_rows(spark, data_dir), known_labels(spark, data_dir, index_path))


def class_report(counts: DataFrame, index: DataFrame) -> DataFrame:
    """Precision, recall, F1 and the most frequent mistake per model and class, from confusion counts.

    A ratio is NULL when its divisor is 0, and ``mistaken_for`` when no row of
    the class is predicted wrongly; ties go to the smaller class id.
    """
    right = F.col("true_id") == F.col("pred_id")
    wrong = F.when(~right & (F.col("count") > 0), F.struct("count", (-F.col("pred_id")).alias("minus_id")))
    of_class = counts.groupBy("model", F.col("true_id").alias("label_id")).agg(
        F.sum("count").alias("support"), F.sum(F.when(right, F.col("count")).otherwise(F.lit(0))).alias("correct"),
        (-F.max(wrong)["minus_id"]).alias("_other"))
    as_class = counts.groupBy("model", F.col("pred_id").alias("label_id")).agg(F.sum("count").alias("predicted"))
    names = index.select("label_id", "label")
    others = index.select(F.col("label_id").alias("_other"), F.col("label").alias("mistaken_for"))
    rows = of_class.join(as_class, ["model", "label_id"]).join(names, "label_id").join(others, "_other", "left")
    correct = F.col("correct").cast("double")
    return rows.select(
        "model", "label_id", "label", "support", "predicted", "correct",
        F.try_divide(correct, F.col("predicted")).alias("precision"), F.try_divide(correct, F.col("support")).alias("recall"),
        F.try_divide(2 * correct, F.col("predicted") + F.col("support")).alias("f1"), "mistaken_for")


def image_class_report(spark: SparkSession, data_dir: str, index_path: str | None = None) -> DataFrame:
    """Precision, recall and F1 of each image model per class, with the class it is most often mistaken for."""
    index = known_labels(spark, data_dir, index_path)
    return class_report(confusion_counts(scored_rows(spark, data_dir), index), index)


def minmax_scale(a: Column) -> Column:
    """Each value of an array rescaled by the array's own minimum and maximum; NULL when constant."""
    lo, hi = F.array_min(a).cast("double"), F.array_max(a).cast("double")
    return F.when(hi > lo, F.transform(a, lambda x: (x.cast("double") - lo) / (hi - lo)))


def logits_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logit vector rescaled to [0, 1] by its own range."""
    return read_table(spark, data_dir, "image_scores").select("path", "model", minmax_scale(F.col("logits")).alias("scaled"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs whose results are exact.

TEST_IMAGES_SQL = """
WITH names AS (
  SELECT path, regexp_extract(path, '^images/test/([^/]+)$', 1) AS name
  FROM image_files WHERE regexp_matches(path, '^images/test/[^/]+$')),
accepted AS (
  SELECT CAST(regexp_extract(name, '^([0-9]+)\\.', 1) AS BIGINT) AS id, path
  FROM names WHERE regexp_matches(name, '^[0-9]+\\.[A-Za-z]{3}$'))
SELECT id, path, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position FROM accepted
"""

LOGITS_MINMAX_SQL = """
SELECT path, model,
       CASE WHEN list_max(logits)::DOUBLE > list_min(logits)::DOUBLE
            THEN list_transform(logits, lambda x: (x::DOUBLE - list_min(logits)::DOUBLE)
                                                  / (list_max(logits)::DOUBLE - list_min(logits)::DOUBLE))
       END AS scaled
FROM image_scores
"""
