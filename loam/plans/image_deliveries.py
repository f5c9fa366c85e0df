"""Later deliveries of image files, added to a prepared image dataset.

A delivery is a folder tree like that of the first images, ``images/train/<label>/<file>``
and ``images/test/<id>.<ext>``. Spark's image source decodes the files, JPEG and PNG.
The dataset's earlier rows, splits and label ids never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loam.operators import images as im
from loam.plans.images import last_valid_images, path_label, probe_files, read_tensors, test_id, with_split
from loam.session import job_dir, stored

#: The part of a file's address that names it within a delivery.
RELATIVE_PATH = r"/(images/(?:train|test)/.+)$"


def _relative(address: Column) -> Column:
    return F.regexp_extract(address, RELATIVE_PATH, 1)


def _unescaped(address: Column | str) -> Column:
    """An address from Spark's file listing, in which a plus sign is itself and other characters may be escaped."""
    return F.url_decode(F.replace(address, F.lit("+"), F.lit("%2B")))


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, content)`` of every file in a delivery, named as in the dataset.

    Spark reads no row from an empty file, so these come from its list of files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    listed = spark.createDataFrame([(f,) for f in files.inputFiles()], "address string").select(_relative(_unescaped("address")).alias("path"))
    contents = files.select(_relative(F.col("path")).alias("path"), "content")
    return listed.where("path != ''").join(contents, "path", "left")


def decoded_images(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, pixels)``: 48 x 48 RGB bytes of every file in a delivery that Spark can decode."""
    found = spark.read.format("image").option("recursiveFileLookup", "true").option("dropInvalid", "true").load(folder)
    path = _relative(_unescaped("image.origin"))
    image = found.select(path.alias("path"), "image.height", "image.width", F.col("image.nChannels").alias("channels"), "image.data")
    return image.mapInArrow(im.resize_decoded_batches, "path string, pixels binary")


def extended_labels(index: DataFrame, labels: DataFrame) -> DataFrame:
    """Index rows for the labels that ``index`` lacks: the next free ids, in code-point order.

    Labels are classes, so there are few, and one task numbers the new ones.
    """
    new = labels.select("label").distinct().join(index, "label", "left_anti").agg(F.array_sort(F.collect_list("label")).alias("_new"))
    known = index.agg(F.coalesce(F.max("label_id") + 1, F.lit(0)).alias("_first"))
    rows = new.crossJoin(known).select("_first", F.size("_new").alias("_n"), F.posexplode("_new").alias("_at", "label"))
    return rows.select("label", (F.col("_first") + F.col("_at")).cast("int").alias("label_id"), (F.col("_first") + F.col("_n")).cast("int").alias("num_classes"))


def append_images(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Add the new files in ``folder`` to the dataset that ``prepare_images`` wrote to ``store``.

    Files whose path the dataset or its rejects hold are left out, so a delivery
    that comes again changes nothing. New labels get the next free ids. The labeled
    photos are split by the usual rule, applied to them alone. Unreadable files, and
    test files whose name is not a number, go to the dataset's rejects with a
    reason. Returns the rows that were added.
    """
    delivery = job_dir(spark, "image_delivery")
    known = read_tensors(spark, store).select("path").union(spark.read.parquet(f"{store}/rejects").select("path"))
    files = delivered_files(spark, folder).join(known, "path", "left_anti")
    named = F.coalesce(test_id().cast("string"), path_label())
    probed = probe_files(files).select("path", F.when(named.isNull(), "file_name").otherwise(F.col("reason")).alias("reason"))
    read = stored(probed.join(decoded_images(spark, folder), "path", "left")
                  .withColumn("reason", F.coalesce("reason", F.when(F.col("pixels").isNull(), F.lit("corrupt")))), f"{delivery}/read")
    good = read.where("reason is null").withColumns({"id": test_id(), "label": path_label()})
    names = good.where("label is not null").select("path", "label")
    index = spark.read.parquet(f"{store}/label_index")
    added_labels = stored(extended_labels(index.select("label", "label_id"), names), f"{delivery}/labels")
    labels = index.select("label", "label_id").union(added_labels.select("label", "label_id"))
    last_valid = stored(last_valid_images(names), f"{delivery}/last_valid")
    split = F.when(F.col("id").isNotNull(), F.lit("test")).otherwise(F.col("split"))
    size = F.lit(im.SIZE)
    added = stored(with_split(good.join(labels, "label", "left"), last_valid).select(
        "path", "id", "label", "label_id", split.alias("split"), size.alias("height"), size.alias("width"), F.lit(3).alias("channels"), "pixels"),
        f"{delivery}/added")
    # the index first and the rows last: a delivery that broke off is completed when it comes again
    added_labels.write.mode("append").parquet(f"{store}/label_index")
    read.where("reason is not null").select("path", "reason").write.mode("append").parquet(f"{store}/rejects")
    added.write.mode("append").partitionBy("split").parquet(f"{store}/tensors")
    return added
