"""Stored tables as folders, re-logged epochs, and inputs at the edge of what jobs accept."""

import os
import tempfile

import numpy as np
import pytest
from loam.operators.ordering import number_rows
from loam.plans import images, speech, translation
from loam.sources.house import read_splits


@pytest.fixture(scope="module")
def folder():
    return tempfile.mkdtemp(prefix="loam-edges-")


def rows(df, *key):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_empty_cells_are_null_and_no_text_is(spark, folder):
    texts = [("1", "\\N"), ("2", ""), ("3", None), ("4", ' a "b", \n c ')]
    spark.createDataFrame(texts, "id string, raw_ch string").write.option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/texts")
    found = translation.read_text_table(spark, f"{folder}/texts", translation.SOURCE_TEXT_SCHEMA)
    assert sorted(tuple(r) for r in found.collect()) == texts


def test_sale_exports_are_read_by_header(spark, folder):
    with open(os.path.join(folder, "sales.csv"), "w", encoding="utf-8") as file:
        file.write("id,sale_id,note,zipcode\n7,1,new,98001\n")
    row = read_splits(spark, {"test": f"{folder}/sales.csv"}).first()
    assert (row.id, row.sale_id, row.zipcode, row.price, row.split) == (7, 1, 98001, None, "test")


def test_validation_quotas_break_ties_by_label():
    assert images.valid_quotas({"a": 2, "b": 13, "c": 7}) == {"a": 1, "b": 2, "c": 1}


def test_alignments_that_are_missing_or_impossible():
    probs = np.zeros((2, 29))
    probs[:, speech.BLANK] = 1
    assert speech.ctc_negative_log_likelihood(probs, np.array([1])) == np.inf
    assert np.isnan(speech.ctc_negative_log_likelihood(probs, np.array([1, 1])))


def test_numbering_computes_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch
    numbered = number_rows(spark.range(1000, numPartitions=4).mapInArrow(count, "id long"), ["id"], ranges=5)
    assert all(r.position == r.id + 1 for r in numbered.collect())
    assert seen.value == 1000
