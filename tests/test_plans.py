"""Plan checks: declarative jobs stay in the JVM, scans read only the columns they use."""

import re

import pytest

from loam.plans import house, runs, speech, translation

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")

DECLARATIVE = {
    "house_standardize": house.house_standardize,
    "zip_one_hot": house.house_zip_one_hot,
    "tokenize_zh": translation.tokenize_zh,
    "encode_parallel": translation.encode_parallel,
    "translation_batches": translation.translation_batches,
    "speech_label_batches": speech.speech_label_batches,
    "ctc_greedy_decode": speech.ctc_greedy_decode,
    "speech_wer_eval": speech.speech_wer_eval,
    "running_best": runs.running_best,
    "early_stop_epoch": runs.early_stop_epoch,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(DECLARATIVE))
def test_no_python_in_declarative_jobs(spark, sf_small, name):
    plan = plan_text(DECLARATIVE[name](spark, sf_small))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_scan_reads_only_used_columns(spark, sf_small):
    df = house.house_nonzero_counts(spark, sf_small)
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", df._jdf.queryExecution().executedPlan().toString())
    assert schemas and all("price" not in s and "lat" not in s for s in schemas)


def test_split_filter_reaches_the_scan(spark, sf_small):
    plan = plan_text(house.house_head(spark, sf_small))
    assert "PushedFilters: [IsNotNull(split), EqualTo(split,train)]" in plan


def test_path_prefix_reaches_the_scan(spark, sf_small):
    from loam.plans import images
    plan = plan_text(images.labeled_files(spark, sf_small))
    assert "StringStartsWith(path,images/train/)" in plan
