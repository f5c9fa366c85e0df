"""Jobs with exact results against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from loam.plans import house, images, runs, speech, translation

TABLES = ["house_sales", "transcripts", "audio_files", "zh_lines", "tl_lines", "run_metrics", "image_files",
          "image_scores"]

CASES = {
    "house_split_counts": (house.house_split_counts, house.SPLIT_COUNTS_SQL),
    "house_nonzero_counts": (house.house_nonzero_counts, house.NONZERO_COUNTS_SQL),
    "house_head": (house.house_head, house.HEAD_SQL),
    "zip_rebase": (house.house_zip_rebase, house.ZIP_REBASE_SQL),
    "house_age_features": (house.house_age_features, house.AGE_FEATURES_SQL),
    "house_column_profile": (house.house_column_profile, house.COLUMN_PROFILE_SQL),
    "scan_test_images": (images.scan_test_images, images.TEST_IMAGES_SQL),
    "logits_minmax": (images.logits_minmax, images.LOGITS_MINMAX_SQL),
    "transcript_clean": (speech.transcript_clean, speech.CLEAN_TRANSCRIPTS_SQL),
    "transcript_ordered_split": (speech.transcript_ordered_split, speech.ORDERED_SPLIT_SQL),
    "speech_media_join": (speech.speech_media_join, speech.MEDIA_JOIN_SQL),
    "speech_label_batches": (speech.speech_label_batches, speech.LABEL_BATCHES_SQL),
    "translation_holdout_split": (translation.translation_holdout_split, translation.HOLDOUT_SPLIT_SQL),
    "metrics_history_clean": (runs.metrics_history_clean, runs.CURRENT_HISTORY_SQL),
    "running_best": (runs.running_best, runs.RUNNING_BEST_REPORT_SQL),
    "best_epoch": (runs.best_epoch, runs.BEST_EPOCH_SQL),
    "early_stop_epoch": (runs.early_stop_epoch, runs.EARLY_STOP_SQL),
    "learning_curves": (runs.learning_curves, runs.LEARNING_CURVES_SQL),
    "run_leaderboard": (runs.run_leaderboard, runs.LEADERBOARD_SQL),
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    got = job(spark, folder)
    want = con.execute(sql)
    assert [d[0] for d in want.description] == got.columns
    assert _rows(got.collect()) == _rows(want.fetchall())
