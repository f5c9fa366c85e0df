"""When each word of a transcript is spoken: the best alignment of its letters to the frames of the clip."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from loam.functions.text import encode_characters
from loam.plans.speech import BLANK, clean
from loam.session import read_table

FRAME_SECONDS = 0.008
LETTERS = 26  # classes 1 to 26 are letters
ALIGNED = (StructType().add("log_prob", DoubleType()).add("classes", ArrayType(IntegerType()))
           .add("starts", ArrayType(DoubleType())).add("ends", ArrayType(DoubleType())))


def best_alignment(probs: np.ndarray, label: np.ndarray, blank: int = BLANK) -> tuple[float, np.ndarray] | None:
    """The most probable way to spread ``label`` over the frames ``probs`` (frames x classes).

    Returns the natural log of its probability and each frame's place in the label
    with a blank before, between and after its classes: class i is at 2i + 1, and
    even places are blanks. None if no alignment has a probability above zero.
    """
    places = np.full(2 * len(label) + 1, blank)
    places[1::2] = label
    if not len(probs):
        return None
    with np.errstate(divide="ignore"):
        logs = np.log(probs[:, places].astype(float))
    # a blank may be left out between two different classes
    may_skip = np.zeros(len(places), bool)
    may_skip[3::2] = label[1:] != label[:-1]
    best = np.where(np.arange(len(places)) < 2, logs[0], -np.inf)
    steps = np.zeros(logs.shape, "i1")
    for frame in range(1, len(logs)):
        from_before = np.full((3, len(places)), -np.inf)
        from_before[0] = best
        from_before[1, 1:] = best[:-1]
        from_before[2, 2:] = np.where(may_skip[2:], best[:-2], -np.inf)
        steps[frame] = from_before.argmax(axis=0)
        best = from_before.max(axis=0) + logs[frame]
    at = len(places) - 1 if len(places) == 1 or best[-1] >= best[-2] else len(places) - 2
    if best[at] == -np.inf:
        return None
    path = np.empty(len(logs), int)
    for frame in range(len(logs) - 1, -1, -1):
        path[frame] = at
        at -= int(steps[frame, at])
    return float(best[path[-1]]), path


def word_spans(path: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first frame of each word and the frame after its last, for the alignment ``path``."""
    letter = np.r_[False, (label >= 1) & (label <= LETTERS), False]
    opens, closes = np.flatnonzero(letter[1:-1] & ~letter[:-2]), np.flatnonzero(letter[1:-1] & ~letter[2:])
    # places never fall from frame to frame
    return np.searchsorted(path, 2 * opens + 1), np.searchsorted(path, 2 * closes + 1, side="right")


@pandas_udf(ALIGNED)
def _aligned(frames: pd.Series, labels: pd.Series) -> pd.DataFrame:
    rows = []
    for clip, label in zip(frames, labels, strict=True):
        label = np.asarray(label, int)
        found = best_alignment(np.stack(clip), label) if clip is not None and len(clip) else None
        if found is None:
            rows.append((None, None, None, None))
            continue
        log_prob, path = found
        starts, ends = word_spans(path, label)
        rows.append((log_prob, np.r_[label, BLANK][np.where(path % 2, path // 2, -1)], FRAME_SECONDS * starts, FRAME_SECONDS * ends))
    return pd.DataFrame(rows, columns=["log_prob", "classes", "starts", "ends"])


def word_times(posteriors: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Each clip's best alignment per checkpoint, and the second at which each word starts and ends.

    ``posteriors`` has ``clip_id``, ``checkpoint`` and ``frames``; ``transcripts``
    ``id`` and ``text``. A clip that can't be aligned keeps its words, and the
    other columns are NULL. The alignment is found frame by frame, each step
    building on the one before, so it runs on Arrow batches of clips.
    """
    texts = transcripts.select(F.col("id").alias("clip_id"), encode_characters("text").alias("label"),
                               F.regexp_extract_all(F.lower("text"), F.lit("[a-z]+"), 0).alias("words"))
    rows = posteriors.join(texts, "clip_id").withColumn("found", _aligned("frames", "label"))
    return rows.select("clip_id", "checkpoint", "found.log_prob", "found.classes", "words", "found.starts", "found.ends")


def speech_word_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each word of the clean transcripts is spoken in its clip, by each checkpoint's frame probabilities."""
    return word_times(read_table(spark, data_dir, "frame_posteriors"), clean(spark, data_dir))
