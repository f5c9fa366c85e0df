"""Streaming run history: keyed upserts, best epochs and early stops as logs arrive.

Every job reads the training logs as a file stream, keeps its progress in a
checkpoint folder (so a restart resumes without losing or double-counting
rows) and merges each micro-batch into a keyed output table. The output
table is log-structured: each micro-batch writes the rows whose value changed
into its own folder, replacing that folder when a batch is replayed after a
failure, and a key's current row is the one from its latest batch.

Runs log concurrently and their rows interleave, so stored order is far from
time order across runs; a global event-time watermark would drop whole runs.
Lateness is therefore never used to drop rows: late and re-logged rows are
always counted, and a run's decision state (its selection series, a few
hundred epochs) is kept for the life of the stream. Redelivered log_ids are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loam.operators import history as h
from loam.session import job_dir
from loam.sources.history import LOG_SCHEMA

# The stored training logs inside a data folder. As a pattern, it names a file and a folder of part files alike.
LOG_TABLE = "run_metrics.parque[t]"


def read_log_stream(spark: SparkSession, folder: str, files: str = "*", files_per_batch: int | None = None) -> DataFrame:
    """The training-log files in ``folder`` whose names match ``files``, as a stream.

    New files dropped into the folder are picked up by later micro-batches;
    ``files_per_batch`` bounds how many files one micro-batch takes.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("pathGlobFilter", files)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _merge_into(table: str):
    """A micro-batch sink that writes changed rows into the batch's own folder."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
    return merge


def read_keyed_table(spark: SparkSession, table: str, key: list[str]) -> DataFrame:
    """The current rows of a log-structured keyed table: per key, the row of its latest batch."""
    rows = spark.read.parquet(table)
    cols = [c for c in rows.columns if c not in key and c != "batch"]
    latest = F.max_by(F.struct(*cols), F.col("batch")).alias("r")
    return rows.groupBy(*key).agg(latest).select(*key, "r.*")


def _run(stream: DataFrame, table: str, checkpoint: str, mode: str, available_now: bool = True,
         processing_time: str | None = None):
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(_merge_into(table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def upsert_stream(logs: DataFrame) -> DataFrame:
    """Current value and attempts per (run, split, metric, epoch), as a streaming aggregate.

    Redelivered log_ids are dropped by a streaming deduplication on log_id;
    the aggregate's state is the keyed table itself.
    """
    unique = logs.dropDuplicates(["log_id"])
    latest = F.max(F.struct("logged_at", "log_id", "task", "value")).alias("cur")
    cur = unique.groupBy(*h.KEY).agg(latest, F.count(F.lit(1)).cast("int").alias("attempts"))
    return cur.select(*h.KEY, "cur.task", "cur.value", "cur.logged_at", "attempts")


def start_history_upsert(spark: SparkSession, folder: str, table: str, checkpoint: str, files: str = "*",
                         files_per_batch: int | None = None, available_now: bool = True):
    """Start the keyed upsert of the log files in ``folder`` into ``table``; returns the query."""
    return _run(upsert_stream(read_log_stream(spark, folder, files, files_per_batch)), table, checkpoint, "update",
                available_now)


# ---------------------------------------------------------------- per-run decisions

_ATTEMPTS_STATE = "epochs array<int>, logged_at array<bigint>, log_ids array<bigint>, vals array<double>"


def _merge_attempts(state: GroupState, pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """Known attempts of a group plus the arriving ones, redelivered log_ids dropped."""
    if state.exists:
        epochs, at, ids, vals = state.get
        known = pd.DataFrame({"epoch": list(epochs), "at": list(at), "log_id": list(ids),
                              "value": [np.nan if v is None else v for v in vals]})
    else:
        known = pd.DataFrame({"epoch": [], "at": [], "log_id": [], "value": []})
    parts = [known]
    for pdf in pdfs:
        at = pd.to_datetime(pdf["logged_at"]).astype("datetime64[us]").astype("int64")
        parts.append(pd.DataFrame({"epoch": pdf["epoch"], "at": at, "log_id": pdf["log_id"],
                                   "value": pdf["value"].astype("float64")}))
    allrows = pd.concat(parts, ignore_index=True).drop_duplicates("log_id", keep="first")
    allrows = allrows.astype({"epoch": "int64", "at": "int64", "log_id": "int64", "value": "float64"})
    state.update((allrows["epoch"].tolist(), allrows["at"].tolist(), allrows["log_id"].tolist(),
                  [None if np.isnan(v) else float(v) for v in allrows["value"]]))
    return allrows


def _current_by_epoch(allrows: pd.DataFrame) -> pd.DataFrame:
    """Per epoch, the attempt with the latest time, then the larger log_id; in epoch order."""
    cur = allrows.sort_values(["epoch", "at", "log_id"]).groupby("epoch", as_index=False).tail(1)
    return cur.sort_values("epoch")


def improving_epochs(values: np.ndarray, lower: bool, strict: bool, initial: float) -> np.ndarray:
    """Which positions of a series beat every earlier value and the initial best.

    NaN never improves and leaves the best unchanged.
    """
    best = initial if lower else -initial
    out = np.zeros(len(values), dtype=bool)
    for i, v in enumerate(values):
        if np.isnan(v):
            continue
        s = v if lower else -v
        if s < best or (not strict and s == best):
            out[i] = True
        best = min(best, s)
    return out


def _rule(task: str, metric: str) -> tuple[bool, bool, float]:
    return h.RULES.get((task, metric)) or h.RULES.get((None, metric)) or h.DEFAULT_RULE


def _best_epoch_state(key, pdfs, state: GroupState):
    run, metric = key
    first = None
    rows = []
    for pdf in pdfs:
        if first is None and len(pdf):
            first = pdf["task"].iloc[0]
        rows.append(pdf)
    task_state = first
    allrows = _merge_attempts(state, iter(rows))
    if task_state is None or not len(allrows):
        return
    cur = _current_by_epoch(allrows)
    flags = improving_epochs(cur["value"].to_numpy(), *_rule(task_state, metric))
    if flags.any():
        last = np.nonzero(flags)[0][-1]
        best_epoch, best_value = int(cur["epoch"].iloc[last]), float(cur["value"].iloc[last])
    else:
        best_epoch, best_value = None, None
    yield pd.DataFrame({"run": [run], "metric": [metric], "task": [task_state],
                        "best_epoch": pd.array([best_epoch], dtype="Int32"), "best_value": [best_value]})


def best_epoch_stream(logs: DataFrame) -> DataFrame:
    """Current best epoch per run and selection metric, revised as rows arrive."""
    sel = None
    for task, metrics in h.SELECTION.items():
        c = (F.col("task") == task) & F.col("metric").isin(*metrics)
        sel = c if sel is None else sel | c
    valid = logs.where((F.col("split") == "valid") & sel)
    return valid.groupBy("run", "metric").applyInPandasWithState(
        _best_epoch_state, outputStructType="run string, metric string, task string, best_epoch int, best_value double",
        stateStructType=_ATTEMPTS_STATE, outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout)


def _early_stop_state(key, pdfs, state: GroupState):
    (run,) = key
    rows = [pdf for pdf in pdfs]
    tasks = [pdf["task"].iloc[0] for pdf in rows if len(pdf)]
    allrows = _merge_attempts(state, iter(rows))
    if not tasks or not len(allrows):
        return
    task = tasks[0]
    patience = h.PATIENCE[task]
    cur = _current_by_epoch(allrows)
    epochs = cur["epoch"].to_numpy()
    flags = improving_epochs(cur["value"].to_numpy(), *_rule(task, "loss"))
    last_imp, stop, best_at_stop = None, None, None
    for e, f in zip(epochs, flags):
        if f:
            last_imp = int(e)
        if stop is None and e - (last_imp or 0) >= patience:
            stop, best_at_stop = int(e), last_imp
    best_any = int(epochs[flags][-1]) if flags.any() else None
    best = best_at_stop if stop is not None else best_any
    yield pd.DataFrame({"run": [run], "task": [task], "patience": [patience], "last_epoch": [int(epochs.max())],
                        "best_epoch": pd.array([best], dtype="Int32"),
                        "stop_epoch": pd.array([stop], dtype="Int32")})


def early_stop_stream(logs: DataFrame) -> DataFrame:
    """Current early-stop decision per image and speech run, revised as losses arrive."""
    losses = logs.where((F.col("split") == "valid") & (F.col("metric") == "loss")
                        & F.col("task").isin(*h.PATIENCE))
    return losses.groupBy("run").applyInPandasWithState(
        _early_stop_state,
        outputStructType="run string, task string, patience int, last_epoch int, best_epoch int, stop_epoch int",
        stateStructType=_ATTEMPTS_STATE, outputMode="update", timeoutConf=GroupStateTimeout.NoTimeout)


# ---------------------------------------------------------------- jobs

def _paths(spark: SparkSession, job: str, table: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = job_dir(spark, job)
    return table or f"{base}/table", checkpoint or f"{base}/checkpoint"


def stream_history_upsert(spark: SparkSession, data_dir: str, table: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream the stored logs into the keyed current-history table and return it."""
    table, checkpoint = _paths(spark, "stream_history_upsert", table, checkpoint)
    start_history_upsert(spark, f"{data_dir}/{LOG_TABLE}", table, checkpoint).awaitTermination()
    return read_keyed_table(spark, table, h.KEY).select(
        "run", "split", "metric", "epoch", "task", "value", "logged_at", "attempts")


def stream_best_epoch(spark: SparkSession, data_dir: str, table: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream the stored logs through the best-epoch state and return the current decisions."""
    table, checkpoint = _paths(spark, "stream_best_epoch", table, checkpoint)
    logs = read_log_stream(spark, f"{data_dir}/{LOG_TABLE}")
    _run(best_epoch_stream(logs), table, checkpoint, "update").awaitTermination()
    return read_keyed_table(spark, table, ["run", "metric"]).select(
        "run", "metric", "task", "best_epoch", "best_value")


def stream_early_stop(spark: SparkSession, data_dir: str, table: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Stream the stored logs through the early-stop state and return the current decisions."""
    table, checkpoint = _paths(spark, "stream_early_stop", table, checkpoint)
    logs = read_log_stream(spark, f"{data_dir}/{LOG_TABLE}")
    _run(early_stop_stream(logs), table, checkpoint, "update").awaitTermination()
    return read_keyed_table(spark, table, ["run"]).select(
        "run", "task", "patience", "last_epoch", "best_epoch", "stop_epoch")
