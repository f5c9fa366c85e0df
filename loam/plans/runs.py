"""Training-run history jobs: clean history, checkpoint choices, early stops, curves.

Each public function takes ``(spark, data_dir)`` and reads ``run_metrics``. The
history is resolved first (latest delivery per run, split, metric and epoch),
so redeliveries and restarted epochs are settled before any decision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import history as h
from loam.session import job_dir
from loam.sources.history import append_new_deliveries, read_logs, read_store


def metrics_history_clean(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Append the logs to the history store and write the current keyed table.

    ``store`` is the history folder (a new one below the shared folder when not
    given). Raw deliveries are appended partitioned by run, skipping log_ids
    already stored; the current table is recomputed from the whole store and
    written as ``current``. Running it twice on the same logs changes nothing.
    """
    store = store or job_dir(spark, "run_history")
    append_new_deliveries(read_logs(spark, data_dir), store)
    h.current_values(read_store(spark, store)).write.mode("overwrite").parquet(f"{store}/current")
    return spark.read.parquet(f"{store}/current").select(
        "run", "split", "metric", "epoch", "task", "value", "logged_at", "attempts")


def current_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current value per run, split, metric and epoch, computed directly from the logs."""
    return h.current_values(read_logs(spark, data_dir))


def running_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, the epochs whose value beats every earlier one, and the best so far."""
    return h.running_best(current_history(spark, data_dir)).select(
        "run", "split", "metric", "epoch", "value", "improved", "best_so_far")


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept epoch and its value per run and selection metric."""
    return h.best_epochs(current_history(spark, data_dir))


def early_stop_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where early stopping on validation loss halts each image and speech run."""
    return h.early_stops(current_history(spark, data_dir))


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and valid values side by side per run, metric and epoch."""
    return h.learning_curves(current_history(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs ranked within task and metric by their best validation value."""
    return h.leaderboard(h.best_epochs(current_history(spark, data_dir)))


# Reference SQL (DuckDB, tables as views under their names). Values are copied, never computed,
# so the results are exact.

CURRENT_HISTORY_SQL = """
SELECT run, split, metric, epoch, task, value, logged_at, CAST(attempts AS INTEGER) AS attempts
FROM (
  SELECT *, row_number() OVER (PARTITION BY run, split, metric, epoch ORDER BY logged_at DESC, log_id DESC) AS rn,
         count(*) OVER (PARTITION BY run, split, metric, epoch) AS attempts
  FROM (SELECT DISTINCT ON (log_id) * FROM run_metrics))
WHERE rn = 1
"""

RUNNING_BEST_SQL = f"""
WITH cur AS ({CURRENT_HISTORY_SQL}),
ruled AS (
  SELECT *, CASE WHEN metric = 'accuracy' THEN -1.0 ELSE 1.0 END AS s,
         NOT (task = 'translation' AND metric = 'wer') AS strict,
         CASE WHEN metric = 'loss' THEN 'inf'::DOUBLE
              WHEN task = 'tabular' AND metric = 'mae' THEN 1e8
              WHEN metric = 'accuracy' THEN 0.0
              WHEN task = 'speech' AND metric = 'wer' THEN 1.0
              WHEN task = 'translation' AND metric = 'wer' THEN 3.0
              ELSE 'inf'::DOUBLE END AS init
  FROM cur),
signed AS (SELECT *, CASE WHEN value IS NULL OR isnan(value) THEN NULL ELSE s * value END AS v FROM ruled),
before AS (
  SELECT *, least(s * init, coalesce(min(v) OVER (PARTITION BY run, split, metric ORDER BY epoch
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf'::DOUBLE)) AS b
  FROM signed),
flagged AS (SELECT *, coalesce(CASE WHEN strict THEN v < b ELSE v <= b END, false) AS improved FROM before)
SELECT run, split, metric, epoch, task, value, improved,
       last_value(CASE WHEN improved THEN value END IGNORE NULLS) OVER (
         PARTITION BY run, split, metric ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far
FROM flagged
"""

BEST_EPOCH_SQL = f"""
WITH flagged AS ({RUNNING_BEST_SQL})
SELECT run, metric, max(task) AS task,
       CAST(max(epoch) FILTER (WHERE improved) AS INTEGER) AS best_epoch,
       arg_max(value, epoch) FILTER (WHERE improved) AS best_value
FROM flagged
WHERE split = 'valid' AND ((task = 'tabular' AND metric = 'mae') OR (task = 'image' AND metric = 'accuracy')
                           OR (task = 'speech' AND metric IN ('loss', 'wer'))
                           OR (task = 'translation' AND metric = 'wer'))
GROUP BY run, metric
"""

EARLY_STOP_SQL = f"""
WITH flagged AS (
  SELECT *, CASE task WHEN 'image' THEN 5 WHEN 'speech' THEN 25 END AS patience
  FROM ({RUNNING_BEST_SQL})
  WHERE split = 'valid' AND metric = 'loss' AND task IN ('image', 'speech')),
walked AS (
  SELECT *, coalesce(max(CASE WHEN improved THEN epoch END) OVER (
              PARTITION BY run ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_imp
  FROM flagged),
per_run AS (
  SELECT run, max(task) AS task, max(patience) AS patience, max(epoch) AS last_epoch,
         min(epoch) FILTER (WHERE epoch - last_imp >= patience) AS stop_epoch,
         arg_min(last_imp, epoch) FILTER (WHERE epoch - last_imp >= patience) AS best_at_stop,
         max(epoch) FILTER (WHERE improved) AS best_any
  FROM walked GROUP BY run)
SELECT run, task, CAST(patience AS INTEGER) AS patience, CAST(last_epoch AS INTEGER) AS last_epoch,
       CAST(CASE WHEN stop_epoch IS NOT NULL THEN nullif(best_at_stop, 0) ELSE best_any END AS INTEGER) AS best_epoch,
       CAST(stop_epoch AS INTEGER) AS stop_epoch
FROM per_run
"""

LEARNING_CURVES_SQL = f"""
WITH cur AS ({CURRENT_HISTORY_SQL})
SELECT run, metric, epoch, max(task) AS task,
       any_value(value) FILTER (WHERE split = 'train') AS train_value,
       any_value(value) FILTER (WHERE split = 'valid') AS valid_value
FROM cur GROUP BY run, metric, epoch
"""

LEADERBOARD_SQL = f"""
WITH best AS ({BEST_EPOCH_SQL})
SELECT task, metric, run, best_value, best_epoch,
       CAST(rank() OVER (PARTITION BY task, metric
                         ORDER BY CASE WHEN metric = 'accuracy' THEN -best_value ELSE best_value END) AS INTEGER) AS rank
FROM best WHERE best_value IS NOT NULL
"""

RUNNING_BEST_REPORT_SQL = f"""
SELECT run, split, metric, epoch, value, improved, best_so_far FROM ({RUNNING_BEST_SQL})
"""
