"""Training-history operators: current values, running bests, early stopping.

A history holds one row per logged value: ``run``, ``task``, ``split``,
``metric``, ``epoch``, ``value``, ``logged_at`` and ``log_id``. A log_id is one
delivery, so rows sharing it are copies. Every operator here is a grouped
aggregate or a window partitioned by run and series; a series holds one run's
epochs, so no window ever sees more than a run's log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["run", "split", "metric", "epoch"]
SERIES = ["run", "split", "metric"]

# Checkpoint rules: (task or None for any task, metric) -> (lower is better, strict, initial best).
# Loss keeps the lowest value from +infinity; tabular MAE the lowest from 1e8; accuracy the
# highest from 0; speech WER the lowest from 1.0; translation WER the lowest-or-equal from 3.0.
RULES = {
    (None, "loss"): (True, True, float("inf")),
    ("tabular", "mae"): (True, True, 1e8),
    (None, "accuracy"): (False, True, 0.0),
    ("speech", "wer"): (True, True, 1.0),
    ("translation", "wer"): (True, False, 3.0),
}
# The metrics whose best validation epoch decides which model is kept, per task.
SELECTION = {"tabular": ["mae"], "image": ["accuracy"], "speech": ["loss", "wer"], "translation": ["wer"]}
# Early-stopping patience on validation loss, per task.
PATIENCE = {"image": 5, "speech": 25}


# Any other series keeps its lowest value, strictly, from +infinity.
DEFAULT_RULE = (True, True, float("inf"))


def _rule_column(pick: int) -> Column:
    """One field of the rule that applies to each row's task and metric."""
    expr = None
    for (task, metric), rule in RULES.items():
        cond = F.col("metric") == metric
        if task is not None:
            cond = cond & (F.col("task") == task)
        expr = F.when(cond, F.lit(rule[pick])) if expr is None else expr.when(cond, F.lit(rule[pick]))
    return expr.otherwise(F.lit(DEFAULT_RULE[pick]))


def current_values(history: DataFrame) -> DataFrame:
    """One row per (run, split, metric, epoch): the latest delivery and the attempts.

    The current row has the latest ``logged_at``, then the larger ``log_id``;
    ``attempts`` counts distinct log_ids. Copies of a delivery are collapsed
    map-side by the first aggregate, so the second shuffle carries at most one
    row per delivery. NULL and NaN values are kept as logged.
    """
    deliveries = history.groupBy("log_id").agg(
        F.first(F.struct("run", "split", "metric", "epoch", "task", "value", "logged_at")).alias("r"))
    deliveries = deliveries.select("log_id", "r.*")
    latest = F.max(F.struct("logged_at", "log_id", "task", "value")).alias("cur")
    cur = deliveries.groupBy(*KEY).agg(latest, F.count(F.lit(1)).cast("int").alias("attempts"))
    return cur.select(*KEY, "cur.task", "cur.value", "cur.logged_at", "attempts")


def running_best(current: DataFrame) -> DataFrame:
    """Flag the epochs that beat every earlier epoch of their series, and the best so far.

    Values are signed so that lower is always better; NULL and NaN never
    improve. The best before an epoch is the least of the initial value and all
    earlier values, which equals the last improving value.
    """
    lower = _rule_column(0)
    strict = _rule_column(1)
    initial = _rule_column(2)
    sign = F.when(lower, F.lit(1.0)).otherwise(F.lit(-1.0))
    usable = F.col("value").isNotNull() & ~F.isnan(F.col("value"))
    w = Window.partitionBy(*SERIES).orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = current.withColumns({
        "_s": sign, "_strict": strict,
        "_v": F.when(usable, sign * F.col("value")),
        "_init": sign * initial,
    })
    best_before = F.least(F.col("_init"), F.min("_v").over(before))
    improved = F.coalesce(
        F.when(F.col("_strict"), F.col("_v") < best_before).otherwise(F.col("_v") <= best_before), F.lit(False))
    x = x.withColumn("improved", improved)
    best = F.last(F.when(F.col("improved"), F.col("value")), ignorenulls=True).over(upto)
    return x.select(*SERIES, "epoch", "task", "value", "improved", best.alias("best_so_far"))


def best_epochs(current: DataFrame) -> DataFrame:
    """Per run and selection metric on valid: the last improving epoch and its value."""
    sel = None
    for task, metrics in SELECTION.items():
        c = (F.col("task") == task) & F.col("metric").isin(*metrics)
        sel = c if sel is None else sel | c
    flagged = running_best(current.where((F.col("split") == "valid") & sel))
    last = F.max(F.when(F.col("improved"), F.struct("epoch", "value"))).alias("b")
    return flagged.groupBy("run", "metric").agg(F.max("task").alias("task"), last).select(
        "run", "metric", "task", F.col("b.epoch").cast("int").alias("best_epoch"), F.col("b.value").alias("best_value"))


def early_stops(current: DataFrame, patience: dict[str, int] | None = None) -> DataFrame:
    """Per image and speech run: the epoch where early stopping on valid loss halts.

    An epoch stops the run when it is ``patience`` epochs past the last
    improving epoch up to it (0 before any improvement).
    """
    patience = patience or PATIENCE
    pat = None
    for task, p in patience.items():
        pat = F.when(F.col("task") == task, F.lit(p)) if pat is None else pat.when(F.col("task") == task, F.lit(p))
    losses = current.where((F.col("split") == "valid") & (F.col("metric") == "loss")
                           & F.col("task").isin(*patience))
    flagged = running_best(losses).withColumn("patience", pat)
    upto = Window.partitionBy(*SERIES).orderBy("epoch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = flagged.withColumn("last_imp", F.max(F.when(F.col("improved"), F.col("epoch"))).over(upto))
    stops = F.col("epoch") - F.coalesce("last_imp", F.lit(0)) >= F.col("patience")
    agg = flagged.groupBy("run").agg(
        F.max("task").alias("task"), F.max("patience").alias("patience"),
        F.max("epoch").alias("last_epoch"),
        F.min(F.when(stops, F.struct("epoch", "last_imp"))).alias("stop"),
        F.max(F.when(F.col("improved"), F.col("epoch"))).alias("best_any"))
    best = F.when(F.col("stop").isNotNull(), F.col("stop.last_imp")).otherwise(F.col("best_any"))
    return agg.select(
        "run", "task", F.col("patience").cast("int"), F.col("last_epoch").cast("int"),
        best.cast("int").alias("best_epoch"), F.col("stop.epoch").cast("int").alias("stop_epoch"))


def learning_curves(current: DataFrame) -> DataFrame:
    """Train and valid value side by side per (run, metric, epoch); NaN carried as NaN."""
    def side(split: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.struct(F.col("value").alias("v")))).getField("v")

    return current.groupBy("run", "metric", "epoch").agg(
        F.max("task").alias("task"), side("train").alias("train_value"), side("valid").alias("valid_value"))


def leaderboard(best: DataFrame) -> DataFrame:
    """Rank runs within (task, metric) by best value; ties share the smaller rank.

    Rows are listed by task, metric, rank and then run (one row per run, so
    the final sort is over a small table).
    """
    higher = F.col("metric") == "accuracy"
    key = F.when(higher, -F.col("best_value")).otherwise(F.col("best_value"))
    w = Window.partitionBy("task", "metric").orderBy(key)
    ranked = best.where(F.col("best_value").isNotNull()).select(
        "task", "metric", "run", "best_value", "best_epoch", F.rank().over(w).cast("int").alias("rank"))
    return ranked.orderBy("task", "metric", "rank", "run")
