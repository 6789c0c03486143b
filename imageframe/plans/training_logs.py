"""Reports over the epoch log of training runs (``train_epochs``).

Log lines can be shipped twice (identical), runs can be stopped and resumed
(epoch numbers restart, with later ``logged_at``), and lines are only
roughly in time order.  Every report first collapses repeated lines on
``(run_id, logged_at)``.  Ordered work within a run (the previous line's
epoch, restart counts, the running best) uses the skew-safe grouped scan
rather than windows partitioned by ``run_id``, and per-configuration
medians use the distributed exact median, so a run or configuration that
holds a large share of all lines is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators.ranking import group_median, group_scan
from imageframe.session import read_table


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch log lines with repeated deliveries collapsed."""
    return read_table(spark, data_dir, "train_epochs").dropDuplicates(["run_id", "logged_at"])


def _with_restarts(lines: DataFrame) -> DataFrame:
    """Add ``prev_epoch`` and ``restart`` (epoch not above the previous line's) in logged_at order."""
    lagged = group_scan(lines, ["run_id"], ["logged_at"], {"prev_epoch": ("epoch", "lag")})
    return lagged.withColumn("restart", F.coalesce(F.col("epoch") <= F.col("prev_epoch"), F.lit(False)))


def _with_segments(lines: DataFrame) -> DataFrame:
    """Add 1-based ``segment``: a new one starts at every restart."""
    flagged = _with_restarts(lines).withColumn("_restart_n", F.col("restart").cast("long"))
    counted = group_scan(flagged, ["run_id"], ["logged_at"], {"_restarts_so_far": ("_restart_n", "sum")})
    return counted.withColumn("segment", (F.col("_restarts_so_far") + 1).cast("int")).drop("_restart_n", "_restarts_so_far")


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the line with the highest validation accuracy (earliest on ties).

    Resumed runs repeat epoch numbers, so a line is chosen, not an epoch.
    Runs whose accuracy never rose above 0 give no row.
    """
    lines = distinct_lines(spark, data_dir)
    rank_key = F.when(
        F.col("val_accuracy") > 0, F.struct(F.col("val_accuracy"), (-F.unix_micros("logged_at")).alias("t"))
    )
    best = F.max_by(F.struct("epoch", "logged_at", "val_accuracy"), rank_key)
    return (
        lines.groupBy("run_id")
        .agg(best.alias("b"), F.max(rank_key).alias("k"), F.count(F.lit(1)).alias("lines"))
        .where(F.col("k").isNotNull())
        .select(
            "run_id",
            F.col("b.epoch").alias("epoch"),
            F.col("b.logged_at").alias("logged_at"),
            F.col("b.val_accuracy").alias("val_accuracy"),
            F.col("lines").cast("int").alias("lines"),
        )
    )


BEST_EPOCH_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, logged_at) * FROM train_epochs),
r AS (SELECT *, count(*) OVER (PARTITION BY run_id) AS lines,
             row_number() OVER (PARTITION BY run_id ORDER BY val_accuracy DESC, logged_at) AS rn
      FROM l)
SELECT run_id, epoch, logged_at, val_accuracy, CAST(lines AS INTEGER) AS lines
FROM r WHERE rn = 1 AND val_accuracy > 0
"""


def checkpoint_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines at which a run saved new best weights.

    A resume restarts the process, so the running best starts again at 0 in
    each segment; a line saves when its accuracy is strictly above it.
    """
    seg = _with_segments(distinct_lines(spark, data_dir))
    best = group_scan(seg, ["run_id", "segment"], ["logged_at"], {"_best_before": ("val_accuracy", "max_before")})
    prev = F.greatest(F.coalesce(F.col("_best_before"), F.lit(0.0)), F.lit(0.0))
    return (
        best.withColumn("previous_best", prev)
        .where(F.col("val_accuracy") > F.col("previous_best"))
        .select("run_id", "logged_at", "segment", "epoch", "val_accuracy", "previous_best")
    )


CHECKPOINT_SAVES_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, logged_at) * FROM train_epochs),
a AS (SELECT *, CASE WHEN epoch <= lag(epoch) OVER (PARTITION BY run_id ORDER BY logged_at) THEN 1 ELSE 0 END AS rs FROM l),
s AS (SELECT *, CAST(sum(rs) OVER (PARTITION BY run_id ORDER BY logged_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) + 1 AS INTEGER) AS segment FROM a),
p AS (SELECT *, greatest(coalesce(max(val_accuracy) OVER (PARTITION BY run_id, segment ORDER BY logged_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS previous_best FROM s)
SELECT run_id, logged_at, segment, epoch, val_accuracy, previous_best FROM p WHERE val_accuracy > previous_best
"""


def resumed_run_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose epoch numbering restarts: count, first restart and the epoch reached before it."""
    lines = _with_restarts(distinct_lines(spark, data_dir))
    first = F.min_by(F.struct("logged_at", "prev_epoch"), F.when(F.col("restart"), F.col("logged_at")))
    return (
        lines.groupBy("run_id")
        .agg(
            F.sum(F.col("restart").cast("int")).alias("restarts"),
            first.alias("f"),
            F.count(F.lit(1)).alias("lines"),
        )
        .where(F.col("restarts") > 0)
        .select(
            "run_id",
            F.col("restarts").cast("int").alias("restarts"),
            F.col("f.logged_at").alias("first_restart_at"),
            F.col("f.prev_epoch").alias("epochs_before"),
            F.col("lines").cast("int").alias("lines"),
        )
    )


RESUMED_RUN_DETECTION_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, logged_at) * FROM train_epochs),
a AS (SELECT *, lag(epoch) OVER (PARTITION BY run_id ORDER BY logged_at) AS pe FROM l),
b AS (SELECT *, coalesce(epoch <= pe, false) AS rs FROM a)
SELECT run_id, CAST(sum(CAST(rs AS INTEGER)) AS INTEGER) AS restarts,
       min(logged_at) FILTER (WHERE rs) AS first_restart_at,
       arg_min(pe, logged_at) FILTER (WHERE rs) AS epochs_before,
       CAST(count(*) AS INTEGER) AS lines
FROM b GROUP BY run_id HAVING sum(CAST(rs AS INTEGER)) > 0
"""


def training_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per run: configuration, first and last loss, best accuracy, total time."""
    lines = distinct_lines(spark, data_dir)
    first = F.min_by(F.struct("model", "batch_size", "lr", "loss", "val_accuracy"), "logged_at")
    last = F.max_by(F.struct("loss", "val_accuracy"), "logged_at")
    return (
        lines.groupBy("run_id")
        .agg(
            first.alias("f"),
            last.alias("l"),
            F.count(F.lit(1)).alias("lines"),
            F.max("val_accuracy").alias("best_accuracy"),
            F.sum("seconds").alias("total_seconds"),
            F.sum(F.isnan("loss").cast("int")).alias("nan_losses"),
        )
        .select(
            "run_id",
            F.col("f.model").alias("model"),
            F.col("f.batch_size").alias("batch_size"),
            F.col("f.lr").alias("lr"),
            F.col("lines").cast("int").alias("lines"),
            F.col("f.loss").alias("first_loss"),
            F.col("l.loss").alias("last_loss"),
            "best_accuracy",
            "total_seconds",
            F.col("nan_losses").cast("int").alias("nan_losses"),
            (F.col("l.val_accuracy") > F.col("f.val_accuracy")).alias("improved"),
        )
    )


TRAINING_RUN_SUMMARY_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, logged_at) * FROM train_epochs)
SELECT run_id, arg_min(model, logged_at) AS model, arg_min(batch_size, logged_at) AS batch_size,
       arg_min(lr, logged_at) AS lr, CAST(count(*) AS INTEGER) AS lines,
       arg_min(loss, logged_at) AS first_loss, arg_max(loss, logged_at) AS last_loss,
       max(val_accuracy) AS best_accuracy, sum(seconds) AS total_seconds,
       CAST(sum(CASE WHEN CAST(loss AS VARCHAR) = 'nan' THEN 1 ELSE 0 END) AS INTEGER) AS nan_losses,
       arg_max(val_accuracy, logged_at) > arg_min(val_accuracy, logged_at) AS improved
FROM l GROUP BY run_id
"""


def epoch_time_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epoch wall-time statistics per model and batch size, with an exact median."""
    lines = distinct_lines(spark, data_dir).withColumn("line_key", F.struct("run_id", "logged_at"))
    stats = lines.groupBy("model", "batch_size").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("run_id").alias("runs"),
        F.max("seconds").alias("max_seconds"),
        (F.sum("seconds") / 3600.0).alias("total_hours"),
    )
    median = group_median(lines, ["model", "batch_size"], "seconds", "line_key", out="median_seconds")
    return stats.join(median, ["model", "batch_size"], "left").select(
        "model", "batch_size", "lines", "runs", "median_seconds", "max_seconds", "total_hours"
    )


EPOCH_TIME_BY_CONFIG_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, logged_at) * FROM train_epochs)
SELECT model, batch_size, count(*) AS lines, count(DISTINCT run_id) AS runs,
       median(seconds) AS median_seconds, max(seconds) AS max_seconds, sum(seconds) / 3600.0 AS total_hours
FROM l GROUP BY model, batch_size
"""
