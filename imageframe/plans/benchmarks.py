"""Reports over benchmark records of archive scoring (``bench_runs``).

The original job divides loaded members, sidecars and undecodable files
included, by the scoring time.  These reports keep that reported rate next
to the true rate over images actually scored, and check records for
consistency before they are summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators.ranking import group_median
from imageframe.session import read_table


def _rate(numerator: str):
    secs = F.col("seconds")
    return (
        F.when(secs.isNull(), F.lit(None).cast("double"))
        .when(secs == 0, F.lit(float("inf")))
        .otherwise(F.col(numerator) / secs)
    )


def throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: reported rate over loaded members, true rate over scored images, and their ratio."""
    runs = read_table(spark, data_dir, "bench_runs")
    return runs.select(
        "run_id",
        "workers",
        "partitions",
        "batch_size",
        _rate("images_loaded").alias("reported_rate"),
        _rate("images_scored").alias("scored_rate"),
        F.when(F.col("images_scored") != 0, F.col("images_loaded") / F.col("images_scored")).alias("inflation"),
    )


THROUGHPUT_REPORT_SQL = """
SELECT run_id, workers, partitions, batch_size,
       CASE WHEN seconds IS NULL THEN NULL WHEN seconds = 0 THEN 'inf'::DOUBLE ELSE images_loaded / seconds END AS reported_rate,
       CASE WHEN seconds IS NULL THEN NULL WHEN seconds = 0 THEN 'inf'::DOUBLE ELSE images_scored / seconds END AS scored_rate,
       CASE WHEN images_scored <> 0 THEN images_loaded / images_scored END AS inflation
FROM bench_runs
"""


def throughput_by_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """True throughput per (workers, partitions, batch size): runs, exact median and best rate, failures."""
    runs = read_table(spark, data_dir, "bench_runs")
    keys = ["workers", "partitions", "batch_size"]
    ok = runs.where(F.col("seconds") > 0).withColumn("rate", F.col("images_scored") / F.col("seconds"))
    stats = ok.groupBy(*keys).agg(F.count(F.lit(1)).alias("runs"), F.max("rate").alias("best_rate"))
    median = group_median(ok, keys, "rate", "run_id", out="median_rate")
    failed = runs.groupBy(*keys).agg(F.sum(F.col("seconds").isNull().cast("long")).alias("failed"))
    return (
        stats.join(median, keys, "left")
        .join(failed, keys, "left")
        .select(*keys, "runs", "median_rate", "best_rate", "failed")
    )


THROUGHPUT_BY_CONFIG_SQL = """
SELECT workers, partitions, batch_size, count(*) FILTER (WHERE seconds > 0) AS runs,
       median(images_scored / seconds) FILTER (WHERE seconds > 0) AS median_rate,
       max(images_scored / seconds) FILTER (WHERE seconds > 0) AS best_rate,
       count(*) FILTER (WHERE seconds IS NULL) AS failed
FROM bench_runs GROUP BY workers, partitions, batch_size
HAVING count(*) FILTER (WHERE seconds > 0) > 0
"""


def scaling_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean throughput per (cluster, workers), speedup over one worker and efficiency."""
    runs = read_table(spark, data_dir, "bench_runs").where(F.col("seconds") > 0)
    mean = runs.groupBy("cluster", "workers").agg(F.avg(F.col("images_scored") / F.col("seconds")).alias("mean_rate"))
    base = mean.where(F.col("workers") == 1).select("cluster", F.col("mean_rate").alias("base"))
    # Null where a cluster's one-worker runs scored nothing.
    speedup = F.try_divide("mean_rate", "base")
    return mean.join(base, "cluster", "left").select(
        "cluster", "workers", "mean_rate", speedup.alias("speedup"), (speedup / F.col("workers")).alias("efficiency")
    )


SCALING_EFFICIENCY_SQL = """
WITH m AS (SELECT cluster, workers, avg(images_scored / seconds) AS mean_rate FROM bench_runs WHERE seconds > 0 GROUP BY ALL),
b AS (SELECT cluster, mean_rate AS base FROM m WHERE workers = 1)
SELECT m.cluster, workers, mean_rate, mean_rate / base AS speedup, mean_rate / base / workers AS efficiency
FROM m LEFT JOIN b USING (cluster)
"""


def validate_bench_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark records with consistency problems, each with its list of problems in a fixed order."""
    runs = read_table(spark, data_dir, "bench_runs")
    needed = F.ceil(F.col("images_scored") / F.col("batch_size"))
    spread = F.when(F.col("partitions") == 0, F.lit(1)).otherwise(F.col("partitions"))
    checks = [
        ("failed", F.col("seconds").isNull()),
        ("zero_time", F.col("seconds") == 0),
        ("scored_gt_loaded", F.col("images_scored") > F.col("images_loaded")),
        ("batches_low", F.col("batches") < needed),
        ("batches_high", F.col("batches") > needed + spread - 1),
        ("half_scored", F.col("images_scored") <= F.col("images_loaded") / 2),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull(),
    )
    problems = F.when(F.col("batch_size") <= 0, F.array(F.lit("bad_batch_size"))).otherwise(problems)
    return runs.select("run_id", problems.alias("problems")).where(F.size("problems") > 0)


VALIDATE_BENCH_RUNS_SQL = """
WITH p AS (
  SELECT run_id, CASE WHEN batch_size <= 0 THEN ['bad_batch_size'] ELSE list_filter([
    CASE WHEN seconds IS NULL THEN 'failed' END,
    CASE WHEN seconds = 0 THEN 'zero_time' END,
    CASE WHEN images_scored > images_loaded THEN 'scored_gt_loaded' END,
    CASE WHEN batches < ceil(images_scored / batch_size) THEN 'batches_low' END,
    CASE WHEN batches > ceil(images_scored / batch_size) + (CASE WHEN partitions = 0 THEN 1 ELSE partitions END) - 1 THEN 'batches_high' END,
    CASE WHEN images_scored <= images_loaded / 2 THEN 'half_scored' END], lambda x: x IS NOT NULL) END AS problems
  FROM bench_runs)
SELECT * FROM p WHERE len(problems) > 0
"""
