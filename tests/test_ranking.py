import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from imageframe.operators.ranking import group_median, group_rank


def test_rank_matches_row_number_with_a_dominant_group(spark):
    # One group holds two thirds of the rows; ranks must still be exact.
    rows = [("hot" if i % 3 else f"g{i % 7}", (i * 7919) % 1000, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int").repartition(5)
    ranked = group_rank(df, ["g"], ["v", "id"], partitions=7)
    expected = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    bad = ranked.join(expected, ["g", "v", "id"]).where(F.col("rank") != F.col("want")).count()
    assert ranked.count() == 3000 and bad == 0


def test_global_rank_without_groups(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "v int").repartition(3)
    got = sorted((r["v"], r["rank"]) for r in group_rank(df, [], ["v"], partitions=4).collect())
    assert got == [(i, i + 1) for i in range(500)]


def test_rank_with_null_group_and_empty_input(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 1)], "g string, v int")
    got = sorted((r["g"] or "", r["v"], r["rank"]) for r in group_rank(df, ["g"], ["v"]).collect())
    assert got == [("", 1, 1), ("", 2, 2), ("a", 1, 1)]
    empty = spark.createDataFrame([], "g string, v int")
    assert group_rank(empty, ["g"], ["v"]).count() == 0


def test_exact_median_matches_pandas(spark):
    rows = [("a" if i % 4 else "b", float((i * 37) % 101), i) for i in range(401)]
    df = spark.createDataFrame(rows, "g string, x double, k int")
    got = {r["g"]: r["median"] for r in group_median(df, ["g"], "x", "k").collect()}
    want = pd.DataFrame(rows, columns=["g", "x", "k"]).groupby("g")["x"].median().to_dict()
    assert got == want


def test_scans_match_windows_with_a_dominant_group(spark):
    from imageframe.operators.ranking import group_scan

    rows = [("hot" if i % 4 else f"g{i % 5}", i, float((i * 37) % 101), (i * 13) % 3) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t int, v double, k int").repartition(3)
    got = group_scan(df, ["g"], ["t"], {"prev_v": ("v", "lag"), "run_k": ("k", "sum"), "best": ("v", "max_before")},
                     partitions=6)
    w = Window.partitionBy("g").orderBy("t")
    want = df.select(
        "g", "t",
        F.lag("v").over(w).alias("w_prev"),
        F.sum("k").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("w_run"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("w_best"),
    )
    j = got.join(want, ["g", "t"])
    bad = j.where(
        ~F.col("prev_v").eqNullSafe(F.col("w_prev")) | (F.col("run_k") != F.col("w_run"))
        | ~F.col("best").eqNullSafe(F.col("w_best"))
    ).count()
    assert got.count() == 2000 and bad == 0


def test_median_with_even_counts_nulls_and_single_rows(spark):
    rows = [("a", 1.0, 1), ("a", 4.0, 2), ("a", None, 3), ("a", 2.0, 4), ("a", 3.0, 5), ("b", 7.0, 6), (None, 5.0, 7)]
    df = spark.createDataFrame(rows, "g string, x double, k int")
    got = {r["g"]: r["median"] for r in group_median(df, ["g"], "x", "k").collect()}
    assert got == {"a": 2.5, "b": 7.0, None: 5.0}
