"""Tables kept up to date by merges: the bucketed table, the catalog and the predictions."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from images_for_tests import pattern
from imageframe.sources.buckets import BucketTable
from imageframe.streaming import jobs

T0 = dt.datetime(2026, 3, 1)
LISTING = "file_id long, dataset string, path string, modification_time timestamp, length long, content binary, scanned_at timestamp"


def _file(file_id, path, hour, content=b"", scanned=0):
    return (file_id, "a", path, T0 + dt.timedelta(hours=hour), len(content), content, T0 + dt.timedelta(days=scanned))


def _largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_a_merge_rewrites_only_its_buckets_and_a_replay_nothing(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "k", "k string, v int", buckets=8)
    first = spark.createDataFrame([(f"key {i}", i) for i in range(40)], "k string, v int")
    assert len(table.merge(first, _largest, {"s": 0})) == 8
    before = table.state()["folders"]
    touched = table.merge(first.where("v = 3").withColumn("v", F.lit(99)), _largest, {"s": 1})
    after = table.state()["folders"]
    assert len(touched) == 1 and [b for b in after if after[b] != before[b]] == [str(touched[0])]
    assert table.merge(first.withColumn("v", F.lit(1000)), _largest, {"s": 1}) == []
    assert {r.k: r.v for r in table.read().collect()} == {f"key {i}": 99 if i == 3 else i for i in range(40)}


def test_two_merges_at_once_cannot_both_commit(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "k", "k string, v int", buckets=2)
    rows = spark.createDataFrame([("a", 1)], "k string, v int")

    def overtaken(found):
        table._commit({"number": 1, "folders": {}, "done": {"other": 0}})
        return _largest(found)

    with pytest.raises(Exception, match="(?i)exist"):
        table.merge(rows, overtaken, {"s": 0})
    assert table.state()["done"] == {"other": 0}


# Made-up listing rows: repeated deliveries, a late older version and equal times.
VERSIONS = [_file(1, "x/a", 5), _file(1, "x/a", 5), _file(2, "x/b", 1), _file(3, "x/a", 2), _file(1, "x/a", 5), _file(5, "x/b", 1), _file(4, "x/b", 1), _file(6, "x/A", 0)]
CATALOG = {("x/a", 1, 2), ("x/b", 5, 3), ("x/A", 6, 1)}


def test_readers_skip_attempts_that_were_cut_short(spark, tmp_path):
    rows = spark.range(3)
    rows.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/batch_id=0/attempt=1")
    rows.write.parquet(f"{tmp_path}/batch_id=0/attempt=2")
    rows.write.parquet(f"{tmp_path}/batch_id=0/attempt=3")
    assert jobs.all_rows(spark, str(tmp_path)).count() == 3
