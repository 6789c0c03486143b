import datetime as dt

import numpy as np
from pyspark import SparkContext
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StructField, StructType
from imageframe.plans.training import train_cnn_job
from images_for_tests import pattern, png


def _features(spark, n=120, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 3))
    y = (x[:, 2] - x[:, 0] + rng.normal(0, 0.1, n) > 0).astype(int)
    rows = [(float(a), float(b), float(c), int(l)) for (a, b, c), l in zip(x, y)]
    return spark.createDataFrame(rows, "r double, g double, b double, label int").repartition(4), x, y


def _image_rows(spark, n, size, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.random((n, 3, size, size)).astype(np.float32)
    y = rng.integers(0, 2, n)
    schema = StructType([StructField("file_id", LongType()), StructField("x", ArrayType(FloatType(), False)),
                         StructField("label", IntegerType())])
    rows = [(i, [float(v) for v in x[i].ravel()], int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, schema), x, y


def test_any_number_of_cores_trains_the_same_weights(spark, tmp_path, monkeypatch):
    seen = dt.datetime(2026, 1, 1)
    rows = [(i, "flat-train", f"{'dog' if i % 2 else 'cat'}.{i}.jpg", seen, png(pattern(8, 8, seed=i) // (1 + i % 2))) for i in range(200)]
    spark.createDataFrame(rows, "file_id long, dataset string, path string, modification_time timestamp, content binary").write.parquet(
        f"{tmp_path}/image_files.parquet")
    weights = []
    for cores in (1, 3):
        monkeypatch.setattr(SparkContext, "defaultParallelism", property(lambda _, n=cores: n))
        train_cnn_job(spark, str(tmp_path), epochs=1, batch_size=8, output=f"{tmp_path}/weights-{cores}").collect()
        weights.append({r["name"]: r["values"] for r in spark.read.parquet(f"{tmp_path}/weights-{cores}").collect()})
    assert weights[0] and weights[0] == weights[1]
