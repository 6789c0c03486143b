"""Weights of trained networks, saved, read back and scored."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from imageframe.plans import training
from imageframe.sources import weights as W
from images_for_tests import pattern


def test_residual_network_features_agree_with_its_logits(spark, data_root):
    data = f"{data_root}/sf0.001"
    tensors = W.load(spark.read.parquet(f"{data}/resnet_weights.parquet"), "resnet")
    scored = training.score_resnet(spark, data).toPandas()
    decodable = training.extract_features(spark, data)
    assert decodable.select(F.size("features")).distinct().collect()[0][0] == tensors["fc.weight"].shape[1]
    assert sorted(scored.file_id) == sorted(r.file_id for r in decodable.select("file_id").collect())
    assert all(np.argmax(logits) == pred for logits, pred in zip(scored.logits, scored.pred))


def test_tuned_head_is_saved_as_a_whole_network(spark, data_root, tmp_path):
    history = training.finetune_head_job(spark, f"{data_root}/sf0.001", epochs=2, output=f"{tmp_path}/w").toPandas()
    assert list(history.epoch) == [1, 2]
    if history.val_accuracy.max() > 0:
        best = W.load_model(spark.read.parquet(f"{tmp_path}/w"), "resnet")
        assert best["version"] == history.epoch[history.val_accuracy.idxmax()]
