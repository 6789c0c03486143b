"""Training jobs: gradients, linear colour heads, the small CNN and a frozen-backbone head.

Pixels are turned into model inputs in the task that decodes them; only
those small tensors (or a few features) are joined with labels and splits.
Training then runs as one Spark job per epoch (local Adam with row-weighted
averaging) or one aggregation per full-batch step, and only model-sized
vectors reach the driver.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions import nets, pixels
from imageframe.functions import paths as P
from imageframe.operators import images as I
from imageframe.operators import training as T
from imageframe.operators.scoring import ModelSpec, score_images
from imageframe.plans.common import current_images, image_bytes, labelled_images
from imageframe.plans.evaluation import confusion, every_confusion
from imageframe.plans.sampling import in_validation, split_by_hash
from imageframe.session import cut_lineage, fresh_path, read_table
from imageframe.sources import weights as W

CNN_INPUT = 8
SEED = 123


def _labelled_inputs(spark, data_dir, recipe="archive_cnn", size=CNN_INPUT) -> DataFrame:
    return T.model_inputs(labelled_images(spark, data_dir), recipe, size, keep=("file_id", "label"))


def cnn_gradient_step(spark: SparkSession, data_dir: str, version: int = 2) -> DataFrame:
    """Gradient of the CNN's mean cross-entropy over all labelled current images, per tensor."""
    weights = W.load(read_table(spark, data_dir, "model_weights"), "cnn", version)
    grads, rows, _ = T.gradient_sums(_labelled_inputs(spark, data_dir), weights, CNN_INPUT)
    out = []
    for name in weights:
        g = grads.get(name, np.zeros(weights[name].shape)) / max(rows, 1)
        out.append((name, rows, float(g.sum()), float(np.sqrt((g * g).sum()))))
    return spark.createDataFrame(out, "name string, rows bigint, grad_sum double, grad_norm double")


def _colour_features(files: DataFrame) -> DataFrame:
    """Decodable files with channel means scaled to [0, 1] and their tree label."""
    labelled = files.withColumn("label", P.label_by_name_or_parent("path"))
    return I.channel_means(labelled, keep=("file_id", "label")).select(
        "file_id", "label", *[(F.col(f"{c}_mean") / 255.0).alias(c) for c in ("r", "g", "b")]
    )


def head_gradient_descent(spark: SparkSession, data_dir: str, steps: int = 100, lr: float = 1.0) -> DataFrame:
    """A two-class dense head on channel means, fitted by full-batch gradient descent from zero."""
    feats = cut_lineage(_colour_features(labelled_images(spark, data_dir)))
    w, b = T.fit_linear_gd(feats, ["r", "g", "b"], steps=steps, lr=lr)
    rows = [("fc.weight", i, float(v)) for i, v in enumerate(w.ravel())] + [("fc.bias", i, float(v)) for i, v in enumerate(b)]
    return spark.createDataFrame(rows, "name string, position int, value double")


def fit_color_head(spark: SparkSession, data_dir: str, seed: int = SEED, val_share: float = 0.1):
    """Fit a colour head on the training share of the labelled images; returns its tensors and the split features."""
    labelled = cut_lineage(split_by_hash(_colour_features(labelled_images(spark, data_dir)), val_share, seed))
    w, b = T.fit_logistic(labelled.where(F.col("split") == "train"), ["r", "g", "b"])
    return {"fc.weight": w.astype(np.float32), "fc.bias": b.astype(np.float32)}, labelled


def _head_pred(weights: dict) -> F.Column:
    from imageframe.operators.scoring import argmax_first, linear_logits

    return argmax_first(linear_logits(weights, [F.col("r"), F.col("g"), F.col("b")]))


def train_color_head(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Train a colour head on 90% of the labelled images, validate on the rest, store it as tensors."""
    weights, labelled = fit_color_head(spark, data_dir)
    W.save(spark, output or fresh_path(spark, "color-head"), "head", 1, weights, recipe="archive_cnn")
    scored = labelled.withColumn("pred", _head_pred(weights))
    return every_confusion(spark.createDataFrame([("train",), ("val",)], "split string"), scored, "split")


def predict_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the trained colour head to every current decodable file without a name or folder label."""
    weights, _ = fit_color_head(spark, data_dir)
    unlabelled = current_images(spark, data_dir).where(P.label_by_name_or_parent("path").isNull())
    return _colour_features(unlabelled).select("file_id", _head_pred(weights).alias("pred"))


# ------------------------------------------------------------------- the CNN


def _flat_train_candidates(spark, data_dir, dataset):
    files = current_images(spark, data_dir).where(F.col("dataset") == dataset)
    return files.where(P.matches_flat_glob("path")).withColumn("label", P.label_by_prefix("path"))


def _epoch_loop(spark, data_dir, initial: dict, epochs: int, batch_size: int, lr: float, seed: int,
                val_share: float, dataset: str, output: str | None) -> DataFrame:
    files = _flat_train_candidates(spark, data_dir, dataset)
    inputs = T.model_inputs(files, "eval", CNN_INPUT, keep=("file_id", "label"))
    split = cut_lineage(split_by_hash(inputs, val_share, seed))
    n_train = split.where(F.col("split") == "train").count()
    n_val = split.where(F.col("split") == "val").count()
    val = split.where(F.col("split") == "val")
    training_files = files.where(~in_validation(split, seed))
    target = output or fresh_path(spark, "cnn-checkpoints")
    weights, best, history = initial, 0.0, []
    for epoch in range(1, epochs + 1):
        start = time.perf_counter()
        train = T.model_inputs(training_files, "augment_cnn", CNN_INPUT, keep=("file_id", "label"), seed=seed, epoch=epoch)
        weights, rows, loss_sum = T.sharded_epoch(train, weights, CNN_INPUT, lr, batch_size, seed, epoch)
        preds = T.predict_inputs(val, weights, CNN_INPUT)
        m = confusion(preds).first()
        acc = float(m["accuracy"]) if m and m["accuracy"] is not None else 0.0
        prec = float(m["precision"]) if m and m["precision"] is not None else 0.0
        if acc > best:
            best = acc
            W.save(spark, target, "cnn", epoch, weights, CNN_INPUT, "eval")
        history.append((epoch, n_train, n_val, loss_sum / max(rows, 1), acc, prec, time.perf_counter() - start))
    return spark.createDataFrame(
        history,
        "epoch int, train_images bigint, val_images bigint, loss double, val_accuracy double, "
        "val_precision double, seconds double",
    )


def train_cnn_job(spark: SparkSession, data_dir: str, epochs: int = 5, batch_size: int = 32, lr: float = 1e-3,
                  seed: int = SEED, val_share: float = 0.1, dataset: str = "flat-train",
                  output: str | None = None) -> DataFrame:
    """Train the small CNN from a seeded start on a labelled flat folder; keep the best weights."""
    return _epoch_loop(spark, data_dir, nets.cnn_init(seed, CNN_INPUT), epochs, batch_size, lr, seed, val_share,
                       dataset, output)


def resume_training(spark: SparkSession, data_dir: str, version: int = 2, epochs: int = 5, batch_size: int = 32,
                    lr: float = 1e-3, seed: int = SEED, val_share: float = 0.1, dataset: str = "flat-train",
                    output: str | None = None) -> DataFrame:
    """Continue CNN training from a stored, validated version; optimiser state and epochs start afresh."""
    start = W.load(read_table(spark, data_dir, "model_weights"), "cnn", version)
    return _epoch_loop(spark, data_dir, start, epochs, batch_size, lr, seed, val_share, dataset, output)


# ---------------------------------------------------------- frozen backbone

def _backbone_features(files: DataFrame, stored: dict, keep=("file_id",)) -> DataFrame:
    """Pooled features of the stored residual network for every decodable image."""
    shipped = files.sparkSession.sparkContext.broadcast(stored["tensors"])
    side = stored["input_size"]

    def features(rgb, _args):
        x = pixels.run_recipe(rgb, "eval", size=side)[None].astype(np.float32)
        return (nets.resnet_features(shipped.value, x)[0].tolist(),)

    return I.features_of(files, features, [I.floats("features")], keep=keep)


def extract_features(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run the stored residual network once per distinct decodable file and store its features.

    There are as many features as the network's last layer takes: 2,048 at
    full width, 256 at an eighth of it.
    """
    target = output or fresh_path(spark, "features")
    stored = W.load_model(read_table(spark, data_dir, "resnet_weights"), "resnet")
    _backbone_features(image_bytes(spark, data_dir), stored).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def score_resnet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logits and class of every distinct decodable file by the stored residual network."""
    m = W.load_model(read_table(spark, data_dir, "resnet_weights"), "resnet")
    spec = ModelSpec("resnet", "resnet", m["tensors"], m["recipe"], m["input_size"])
    scored = score_images(image_bytes(spark, data_dir), [spec])
    return scored.select("file_id", F.col("resnet_logits").alias("logits"), F.col("resnet_pred").alias("pred"))


def finetune_head_job(spark: SparkSession, data_dir: str, epochs: int = 5, batch_size: int = 32, lr: float = 1e-4,
                      seed: int = SEED, val_share: float = 0.1, output: str | None = None) -> DataFrame:
    """Train only a new two-class last layer of the stored residual network, with the epoch loop and best saving.

    Features are computed once and kept in the shared folder; each epoch is
    one job over them.  The best weights are saved as a whole network.
    """
    stored = W.load_model(read_table(spark, data_dir, "resnet_weights"), "resnet")
    w = stored["tensors"]
    labelled = _backbone_features(labelled_images(spark, data_dir), stored, keep=("file_id", "label")).withColumnRenamed("features", "x")
    split = cut_lineage(split_by_hash(labelled, val_share, seed))
    train, val = split.where(F.col("split") == "train"), split.where(F.col("split") == "val")
    n_train, n_val = train.count(), val.count()
    dim = len(w["fc.weight"][0])
    rng = np.random.default_rng(seed)
    bound = np.sqrt(6.0 / (dim + 2))
    head = {"fc.weight": rng.uniform(-bound, bound, (2, dim)).astype(np.float32), "fc.bias": np.zeros(2, np.float32)}
    target = output or fresh_path(spark, "head-checkpoints")
    best, history = 0.0, []
    for epoch in range(1, epochs + 1):
        start = time.perf_counter()
        head, rows, loss_sum = T.sharded_epoch(train, head, (dim,), lr, batch_size, seed, epoch, kind="linear")
        m = confusion(T.predict_inputs(val, head, (dim,), kind="linear")).first()
        acc = float(m["accuracy"]) if m and m["accuracy"] is not None else 0.0
        prec = float(m["precision"]) if m and m["precision"] is not None else 0.0
        if acc > best:
            best = acc
            W.save(spark, target, "resnet", epoch, w | head, stored["input_size"], "eval")
        history.append((epoch, n_train, n_val, loss_sum / max(rows, 1), acc, prec, time.perf_counter() - start))
    return spark.createDataFrame(
        history,
        "epoch int, train_images bigint, val_images bigint, loss double, val_accuracy double, "
        "val_precision double, seconds double",
    )
