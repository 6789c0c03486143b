"""Pixel queries: decoding, colour statistics, resizing, tensors and augmentation.

Each query chooses one delivery of every file first, decodes its bytes inside
an Arrow task and reduces the image to a few numbers there, so no shuffle ever
carries pixels or file bytes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, IntegerType, StringType, StructField

from imageframe.functions import paths as P
from imageframe.functions import pixels as K
from imageframe.operators import images as I
from imageframe.operators.scoring import argmax_first
from imageframe.plans.common import current_images, image_bytes, image_files
from imageframe.session import cut_lineage, fresh_path

SEED, EPOCH = 123, 1
OUT_SIDE = 224


def _decoded(spark: SparkSession, data_dir: str, keep=("file_id",)) -> DataFrame:
    return I.decode_summary(image_bytes(spark, data_dir), keep=keep)


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct file: whether it decodes, stored size and channels, RGB pixel sum."""
    d = _decoded(spark, data_dir)
    return d.select(
        "file_id", "ok", "height", "width", "channels", (F.col("r_sum") + F.col("g_sum") + F.col("b_sum")).alias("pixel_sum")
    )


def drop_undecodable(spark: SparkSession, data_dir: str, report: str | None = None) -> DataFrame:
    """Every listing row (repeats kept) whose bytes decode.

    The numbers of rows kept and dropped are written to the table ``report``.
    """
    checked = cut_lineage(I.decode_summary(image_files(spark, data_dir), keep=("file_id", "path", "length")))
    counts = checked.agg(F.count_if("ok").alias("kept"), F.count_if(~F.col("ok")).alias("dropped"))
    counts.write.parquet(report or fresh_path(spark, "dropped-files"))
    return checked.where("ok").select("file_id", "path", "length")


def channel_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct decodable file: pixel count and mean of each RGB channel."""
    m = I.channel_means(image_bytes(spark, data_dir), keep=("file_id", "dataset", "path"))
    return m.select("file_id", "dataset", "path", "pixels", "r_mean", "g_mean", "b_mean")


def to_rgb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct decodable file: size and the sum of each channel after conversion to RGB."""
    d = _decoded(spark, data_dir).where("ok")
    return d.select("file_id", "height", "width", "r_sum", "g_sum", "b_sum")


def predict_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Argmax of the stand-in logits [r_sum, g_sum, b_sum], the first position on ties."""
    d = _decoded(spark, data_dir).where("ok")
    return d.select("file_id", argmax_first(F.array("r_sum", "g_sum", "b_sum")).alias("pred"))


def image_size_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded sizes per (dataset, channel count), and how many need upscaling to 224."""
    d = _decoded(spark, data_dir, keep=("file_id", "dataset")).where("ok")
    return d.groupBy("dataset", "channels").agg(
        F.count(F.lit(1)).alias("images"),
        F.min(F.least("height", "width")).cast("int").alias("min_side"),
        F.max(F.greatest("height", "width")).cast("int").alias("max_side"),
        F.avg(F.col("height").cast("long") * F.col("width")).alias("mean_pixels"),
        F.sum(((F.col("height") < OUT_SIDE) | (F.col("width") < OUT_SIDE)).cast("long")).alias("upscaled"),
    )


def dataset_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: current files by tree label, undecodable files, and the dog share."""
    d = I.decode_summary(current_images(spark, data_dir), keep=("dataset", "path"))
    cur = d.withColumn("label", P.label_by_name_or_parent("path"))
    agg = cur.groupBy("dataset").agg(
        F.sum((F.col("label") == 0).cast("long")).alias("cats"),
        F.sum((F.col("label") == 1).cast("long")).alias("dogs"),
        F.sum(F.col("label").isNull().cast("long")).alias("unlabelled"),
        F.sum((~F.col("ok")).cast("long")).alias("undecodable"),
    )
    total = F.col("cats") + F.col("dogs")
    return agg.withColumn("dog_share", F.when(total > 0, F.col("dogs") / total))


def quarantine_bad_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Split distinct files into usable images and a quarantine with the first failing reason.

    Both tables are written below ``output`` (``good`` and ``quarantine``);
    the quarantine is returned.
    """
    files = image_bytes(spark, data_dir).withColumn("byte_count", F.length("content"))
    d = I.decode_summary(files, keep=("file_id", "path", "length", "byte_count", "dataset"))
    name = P.base_name("path")
    reason = (
        F.when(F.col("length") != F.col("byte_count"), F.lit("length_mismatch"))
        .when(F.col("byte_count") == 0, F.lit("empty"))
        .when(name.startswith("._"), F.lit("sidecar"))
        .when(name.startswith(".") | name.startswith("_"), F.lit("hidden"))
        .when(~F.col("ok"), F.lit("not_image"))
        .when(P.label_by_name_or_parent("path").isNull(), F.lit("no_label"))
    )
    # The checked table is small (no bytes); materialise it once so that the
    # two writes below do not decode the listing twice.
    checked = cut_lineage(d.withColumn("reason", reason))
    target = output or fresh_path(spark, "quarantine_bad_files")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("errorifexists").parquet(f"{target}/good")
    checked.where(F.col("reason").isNotNull()).select("file_id", "path", "reason").write.mode("errorifexists").parquet(
        f"{target}/quarantine"
    )
    return spark.read.parquet(f"{target}/quarantine")


# ----------------------------------------------------------------- resizing


def _resized_means(spark, data_dir, kernel):
    def means(rgb, _args):
        out = kernel(rgb, OUT_SIDE, OUT_SIDE).reshape(-1, 3).mean(axis=0, dtype=np.float64)
        return (float(out[0]), float(out[1]), float(out[2]))

    m = I.features_of(image_bytes(spark, data_dir), means, [I.double("r_mean"), I.double("g_mean"), I.double("b_mean")])
    return m


def resize_bilinear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means after a 224 x 224 bilinear stretch without antialiasing."""
    return _resized_means(spark, data_dir, K.resize_bilinear)


def resize_antialias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means after a 224 x 224 antialiased (widening triangle) stretch."""
    return _resized_means(spark, data_dir, K.resize_antialias)


def shorter_side_sizes(height, width, size: int = 256):
    """Output height and width, as column expressions, for a shorter side of ``size``."""
    h, w = F.col(height) if isinstance(height, str) else height, F.col(width) if isinstance(width, str) else width
    portrait = h > w
    out_h = F.when(portrait, F.floor(F.lit(size) * h / w)).otherwise(F.lit(size)).cast("int")
    out_w = F.when(portrait, F.lit(size)).otherwise(F.floor(F.lit(size) * w / h)).cast("int")
    return out_h, out_w


def resize_shorter_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Output size for a resize that keeps the aspect ratio with the shorter side at 256."""
    d = _decoded(spark, data_dir).where("ok")
    out_h, out_w = shorter_side_sizes("height", "width")
    return d.select("file_id", "height", "width", out_h.alias("out_height"), out_w.alias("out_width"))


# ------------------------------------------------------------------ tensors


def to_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, value sum and position-weighted checksum of each image as a CHW tensor in [0, 1]."""

    def tensor_stats(rgb, _args):
        t = K.to_tensor(rgb).ravel().astype(np.float64)
        positions = np.arange(1, t.size + 1, dtype=np.float64)
        return ([3, rgb.shape[0], rgb.shape[1]], float(t.sum()), float(t @ positions))

    shape = StructField("shape", ArrayType(IntegerType(), False), True)
    m = I.features_of(image_bytes(spark, data_dir), tensor_stats, [shape, I.double("value_sum"), I.double("checksum")])
    return m


def normalize_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel means and the smallest R value after bilinear 224 x 224 and ImageNet standardisation."""

    def normalized(rgb, _args):
        t = K.normalize(K.to_tensor(K.resize_bilinear(rgb, OUT_SIDE, OUT_SIDE))).astype(np.float64)
        m = t.reshape(3, -1).mean(axis=1)
        return (float(m[0]), float(m[1]), float(m[2]), float(t[0].min()))

    fields = [I.double("r_mean"), I.double("g_mean"), I.double("b_mean"), I.double("r_min")]
    return I.features_of(image_bytes(spark, data_dir), normalized, fields)


DETERMINISTIC_RECIPES = ("archive_cnn", "archive_resnet", "eval")


def preprocess_recipe(spark: SparkSession, data_dir: str, recipes=DETERMINISTIC_RECIPES) -> DataFrame:
    """Model-ready tensor sums per (file, recipe), all recipes from one decode."""
    recipes = list(recipes)

    def run_all(rgb, _args):
        return ([float(K.run_recipe(rgb, r, size=OUT_SIDE).sum(dtype=np.float64)) for r in recipes],)

    sums = I.features_of(image_bytes(spark, data_dir), run_all, [I.doubles("value_sums")])
    exploded = sums.select("file_id", F.posexplode("value_sums").alias("i", "value_sum"))
    names = F.array(*[F.lit(r) for r in recipes])
    return exploded.select(
        "file_id",
        F.element_at(names, F.col("i") + 1).alias("recipe"),
        F.array(F.lit(3), F.lit(OUT_SIDE), F.lit(OUT_SIDE)).alias("shape"),
        "value_sum",
    )


# ------------------------------------------------------------- augmentation


def random_flip(spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = EPOCH, p: float = 0.5) -> DataFrame:
    """Seeded left-right flip per file, with a column-weighted R checksum after the flip."""

    def flip(rgb, args):
        flipped = K.draw_flip(seed, epoch, args["file_id"], p)
        img = K.flip_left_right(rgb) if flipped else rgb
        weights = np.arange(1, img.shape[1] + 1, dtype=np.int64)
        return (flipped, int((img[:, :, 0].astype(np.int64) * weights[None, :]).sum()))

    fields = [StructField("flipped", BooleanType(), True), I.long("r_checksum")]
    return I.features_of(image_bytes(spark, data_dir), flip, fields, args=("file_id",))


def random_resized_crop(spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = EPOCH) -> DataFrame:
    """Seeded crop box on the shorter-side-256 image, before the resize to 224."""

    def box(rgb, args):
        h, w = K.shorter_side_size(rgb.shape[0], rgb.shape[1], 256)
        top, left, bh, bw, _ = K.draw_crop_box(h, w, seed, epoch, args["file_id"])
        return (top, left, bh, bw)

    fields = [I.integer("top"), I.integer("left"), I.integer("box_h"), I.integer("box_w")]
    return I.features_of(image_bytes(spark, data_dir), box, fields, args=("file_id",))


def color_jitter(spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = EPOCH) -> DataFrame:
    """Seeded colour-jitter draws per decodable file: three factors, a hue shift and the order."""

    def draws(_rgb, args):
        d = K.draw_jitter(seed, epoch, args["file_id"])
        return (d["brightness"], d["contrast"], d["saturation"], d["hue"], d["apply_order"])

    fields = [
        StructField("brightness", DoubleType(), True),
        StructField("contrast", DoubleType(), True),
        StructField("saturation", DoubleType(), True),
        StructField("hue", DoubleType(), True),
        StructField("apply_order", ArrayType(StringType(), False), True),
    ]
    return I.features_of(image_bytes(spark, data_dir), draws, fields, args=("file_id",))


def augment_recipe(spark: SparkSession, data_dir: str, seed: int = SEED, epoch: int = EPOCH) -> DataFrame:
    """Per-epoch tensors: training rows through both augmenting recipes, validation rows through eval.

    Each image is decoded once, in a task that runs only the recipes of its
    share of the split; no file bytes are shuffled.
    """
    from imageframe.plans.sampling import in_validation, train_val_split

    def augment(rgb, args):
        recipes = ["eval"] if args["validation"] else ["augment_cnn", "augment_resnet"]
        tensors = [K.run_recipe(rgb, r, size=OUT_SIDE, seed=seed, epoch=epoch, key=args["file_id"]) for r in recipes]
        return recipes, [float(t.min()) for t in tensors], [float(t.max()) for t in tensors]

    candidates = current_images(spark, data_dir).where(P.matches_flat_glob("path"))
    candidates = candidates.withColumn("validation", in_validation(train_val_split(spark, data_dir, seed=seed), seed))
    fields = [StructField("recipe", ArrayType(StringType(), False), True), I.floats("min_value"), I.floats("max_value")]
    found = I.features_of(candidates, augment, fields, args=("file_id", "validation"))
    return found.select("file_id", F.inline(F.arrays_zip("recipe", "min_value", "max_value"))).select(
        "file_id", "recipe", F.array(F.lit(3), F.lit(OUT_SIDE), F.lit(OUT_SIDE)).alias("shape"), "min_value", "max_value"
    )
