"""Inputs shared by the image queries.

``current`` means the current version of each path: identical redeliveries
collapse to one row and, per path, the version with the latest
``modification_time`` (then the largest ``file_id``) wins.  Files are chosen
before their bytes are read, so that none is decoded twice or in vain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from imageframe.functions import paths as P
from imageframe.operators.versions import one_delivery
from imageframe.session import read_table
from imageframe.sources import weights as W


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def image_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The image listing as input to decoding, one row for each distinct file."""
    return one_delivery(image_files(spark, data_dir))


def current_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing rows of current versions as input to decoding, one for each path."""
    return one_delivery(image_files(spark, data_dir), current=True)


def labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current versions whose name or folder gives a ``label``."""
    return current_images(spark, data_dir).withColumn("label", P.label_by_name_or_parent("path")).where("label IS NOT NULL")


def tint_weights(spark: SparkSession, data_dir: str, version: int = 1) -> dict:
    return W.load_table(spark, data_dir, "tint", version)


def stored_model(spark: SparkSession, data_dir: str, model: str, version: int | None = None) -> dict:
    """A validated stored model version with its input side and recipe (one small job)."""
    return W.load_model(read_table(spark, data_dir, "model_weights"), model, version)

