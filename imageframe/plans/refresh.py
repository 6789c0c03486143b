"""A table of current predictions that follows new files and new model versions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators.scoring import ModelSpec, score_images
from imageframe.operators.versions import few_rows, one_delivery
from imageframe.session import cut_lineage
from imageframe.sources import weights as W
from imageframe.sources.buckets import BucketTable


@dataclass(frozen=True)
class Refresh:
    """What one refresh did; ``model_version`` is None while no valid version exists."""

    scored: int
    model_version: int | None
    invalid_versions: list[int]


class Predictions:
    """The class of each path's current file by the newest valid version of a model.

    The table also remembers files that are no images, so that neither they
    nor older versions of their path are scored again.
    """

    def __init__(self, spark: SparkSession, root: str, model: str = "cnn", buckets: int = 32):
        self.model = model
        self.store = BucketTable(spark, root, "path", "path string, file_id bigint, modification_time timestamp, model_version int, pred int", buckets)

    def table(self) -> DataFrame:
        return self.store.read().where("pred IS NOT NULL").select("path", "file_id", "model_version", "pred")

    def _stale(self, arrived: DataFrame) -> DataFrame:
        """Ids of arrived files whose path already has them or something newer."""
        known = self.store.read().select("path", F.struct("modification_time", "file_id").alias("known"))
        rows = arrived.select("path", "file_id", F.struct("modification_time", "file_id").alias("version"))
        return rows.join(known, "path").where("version <= known").select("file_id").distinct()

    def refresh(self, arrived: DataFrame, landed: DataFrame, weights: DataFrame, batch: int) -> Refresh:
        """Bring the table up to date with batch number ``batch`` of listing rows and the stored ``weights``.

        ``landed`` is the whole listing so far, ``arrived`` its newest rows;
        both come straight from Parquet files.  Only new and changed files are
        scored, unless a newer valid version has appeared: then all current
        files are.  A batch that comes again changes nothing.
        """
        versions = weights.where(F.col("model") == self.model)
        invalid = sorted(r["version"] for r in W.validate(versions).where("NOT valid").collect())
        try:
            stored = W.load_model(versions, self.model)
        except W.InvalidWeights:
            return Refresh(0, None, invalid)
        done = self.store.state()["done"]
        version, newer = stored["version"], stored["version"] > done.get("model", -1)
        if not newer and batch <= done.get("files", -1):
            return Refresh(0, version, invalid)
        files = one_delivery(landed if newer else arrived, current=True)
        if not newer:
            files = files.join(few_rows(self._stale(arrived)), "file_id", "left_anti")
        spec = ModelSpec("new", "cnn", stored["tensors"], "archive_cnn", stored["input_size"])
        scored = cut_lineage(score_images(files, [spec], keep=("path", "file_id", "modification_time"), with_logits=False, keep_undecodable=True))
        changes = scored.select("path", "file_id", "modification_time", F.lit(version).alias("model_version"), F.col("new_pred").alias("pred"))
        newest = F.max_by(F.struct("file_id", "modification_time", "model_version", "pred"), F.struct("modification_time", "file_id", "model_version")).alias("v")
        self.store.merge(changes, lambda rows: rows.groupBy("path").agg(newest).select("path", "v.*"), {"files": max(batch, done.get("files", -1)), "model": version})
        return Refresh(scored.count(), version, invalid)
