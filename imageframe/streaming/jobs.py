"""Structured Streaming jobs over landing folders of the listing, the archives and the epoch log.

Every job reads a folder of Parquet files as they land, keeps its progress
and state in a checkpoint folder, and writes through ``foreachBatch`` into
one sub-folder per micro-batch id and attempt.  A micro-batch replayed after
a failure or restart writes a new attempt next to the old one (nothing is
overwritten); its rows are the same, and readers keep one complete attempt per
batch id, so results are neither lost nor duplicated.  :func:`latest_by_key`
reads the final state back.

Repeated rows are removed by exact stateful de-duplication without a
watermark, so a row counts however late it lands.  The state holds one small
key per distinct row, spread over the cluster (a RocksDB state store suits
large listings).
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from imageframe.functions import paths as P
from imageframe.operators.scoring import ModelSpec, score_images
from imageframe.session import hadoop_path
from imageframe.sources import archives as A
from imageframe.sources.sinks import Catalog

LATE_AFTER_HOURS = 24


def read_landing(spark: SparkSession, folder: str, schema: StructType, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files of a landing folder in arrival order.

    Files may sit directly in the folder or one level down (one sub-folder
    per delivery, as Spark's writers produce).
    """
    pattern = f"{folder.rstrip('/')}/*"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(pattern)


def attempt_path(output: str, batch_id: int) -> str:
    """A new folder for one attempt at one micro-batch."""
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
    return f"{output}/batch_id={batch_id}/attempt={attempt}"


def committed(spark: SparkSession, output: str) -> DataFrame:
    """All rows of a per-batch output: of each batch id, the first attempt that was written to its end."""
    fs, pattern = hadoop_path(spark, f"{output}/batch_id=*/attempt=*/_SUCCESS")
    complete: dict[str, str] = {}
    for attempt in sorted(str(found.getPath().getParent()) for found in fs.globStatus(pattern) or []):
        complete.setdefault(attempt.rpartition("/")[0], attempt)
    return spark.read.option("basePath", output).parquet(*(complete.values() or [output])).drop("attempt")


def _batch_writer(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(attempt_path(output, batch_id))

    return write


def run_to_end(stream: DataFrame, checkpoint: str, output: str, mode: str = "update", name: str | None = None):
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(output))
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def latest_by_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """Final state: per key, the row from the newest micro-batch that updated it."""
    rows = committed(spark, output)
    value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("v"))
    return latest.select(*keys, "v.*")


def all_rows(spark: SparkSession, output: str) -> DataFrame:
    return committed(spark, output).drop("batch_id")


# ---------------------------------------------------------------- the jobs


def dedupe_files(files: DataFrame, checkpoint: str, output: str) -> None:
    """Each file version once, with its first sighting's columns and its number of deliveries."""
    counted = files.groupBy("file_id", "scanned_at").agg(
        F.first("path").alias("path"),
        F.first("modification_time").alias("modification_time"),
        F.first("length").alias("length"),
        F.count(F.lit(1)).alias("deliveries"),
    )
    run_to_end(counted, checkpoint, output)


def read_dedupe_files(spark: SparkSession, output: str) -> DataFrame:
    final = latest_by_key(spark, output, ["file_id", "scanned_at"])
    return final.select("file_id", "path", "modification_time", "scanned_at", "length",
                        F.col("deliveries").cast("int").alias("deliveries"))


def label_counts_windowed(files: DataFrame, checkpoint: str, output: str, late_output: str) -> None:
    """Hourly counts by capture hour and tree label of new files; late files go to a side table."""
    once = files.dropDuplicates(["file_id", "scanned_at"])
    delay = F.unix_micros("scanned_at") - F.unix_micros("modification_time")
    tagged = once.withColumn("late", delay > LATE_AFTER_HOURS * 3_600_000_000)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.where("late").select("file_id", "path", "modification_time", "scanned_at").write.mode(
            "errorifexists").parquet(attempt_path(late_output, batch_id))
        counts = (
            batch.where(~F.col("late"))
            .groupBy(P.utc_hour_start("modification_time").alias("window_start"), P.label_by_name_or_parent("path").alias("label"))
            .agg(F.count(F.lit(1)).alias("files"))
        )
        counts.write.mode("errorifexists").parquet(attempt_path(output, batch_id))

    query = (
        tagged.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def read_label_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per (hour, label) the sum over micro-batches (each file is counted in exactly one batch)."""
    rows = committed(spark, output)
    return rows.groupBy("window_start", "label").agg(F.sum("files").alias("files"))


def run_monitor(lines: DataFrame, checkpoint: str, output: str) -> None:
    """Per run: latest line (epoch, loss), best accuracy so far and distinct lines, from the epoch log.

    Lines may arrive in any order relative to ``logged_at``, so repeated
    lines are removed without a watermark: the state keeps one small key
    per log line (a RocksDB state store suits large logs).  The maxima and
    ``max_by`` values do not depend on arrival order.
    """
    once = lines.dropDuplicates(["run_id", "logged_at"])
    state = once.groupBy("run_id").agg(
        F.max("logged_at").alias("last_logged_at"),
        F.max_by("epoch", "logged_at").alias("last_epoch"),
        F.max_by("loss", "logged_at").alias("last_loss"),
        F.max("val_accuracy").alias("best_accuracy"),
        F.count(F.lit(1)).alias("lines"),
    )
    run_to_end(state, checkpoint, output)


def read_run_monitor(spark: SparkSession, output: str) -> DataFrame:
    return latest_by_key(spark, output, ["run_id"]).select(
        "run_id", "last_logged_at", "last_epoch", "last_loss", "best_accuracy", "lines"
    )


def explode_archives_stream(archives: DataFrame, checkpoint: str, output: str, unreadable_output: str) -> None:
    """Members of newly landed tar archives, once each; unreadable archives listed on the side."""

    def write(batch: DataFrame, batch_id: int) -> None:
        from imageframe.session import cut_lineage

        # One read of each archive gives both its status row and its members.
        rows = cut_lineage(A.explode_archives(A.archive_sources(batch), keep=("archive_id", "path"),
                                              with_content=False, with_status=True))
        status = rows.where(F.col("entry_kind") == "archive")
        status.where(~F.col("readable")).select("archive_id", "path", "kind").write.mode("errorifexists").parquet(
            attempt_path(unreadable_output, batch_id)
        )
        members = rows.where(F.col("entry_kind") == "file").select(
            "archive_id", "member_index", "member_name", "size", P.is_sidecar("member_name").alias("is_sidecar")
        )
        members.write.mode("errorifexists").parquet(attempt_path(output, batch_id))

    query = (
        archives.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    )
    query.awaitTermination()


def classify_images_stream(files: DataFrame, model: ModelSpec, checkpoint: str, output: str, quarantine: str) -> None:
    """Classify each arriving file version once; undecodable files go to a quarantine table."""
    once = files.dropDuplicates(["file_id", "scanned_at"])

    def write(batch: DataFrame, batch_id: int) -> None:
        from imageframe.session import cut_lineage

        # One decode per file: undecodable rows come back with a null class.
        scored = cut_lineage(score_images(batch.select("file_id", "path", "scanned_at", "content"), [model],
                                          keep=("file_id", "path", "scanned_at"), with_logits=False,
                                          keep_undecodable=True))
        pred = F.col(f"{model.name}_pred")
        scored.where(pred.isNull()).select("file_id", "path", "scanned_at").write.mode("errorifexists").parquet(
            attempt_path(quarantine, batch_id)
        )
        scored.where(pred.isNotNull()).select("file_id", "path", "scanned_at", pred.alias("pred")).write.mode(
            "errorifexists").parquet(attempt_path(output, batch_id))

    query = once.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()


def upsert_catalog(files: DataFrame, checkpoint: str, root: str, buckets: int = 32) -> None:
    """Merge arriving listing rows into the catalog below ``root``; read it with ``Catalog(...).table()``.

    Each commit of the catalog names the micro-batch it holds, so a batch
    replayed after a stop is merged once.  The checkpoint belongs to the
    catalog: start a new one only together with a new ``root``.
    """
    catalog = Catalog(files.sparkSession, root, buckets)
    query = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: catalog.merge(batch, "stream", batch_id)).trigger(availableNow=True).start()
    query.awaitTermination()
