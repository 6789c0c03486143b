"""Landing, cataloguing, packing and writing the image listing.

These jobs write into the shared storage named by ``spark.checkpoint.dir``
unless the caller gives a destination.  Bytes move only where the job's
purpose is to move them (landing and packing); otherwise only metadata
columns are read from Parquet.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions import paths as P
from imageframe.operators.ranking import group_rank
from imageframe.operators.versions import current_file_ids, current_files
from imageframe.plans.common import image_files
from imageframe.session import fresh_path, shared_dir
from imageframe.sources import archives as A
from imageframe.sources import sinks as S


def _stable_dest(spark: SparkSession, data_dir: str, name: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/imageframe/{name}/{key}"


def ingest_images_once(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Land every listing row, bytes unchanged, at ``dest`` unless it already exists.

    Without ``dest`` the destination is fixed per source folder, so a second
    run finds the first run's table and writes nothing.
    """
    target = dest or f"{_stable_dest(spark, data_dir, 'landing')}/image_files"
    return S.ingest_once(image_files(spark, data_dir), target)


def catalog_upsert_images(spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 3) -> DataFrame:
    """Merge the listing into a path-keyed catalog in scanned_at order, in several batches.

    The listing is cut into ``batches`` consecutive scanned_at ranges at
    approximate quantiles; the second batch is merged twice to show that a
    replay changes nothing.
    """
    files = image_files(spark, data_dir).select("path", "file_id", "dataset", "modification_time", "length", "scanned_at")
    cat = S.Catalog(spark, root or fresh_path(spark, "catalog"))
    t = F.unix_micros("scanned_at")
    cuts = files.select(F.percentile_approx(t, [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    bounds = [None, *cuts, None]
    plan = list(range(batches))
    if batches > 1:
        plan.insert(2, 1)
    for i in plan:
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t > F.lit(lo))
        if hi is not None:
            cond = cond & (t <= F.lit(hi))
        cat.merge(files.where(cond), "listing", i)
    return cat.table()


def write_predictions_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write stand-in predictions (pred = length is odd) per distinct path and read the CSV back."""
    target = output or fresh_path(spark, "predictions-csv")
    cur = current_files(image_files(spark, data_dir).select("file_id", "path", "modification_time", "length"))
    preds = cur.select(P.base_name("path").alias("filename"), (F.col("length") % 2).cast("int").alias("pred"))
    S.write_predictions_csv(preds, target)
    return S.read_predictions_csv(spark, target)


def pack_tar_shards(spark: SparkSession, data_dir: str, shards: int = 16, folder: str | None = None) -> DataFrame:
    """Pack current files into ``shards`` tar archives and explode them again for checking.

    Files are dealt to shards round-robin in seeded-hash order, so shards
    differ by at most one file.  Members are named by the path without
    scheme and host and sorted by name within a shard.
    """
    files = image_files(spark, data_dir)
    winners = current_file_ids(files).select("file_id")
    keys = files.select("file_id", "path").join(winners, "file_id", "left_semi").dropDuplicates(["file_id"])
    ranked = group_rank(keys, [], [F.xxhash64(F.lit(17), "file_id"), "file_id"], rank_col="_r")
    assigned = ranked.select("file_id", ((F.col("_r") - 1) % shards).cast("int").alias("shard"),
                             P.strip_scheme_host("path").alias("member_name"))
    # The small assignment table meets the bytes in one shuffle join on file_id.
    content = files.select("file_id", "content").dropDuplicates(["file_id"])
    to_pack = assigned.join(content, "file_id")
    target = folder or fresh_path(spark, "tar-shards")
    written = S.pack_tar(to_pack, target, shards).collect()
    paths = [r["archive"] for r in written]
    archives = spark.read.format("binaryFile").load(paths).select(
        F.col("path"), F.col("content"), F.regexp_extract("path", r"shard-(\d+)\.tar$", 1).cast("int").alias("shard")
    )
    exploded = A.explode_archives(archives, keep=("shard",), with_content=False)
    return exploded.join(assigned.select("file_id", "member_name"), "member_name").select(
        "file_id", "member_name", "shard", "size", "md5"
    )


def read_images_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every archive path and every listing folder as images under one schema.

    A source ending in .tar, .tgz or .tar.gz is an archive (one row per
    regular member of a readable archive, name as stored); a folder gives
    its files matching ``*.jp*g`` directly inside it (name = base name).
    """
    from imageframe.session import read_table

    archives = read_table(spark, data_dir, "archives")
    from_archives = A.explode_archives(A.archive_sources(archives), keep=("path",), with_content=False).select(
        F.col("path").alias("source"), F.col("member_name").alias("name"), F.col("size").alias("length"),
        F.lit(True).alias("from_archive"),
    )
    # Only the byte count is needed, so it is taken in the scan and no bytes reach the shuffle.
    listing = image_files(spark, data_dir).select(
        "file_id", "path", "modification_time", F.length("content").cast("long").alias("byte_count")
    )
    cur = current_files(listing)
    from_folders = cur.where(P.matches_flat_glob("path")).select(
        P.folder_of("path").alias("source"), P.base_name("path").alias("name"),
        F.col("byte_count").alias("length"), F.lit(False).alias("from_archive"),
    )
    return from_archives.unionByName(from_folders)


CATALOG_UPSERT_IMAGES_SQL = """
SELECT path, arg_max(file_id, (modification_time, file_id)) AS file_id,
       arg_max(dataset, (modification_time, file_id)) AS dataset, max(modification_time) AS modification_time,
       arg_max(length, (modification_time, file_id)) AS length, CAST(count(DISTINCT file_id) AS INTEGER) AS versions
FROM image_files GROUP BY path
"""

WRITE_PREDICTIONS_CSV_SQL = """
WITH c AS (SELECT path, arg_max(length, (modification_time, file_id)) AS length FROM image_files GROUP BY path)
SELECT regexp_extract(path, '[^/]*$') AS filename, CAST(length % 2 AS INTEGER) AS pred FROM c
"""
