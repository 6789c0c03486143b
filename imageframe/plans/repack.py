"""Rewrite landed archives as clean tars of bounded size.

Archives arrive as they were made: with sidecars and other files between the
images, very large or very small, compressed, or cut short on the way.  The
new tars hold images only and are of similar size, so that later scans spread
evenly over a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.operators.images import decodable_rows
from imageframe.operators.ranking import group_scan
from imageframe.session import fresh_path, read_table
from imageframe.sources import archives as A
from imageframe.sources import sinks as S

#: Image bytes that one task packs, about.
TASK_BYTES = 64 * 1024 * 1024
_KEY = ["archive_id", "member_index"]


def assign_tars(sizes: DataFrame, limit: int) -> DataFrame:
    """Add the number of the new tar, ``shard``, to rows of ``archive_id``, ``member_index`` and ``size``.

    An image above half the limit gets a tar of its own.  The others are laid
    end to end in the order of their keys, and those that begin within the same
    half limit share a tar.  So no tar of several images exceeds the limit, and
    there are at most 1 + 2 * (all bytes) / limit tars.
    """
    half = limit / 2
    small = F.col("size") <= half
    dealt = sizes.withColumn("_small", F.when(small, F.col("size")).otherwise(0)).withColumn("_large", F.when(small, 0).otherwise(1))
    dealt = group_scan(dealt, [], _KEY, {"_end": ("_small", "sum"), "_nth": ("_large", "sum")})
    # Even numbers for shared tars, odd ones for single images.
    shared = F.floor((F.col("_end") - F.col("size")) / half) * 2
    return dealt.select(*_KEY, "size", F.when(small, shared).otherwise(F.col("_nth") * 2 - 1).cast("int").alias("shard"))


def repack(archives: DataFrame, folder: str, limit: int) -> DataFrame:
    """Write the complete images in ``archives`` into new tars below ``folder``.

    ``archives`` holds ``archive_id`` (unique), ``path`` and ``content``.  Of
    an archive that can't be read to its end, the members stored whole before
    that point are saved.  Such archives are reported in the Parquet table
    ``<folder>/damaged``, with the number of images saved.

    Returns one row per image, read back from the new tars in
    ``<folder>/tars``: the archive it came from, its position there, its name,
    tar, size, digest, and whether it was ``salvaged`` from a damaged archive.
    """
    spark = archives.sparkSession
    found, staged = f"{folder}/members", f"{folder}/images"
    A.salvage_archives(archives).write.parquet(found)
    status = spark.read.parquet(found).where("member_index IS NULL").select("archive_id", "readable")
    decodable_rows(spark.read.parquet(found).where("member_index IS NOT NULL").drop("readable")).write.parquet(staged)
    images = spark.read.parquet(staged)
    sizes = images.select(*_KEY, F.length("content").cast("long").alias("size"))

    saved = sizes.groupBy("archive_id").agg(F.count("*").alias("images"))
    damaged = status.where("NOT readable").join(archives.select("archive_id", "path"), "archive_id").join(saved, "archive_id", "left")
    damaged.select("archive_id", "path", F.coalesce("images", F.lit(0)).alias("images")).write.parquet(f"{folder}/damaged")

    columns = "archive_id bigint, member_index int, member_name string, tar string, size bigint, md5 string, salvaged boolean"
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return spark.createDataFrame([], columns)
    name = F.concat_ws("/", F.col("archive_id").cast("string"), F.col("member_index").cast("string"), F.substring_index("member_name", "/", -1))
    packed = images.join(assign_tars(sizes, limit).drop("size"), _KEY).select("shard", name.alias("member_name"), "content")
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    S.pack_tar(packed, f"{folder}/tars", tasks).write.format("noop").mode("overwrite").save()

    parts = F.split("member_name", "/", 3)
    back = A.read_archive_files(spark, f"{folder}/tars").select(
        parts[0].cast("long").alias("archive_id"), parts[1].cast("int").alias("member_index"), "member_name",
        F.substring_index("path", "/", -1).alias("tar"), F.length("content").cast("long").alias("size"), F.md5("content").alias("md5"))
    return back.join(status, "archive_id").select(*back.columns, (~F.col("readable")).alias("salvaged"))


def repack_archives(spark: SparkSession, data_dir: str, folder: str | None = None, limit: int = 1024 * 1024) -> DataFrame:
    """Repack every landed archive with a tar suffix into tars of at most ``limit`` image bytes."""
    landed = A.archive_sources(read_table(spark, data_dir, "archives"))
    return repack(landed, folder or fresh_path(spark, "repacked"), limit)
