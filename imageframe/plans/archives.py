"""Archive queries: landing-folder listing, member tables, counts, batches and classification.

Plan shape: each archive row is read by one task (``archives`` rows are
single files of bounded size), members become rows, and the members are
repartitioned *before* decoding, while they are still compact encoded
bytes.  Decoding, preprocessing and both models then run in one fused
Arrow pass, and only class indices leave it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions import paths as P
from imageframe.operators import images as I
from imageframe.operators.ranking import group_rank
from imageframe.operators.scoring import ModelSpec, score_images
from imageframe.plans.common import stored_model
from imageframe.session import cut_lineage, fresh_path, read_table
from imageframe.sources import archives as A

BATCH_SIZE = 8


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archives")


def members(spark: SparkSession, data_dir: str, suffix_only: bool = False, with_content: bool = True) -> DataFrame:
    """Regular-file members of every readable archive (only tar-suffixed paths when ``suffix_only``)."""
    src = archives(spark, data_dir)
    if suffix_only:
        src = A.archive_sources(src)
    return A.explode_archives(src, keep=("archive_id",), with_content=with_content)


def decoded_members(spark: SparkSession, data_dir: str, suffix_only: bool = False) -> DataFrame:
    """Members with a decodable flag; the bytes are dropped in the same pass."""
    m = members(spark, data_dir, suffix_only)
    d = I.decode_summary(m, keep=("archive_id", "member_index", "member_name", "size"))
    return d.withColumn("is_sidecar", P.is_sidecar("member_name"))


def list_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landing-folder file: size, container kind by bytes, readability, suffix check."""
    s = A.archive_status(archives(spark, data_dir), keep=("archive_id", "path", "length"))
    return s.select("archive_id", "path", "length", "kind", "readable", P.has_archive_suffix("path").alias("suffix_ok"))


def explode_tar_members(spark: SparkSession, data_dir: str, unreadable_report: str | None = None) -> DataFrame:
    """One row per regular member of every readable archive: index, stored name, size and MD5.

    Archives that cannot be read to their end are written to
    ``unreadable_report`` (a fresh folder when not given).  Both outputs
    come from one read of each archive.
    """
    rows = cut_lineage(
        A.explode_archives(archives(spark, data_dir), keep=("archive_id", "path"), with_content=False, with_status=True)
    )
    status = rows.where(F.col("entry_kind") == "archive")
    status.where(~F.col("readable")).select("archive_id", "path", "kind").write.mode("errorifexists").parquet(
        unreadable_report or fresh_path(spark, "unreadable-archives")
    )
    return rows.where(F.col("entry_kind") == "file").select("archive_id", "member_index", "member_name", "size", "md5")


def _decoded_entries(spark, data_dir, keep=("archive_id",)) -> DataFrame:
    """Status rows and decoded regular members of every archive, from one read of each archive."""
    rows = A.explode_archives(archives(spark, data_dir), keep=keep, with_status=True)
    decoded = I.decode_summary(rows, keep=(*keep, "entry_kind", "readable", "member_name", "size"))
    return decoded.withColumn("is_member", F.col("entry_kind") == "file").withColumn(
        "is_status", F.col("entry_kind") == "archive"
    )


def count_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives read and unreadable; members loaded, decoded, dropped; sidecars (one pass over the archives)."""
    d = _decoded_entries(spark, data_dir)
    member, status = F.col("is_member"), F.col("is_status")
    agg = d.agg(
        F.sum((status & F.col("readable")).cast("long")).alias("archives_read"),
        F.sum((status & ~F.col("readable")).cast("long")).alias("archives_unreadable"),
        F.sum(member.cast("long")).alias("members_loaded"),
        F.sum((member & F.col("ok")).cast("long")).alias("images_decoded"),
        F.sum((member & P.is_sidecar("member_name")).cast("long")).alias("sidecars"),
    )
    zero = F.lit(0).cast("long")
    return agg.select(
        F.coalesce("archives_read", zero).alias("archives_read"),
        F.coalesce("archives_unreadable", zero).alias("archives_unreadable"),
        F.coalesce("members_loaded", zero).alias("members_loaded"),
        F.coalesce("images_decoded", zero).alias("images_decoded"),
        (F.coalesce("members_loaded", zero) - F.coalesce("images_decoded", zero)).alias("members_dropped"),
        F.coalesce("sidecars", zero).alias("sidecars"),
    )


def _images_per_archive(spark, data_dir, suffix_only=False) -> DataFrame:
    return (
        decoded_members(spark, data_dir, suffix_only)
        .where("ok")
        .groupBy("archive_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )


def count_batches(spark: SparkSession, data_dir: str, sizes=(1, 8, 32)) -> DataFrame:
    """Batches formed per batch size: per archive ceil(k / size), summed; images = sum of k."""
    k = _images_per_archive(spark, data_dir)
    per = k.withColumn("batch_size", F.explode(F.array(*[F.lit(s) for s in sizes])))
    out = per.groupBy("batch_size").agg(
        F.sum("k").alias("images"), F.sum(F.ceil(F.col("k") / F.col("batch_size"))).alias("batches")
    )
    # Every size gets a row, also when no archive holds an image.
    sizes_df = spark.createDataFrame([(s,) for s in sizes], "batch_size int")
    return sizes_df.join(out, "batch_size", "left").select(
        F.col("batch_size").cast("int").alias("batch_size"),
        F.coalesce("images", F.lit(0)).cast("long").alias("images"),
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
    )


def fixed_batches(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch number and length for each decodable member, chunked in member order within its archive."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    ok = decoded_members(spark, data_dir).where("ok").select("archive_id", "member_index")
    ranked = group_rank(ok, ["archive_id"], ["member_index"], rank_col="position")
    sizes = ok.groupBy("archive_id").agg(F.count(F.lit(1)).alias("k"))
    batch = F.floor((F.col("position") - 1) / batch_size)
    return ranked.join(sizes, "archive_id").select(
        "archive_id",
        "member_index",
        batch.cast("int").alias("batch_id"),
        F.least(F.lit(batch_size), F.col("k") - batch * batch_size).cast("int").alias("batch_len"),
    )


def archive_member_summary(spark: SparkSession, data_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Per archive: readable, members, decodable images, sidecars, empty members, batches (one pass)."""
    d = _decoded_entries(spark, data_dir, keep=("archive_id", "path"))
    member = F.col("is_member")
    per = d.groupBy("archive_id").agg(
        F.first("path").alias("path"),
        F.max(F.when(F.col("is_status"), F.col("readable"))).alias("readable"),
        F.sum(member.cast("int")).alias("m"),
        F.sum((member & F.col("ok")).cast("int")).alias("i"),
        F.sum((member & P.is_sidecar("member_name")).cast("int")).alias("s"),
        F.sum((member & (F.col("size") == 0)).cast("int")).alias("e"),
    )
    readable = F.col("readable")

    def count(c):
        return F.when(readable, F.coalesce(F.col(c), F.lit(0))).cast("int")

    return per.select(
        "archive_id",
        "path",
        "readable",
        count("m").alias("members"),
        count("i").alias("images"),
        count("s").alias("sidecars"),
        count("e").alias("empty"),
        F.when(readable, F.ceil(F.coalesce(F.col("i"), F.lit(0)) / batch_size)).cast("int").alias("batches"),
    )


def unsafe_member_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose names are unsafe or misleading to extract, with their problems in a fixed order."""
    from pyspark.sql import Window

    entries = A.explode_archives(archives(spark, data_dir), keep=("archive_id",), with_content=False, regular_only=False)
    # A name repeats within one archive only, so this window is bounded by an archive's entries.
    earlier = F.row_number().over(Window.partitionBy("archive_id", "member_name").orderBy("entry_index")) > 1
    name = F.col("member_name")
    checks = [
        ("escape", F.array_contains(F.split(name, "/"), "..")),
        ("absolute", name.startswith("/")),
        ("repeated", earlier),
        ("link", F.col("entry_kind").isin("symlink", "hardlink")),
        ("sidecar", P.is_sidecar(name)),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return (
        entries.select("archive_id", "entry_index", name.alias("name"), problems.alias("problems"))
        .where(F.size("problems") > 0)
    )


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` partitions; 0 keeps the input layout."""
    if partitions < 0:
        raise ValueError("partitions must be 0 or more")
    return df.repartition(partitions) if partitions else df


def rebalance_partitions(spark: SparkSession, data_dir: str, partitions: int = 8) -> DataFrame:
    """Members of readable archives spread over ``partitions`` partitions, with the partition each landed in."""
    m = rebalance(members(spark, data_dir), partitions)
    return m.select("archive_id", "member_index", F.spark_partition_id().alias("partition_id"))


# ------------------------------------------------------------ classification


def archive_models(spark: SparkSession, data_dir: str, cnn_version: int = 2, tint_version: int = 1):
    """The two stored models of the archive job, each with its recipe and input side."""
    cnn = stored_model(spark, data_dir, "cnn", cnn_version)
    tint = stored_model(spark, data_dir, "tint", tint_version)
    return [
        ModelSpec("cnn", "cnn", cnn["tensors"], "archive_cnn", cnn["input_size"] or 8),
        ModelSpec("tint", "linear", tint["tensors"], "archive_cnn", tint["input_size"] or 8),
    ]


def classified_members(
    spark: SparkSession, data_dir: str, partitions: int = 8, batch_size: int = BATCH_SIZE, models: list | None = None,
) -> DataFrame:
    """Decodable members of tar-suffixed readable archives with a class per model (lazy plan)."""
    models = models or archive_models(spark, data_dir)
    m = rebalance(members(spark, data_dir, suffix_only=True), partitions)
    scored = score_images(
        m, models, keep=("archive_id", "member_index", "member_name"), batch_size=batch_size, with_logits=False,
        keep_partitioning=True,
    )
    return scored.select(
        "archive_id", "member_index", "member_name", *[f"{s.name}_pred" for s in models],
    )


def prediction_lines(df: DataFrame) -> DataFrame:
    """The job's sample line per prediction: name left-aligned to 25 characters, then both classes."""
    name = P.base_name("member_name")
    line = F.concat(
        name, F.repeat(F.lit(" "), F.greatest(F.lit(0), 25 - F.length(name))), F.lit("  CNN="), P.class_name("cnn_pred"), F.lit(",  Tint="), P.class_name("tint_pred")
    )
    return df.select("archive_id", "member_index", line.alias("line"))


@dataclass
class RunRecord:
    images_loaded: int
    images_scored: int
    partitions: int
    batch_size: int
    batches: int
    seconds: float
    images_per_s: float
    sample_lines: list
    predictions_path: str


RUN_RECORD_SCHEMA = (
    "images_loaded bigint, images_scored bigint, partitions int, batch_size int, batches bigint, "
    "seconds double, images_per_s double"
)


def _score_entries(entries: DataFrame, archive: str, models: list[ModelSpec], output: str | None, partitions: int, batch_size: int) -> RunRecord:
    """Score archive members and write one row per image, with the run record and ten sample lines beside them.

    The members are stored first, so the time taken covers decoding and
    scoring alone.  Batches form within partitions.
    """
    spark = entries.sparkSession
    target = output or fresh_path(spark, "archive-predictions")
    entries = cut_lineage(rebalance(entries, partitions))
    loaded = entries.count()
    start = time.perf_counter()
    scored = score_images(entries, models, keep=(archive, "member_index", "member_name"), batch_size=batch_size, keep_partitioning=True)
    scored.withColumn("shard", F.spark_partition_id()).write.mode("errorifexists").parquet(target)
    seconds = time.perf_counter() - start
    written = spark.read.parquet(target)
    images, batches = written.groupBy("shard").count().agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.sum(F.ceil(F.col("count") / batch_size)), F.lit(0))).first()
    classes = F.concat_ws(",  ", *[F.concat(F.lit(f"{m.name}="), P.class_name(f"{m.name}_pred")) for m in models])
    name = P.base_name("member_name")
    padding = F.repeat(F.lit(" "), F.greatest(F.lit(0), 25 - F.length(name)))
    sample = written.orderBy(archive, "member_index").limit(10).select(F.concat(name, padding, F.lit("  "), classes).alias("line"))
    lines = [r.line for r in sample.collect()]
    record = RunRecord(loaded, int(images), partitions, batch_size, int(batches), seconds, images / seconds, lines, target)
    record_frame(spark, record).write.parquet(f"{target}-run-record")
    spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1).write.text(f"{target}-sample-lines")
    return record


def run_archive_job(spark: SparkSession, data_dir: str, output: str | None = None, partitions: int = 8, batch_size: int = BATCH_SIZE,
                    models: list[ModelSpec] | None = None) -> RunRecord:
    """Classify every decodable member of the archives table, by the stored CNN and tint model unless told otherwise."""
    return _score_entries(members(spark, data_dir, suffix_only=True), "archive_id", models or archive_models(spark, data_dir), output, partitions, batch_size)


def score_archive_files(spark: SparkSession, path: str, models: list[ModelSpec], output: str | None = None, partitions: int = 8,
                        batch_size: int = BATCH_SIZE) -> RunRecord:
    """Classify every decodable image in the tar archives at ``path``, one archive or a pattern that matches several."""
    return _score_entries(A.read_archive_files(spark, path), "path", models, output, partitions, batch_size)


def record_frame(spark: SparkSession, r: RunRecord) -> DataFrame:
    return spark.createDataFrame(
        [(r.images_loaded, r.images_scored, r.partitions, r.batch_size, r.batches, r.seconds, r.images_per_s)],
        RUN_RECORD_SCHEMA,
    )


def classify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: every decodable member of every tar archive, classified by the CNN and the tint model."""
    record = run_archive_job(spark, data_dir, partitions=8, batch_size=BATCH_SIZE)
    return spark.read.parquet(record.predictions_path).select(
        "archive_id", "member_index", "member_name", "cnn_pred", "tint_pred"
    )


def format_prediction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sample line of every scored member."""
    return prediction_lines(classified_members(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: scored images, how often both models agree, and each model's dog count."""
    c = classified_members(spark, data_dir)
    return c.groupBy("archive_id").agg(
        F.count(F.lit(1)).alias("images"),
        F.sum((F.col("cnn_pred") == F.col("tint_pred")).cast("long")).alias("agree"),
        F.sum((F.col("cnn_pred") == 1).cast("long")).alias("cnn_dogs"),
        F.sum((F.col("tint_pred") == 1).cast("long")).alias("tint_dogs"),
    )


def benchmark_scoring_run(spark: SparkSession, data_dir: str, partitions: int = 4, batch_size: int = BATCH_SIZE) -> DataFrame:
    """One timed run of the two-model archive scoring, as a run record."""
    return record_frame(spark, run_archive_job(spark, data_dir, partitions=partitions, batch_size=batch_size))


def full_size_models(seed: int = 7, side: int = 224) -> list:
    """The original job's pair at full size with seeded weights: the small CNN and a ResNet-50.

    The CNN takes the ``archive_cnn`` recipe and ResNet-50 the normalised
    ``archive_resnet`` recipe, both at 224 x 224.  Seeded weights are enough
    to time the work; they say nothing about accuracy.
    """
    from imageframe.functions import nets

    return [
        ModelSpec("cnn", "cnn", nets.cnn_init(seed, side), "archive_cnn", side),
        ModelSpec("resnet", "resnet", nets.resnet_init(seed), "archive_resnet", side),
    ]


def full_size_scoring_run(spark: SparkSession, data_dir: str, partitions: int = 4, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Time the archive job with the full-size CNN and ResNet-50 over every decodable member."""
    return record_frame(spark, run_archive_job(spark, data_dir, partitions=partitions, batch_size=batch_size,
                                               models=full_size_models()))
