"""Queries over the image listing's metadata: versions, labels, formats, lateness.

None of these decode pixels.  Format sniffing reads the leading bytes with a
JVM expression, so these queries stay inside whole-stage code generation and
Parquet column pruning keeps ``content`` out of the scan unless it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.functions import paths as P
from imageframe.operators.images import sniff_format
from imageframe.operators.ranking import group_rank
from imageframe.operators.versions import current_files, distinct_files, version_summary
from imageframe.session import fresh_path, read_table

# Root of the dataset folders in the image lake; a dataset's root folder is
# <lake root>/<dataset>, and files of no dataset sit under 'unsorted'.
DEFAULT_LAKE_ROOT = "hdfs://imgstore/datasets"


def image_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "image_files")


def dedupe_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per path with its newest version, rows delivered and distinct versions."""
    return version_summary(image_files(spark, data_dir))


DEDUPE_FILE_VERSIONS_SQL = """
SELECT path, arg_max(file_id, (modification_time, file_id)) AS file_id,
       max(modification_time) AS modification_time,
       arg_max(length, (modification_time, file_id)) AS length,
       CAST(count(*) AS INTEGER) AS delivered, CAST(count(DISTINCT file_id) AS INTEGER) AS versions
FROM image_files GROUP BY path
"""


def _distinct_paths(spark, data_dir):
    return image_files(spark, data_dir).select("path").distinct()


def label_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat-folder label per distinct path: 0 if the base name starts with 'cat', else 1."""
    return _distinct_paths(spark, data_dir).select(
        "path", P.base_name("path").alias("name"), P.label_by_prefix("path").alias("label")
    )


LABEL_BY_PREFIX_SQL = """
SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS name,
       CASE WHEN starts_with(regexp_extract(path, '[^/]*$'), 'cat') THEN 0 ELSE 1 END AS label
FROM image_files
"""


def label_by_name_or_parent(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Tree label per distinct path; unlabelled paths get null and are quarantined.

    The unlabelled paths are written to ``quarantine`` (a fresh folder under
    the shared folder when not given) so that a training run can report them
    instead of aborting on the first one.
    """
    labelled = _distinct_paths(spark, data_dir).select("path", P.label_by_name_or_parent("path").alias("label"))
    target = quarantine or fresh_path(spark, "unlabelled-paths")
    labelled.where(F.col("label").isNull()).select("path").write.mode("errorifexists").parquet(target)
    return labelled


_TREE_LABEL_SQL = """CASE
  WHEN starts_with(lower(regexp_extract(path, '[^/]*$')), 'cat') OR contains(lower(regexp_extract(path, '([^/]*)/[^/]*$', 1)), 'cat') THEN 0
  WHEN starts_with(lower(regexp_extract(path, '[^/]*$')), 'dog') OR contains(lower(regexp_extract(path, '([^/]*)/[^/]*$', 1)), 'dog') THEN 1
END"""

LABEL_BY_NAME_OR_PARENT_SQL = f"SELECT DISTINCT path, CAST({_TREE_LABEL_SQL} AS INTEGER) AS label FROM image_files"


def label_rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths where the prefix rule and the name-or-parent rule disagree."""
    both = _distinct_paths(spark, data_dir).select(
        "path", P.label_by_prefix("path").alias("prefix_label"), P.label_by_name_or_parent("path").alias("tree_label")
    )
    return both.where(F.col("tree_label").isNull() | (F.col("tree_label") != F.col("prefix_label")))


LABEL_RULE_CONFLICTS_SQL = f"""
WITH p AS (SELECT DISTINCT path FROM image_files),
l AS (SELECT path, CASE WHEN starts_with(regexp_extract(path, '[^/]*$'), 'cat') THEN 0 ELSE 1 END AS prefix_label,
             CAST({_TREE_LABEL_SQL} AS INTEGER) AS tree_label FROM p)
SELECT * FROM l WHERE tree_label IS NULL OR tree_label <> prefix_label
"""


def sniff_image_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and bytes per (dataset, format by content signature)."""
    files = distinct_files(image_files(spark, data_dir).select("file_id", "dataset", "length", sniff_format().alias("format")))
    return files.groupBy("dataset", "format").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


_FORMAT_SQL = """CASE
  WHEN octet_length(content) = 0 THEN 'empty'
  WHEN starts_with(hex(content), '89504E470D0A1A0A') THEN 'png'
  WHEN starts_with(hex(content), 'FFD8FF') THEN 'jpeg'
  WHEN starts_with(hex(content), '424D') THEN 'bmp'
  WHEN starts_with(hex(content), '47494638') THEN 'gif'
  WHEN starts_with(hex(content), '00051607') THEN 'appledouble'
  ELSE 'other' END"""

SNIFF_IMAGE_FORMAT_SQL = f"""
WITH f AS (SELECT DISTINCT ON (file_id) file_id, dataset, length, {_FORMAT_SQL} AS format FROM image_files)
SELECT dataset, format, count(*) AS files, sum(length) AS bytes FROM f GROUP BY dataset, format
"""


def extension_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose extension claims a format their bytes do not carry."""
    files = distinct_files(
        image_files(spark, data_dir).select("file_id", "path", P.extension("path").alias("ext"), sniff_format().alias("actual"))
    )
    claimed = (
        F.when(F.col("ext").isin("jpg", "jpeg"), F.lit("jpeg"))
        .when(F.col("ext") == "png", F.lit("png"))
        .when(F.col("ext") == "bmp", F.lit("bmp"))
        .when(F.col("ext") == "gif", F.lit("gif"))
    )
    return files.where(claimed.isNotNull() & (claimed != F.col("actual"))).select("file_id", "path", "ext", "actual")


EXTENSION_MISMATCH_SQL = f"""
WITH f AS (SELECT DISTINCT ON (file_id) file_id, path,
             CASE WHEN contains(regexp_extract(path, '[^/]*$'), '.') THEN lower(regexp_extract(path, '\\.([^.]*)$', 1)) ELSE '' END AS ext,
             {_FORMAT_SQL} AS actual FROM image_files),
c AS (SELECT *, CASE WHEN ext IN ('jpg', 'jpeg') THEN 'jpeg' WHEN ext = 'png' THEN 'png' WHEN ext = 'bmp' THEN 'bmp' WHEN ext = 'gif' THEN 'gif' END AS claimed FROM f)
SELECT file_id, path, ext, actual FROM c WHERE claimed IS NOT NULL AND claimed <> actual
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of modification: files, files seen over 24 hours late, largest delay."""
    files = distinct_files(image_files(spark, data_dir).select("file_id", "modification_time", "scanned_at"))
    delay_us = F.unix_micros("scanned_at") - F.unix_micros("modification_time")
    day = files.select(P.utc_day("modification_time").alias("day"), delay_us.alias("delay_us"))
    agg = day.groupBy("day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum((F.col("delay_us") > 24 * 3_600_000_000).cast("long")).alias("late"),
        (F.max("delay_us") / 3_600_000_000.0).alias("max_delay_hours"),
    )
    return agg.withColumn("p99_over_day", F.col("late") / F.col("files") > 0.01)


LATE_ARRIVAL_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (file_id) * FROM image_files),
d AS (SELECT CAST(timezone('UTC', modification_time) AS DATE) AS day,
             epoch_us(scanned_at) - epoch_us(modification_time) AS delay_us FROM f)
SELECT day, count(*) AS files, sum(CASE WHEN delay_us > 86400000000 THEN 1 ELSE 0 END) AS late,
       max(delay_us) / 3600000000.0 AS max_delay_hours,
       sum(CASE WHEN delay_us > 86400000000 THEN 1 ELSE 0 END) / count(*) > 0.01 AS p99_over_day
FROM d GROUP BY day
"""


def approx_distinct_paths(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct paths and distinct contents per dataset.

    Contents are hashed to 64 bits in the scan, so only the hash feeds the
    sketch; sketches merge map-side, so a large dataset costs one pass.
    """
    files = image_files(spark, data_dir)
    return files.groupBy("dataset").agg(
        F.approx_count_distinct("path", rsd).alias("paths"),
        F.approx_count_distinct(F.xxhash64("content"), rsd).alias("contents"),
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact file counts and approximate p50, p90, p99 of file size per dataset."""
    files = distinct_files(image_files(spark, data_dir).select("file_id", "dataset", "length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return files.groupBy("dataset").agg(F.count(F.lit(1)).alias("files"), q.alias("q")).select(
        "dataset", "files", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def sort_by_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paths ranked component by component (so 10.jpg precedes 2.jpg)."""
    paths = _distinct_paths(spark, data_dir)
    return group_rank(paths, [], [P.path_components("path")]).select("path", F.col("rank").cast("long").alias("rank"))


SORT_BY_PATH_SQL = """
WITH p AS (SELECT DISTINCT path FROM image_files)
SELECT path, row_number() OVER (ORDER BY string_split(path, '/')) AS rank FROM p
"""


def _current(spark, data_dir, *cols) -> DataFrame:
    return current_files(image_files(spark, data_dir).select("file_id", "path", "modification_time", *cols))


class NoMatchingFiles(ValueError):
    """A requested folder or root holds no file the listing rule accepts."""


def scan_image_dir(spark: SparkSession, data_dir: str, folders: list[str] | None = None) -> DataFrame:
    """Flat listing per folder of current files matching ``*.jp*g`` (case-sensitive), ranked by name.

    ``folders`` restricts the listing; a requested folder without any match
    raises :class:`NoMatchingFiles`, as the trainer refuses an empty folder.
    """
    cur = _current(spark, data_dir, "length")
    listed = cur.where(P.matches_flat_glob("path")).select(
        P.folder_of("path").alias("folder"), P.base_name("path").alias("name"), "file_id", "length"
    )
    if folders is not None:
        listed = listed.where(F.col("folder").isin(folders))
        found = {r[0] for r in listed.select("folder").distinct().collect()}
        missing = sorted(set(folders) - found)
        if missing:
            raise NoMatchingFiles(f"no *.jp*g files in {missing}")
    ranked = group_rank(listed, ["folder"], ["name", "file_id"])
    return ranked.select("folder", "name", "file_id", "length", F.col("rank").cast("int").alias("rank"))


SCAN_IMAGE_DIR_SQL = """
WITH c AS (SELECT path, arg_max(file_id, (modification_time, file_id)) AS file_id,
                  arg_max(length, (modification_time, file_id)) AS length FROM image_files GROUP BY path),
l AS (SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '[^/]*$') AS name, file_id, length
      FROM c WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^.*\\.jp.*g$', 's'))
SELECT folder, name, file_id, length, CAST(row_number() OVER (PARTITION BY folder ORDER BY name) AS INTEGER) AS rank FROM l
"""


def scan_image_tree(
    spark: SparkSession, data_dir: str, roots: list[str] | None = None, lake_root: str = DEFAULT_LAKE_ROOT
) -> DataFrame:
    """Recursive listing per dataset root of files with extension jpg or jpeg (any case).

    ``roots`` restricts the listing; a requested root without any match
    raises :class:`NoMatchingFiles`.
    """
    cur = _current(spark, data_dir, "dataset")
    root = F.concat(F.lit(lake_root.rstrip("/") + "/"), F.coalesce(F.col("dataset"), F.lit("unsorted")))
    listed = (
        cur.withColumn("root", root)
        .where(F.col("path").startswith(F.concat(F.col("root"), F.lit("/"))) & P.extension("path").isin("jpg", "jpeg"))
        .select("root", F.expr("substring(path, length(root) + 2)").alias("rel_path"), "file_id")
    )
    if roots is not None:
        listed = listed.where(F.col("root").isin(roots))
        found = {r[0] for r in listed.select("root").distinct().collect()}
        missing = sorted(set(roots) - found)
        if missing:
            raise NoMatchingFiles(f"no jpg/jpeg files below {missing}")
    ranked = group_rank(listed, ["root"], [P.path_components("rel_path"), "file_id"])
    return ranked.select("root", "rel_path", "file_id", F.col("rank").cast("int").alias("rank"))


SCAN_IMAGE_TREE_SQL = """
WITH c AS (SELECT path, arg_max(file_id, (modification_time, file_id)) AS file_id,
                  arg_max(dataset, (modification_time, file_id)) AS dataset FROM image_files GROUP BY path),
r AS (SELECT *, 'hdfs://imgstore/datasets/' || coalesce(dataset, 'unsorted') AS root FROM c),
l AS (SELECT root, substr(path, length(root) + 2) AS rel_path, file_id FROM r
      WHERE starts_with(path, root || '/')
        AND contains(regexp_extract(path, '[^/]*$'), '.')
        AND lower(regexp_extract(path, '\\.([^.]*)$', 1)) IN ('jpg', 'jpeg'))
SELECT root, rel_path, file_id, CAST(row_number() OVER (PARTITION BY root ORDER BY string_split(rel_path, '/')) AS INTEGER) AS rank FROM l
"""
