"""File-version resolution for the raw image listing.

The listing is dirty: identical rows are delivered more than once, and an
overwritten path comes back under a new ``file_id`` with a later
``modification_time``.  These operators reduce it with aggregations that
combine map-side (``max_by``, ``count``), so a path or file that holds a
large share of all rows is collapsed before the shuffle rather than landing
whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.session import cut_lineage


def distinct_files(df: DataFrame) -> DataFrame:
    """One row per ``file_id``; rows sharing a file_id are identical copies."""
    return df.dropDuplicates(["file_id"])


def _version_order():
    return F.struct(F.col("modification_time"), F.col("file_id"))


def current_file_ids(df: DataFrame) -> DataFrame:
    """``(path, file_id)`` of each path's current version.

    The current version has the latest ``modification_time``; ties go to the
    larger ``file_id``.  Only the small key columns are shuffled.
    """
    return (
        df.select("path", "modification_time", "file_id")
        .groupBy("path")
        .agg(F.max_by(F.col("file_id"), _version_order()).alias("file_id"))
    )


def current_files(df: DataFrame) -> DataFrame:
    """Rows of the current version of each path, one per path.

    A semi join on ``file_id`` keeps the chosen versions.  Callers that need
    the bytes should compute what they need from the bytes first (narrow,
    per row) and pass only the results here, so that no image content is
    shuffled.
    """
    winners = current_file_ids(df).select("file_id")
    return distinct_files(df.join(winners, "file_id", "left_semi"))


#: Positions of rows are broadcast up to this many (about 100 bytes each).
BROADCAST_ROWS = 1_000_000


def few_rows(df: DataFrame) -> DataFrame:
    """Compute a narrow table and mark it for broadcasting if it has few rows."""
    df = cut_lineage(df)
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def one_delivery(files: DataFrame, current: bool = False) -> DataFrame:
    """One row of ``files`` for each ``file_id``, or with ``current`` for each path's current version only.

    ``files`` must come straight from Parquet files.  Rows are chosen by their
    position there, from the small columns alone, before anything reads their
    bytes: repeated deliveries and outdated versions are then left out where
    the bytes are scanned.  Those are few, so their positions are broadcast,
    unless there are too many; then the rows meet them in a shuffle.
    """
    spot = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = files.select("path", "file_id", "modification_time", spot.alias("spot"))
    key, order = ("path", ["modification_time", "file_id", "spot"]) if current else ("file_id", ["spot"])
    repeated = rows.groupBy(key).agg(F.max(F.struct(*order)).getField("spot").alias("best"), F.count("*").alias("rows")).where("rows > 1")
    left_out = rows.join(repeated, key).where("spot != best").select("spot.*")
    # There can't be more rows to leave out than rows; only a large listing needs to know their number.
    left_out = F.broadcast(left_out) if files.count() <= BROADCAST_ROWS else few_rows(left_out)
    at = files.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    kept = at.join(left_out, (F.col("_file") == F.col("file")) & (F.col("_row") == F.col("row")), "left_anti")
    return kept.drop("_file", "_row")


def version_summary(df: DataFrame) -> DataFrame:
    """Per path: the current version's columns, rows delivered and distinct versions."""
    latest = F.max_by(F.struct("file_id", "modification_time", "length"), _version_order())
    return (
        df.groupBy("path")
        .agg(
            latest.alias("v"),
            F.count(F.lit(1)).alias("delivered"),
            F.count_distinct("file_id").alias("versions"),
        )
        .select(
            "path",
            F.col("v.file_id").alias("file_id"),
            F.col("v.modification_time").alias("modification_time"),
            F.col("v.length").alias("length"),
            F.col("delivered").cast("int").alias("delivered"),
            F.col("versions").cast("int").alias("versions"),
        )
    )
