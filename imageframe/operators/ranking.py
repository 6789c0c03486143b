"""Exact ranks, medians and ordered scans within groups, safe for skewed groups.

``row_number() over (partition by g order by o)`` sends every row of a group
to one task, so a group holding a third of the data lands on one executor.
Here rows are first range-partitioned on ``(g, o)``: the sampler splits a
large group across many partitions.  Spark windows then work on the part of a
group that lies in one partition, and a carry completes the result with what
the group's earlier parts held.  Only a partition's first group can have
begun in an earlier one, so the carry table has at most one row per partition
and is safe to broadcast.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from imageframe.session import cut_lineage

_PART = "_part"


def _ranged(df: DataFrame, group_cols: list[str], order_cols: Sequence[Column | str], partitions: int | None) -> tuple[DataFrame, list[str]]:
    """Rows dealt out by ranges of (group, order), with the number of their partition; names of the order columns.

    The rows are checkpointed, because a partition's number must mean the same rows in every later step.
    """
    partitions = partitions or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = {f"_order_{i}": F.col(c) if isinstance(c, str) else c for i, c in enumerate(order_cols)}
    keyed = df.select("*", *[c.alias(name) for name, c in order.items()])
    return cut_lineage(keyed.repartitionByRange(partitions, *group_cols, *order).withColumn(_PART, F.spark_partition_id())), list(order)


def _join_carry(rows: DataFrame, totals: DataFrame, group_cols: list[str], carries: dict[str, Column]) -> DataFrame:
    """Join what the earlier partitions of each group add up to; rows of groups that begin in their partition get nulls.

    ``totals`` has a row for each group and partition, ``carries`` are window expressions over a group's partitions.
    """
    part = Window.partitionBy(*group_cols).orderBy(_PART)
    begun = totals.select("*", F.row_number().over(part).alias("_nth"), *[c.over(part.rowsBetween(Window.unboundedPreceding, -1)).alias(name) for name, c in carries.items()])
    begun = begun.where("_nth > 1").select(F.col(_PART).alias("_carry_part"), *[F.col(g).alias(f"_carry_{i}") for i, g in enumerate(group_cols)], *carries)
    same = [F.col(_PART) == F.col("_carry_part"), *[F.col(g).eqNullSafe(F.col(f"_carry_{i}")) for i, g in enumerate(group_cols)]]
    return rows.join(F.broadcast(begun), same, "left")


def group_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    rank_col: str = "rank",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row within its group.

    ``order_cols`` must order rows totally within a group (end with a unique
    key); ranks are then exact and contiguous, 1..n per group, and do not
    depend on the input partitioning.
    """
    groups = list(group_cols)
    rows, order = _ranged(df, groups, order_cols, partitions)
    sizes = rows.groupBy(_PART, *groups).agg(F.count("*").alias("_size"))
    local = rows.withColumn("_local", F.row_number().over(Window.partitionBy(_PART, *groups).orderBy(*order)))
    ranked = _join_carry(local, sizes, groups, {"_before": F.sum("_size")})
    return ranked.select(*df.columns, (F.col("_local") + F.coalesce("_before", F.lit(0))).alias(rank_col))


def group_median(df: DataFrame, group_cols: Sequence[str], value: str, key: str, out: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values).

    Built on :func:`group_rank`, so no group is ever gathered into one task.
    Rows with a null ``value`` are ignored.  ``key`` breaks ties.
    """
    groups = list(group_cols) or ["_median_all"]
    vals = df.where(F.col(value).isNotNull())
    if not group_cols:
        vals = vals.withColumn("_median_all", F.lit(0))
    vals = vals.select(*groups, value, key)
    ranked = group_rank(vals, groups, [value, key], rank_col="_r")
    sizes = vals.groupBy(*groups).agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select(*[F.col(g).alias(f"_s_{g}") for g in groups], "_n")
    cond = [ranked[g].eqNullSafe(sizes[f"_s_{g}"]) for g in groups]
    joined = ranked.join(sizes, cond)
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    middle = joined.where((F.col("_r") == lo) | (F.col("_r") == hi))
    result = middle.groupBy(*groups).agg(F.avg(value).alias(out))
    return result.drop("_median_all") if not group_cols else result


def group_scan(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    scans: dict[str, tuple[str, str]],
    partitions: int | None = None,
) -> DataFrame:
    """Ordered scans within groups, safe for skewed groups.

    ``scans`` maps an output column to ``(input column, kind)``:

    * ``lag`` - the input of the previous row of the group (null on its first row);
    * ``sum`` - running sum of the input up to and including the row, nulls counting as 0;
    * ``max_before`` - largest input over the earlier rows of the group (null if none).

    ``order_cols`` must order rows totally within a group.
    """
    groups = list(group_cols)
    rows, order = _ranged(df, groups, order_cols, partitions)
    run = Window.partitionBy(_PART, *groups).orderBy(*order)
    local, totals, carries, results = [F.row_number().over(run).alias("_local")], [], {}, {}
    for i, (name, (column, kind)) in enumerate(scans.items()):
        here, total, carry = f"_here_{i}", f"_total_{i}", f"_before_{i}"
        value = F.col(column)
        if kind == "lag":
            local.append(F.lag(value).over(run).alias(here))
            totals.append(F.max_by(value, F.struct(*order)).alias(total))
            carries[carry] = F.last(total)
            results[name] = F.when(F.col("_local") == 1, F.col(carry)).otherwise(F.col(here))
        elif kind == "sum":
            value = F.coalesce(value, F.lit(0))
            local.append(F.sum(value).over(run.rowsBetween(Window.unboundedPreceding, 0)).alias(here))
            totals.append(F.sum(value).alias(total))
            carries[carry] = F.sum(total)
            results[name] = F.col(here) + F.coalesce(carry, F.lit(0))
        elif kind == "max_before":
            local.append(F.max(value).over(run.rowsBetween(Window.unboundedPreceding, -1)).alias(here))
            totals.append(F.max(value).alias(total))
            carries[carry] = F.max(total)
            results[name] = F.greatest(here, carry)
        else:
            raise ValueError(f"unknown scan {kind!r}")
    scanned = _join_carry(rows.select("*", *local), rows.groupBy(_PART, *groups).agg(*totals), groups, carries)
    return scanned.select(*[c for c in df.columns if c not in results], *[c.alias(name) for name, c in results.items()])
