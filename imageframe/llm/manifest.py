"""A Merkle manifest of a dataset, with proofs that single records belong to it.

Each group of records (a source, say) is a tree whose leaves are the records'
digests in order.  Every three consecutive nodes get a parent, whose digest
covers theirs, until one node is left.  The groups' roots are the leaves of a
last tree, whose root stands for the dataset.

The manifest stores, for each digest, its children's digests.  To prove
records, requests go down from the root: at each node the digits of a leaf's
place, in base three, say which child comes next, and the other children are
collected.  Requests that share a node open it once, together.  Read upwards,
the collected digests lead from a record back to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from imageframe.llm.storage import sized, store
from imageframe.operators.ranking import group_rank

FANOUT = 3
_PATH = "array<struct<digit:int,others:array<string>>>"
_DIGIT, _PARENT = f"cast(place % {FANOUT} as int) AS digit", f"place div {FANOUT} AS place"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a record, in hex.

    Each value counts with its length in bytes, and null as ``-``, so that
    different records never run together into the same text.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _grow(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Build trees over leaves with the columns ``tree``, ``place`` (from 0 in each tree) and ``digest``.

    Returns the stored records, which map the digests of each height (1 and up) to their children, and
    each tree's root with ``tree``, ``digest`` and ``height``.
    """
    last = store(leaves.groupBy("tree").agg(F.max("place").alias("last")), "manifest-sizes")
    most = last.agg(F.max("last")).first()[0] or 0
    nodes = leaves.select("tree", "place", "digest").join(sized(last), "tree")
    records, roots = [], [nodes.where("last = 0")]
    while most > 0:
        children = F.sort_array(F.collect_list(F.struct("place", "digest"))).getField("digest")
        parents = nodes.where("last > 0").groupBy("tree", F.expr(_PARENT)).agg(F.expr(f"max(last) div {FANOUT}").alias("last"), children.alias("children"))
        nodes = store(parents.withColumn("digest", _joined(F.col("children"))), "manifest-nodes")
        records.append(nodes.select("digest", "children").dropDuplicates(["digest"]))
        roots.append(nodes.where("last = 0"))
        most //= FANOUT
    found = roots[0].select("tree", "digest", F.lit(0).alias("height"))
    for k, root in enumerate(roots[1:], 1):
        found = found.union(root.select("tree", "digest", F.lit(k)))
    return records, store(found, "manifest-roots")


def _descend(starts: DataFrame, records: list[DataFrame], requests: DataFrame) -> DataFrame:
    """Lead requests (``tree``, ``place``, ``ask``) down from their trees' roots.

    ``starts`` has ``tree``, ``digest``, ``height`` and the ``path`` so far.
    Returns ``ask``, the leaf's ``digest``, the digest it started from
    (``origin``) and the whole ``path``.
    """
    waiting = [requests]
    for _ in records:  # the children that requests want from each node, from the leaves upwards
        wanted = F.struct(F.expr(_DIGIT), *(["ask"] if len(waiting) == 1 else []))
        waiting.append(store(waiting[-1].groupBy("tree", F.expr(_PARENT)).agg(F.collect_list(wanted).alias("wanted")), "manifest-requests"))

    begun = starts.select("tree", F.lit(0).cast("bigint").alias("place"), "digest", "path", F.col("digest").alias("origin"), "height")
    at_leaf = begun.where("height = 0").drop("height").join(requests, ["tree", "place"]).select("ask", "digest", "origin", "path")
    open_nodes = None
    for height in range(len(records), 0, -1):
        entering = begun.where(F.col("height") == height).drop("height")
        open_nodes = entering if open_nodes is None else open_nodes.unionByName(entering)
        opened = open_nodes.join(records[height - 1], "digest").join(waiting[height], ["tree", "place"]).withColumn("next", F.explode("wanted"))
        digit = F.col("next.digit")
        others = F.filter("children", lambda _, i: i != digit)
        step = F.struct(digit.alias("digit"), others.alias("others"))
        open_nodes = opened.select("tree", (F.col("place") * FANOUT + digit).alias("place"), F.col("children")[digit].alias("digest"),
                                   F.array_append("path", step).alias("path"), "origin", *(["next.ask"] if height == 1 else []))
    return at_leaf if open_nodes is None else at_leaf.unionByName(open_nodes.select("ask", "digest", "origin", "path"))


@dataclass(frozen=True)
class Manifest:
    """The stored manifest; ``root`` is None for an empty dataset.

    ``leaves`` has the records' columns with their ``tree`` and ``place``, ``groups`` the same for the
    groups' roots.  The others map digests to children, below the groups' roots and above them.
    """

    root: str | None
    leaves: DataFrame
    groups: DataFrame
    leaf_records: list[DataFrame]
    group_records: list[DataFrame]


def build_manifest(records: DataFrame, group: Column, order: Column, digest: str = "digest") -> Manifest:
    """Build the manifest of records that carry their own ``digest`` column.

    Groups are ordered by name, null first; records within a group by
    ``order``, null first, ties by digest.  Repeated records are leaves of
    their own.  The other columns of ``records`` stay with the leaves; keep
    them few, texts need not come along.
    """
    name = group.cast("string")
    rows = records.select(F.struct("*").alias("record"), F.when(name.isNull(), "").otherwise(F.concat(F.lit("="), name)).alias("tree"),
                          order.alias("order"), F.col(f"`{digest}`").alias("digest"))
    ranked = group_rank(store(rows, "manifest-records"), ["tree"], ["order", "digest"], "place")
    leaves = store(ranked.select("tree", (F.col("place") - 1).alias("place"), "digest", "record"), "manifest-leaves")
    leaf_records, roots = _grow(leaves)
    groups = group_rank(roots, [], ["tree"], "place")
    groups = store(groups.select(F.lit("").alias("tree"), (F.col("place") - 1).alias("place"), "digest", F.struct("tree", "height").alias("ask")), "manifest-groups")
    group_records, top = _grow(groups)
    root = top.first()
    return Manifest(root and root["digest"], leaves, groups, leaf_records, group_records)


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The way from the root to each requested leaf.

    ``requests`` are rows of ``manifest.leaves`` (all of them by default).
    Returns ``record``, its ``digest``, its group's ``subroot`` and the
    ``path``: at each node from the root down, which child was taken and the
    digests of the others.
    """
    requests = manifest.leaves if requests is None else requests
    root = requests.sparkSession.range(1).select(
        F.lit("").alias("tree"), F.lit(manifest.root).cast("string").alias("digest"), F.lit(len(manifest.group_records)).alias("height"), F.expr(f"cast(array() as {_PATH})").alias("path"))
    subroots = _descend(root, manifest.group_records, manifest.groups.select("tree", "place", "ask"))
    starts = store(subroots.select("ask.tree", "digest", "ask.height", "path"), "manifest-starts")
    found = _descend(starts, manifest.leaf_records, requests.select("tree", "place", F.col("record").alias("ask")))
    return found.select(F.col("ask").alias("record"), "digest", F.col("origin").alias("subroot"), "path")


def proof_digests(path: Column) -> Column:
    """The digests that prove a record: those beside its way, from the leaf up to the root."""
    return F.flatten(F.transform(F.reverse(path), lambda step: step["others"]))


def fold_root(digest: Column, path: Column) -> Column:
    """The root that a record's digest leads to along a path; it equals the manifest's only for the record proved."""

    def up(below, step):
        before, after = F.slice(step["others"], 1, step["digit"]), F.slice(step["others"], step["digit"] + 1, FANOUT)
        return _joined(F.concat(before, F.array(below), after))

    return F.aggregate(F.reverse(path), digest, up)
