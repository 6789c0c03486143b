"""Near-duplicate embeddings by a tiled comparison in principal-component order.

Vectors are scaled to length one and rotated so that the leading dimensions
carry most of the variance.  Two tiles of vectors are compared a few leading
dimensions at a time.  What the other dimensions can still add to a pair's
product is at most the product of the two remaining norms, so a pair is given
up as soon as even that cannot reach the threshold.  The pairs left are
confirmed in double precision on the original values.

Tiles of one label are compared with each other inside tasks.  A task returns
the number of links of each vector and only those links that connect
something, so neither grows with the square of a group's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm.components import connected_components
from imageframe.llm.storage import per_group, store
from imageframe.session import read_table, ship_package

#: Vectors per tile, about, and dimensions added at a time.
TILE = 2048
STEP = 16


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _moments(batches):
    """Sum of products of the unit vectors of each dimension."""
    for batch in batches:
        sizes = np.asarray(batch.column("dims"))
        for d in np.unique(sizes):
            x = _matrix(batch.column("vector").filter(pa.array(sizes == d)))
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            yield pa.RecordBatch.from_arrays([pa.array([int(d)], pa.int32()), pa.array([(x.T @ x).ravel()], pa.list_(pa.float64()))], ["dims", "products"])


def close_pairs(a: np.ndarray, b: np.ndarray, basis: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and ``b`` whose cosine is at least ``threshold``."""
    length_a, length_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    x, y = a / length_a[:, None] @ basis, b / length_b[:, None] @ basis
    slack = 1e-9  # rounding of the rotated values
    tail = lambda m, at: np.sqrt(np.maximum(0, (m[:, at:] ** 2).sum(1)))
    at = min(STEP, x.shape[1])
    product = x[:, :at] @ y[:, :at].T
    left, right = np.nonzero(product + np.outer(tail(x, at), tail(y, at)) >= threshold - slack)
    product = product[left, right]
    while at < x.shape[1] and len(left):
        end = min(at + STEP, x.shape[1])
        product += np.einsum("ij,ij->i", x[left, at:end], y[right, at:end])
        alive = product + tail(x, end)[left] * tail(y, end)[right] >= threshold - slack
        left, right, product, at = left[alive], right[alive], product[alive], end
    exact = np.einsum("ij,ij->i", a[left], b[right]) / (length_a[left] * length_b[right])
    return left[exact >= threshold], right[exact >= threshold]


def _compare(threshold: float, bases: dict[int, np.ndarray]):
    def run(table: pa.Table):
        vectors, ids, tile = _matrix(table.column("vector")), table.column("node").to_numpy(), table.column("tile").to_numpy()
        first, last = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        links = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))
        kept = []

        def find(i):
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        for at in range(0, len(first), 512):
            part = first[at : at + 512]
            left, right = close_pairs(vectors[part], vectors[last], bases[vectors.shape[1]], threshold)
            left, right = part[left], last[right]
            if tile.min() == tile.max():
                left, right = left[left < right], right[left < right]
            links += np.bincount(left, minlength=len(ids)) + np.bincount(right, minlength=len(ids))
            for i, j in zip(left.tolist(), right.tolist()):
                i_root, j_root = find(i), find(j)
                if i_root != j_root:
                    root[max(i_root, j_root)] = min(i_root, j_root)
                    kept.append((i, j))
        linked = np.flatnonzero(links)
        a = np.concatenate([ids[linked], ids[[i for i, _ in kept]]]) if kept else ids[linked]
        b = pa.array([None] * len(linked) + [int(ids[j]) for _, j in kept], pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(a), b, pa.array(np.concatenate([links[linked], np.zeros(len(kept), np.int64)]))], ["a", "b", "links"])

    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           threshold: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Vectors that are null, zero or of another dimension, or hold null or
    non-finite components, link with nothing, and so do rows without a label or
    an id.  Rows that share an id are one vector: the one that sorts last.

    Returns one row per id: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether it is its own).
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.select(F.col(f"`{id_col}`").alias("node"), F.col(f"`{label_col}`").alias("label"), F.col(f"`{vector_col}`").cast("array<double>").alias("vector"))
    rows = store(rows.groupBy("node").agg(F.max(F.struct("label", "vector")).alias("v")).select("node", "v.label", "v.vector"), "vectors")
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = rows.where("node IS NOT NULL AND label IS NOT NULL").where(whole).withColumn("dims", F.size("vector"))

    sums = usable.mapInArrow(_moments, "dims int, products array<double>").select("dims", F.posexplode("products")).groupBy("dims", "pos").agg(F.sum("col").alias("s")).toPandas()
    bases = {}
    for d, part in sums.sort_values("pos").groupby("dims"):
        bases[int(d)] = np.linalg.eigh(part["s"].to_numpy().reshape(d, d))[1][:, ::-1].copy()

    sizes = usable.groupBy("label", "dims").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = (usable.join(sizes, ["label", "dims"]).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select(F.xxhash64("label", "dims", F.least("tile", "other"), F.greatest("tile", "other")).alias("pair"), "node", "tile", "vector"))
    found = store(per_group(tiled, "pair", _compare(threshold, bases), "a bigint, b bigint, links bigint"), "vector-links")
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    components = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    out = rows.select("node").join(counts, "node", "left").join(components, "node", "left")
    component = F.coalesce("component", "node")
    return out.select(F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), component.alias("component_id"),
                      F.col("node").eqNullSafe(component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
