"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles.  Its signature holds 50 MinHash
values of 16 bits.  The signature is split into 10 chunks of 5 values.  Two
signatures that differ in at most 19 values have, by the pigeonhole principle,
a chunk that differs in one value or none.  Leaving out each value of each
chunk in turn enumerates these errors, so such a pair always meets under one
of 50 keys.  (At a similarity of 0.8 a pair has 10 differing values on
average, and meets with a probability above 0.999998.)

Links are then confirmed on the full shingle sets.  Documents with equal sets
are one node from the start.  A first pass compares every node with the first
node under each of its keys.  Keys whose nodes are by then all connected need
no more work; the nodes of the others are compared across components inside
tasks of bounded size, which return only links that connect something.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from imageframe.llm import text as T
from imageframe.llm.components import connected_components
from imageframe.llm.storage import per_group, sized, store
from imageframe.session import read_table, ship_package

CHUNKS, WIDTH = 10, 5
VALUES = CHUNKS * WIDTH
#: Pairs that differ in at most this many signature values always share a key.
GUARANTEED = 2 * CHUNKS - 1
#: Nodes of one key that a task compares at once; larger keys are split into blocks.
BLOCK = 4096

_FACTORS = np.random.default_rng(50).integers(1, 1 << 62, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 8192):
        np.minimum(least, (shingles[at : at + 8192, None] * _FACTORS).min(0), out=least)
    return least.astype(np.uint16)


def _shingle_sets(column: pa.Array, size: int):
    """The sorted distinct shingle hashes of each text."""
    data, offsets = T.utf8(column)
    for first, end, part, cuts in T.runs(data, offsets):
        part = T.lower_ascii(part)
        starts, ends, words = T.word_spans(part, T.SPACES, cuts)
        shingles, at = T.shingle_hashes(T.span_hash(T.prefix_sums(part), starts, ends), words, size)
        for i in range(end - first):
            yield np.unique(shingles[at[i] : at[i + 1]])


def _set_id(shingles: np.ndarray) -> int:
    """One number for a whole set, from two independent sums over it."""
    sums = np.array([shingles.sum(dtype=np.uint64), T.mix(~shingles).sum(dtype=np.uint64)])
    return int(T.mix(sums + np.array([1, 2], np.uint64)).sum(dtype=np.uint64).view(np.int64))


def _sketch(size: int):
    def run(batches):
        for batch in batches:
            counts, ids, signatures = [], [], []
            for shingles in _shingle_sets(batch.column("text"), size):
                counts.append(len(shingles))
                ids.append(_set_id(shingles) if len(shingles) else None)
                signatures.append(_signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary())],
                ["id", "n_shingles", "set_id", "signature"])

    return run


def _sets(size: int):
    def run(batches):
        for batch in batches:
            found = [(_set_id(s), s.view(np.int64)) for s in _shingle_sets(batch.column("text"), size) if len(s)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(pa.int64()))],
                    ["set_id", "shingles"])

    return run


def _keys(batches):
    """One row for each chunk and each value left out of it."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, WIDTH).astype(np.uint64)
        ids = batch.column("set_id")
        for chunk in range(CHUNKS):
            for out in range(WIDTH):
                a, b, c, d = (values[:, chunk, k] for k in range(WIDTH) if k != out)
                packed = a | b << np.uint64(16) | c << np.uint64(32) | d << np.uint64(48)
                slot = chunk * WIDTH + out
                keys = T.mix(T.mix(packed) + np.uint64(slot + 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), ids, pa.array(np.full(len(ids), slot, np.int32))],
                    ["key", "set_id", "slot"])


def _first_slot(same: np.ndarray) -> np.ndarray:
    """The first key that two signatures share, from their equal values (pairs x 50); -1 if none."""
    chunks = same.reshape(-1, CHUNKS, WIDTH)
    near = chunks.sum(2) >= WIDTH - 1
    chunk = near.argmax(1)
    row = np.arange(len(same))
    left_out = (~chunks[row, chunk]).argmax(1)  # 0 where nothing differs
    return np.where(near.any(1), chunk * WIDTH + left_out, -1)


def _compare(percent: int):
    """Links between components among the nodes of one key, or of two blocks of it."""

    def run(table: pa.Table):
        table = table.combine_chunks()
        n = table.num_rows
        ids, component, block = (table.column(c).to_numpy() for c in ("set_id", "component", "block"))
        slot = table.column("slot")[0].as_py()
        signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(n, VALUES)
        lists = table.column("shingles").combine_chunks()
        flat, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
        sizes = np.diff(cuts)
        values, counts = np.unique(component, return_counts=True)
        group = {c: c for c in values.tolist()}

        def root(c):
            while group[c] != c:
                c = group[c]
            return c

        apart = len(np.unique(block)) > 1
        links = []
        # Every pair across components has an end outside the largest one.
        for i in np.flatnonzero(component != values[counts.argmax()]):
            ok = (component != component[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i]))
            if apart:
                ok &= block != block[i]
            others = np.flatnonzero(ok)
            others = others[_first_slot(signatures[others] == signatures[i]) == slot]  # each pair under its first key only
            for j in others:
                if root(component[i]) == root(component[j]):
                    continue
                both = len(np.intersect1d(flat[cuts[i] : cuts[i + 1]], flat[cuts[j] : cuts[j + 1]], True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    links.append((ids[i], ids[j]))
                    group[root(component[i])] = root(component[j])
        if not links:
            return None
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Texts are lower-cased (ASCII) and cut into words at white space.  A text
    with fewer words than a shingle has one shingle, its whole word sequence.

    Returns one row per input row: the id, ``n_shingles``, ``component_id``
    (smallest id in its group) and ``kept`` (whether it has that id).  Null
    and wordless texts have no shingles and form groups of their own.
    Repeated rows belong to one group.  Rows without an id are grouped too,
    and kept only if no row of their group has an id.  Other columns of
    ``docs`` are not read; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    sketches = store(docs.mapInArrow(_sketch(shingle_words), f"id {id_type}, n_shingles bigint, set_id bigint, signature binary"), "sketches")
    nodes = sketches.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))

    key = Window.partitionBy("key")
    shared = store(nodes.select("set_id", "signature").mapInArrow(_keys, "key bigint, set_id bigint, slot int")
                   .withColumns({"leader": F.min("set_id").over(key), "size": F.count("*").over(key)}).where("size > 1"), "keys")
    members = shared.select("set_id").distinct()
    chosen = store(nodes.join(members, "set_id").select("set_id", "id", "signature"), "members")
    wanted = sized(chosen.select(F.col("id").alias("wanted")).distinct())
    sets = (docs.join(wanted, F.col("id").eqNullSafe(F.col("wanted")), "left_semi")
            .mapInArrow(_sets(shingle_words), "set_id bigint, shingles array<bigint>").dropDuplicates(["set_id"]))
    sets = store(sets, "sets")

    pairs = shared.where("set_id != leader").select("leader", "set_id").distinct()
    both = F.size(F.array_intersect("a.shingles", "b.shingles"))
    first = store(pairs.join(sets.alias("a"), F.col("leader") == F.col("a.set_id")).join(sets.alias("b"), pairs["set_id"] == F.col("b.set_id"))
                  .where(100 * both >= percent * (F.size("a.shingles") + F.size("b.shingles") - both))
                  .select(F.col("leader").alias("a"), pairs["set_id"].alias("b")), "near-links")
    found = connected_components(first)

    # Keys of two nodes are settled by now, and so are those within one component.
    labelled = shared.where("size > 2").join(found, F.col("set_id") == F.col("node"), "left").select(
        "key", "slot", "size", "set_id", F.coalesce("component", "set_id").alias("component"))
    open_keys = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    left = (labelled.join(open_keys, "key").withColumn("blocks", blocks)
            .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("part", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
            .join(chosen.select("set_id", "signature"), "set_id").join(sets, "set_id")
            .select("part", "slot", "set_id", "component", "block", "signature", "shingles"))
    second = per_group(left, "part", _compare(percent), "a bigint, b bigint")
    found = connected_components(first.union(second))

    grouped = sketches.select("id", "n_shingles", "set_id").join(found, F.col("set_id") == F.col("node"), "left").select(
        "id", "n_shingles", F.coalesce("component", "set_id").alias("group"))
    least = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("least"))
    linked = grouped.join(least, "group", "left")
    component = F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("least"))
    return linked.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4)
