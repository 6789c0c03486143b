"""Removal of byte strings that stand earlier in the corpus.

Every string of 100 bytes that also starts earlier (in a document with a
smaller id, or earlier in the same one) is removed from the later place.

Documents that repeat a whole earlier document are settled by their text hash.
In the others, each 100-byte string is assigned to its *anchor*, the 20-byte
gram in it with the smallest hash.  Equal strings have equal anchors, so the
strings of one anchor can be compared without looking at any others.  Only
anchors that stand in the corpus more than once are gathered, with the text
around them.

Within a block of such passages a Burrows-Wheeler transform is built, and its
intervals are extended backwards breadth first.  This yields the common
prefixes of neighbouring suffixes by increasing length; the expansion stops at
100 bytes, where the suffixes still together are the repeated strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm import text as T
from imageframe.llm.storage import per_group, sized, store
from imageframe.session import read_table, ship_package

GRAM = 20
#: Size of the table of repeated anchors that every task gets: 2**27 bits, 16 MB.  In a corpus with more
#: repeated anchors than it can tell apart, more passages are gathered than needed; the result is the same.
FILTER_BITS = 27
#: Bytes of passages per transform, about, and places of one anchor that are compared in one task.
BLOCK_BYTES = 1 << 21
MOST_PLACES = 50_000
_SEGMENT = 1 << 20
_PAGE_BITS = 15


def _strings(part: np.ndarray, cuts: np.ndarray, length: int):
    """Anchors of all strings of ``length`` bytes: row, anchor hash, and first and last start of the strings that have it."""
    step = _SEGMENT
    for base in range(0, max(1, len(part) - length + 1), step):
        data = part[base : base + step + length - 1]
        if len(data) < length:
            continue
        grams = T.gram_hash(T.prefix_sums(data), GRAM)
        low = np.uint64((1 << 24) - 1)
        least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)  # the leftmost of equal grams wins
        width, have = length - GRAM + 1, 1
        while have * 2 <= width:
            least = np.minimum(least[:-have], least[have:])
            have *= 2
        if have < width:
            least = np.minimum(least[: len(least) - (width - have)], least[width - have :])
        start = np.arange(len(least))
        row = np.searchsorted(cuts, start + base, "right") - 1
        start = start[start + base + length <= cuts[row + 1]]
        if not len(start):
            continue
        row, anchor = row[start], (least[start] & low).astype(np.int64)
        first = np.ones(len(start), bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(first)
        last = np.append(at[1:], len(start)) - 1
        yield row[at], grams[anchor[at]].view(np.int64), start[at] + base, start[last] + base


def _anchors(length: int):
    def run(batches):
        for batch in batches:
            data, offsets = T.utf8(batch.column("text"))
            found = [a for _, _, part, cuts in T.runs(data, offsets) for _, a, _, _ in _strings(part, cuts, length)]
            anchors, counts = np.unique(np.concatenate(found), return_counts=True) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(counts)], ["anchor", "n"])

    return run


def _page(table: pa.Table) -> pa.RecordBatch:
    """One page of the table of repeated anchors."""
    place = table.column("place").to_numpy() & ((1 << _PAGE_BITS) - 1)
    bits = np.zeros(1 << (_PAGE_BITS - 6), np.uint64)
    np.bitwise_or.at(bits, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
    return pa.RecordBatch.from_arrays([table.column("page").combine_chunks().slice(0, 1), pa.array([bits.tobytes()], pa.binary())], ["page", "bits"])


def _passages(length: int, repeated):
    """All strings of each repeated anchor, as one passage of text.

    ``code`` is the passage's hash.  Of equal passages in a batch only the first carries its text.
    """

    def run(batches):
        bits = repeated.value
        for batch in batches:
            data, offsets = T.utf8(batch.column("text"))
            seen = np.zeros(0, np.uint64)
            for first, _, part, cuts in T.runs(data, offsets):
                sums, raw = T.prefix_sums(part), part.tobytes()
                for row, anchor, start, last in _strings(part, cuts, length):
                    # By the low bits: anchors are the smallest hashes, so their high bits hardly differ.
                    place = anchor.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
                    hit = np.flatnonzero(bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1))
                    if not len(hit):
                        continue
                    row, start, end = row[hit], start[hit], last[hit] + length
                    code = T.span_hash(sums, start, end)
                    new = np.zeros(len(hit), bool)
                    new[np.unique(code, return_index=True)[1]] = True
                    new &= ~np.isin(code, seen)
                    seen = np.concatenate([seen, code[new]])
                    text = [raw[a:b] if n else None for a, b, n in zip(start.tolist(), end.tolist(), new.tolist())]
                    rows = pa.array(row + first)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[hit]), pa.array(code.view(np.int64)), batch.column("id").take(rows), batch.column("doc").take(rows),
                         pa.array(start - cuts[row]), pa.array((end - start).astype(np.int32)), pa.array(text, pa.binary())],
                        ["anchor", "code", "id", "doc", "start", "size", "passage"])

    return run


def repeated_strings(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each position on also stand earlier in ``text`` (taken as a circle)."""
    n = len(text)
    # Order of the suffixes by their first ``length`` bytes: from the ranks by the bytes known so far, as many
    # side by side as fit a key, come those by two or more times as many.
    wide = np.concatenate([text, text[np.arange(8) % n]]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | wide[k : k + n]
    known, bits = 8, max(n - 1, 1).bit_length()
    while True:
        order = np.argsort(key)
        if known >= length:
            break
        ranked = key[order]
        rank = np.zeros(n, np.uint64)
        rank[order] = np.cumsum(np.append(0, ranked[1:] != ranked[:-1])).astype(np.uint64)
        key, fold = rank, min(64 // bits, -(-length // known))
        for k in range(1, fold):
            key = key << np.uint64(bits) | np.roll(rank, -known * k)
        known *= fold
    before = text[order - 1]  # the transform
    following = np.argsort(before, kind="stable")  # row of each suffix without its first byte
    backward = np.empty(n, np.int64)
    backward[following] = np.arange(n)
    ends = np.cumsum(np.bincount(before, minlength=256))
    starts = ends - np.bincount(before, minlength=256)

    apart = np.zeros(n + 1, bool)  # rows that differ from the row above within the length reached
    apart[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        size = high - low
        rows = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
        image, code = backward[rows], before[rows]
        first = (image == starts[code]) | (following[image - 1] < np.repeat(low, size))
        last = (image + 1 == ends[code]) | (following[(image + 1) % n] >= np.repeat(high, size))
        low, high = np.sort(image[first]), np.sort(image[last]) + 1
        new = ~apart[high]
        low, high = low[new], high[new]
        apart[high] = True
        if not len(low):
            break
    group = np.cumsum(apart[:n]) - 1
    earliest = np.minimum.reduceat(order, np.flatnonzero(apart[:n]))
    out = np.empty(n, bool)
    out[order] = order != earliest[group]
    return out


def _covered(length: int):
    """Ranges of the passages that stand earlier under the same anchor, from rows sorted by anchor and place."""

    def solve(table: pa.Table):
        table = table.combine_chunks()
        anchor, code, doc, start, size = (table.column(c).to_numpy() for c in ("anchor", "code", "doc", "start", "size"))
        _, first, kind = np.unique(T.mix(anchor.view(np.uint64)) + code.view(np.uint64), return_index=True, return_inverse=True)
        # Whole passages that stand earlier (a repeated row of the table is the same place, not a later one).
        earlier = first[kind]
        whole = np.flatnonzero((doc != doc[earlier]) | (start != start[earlier]))
        found = [(doc[whole], start[whole], start[whole] + size[whole])]

        # Different passages of one anchor may share shorter strings.
        passages = table.column("passage").combine_chunks()
        with_text = np.flatnonzero(passages.is_valid().to_numpy(zero_copy_only=False))
        text_of = np.zeros(len(first), np.int64)
        text_of[kind[with_text]] = with_text
        order = np.argsort(first)
        first, text_of = first[order], text_of[order]
        _, same, count = np.unique(anchor[first], return_inverse=True, return_counts=True)
        several = count[same] > 1
        first, text_of = first[several], text_of[several]
        if len(first):
            body, offsets = T.raw_bytes(passages.take(pa.array(text_of)))
            # Byte 255 never stands in UTF-8, so no string that runs into the next passage equals one inside a passage.
            text = np.full(len(body) + len(first), 255, np.uint8)
            own = np.repeat(np.arange(len(first)), np.diff(offsets))
            text[np.arange(len(body)) + own] = body
            cuts = offsets + np.arange(len(offsets))
            at = np.flatnonzero(repeated_strings(text, length))
            own = np.searchsorted(cuts, at, "right") - 1
            inside = at + length < cuts[own + 1]
            at, own = at[inside], own[inside]
            new = np.ones(len(at), bool)
            new[1:] = (at[1:] - at[:-1] > length) | (own[1:] != own[:-1])
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(at))[: len(begin)] - 1
            row = first[own[begin]]
            shift = start[row] - cuts[own[begin]]
            found.append((doc[row], at[begin] + shift, at[end] + length + shift))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found])) for k in range(3)], ["doc", "start", "end"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                table = pa.Table.from_batches(held)
                anchors = table.column("anchor").to_numpy()
                cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on in the next batch
                if cut:
                    yield solve(table.slice(0, cut))
                held = table.slice(cut).to_batches()
                size = sum(b.nbytes for b in held)
        if size:
            yield solve(pa.Table.from_batches(held))

    return run


def _single_strings(length: int):
    """Each string of a passage by itself, as a hash."""

    def run(batches):
        for batch in batches:
            for id_, doc, start, passage in zip(*(batch.column(c).to_pylist() for c in ("id", "doc", "start", "passage"))):
                sums = T.prefix_sums(np.frombuffer(passage, np.uint8))
                hashes = T.gram_hash(sums, length)
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array([id_] * n, pa.int64()), pa.array([doc] * n, pa.int64()), pa.array(np.arange(n) + start)],
                    ["string", "id", "doc", "start"])

    return run


def _remove(batches):
    for batch in batches:
        out = []
        for text, ranges in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("ranges").to_pylist()):
            text, kept, spans, at = text or b"", [], [], 0
            for r in sorted((r["start"], r["end"]) for r in ranges or ()):
                if spans and r[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], r[1])
                else:
                    spans.append([*r])
            for a, b in spans:
                kept.append(text[at:a])
                at = b
            kept = b"".join([*kept, text[at:]])
            out.append((len(text), [{"start": a, "end": b} for a, b in spans], kept))
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        columns = list(zip(*out)) if out else [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), span, pa.binary())))], ["id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """Cut from every text the strings of ``length`` bytes or more that stand earlier in the corpus.

    Strings are judged on the texts as given, not on what is left of them, and
    never span two documents.  Ids are integers; rows without one come last.
    Null counts as empty.  Rows with equal id and text are one document and
    get equal results.  Returns one row per input row: the id, ``n_bytes``,
    ``removed`` (ranges of bytes) and ``kept`` (the remaining bytes, which need
    not be valid UTF-8 where a cut splits a character).  Other columns are not read.
    """
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("id", "text"))
    place = F.struct(F.coalesce("id", F.lit((1 << 63) - 1)).alias("id"), "doc")

    # Whole copies of an earlier text.
    texts = docs.where(F.octet_length("text") >= length).select(
        F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.octet_length("text").cast("bigint").alias("n"), place.alias("place"))
    earliest = texts.groupBy("a", "b", "n").agg(F.min("place").alias("earliest"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    copies = store(texts.join(earliest, ["a", "b", "n"]).where("place != earliest").select("place.doc", F.lit(0).cast("bigint").alias("start"), F.col("n").alias("end")).distinct(), "copies")
    rest = docs.join(sized(copies.select("doc")), "doc", "left_anti").select(F.col("id"), "doc", "text")
    rest = rest.withColumn("id", F.coalesce("id", F.lit((1 << 63) - 1)))

    anchors = store(rest.select("text").mapInArrow(_anchors(length), "anchor bigint, n bigint").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"), "anchors")
    place = F.col("anchor").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    pages = per_group(anchors.select(F.shiftright(place, _PAGE_BITS).alias("page"), place.alias("place")), "page", _page, "page bigint, bits binary")
    repeated = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    size = 1 << (_PAGE_BITS - 6)
    for page, bits in pages.collect():  # a fixed number of pages, 16 MB in all
        repeated[page * size : (page + 1) * size] = np.frombuffer(bits, np.uint64)
    passages = rest.mapInArrow(_passages(length, spark.sparkContext.broadcast(repeated)),
                               "anchor bigint, code bigint, id bigint, doc bigint, start bigint, size int, passage binary")

    frequent = anchors.where(F.col("n") > MOST_PLACES).select("anchor")
    ranges = "doc bigint, start bigint, end bigint"
    covered = copies
    if frequent.count():
        passages = store(passages, "passages")
        # Too many places to compare in one task: their strings are grouped one by one.
        place = F.struct("id", "doc", "start")
        places = store(passages.join(sized(frequent), "anchor", "left_semi"), "frequent-passages")
        distinct = places.groupBy("anchor", "code").agg(F.min(place).alias("first"), F.max("passage").alias("passage"))
        whole = places.drop("passage").join(distinct.drop("passage"), ["anchor", "code"]).where(place != F.col("first"))
        single = store(distinct.select("first.*", "passage").mapInArrow(_single_strings(length), "string bigint, id bigint, doc bigint, start bigint"), "frequent-strings")
        first = single.groupBy("string").agg(F.min(place).alias("first"))
        covered = covered.union(whole.select("doc", "start", F.col("start") + F.col("size"))).union(
            single.join(first, "string").where(place != F.col("first")).select("doc", "start", F.col("start") + length))
        passages = passages.join(sized(frequent), "anchor", "left_anti")
    covered = covered.union(passages.repartition("anchor").sortWithinPartitions("anchor", "id", "doc", "start").mapInArrow(_covered(length), ranges))
    by_doc = covered.groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
    return docs.join(by_doc, "doc", "left").select("id", "text", "ranges").mapInArrow(
        _remove, "id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary").withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that stand earlier are removed."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
