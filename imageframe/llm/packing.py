"""Packing of documents into training sequences of several permitted lengths.

Documents are dealt at random into groups of bounded size, and each group is
packed by best fit: the longest piece first, into the open sequence that it
fills most closely.  Where none has room, a new sequence is opened, of the
permitted length that costs least per token it is expected to hold: the pieces
still unplaced, and not expected in another sequence, are counted into it, the
longest that fits first.  At the end each sequence is shortened to the smallest
permitted length that holds its contents.

Lengths count UTF-8 bytes, the tokens of byte-level models, unless a column
with another token count is named.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from imageframe.llm.storage import per_group
from imageframe.session import read_table, ship_package

#: Permitted sequence lengths in tokens.
LENGTHS = (4096, 8192, 16384, 32768)
#: Length at which attention costs a sequence as much as all that grows in proportion to it.
ATTENTION_SPAN = 65536
#: Pieces packed together, about.
GROUP_PIECES = 20_000


def sequence_cost(length: float) -> float:
    """Relative cost of training on one sequence of a permitted length."""
    return length * (1 + length / ATTENTION_SPAN)


def best_fit(sizes: np.ndarray, lengths: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces (none longer than the longest length): bin and offset of each, and every bin's final length."""
    lengths = sorted(lengths)
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    opened: list[int] = []
    used: list[int] = []
    room: list[tuple[int, int]] = []  # free tokens and number of each open bin, ascending
    order = np.argsort(-sizes, kind="stable").tolist()
    falling = [-int(sizes[i]) for i in order]
    following = list(range(len(order) + 1))  # leads from each place to the next piece that no bin expects yet

    def unclaimed(place: int) -> int:
        while following[place] != place:
            following[place] = following[following[place]]
            place = following[place]
        return place

    def expected(place: int, length: int) -> tuple[int, list[int]]:
        """Tokens and further pieces that a bin opened for the piece at ``place`` can expect."""
        free, pieces = length + falling[place], []
        while free:
            place = unclaimed(bisect_left(falling, -free, place + 1))
            if place == len(order) or not falling[place]:
                break
            free += falling[place]
            pieces.append(place)
        return length - free, pieces

    def open_for(place: int) -> int:
        best, chosen, claimed = float("inf"), 0, []
        for length in lengths[bisect_left(lengths, -falling[place]) :]:
            if sequence_cost(length) / length >= best:
                break  # even when full, longer ones cost more per token
            tokens, pieces = expected(place, length)
            cost = sequence_cost(length) / max(1, tokens)
            if cost < best:
                best, chosen, claimed = cost, length, pieces
        for piece in claimed:
            following[piece] = piece + 1
        return chosen

    for place, i in enumerate(order):
        size = int(sizes[i])
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, chosen = room.pop(at)
        else:
            free = open_for(place)
            chosen = len(opened)
            opened.append(free)
            used.append(0)
        bins[i], offsets[i] = chosen, used[chosen]
        used[chosen] += size
        if free > size:
            insort(room, (free - size, chosen))
    final = np.array(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return bins, offsets, final


def _pack(lengths: Sequence[int]):
    def run(table: pa.Table):
        # A fixed order makes retried tasks give the same result.
        table = table.sort_by([(c, "ascending") for c in ("size", "id", "start")]).combine_chunks()
        bins, offsets, final = best_fit(table.column("size").to_numpy(), lengths)
        group = table.column("group").to_numpy()
        return pa.RecordBatch.from_arrays(
            [table.column("id").combine_chunks(), table.column("start").combine_chunks(), table.column("size").combine_chunks(),
             pa.array((group.astype(np.int64) << 32) + bins), pa.array(offsets), pa.array(final[bins])],
            ["id", "start", "size", "sequence_id", "offset", "sequence_length"])

    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size_col: str | None = None,
                   lengths: Sequence[int] = LENGTHS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document in a training sequence.

    A document longer than the longest permitted length is cut into pieces of
    that length and a rest.  Returns one row per piece: the id, ``start``
    (first token of the piece in its document), ``size``, ``sequence_id``,
    ``offset`` (its place in the sequence) and ``sequence_length``.  Pieces of a
    sequence never overlap.  Null and empty texts take one piece of size 0, so
    that no row is lost; repeated rows are packed each.  Other columns are not
    read; an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    longest = max(lengths)
    size = F.octet_length(F.col(f"`{text_col}`").cast("string")) if size_col is None else F.col(f"`{size_col}`")
    sized = docs.select(F.col(f"`{id_col}`").alias("id"), F.greatest(F.coalesce(size.cast("bigint"), F.lit(0)), F.lit(0)).alias("total"))
    totals = sized.agg(F.sum(F.greatest(F.ceil(F.col("total") / longest), F.lit(1)))).first()[0] or 0
    groups = max(1, round(totals / group_pieces))
    last = F.greatest(F.ceil(F.col("total") / longest) - 1, F.lit(0))
    pieces = (sized.select("id", "total", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece"))
              .select("id", (F.col("piece") * longest).alias("start"), F.least(F.col("total") - F.col("piece") * longest, F.lit(longest)).cast("bigint").alias("size"))
              .withColumn("group", F.pmod(F.xxhash64("id", "start", "size"), F.lit(groups)).cast("int")))
    kind = sized.schema["id"].dataType.simpleString()
    packed = per_group(pieces, "group", _pack(lengths), f"id {kind}, start bigint, size bigint, sequence_id bigint, offset bigint, sequence_length bigint")
    return packed.withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents."""
    return pack_documents(read_table(spark, data_dir, "documents"))
