"""Tar archives held as rows (one row per archive file) exploded into member rows.

An archive is one file, so one task reads it; its members are then ordinary
rows that later stages can repartition freely.  Member names are data only:
nothing is ever extracted to a path, so ``../escape.jpg`` or a repeated name
is harmless here.

An archive is *readable* when its bytes (after gunzip when they start with
the gzip magic) form a tar whose headers parse one after another, whose
member data is all present, and which ends at an end-of-archive block or at
the end of the bytes.  Unreadable archives yield no member rows.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import tarfile
import zlib
from typing import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from imageframe.functions import paths as P
from imageframe.session import arrow_path, cut_lineage, ship_package, spread

GZIP_MAGIC = b"\x1f\x8b"
# Output batches of member rows are cut at about this many content bytes.
_BATCH_BYTES = 32 * 1024 * 1024


def container_kind(content: str | Column = "content") -> Column:
    """'gzip' (1F 8B), 'tar' ('ustar' at byte 257) or 'other', from the bytes alone."""
    c = F.col(content) if isinstance(content, str) else content
    return (
        F.when(F.hex(F.substring(c, 1, 2)) == "1F8B", F.lit("gzip"))
        .when(F.substring(c, 258, 5) == F.lit(bytearray(b"ustar")), F.lit("tar"))
        .otherwise(F.lit("other"))
    )


def _entry_kind(info: tarfile.TarInfo) -> str:
    if info.isreg():
        return "file"
    if info.isdir():
        return "dir"
    if info.issym():
        return "symlink"
    if info.islnk():
        return "hardlink"
    return "other"


def _clean(name: str) -> str:
    return name.encode("utf-8", "surrogateescape").decode("utf-8", "replace")


def read_tar(data: bytes | None):
    """List of (kind, name, payload) entries, or None when the archive is not readable."""
    if not data:
        return None
    plain = data
    if data[:2] == GZIP_MAGIC:
        try:
            plain = gzip.decompress(data)
        except (OSError, EOFError, zlib.error):
            return None
    entries = [(kind, name, plain[at : at + size] if kind == "file" else None) for kind, name, at, size in tar_entries(io.BytesIO(plain), len(plain))]
    return entries[:-1] if entries and entries[-1][0] == "end" else None


def tar_entries(file, length: int):
    """Kind, name, first byte and size of every entry of an uncompressed tar of ``length`` bytes, from its headers alone.

    A last entry of kind ``end`` follows only if the archive is readable.
    """
    try:
        archive = tarfile.open(fileobj=file, mode="r:")
        for info in archive:
            if info.isreg() and info.offset_data + info.size > length:
                return
            yield _entry_kind(info), _clean(info.name), info.offset_data, info.size
            archive.members = []  # else tarfile keeps every entry
        stop = archive.offset
    except (tarfile.TarError, EOFError, OSError, ValueError, UnicodeError):
        return
    file.seek(min(stop, length))
    rest = file.read(tarfile.BLOCKSIZE)
    # Other bytes are neither a header nor the end-of-archive block.
    if not rest or (len(rest) == tarfile.BLOCKSIZE and not any(rest)):
        yield "end", None, stop, 0


def kind_of(data: bytes | None) -> str:
    """Container kind of raw bytes, as :func:`container_kind` computes it in SQL."""
    if data and data[:2] == GZIP_MAGIC:
        return "gzip"
    if data and data[257:262] == b"ustar":
        return "tar"
    return "other"


STATUS_FIELDS = [
    StructField("kind", StringType(), False),
    StructField("readable", BooleanType(), False),
    StructField("entries", IntegerType(), True),
    StructField("members", IntegerType(), True),
]


def archive_status(df: DataFrame, keep=("archive_id", "path", "length")) -> DataFrame:
    """Per archive row: container kind, readable flag, entry and regular-member counts."""
    keep = list(keep)
    out = StructType([df.schema[c] for c in keep] + STATUS_FIELDS)
    schema = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            kinds, readable, entries, members = [], [], [], []
            for data in batch.column("content").to_pylist():
                listed = read_tar(data)
                kinds.append(kind_of(data))
                readable.append(listed is not None)
                entries.append(None if listed is None else len(listed))
                members.append(None if listed is None else sum(1 for e in listed if e[0] == "file"))
            cols = [batch.column(c) for c in keep] + [
                pa.array(kinds, pa.string()),
                pa.array(readable, pa.bool_()),
                pa.array(entries, pa.int32()),
                pa.array(members, pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(cols, schema=schema)

    ship_package(df.sparkSession)
    return spread(df.select(*dict.fromkeys(keep + ["content"]))).mapInArrow(run, out)


MEMBER_FIELDS = [
    StructField("entry_index", IntegerType(), True),
    StructField("member_index", IntegerType(), True),
    StructField("member_name", StringType(), True),
    StructField("entry_kind", StringType(), False),
    StructField("size", LongType(), True),
    StructField("md5", StringType(), True),
]


def explode_archives(
    df: DataFrame,
    keep=("archive_id",),
    with_content: bool = True,
    regular_only: bool = True,
    with_status: bool = False,
) -> DataFrame:
    """One row per entry of every readable archive, in archive order.

    ``member_index`` is the 0-based position among regular-file members
    (null for directories and links); ``entry_index`` counts all entries.
    With ``regular_only`` only regular files are returned.  ``md5`` is the
    lower-case hex digest of the member bytes.

    With ``with_status`` every archive row also yields one status row
    (``entry_kind = 'archive'``, with ``readable`` and ``kind``), so a query
    that needs both the archive-level status and the members reads and
    decompresses each archive once.
    """
    keep = list(keep)
    fields = list(MEMBER_FIELDS)
    if with_content:
        fields.append(StructField("content", BinaryType(), True))
    if with_status:
        fields += [StructField("readable", BooleanType(), True), StructField("kind", StringType(), True)]
    out = StructType([df.schema[c] for c in keep] + fields)
    schema = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]):
        buffer = {f.name: [] for f in out.fields}
        held = 0

        def flush():
            arrays = [pa.array(buffer[f.name], type=schema.field(f.name).type) for f in out.fields]
            for values in buffer.values():
                values.clear()
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for batch in batches:
            kept = {c: batch.column(c).to_pylist() for c in keep}
            for i, data in enumerate(batch.column("content").to_pylist()):
                listed = read_tar(data)
                if with_status:
                    for c in keep:
                        buffer[c].append(kept[c][i])
                    for name in ("entry_index", "member_index", "member_name", "size", "md5"):
                        buffer[name].append(None)
                    buffer["entry_kind"].append("archive")
                    if with_content:
                        buffer["content"].append(None)
                    buffer["readable"].append(listed is not None)
                    buffer["kind"].append(kind_of(data))
                if listed is None:
                    continue
                member = 0
                for entry_index, (kind, name, payload) in enumerate(listed):
                    regular = kind == "file"
                    if regular_only and not regular:
                        continue
                    for c in keep:
                        buffer[c].append(kept[c][i])
                    buffer["entry_index"].append(entry_index)
                    buffer["member_index"].append(member if regular else None)
                    buffer["member_name"].append(name)
                    buffer["entry_kind"].append(kind)
                    buffer["size"].append(len(payload) if regular else None)
                    buffer["md5"].append(hashlib.md5(payload).hexdigest() if regular else None)
                    if with_content:
                        buffer["content"].append(payload)
                        held += len(payload or b"")
                    if with_status:
                        buffer["readable"].append(True)
                        buffer["kind"].append(None)
                    if regular:
                        member += 1
                    if held >= _BATCH_BYTES:
                        yield flush()
                        held = 0
        if buffer["entry_index"]:
            yield flush()

    ship_package(df.sparkSession)
    return spread(df.select(*dict.fromkeys(keep + ["content"]))).mapInArrow(run, out)


def gunzip_prefix(data: bytes) -> tuple[bytes, bool]:
    """What can be decompressed before reading fails, and whether it never does."""
    parts, rest = [], data
    while rest:
        if rest[:2] != GZIP_MAGIC:
            return b"".join(parts), False
        stream = zlib.decompressobj(wbits=31)
        for at in range(0, len(rest), 1 << 16):
            chunk, before = rest[at : at + (1 << 16)], stream.copy()
            try:
                parts.append(stream.decompress(chunk))
            except zlib.error:
                # The fault lies in this chunk; go up to it byte by byte.
                try:
                    for k in range(len(chunk)):
                        parts.append(before.decompress(chunk[k : k + 1]))
                except zlib.error:
                    return b"".join(parts), False
            if stream.eof:
                rest = (stream.unused_data + rest[at + (1 << 16) :]).lstrip(b"\0")
                break
        else:
            return b"".join(parts), False
    return b"".join(parts), bool(data)


def salvage_archives(df: DataFrame) -> DataFrame:
    """Regular members of every archive row, also of those that can't be read to their end.

    Returns ``archive_id``, ``member_index``, ``member_name`` and ``content``
    of each member stored whole before reading fails.  One more row for each
    archive, without a member, says whether it is ``readable`` to its end.
    """
    out = StructType([df.schema["archive_id"], *[f for f in MEMBER_FIELDS if f.name in ("member_index", "member_name")],
                      StructField("content", BinaryType()), StructField("readable", BooleanType())])
    schema = to_arrow_schema(out)

    def run(batches: Iterable[pa.RecordBatch]):
        for batch in batches:
            for key, data in zip(batch.column("archive_id").to_pylist(), batch.column("content")):
                data = data.as_py() or b""
                plain, whole = gunzip_prefix(data) if data[:2] == GZIP_MAGIC else (data, bool(data))
                rows, held, index, ended = [], 0, 0, False
                for kind, name, at, size in tar_entries(io.BytesIO(plain), len(plain)):
                    ended = kind == "end"
                    if kind == "file":
                        rows.append((key, index, name, plain[at : at + size], None))
                        index, held = index + 1, held + size
                    if held >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist([dict(zip(out.names, r)) for r in rows], schema)
                        rows, held = [], 0
                rows.append((key, None, None, None, whole and ended))
                yield pa.RecordBatch.from_pylist([dict(zip(out.names, r)) for r in rows], schema)

    ship_package(df.sparkSession)
    return spread(df.select("archive_id", "content")).mapInArrow(run, out)


#: Members are read in ranges of about this many bytes of an archive.
RANGE_BYTES = 64 * 1024 * 1024
_INDEX = "path string, member_index int, member_name string, offset bigint, size bigint"


def _index_members(batches: Iterable[pa.RecordBatch]):
    """Place of each regular file in each archive; archives read to their end get a last row without a name."""
    for batch in batches:
        for path, length in zip(batch.column("path").to_pylist(), batch.column("length").to_pylist()):
            filesystem, local = arrow_path(path)
            found, index = [], 0
            with filesystem.open_input_file(local) as file:
                for kind, name, offset, size in tar_entries(file, length):
                    if kind in ("file", "end"):
                        found.append({"path": path, "member_index": index, "member_name": name, "offset": offset, "size": size})
                        index += 1
                    if len(found) == 10_000:
                        yield pa.RecordBatch.from_pylist(found, _INDEX_ARROW)
                        found = []
            yield pa.RecordBatch.from_pylist(found, _INDEX_ARROW)


_INDEX_ARROW = pa.schema([("path", pa.string()), ("member_index", pa.int32()), ("member_name", pa.string()), ("offset", pa.int64()), ("size", pa.int64())])


def _read_ranges(batches: Iterable[pa.RecordBatch]):
    """The bytes of each member, from an archive that stays open while its members follow each other."""
    opened, file = None, None
    for batch in batches:
        start, contents, held = 0, [], 0
        for k, (path, offset, size) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "size")))):
            if path != opened:
                if file:
                    file.close()
                filesystem, local = arrow_path(path)
                opened, file = path, filesystem.open_input_file(local)
            contents.append(file.read_at(size, offset))
            held += size
            if held >= _BATCH_BYTES or k == batch.num_rows - 1:
                part = batch.slice(start, len(contents)).select(["path", "member_index", "member_name"])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], ["path", "member_index", "member_name", "content"])
                start, contents, held = k + 1, [], 0
    if file:
        file.close()


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Regular members of the tar archives at ``path``, one archive or a pattern: path, index, name and content.

    An uncompressed archive may have any size: its headers are read first, and
    then several tasks read its members, each a range of its bytes.
    Compressed archives can't be entered halfway; each is read by one task and
    must fit its memory.  Archives that can't be read to their end are left out.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path)
    packed = F.col("path").rlike("(?i)(\\.tgz|\\.gz)$")
    whole = explode_archives(files.where(packed), keep=("path",)).select("path", "member_index", "member_name", "content")
    listed = files.where(~packed).select("path", "length")
    index = cut_lineage(listed.repartition(spark.sparkContext.defaultParallelism, "path").mapInArrow(_index_members, _INDEX))
    readable = index.where("member_name IS NULL").select("path")
    members = index.where("member_name IS NOT NULL").join(readable, "path", "left_semi")
    total = members.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, -(-total // RANGE_BYTES))
    step = max(1, min(RANGE_BYTES, total // tasks))
    dealt = members.repartition(tasks, "path", F.floor(F.col("offset") / step)).sortWithinPartitions("path", "offset")
    ranged = dealt.mapInArrow(_read_ranges, "path string, member_index int, member_name string, content binary")
    return ranged.unionByName(whole)


def archive_sources(df: DataFrame) -> DataFrame:
    """Archive rows whose path has a tar suffix (.tar, .tgz, .tar.gz)."""
    return df.where(P.has_archive_suffix("path"))
